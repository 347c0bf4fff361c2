"""CLI jobs for the corpus operators. Each reads its input tables, writes one output and cleans up its staging data.

Outputs are snapshot tables, so a rerun fully overwrites its output and any job can read another job's output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.command_line import Arguments, CommandLineApp
from blotter.llm import (
    chat,
    decontamination,
    extraction,
    packing,
    personal_data,
    pitman_yor,
    quality,
    repeats,
    simhash,
    stored_index,
    token_files,
)
from blotter.llm.tokens import Vocabulary
from blotter.sources.storage import temporary_staging
from blotter.sources.tables import read_table, require_columns, write_table

_POLICIES = {
    policy.version: policy
    for policy in (quality.MINIMAL, quality.STANDARD, quality.STRICT)
}

_OPTIONS = {
    "batch": {
        "help": "a name for these documents; one that the index has already is skipped"
    },
    "--policy": {
        "choices": _POLICIES,
        "default": quality.STANDARD.version,
        "help": "the rules that reject",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "help": "columns of the documents to report by",
    },
    "--shingle-words": {"type": int, "default": 4, "help": "words per shingle"},
    "--max-distance": {
        "type": int,
        "default": 4,
        "help": "in how many bits near copies may differ",
    },
    "--min-length": {
        "type": int,
        "default": 400,
        "help": "bytes of the shortest repeat; an index keeps its own",
    },
    "--index": {
        "help": "an index that holds just these documents, to use instead of sorting them"
    },
    "--passage-chars": {
        "type": int,
        "default": 100,
        "help": "length of the passages that are searched for",
    },
    "--excerpt-chars": {
        "type": int,
        "default": 60,
        "help": "length from which a part of a passage counts too",
    },
    "--error-rate": {
        "type": float,
        "default": 0.1,
        "help": "edits allowed per character of a passage",
    },
    "--hold-out": {
        "type": int,
        "default": 10,
        "help": "one in so many documents is not learned from",
    },
    "--vocabulary": {
        "required": True,
        "help": "a tokenizer file, absolute or in TOKENIZER_DIR",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    },
    "--tokens": {
        "type": int,
        "default": 2048,
        "help": "length of a sequence or window",
    },
    "--history-turns": {
        "type": int,
        "default": 2,
        "help": "how many earlier turns a window repeats",
    },
}


def _read_table(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    df = read_table(spark, path)
    require_columns(df, required_columns, f"table at {path}")
    return df


def _load_vocabulary(args: Arguments) -> Vocabulary:
    # Encode special tokens in the input as plain text, so they can't terminate a document or turn.
    return Vocabulary.load(args.vocabulary, specials_as_text=True)


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the main text of web pages as documents."""
    pages = _read_table(spark, args.pages, ["page_id", "url", "html"])
    model = extraction.fit_extractor(extraction.generate_training_pages(pages))
    write_table(
        extraction.extract_main_text(pages, model).withColumnRenamed(
            "page_id", "doc_id"
        ),
        args.output,
    )


def _write_quality_metrics(spark: SparkSession, args: Arguments) -> None:
    """Write quality metrics and failure bits for each document."""
    keys = list(dict.fromkeys(["doc_id", *args.by]))
    write_table(
        quality.compute_quality_metrics(
            _read_table(spark, args.documents, [*keys, "text"]), keys
        ),
        args.output,
    )


def _ablate(spark: SparkSession, args: Arguments) -> None:
    """Report how many documents each quality rule rejects, using stored quality metrics."""
    metrics = _read_table(spark, args.ledger, ["failure_bits", *args.by])
    write_table(
        quality.compute_rule_ablations(metrics, _POLICIES[args.policy], args.by),
        args.output,
    )


def _filter(spark: SparkSession, args: Arguments) -> None:
    """Keep the documents that pass a quality policy."""
    write_table(
        quality.filter_by_quality(
            _read_table(spark, args.documents), _POLICIES[args.policy]
        ),
        args.output,
    )


def _near_dedup(spark: SparkSession, args: Arguments) -> None:
    """Keep one document from each cluster of near-duplicates."""
    docs = _read_table(spark, args.documents)
    write_table(
        simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance),
        args.output,
    )


def _index(spark: SparkSession, args: Arguments) -> None:
    """Add a batch of documents to a stored suffix index."""
    stored_index.index_batch(
        _read_table(spark, args.documents), args.folder, args.batch, args.min_length
    )


def _remove_repeats(spark: SparkSession, args: Arguments) -> None:
    """Write each document's repeated spans and the bytes left after removing them."""
    docs = _read_table(spark, args.documents)
    if args.index:
        write_table(stored_index.remove_indexed_repeats(docs, args.index), args.output)
    else:
        write_table(repeats.remove_repeats(docs, args.min_length), args.output)


def _decontaminate(spark: SparkSession, args: Arguments) -> None:
    """Drop documents that contain a benchmark passage."""
    docs = _read_table(spark, args.documents)
    benchmark = _read_table(spark, args.benchmark, ["item_id", "text"])
    rule = decontamination.MatchRule(
        args.passage_chars, args.error_rate, excerpt_chars=args.excerpt_chars
    )
    write_table(decontamination.drop_contaminated(docs, benchmark, rule), args.output)


def _mask(spark: SparkSession, args: Arguments) -> None:
    """Mask PII in document text with placeholder labels."""
    write_table(
        personal_data.mask_personal_data(_read_table(spark, args.documents)),
        args.output,
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Write each document's probability and perplexity under a language model trained on the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % args.hold_out == 0
    write_table(
        pitman_yor.score_documents(_read_table(spark, args.documents), is_held_out),
        args.output,
    )


def _format_chat(spark: SparkSession, args: Arguments) -> None:
    """Split conversations into training windows with a loss mask."""
    turns = _read_table(spark, args.conversations, ["conv_id", "turn", "role", "text"])
    config = chat.WindowConfig(args.tokens, args.history_turns)
    write_table(
        chat.format_conversations(turns, _load_vocabulary(args), config), args.output
    )


def _pack(spark: SparkSession, args: Arguments) -> None:
    """Pack documents into training sequences."""
    segments = packing.pack_documents(
        _read_table(spark, args.documents),
        _load_vocabulary(args),
        args.tokens,
        args.end_id,
    )
    write_table(packing.assemble_sequences(segments), args.output)


def _export_token_files(spark: SparkSession, args: Arguments) -> None:
    """Write documents as binary token files to a new directory."""
    token_files.write_token_files(
        _read_table(spark, args.documents),
        args.folder,
        _load_vocabulary(args),
        args.end_id,
    )


_COMMANDS = {
    "extract": (_extract, "pages output"),
    "ledger": (_write_quality_metrics, "documents output --by"),
    "ablate": (_ablate, "ledger output --policy --by"),
    "filter": (_filter, "documents output --policy"),
    "near-dedup": (_near_dedup, "documents output --shingle-words --max-distance"),
    "index": (_index, "documents folder batch --min-length"),
    "remove-repeats": (_remove_repeats, "documents output --min-length --index"),
    "decontaminate": (
        _decontaminate,
        "documents benchmark output --passage-chars --excerpt-chars --error-rate",
    ),
    "mask": (_mask, "documents output"),
    "score": (_score, "documents output --hold-out"),
    "chat": (
        _format_chat,
        "conversations output --vocabulary --tokens --history-turns",
    ),
    "pack": (_pack, "documents output --vocabulary --end-id --tokens"),
    "token-files": (_export_token_files, "documents folder --vocabulary --end-id"),
}


@temporary_staging()
def main(argv: Sequence[str] | None = None) -> None:
    description = "Turn documents, web pages and conversations into training data."
    CommandLineApp(
        "blotter.llm",
        description,
        _COMMANDS,
        _OPTIONS,
        (FileNotFoundError, FileExistsError),
    ).run(argv)
