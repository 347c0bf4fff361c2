"""CLI tests for the corpus jobs. All texts, conversations and addresses are synthetic."""

import numpy as np
import pytest

from blotter.llm.cli import main
from blotter.llm.queries import BYTE_VOCABULARY_FILE
from blotter.llm.token_files import read_token_files
from blotter.sources import storage
from blotter.sources.tables import read_table
from tests.llm.corpus import documents, prose, tokenizer

END_ID = 50256
ENCODING_ARGS = ["--vocabulary", BYTE_VOCABULARY_FILE, "--end-id", str(END_ID)]


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema="doc_id long, text string"):
        documents(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture(autouse=True)
def leaves_nothing_staged(spark):
    pattern = f"{storage.get_shared_dir(spark)}/*/_SUCCESS"
    staged_before = storage.glob(spark, pattern)
    yield
    assert storage.glob(spark, pattern) == staged_before


def test_jobs_chain_end_to_end(spark, table, tmp_path):
    item, text = prose("item", 30), prose(1, 60)
    rows = [
        (1, f"{text} a@example.org"),
        (2, f"{text} a@example.org"),
        (3, f"{prose(3, 50)} {item}"),
        (4, None),
    ]
    filtered_path, deduped_path, decontaminated_path, masked_path, packed_path = (
        f"{tmp_path}/{step}" for step in range(5)
    )
    main(["filter", table("raw", rows), filtered_path])
    main(["near-dedup", filtered_path, deduped_path])
    main(
        [
            "decontaminate",
            deduped_path,
            table("benchmark", [(0, item)], "item_id long, text string"),
            decontaminated_path,
        ]
    )
    main(["mask", decontaminated_path, masked_path])
    main(["pack", masked_path, packed_path, *ENCODING_ARGS])
    (sequence,) = read_table(spark, packed_path).collect()
    *ids, last_id = np.frombuffer(sequence.ids, "<u2").tolist()
    assert (sequence.doc_ids, tokenizer(BYTE_VOCABULARY_FILE).decode(ids), last_id) == (
        [1],
        f"{text} [EMAIL]",
        END_ID,
    )


def test_ablate_reads_stored_quality_metrics(spark, table, tmp_path):
    docs_path = table(
        "raw",
        [(1, prose(1, 20), "web"), (2, prose(2, 80), "books")],
        "doc_id long, text string, kind string",
    )
    main(["ledger", docs_path, f"{tmp_path}/ledger", "--by", "kind"])
    main(
        [
            "ablate",
            f"{tmp_path}/ledger",
            f"{tmp_path}/costs",
            "--policy",
            "strict-1",
            "--by",
            "kind",
        ]
    )
    brief_rule_df = read_table(spark, f"{tmp_path}/costs").filter(
        "rule = 'brief' AND in_policy"
    )
    assert dict(brief_rule_df.select("kind", "n_failed").collect()) == {
        "web": 1,
        "books": 0,
    }


@pytest.mark.parametrize("indexed", [False, True])
def test_removes_repeats_with_and_without_index(spark, table, tmp_path, indexed):
    shared_text = prose("shared", 30)
    docs_path = table("raw", [(1, f"<{shared_text}>"), (2, f"[{shared_text}]")])
    options = ["--min-length", "100"]
    if indexed:
        main(["index", docs_path, f"{tmp_path}/index", "first", *options])
        options = ["--index", f"{tmp_path}/index"]
    main(["remove-repeats", docs_path, f"{tmp_path}/rest", *options])
    assert dict(
        read_table(spark, f"{tmp_path}/rest").select("doc_id", "kept").collect()
    ) == {1: b"<>", 2: b"[]"}


def test_outlier_text_has_highest_perplexity(spark, table, tmp_path):
    rows = [
        (doc_id, prose("usual" if doc_id else "unusual", 30)) for doc_id in range(12)
    ]
    main(["score", table("raw", rows), f"{tmp_path}/scores"])
    assert (
        read_table(spark, f"{tmp_path}/scores")
        .orderBy("perplexity", ascending=False)
        .first()
        .doc_id
        == 0
    )


def test_token_files_encodes_literal_end_token_as_text_and_refuses_overwrite(
    spark, table, tmp_path
):
    command = [
        "token-files",
        table("raw", [(1, "a <|endoftext|> b")]),
        f"{tmp_path}/tokens",
        *ENCODING_ARGS,
    ]
    main(command)
    ids = np.frombuffer(
        read_token_files(spark, f"{tmp_path}/tokens").first().ids, "<u4"
    ).tolist()
    assert ids.index(END_ID) == len(ids) - 1
    with pytest.raises(SystemExit, match="not empty"):
        main(command)


def test_loss_mask_covers_only_assistant_text(spark, table, tmp_path):
    rows = [(1, 0, "user", "Ready?"), (1, 1, "assistant", "Yes.")]
    turns_path = table(
        "turns", rows, "conv_id long, turn long, role string, text string"
    )
    main(
        [
            "chat",
            turns_path,
            f"{tmp_path}/windows",
            "--vocabulary",
            BYTE_VOCABULARY_FILE,
        ]
    )
    (window,) = read_table(spark, f"{tmp_path}/windows").collect()
    assert (
        tokenizer(BYTE_VOCABULARY_FILE).decode(
            np.compress(window.loss_mask, window.input_ids).tolist()
        )
        == "Yes."
    )


def test_extract_converts_pages_to_documents(spark, small_tables, tmp_path):
    main(["extract", f"{small_tables}/pages.parquet", f"{tmp_path}/docs"])
    docs_df = read_table(spark, f"{tmp_path}/docs")
    pages_df = read_table(spark, f"{small_tables}/pages.parquet")
    assert (
        docs_df.columns == ["doc_id", "url", "text"]
        and not docs_df.filter("text != ''").isEmpty()
    )
    assert sorted(docs_df.select("doc_id", "url").collect()) == sorted(
        pages_df.select("page_id", "url").collect()
    )


def test_missing_table_or_column_exits_with_error_message(table, tmp_path):
    with pytest.raises(SystemExit, match="no complete table"):
        main(["mask", f"{tmp_path}/absent", f"{tmp_path}/out"])
    with pytest.raises(SystemExit, match="lacks required columns: text"):
        main(
            [
                "mask",
                table("raw", [(1, "a")], "doc_id long, body string"),
                f"{tmp_path}/out",
            ]
        )
