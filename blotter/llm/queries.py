"""Queries that run the corpus operators on the standard tables in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    decontamination,
    extraction,
    packing,
    personal_data,
    pitman_yor,
    quality,
    repeats,
    simhash,
    token_files,
)
from blotter.llm.qgrams import EXCERPT_RULE
from blotter.llm.tokens import Vocabulary
from blotter.sources.storage import new_scratch_path

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
CORE_PII_TYPES = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    components = simhash.simhash_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on a 90% split, selected by a checksum of the id."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return pitman_yor.score_documents(
        read_corpus_table(spark, data_dir, "documents"), is_held_out
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, Vocabulary.load(BYTE_VOCABULARY_FILE), capacity=2048, end_id=0
    ).drop("ids")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's location and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        docs, output_dir, Vocabulary.load(WORD_VOCABULARY_FILE), end_id=2
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a 60 to 100 character passage with each document, allowing 10% edits."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, EXCERPT_RULE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus; return per-document counts and a digest of the rest."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic layouts of a sample of the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = extraction.fit_extractor(extraction.generate_training_pages(pages))
    return extraction.extract_main_text(pages, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the four core PII types."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*pii_types))

    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in CORE_PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*CORE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics with the standard policy's result and a flag for rows that fail the minimal policy."""
    metrics_df = quality.apply_policy(
        quality.compute_quality_metrics(read_corpus_table(spark, data_dir, "documents"))
    )
    flagged_df = metrics_df.withColumn(
        "base_failed", ~quality.MINIMAL.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged_df.select(
        *leading_cols,
        *[name for name in flagged_df.columns if name not in leading_cols],
    )
