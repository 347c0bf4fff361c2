"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the directory
of the standard tables. All stages but the last preserve the columns of `docs`, including extra columns of any
name. Every stage processes the full text of each document and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontamination, packing, personal_data, quality, simhash
from blotter.llm.frames import materialize
from blotter.llm.qgrams import EXCERPT_RULE
from blotter.llm.queries import BYTE_VOCABULARY_FILE, read_corpus_table
from blotter.llm.tokens import Vocabulary
from blotter.sources.storage import discard


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including null and empty texts. Duplicates are treated alike."""
    return quality.filter_by_quality(docs, quality.STANDARD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash connected component, even for duplicate rows. The smallest id is kept, nulls last."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Null and empty texts are kept; duplicates are treated alike."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), EXCERPT_RULE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels and recompute `n_chars`. All rows are kept, and null texts stay null."""
    masked_df = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their ids and positions in 2,048-token sequences. Null text yields only EOS."""
    return packing.pack_documents(
        docs, Vocabulary.load(BYTE_VOCABULARY_FILE), capacity=2048, end_id=0
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        previous_docs = docs
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
        discard(previous_docs)
    return docs
