"""SimHash near-duplicate detection: fingerprinting, a trie self-join on Hamming distance, and connected components.

ASCII letters are lower-cased, and words are runs of characters other than space and U+0009 to U+000D. Every shingle,
including duplicates, is hashed with XXH64 (seed 42); a text with too few words forms a single shingle. A fingerprint
bit is set if it is set in more than half of the hashes, so ties give 0. Texts are never truncated.

Null or empty text has fingerprint 0, which is matched like any other. Every input row produces an output row,
including duplicates. Rows with null ids take part in matching, but a component id is null only if the component
has no other id. Empty input gives empty output. Other columns are ignored. Fingerprints are deduplicated before
the self-join, so exact duplicates add nothing to its cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from blotter.llm.arrays import split_batches
from blotter.llm.components import connected_components
from blotter.llm.frames import (
    ROW_KEY,
    Batches,
    unique_column_name,
    select_id_and_text,
    join_null_safe,
    map_batches,
    named,
    materialize,
    text_or_empty,
    aggregate_for_skew_join,
    with_row_key,
)
from blotter.llm.hamming import find_spanning_edges

HASH_SEED = 42

_VOTES_PER_CHUNK = 2**15
_CHUNK_BYTES = 2**22


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, signed 64-bit `fingerprint` and `component_id` (the smallest id in its component)."""
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    joined = fingerprints.join(
        _select_representatives(fingerprints, max_distance), "fingerprint"
    )
    return joined.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, unchanged: the one with the smallest id, breaking ties by smallest text hash."""
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    representatives = (
        _select_representatives(fingerprints, max_distance)
        .filter("fingerprint = keeper.fingerprint")
        .select("keeper.*")
    )
    row_counts = (
        join_null_safe(fingerprints, representatives.select(*ROW_KEY), ROW_KEY, "semi")
        .groupBy(*ROW_KEY)
        .count()
    )
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY]
    key_counts = materialize(row_counts, "keepers").toDF(*join_keys, "count")

    keyed_docs = docs.withColumns(
        dict(
            zip(
                join_keys,
                [named(id_col).cast("long"), F.xxhash64(text_or_empty(text_col))],
            )
        )
    )
    deduped = join_null_safe(
        keyed_docs, key_counts.filter("count = 1").select(*join_keys), join_keys, "semi"
    )
    if not (
        duplicate_keys := key_counts.filter("count > 1").select(*join_keys)
    ).isEmpty():
        deduped = deduped.unionByName(
            join_null_safe(
                keyed_docs, duplicate_keys, join_keys, "semi"
            ).dropDuplicates(join_keys)
        )
    return deduped.drop(*join_keys)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    def fingerprint_batches(batches: Batches):
        for batch in split_batches(batches, _CHUNK_BYTES):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            yield batch["doc_id"], batch["digest"], [
                compute_simhash(text, shingle_words) for text in texts
            ]

    texts = with_row_key(select_id_and_text(docs, id_col, text_col))
    return materialize(
        map_batches(
            texts, fingerprint_batches, "doc_id long, digest long, fingerprint long"
        ),
        "fingerprints",
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its component's representative (`keeper`): the smallest row key, null ids last."""
    candidate = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY, "fingerprint"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(candidate).alias("keeper")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root = distinct.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_root = materialize(with_root, "components")
    representatives = aggregate_for_skew_join(
        with_root, ["root"], F.min("keeper").alias("keeper")
    )
    return (
        with_root.drop("keeper")
        .join(representatives, "root")
        .select("fingerprint", "keeper")
    )
