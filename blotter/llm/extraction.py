"""Extract the main text of web pages: boosted trees score each DOM node, and decoding makes the labels consistent.

Extraction runs in one pass without a shuffle. The model is a few tens of kilobytes regardless of training data size.

A null or empty page produces empty text. Pages are parsed in full, regardless of length or depth. Each row is
processed independently, so duplicate rows and nulls in passthrough columns are preserved, and empty input produces
an empty result. Other columns are ignored.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import split_batches
from blotter.llm.dom import parse
from blotter.llm.frames import (
    Batches,
    unique_column_name,
    map_batches,
    named,
    text_or_empty,
)
from blotter.llm.layouts import generate_annotated_page
from blotter.llm.node_classifier import NodeClassifier
from blotter.llm.node_features import DomForest

SAMPLE_PAGES = 200
TRAINING_PAGES = 800
MAX_TRAINING_NODES = 60_000

_CHUNK_BYTES = 2**20


def extract_main_text(
    pages: DataFrame,
    model: NodeClassifier,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return each row's `passthrough_cols` and `text`: the main content blocks in document order, one per line."""
    passthrough_df = pages.select(*map(named, passthrough_cols))
    html_alias = unique_column_name(passthrough_df, "html")

    def extract_partition(batches: Batches):
        for batch in split_batches(batches, _CHUNK_BYTES, html_alias):
            yield *batch.columns[:-1], predict_main_texts(
                batch[html_alias].to_pylist(), model
            )

    output_schema = passthrough_df.select(
        "*", F.lit(None).cast("string").alias("text")
    ).schema.toDDL()
    return map_batches(
        pages.select(
            *map(named, passthrough_cols), text_or_empty(html_col).alias(html_alias)
        ),
        extract_partition,
        output_schema,
    )


def predict_main_texts(pages: Sequence[str], model: NodeClassifier) -> list[str]:
    forest = DomForest([parse(html) for html in pages])
    is_main_text = forest.decode(model.log_odds(forest.features())) & forest.is_text
    blocks_by_page = [[] for _ in pages]
    for node_index, page_index in zip(
        np.flatnonzero(is_main_text).tolist(), forest.page[is_main_text].tolist()
    ):
        blocks_by_page[page_index].append(forest.nodes[node_index].text)
    return ["\n".join(blocks) for blocks in blocks_by_page]


def generate_training_pages(
    pages: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    n_pages: int = TRAINING_PAGES,
    html_col: str = "html",
) -> DataFrame:
    """Generate about `n_pages` synthetic annotated pages from the words of up to `sample_size` hash-sampled pages.

    An empty page is always added to the sample, so even empty input produces training data.
    """
    hashed = pages.select(text_or_empty(html_col).alias("html")).withColumn(
        "draw", F.xxhash64("html")
    )
    sample_hashes = [
        row.draw
        for row in hashed.select("draw").distinct().orderBy("draw").take(sample_size)
    ]
    empty_page = pages.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("html"), F.col("id").alias("draw")
    )
    sample = (
        hashed.filter(F.col("draw").isin(sample_hashes))
        .dropDuplicates(["draw"])
        .unionByName(empty_page)
    )
    layouts_per_page = -(-n_pages // (len(sample_hashes) + 1))

    def generate_layouts(batches: Batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = " ".join(node.text for node in parse(row["html"])).split()
            yield [
                [
                    generate_annotated_page(words, f"{row['draw']} {i}")
                    for i in range(layouts_per_page)
                ]
            ]

    return map_batches(sample, generate_layouts, "html string")


def fit_extractor(
    annotated_pages: DataFrame,
    max_nodes: int = MAX_TRAINING_NODES,
    html_col: str = "html",
) -> NodeClassifier:
    """Fit a classifier on up to `max_nodes` hash-sampled nodes from pages annotated with `data-content="main"`."""

    def extract_features(batches: Batches):
        for batch in split_batches(batches, _CHUNK_BYTES, "html"):
            forest = DomForest([parse(html) for html in batch["html"].to_pylist()])
            sampling_keys = batch["draw"].take(forest.page), forest.index - forest.root
            yield *sampling_keys, forest.labels(), pa.array(
                map(np.ndarray.tobytes, forest.features()), pa.binary()
            )

    hashed = annotated_pages.select(text_or_empty(html_col).alias("html")).withColumn(
        "draw", F.xxhash64("html")
    )
    nodes = map_batches(
        hashed,
        extract_features,
        "draw long, node long, is_main boolean, features binary",
    )
    sample = nodes.orderBy(F.xxhash64("draw", "node")).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("There are no annotated pages to learn from.")
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(len(sample), -1)
    return NodeClassifier.fit(features, sample["is_main"].to_numpy())
