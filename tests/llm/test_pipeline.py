"""Tests for the corpus pipeline. All documents and the PII in them are synthetic."""

import numpy as np

import corpus_pipeline
from blotter.llm.queries import BYTE_VOCABULARY_FILE
from tests.llm.corpus import documents, prose, tokenizer

SCHEMA = "doc_id long, text string, lang string, n_chars long"
BENCHMARK_ITEM = prose("item", 30)
RETAINED_TEXTS = {1: prose(1, 2000), 2: f"{prose(2, 50)} [EMAIL]", None: prose(3, 40)}
ROWS = [
    (1, RETAINED_TEXTS[1]),
    (1, RETAINED_TEXTS[1]),
    (2, f"{prose(2, 50)} someone@example.org"),
    (None, RETAINED_TEXTS[None]),
    (4, f"{RETAINED_TEXTS[1]} again"),
    (5, f"{prose(5, 50)} {BENCHMARK_ITEM}"),
    (6, "Too short."),
    (7, None),
    (8, ""),
]


def write_tables(spark, data_dir, rows):
    documents(spark, [(*row, None, None) for row in rows], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    token_ids_by_doc = {}
    for row in (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, ROWS))
        .orderBy("piece")
        .collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u2").tolist()
        )
    assert {
        doc_id: tokenizer(BYTE_VOCABULARY_FILE).decode(ids[:-1])
        for doc_id, ids in token_ids_by_doc.items()
    } == RETAINED_TEXTS


def test_masking_recomputes_n_chars(spark):
    docs_df = documents(spark, [(1, "a@b.org!", "en", 99), (2, None, None, 99)], SCHEMA)
    masked_df = corpus_pipeline.mask_personal_data(spark, docs_df, "")
    assert sorted(masked_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, "[EMAIL]!", 8),
        (2, None, None),
    ]


def test_stages_preserve_schema_and_handle_empty_table(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    empty_df = documents(spark, [], SCHEMA)
    results = [
        run_stage(spark, empty_df, data_dir) for _, run_stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
    assert all(result.isEmpty() for result in results)
