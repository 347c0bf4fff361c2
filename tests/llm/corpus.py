"""Synthetic corpora and shared test helpers."""

import os
from functools import cache
from random import Random

from tokenizers import Tokenizer

from blotter.operators.bounded import create_local_df

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "digest Fingerprint count matches spans measured failure_bits kept length key section start held_out".split()


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame from the rows, adding `CONFLICTING_COLUMNS` and a column with a dotted name."""
    extra_columns = [f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")]
    return (
        create_local_df(spark, rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def prose(seed, n_words):
    """Generate sentences from random syllables. Texts with different seeds have no long substring in common."""
    rng = Random(seed)
    syllables = (
        "an ber co dü el fa gi ho in jé ka lo mu ne or pi qua ri so tu ve wi".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def sort_rows(rows):
    """Return the rows as tuples sorted with nulls first, for order-independent comparison."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def tokenizer(file):
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file}")


def encode_text(file, text):
    return tokenizer(file).encode(text or "", add_special_tokens=False).ids


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
