"""Literals for complex types (arrays and maps)."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a single array or map literal of the Spark type `data_type`.

    Catalyst constant-folds the JSON parsing, which is far cheaper than building and analysing one expression
    node per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
