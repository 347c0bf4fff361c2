"""Synthetic model inputs for tests."""


def make_labelled_rows(spark, key_range):
    """Generate rows whose category depends on the hour and area, with some label noise."""
    df = spark.range(key_range.start, key_range.stop, numPartitions=2).selectExpr(
        "id AS row_index",
        "int(pmod(hash(id, 1), 24)) AS hour",
        "int(pmod(hash(id, 2), 12)) + 1 AS month",
        "concat('Area ', pmod(hash(id, 3), 15)) AS area_name",
        "concat('Sex ', pmod(hash(id, 4), 3)) AS vict_sex",
    )
    label_index_expr = "int(hour DIV 8 + int(area_name < 'Area 2') + int(pmod(hash(row_index, 5), 4) = 0)) % 4 + 1"
    return df.selectExpr(
        "*",
        f"elt({label_index_expr}, 'Other', 'Property', 'Vehicle', 'Violent') AS category",
    )
