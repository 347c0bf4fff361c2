"""DuckDB reference SQL for the exact results of the profiling queries."""

from collections.abc import Sequence
from itertools import combinations

from blotter.profiling.columns import LABEL_COLUMNS
from blotter.queries.features_sql import ARCHIVE
from blotter.sources.schemas import CLEANED_INCIDENTS

_INCIDENTS = f"""(
    SELECT *, floor(time_occ / 100)::INT AS hour, (isodow(date_occ) - 1)::INT AS day_of_week,
        year(date_occ)::INT AS year
    FROM {ARCHIVE})"""

_NUMERIC_COLUMNS = [
    name
    for name, dtype in CLEANED_INCIDENTS.items()
    if dtype in ("int", "bigint", "double")
]
_MEASURE_COLUMNS = ["time_occ", "area", "part_1_2", "vict_age", "lat", "lon"]
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
_IS_OUTLIER = "(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))"


def rounded_percent_sql(numerator: str, denominator: str, digits: int) -> str:
    return f"round_even({10 ** (digits + 2)} * {numerator} / nullif({denominator}, 0), 0) / {10**digits}"


def correlations_sql(table: str, columns: Sequence[str]) -> str:
    """Return SQL for each column pair's row count and Pearson correlation, using rows where both are non-null."""
    return " UNION ALL ".join(
        f"SELECT '{a}' AS earlier, '{b}' AS later, regr_count({a}, {b})::BIGINT AS n,"
        f" nullif(corr({a}, {b}), 'NaN') AS r, least(count({a}), count({b})) >= count(*) * 2 // 5 AS dense"
        f" FROM {table}"
        for a, b in combinations(columns, 2)
    )


def _unpivot_sql(columns: Sequence[str], dtype: str) -> str:
    selects = (
        f"SELECT '{name}' AS column_name, category, {name}::{dtype} AS x FROM {_INCIDENTS}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def _crosstab_sql(row_key: str, column_key: str, condition: str) -> str:
    return f"""
    WITH used AS (FROM {_INCIDENTS} WHERE {condition})
    SELECT {row_key}, {column_key}, count(dr_no) AS incidents, avg(used.hour) AS mean_hour
    FROM (SELECT DISTINCT {row_key}, unnest((SELECT list(DISTINCT {column_key}) FROM used)) AS {column_key} FROM used)
    LEFT JOIN used USING ({row_key}, {column_key})
    GROUP BY ALL"""


MISSING_VALUES = f"""
SELECT column_name, count(*) - count(x) AS missing, {rounded_percent_sql("missing", "count(*)", 1)} AS missing_pct,
    row_number() OVER (ORDER BY missing DESC, column_name)::INT AS place
FROM {_unpivot_sql(CLEANED_INCIDENTS, "VARCHAR")}
GROUP BY column_name HAVING missing > 0 QUALIFY place <= 20"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, {_QUARTILES},
    max(x) AS maximum
FROM {_unpivot_sql(_NUMERIC_COLUMNS, "DOUBLE")}
GROUP BY column_name"""

COMMONEST_LABELS = f"""
SELECT column_name, x AS label,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x)::INT AS place,
    count(*) AS incidents, count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM {_unpivot_sql(LABEL_COLUMNS, "VARCHAR")}
WHERE x IS NOT NULL GROUP BY column_name, x QUALIFY place <= 6"""

SECTION_COUNTS = f"""
WITH counts AS (
    SELECT column_name AS section, x AS label, count(*) AS incidents,
        CASE column_name WHEN 'hour' THEN x::INT WHEN 'area_name' THEN count(*) ELSE -count(*) END AS ordering
    FROM {_unpivot_sql([*LABEL_COLUMNS, "weapon_desc", "hour"], "VARCHAR")}
    WHERE x IS NOT NULL GROUP BY column_name, x
    UNION ALL
    SELECT 'weekday', dayname(DATE '2024-01-01' + d::INT), count(dr_no), d
    FROM range(7) AS days(d) LEFT JOIN {_INCIDENTS} ON day_of_week = d GROUP BY d)
SELECT section, label, row_number() OVER (PARTITION BY section ORDER BY ordering, label)::INT AS place, incidents,
    100 * incidents / nullif(sum(incidents) OVER (PARTITION BY section), 0) AS share_pct
FROM counts
QUALIFY place <= CASE section
    WHEN 'crm_cd_desc' THEN 20 WHEN 'premis_desc' THEN 20 WHEN 'weapon_desc' THEN 15 WHEN 'vict_descent' THEN 10
    ELSE place END"""

MONTHLY_COUNTS = """
SELECT date_trunc('month', date_occ)::DATE AS month_start, year(date_occ)::INT AS year,
    month(date_occ)::INT AS month, count(*) AS incidents
FROM incident_archive WHERE date_occ IS NOT NULL GROUP BY ALL"""

WEEKDAY_BY_HOUR = f"""
SELECT day_of_week, strftime(DATE '2024-01-01' + day_of_week, '%a') AS day_label, hour, incidents
FROM ({_crosstab_sql("day_of_week", "hour", "day_of_week + hour IS NOT NULL")})"""

YEAR_BY_CATEGORY = f"SELECT year, category, incidents FROM ({_crosstab_sql('year', 'category', 'year IS NOT NULL')})"

AREA_BY_CATEGORY = f"""
SELECT area_name, category, incidents, {rounded_percent_sql("incidents", "total", 1)} AS share_pct
FROM (
    SELECT *, sum(incidents) OVER (PARTITION BY area_name) AS total
    FROM ({_crosstab_sql("area_name", "category", "area_name IS NOT NULL")}))"""

MEAN_HOUR_BY_WEEKDAY = _crosstab_sql(
    "day_of_week", "category", "day_of_week + hour IS NOT NULL"
)

AGE_HISTOGRAM = f"""
WITH ages AS (
    SELECT vict_age AS age, CASE WHEN min(age) OVER () = max(age) OVER () THEN 0.5 ELSE 0 END AS margin,
        min(age) OVER () - margin AS lo, max(age) OVER () + margin AS hi, median(age) OVER () AS median_age
    FROM {ARCHIVE} WHERE vict_age > 0),
layouts AS (SELECT *, unnest([40, 60]) AS bins FROM ages),
candidates AS (SELECT *, unnest(range(bins))::INT AS bin_no FROM layouts)
SELECT bins, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge,
    count(*) FILTER (least(floor(bins * (age - lo) / (hi - lo)), bins - 1) = bin_no) AS incidents, median_age
FROM candidates GROUP BY ALL"""

BOX_STATS = f"""
WITH used AS (FROM {_unpivot_sql(["vict_age", "hour"], "DOUBLE")} WHERE x > 0 OR (column_name = 'hour' AND x <= 0)),
boxes AS (SELECT column_name, category, count(*) AS n, {_QUARTILES} FROM used GROUP BY ALL)
SELECT column_name AS measure, category, n, q1, median, q3,
    least(q1, min(x) FILTER (NOT {_IS_OUTLIER})) AS whisker_low,
    greatest(q3, max(x) FILTER (NOT {_IS_OUTLIER})) AS whisker_high,
    count(*) FILTER {_IS_OUTLIER} AS outliers,
    coalesce(list(DISTINCT x ORDER BY x) FILTER {_IS_OUTLIER}, []) AS outlier_values
FROM used JOIN boxes USING (column_name, category)
GROUP BY column_name, category, n, q1, median, q3"""

HOUR_DENSITY = f"""
WITH curves AS (
    SELECT category, min(hour) AS lo, max(hour) AS hi, stddev_samp(hour) * pow(count(hour), -0.2) AS bandwidth
    FROM {_INCIDENTS} GROUP BY category HAVING lo < hi),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 99 AS at_hour
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM curves))
SELECT category, point_no, at_hour, bandwidth,
    avg(exp(-pow((at_hour - hour) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN {_INCIDENTS} USING (category) GROUP BY ALL"""

CORRELATION_MATRIX = f"""
SELECT later AS column_a, earlier AS column_b, n, r FROM ({correlations_sql(ARCHIVE, _MEASURE_COLUMNS)}) WHERE dense"""

IQR_OUTLIERS = f"""
WITH used AS (FROM {_unpivot_sql([*_MEASURE_COLUMNS, "hour"], "DOUBLE")}),
boxes AS (SELECT column_name, count(x) AS n, {_QUARTILES} FROM used GROUP BY ALL)
SELECT column_name, n, q1, q3, count(*) FILTER {_IS_OUTLIER} AS outliers,
    {rounded_percent_sql("outliers", "n", 2)} AS outlier_pct
FROM used JOIN boxes USING (column_name) WHERE n >= 10 AND q1 < q3 GROUP BY column_name, n, q1, q3"""

AGE_SIGMA_OUTLIERS = f"""
WITH ages AS (
    SELECT vict_age AS age, abs(age - avg(age) OVER ()) > 3 * stddev_samp(age) OVER () AS outside
    FROM {ARCHIVE} WHERE vict_age > 0)
SELECT count(*) AS n, avg(age) AS mean_age, stddev_samp(age) AS std_age, mean_age - 3 * std_age AS lower_bound,
    mean_age + 3 * std_age AS upper_bound, count(*) FILTER (outside) AS outliers,
    100 * outliers / nullif(n, 0) AS outlier_pct
FROM ages"""

DENSITY_GRID = f"""
SELECT category, year, floor(lat * 100)::INT AS lat_cell, floor(lon * 100)::INT AS lon_cell,
    count(*) AS incidents
FROM {_INCIDENTS} WHERE year IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY lat_cell, lon_cell, CUBE (category, year)"""
