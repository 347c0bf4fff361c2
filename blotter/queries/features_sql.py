"""DuckDB reference SQL for the feature queries."""


def nullify_non_finite_sql(table: str) -> str:
    """Return a subquery that replaces NaN and infinite ages and coordinates with null."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"
        for c in ("vict_age", "lat", "lon")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


ARCHIVE = nullify_non_finite_sql("incident_archive")

_PREMISES_GROUP = """CASE WHEN premis_desc IN (
    SELECT premis_desc FROM incident_archive WHERE premis_desc IS NOT NULL
    GROUP BY premis_desc ORDER BY count(*) DESC, premis_desc LIMIT 20
) THEN premis_desc ELSE 'Other' END AS premis_group"""

DERIVED_COLUMNS = f"""
year(date_occ)::INT AS year,
month(date_occ)::INT AS month,
(isodow(date_occ) - 1)::INT AS day_of_week,
dayname(date_occ) AS day_name,
coalesce(isodow(date_occ) > 5, false)::INT AS is_weekend,
quarter(date_occ)::INT AS quarter,
floor(time_occ / 100)::INT AS hour,
CASE WHEN time_occ IS NULL THEN 'Unknown' WHEN time_occ NOT BETWEEN 0 AND 1799 THEN 'Evening'
    WHEN time_occ < 600 THEN 'Night' WHEN time_occ < 1200 THEN 'Morning' ELSE 'Afternoon' END AS time_of_day,
coalesce(vict_age > 0, false)::INT AS age_known,
CASE WHEN vict_age > 120 THEN NULL WHEN vict_age > 65 THEN '66+' WHEN vict_age > 55 THEN '56-65'
    WHEN vict_age > 45 THEN '46-55' WHEN vict_age > 35 THEN '36-45' WHEN vict_age > 25 THEN '26-35'
    WHEN vict_age > 17 THEN '18-25' WHEN vict_age > 12 THEN '13-17' WHEN vict_age > 0 THEN '0-12'
    ELSE 'Unknown' END AS age_group,
(weapon_used_cd IS NOT NULL)::INT AS weapon_present,
(lat IS NOT NULL AND lon IS NOT NULL)::INT AS geo_known,
{_PREMISES_GROUP}"""

FEATURE_TABLE = f"""
SELECT dr_no, date_occ, time_occ, area_name, part_1_2, mocodes, vict_age, vict_sex, vict_descent, weapon_desc,
    status, status_desc, lat, lon, category, {DERIVED_COLUMNS}
FROM {ARCHIVE}"""

PREMISES_GROUPS = f"SELECT dr_no, premis_desc, {_PREMISES_GROUP} FROM incident_archive"

FEATURE_AUDIT = f"""
SELECT count(*) AS incidents,
    count(*) FILTER (vict_age > 0) AS known_ages,
    incidents - known_ages AS unknown_ages,
    count(weapon_used_cd) AS with_weapon,
    count(*) - count(lat + lon) AS without_coordinates,
    count(DISTINCT premis_desc) AS premises_labels,
    greatest(premises_labels - 20, 0) AS rare_premises_labels
FROM {ARCHIVE}"""
