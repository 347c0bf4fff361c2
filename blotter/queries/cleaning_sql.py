"""DuckDB reference SQL for the cleaning queries."""

from blotter.operators.categories import OFFENCE_CODES, OFFENCE_KEYWORDS, listed_codes
from blotter.operators.cleaning import VICTIM_LABELS
from blotter.sources.schemas import REPORT_FIELDS

_WHITESPACE = r"\t-\r\x{85}\p{Z}"
_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'


def _trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def _zero_pad_sql(code: str) -> str:
    return f"repeat('0', 4 - length({code})) || {code}"


def _parse_number_sql(text: str) -> str:
    is_numeric = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def _parse_timestamp_sql(text: str) -> str:
    matches_format = (
        rf"regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d [AaPp][Mm]')"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime(upper({text}), '%m/%d/%Y %I:%M:%S %p') END"


def _fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ',', '({_CSV_FIELD}),', 1)] END"""


def _victim_label_sql(column: str) -> str:
    cases = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in VICTIM_LABELS[column].items()
    )
    return f"CASE upper({_trim_sql(column)}) {cases} ELSE 'Unknown' END AS {column}"


_VICTIM_LABELS = ", ".join(map(_victim_label_sql, VICTIM_LABELS))

_CATEGORY = "CASE {} {} ELSE 'Other' END AS category".format(
    " ".join(
        f"WHEN crm_cd IN {listed_codes(codes)} THEN '{name}'"
        for name, codes in OFFENCE_CODES.items()
    ),
    " ".join(
        f"WHEN contains(upper(crm_cd_desc), '{keyword}') THEN '{name}'"
        for name, keywords in OFFENCE_KEYWORDS.items()
        for keyword in keywords
    ),
)


def _parse_reports_sql(source_sql: str) -> str:
    timestamp_exprs = [
        f"{_parse_timestamp_sql(name)} AS {name}" for name in ("date_rptd", "date_occ")
    ]
    numeric_exprs = [
        f"{_parse_number_sql(name)} AS {name}"
        for name in ("time_occ", "vict_age", "lat", "lon")
    ]
    return f"SELECT * REPLACE ({', '.join(timestamp_exprs + numeric_exprs)}) FROM ({source_sql})"


def _validate_reports_sql(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        CASE WHEN date_occ <= TIMESTAMP '2025-01-01' THEN date_occ END AS date_occ,
        CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ = floor(time_occ) THEN time_occ::INT END AS time_occ,
        CASE WHEN vict_age BETWEEN 0 AND 120 THEN vict_age END AS vict_age,
        CASE WHEN lat = 0 OR lon = 0 THEN NULL ELSE lat END AS lat,
        CASE WHEN lat = 0 OR lon = 0 THEN NULL ELSE lon END AS lon)
    FROM ({_parse_reports_sql(source_sql)})"""


def _clean_reports_sql(source_sql: str, order_by: str) -> str:
    return f"""
    SELECT * EXCLUDE ({order_by}) REPLACE ({_VICTIM_LABELS}), {_CATEGORY}, {order_by}
    FROM ({_validate_reports_sql(source_sql)})
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY {order_by}) = 1"""


VALIDATED_FIELDS = f"""
SELECT line_no, date_rptd, date_occ, time_occ, vict_age, lat, lon FROM ({_validate_reports_sql("FROM incident_reports")})"""

RECODED_VICTIMS = f"SELECT line_no, {_VICTIM_LABELS} FROM incident_reports"

OFFENCE_CATEGORIES = f"SELECT line_no, {_CATEGORY} FROM incident_reports"

FIRST_PER_REPORT = (
    "FROM incident_reports QUALIFY line_no = min(line_no) OVER (PARTITION BY dr_no)"
)

FIRST_PER_CONTENT = "SELECT min(line_no) AS line_no, * EXCLUDE (line_no, dr_no) FROM incident_reports GROUP BY ALL"

CLEANED_WITH_LINES = _clean_reports_sql("FROM incident_reports", "line_no")

CLEANED_REPORTS = f"SELECT * EXCLUDE (line_no) FROM ({CLEANED_WITH_LINES})"

CLEANING_AUDIT = f"""
SELECT count(*) AS raw_rows,
    count(*) FILTER (time_occ NOT BETWEEN 0 AND 2359 OR time_occ <> floor(time_occ)) AS invalid_times,
    count(*) - count(*) FILTER (vict_age BETWEEN 0 AND 120) AS invalid_ages,
    count(*) FILTER (lat = 0 OR lon = 0) AS zero_coordinates,
    count(*) FILTER (NOT kept) AS duplicates_removed,
    count(*) FILTER (kept AND date_occ > TIMESTAMP '2025-01-01') AS future_dates,
    count(*) FILTER (kept) AS kept_rows
FROM ({_parse_reports_sql("SELECT *, line_no = min(line_no) OVER (PARTITION BY dr_no) AS kept FROM incident_reports")})"""

METHOD_CODES = f"""
WITH entries AS (
    SELECT line_no, string_split(line_text, ',') AS parts
    FROM mo_code_lines
    WHERE {_trim_sql("line_text")} <> ''
    QUALIFY line_no > min(line_no) OVER ())
SELECT {_zero_pad_sql(_trim_sql("parts[1]"))} AS code, trim({_trim_sql("parts[-1]")}, '"') AS category, line_no
FROM entries
WHERE len(parts) >= 3
QUALIFY line_no = max(line_no) OVER (PARTITION BY code)"""

METHOD_HINTS = f"""
WITH pieces AS (SELECT line_no, unnest(regexp_extract_all(mocodes, '[^{_WHITESPACE}]+')) AS piece FROM incident_reports),
hits AS (
    SELECT line_no FROM pieces
    WHERE {_zero_pad_sql("piece")} IN (SELECT code FROM ({METHOD_CODES}) WHERE category = 'Sex Related'))
SELECT line_no, dr_no, CASE WHEN line_no IN (FROM hits) THEN 'Sex Related' ELSE '' END AS hint
FROM incident_reports"""

_EXPORT_CTES = f"""
WITH filled AS (SELECT *, {_fields("line_text")} AS fields FROM export_lines WHERE {_trim_sql("line_text")} <> ''),
headers AS (
    SELECT file_name, line_no AS header_no, [
        regexp_replace(regexp_replace(lower({_trim_sql("h")}), '[{_WHITESPACE}/-]', '_', 'g'), '[^a-z0-9_]', '', 'g')
        FOR h IN fields] AS headings
    FROM filled
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
judged AS (
    SELECT *, CASE
        WHEN headings IS NULL THEN 'malformed header'
        WHEN len(list_distinct(headings)) < len(headings) THEN 'clashing column names'
        WHEN fields IS NULL THEN 'malformed quoting'
        WHEN len(fields) > len(headings) THEN 'more fields than the header' END AS reason
    FROM filled JOIN headers USING (file_name)
    WHERE line_no > header_no)"""

HEADER_FINDINGS = f"""{_EXPORT_CTES},
given AS (
    SELECT file_name, generate_subscripts(headings, 1)::INT AS field_no, unnest(headings) AS column_name
    FROM headers),
expected AS (SELECT DISTINCT file_name, unnest({list(REPORT_FIELDS)}) AS column_name FROM export_lines)
SELECT file_name, field_no, column_name, CASE
    WHEN field_no IS NULL THEN 'missing'
    WHEN count(*) OVER (PARTITION BY file_name, column_name) > 1 THEN 'clash'
    WHEN expected.column_name IS NULL THEN 'unknown'
    ELSE 'known' END AS finding
FROM given FULL JOIN expected USING (file_name, column_name)"""

REJECTED_LINES = f"{_EXPORT_CTES} SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"

ACCEPTED_LINES = (
    "{} SELECT file_name, line_no, {} FROM judged WHERE reason IS NULL".format(
        _EXPORT_CTES,
        ", ".join(
            f"nullif(fields[list_position(headings, '{name}')], '') AS {name}"
            for name in REPORT_FIELDS
        ),
    )
)

_INTEGER_CODE_CASTS = ", ".join(
    f"CASE WHEN ({_parse_number_sql(name)}) % 1 = 0 THEN TRY_CAST(trim({name}) AS {data_type}) END AS {name}"
    for name, data_type in REPORT_FIELDS.items()
    if data_type != "string"
)

CLEANED_EXPORT_FILES = _clean_reports_sql(
    f"SELECT * REPLACE ({_INTEGER_CODE_CASTS}) FROM ({ACCEPTED_LINES})",
    "file_name, line_no",
)
