"""Queries that read, validate, deduplicate and categorise raw reports."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.categories import with_category, with_method_hint
from blotter.operators.cleaning import (
    REPORT_KEY,
    audit_cleaning,
    recode_victims,
    validate_fields,
)
from blotter.operators.dedup import drop_repeated_rows, keep_first
from blotter.plans import cleaning
from blotter.plans.cleaning import CleaningSettings
from blotter.queries.inputs import AS_OF, table, table_path
from blotter.sources import exports, method_codes
from blotter.sources.storage import new_scratch_path


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "incident_reports")


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw export, returning one typed, validated and categorised row per report."""
    folder = new_scratch_path(spark, "cleaning")
    export_path = table_path(data_dir, "incident_reports")
    settings = CleaningSettings(AS_OF, lookup_folders=[data_dir])
    return cleaning.clean_table(
        spark, export_path, f"{folder}/cleaned", f"{folder}/reports", settings
    )


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on CSV files with differing headers, keeping each report's file name and line number."""
    folder = new_scratch_path(spark, "cleaning")
    lines = table(spark, data_dir, "export_lines")
    return cleaning.clean_csv_lines(
        lines, f"{folder}/cleaned", f"{folder}/reports", CleaningSettings(AS_OF)
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with differing headers into one table of string fields, quarantining malformed lines."""
    return cleaning.accept_lines(
        table(spark, data_dir, "export_lines"), new_scratch_path(spark, "export")
    )


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected CSV lines and their rejection reasons, so the data provider can correct them."""
    lines = table(spark, data_dir, "export_lines")
    return exports.parse_export(lines, exports.find_headers(lines)).rejected


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's known, unknown, duplicate and missing columns before loading."""
    return exports.check_headers(
        exports.find_headers(table(spark, data_dir, "export_lines"))
    )


def parse_mo_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the method-code lookup and parse it into one category per code."""
    return cleaning.load_method_codes(
        spark, [data_dir], new_scratch_path(spark, "lookup")
    )


def mo_category_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports that have a method code in the 'Sex Related' category."""
    lookup = method_codes.parse_lookup(table(spark, data_dir, "mo_code_lines"))
    flagged = with_method_hint(_read_reports(spark, data_dir), lookup, ["line_no"])
    return flagged.select("line_no", REPORT_KEY, "hint")


def assign_offence_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each report by offence code, falling back to keywords and then to 'Other'."""
    return with_category(_read_reports(spark, data_dir)).select("line_no", "category")


def recode_victim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the one-letter sex and descent codes to labels."""
    return recode_victims(_read_reports(spark, data_dir)).select(
        "line_no", "vict_sex", "vict_descent"
    )


def validate_incident_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, time, age and coordinates from strings, setting invalid values to null."""
    validated = validate_fields(_read_reports(spark, data_dir), AS_OF)
    return validated.select(
        "line_no", "date_rptd", "date_occ", "time_occ", "vict_age", "lat", "lon"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by report number, keeping the first row in file order."""
    return keep_first(_read_reports(spark, data_dir), [REPORT_KEY], ["line_no"])


def dedup_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on all fields, keeping the first occurrence, as for an export without report numbers."""
    return drop_repeated_rows(
        _read_reports(spark, data_dir).drop(REPORT_KEY), ["line_no"]
    )


def cleaning_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values nulled or rows removed by each cleaning rule."""
    return audit_cleaning(_read_reports(spark, data_dir), AS_OF)
