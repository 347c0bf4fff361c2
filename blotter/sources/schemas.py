"""Schemas of the tables shared between jobs, as mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A report as exported by the records system. Manually entered free-form fields arrive as strings.
REPORT_FIELDS = {
    "dr_no": "bigint",
    "date_rptd": "string",
    "date_occ": "string",
    "time_occ": "string",
    "area": "int",
    "area_name": "string",
    "rpt_dist_no": "int",
    "part_1_2": "int",
    "crm_cd": "int",
    "crm_cd_desc": "string",
    "mocodes": "string",
    "vict_age": "string",
    "vict_sex": "string",
    "vict_descent": "string",
    "premis_cd": "int",
    "premis_desc": "string",
    "weapon_used_cd": "int",
    "weapon_desc": "string",
    "status": "string",
    "status_desc": "string",
    "crm_cd_1": "int",
    "crm_cd_2": "int",
    "crm_cd_3": "int",
    "crm_cd_4": "int",
    "location": "string",
    "cross_street": "string",
    "lat": "string",
    "lon": "string",
}

RAW_REPORTS = {"line_no": "bigint", **REPORT_FIELDS}

CLEANED_INCIDENTS = {
    **REPORT_FIELDS,
    "date_rptd": "timestamp",
    "date_occ": "timestamp",
    "time_occ": "int",
    "vict_age": "double",
    "lat": "double",
    "lon": "double",
    "category": "string",
}

FILE_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

LOOKUP_LINES = {"line_no": "bigint", "line_text": "string"}

MODEL_ROWS = {
    "row_index": "bigint",
    "category": "string",
    "lat": "double",
    "lon": "double",
    "vict_age": "double",
    "hour": "int",
    "month": "int",
    "day_of_week": "int",
    "area_name": "string",
    "vict_sex": "string",
    "vict_descent": "string",
    "premis_group": "string",
}

STORED_SPLIT = {"row_index": "bigint", "split": "string"}

HOLDOUT_SCORES = {
    "case_id": "bigint",
    "model_key": "string",
    "run_kind": "string",
    "category": "string",
    "p_other": "double",
    "p_property": "double",
    "p_vehicle": "double",
    "p_violent": "double",
}

MODEL_COMPARISON = {
    "model": "string",
    "accuracy": "double",
    "macro_precision": "double",
    "macro_recall": "double",
    "macro_f1": "double",
    "macro_roc_auc": "double",
    "log_loss": "double",
    "random_seed": "int",
    "model_key": "string",
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
