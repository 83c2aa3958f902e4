"""Column names of the tables the operators read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Raw results as delivered, in table order.
RESULT_COLUMNS = [
    "result_id", "activity_id", "org_id", "site_id", "start_date", "start_time", "start_tz",
    "characteristic", "value", "unit", "limit_value", "limit_unit", "detection_condition",
    "comment_text", "temperature_basis", "media", "loaded_at",
]

# Columns an export must carry to be processed at all.
REQUIRED_RESULT_COLUMNS = [
    "org_id", "site_id", "start_date", "start_time", "start_tz", "characteristic", "value",
    "limit_value",
]

# Identity columns that lead the formatted table.
IDENTITY_COLUMNS = ["org_id", "site_id", "start_date", "start_time", "start_tz", "characteristic"]

# Columns parsed to numbers by format_columns.
NUMERIC_COLUMNS = ["value", "limit_value"]

# Columns that later harmonization steps read; they follow the numbers and may not be dropped.
PROTECTED_TAIL = ["unit", "limit_unit", "detection_condition", "comment_text", "temperature_basis", "media"]

# Formatted results, in order.
FORMATTED_COLUMNS = (
    IDENTITY_COLUMNS
    + [f"{c}_original" for c in NUMERIC_COLUMNS]
    + NUMERIC_COLUMNS
    + PROTECTED_TAIL
    + ["result_id", "activity_id", "loaded_at"]
)

STATION_COLUMNS = ["site_id", "org_id", "site_name", "site_type", "lat", "lon", "datum", "huc8", "state_code"]

# Station aliases kept for tools that expect the older site-service names.
STATION_ALIASES = [
    ("station_nm", "site_name"), ("agency_cd", "org_id"), ("site_no", "site_id"),
    ("dec_lat_va", "lat"), ("dec_lon_va", "lon"), ("huc_cd", "huc8"),
]


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Raise when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
