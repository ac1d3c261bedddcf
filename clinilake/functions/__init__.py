"""Column expressions shared by all operators."""

from clinilake.functions.expressions import (
    age_years,
    format_double,
    is_pathogenic_label,
    normalize_label,
    parse_birth_date,
    parse_event_date,
    parse_timestamp,
    strip_ws,
    title_case,
    to_number,
)

__all__ = [
    "age_years",
    "format_double",
    "is_pathogenic_label",
    "normalize_label",
    "parse_birth_date",
    "parse_event_date",
    "parse_timestamp",
    "strip_ws",
    "title_case",
    "to_number",
]
