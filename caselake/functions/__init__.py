"""Column -> Column rules used by the ETL and the analyses."""

from caselake.functions.parse import (
    AGE_TEXT_PATTERN,
    DATE_TEXT_PATTERN,
    audit_stamp,
    date_parts,
    parse_age,
    parse_decimal,
    parse_timestamp,
)
from caselake.functions.text import binary_label, fill_category, is_blank, normalize_text

__all__ = [
    "AGE_TEXT_PATTERN", "DATE_TEXT_PATTERN", "audit_stamp", "date_parts", "parse_age", "parse_decimal", "parse_timestamp",
    "binary_label", "fill_category", "is_blank", "normalize_text",
]
