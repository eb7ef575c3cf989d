"""Text normalisation and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.schemas import MISSING_STATUS, POSITIVE_OUTCOME

# White space counted as blank by the column profile: U+0009 to U+000D, U+0020 and U+00A0.
BLANK_PATTERN = "^[\\x09-\\x0D\\x20\\xA0]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Strip U+0020 spaces at both ends (not tabs) and upper-case; accents and NULL are kept."""
    return F.upper(F.trim(_col(c)))


def fill_category(c, default: str = MISSING_STATUS, blank_as_null: bool = False) -> Column:
    """NULL becomes ``default``, anything else is normalised; blank text stays ''.

    With ``blank_as_null`` a text that normalises to '' also takes the default.
    """
    norm = normalize_text(c)
    if blank_as_null:
        norm = F.when(norm != "", norm)
    return F.coalesce(norm, F.lit(default))


def binary_label(c, positive: str = POSITIVE_OUTCOME) -> Column:
    """1 when the text is exactly ``positive`` (case and spaces count), else 0; NULL is 0."""
    return _col(c).eqNullSafe(F.lit(positive)).cast("int")


def is_blank(c) -> Column:
    """Non-NULL text that is empty or only white space."""
    return _col(c).rlike(BLANK_PATTERN)
