"""Missing-value tokens.

Trip files mark missing values in several ways: empty fields, textual tokens
such as ``NA`` and floating-point NaN.  Every reader turns them into SQL null
at the edge so that later comparisons (``NaN > 40`` is true in Spark) and
counts behave.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the trip files, compared as exact text
# (so 'na' or ' NA' are ordinary values).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Longest token in bytes: longer text is a value without consulting the list,
# which keeps the per-row test to one length comparison for most values.
_MAX_TOKEN_BYTES = max(len(t.encode("utf-8")) for t in NULL_TOKENS)


def clean_text(col: Column | str) -> Column:
    """Null when the text is null or one of ``NULL_TOKENS``; else unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((F.octet_length(c) > _MAX_TOKEN_BYTES) | ~c.isin(*NULL_TOKENS), c)


def clean_double(col: Column | str) -> Column:
    """Null when the double is null or NaN; else unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_missing(col: Column | str, data_type: str) -> Column:
    """True when a raw value counts as missing for its stored type."""
    c = F.col(col) if isinstance(col, str) else col
    if data_type == "string":
        return c.isNull() | ((F.octet_length(c) <= _MAX_TOKEN_BYTES) & c.isin(*NULL_TOKENS))
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()
