"""Scalar column expressions: missing values, labels and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that NULL is the only missing value downstream."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def trim_space(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_method(c) -> Column:
    """Method labels compare trimmed and upper-cased: ' var' and 'VAR' are one method."""
    return F.upper(trim_space(c))


def path_safe_name(c) -> Column:
    """A display name made safe for paths: trimmed, '&' removed, white space runs to '_'."""
    return F.regexp_replace(F.regexp_replace(trim_space(c), "&", ""), r"\s+", "_")
