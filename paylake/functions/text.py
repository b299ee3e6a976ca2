"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.btrim(_col(text), F.lit(" "))


# Leading/trailing white space including tabs and no-break spaces.
_UNICODE_EDGE_BLANKS = r"^[\s\u00A0\u2007\u202F\uFEFF]+|[\s\u00A0\u2007\u202F\uFEFF]+$"


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space: spaces, tabs and no-break spaces."""
    return F.regexp_replace(_col(text), _UNICODE_EDGE_BLANKS, "")


def batch_of_path(path: Column | str) -> Column:
    """The ``batch_NN`` folder named in a landing file path (``batch_NN/`` or ``<col>=batch_NN/``); NULL if none."""
    found = F.regexp_extract(_col(path), r"(?:^|/|=)(batch_[0-9]+)/", 1)
    return F.when(found != "", found)
