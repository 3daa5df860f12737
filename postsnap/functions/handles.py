"""Column expressions for author handles.

A handle is valid when its whole value is one or more ASCII letters, digits
or underscores. Nothing is trimmed first, so ``' name '``, ``'@name'``, a
trailing newline, ``'a OR b'`` or an empty string are all invalid. Handles
compare ignoring ASCII letter case.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value pattern of a valid handle (\A and \z: no trailing-newline slack).
HANDLE_PATTERN = r"\A[A-Za-z0-9_]+\z"
_PY_HANDLE = re.compile(r"[A-Za-z0-9_]+")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_valid_handle(c: Column) -> Column:
    """True for a valid handle, False otherwise (null included)."""
    return F.coalesce(c.rlike(HANDLE_PATTERN), F.lit(False))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(c, _UPPER, _LOWER)


def search_query(handle: Column) -> Column:
    """The search string a request sends: ``from:<handle>``."""
    return F.concat(F.lit("from:"), handle)


def check_handle(handle: str | None) -> str:
    """Validate one handle given as a job parameter and return it lower-cased.

    Raises ValueError for a missing or invalid handle, before any work starts.
    """
    if handle is None or not isinstance(handle, str) or not _PY_HANDLE.fullmatch(handle):
        raise ValueError(f"invalid handle: {handle!r}")
    return handle.lower()
