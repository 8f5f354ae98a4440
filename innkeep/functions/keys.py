"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL part, so that (NULL, 'a') and ('', 'a') hash differently
# and a NULL part does not vanish from the joined text.
NULL_PART = "_innkeep_null_"


def _as_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NULL_PART))


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts written as text and joined by ``-``.

    Timestamps render as ``yyyy-MM-dd HH:mm:ss`` with fractional seconds only
    when they are non-zero, which is how a ``timestamp_ntz`` casts to text.
    """
    return F.md5(F.concat_ws("-", *[_as_text(p) for p in parts]))
