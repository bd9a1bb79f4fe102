"""Expressions for contact data: email well-formedness and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_is_valid(c) -> Column:
    """True when the address has exactly one ``@`` with at least one character before it,
    a ``.`` after it with characters on both sides, and no blank; false for null."""
    s = _col(c)
    domain = F.substring_index(s, "@", -1)
    ok = (
        (F.length(s) - F.length(F.regexp_replace(s, "@", "")) == 1)
        & ~s.rlike(r"\s")
        & ~s.startswith("@")
        & domain.rlike(r".\..")
    )
    return F.coalesce(ok, F.lit(False))


def trimmed_lower(c) -> Column:
    """Text with surrounding blanks removed and in lower case."""
    return F.lower(F.trim(_col(c)))
