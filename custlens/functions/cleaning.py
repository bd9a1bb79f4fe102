"""Cleaning expressions for ids, codes, dates and amounts of the extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens import rules

ColumnOrName = Column | str

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_customer_id(c: ColumnOrName, width: int = 10) -> Column:
    """Customer number as a zero-filled string of ``width`` characters.

    One trailing ``.0`` (left by float-typed exports) is removed first. Values already
    ``width`` characters or longer are never cut. A leading sign stays in front of the
    zeros, as in ``-000000012``. Null stays null.
    """
    raw = _col(c).cast("string")
    s = F.when(raw.endswith(".0"), raw.substr(F.lit(1), F.length(raw) - 2)).otherwise(raw)
    sign = F.substring(s, 1, 1)
    signed = sign.isin("+", "-")
    padded = (
        F.when(signed, F.concat(sign, F.lpad(s.substr(F.lit(2), F.length(s)), width - 1, "0")))
        .otherwise(F.lpad(s, width, "0"))
    )
    return F.when(F.length(s) >= width, s).otherwise(padded)


def customer_id_from_reference(c: ColumnOrName, pad_first: bool = False, width: int = 10) -> Column:
    """Customer number embedded in an invoice's customer reference: characters 3 to 12.

    The reference is a two-letter prefix and the ten-digit customer number, sometimes with
    a suffix. With ``pad_first`` the reference first gets the customer-id normalisation,
    so that an unpadded reference still yields ten characters.
    """
    ref = _col(c).cast("string")
    if pad_first:
        ref = normalize_customer_id(ref, width)
    return F.substring(ref, 3, width)


def valid_date(c: ColumnOrName) -> Column:
    """The text as a DATE when it is an existing calendar date written YYYY-MM-DD, else null.

    The pattern fixes the layout (the cast alone accepts ``2020-1-1`` and surrounding
    blanks); the cast rejects impossible days; year 0 does not exist.
    """
    s = _col(c).cast("string")
    return F.when(s.rlike(_ISO_DATE) & ~s.startswith("0000"), s.try_cast("date"))


def net_sales(
    gross: ColumnOrName = "gross_amount",
    taxes: Sequence[ColumnOrName] = ("tax1", "tax2", "tax3"),
    dtype: str = "decimal(18,2)",
) -> Column:
    """Gross amount minus the taxes; a null tax counts as 0, a null gross gives null."""
    out = _col(gross)
    for t in taxes:
        out = out - F.coalesce(_col(t), F.lit(0))
    return out.cast(dtype)


def age_from_birth(birth: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Completed years from ``birth`` to ``as_of`` (both dates)."""
    b, d = _col(birth), _col(as_of)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_group(
    birth: ColumnOrName,
    as_of: ColumnOrName,
    bands: Sequence[tuple[int, str]] = rules.AGE_BANDS,
    overflow: str = rules.AGE_OVERFLOW,
    unknown: str = rules.AGE_UNKNOWN,
) -> Column:
    """Age band on ``as_of`` of a birth date; a null birth date is ``unknown``."""
    age = age_from_birth(birth, as_of)
    expr = F.when(_col(birth).isNull(), F.lit(unknown))
    for upper, label in bands:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(overflow))


def source_name(
    c: ColumnOrName, patterns: Sequence[tuple[str, str]] = rules.SOURCE_PATTERNS
) -> Column:
    """Acquisition source name: the last pattern of ``patterns`` found in the text, case
    ignored; no match or null gives ``''``."""
    low = F.lower(_col(c))
    expr = None
    for pattern, name in reversed(patterns):
        cond = low.contains(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit("")), F.lit(""))


def channel_type(
    source: ColumnOrName,
    online: Sequence[str] = rules.ONLINE_SOURCES,
    offline: Sequence[str] = rules.OFFLINE_SOURCES,
) -> Column:
    """``Online``, ``Offline`` or ``''`` for a source name."""
    s = _col(source)
    return (
        F.when(s.isin(*online), F.lit("Online"))
        .when(s.isin(*offline), F.lit("Offline"))
        .otherwise(F.lit(""))
    )


def _lookup(c: Column, table: Mapping[str, str]) -> Column:
    expr = None
    for code, text in table.items():
        expr = F.when(c == code, F.lit(text)) if expr is None else expr.when(c == code, F.lit(text))
    return expr


def salutation_text(c: ColumnOrName, table: Mapping[str, str] = rules.SALUTATIONS) -> Column:
    """Decoded salutation: leading zeros and one trailing ``.0`` removed, then looked up;
    unknown codes and null give ``''``."""
    code = F.regexp_replace(F.regexp_replace(_col(c).cast("string"), r"^0+", ""), r"\.0$", "")
    return F.coalesce(_lookup(code, table), F.lit(""))


def country_label(c: ColumnOrName, table: Mapping[str, str] = rules.COUNTRY_LABELS) -> Column:
    """Country label of a market code; unmapped codes pass through unchanged."""
    code = _col(c)
    return F.coalesce(_lookup(code, table), code)


def null_to_empty(c: ColumnOrName) -> Column:
    """The value as a string, with null turned into ``''``."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
