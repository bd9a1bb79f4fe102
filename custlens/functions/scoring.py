"""Score and segment expressions of the RFM model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted(older, recent, weight: str = "0.5", dtype: str = "bigint") -> Column:
    """``weight * older + recent`` rounded half to even to a whole number.

    The weight is a decimal literal, so money stays exact and the rounding of ``x.5``
    goes to the even neighbour as in Python's ``round``.
    """
    w = F.lit(weight).cast("decimal(3,2)")
    return F.bround(_col(older) * w + _col(recent), 0).cast(dtype)


def bin_score(value, bins: rules.Bins) -> Column:
    """The score of ``value`` under fixed edges; the outer bins are open-ended."""
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for edge, label in zip(bins.edges, bins.labels):
        cond = (v < edge) if bins.closed == "left" else (v <= edge)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(bins.labels[-1])).cast("int")


def mf_score(m, f) -> Column:
    """Mean of the monetary and frequency scores, rounded half to even."""
    return F.bround((_col(m) + _col(f)).cast("decimal(10,1)") * F.lit(0.5).cast("decimal(2,1)"), 0).cast("int")


def rfm_segment(
    mf,
    r,
    monetary,
    segment_rules: Sequence = rules.SEGMENT_RULES,
    prospect: str = rules.PROSPECT_SEGMENT,
    unknown: str = rules.UNKNOWN_SEGMENT,
    unclassified: str = rules.UNCLASSIFIED_SEGMENT,
) -> Column:
    """Rule-based segment: a lifetime ``monetary`` of 0 makes a prospect; otherwise the first
    rule whose MF and R scores match, ``unknown`` for a null score."""
    mf_c, r_c, m_c = _col(mf), _col(r), _col(monetary)
    expr = F.when(m_c == 0, F.lit(prospect)).when(mf_c.isNull() | r_c.isNull(), F.lit(unknown))
    for mfs, rs, name in segment_rules:
        expr = expr.when(mf_c.isin(*mfs) & r_c.isin(*rs), F.lit(name))
    return expr.otherwise(F.lit(unclassified))


def simple_segment(r, f, m, labels: Sequence[str] = rules.SIMPLE_SEGMENTS) -> Column:
    """The six-label segmentation on (r, f, m) scores, first match wins."""
    r, f, m = _col(r), _col(f), _col(m)
    champions, loyal, potential, new, at_risk, lost = labels
    return (
        F.when(r.isNull() | f.isNull() | m.isNull(), F.lit("Unknown"))
        .when((r >= 4) & (f >= 4) & (m >= 4), F.lit(champions))
        .when((r >= 3) & (f >= 3) & (m >= 3), F.lit(loyal))
        .when((r >= 2) & (f >= 2), F.lit(potential))
        .when((r >= 3) & (f <= 2), F.lit(new))
        .when((r <= 2) & (f >= 3), F.lit(at_risk))
        .otherwise(F.lit(lost))
    )
