"""Probability-of-default to score scaling and the policy risk bands, as column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Score scaling of the credit policy: base score, points to double the odds, base odds.
BASE_SCORE = 800.0
POINTS_TO_DOUBLE_ODDS = 20.0
BASE_ODDS = 50.0
PD_FLOOR = 1e-6
SCORE_MIN = 200.0
SCORE_MAX = 900.0


@dataclass(frozen=True)
class Band:
    band: str
    min_score: int
    max_score: int
    risk_category: str
    recommendation: str
    max_ltv: float
    max_foir: float


# Policy band table: band, min score, max score, risk category, recommended action, LTV cap, FOIR cap.
BANDS: tuple[Band, ...] = (
    Band("A1", 750, 900, "Very Low Risk", "Auto Approve", 0.90, 0.65),
    Band("A2", 700, 749, "Low Risk", "Approve with Standard Terms", 0.85, 0.60),
    Band("B1", 650, 699, "Moderate Risk", "Approve with Enhanced Scrutiny", 0.80, 0.55),
    Band("B2", 600, 649, "Elevated Risk", "Credit Committee Review", 0.75, 0.50),
    Band("C", 550, 599, "High Risk", "Reject or Require Additional Collateral", 0.65, 0.45),
    Band("D", 200, 549, "Very High Risk", "Decline", 0.00, 0.00),
)
FALLBACK_BAND = "D"
BAND_ORDER = [b.band for b in BANDS]


def pd_to_score(pd_col: Column) -> Column:
    """Score = base + pdo/ln2 * (ln base_odds + ln((1-p)/p)), p clamped, score clamped and rounded to 0.1.

    A null probability gives a null score.
    """
    p = F.when(pd_col < PD_FLOOR, F.lit(PD_FLOOR)).when(pd_col > 1 - PD_FLOOR, F.lit(1 - PD_FLOOR)).otherwise(pd_col)
    factor = POINTS_TO_DOUBLE_ODDS / math.log(2.0)
    raw = F.lit(BASE_SCORE) + F.lit(factor) * (F.lit(math.log(BASE_ODDS)) + F.log((F.lit(1.0) - p) / p))
    clamped = F.when(raw < SCORE_MIN, F.lit(SCORE_MIN)).when(raw > SCORE_MAX, F.lit(SCORE_MAX)).otherwise(raw)
    return F.when(pd_col.isNull(), F.lit(None).cast("double")).otherwise(F.round(clamped, 1))


def band_strict(score: Column) -> Column:
    """First band, in table order, with min <= score <= max; a score in no band (e.g. 749.5) or null is D."""
    expr = None
    for b in BANDS:
        cond = (score >= b.min_score) & (score <= b.max_score)
        expr = F.when(cond, b.band) if expr is None else expr.when(cond, b.band)
    return expr.otherwise(FALLBACK_BAND)


def band_contiguous(score: Column) -> Column:
    """The band with the greatest min_score <= score, so bands leave no gaps; below 200 or null is D."""
    expr = None
    for b in sorted(BANDS, key=lambda x: -x.min_score):
        cond = score >= b.min_score
        expr = F.when(cond, b.band) if expr is None else expr.when(cond, b.band)
    return expr.otherwise(FALLBACK_BAND)


def _band_attr(band: Column, attr: str, cast: str) -> Column:
    expr = None
    for b in BANDS:
        value = F.lit(getattr(b, attr))
        expr = F.when(band == b.band, value) if expr is None else expr.when(band == b.band, value)
    return expr.cast(cast)


def band_attributes(band: Column) -> list[Column]:
    """risk_category, recommendation, max_ltv, max_foir of a band column."""
    return [
        _band_attr(band, "risk_category", "string").alias("risk_category"),
        _band_attr(band, "recommendation", "string").alias("recommendation"),
        _band_attr(band, "max_ltv", "double").alias("max_ltv"),
        _band_attr(band, "max_foir", "double").alias("max_foir"),
    ]


def band_rank(band: Column) -> Column:
    """Policy order of a band (A1 = 1 ... D = 6)."""
    return F.array_position(F.array(*[F.lit(b) for b in BAND_ORDER]), band).cast("int")


def band_table(spark: SparkSession) -> DataFrame:
    """The six-row band table as a DataFrame (fixed size, safe to broadcast)."""
    rows = [(b.band, b.min_score, b.max_score, b.risk_category, b.recommendation, b.max_ltv, b.max_foir) for b in BANDS]
    return spark.createDataFrame(
        rows,
        "band string, min_score int, max_score int, risk_category string, recommendation string, "
        "max_ltv double, max_foir double",
    )
