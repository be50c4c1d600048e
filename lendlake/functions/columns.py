"""Column expressions shared by the feature and report jobs (all JVM-side, no UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """A 1/0 int flag; a null condition gives 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def bool_flag(c: str | Column) -> Column:
    """A boolean column as 1/0; null gives 0."""
    return flag(col_(c))


def bool_int(c: str | Column) -> Column:
    """A boolean column as 1/0; null stays null."""
    return col_(c).cast("int")


def norm_text(c: str | Column) -> Column:
    """Trimmed and upper-cased text, for matching dirty category values."""
    return F.upper(F.trim(col_(c)))


def exact(c: str | Column) -> Column:
    """A value as decimal(24,4): quotients of two such values keep 14 decimal places."""
    return col_(c).cast("decimal(24,4)")


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in decimal arithmetic (14 decimal places); null when den is 0 or null."""
    return F.try_divide(exact(num), exact(den))


def pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den * 100 rounded half-up in exact decimal arithmetic; null when den is 0 or null."""
    return F.round(exact_ratio(num, den) * F.lit(100).cast("decimal(3,0)"), places).cast("double")


def ratio_round(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half-up in decimal arithmetic; null when den is 0 or null."""
    return F.round(exact_ratio(num, den), places).cast("double")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double half-up at ``places`` (rounding works on the decimal value)."""
    return F.round(col_(c).cast("decimal(38,12)"), places).cast("double")


def status_ladder(value: Column, steps: list[tuple[float, str]], otherwise: str, strict: bool = False) -> Column:
    """First label whose threshold the value reaches (``>=``, or ``>`` when strict)."""
    expr = None
    for threshold, label in steps:
        cond = value > F.lit(threshold) if strict else value >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def psi_status(psi: Column) -> Column:
    """Population stability status: STABLE below 0.10, MONITOR below 0.20, else RETRAIN."""
    return F.when(psi < 0.10, "STABLE").when(psi < 0.20, "MONITOR").otherwise("RETRAIN")


def psi_action(psi: Column) -> Column:
    """Action from PSI: RETRAIN above 0.20, MONITOR above 0.10, else NO_ACTION."""
    return F.when(psi > 0.20, "RETRAIN").when(psi > 0.10, "MONITOR").otherwise("NO_ACTION")


def validation_ks_status(ks: Column) -> Column:
    """KS status used when validating a model."""
    return status_ladder(ks, [(0.60, "EXCELLENT"), (0.40, "GOOD"), (0.20, "ACCEPTABLE")], "WEAK")


def monitoring_ks_status(ks: Column) -> Column:
    """KS status used by the monthly monitoring report."""
    return status_ladder(ks, [(0.40, "EXCELLENT"), (0.30, "GOOD"), (0.20, "ACCEPTABLE")], "POOR")


def bureau_score_band_text(score: Column) -> Column:
    """Five text bands of a bureau score; a null score falls in the lowest band."""
    return (
        F.when(score >= 750, "Prime (750+)")
        .when(score >= 700, "Near-Prime (700-749)")
        .when(score >= 650, "Subprime (650-699)")
        .when(score >= 600, "Deep-Subprime (600-649)")
        .otherwise("High-Risk (<600)")
    )


def bureau_score_band_num(score: Column) -> Column:
    """Band 1..5 of a bureau score on right-closed edges 0, 599, 649, 699, 749, 900; null outside."""
    return (
        F.when((score > 0) & (score <= 599), 1)
        .when((score > 599) & (score <= 649), 2)
        .when((score > 649) & (score <= 699), 3)
        .when((score > 699) & (score <= 749), 4)
        .when((score > 749) & (score <= 900), 5)
        .cast("int")
    )


def bureau_score_band_label(score: Column) -> Column:
    """Profile label of a bureau score on the same right-closed edges; null outside (0, 900]."""
    return (
        F.when((score > 0) & (score <= 599), "<600")
        .when((score > 599) & (score <= 649), "600-649")
        .when((score > 649) & (score <= 699), "650-699")
        .when((score > 699) & (score <= 749), "700-749")
        .when((score > 749) & (score <= 900), "750+")
    )


# Employment risk rank by employment type (1 = lowest risk); unknown or missing types rank 4.
EMPLOYMENT_RISK_RANK: dict[str, int] = {
    "Salaried - Government": 1,
    "Salaried - PSU": 1,
    "Salaried - MNC": 2,
    "Salaried - Private": 2,
    "Self Employed - Professional": 3,
    "Business - Proprietorship": 3,
    "Business - Partnership": 3,
    "Business - Private Limited": 3,
    "Business - LLP": 3,
    "Contract Employee": 4,
    "Freelancer": 5,
}
EMPLOYMENT_RISK_DEFAULT = 4


def employment_risk_rank(employment_type: Column) -> Column:
    """Rank from the employment type, trimmed and compared case-insensitively."""
    lookup = F.create_map(*[x for k, v in EMPLOYMENT_RISK_RANK.items() for x in (F.lit(k.upper()), F.lit(v))])
    return F.coalesce(lookup[norm_text(employment_type)], F.lit(EMPLOYMENT_RISK_DEFAULT)).cast("int")


# Patterns for the employment type in order of precedence, with the risk rank of the first match.
EMPLOYMENT_RISK_PATTERNS = [
    ("%Government%", 1),
    ("%PSU%", 1),
    ("%MNC%", 2),
    ("%Salaried%", 2),
    ("%Business%", 3),
    ("%Self%", 3),
    ("%Contract%", 4),
]
EMPLOYMENT_RISK_UNMATCHED = 5


def first_match(text: Column, patterns: Sequence[tuple[str, int]]) -> Column:
    """The first (pattern, rank) that ``text`` matches as a struct; null if none does or the text is null.

    ``%`` stands for any text, ``_`` for one character, line breaks included; all else, backslashes too, stands for itself."""
    found = [F.when(text.like(p.replace("\\", "\\\\")), F.struct(F.lit(p).alias("pattern"), F.lit(rank).cast("int").alias("rank"))) for p, rank in patterns]
    return F.coalesce(*found, F.lit(None).cast("struct<pattern: string, rank: int>"))


# Asset classes that count as non-performing.
NPA_CLASSES = ["NPA", "D1", "D2", "D3", "LOSS"]
