"""Quality rules with a ledger of failure bits.

``ledger`` evaluates every rule once per document and stores its measurements together with one
bit per failed rule.  A policy is a named, versioned set of rules: ``apply_policy`` tests the
stored bits against its mask, and ``ablation`` reads from the same bits, aggregated per distinct
bit pattern, how many documents each rule alone keeps out.  Changing a policy never re-reads text.

All expressions are Spark's own.  Null and empty texts have no words and fail ``few_words``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, text_or_empty

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits, as SQL over the measurements; true is a failure.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ("few_words", "repeated_words")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_capitals")


@dataclass(frozen=True)
class Policy:
    """A set of enforced rules under a name and version."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        order = list(RULES)
        return sum(1 << order.index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", 1, BASE)
CORPUS_POLICY = Policy("corpus", 1, tuple(RULES))


def n_of(characters: str) -> Column:
    """How often any of ``characters`` occurs in the text."""
    return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")


def measured(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` and the measurements of its whole texts."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    step = docs.select(F.struct(*columns).alias("row"), text_or_empty().alias("text"))
    step = step.select("row", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    step = step.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        n_of(SYMBOLS).alias("n_symbols"),
        n_of("!").alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<long>")).alias("windows"),
    )
    # Only texts that repeat a window go on to the sort that finds which words repeated windows cover.
    pairs = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    step = step.withColumn("pairs", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs)).drop("windows")
    twice = F.filter("pairs", lambda x, i: (F.get("pairs", i - 1)["hash"] == x["hash"]) | (F.get("pairs", i + 1)["hash"] == x["hash"]))
    step = step.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("pairs")
    covered = F.aggregate(
        F.transform("starts", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x,
    )
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return step.select("row", *MEASURES)


def ledger(docs: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The struct ``row`` of ``columns``, every measurement, and ``failed``: bit n for rule n."""
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)) for n, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # The condition always holds.  As it isn't deterministic, a filter on the bits stays behind this
    # step; pushed in front of it, the filter would hold every measurement's expression many times.
    return measured(docs, columns).withColumn("failed", F.when(F.spark_partition_id() >= 0, failed.cast("long")))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails a rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def apply_policy(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with the verdict ``kept`` and the policy's name and version."""
    return ledger_rows.withColumns({"kept": ~fails(policy), "policy": F.lit(f"{policy.name}-{policy.version}")})


def ablation(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule keeps out.

    Rows are first counted per distinct bit pattern, so at most 2 to the number of rules go on."""
    patterns = ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    bits = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", 0, (rule,)).mask).cast("long").alias("bit")) for rule in policy.rules)))
    each = patterns.select("failed", "count", bits.alias("r")).select("failed", "count", "r.*")
    number = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias
    return each.groupBy("rule").agg(
        number(F.col("failed").bitwiseAND(F.col("bit")) != 0)("failed_docs"),
        number(F.col("failed") == F.col("bit"))("only_this_rule"),
    )
