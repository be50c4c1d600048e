"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A good conversation is empty, or a system turn that may lack followed by pairs of a user and an assistant
turn.  The grammar of repairs is in Chomsky normal form: its nonterminals name what a span of turns
leads from and to (a pair of states), ``pq -> pr rq`` joins two neighbouring spans, and a single turn is kept, given
to another speaker or deleted.  Turns may be inserted everywhere; the closure of insertions is worked into the cell of
each turn.  A span's cell holds, for each nonterminal, the least (cost, audit), where the audit spells the edits.

Cells are combined bottom-up by span length: 1, 2, 4 and so on.  Since a nonterminal names both ends of its span,
a span's cell is the same wherever the span is split, and one split each is enough; a conversation takes time in
proportion to its turns.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import sha256

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: States between turns, and where a role's initial leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ["su", "ua", "au"]

Cell = dict[tuple[int, int], tuple[int, str]]


def least(choices: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for ends, value in choices:
        if ends not in cell or value < cell[ends]:
            cell[ends] = value
    return cell


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.  Cells of one span never differ only by a longer audit at one cost, so the least parts give the least whole."""
    return least([((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items() for (s, q), (b, y) in right.items() if r == s])


def insertions() -> Cell:
    """What any number of inserted turns leads to."""
    nothing = {(p, p): (0, "") for p in range(4)}
    one = least([*nothing.items(), *(((p, q), (INSERT, "I")) for role in ROLES for p, q in STEPS[role].items())])
    closure = nothing
    while (longer := join(closure, one)) != closure:
        closure = longer
    return closure


INSERTIONS = insertions()


@lru_cache
def turn_cell(code: str) -> Cell:
    """The cell of one turn: its role's initial, upper case if the text is cut off, or ``-`` if the turn must go."""
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if code != "-":
        extra = CUT_OFF if code.isupper() else 0
        edits += [(step, (extra, "K")) for step in STEPS.get(code.lower(), {}).items()]
        edits += [(step, (REROLE + extra, "R")) for role in ROLES for step in STEPS[role].items()]
    return join(join(INSERTIONS, least(edits)), INSERTIONS)


@lru_cache(4096)
def parse(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, the least audit on ties."""
    cells = [turn_cell(c) for c in codes]
    while len(cells) > 1:
        cells = [join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0][ends] for ends in ((START, START), (START, ASSISTANT)) if ends in cells[0]) if cells else (0, "")


def outcome(codes: str, audit: str) -> list[dict]:
    """The turns that stay: the number of the given turn, if any, and the new role, if any."""
    state, row, turns = START, 0, []
    for edit in audit:
        role = codes[row].lower() if edit == "K" else "a" if state == USER else "u"
        if edit != "D":
            turns.append({"row": None if edit == "I" else row, "role": None if edit == "K" else ROLES[role]})
            state = STEPS[role][state]
        row += edit != "I"
    return turns


REPAIR = "cost bigint, audit string, turns array<struct<row: int, role: string>>"


def repair(codes: pa.Array) -> pa.Array:
    rows = []
    for text in codes.to_pylist():
        cost, audit = parse(text)
        rows.append({"cost": cost, "audit": audit, "turns": outcome(text, audit)})
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))]))


def repaired(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (conv_id, turn, role, text; other columns are left out).

    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbours whose roles may not
    follow each other, ``gaps`` missing turn numbers.  ``repaired`` holds the turns after the cheapest repair, ``cost`` and ``audit`` tell what it did.

    Turns are taken by number, those without one first, and by role and text where numbers are equal.  A null role or text counts as one
    blank; rows without a ``conv_id`` form one conversation.  A conversation must fit in one row, as its repaired text does; Python gets only one letter for each turn."""
    blank_or = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    turns = rows.select("conv_id", "turn", blank_or("role"), blank_or("text")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    marked = turns.withColumn("again", again).withColumn("fault", fault)
    grouped = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "again", code.alias("code"), initial.alias("initial")))).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind) for kind in ("blank", "duplicate", "truncated")))
    n = F.size("turns")
    pairs = F.zip_with(F.slice("turns", F.lit(1), n - 1), F.slice("turns", F.lit(2), n), lambda x, y: F.when(y.isNotNull(), F.concat(x["initial"], y["initial"])))
    made = grouped.withColumn("repair", F.arrow_udf(repair, REPAIR)(F.array_join(F.col("turns.code"), "")))
    given = lambda x, name: F.get("turns", x["row"])[name]
    return made.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda x: ~x.isin(LEGAL_PAIRS))).cast("long").alias("illegal"), "repair.cost", "repair.audit",
        F.transform("repair.turns", lambda x: F.struct(F.coalesce(x["role"], given(x, "role")).alias("role"), F.coalesce(given(x, "text"), F.lit("")).alias("text"))).alias("repaired"))


def transcript_digest(turns: Column) -> Column:
    """Digest of a conversation written as one ``role:text`` per turn, joined by line breaks."""
    return sha256(F.array_join(F.transform(turns, lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n"))
