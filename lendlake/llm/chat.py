"""Chat formatting of records in many layouts.

Training conversations arrive as prompt/completion pairs, instructions with inputs, or lists of
messages under various names.  Each record is a VARIANT; the nested field paths of its own
schema, hashed, are its fingerprint, and the fingerprint selects a declarative mapping into
canonical turns (role, text).  ``format_turns`` then writes the turns in a marked template with a
loss mask over the assistant's texts, and ``read_turns`` reads them back.

Control strings inside texts are escaped by one backslash behind the ``<`` of every ``<|``, which
``unescaped`` takes away again; roles are URL-encoded, so no role can hold a marker or line end.
Null texts and roles count as empty.  Records of an unknown layout keep their row with null turns.
All expressions are Spark's own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"
#: Role names of other layouts and their canonical form; others stay as they are.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
SCALARS = r"(?<=: |ARRAY<)(STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|VOID|BINARY|DATE|TIMESTAMP(_NTZ)?|DECIMAL\(\d+,\d+\))(?=[,>])"


@dataclass(frozen=True)
class Layout:
    """Field paths as the fingerprint sees them, and where each turn's role and text lie.

    ``messages`` names a list with its role and text fields; otherwise ``fields`` lists pairs of
    a fixed role and the top-level fields whose texts, joined by a blank line, are that turn."""

    name: str
    paths: str
    messages: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()


def listed(name: str, role: str, text: str) -> Layout:
    inner = ", ".join(f"{x}: " for x in sorted((role, text)))
    return Layout(f"{name}/{role}/{text}", f"OBJECT<{name}: ARRAY<OBJECT<{inner}>>>", messages=(name, role, text))


def flat(**fields: tuple[str, ...]) -> Layout:
    names = sorted(x for group in fields.values() for x in group)
    return Layout("/".join(names), f"OBJECT<{', '.join(f'{x}: ' for x in names)}>", fields=tuple(fields.items()))


LAYOUTS = (
    listed("messages", "role", "content"),
    listed("messages", "role", "text"),
    listed("conversations", "from", "value"),
    flat(user=("prompt",), assistant=("completion",)),
    flat(user=("prompt",), assistant=("response",)),
    flat(user=("question",), assistant=("answer",)),
    flat(user=("instruction",), assistant=("output",)),
    flat(user=("instruction", "input"), assistant=("output",)),
    flat(system=("system",), user=("prompt",), assistant=("response",)),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT; the types of its values don't matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALARS, ""))


def mapped(record: Column, layout: Layout) -> Column:
    """The canonical turns of a record that has ``layout``."""
    if layout.messages:
        name, role, text = layout.messages
        items = F.try_variant_get(record, f"$.{name}", f"array<struct<`{role}` string, `{text}` string>>")
        canonical = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        return F.transform(items, lambda x: F.struct(
            F.coalesce(canonical[x[role]], x[role], F.lit("")).alias("role"), F.coalesce(x[text], F.lit("")).alias("text")))
    return F.array(*(
        F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *(
            F.nullif(F.try_variant_get(record, f"$.{x}", "string"), F.lit("")) for x in names)).alias("text"))
        for role, names in layout.fields))


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` (its name, null if unknown) and ``turns`` in place of ``record``."""
    marked = records.withColumn("layout", fingerprint(F.col(record)))
    turns, name = F.lit(None).cast(TURNS), F.lit(None).cast("string")
    for layout in layouts:
        found = F.col("layout") == F.xxhash64(F.lit(layout.paths))
        turns = F.when(found, mapped(F.col(record), layout).cast(TURNS)).otherwise(turns)
        name = F.when(found, F.lit(layout.name)).otherwise(name)
    return marked.withColumns({"turns": turns, "layout": name}).drop(record)


def turn_rows_to_records(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from rows by ``turn``, as a list of messages.

    Rows with equal turn numbers are ordered by role, then text.  Other columns are left out."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    messages = F.transform("rows", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    return grouped.select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(chats: DataFrame) -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_spans`` in place of ``turns``.

    ``loss_spans`` (start, length; code points from 0) covers the escaped text of each assistant
    turn, without its markers."""
    parts = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(START), F.url_encode(x["role"]), F.lit("\n")).alias("head"),
        escaped(x["text"]).alias("body"), (x["role"] == "assistant").alias("loss")))
    tail = f"{END}\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin, length = state["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.struct(begin.alias("start"), length.alias("length"))
        spans = F.when(part["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((begin + length + len(tail)).alias("at"), spans.alias("spans"))

    made = chats.withColumn("parts", parts)
    text = F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(tail))), "")
    return made.withColumns({"formatted": text, "loss_spans": F.aggregate("parts", start, add, lambda x: x["spans"])}).drop("parts", "turns")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(pieces, lambda x: F.struct(
        F.url_decode(F.substring_index(x, "\n", 1)).alias("role"),
        unescaped(F.regexp_extract(x, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda x: unescaped(F.substring(formatted, x["start"] + 1, x["length"]))), "")
