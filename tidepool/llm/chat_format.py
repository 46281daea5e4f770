"""Formats chats of many layouts with one template, and reads them back.

Datasets keep conversations in different columns: a prompt and its completion, an instruction
with an input, or an array of messages. The field paths that a row fills, hashed, are the
fingerprint of its layout, which selects the mapping to plain turns of a role and a text.

The template writes every turn as `<|im_start|>role`, a line feed, the text and `<|im_end|>`
with a line feed. So that texts can say anything, a backslash is put after the `<` of every
`<|` in them, and one more where there are some already; reading a chat back removes it again.

A null role or text counts as empty. Rows whose layout isn't known have no turns, and are
formatted as an empty text. Columns that no mapping names are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths and how they map to turns: either pairs of a role and the columns that its text
    joins, or an array of messages with its fields for role and text and names for roles."""

    paths: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("prompt", "response"), (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("instruction", "output"), (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("instruction", "input", "output"), (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("messages[].role", "messages[].content"), messages=("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), messages=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
)


def field_paths(schema: StructType) -> dict[str, tuple[str, ...]]:
    """The paths that each column of a table fills when it isn't null."""
    def below(name: str, kind) -> tuple[str, ...]:
        if isinstance(kind, ArrayType):
            return below(f"{name}[]", kind.elementType)
        if isinstance(kind, StructType):
            return tuple(p for f in kind for p in below(f"{name}.{f.name}", f.dataType))
        return (name,)

    return {f.name: below(f.name, f.dataType) for f in schema}


def _hash(paths: tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def fingerprint(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The hash of the field paths that a row fills, of those that any layout knows."""
    known = {p for layout in layouts for p in layout.paths}
    filled = [(p, name) for name, paths in field_paths(schema).items() for p in paths if p in known]
    return F.xxhash64(F.array_join(F.array_compact(F.array(*(F.when(F.col(f"`{name}`").isNotNull(), F.lit(p)) for p, name in sorted(filled)))), "\n")) if filled else F.lit(0).cast("long")


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _turns(layout: Layout) -> Column:
    if layout.messages:
        column, role, text = layout.messages

        def turn(m: Column) -> Column:
            name = _text(m[role])
            for theirs, ours in layout.roles:
                name = F.when(m[role] == theirs, F.lit(ours)).otherwise(name)
            return F.struct(name.alias("role"), _text(m[text]).alias("text"))

        return F.transform(F.col(column), turn)
    return F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *columns).alias("text")) for role, columns in layout.turns))


def canonical_turns(rows: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds `turns`, an array of (role, text), by the mapping that fits each row's layout."""
    present = {p for paths in field_paths(rows.schema).values() for p in paths}
    chosen = F.array().cast(TURNS)
    print_ = fingerprint(rows.schema, layouts)
    for layout in layouts:
        if present.issuperset(layout.paths):
            chosen = F.when(print_ == _hash(layout.paths), _turns(layout).cast(TURNS)).otherwise(chosen)
    return rows.withColumn("turns", chosen)


def gather_messages(rows: DataFrame) -> DataFrame:
    """Turns a table with a row per turn (conv_id, turn, role, text) into one with an array of
    messages per conversation, in order of turn; rows with the same turn follow by role and text."""
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), _text(F.col("role")).alias("role"), _text(F.col("text")).alias("content"))))
    return rows.groupBy("conv_id").agg(ordered.alias("_rows")).select("conv_id", F.transform("_rows", lambda r: F.struct(r["role"].alias("role"), r["content"].alias("content"))).alias("messages"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Replaces `turns` by `formatted`, the chat as one text, and `loss_spans`, where in it (start
    and length, in characters) the texts of the trained role stand."""
    head = lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    written = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained")))
    tail = len(END) + 1
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        start, size = done["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + tail).alias("at"), F.when(t["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    parts = rows.withColumn("_parts", written)
    return parts.select(
        *(c for c in rows.columns if c not in ("turns", "formatted", "loss_spans")),
        F.array_join(F.transform("_parts", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "").alias("formatted"),
        F.aggregate("_parts", none, add, lambda done: done["spans"]).alias("loss_spans"),
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Reads formatted chats back: adds `turns`, and `trained_texts`, the texts under the loss spans."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        name = unescape(F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(LINE), F.lit("\n")))
        return F.struct(name.alias("role"), unescape(text).alias("text"))

    parts = F.split("formatted", r"<\|im_end\|>\n", -1)
    return chats.withColumn("turns", F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)).withColumn(
        "trained_texts", F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sums up parsed chats: conv_id, n_turns, a digest of all roles and texts, and the length and
    digest of the text to train on, with the length of the formatted chat."""
    trained = F.array_join("trained_texts", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
