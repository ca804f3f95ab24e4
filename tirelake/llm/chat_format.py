"""Write conversations of different layouts in one chat template, and read them back.

Records name their fields in many ways: a list of messages, a prompt with a response, an
instruction with an input and an output. The paths of a record's filled fields, hashed,
are its fingerprint, and that selects the mapping to canonical turns.

The template marks turns with ``<turn>``, ``<text>`` and ``</turn>``. Inside roles and texts
``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;``, so no text can imitate a mark and the
original can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINED_ROLE = "assistant"
_OPEN, _TEXT, _CLOSE = "<turn>", "<text>", "</turn>"


@dataclass(frozen=True)
class Layout:
    """Which fields a record fills, and where its turns are.

    Either ``messages`` names an array and its fields for role and text, or ``turns`` lists
    roles with the fields that make up their text, joined by a blank line.
    """

    messages: tuple[str, str, str] | None = None
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            array, *fields = self.messages
            return sorted(f"{array}[].{field}" for field in fields)
        return sorted(field for _, fields in self.turns for field in fields)


LAYOUTS = (
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value")),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)


def _leaves(kind: T.DataType, value: Column, path: str) -> list[tuple[str, Column]]:
    """Paths of the fields below a value, each with whether the record fills it."""
    if isinstance(kind, T.StructType):
        return [leaf for f in kind for leaf in _leaves(f.dataType, value.getField(f.name), f"{path}.{f.name}")]
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return [(f"{path}[].{f.name}", value.isNotNull()) for f in kind.elementType]
    return [(path, value.isNotNull())]


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the sorted paths of the fields that a record fills.

    Only top-level fields that some layout uses count, so ids and other columns don't matter.
    """
    used = {path.split("[")[0].split(".")[0] for layout in layouts for path in layout.paths()}
    leaves = sorted((leaf for f in records.schema if f.name in used
                     for leaf in _leaves(f.dataType, F.col(f"`{f.name}`"), f.name)), key=lambda leaf: leaf[0])
    return F.xxhash64(F.concat_ws("\n", *[F.when(filled, F.lit(path)) for path, filled in leaves]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _message_turns(array: str, role: str, text: str) -> Column:
    return F.transform(array, lambda message: _turn(message.getField(role), message.getField(text)))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a record as an array of ``role, text``; null if no layout has its fingerprint."""
    own, turns = fingerprint(records, layouts), None
    for layout in layouts:
        names = [path.split("[")[0] for path in layout.paths()]
        if not set(names) <= set(records.columns):
            continue
        if layout.messages:
            found = _message_turns(*layout.messages)
        else:
            found = F.array(*[_turn(F.lit(role), F.concat_ws("\n\n", *fields)) for role, fields in layout.turns])
        mapped = own == F.xxhash64(F.lit("\n".join(layout.paths())))
        turns = F.when(mapped, found) if turns is None else turns.when(mapped, found)
    return F.lit(None).cast("array<struct<role:string,text:string>>") if turns is None else turns


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to the records, in place of columns of these names.

    ``loss_spans`` are the code points [start, end) of ``formatted`` that hold the trained
    role's texts. Null roles and texts are empty, a conversation without turns gives an empty
    text, and a record of unknown layout gives null in both.
    """
    turns = canonical_turns(records, layouts)
    heads = F.transform("turns", lambda t: F.concat(F.lit(_OPEN), escape(t.role), F.lit(_TEXT)))
    pieces = F.transform("turns", lambda t: F.struct(
        (t.role == TRAINED_ROLE).alias("trained"),
        F.length(F.concat(F.lit(_OPEN), escape(t.role), F.lit(_TEXT))).alias("before"), F.length(escape(t.text)).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(state: Column, piece: Column) -> Column:
        first = state.at + piece.before
        span = F.array(F.struct(first.alias("start"), (first + piece.own).alias("end")))
        return F.struct((first + piece.own + len(_CLOSE)).alias("at"),
                        F.when(piece.trained, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    written = F.array_join(F.transform(F.arrays_zip(heads.alias("head"), F.col("turns").alias("turn")),
                                       lambda z: F.concat(z.head, escape(z.turn.text), F.lit(_CLOSE))), "")
    kept = [F.col(f"`{c}`") for c in records.columns if c not in ("formatted", "loss_spans")]
    packed = records.select(F.struct(*kept).alias("record"), turns.alias("turns"))
    return packed.select("record.*", written.alias("formatted"), F.aggregate(pieces, start, place).spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted conversation holds, as an array of ``role, text``."""
    parts = F.split(formatted, _CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(_OPEN) + 1, 1 << 30), _TEXT, 1)).alias("role"),
        unescape(F.substring_index(part, _TEXT, -1)).alias("text")))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return unescape(F.array_join(F.transform(loss_spans, lambda s: F.substring(formatted, s.start + 1, s.end - s.start)), ""))


def conversations_to_records(rows: DataFrame) -> DataFrame:
    """One record for each ``conv_id`` with its rows as ``messages``, by turn.

    Rows of equal turn are ordered by role and text, and repeated rows stay. A null
    ``conv_id`` is one conversation.
    """
    turn = F.struct("turn", "role", "text")
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(
        t.role.alias("role"), t.text.alias("content"))).alias("messages"))
