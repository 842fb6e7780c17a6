"""Bring chat records of many layouts into one training format.

A layout is declared by the nested fields it reads.  The hash of those field
paths is its fingerprint, and a table or a JSON record takes the layout whose
fingerprint its own paths reproduce.  All steps are Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.prefilter import free_name

TURNS = "array<struct<role:string,text:string>>"
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: Sequence[str]) -> str:
    """Hash of a set of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """How one kind of record becomes turns.

    ``messages`` names a list field with its role and text fields.
    ``sections`` pairs a role with the plain fields that make up its text.
    ``row`` names the conversation, order, role and text columns of tables
    that hold one turn in each row.
    """

    name: str
    messages: tuple[str, str, str] | None = None
    sections: tuple[tuple[str, tuple[str, ...]], ...] = ()
    row: tuple[str, str, str, str] | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        if self.messages:
            items, role, text = self.messages
            return (f"{items}[].{role}", f"{items}[].{text}")
        return self.row or tuple(f for _, fields in self.sections for f in fields)


LAYOUTS = (
    Layout("turn rows", row=("conv_id", "turn", "role", "text")),
    Layout("messages", messages=("messages", "role", "content")),
    Layout("conversations", messages=("conversations", "from", "value")),
    Layout("instruction with input", sections=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", sections=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("prompt and response", sections=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt and completion", sections=(("user", ("prompt",)), ("assistant", ("completion",)))),
)


@dataclass(frozen=True)
class Template:
    """Marks around turns, and the control strings that texts may not contain."""

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = field(default=("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>"))

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.others)

    def _patterns(self) -> tuple[str, str]:
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        rest = "|".join(rf"\Q{c[1:]}\E" for c in self.controls)
        return f"([{first}])", rf"(?=\\*(?:{rest}))"

    def escape(self, text: Column) -> Column:
        """Put one more backslash inside each control string of ``text``."""
        first, rest = self._patterns()
        return F.regexp_replace(text, first + rest, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Take back what ``escape`` put in."""
        first, rest = self._patterns()
        return F.regexp_replace(text, first + r"\\" + rest, "$1")


def schema_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Nested field paths of a schema; list items are marked by ``[]``."""
    paths = []
    for item in schema.fields:
        path, kind = prefix + item.name, item.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        paths += schema_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return paths


def choose_layout(paths: Sequence[str], layouts: Sequence[Layout] = LAYOUTS) -> Layout | None:
    """The first layout whose fingerprint ``paths`` reproduce; other paths are ignored."""
    for layout in layouts:
        if fingerprint([p for p in paths if p in layout.paths]) == fingerprint(layout.paths):
            return layout
    return None


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _known_role(role: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.coalesce(names[F.lower(role)], _text(role))


def _section_turns(layout: Layout, value) -> Column:
    def joined(names: tuple[str, ...]) -> Column:
        parts = F.filter(F.array(*(_text(value(n)) for n in names)), lambda t: t != "")
        return F.array_join(parts, "\n\n")

    return F.array(*(
        F.struct(F.lit(role).alias("role"), joined(names).alias("text")) for role, names in layout.sections
    ))


def canonical_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Turns of a table whose schema has one of the ``layouts``.

    A table with one turn in each row gives one row per conversation
    (``conv_id``, ``turns``).  Turns go by their order column, nulls first, and
    ties by role and text; repeated rows stay.  Any other table keeps its rows
    and gains ``turns``.  Null roles and texts count as empty.  A table that
    fits no layout raises ValueError.
    """
    layout = choose_layout(schema_paths(df.schema), layouts)
    if layout is None:
        raise ValueError(f"no chat layout has the fields {', '.join(schema_paths(df.schema))}")
    if layout.row:
        conversation, turn, role, text = layout.row
        one = F.struct(F.col(turn).alias("turn"), _text(F.col(role)).alias("role"), _text(F.col(text)).alias("text"))
        grouped = df.groupBy(F.col(conversation).alias("conv_id")).agg(F.array_sort(F.collect_list(one)).alias("turns"))
        return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))
    if layout.messages:
        items, role, text = layout.messages
        turns = _message_turns(F.col(items), role, text)
        return df.withColumn("turns", F.coalesce(turns, F.array().cast(TURNS)))
    return df.withColumn("turns", _section_turns(layout, F.col))


def _message_turns(items: Column, role: str, text: str) -> Column:
    return F.transform(items, lambda m: F.struct(
        _known_role(m[role]).alias("role"), _text(m[text]).alias("text")))


def _item_paths(record: Column, name: str) -> Column:
    """Paths of the fields that any item of a list has."""
    items = F.from_json(F.get_json_object(record, f"$.{name}"), "array<string>")
    keys = F.flatten(F.transform(items, lambda item: F.coalesce(F.json_object_keys(item), F.array().cast("array<string>"))))
    return F.transform(F.array_distinct(keys), lambda k: F.concat(F.lit(f"{name}[]."), k))


def _record_paths(record: Column, layouts: Sequence[Layout]) -> Column:
    """Field paths of a JSON record, inside the list fields that layouts name too."""
    lists = sorted({layout.messages[0] for layout in layouts if layout.messages})
    nested = [_item_paths(record, name) for name in lists]
    none = F.array().cast("array<string>")
    return F.concat(*(F.coalesce(p, none) for p in (F.json_object_keys(record), *nested)))


def turns_of_records(df: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``df`` with ``layout`` and ``turns`` of the JSON text in column ``record``.

    Records of different layouts may be mixed.  A record that is null, broken
    or fits no layout gets a null layout and null turns.
    """
    usable = [layout for layout in layouts if not layout.row]
    paths = free_name(df, "paths")
    found = df.withColumn(paths, _record_paths(F.col(record), usable))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(usable):
        own = F.array_intersect(paths, F.array(*map(F.lit, layout.paths)))
        fits = F.sha2(F.array_join(F.array_sort(own), "\n"), 256) == fingerprint(layout.paths)
        if layout.messages:
            items, role, text = layout.messages
            parsed = F.from_json(F.get_json_object(record, f"$.{items}"), f"array<struct<`{role}`:string,`{text}`:string>>")
            made = _message_turns(parsed, role, text)
        else:
            made = _section_turns(layout, lambda n: F.get_json_object(record, f"$.{n}"))
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, made).otherwise(turns)
    return found.withColumns({"layout": name, "turns": turns}).drop(paths)


def format_turns(df: DataFrame, template: Template = Template(), learned: str = "assistant") -> DataFrame:
    """``df`` with ``formatted`` and ``loss_spans`` in place of ``turns``.

    ``formatted`` holds every turn as start mark, role, middle mark, text and
    end mark, with control strings inside roles and texts escaped.
    ``loss_spans`` lists the code point offset and length of each text of the
    ``learned`` role in it.  No turns give an empty text.
    """
    escaped = df.withColumn("turns", F.transform("turns", lambda t: F.struct(
        template.escape(t["role"]).alias("role"),
        template.escape(t["text"]).alias("text"),
        (t["role"] == learned).alias("learned"),
    )))
    around = len(template.start) + len(template.middle)

    def step(state: Column, turn: Column) -> Column:
        at = state["at"] + around + F.length(turn["role"])
        size = F.length(turn["text"])
        span = F.array(F.struct(at.alias("start"), size.alias("length")))
        return F.struct(
            (at + size + len(template.end)).alias("at"),
            F.when(turn["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return escaped.withColumns({
        "formatted": F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(template.start), t["role"], F.lit(template.middle), t["text"], F.lit(template.end))), ""),
        "loss_spans": F.aggregate("turns", begin, step, lambda s: s["spans"]),
    }).drop("turns")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns that a formatted text holds, unescaped."""
    ended = F.split(formatted, rf"\Q{template.end}\E", -1)
    turns = F.slice(ended, 1, F.greatest(F.size(ended) - 1, F.lit(0)))
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(template.start) + 1)), rf"\Q{template.middle}\E", -1))
    return F.transform(halves, lambda h: F.struct(
        template.unescape(h[0]).alias("role"), template.unescape(h[1]).alias("text")))


def format_digests(turn_rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations and digest what their formatted texts hold.

    Turns and learned texts are read back from the output, so the digests
    prove that formatting loses and mixes up nothing.
    """
    formatted = format_turns(canonical_turns(turn_rows), template)
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: template.unescape(
            F.substr(F.col("formatted"), s["start"] + 1, s["length"]))), "").alias("learned"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
