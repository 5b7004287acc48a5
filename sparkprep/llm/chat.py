"""Chat formatting with a black-box template, and the spans that training learns from.

A template is any function from a list of turns to one string.  Successive
prefixes of a conversation are rendered and compared, which shows where each
turn begins and ends in the output and whether the template rewrites earlier
turns.  Rendering a turn with two other texts shows where its text lies within
its span, so no knowledge of the template's markers is needed.

Turns are ordered by turn number, nulls first, then role and text.  A null role
or text is empty.  Repeated rows are turns of their own.  Nothing tells which
rows without a conversation id belong together, so each is a conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Conversations that a task holds in rendered form at once.
AT_ONCE = 100
FORMATTED = [("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             ("rewrites_history", pa.bool_())]

_CONTROL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*): ([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)


@lru_cache(maxsize=1024)
def escape(text: str) -> str:
    """Put a backslash before each character that a marker could begin with."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text</turn>`` per turn, with markers inside texts escaped."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` has written."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Rendered(NamedTuple):
    """A rendered conversation; spans are [start, end) of each turn's text in it.

    ``rewrites_history`` tells that a later turn changed what stood before; spans are then empty.
    """

    formatted: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def render(turns: list[Turn], template: Template = marked_turns) -> Rendered:
    """Render ``turns`` and locate each turn's text in the output."""
    spans, before = [], ""
    for k, (role, text) in enumerate(turns):
        output, *probes = (template([*turns[:k], (role, t)]) for t in (text, "a", "b"))
        if not all(x.startswith(before) for x in (output, *probes)):
            return Rendered(template(turns), [], True)
        start = len(os.path.commonprefix([p[len(before):] for p in probes])) + len(before)
        spans.append((start, len(output) - (len(probes[0]) - start - 1)))
        before = output
    return Rendered(before, spans, False)


def format_conversations(rows: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, formatted, loss_spans (array of start and end, for the turns whose role is ``learn_from``)
    and rewrites_history.
    """
    turn = F.struct(F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                out = batch.slice(start, AT_ONCE).to_pylist()
                for conversation in out:
                    pairs = [(t["role"], t["text"]) for t in conversation.pop("turns")]
                    r = render(pairs, template)
                    loss = [{"start": a, "end": b} for (role, _), (a, b) in zip(pairs, r.spans) if role == learn_from]
                    conversation.update(formatted=r.formatted, loss_spans=loss, rewrites_history=r.rewrites_history)
                yield pa.RecordBatch.from_pylist(out, pa.schema([batch.schema.field("conv_id"), *FORMATTED]))

    known = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    single = rows.where("conv_id is null").select("conv_id", F.array(turn).alias("turns"))
    # A map over batches renders each conversation once, whichever of its columns are read later; a column function
    # would be repeated for each of them.
    return known.unionByName(single).mapInArrow(
        rendered, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, formatted string, "
                  "loss_spans array<struct<start:int,end:int>>, rewrites_history boolean")
