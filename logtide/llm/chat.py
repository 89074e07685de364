"""Format conversations for training, with the parts that the loss covers marked.

A ``Template`` declares how a turn is written, which role may follow which, and whose text is learned. A small state machine
walks over the roles of a conversation. It reports the first turn out of order, and emits
text segments that are each under the loss or not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written. ``follows`` maps a role, or "" at the start, to the roles that may come next."""

    before: str = "<|im_start|>"
    after_role: str = "\n"
    after: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    last: frozenset[str] = frozenset({"assistant"})


CHATML = Template()


def escape(text: str) -> str:
    """Control strings start with ``<|``; a backslash between these two makes them plain text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def segments(turns: list[tuple[str, str]], template: Template = CHATML) -> tuple[list[tuple[str, bool]], int | None]:
    """``(text, under the loss)`` for each piece of a conversation, and the place of the first turn out of order.

    A conversation that ends on a role not in ``last`` is out of order at its end."""
    out, state, wrong = [], "", None
    for i, (role, text) in enumerate(turns):
        if wrong is None and role not in template.follows.get(state, ()):
            wrong = i
        head = template.before + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + template.after_role
        out += [(head, False), (escape(text), role in template.learned), (template.after, False)]
        state = role
    if wrong is None and state not in template.last:
        wrong = len(turns)
    return out, wrong


def read_turns(formatted: str, template: Template = CHATML) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(template.before)[1:]:
        role, _, text = part.removesuffix(template.after).partition(template.after_role)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


def formatted(rows: DataFrame, template: Template = CHATML, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``<id_col>, formatted, loss_spans, out_of_order``.

    ``rows`` has a ``turn``, a ``role`` and a ``text`` for each turn, which are ordered by turn, then by role and text. Null roles and texts are
    empty, and null turns come first. ``loss_spans`` lists start and end of the learned texts in code points. ``out_of_order`` is the
    place of the first turn that breaks the order, null if none does; such conversations are formatted all the same.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .select("id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, losses, wrongs = [], [], []
            for roles, said in zip(batch.column(1), batch.column(2), strict=True):
                parts, wrong = segments(list(zip(roles.as_py(), said.as_py(), strict=True)), template)
                at, under = 0, []
                for text, learned in parts:
                    if learned:
                        under.append({"start": at, "end": at + len(text)})
                    at += len(text)
                texts.append("".join(t for t, _ in parts))
                losses.append(under)
                wrongs.append(wrong)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(losses, spans), pa.array(wrongs, pa.int32())],
                                  names=["id", "formatted", "loss_spans", "out_of_order"])

    kind = talks.schema["id"].dataType.simpleString()
    return talks.mapInArrow(write, f"id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>, out_of_order int") \
        .withColumnRenamed("id", id_col)


def digests(talks: DataFrame, template: Template = CHATML, id_col: str = "conv_id") -> DataFrame:
    """Check sums of what formatted conversations say when they are read back.

    ``turns_sha256`` covers role and text of every turn, each closed by a newline; ``loss_chars`` and ``loss_sha256`` the
    unescaped text under the loss."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(text, template)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, types), batch.column(3)],
                                  names=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "out_of_order"])

    kind = talks.schema[id_col].dataType.simpleString()
    return talks.select(id_col, "formatted", "loss_spans", "out_of_order").mapInArrow(
        read, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, out_of_order int") \
        .withColumnRenamed("id", id_col)
