"""Dialogues seen from every participant's side.

A conversation of several speakers gives one training example per speaker: in
it this speaker is the assistant, the others are users who go by their names,
and the loss mask covers exactly what the speaker said.  System messages are
context for everyone and nobody's own.

A conversation of more than PART_TURNS messages is rendered in parts, so no task
ever holds it as a whole.  Its parts joined in order are the full example, and
their masks count from where the dialogue begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.llm.positions import numbered
from lagscope.llm.tables import keep

#: Messages of one part.
PART_TURNS = 1024
SYSTEM = "system"

SCHEMA = "conv_id long, speaker string, part long, text string, masks array<struct<begin: long, end: long>>, own_turns int"
_MASKS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def header(speaker: str, viewpoint: str) -> str:
    """What precedes a message of ``speaker`` when ``viewpoint`` is the assistant."""
    if speaker == SYSTEM:
        return "<|system|>\n"
    if speaker == viewpoint:
        return "<|assistant|>\n"
    return f"<|user name={speaker}|>\n"


END = "<|end|>\n"


def render(turns: list[tuple[str, str]], viewpoint: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of (speaker, message) turns, and the [begin, end) characters the assistant is trained on.

    A mask covers the message and the mark that ends it."""
    pieces, masks, size = [], [], 0
    for speaker, message in turns:
        before = header(speaker, viewpoint)
        pieces += [before, message, END]
        begin = size + len(before)
        size = begin + len(message) + len(END)
        if speaker == viewpoint:
            masks.append((begin, size - 1))
    return "".join(pieces), masks


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv_id, part, speakers, turns in zip(*(batch.column(k) for k in range(4))):
            turns = [(t["speaker"], t["message"]) for t in turns.as_py()]
            for speaker in speakers.as_py():
                text, masks = render(turns, speaker)
                row = [[conv_id.as_py()], [speaker], [part.as_py()], [text], [[{"begin": a, "end": b} for a, b in masks]], [len(masks)]]
                types = [pa.int64(), pa.string(), pa.int64(), pa.string(), _MASKS, pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["conv_id", "speaker", "part", "text", "masks", "own_turns"])


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation and participant, from ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, speaker, part, text, masks and own_turns.  ``part`` is 0,
    but for conversations of more than ``part_turns`` messages, which have
    several rows.  ``begin`` and ``end`` of a mask are characters of the whole
    dialogue, all parts joined.

    The role names the speaker; a null or empty one becomes 'unknown'.  A null
    text is an empty message, a null turn comes first.  A turn that is stored
    several times counts once; different messages with one turn number follow
    each other by speaker and text.  Rows without a conv_id belong to no
    dialogue and are left out, as are other columns.  A conversation of system
    messages alone has no participants and gives no rows.
    """
    speaker = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        speaker.alias("speaker"),
        F.coalesce(F.col("text"), F.lit("")).alias("message"),
    )
    placed = numbered(said.distinct(), "conv_id", "turn", "speaker", "message").withColumn("part", F.expr(f"at div {part_turns}"))
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("at", "speaker", "message"))).alias("turns"))
    people = said.where(F.col("speaker") != SYSTEM).groupBy("conv_id").agg(F.sort_array(F.collect_set("speaker")).alias("speakers"))
    rendered = keep(parts.join(people, "conv_id").select("conv_id", "part", "speakers", "turns").mapInArrow(_rotate, SCHEMA), "dialogues")

    # Later parts begin where the ones before them end.
    long = rendered.where("part > 0").select("conv_id").distinct()
    sizes = rendered.select("conv_id", "speaker", "part", F.char_length("text").cast("long").alias("size")).join(long, "conv_id", "left_semi")
    before = F.sum("size").over(Window.partitionBy("conv_id", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("conv_id", "speaker", "part", before.alias("start")).where("part > 0")
    moved = F.expr("transform(masks, m -> named_struct('begin', m.begin + coalesce(start, 0), 'end', m.end + coalesce(start, 0)))")
    return rendered.join(starts, ["conv_id", "speaker", "part"], "left").select("conv_id", "speaker", "part", "text", moved.alias("masks"), "own_turns")
