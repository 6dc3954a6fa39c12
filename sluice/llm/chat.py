"""Format conversations as training windows of a limited number of tokens.

Running totals of turn lengths place every turn in a window without reading
the conversation in order: the turns that lie within one stretch of the budget
share a window, and a turn that crosses into the next stretch has one of its
own. Each window repeats the system turn and as much of the turns before it as
the history budget allows. Loss falls on the text of new assistant turns only,
so each one is learned once.

A turn is written as ``<turn role>``, a line break, the text, ``</turn>`` and a
line break. Backslashes keep texts apart from these marks, and reading a
window back gives the original texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.packing import byte_bpe

WINDOW_TOKENS, HISTORY_TOKENS = 2048, 512
#: Turns summed up at once; a very long conversation is spread over tasks by these.
_STRETCH_TURNS = 1024

_MARKS = re.compile(r"\\|<(?=/?turn)")
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n((?:[^\\<]|\\.|<(?!/?turn))*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(text: str) -> str:
    return _MARKS.sub(lambda mark: "\\" + mark[0], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def opening(role: str) -> str:
    return f"<turn {escaped(role).replace('>', chr(92) + '>')}>\n"


def formatted_turn(role: str, text: str) -> str:
    return f"{opening(role)}{escaped(text)}</turn>\n"


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted window."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def _with_tokens(turns: DataFrame, ranks_path: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(ranks_path)
        for batch in batches:
            tokens = [len(encoder.encode_ordinary(formatted_turn(r, t))) for r, t in zip(*(batch.column(c).to_pylist() for c in ("role", "text")), strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(tokens, pa.int64())], [*batch.schema.names, "tokens"])

    return turns.mapInArrow(run, "conv_id long, turn long, role string, text string, tokens long")


def _render(windows: DataFrame) -> DataFrame:
    names = ["conv_id", "window", "text", "new_from", "loss", "n_tokens"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                parts, at, loss, new_from = [], 0, [], None
                for turn in sorted(row["turns"], key=lambda x: x["before"]):
                    own = formatted_turn(turn["role"], turn["text"])
                    if turn["fresh"] and new_from is None:
                        new_from = at
                    if turn["fresh"] and turn["role"] == "assistant":
                        start = at + len(opening(turn["role"]))
                        loss.append({"start": start, "stop": at + len(own) - len("</turn>\n")})
                    parts.append(own)
                    at += len(own)
                rows.append((row["conv_id"], row["window"], "".join(parts), new_from, loss, sum(x["tokens"] for x in row["turns"])))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), spans, pa.int64())
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    return windows.mapInArrow(run, "conv_id long, window long, text string, new_from long, loss array<struct<start long, stop long>>, n_tokens long")


def chat_windows(conversations: DataFrame, ranks_path: str, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Cut conversations (conv_id, turn, role, text) into formatted windows.

    Returns conv_id, window (numbers that rise along the conversation), text,
    new_from (where turns not seen before begin), loss (spans of text to learn;
    all places in code points) and n_tokens. NULL roles and texts are empty.
    Turns are never cut: one that is longer than the budget has a window of its
    own that exceeds it. After a system turn that leaves less than the history
    budget and a quarter of it, windows exceed the budget too, so that answers
    keep their questions. Turns with equal numbers are ordered by role and text;
    repeated rows are turns of their own. Rows without conv_id are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long")).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = _with_tokens(turns, ranks_path).withColumn("stretch", F.floor(F.col("turn") / _STRETCH_TURNS))
    along = Window.partitionBy("conv_id").orderBy("stretch")
    stretches = turns.groupBy("conv_id", "stretch").agg(F.sum("tokens").alias("own")).select(
        "conv_id", "stretch", (F.sum("own").over(along) - F.col("own")).alias("earlier"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("upto", F.sum("tokens").over(inside)).join(stretches, ["conv_id", "stretch"]).withColumn(
        "before", F.col("earlier") + F.col("upto") - F.col("tokens"))

    # The first turn stays in every window if it is a system turn.
    system = turns.where("before = 0 AND role = 'system'").select("conv_id", F.struct("before", "role", "text", "tokens").alias("system"))
    turns = turns.join(system, "conv_id", "left")
    room = F.greatest(F.lit(max(1, history_tokens // 4)), F.lit(window_tokens - history_tokens) - F.coalesce("system.tokens", F.lit(0)))
    first, last = F.floor(F.col("before") / room), F.floor((F.col("before") + F.col("tokens") - 1) / room)
    turns = turns.withColumn("window", 2 * first + (first != last).cast("int"))

    turn = F.struct("before", "role", "text", "tokens")
    fresh = turns.select("conv_id", "window", turn.alias("turn"), F.lit(True).alias("fresh"))
    starts = turns.groupBy("conv_id", "window").agg(F.min("before").alias("start"), F.first("system").alias("system"))
    # Two window numbers belong to each stretch of the budget that the history can reach over.
    reach = 2 * F.ceil(F.lit(history_tokens) / room) + 1
    history = turns.select("conv_id", F.explode(F.sequence(F.col("window") + 1, F.col("window") + reach)).alias("window"), turn.alias("turn")).join(
        starts.select("conv_id", "window", "start"), ["conv_id", "window"]).where(
        (F.col("start") - F.col("turn.before") <= history_tokens) & ((F.col("turn.before") > 0) | (F.col("turn.role") != "system")))
    kept = starts.where("system IS NOT NULL AND start > 0").select("conv_id", "window", F.col("system").alias("turn"), F.lit(False).alias("fresh"))
    members = fresh.unionByName(history.select("conv_id", "window", "turn", F.lit(False).alias("fresh"))).unionByName(kept)
    return _render(members.groupBy("conv_id", "window").agg(F.collect_list(F.struct("turn.*", "fresh")).alias("turns")))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted windows alone.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for every turn), loss_chars and loss_sha256 (of all text to learn),
    and formatted_chars. Windows stream through sorted, so a conversation of any
    length needs little memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if conv != row["conv_id"]:
                    if conv is not None:
                        done.append((conv, n, said.hexdigest(), chars, learned.hexdigest(), size))
                    conv, n, said, chars, learned, size = row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, text in turns_of(row["text"][row["new_from"]:]):
                    n += 1
                    said.update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescaped(row["text"][span["start"]:span["stop"]])
                    chars += len(text)
                    learned.update(text.encode())
                size += len(row["text"])
            yield pa.record_batch([pa.array([r[k] for r in done], t) for k, t in enumerate(types)], names)
        if conv is not None:
            yield pa.record_batch([pa.array([x], t) for x, t in zip((conv, n, said.hexdigest(), chars, learned.hexdigest(), size), types, strict=True)], names)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
