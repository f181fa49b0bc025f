"""Packing of tokenized documents into as few sequences as possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formlake.llm.tokens import default_tokenizer, load
from formlake.sources.staging import stage

CAPACITY = 2048
#: Separator after each document.
END = b"\x00\x00\x00\x00"
PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Rounds of multiplicative weights, each pricing one configuration.
ROUNDS = 120
#: Pieces of one length that are numbered in one task.
BLOCK = 50_000


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut what exceeds a sequence.

    One row per piece: ``doc_id, piece, start, length`` and the ``ids`` as
    little-endian unsigned 32-bit numbers. A NULL or empty text is id 0 alone.
    """
    path, size = tokenizer or default_tokenizer(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(path)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rest, piece = b"", 0
                for part in chain(words.encode(text.as_py() or ""), (END,)):
                    rest += part
                    while len(rest) > size:
                        rows.append((doc_id, piece, piece * capacity, capacity, rest[:size]))
                        rest, piece = rest[size:], piece + 1
                        held += size
                rows.append((doc_id, piece, piece * capacity, len(rest) // 4, rest))
                held += len(rest)
                if held > 8 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["doc_id", "piece", "start", "length", "ids"])


def price(lengths: np.ndarray, values: np.ndarray, capacity: int) -> dict[int, int]:
    """The configuration (length: times) of greatest value that fits: an
    unbounded knapsack solved by dynamic programming over the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c], choice[c] = best[c - 1], -1
        if upto[c]:
            total = best[c - lengths[:upto[c]]] + values[:upto[c]]
            k = int(total.argmax())
            if total[k] > best[c]:
                best[c], choice[c] = total[k], k
    found: dict[int, int] = defaultdict(int)
    c = capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            found[int(lengths[choice[c]])] += 1
            c -= int(lengths[choice[c]])
    return found


def configurations(counts: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> list[tuple[int, dict[int, int]]]:
    """Pack a histogram of lengths: ``(copies, {length: times})`` per configuration.

    The linear program (fewest sequences that cover every length) is solved by
    multiplicative weights: each round prices the configuration worth most, and
    lengths that are ahead of their share lose weight. The mean over the rounds
    is rounded down to whole copies, and what it leaves goes best-fit, longest
    first, into open sequences. All of it works on counts, so its cost depends
    on the capacity and not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    plan = [(left.pop(capacity), {capacity: 1})] if capacity in left else []
    if not left:
        return plan
    lengths = np.array(sorted(left))
    have = np.array([left[n] for n in lengths.tolist()], dtype=float)
    sequences = float((lengths * have).sum()) / capacity
    at = {int(n): i for i, n in enumerate(lengths)}
    used = np.zeros(len(lengths))
    picks: dict[tuple, int] = defaultdict(int)
    for _ in range(rounds):
        config = price(lengths, lengths * np.exp(-used * sequences / (rounds * have)), capacity)
        picks[tuple(sorted(config.items()))] += 1
        for n, times in config.items():
            used[at[n]] += times
    for config, times in sorted(picks.items(), key=lambda x: (-x[1], x[0])):
        copies = min(int(times * sequences / rounds), *(left[n] // k for n, k in config))
        if copies:
            plan.append((copies, dict(config)))
            for n, k in config:
                left[n] -= copies * k
    return plan + best_fit(left, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing on counts: sequences with the same content are
    handled together. ``free[r]`` holds groups with ``r`` tokens left."""
    free: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo:
            room = min((r for r, groups in free.items() if r >= n and groups), default=None)
            copies, config = free[room].pop() if room is not None else (-(-todo // (capacity // n)), {})
            room = capacity if room is None else room
            each = min(room // n, todo)
            full = min(copies, todo // each)
            if full < copies and config:
                free[room].append((copies - full, config))
            free[room - each * n].append((full, config | {n: each}))
            todo -= full * each
    return [group for _, groups in sorted(free.items()) for group in groups]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Only the histogram of lengths (at most ``capacity`` rows) reaches the
    driver, and only the plan for it goes back. Pieces of a length are numbered
    in blocks, so a very common length spreads over many tasks; a piece finds
    its place from its number. The table is read twice: store it first.
    """
    blocks = -(-pieces.count() // BLOCK) or 1
    rows = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = stage(rows.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")), "pack-sizes")
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    spans, first = [], 0
    done: dict[int, int] = defaultdict(int)
    for copies, config in configurations(counts, capacity):
        offset = 0
        for n, times in config.items():
            spans.append((n, done[n], times, first, offset))
            done[n] += copies * times
            offset += n * times
        first += copies
    # length, first number, times per sequence, first sequence, offset
    table = np.array(sorted(spans), dtype=np.int64).reshape(-1, 5)
    by_length = {n: table[table[:, 0] == n] for n in counts}

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            sequence, offset = np.zeros(len(pdf), np.int64), np.zeros(len(pdf), np.int64)
            for n, rows in pdf.groupby("length").indices.items():
                own, number = by_length[n], pdf["_number"].to_numpy()[rows]
                span = own[np.searchsorted(own[:, 1], number, side="right") - 1]
                turn = number - span[:, 1]
                sequence[rows] = span[:, 3] + turn // span[:, 2]
                offset[rows] = span[:, 4] + turn % span[:, 2] * n
            yield pdf.drop(columns="_number").assign(sequence_id=sequence, offset=offset)

    order = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    numbered = rows.withColumn("_in", F.row_number().over(order) - 1).join(starts, ["length", "_block"]) \
        .withColumn("_number", F.col("_in") + F.col("_before")).select(*pieces.columns, "_number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return numbered.mapInPandas(locate, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, **columns: str) -> DataFrame:
    """Tokenize and pack: pieces with their ``ids`` and their place.

    Sequences are filled without gaps from offset 0. Rows that repeat are
    packed as often as they stand; an empty table gives no rows.
    """
    return place_pieces(stage(token_pieces(docs, capacity, tokenizer, **columns), "pieces"), capacity)
