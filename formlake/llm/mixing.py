"""Mixing sources to target weights by balanced (cube method) sampling."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formlake.llm.quality import split_words
from formlake.sources.staging import stage, whole_row

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
#: Documents that one task balances at a time.
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``, one row per source.

    Sources in code point order, NULL last, get ``weights`` in turn. They share
    ``share`` times all sizes by weight; a target stops at ``most`` times its
    source's size and the rest is shared anew. The result is one level L with
    target = min(cap, weight * L), found from running sums over the sources in
    order of the level at which they reach their cap.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = capped.withColumn("level", left / open_weight)
    first_open = F.min(F.when(F.col("cap") / F.col("weight") > F.col("level"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)
    return level.withColumn("open", first_open["level"]).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("cap").cast("double"), F.col("weight") * F.col("open")), F.col("cap").cast("double")).alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move chances to 0 or 1 while keeping their sum and their sum of sizes.

    Three undecided documents at a time move along the direction that changes
    neither total, until one is decided. At most two stay undecided; with
    ``land`` they take the outcome whose size is nearest to what is expected.
    """
    chance, rng = chance.astype(float).copy(), np.random.default_rng(seed)
    draws = rng.random(len(chance) + 3)
    live: list[int] = []
    at = turn = 0
    values, sizes = chance.tolist(), size.astype(float).tolist()
    while True:
        while len(live) < 3 and at < len(values):
            if 1e-9 < values[at] < 1 - 1e-9:
                live.append(at)
            at += 1
        if len(live) < 2 or len(live) == 2 and sizes[live[0]] != sizes[live[1]]:
            break
        if len(live) == 2:
            move = (1.0, -1.0)
        else:
            a, b, c = (sizes[i] for i in live)
            move = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - values[i]) / m if m > 0 else -values[i] / m for i, m in zip(live, move, strict=True) if m)
        down = min(values[i] / m if m > 0 else (values[i] - 1) / m for i, m in zip(live, move, strict=True) if m)
        step = up if draws[turn % len(draws)] * (up + down) < down else -down
        turn += 1
        for i, m in zip(live, move, strict=True):
            values[i] = min(1.0, max(0.0, values[i] + step * m))
        live = [i for i in live if 1e-9 < values[i] < 1 - 1e-9]
    if land and live:
        wanted = sum(values[i] * sizes[i] for i in live)
        outcomes = [[(k >> j) & 1 for j in range(len(live))] for k in range(1 << len(live))]
        best = min(outcomes, key=lambda o: abs(sum(x * sizes[i] for x, i in zip(o, live, strict=True)) - wanted))
        for i, x in zip(live, best, strict=True):
            values[i] = x
    out = np.array(values)
    out[out <= 1e-9], out[out >= 1 - 1e-9] = 0, 1
    return out


def _fly(pdf: pd.DataFrame) -> pd.DataFrame:
    # Large documents first, so that small ones are left for the landing.
    pdf = pdf.sort_values(["size", "lot", "doc_id", "tag"], ascending=[False, True, True, True], ignore_index=True)
    seed = int(pdf["lot"].iloc[0]) & 0xFFFFFFFF
    pdf["chance"] = flight(pdf["chance"].to_numpy(), pdf["size"].to_numpy(), seed, bool(pdf["blocks"].iloc[0] == 1))
    return pdf


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many ``copies`` of each document the mix takes.

    A document's expected copies are its source's target over its size. The
    whole part is taken as it is; the rest is a chance, settled by the cube
    method so that each source's documents and words stay on target. A source
    is split into blocks by a hash; each block leaves two documents undecided
    at most, which are dealt into fewer blocks, until one is left to land. So a
    source with most of the corpus spreads over many tasks, and results depend
    on the rows alone.

    One row per input row: ``doc_id, tag`` (hash of the text), ``source, size``
    (words), ``source_size, target, copies, taken``. Rows that repeat an id, a
    source and a text are decided together. NULL texts have size 0; NULL
    sources form one source.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("tag"),
                       F.size(split_words(text)).cast("long").alias("size"))
    units = stage(rows.groupBy("doc_id", "source", "tag", "size").agg(F.count(F.lit(1)).alias("rows")), "mix")
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = stage(sources, "mix-sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most).join(
        sources.select(F.struct("source").alias("of"), "n"), F.struct("source") == F.col("of")).drop("of")
    targets = stage(targets, "mix-targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    facts = targets.select(F.struct("source").alias("of"), "source_size", "target", "n", expected.alias("expected"))
    units = units.withColumn("of", F.struct("source")).join(facts, "of").drop("of")
    state = units.withColumns({"whole": F.floor("expected"), "chance": F.col("expected") - F.floor("expected"),
                               "blocks": F.ceil(F.col("n") / BLOCK).cast("long")})
    state = stage(state.drop("n", "expected"), "mix")
    decided, turn = state.where("chance <= 1e-9 OR chance >= 1 - 1e-9"), 0
    state = state.where("chance > 1e-9 AND chance < 1 - 1e-9")
    columns = decided.columns
    while not state.isEmpty():
        lot = F.xxhash64("doc_id", "tag", F.lit(turn))
        # Sizes of repeated rows count as often as they stand.
        flown = state.withColumns({"lot": lot, "unit": F.col("size")}).withColumn("size", F.col("size") * F.col("rows")) \
            .withColumn("block", F.pmod("lot", "blocks"))
        flown = stage(flown.groupBy("source", "block").applyInPandas(_fly, flown.schema)
                      .withColumn("size", F.col("unit")).select(*columns), "mix")
        decided = decided.unionByName(flown.where("chance = 0 OR chance = 1"))
        state = flown.where("chance > 0 AND chance < 1") \
            .withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK).cast("long"))
        turn += 1
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return decided.withColumn("copies", copies).select(
        "doc_id", "tag", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_row")).drop("_row")


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus itself: every document as often as ``mix_sources`` says."""
    copies = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options) \
        .where("copies > 0").select(F.struct("doc_id", "source", "tag").alias("_unit"), "copies").distinct()
    unit = F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                    F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("tag"))
    return docs.select(whole_row(docs).alias("row"), unit.alias("_unit")).join(copies, "_unit") \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
