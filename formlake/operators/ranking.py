"""Ranking and top-1 per group that stay balanced when one group is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
shared test inbox or the "no contact details" group can hold a large share
of all rows. The operators here avoid that:

* ``latest_per_group`` keeps one row per group with a ``max`` over a struct
  whose leading fields are the ranking keys. The aggregate is computed
  partially on the map side, so a hot group reaches the shuffle as one row
  per map task.
* ``rank_within_groups`` numbers every row of its group. Rows are range
  partitioned on (group, ranking keys), which splits a hot group over
  several tasks; each task numbers its rows locally, and the counts of the
  groups that cross a task boundary (at most two per task, a table bounded by
  the number of partitions) are combined on the driver and broadcast back as
  offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake.config import shuffle_partitions


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     count_as: str | None = None) -> DataFrame:
    """Keep, per group of ``keys``, the row greatest on ``order`` (NULLs lowest).

    Ties on all of ``order`` are broken by the remaining columns, so the
    result is deterministic. ``count_as`` adds the group's row count.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      F.struct(*[col(c) for c in rest]).alias("r"))
    aggs = [F.max(packed).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*[col(k) for k in keys]).agg(*aggs)
    out = [col(k) for k in keys]
    out += [F.col("_best").getField(f"o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col("_best").getField("r").getField(c).alias(c) for c in rest]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out).select(*[col(c) for c in df.columns], *([col(count_as)] if count_as else []))


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank", size_col: str | None = None,
                       num_partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``rank_col`` (1, 2, ... in ``order`` within each group of ``keys``)
    and optionally ``size_col`` (the group's row count).

    ``order`` holds sort expressions such as ``F.col("t").desc_nulls_last()``.
    Rows tied on every ``order`` expression get consecutive ranks in an
    unspecified order. With ``weight`` a row counts as often as that column
    says, and its rank is that of its last copy. The intermediate is
    checkpointed so that both passes see the same partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    key_cols = [col(k) for k in keys]
    ranged = (
        df.repartitionByRange(n, *[c.asc_nulls_first() for c in key_cols], *order)
        .withColumn("_part", F.spark_partition_id())
    )
    w = Window.partitionBy("_part", *key_cols).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    times = col(weight) if weight else F.lit(1)
    local = (
        ranged.withColumn("_local_rank", F.sum(times).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_local_size", F.sum(times).over(whole))
        .checkpoint(eager=True)
    )

    key_struct = F.struct(*[col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    edges = (
        local.groupBy("_part")
        .agg(F.min(F.struct(key_struct.alias("key"), F.col("_local_size").alias("size"))).alias("first"),
             F.max(F.struct(key_struct.alias("key"), F.col("_local_size").alias("size"))).alias("last"))
        .collect()
    )
    # Segments of each partition at its edges: (part, key, rows of key in part).
    segments = []
    for row in sorted(edges, key=lambda r: r["_part"]):
        first, last = row["first"], row["last"]
        fk = tuple(first["key"])
        lk = tuple(last["key"])
        segments.append((row["_part"], fk, first["size"]))
        if lk != fk:
            segments.append((row["_part"], lk, last["size"]))
    # A key crosses partitions only where consecutive segments share it.
    offsets: list[tuple] = []
    i = 0
    while i < len(segments):
        j = i
        while j + 1 < len(segments) and segments[j + 1][1] == segments[i][1]:
            j += 1
        if j > i:
            total = sum(s[2] for s in segments[i:j + 1])
            running = 0
            for part, key, size in segments[i:j + 1]:
                offsets.append((part, *key, running, total))
                running += size
        i = j + 1

    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField("_part", T.IntegerType())]
        + [T.StructField(f"_k{i}", f.dataType) for i, f in enumerate(key_fields)]
        + [T.StructField("_offset", T.LongType()), T.StructField("_total", T.LongType())]
    )
    fix = spark.createDataFrame(offsets, schema)
    cond = [local["_part"] == fix["_part"]] + [
        local[quote(k)].eqNullSafe(fix[f"_k{i}"]) for i, k in enumerate(keys)
    ]
    # At most two rows per partition: a bounded broadcast.
    joined = local.join(F.broadcast(fix), cond, "left")
    out = [local[quote(c)] for c in df.columns]
    out.append((F.col("_local_rank") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long" if weight else "int").alias(rank_col))
    if size_col:
        out.append(F.coalesce(F.col("_total"), F.col("_local_size")).cast("long").alias(size_col))
    return joined.select(*out)


def ordered_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values per group with running counts: ``keys, value, n, upto,
    total``. ``median`` and ``value_at`` read exact quantiles from them.

    Equal values are counted before the shuffle and the rest is ranked over
    several tasks, so no task holds all values of a large group.
    """
    counts = df.where(col(value).isNotNull()).groupBy(*map(col, [*keys, value])).agg(F.count(F.lit(1)).alias("n"))
    return rank_within_groups(counts, keys, [col(value).asc()], "upto", "total", weight="n")


def value_at(value: str, rank: str) -> Column:
    """Aggregate over ``ordered_values``: the value at a rank from 1 to ``total``."""
    return F.min(F.when(F.col("upto") >= F.expr(rank), col(value)))


def median(value: str) -> Column:
    """Aggregate over ``ordered_values``: the middle value, or the mean of the two middle ones."""
    return 0.5 * value_at(value, "(total + 1) div 2") + 0.5 * value_at(value, "total div 2 + 1")
