"""Intermediate tables in the cluster's shared folder.

A staged table cuts a plan's lineage: it is computed once, survives the loss of
any executor, and is read back as columns. The files live in the session's own
checkpoint folder, so they go when that folder is cleaned.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.config import shared_dir

#: Most rows that ``narrow`` broadcasts, whatever the size of its input.
BUCKETS = 1 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and read it back."""
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket(*key: Column) -> Column:
    """One of ``BUCKETS`` numbers for a key."""
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS))


def narrow(df: DataFrame, key: list[Column], wanted: DataFrame, wanted_key: list[Column]) -> DataFrame:
    """Add a boolean ``_maybe``: false where the key surely isn't in ``wanted``.

    Only bucket numbers are broadcast, at most ``BUCKETS`` of them, so the
    broadcast has a fixed bound. With very many wanted keys the filter lets
    more rows pass and the join behind it does more of the work; results don't
    depend on it.
    """
    hits = wanted.select(bucket(*wanted_key).alias("_bucket")).distinct().withColumn("_hit", F.lit(True))
    return df.withColumn("_bucket", bucket(*key)).join(F.broadcast(hits), "_bucket", "left") \
        .withColumn("_maybe", F.coalesce("_hit", F.lit(False))).drop("_bucket", "_hit")


def whole_row(df: DataFrame, *without: str) -> Column:
    """All columns as one struct, so that working columns can't clash with them."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns if c not in without))


def _packed(columns: list[Column]) -> Column:
    return F.struct(*(c.alias(f"k{i}") for i, c in enumerate(columns))).alias("key")


def _split_by_key(df: DataFrame, key: list[Column], other: DataFrame, other_key: list[Column]) -> tuple[DataFrame, DataFrame]:
    other = other.select(_packed(other_key)).distinct()
    return narrow(df.select(whole_row(df).alias("row"), _packed(key)), [F.col("key")], other, [F.col("key")]), other


def without(df: DataFrame, key: list[Column], gone: DataFrame, gone_key: list[Column]) -> DataFrame:
    """Rows whose key isn't in ``gone``, NULL parts compared as values. Rows that
    surely stay aren't shuffled."""
    rows, gone = _split_by_key(df, key, gone, gone_key)
    left = rows.where("_maybe").join(gone, "key", "left_anti").select("row")
    return rows.where("NOT _maybe").select("row").unionByName(left).select("row.*")


def within(df: DataFrame, key: list[Column], wanted: DataFrame, wanted_key: list[Column]) -> DataFrame:
    """Rows whose key is in ``wanted``, NULL parts compared as values. Rows that
    surely go aren't shuffled."""
    rows, wanted = _split_by_key(df, key, wanted, wanted_key)
    return rows.where("_maybe").join(wanted, "key", "left_semi").select("row.*")
