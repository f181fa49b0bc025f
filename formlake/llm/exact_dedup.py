"""Exact deduplication by distributed radix partitioning on the text's bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.sources.staging import narrow, stage

#: Bytes of the first digit, and how much longer each next digit is.
FIRST_DIGIT, GROWTH = 64, 32


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are the same byte for byte.

    Most significant digit first: documents are split by length and first
    bytes, then each group again by its next, longer digit, until a group has
    one document or its texts have ended. Texts are compared as they are, so no
    digest can mistake one for another, and a unique document is settled by its
    first bytes alone. Only documents still in a group travel on. Groups are
    counted before the shuffle, so copies that make up a third of all rows
    reach it as one row per task.

    Returns one row per input row: ``doc_id, keep_id`` (largest id of the
    group), ``group_size, kept, text_sha256``. A NULL text is empty. Of rows
    that repeat an id and its text, one is kept. A NULL id counts as smallest.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("rest")) \
        .withColumns({"size": F.octet_length("rest"), "digit": F.substring("rest", 1, FIRST_DIGIT)})
    groups = _shared(rows, ["size", "digit"])
    marked = narrow(rows, [F.col("size"), F.col("digit")], groups, [F.col("size"), F.col("digit")]) \
        .withColumn("text_sha256", F.sha2("rest", 256))
    facts = ["doc_id", "text_sha256"]
    single = marked.where(~F.col("_maybe")).select(*facts)
    state = stage(marked.where("_maybe").join(groups, ["size", "digit"], "left").select(
        *facts, "group", F.when(F.col("group").isNotNull(), F.expr(f"substring(rest, {FIRST_DIGIT + 1})")).alias("rest")), "radix")
    single = single.unionByName(state.where("group IS NULL").select(*facts))
    ended = state.where("group IS NOT NULL AND octet_length(rest) = 0").select(*facts, F.struct(F.lit(0).alias("round"), "group").alias("group"))
    state, width, turn = state.where("octet_length(rest) > 0"), FIRST_DIGIT * GROWTH, 1
    while not state.isEmpty():
        state = state.withColumn("digit", F.substring("rest", 1, width))
        groups = _shared(state.withColumnRenamed("group", "parent"), ["parent", "digit"])
        split = stage(state.withColumnRenamed("group", "parent").join(groups, ["parent", "digit"], "left").select(
            *facts, "group", F.when(F.col("group").isNotNull(), F.expr(f"substring(rest, {width + 1})")).alias("rest")), "radix")
        single = single.unionByName(split.where("group IS NULL").select(*facts))
        ended = ended.unionByName(split.where("group IS NOT NULL AND octet_length(rest) = 0")
                                  .select(*facts, F.struct(F.lit(turn).alias("round"), "group").alias("group")))
        state, width, turn = split.where("octet_length(rest) > 0"), width * GROWTH, turn + 1
    sizes = ended.groupBy("group").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copies = ended.join(sizes, "group").select("doc_id", "keep_id", "group_size", "text_sha256")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # Rows that repeat the largest id: count them, then keep the first of each.
    winners = copies.where(stays).groupBy(*copies.columns).agg(F.count(F.lit(1)).alias("n")) \
        .select(*copies.columns, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("i")) \
        .select(*copies.columns, (F.col("i") == 1).alias("kept"))
    every = single.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          "text_sha256", F.lit(True).alias("kept")) \
        .unionByName(winners).unionByName(copies.where(~stays).withColumn("kept", F.lit(False)))
    return every.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _shared(rows: DataFrame, digits: list[str]) -> DataFrame:
    """Name each digit that two or more rows have. Staged, so names hold."""
    found = rows.groupBy(*digits).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return stage(found.withColumn("group", F.monotonically_increasing_id()), "radix-groups")
