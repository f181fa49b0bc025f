"""A slim index of responses by contact, changed a few responses at a time.

``landing_id, email, phone, submitted_at_ts, ingested_at_ts, responses``: one row
per response with the times of its newest copy and the number of its copies. When
responses change, only the contacts that had or have one of them are worked out
anew; all other rows are passed on without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.operators import gold
from formlake.sources.staging import stage, within, without

ID = ["landing_id"]


def rows_within(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    return within(df, list(map(F.col, keys)), wanted, list(map(F.col, keys)))


def rows_without(df: DataFrame, keys: list[str], gone: DataFrame) -> DataFrame:
    return without(df, list(map(F.col, keys)), gone, list(map(F.col, keys)))


def response_index(rows: DataFrame, plan: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per answered landing id: its contact, its newest times and its row count.

    ``rows`` are submissions with their answers ``given``. Only answers that name the
    contact are shuffled. Responses without an id are one, which has no times.
    """
    refs = [r for r in gold.contact_refs(plan) if r is not None]

    def first_value(ref: str) -> Column:
        given = F.filter("given", lambda a: (a["question_ref"] == ref) & a["answer_value"].isNotNull())
        return F.min(F.array_min(F.transform(given, lambda a: F.struct(a["answer_pos"], a["answer_value"]))))["answer_value"]

    known = F.col("landing_id").isNotNull()
    by_ref = F.create_map(*(c for r in refs for c in (F.lit(r), first_value(r))))
    return rows.groupBy("landing_id").agg(
        by_ref.alias("by_ref"), F.max(F.struct("submitted_at_ts", "ingested_at_ts")).alias("t"),
        F.count(F.lit(1)).alias("responses"), F.max(F.size("given")).alias("answers"),
    ).where("answers > 0").select(
        "landing_id", *gold.contact_columns(plan), *(F.when(known, F.col("t")[c]).alias(c) for c in ("submitted_at_ts", "ingested_at_ts")),
        F.when(known, F.col("responses")).otherwise(1).alias("responses"))


def newest_of_contacts(index: DataFrame) -> DataFrame:
    """Each contact's newest response and its number of rows."""
    return index.groupBy(*gold.CONTACT_KEYS).agg(F.max(F.struct(*gold.RECENCY_ORDER)).alias("best"),
                                                 F.sum("responses").alias("responses")) \
        .select(*gold.CONTACT_KEYS, "best.*", "responses")


def replace_responses(index: DataFrame, fresh: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index with ``fresh`` in place of the rows of ``ids``, and the newest
    response of every contact that had or has one of them."""
    merged = rows_without(index, ID, ids).unionByName(fresh)
    touched = rows_within(index, ID, ids).select(*gold.CONTACT_KEYS).unionByName(fresh.select(*gold.CONTACT_KEYS)).distinct()
    touched = stage(touched, "touched-contacts")
    return merged, touched.alias("t").join(
        newest_of_contacts(rows_within(merged, gold.CONTACT_KEYS, touched)).alias("n"),
        F.struct("t.email", "t.phone") == F.struct("n.email", "n.phone"), "left",
    ).select("t.*", "landing_id", "submitted_at_ts", "ingested_at_ts", "responses")
