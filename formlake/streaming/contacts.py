"""A continuously updated table of each contact's latest response.

Spark's state store keeps one row per response: its answers to the questions
that may give an email or phone, and its newest times. Every micro-batch hands
on the responses that changed, with their full state. They replace their rows in
the contact index, and the contacts that had or have one of them are written
anew. What a batch writes lies under its own id, so a batch that is run again
after a stop replaces its output.

Several questions can be labelled as an email; the most answered one gives the
contact, as in gold. When another takes the lead, all contacts are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.operators.contact_index import ID, newest_of_contacts, rows_within
from formlake.operators.gold import CONTACT_KEYS, RECENCY_ORDER, contact_columns
from formlake.sources.staging import stage
from formlake.streaming.jobs import _batch_dir, _left_by, bronze_stream, run_to_end

_ENTRY = ("landing_id STRING, by_ref MAP<STRING,STRING>, asked MAP<STRING,BIGINT>, submitted_at_ts TIMESTAMP, "
          "ingested_at_ts TIMESTAMP, responses BIGINT")
_CONTACT = ("email STRING, phone STRING, submitted_at_ts TIMESTAMP, landing_id STRING, ingested_at_ts TIMESTAMP, "
            "responses BIGINT, refs ARRAY<STRING>")
_ASKED = "ref STRING, n BIGINT"


def contact_questions(labels: DataFrame) -> dict[str, str]:
    """Refs that may give a contact's email or phone. Unlabelled ones count when
    they are spelled so themselves."""
    name = F.lower(F.coalesce(F.when(F.col("label") != "", F.col("label")), F.col("question_ref")))
    found = labels.select("question_ref", name.alias("name")).where(F.col("name").isin(CONTACT_KEYS)).collect()
    known = {r[0] for r in labels.where(F.col("question_ref").isin(CONTACT_KEYS)).select("question_ref").collect()}
    return {**{k: k for k in CONTACT_KEYS if k not in known}, **{r["question_ref"]: r["name"] for r in found}}


def response_states(bronze: DataFrame, refs: list[str]) -> DataFrame:
    """One row per answered response, kept up to date as copies of it arrive."""
    rows = bronze.select(
        "landing_id", fx.parse_event_timestamp(F.col("submitted_at")).alias("submitted_at_ts"),
        fx.parse_ingest_timestamp(F.col("ingested_at")).alias("ingested_at_ts"),
        F.posexplode_outer(fx.parse_answers(F.col("answers"))).alias("pos", "a"),
    ).select("landing_id", "submitted_at_ts", "ingested_at_ts", "pos", F.col("a.field.ref").alias("ref"), fx.answer_value(F.col("a")).alias("value"))

    def first_value(ref: str) -> Column:
        given = (F.col("ref") == ref) & F.col("value").isNotNull()
        return F.min(F.when(given, F.struct("pos", "value")))["value"]

    def by_ref(value) -> Column:
        return F.create_map(*(c for r in refs for c in (F.lit(r), value(r))))

    known = F.col("landing_id").isNotNull()
    return rows.groupBy("landing_id").agg(
        by_ref(first_value).alias("by_ref"),
        by_ref(lambda r: F.count(F.when(F.col("ref") == r, True))).alias("asked"),
        F.max(F.struct("submitted_at_ts", "ingested_at_ts")).alias("t"), F.count("pos").alias("answers"),
        F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, True)).alias("responses"),
    ).where("answers > 0").select(
        # Responses without an id have no submission of their own, as in gold.
        "landing_id", "by_ref", "asked", F.when(known, F.col("t.submitted_at_ts")).alias("submitted_at_ts"),
        F.when(known, F.col("t.ingested_at_ts")).alias("ingested_at_ts"), F.when(known, F.col("responses")).otherwise(1).alias("responses"))


def _entries(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The state of every response after a batch."""
    rows = spark.read.schema(f"{_ENTRY}, batch INT").parquet(root).where(F.col("batch") <= batch_id)
    latest = F.max_by(F.struct(*(c for c in rows.columns if c not in ("landing_id", "batch"))), "batch")
    return rows.groupBy("landing_id").agg(latest.alias("e")).select("landing_id", "e.*")


def _leading_refs(asked: DataFrame, names: dict[str, str]) -> list[str | None]:
    """Of the questions for email and phone, the most answered one each."""
    counts = [r for r in asked.collect() if r["n"]]
    return [min(((-r["n"], r["ref"]) for r in counts if names[r["ref"]] == k), default=(0, None))[1] for k in CONTACT_KEYS]


def stream_latest_per_contact(spark: SparkSession, source: str, labels: DataFrame, out: str) -> DataFrame:
    """Drain the stream of bronze responses and return the contact table.

    ``labels`` gives the short label of each question ref. Ranking goes by
    submission time, so the order of arrival doesn't matter.
    """
    names = contact_questions(labels)
    entries_root, asked_root, contacts_root = (f"{out}/{n}" for n in ("entries", "asked", "contacts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, root: str) -> None:
            df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_dir(root, batch_id))

        write(batch, entries_root)
        changed = spark.read.schema(_ENTRY).parquet(_batch_dir(entries_root, batch_id))
        before = rows_within(_entries(spark, entries_root, batch_id - 1), ID, changed) if batch_id else changed.limit(0)
        before = stage(before, "changed-before")
        asked_before = _left_by(spark, asked_root, batch_id - 1, _ASKED)

        def asked(df: DataFrame, sign: int) -> DataFrame:
            return df.select(F.explode("asked").alias("ref", "n")).select("ref", (F.col("n") * sign).alias("n"))

        # One row per question that may give a contact.
        write(asked_before.unionByName(asked(changed, 1)).unionByName(asked(before, -1)).groupBy("ref").agg(F.sum("n").alias("n")), asked_root)
        refs = _leading_refs(_left_by(spark, asked_root, batch_id, _ASKED), names)
        contact = contact_columns([(r, k) for r, k in zip(refs, CONTACT_KEYS, strict=True) if r])
        index = _entries(spark, entries_root, batch_id).select(*contact, *RECENCY_ORDER, "responses")
        if refs == _leading_refs(asked_before, names):
            touched = stage(changed.select(*contact).unionByName(before.select(*contact)).distinct(), "touched-contacts")
            newest = newest_of_contacts(rows_within(index, CONTACT_KEYS, touched))
            # A contact that lost its only response stays as a row without any.
            empty = touched.select("*", *(F.lit(None).alias(c) for c in [*RECENCY_ORDER, "responses"]))
            newest = newest.unionByName(empty).groupBy(*CONTACT_KEYS).agg(
                F.max(F.struct(*RECENCY_ORDER)).alias("best"), F.max("responses").alias("responses")).select(*CONTACT_KEYS, "best.*", "responses")
        else:
            newest = newest_of_contacts(index)
        write(newest.withColumn("refs", F.lit(refs).cast("array<string>")), contacts_root)

    states = response_states(bronze_stream(spark, source), sorted(names))
    run_to_end(states.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoint"))
    return latest_contacts(spark, contacts_root)


def latest_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The contact table: each contact as the last batch that wrote it left it,
    since the questions that give contacts last changed."""
    rows = spark.read.schema(f"{_CONTACT}, batch INT").parquet(root)
    by_batch = {r["batch"]: r["refs"] for r in rows.select("batch", "refs").distinct().collect()}
    if not by_batch:
        return rows.drop("refs", "batch")
    last = by_batch[max(by_batch)]
    since = max((b for b, refs in by_batch.items() if refs != last), default=-1)
    row = F.max_by(F.struct(*RECENCY_ORDER, "responses"), "batch").alias("row")
    return rows.where(F.col("batch") > since).groupBy(*CONTACT_KEYS).agg(row).select(
        *CONTACT_KEYS, "row.landing_id", "row.submitted_at_ts", "row.ingested_at_ts", "row.responses").where("responses IS NOT NULL")
