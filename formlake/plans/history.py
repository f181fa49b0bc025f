"""Jobs that keep history across days: the daily medallion run, a restartable
per-day backfill, cumulative facts merged by key, the lead table and its
validity intervals.

Merges here are "newest wins" reductions (a ``max`` over a struct of ranking
keys). Such a merge is associative, commutative and idempotent, so merging a
batch twice, or again after a crash half-way through a write, ends in the
same table. Targets are written as numbered versions and a version becomes
current only when it is listed in the target's log, so a reader never sees a
half-written version.

What was merged is remembered per ingest day, together with a digest of the
files that held the day's rows. A late row comes in a new or rewritten file, so
its day is merged again.
"""

from __future__ import annotations

import datetime as dt
import json
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.config import history_dir, output_dir, use_utc
from formlake.operators import gold, landing, silver
from formlake.operators.ranking import latest_per_group
from formlake.plans import common
from formlake.sources import read_table, scan_bronze_csv, write_bronze_csv, write_parquet_overwrite
from formlake.sources.staging import stage
from formlake.sources.tables import if_present


# Versioned targets ----------------------------------------------------------------

class VersionedTable:
    """Parquet tables written as ``v00001``, ``v00002``, ... with a JSON log of
    committed versions kept as small files next to them. A version can hold
    several named parts, which then become current together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log_dir(self) -> str:
        return posixpath.join(self.path, "_log")

    def _folder(self, version: int, part: str) -> str:
        return posixpath.join(self.path, f"v{version:05d}", part).rstrip("/")

    def committed(self) -> list[dict]:
        log = if_present(lambda: self.spark.read.text(self._log_dir()))
        entries = [json.loads(r[0]) for r in log.collect()] if log else []
        return sorted(entries, key=lambda e: e["version"])

    def current(self, part: str = "") -> DataFrame | None:
        entries = self.committed()
        return self.spark.read.parquet(self._folder(entries[-1]["version"], part)) if entries else None

    def commit(self, tables: DataFrame | dict[str, DataFrame], days: dict[str, str], **notes) -> None:
        """Write the next version, then log it with the days it adds, each with
        the digest of its input, and any ``notes``."""
        entries = self.committed()
        version = (entries[-1]["version"] + 1) if entries else 1
        for part, df in (tables if isinstance(tables, dict) else {"": tables}).items():
            write_parquet_overwrite(df, self._folder(version, part))
        entry = json.dumps({"version": version, "days": days, **notes})
        self.spark.createDataFrame([(entry,)], "value STRING").coalesce(1).write.mode("append") \
            .text(self._log_dir())

    def days(self) -> dict[str, str]:
        """Days merged so far with the digests of their input."""
        return {day: digest for e in self.committed() for day, digest in e["days"].items()}


NO_DAY = "none"


def ingest_days(bronze: DataFrame) -> dict[str, str]:
    """``input_days`` by UTC ingest date."""
    return input_days(bronze, F.to_date(fx.parse_ingest_timestamp(F.col("ingested_at"))).cast("string"))


def input_days(table: DataFrame, day: Column) -> dict[str, str]:
    """Days of a landed table in order, each with a digest of the files that hold
    rows of that day; rows without one form the day ``none``. Only the day's column
    is read, and one row per day is collected."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    rows = table.select(F.coalesce(day, F.lit(NO_DAY)).alias("day"), file.alias("file")).distinct() \
        .groupBy("day").agg(F.concat_ws(":", F.count(F.lit(1)), F.bit_xor("file")).alias("digest")).collect()
    return {r["day"]: r["digest"] for r in sorted(rows)}


def unmerged_days(bronze: DataFrame, merged: dict[str, str]) -> dict[str, str]:
    """Dated days that are new or whose files have changed since they were merged."""
    return {d: digest for d, digest in ingest_days(bronze).items() if d != NO_DAY and merged.get(d) != digest}


# Daily medallion run -----------------------------------------------------------------

def latest_run_date(pages: DataFrame) -> str | None:
    """The latest date on which a fetched window ends whose page delivered items."""
    end = F.try_to_date(F.substring("window_until", 1, 10))
    latest = landing.page_items(pages).select(F.max(end).cast("string")).first()
    return latest[0]


def medallion_daily_run(spark: SparkSession, root: str, run_date: str | None = None,
                        out: str | None = None) -> DataFrame:
    """One scheduled day: land pages and definitions, build silver, then gold.

    Without a ``run_date`` the latest one that has items is run. Pages whose ``window_until`` starts with the run date are landed, keeping
    items submitted on the day before; definitions fetched before the end of
    the run date give the questions. A landing failure raises before silver
    or gold are written.
    """
    use_utc(spark)
    all_pages = read_table(spark, root, "form_pages")
    run_date = run_date or latest_run_date(all_pages) or dt.date.today().isoformat()
    out = out or output_dir(spark, root, "daily", run_date)
    day = dt.date.fromisoformat(run_date)
    pages = all_pages.where(F.col("window_until").startswith(run_date))
    items = silver.daily_window(landing.flatten_response_pages(pages), day)
    cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    defs = read_table(spark, root, "form_definitions").where(F.col("fetched_at") < F.lit(cutoff))
    responses_csv = f"{out}/bronze/responses"
    questions_csv = f"{out}/bronze/questions"
    write_bronze_csv(items.select(*schemas.BRONZE_RESPONSE_COLUMNS), responses_csv)
    write_bronze_csv(landing.land_form_definitions(defs).select(*schemas.BRONZE_QUESTION_COLUMNS),
                     questions_csv)
    bronze = scan_bronze_csv(spark, responses_csv, schemas.BRONZE_RESPONSES)
    questions = scan_bronze_csv(spark, questions_csv, schemas.BRONZE_QUESTIONS)
    common.write_silver(bronze, questions, f"{out}/silver")
    a, s, d = (spark.read.parquet(f"{out}/silver/{n}")
               for n in ("form_answers_f", "form_submissions_f", "form_questions_d"))
    if a.limit(1).count() == 0:
        result = spark.createDataFrame([], gold_schema())
    else:
        result = gold.gold_leads(a, s, d)
    write_parquet_overwrite(result, f"{out}/gold/form_responses_wide")
    return spark.read.parquet(f"{out}/gold/form_responses_wide")


def gold_schema() -> str:
    labels = ", ".join(f"{c} STRING" for c in ["name", "email", "phone", "city"])
    return (f"landing_id STRING, {labels}, landed_at_ts TIMESTAMP, submitted_at_ts TIMESTAMP, "
            "ingested_at_ts TIMESTAMP, typeform_source STRING, utm_source STRING, "
            "utm_medium STRING, utm_campaign STRING, country_final STRING")


# Restartable backfill -------------------------------------------------------------------

def with_run_date(bronze: DataFrame) -> DataFrame:
    """Add the UTC ingest date; rows without one belong to no day and go."""
    return bronze.withColumn("run_date", F.to_date(fx.parse_ingest_timestamp(F.col("ingested_at")))) \
        .where(F.col("run_date").isNotNull())


def dated_answers(bronze: DataFrame) -> DataFrame:
    """Answer rows with the ``run_date`` of their response."""
    answers = bronze.select("run_date", F.posexplode(fx.parse_answers(F.col("answers"))).alias("answer_pos", "a"),
                            "landing_id")
    return answers.select(
        "landing_id", F.col("a.field.id").alias("question_id"), F.col("a.field.ref").alias("question_ref"),
        F.col("a.type").alias("answer_type"), fx.answer_value(F.col("a")).alias("answer_value"),
        F.col("answer_pos").cast("int").alias("answer_pos"), "run_date",
    )


FINISHED_DAYS = "run_date DATE, input STRING"


def backfill_days_restartable(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver for every ingest day, partitioned by run date, resumable.

    All pending days are built by one partitioned write that replaces only
    their partitions; the finished days are then recorded with a digest of
    their input. A restart skips days recorded with the same input and redoes
    the rest, so a stop at any point ends in the same partitions, and late rows
    reach the partition of their day.
    """
    use_utc(spark)
    out = out or history_dir(spark, root, "backfill")
    bronze = common.bronze_responses(spark, root)
    done_dir = f"{out}/_finished_days"
    # With a declared schema, a folder left empty by a write that was cut off reads as no rows.
    finished = if_present(lambda: spark.read.schema(FINISHED_DAYS).parquet(done_dir))
    done = {(str(r["run_date"]), r["input"]) for r in finished.collect()} if finished else set()
    pending = {d: digest for d, digest in unmerged_days(bronze, {}).items() if (d, digest) not in done}
    rows = with_run_date(bronze).where(F.col("run_date").cast("string").isin(list(pending)))
    # Rebalancing puts a day's rows into few files and splits days that are too large for one.
    for name, table in (("form_answers_f", dated_answers(rows)), ("form_submissions_f", rows.select(*silver.submission_columns(), "run_date"))):
        write_parquet_overwrite(table.hint("rebalance", "run_date"), f"{out}/{name}", ["run_date"], dynamic=True)
    if pending:
        spark.createDataFrame([(dt.date.fromisoformat(d), digest) for d, digest in pending.items()], FINISHED_DAYS) \
            .coalesce(1).write.mode("append").parquet(done_dir)
    counts = {n: spark.read.schema("landing_id STRING, run_date DATE").parquet(f"{out}/form_{n}_f").groupBy("run_date")
              .agg(F.count(F.lit(1)).alias(n)) for n in ("submissions", "answers")}
    return counts["submissions"].join(counts["answers"], "run_date", "left").select(
        "run_date", "submissions", F.coalesce(F.col("answers"), F.lit(0)).cast("long").alias("answers")
    )


def gold_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """How the set of gold columns changes from one ingest day to the next."""
    answers = dated_answers(with_run_date(common.bronze_responses(spark, root)))
    labels = gold.question_label_map(silver.questions_dim(common.bronze_questions(spark, root)))
    return gold.column_names_by_day(answers, labels)


# Cumulative facts merged by landing id --------------------------------------------------

KEPT_ORDER = ["_ingested_ts", "answers"]


def merge_exports(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of bronze rows into the kept export per landing id.

    The kept row has the greatest ingest time, then the greatest answers
    text; ``_first_ingested_ts`` keeps the smallest ingest time ever seen.
    """
    rows = batch.where(F.col("landing_id").isNotNull()).select(
        *schemas.BRONZE_RESPONSE_COLUMNS,
        fx.parse_ingest_timestamp(F.col("ingested_at")).alias("_ingested_ts"),
    ).withColumn("_first_ingested_ts", F.col("_ingested_ts"))
    if current is not None:
        rows = current.unionByName(rows)
    firsts = rows.groupBy("landing_id").agg(F.min("_first_ingested_ts").alias("_first"))
    kept = latest_per_group(rows.drop("_first_ingested_ts"), ["landing_id"], KEPT_ORDER)
    return kept.join(firsts, "landing_id").withColumnRenamed("_first", "_first_ingested_ts")


def kept_exports(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    use_utc(spark)
    out = out or history_dir(spark, root, "kept_exports")
    table = VersionedTable(spark, out)
    bronze = common.bronze_responses(spark, root)
    # All pending days are merged in one pass: the merge is associative and
    # idempotent, so this equals merging the days one by one in date order, and
    # a restart resumes with exactly the unfinished days.
    pending = unmerged_days(bronze, table.days())
    if pending:
        batch = with_run_date(bronze).where(F.col("run_date").cast("string").isin(list(pending)))
        merged = merge_exports(table.current(), batch).checkpoint(eager=True)
        table.commit(merged, pending)
    current = table.current()
    if current is None:
        current = spark.createDataFrame([], f"{schemas.BRONZE_RESPONSES}, _ingested_ts TIMESTAMP, "
                                            "_first_ingested_ts TIMESTAMP")
    return current


def upsert_submissions_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cumulative submissions, one row per landing id, newest export winning."""
    kept = kept_exports(spark, root, out)
    return kept.select(
        *silver.submission_columns()[:4],
        F.col("_first_ingested_ts").alias("first_ingested_at_ts"),
        *silver.submission_columns()[4:],
    )


def upsert_answers_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cumulative answers: each landing id's answers come from its kept export only."""
    kept = kept_exports(spark, root, out)
    return silver.answers_fact(kept).select(
        "landing_id", "answer_pos", "question_id", "question_ref", "answer_type", "answer_value"
    )


# Lead table across days -------------------------------------------------------------

LEAD_TABLE = ("email STRING, phone STRING, landing_id STRING, submitted_at_ts TIMESTAMP, "
              "first_day DATE, days_seen INT")
CONTACT_DAY = ("email STRING, phone STRING, submitted_at_ts TIMESTAMP, landing_id STRING, "
               "ingested_at_ts TIMESTAMP, run_date DATE")


def _daily_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned wide responses tagged with their ingest day (rows without one dropped)."""
    a, s, d = common.silver_tables(spark, root)
    cleaned = gold.clean_leads(gold.renamed_wide(a, s, d))
    return cleaned.withColumn("_day", F.to_date("ingested_at_ts"))


def leads_over_days(daily: DataFrame) -> DataFrame:
    """One row per contact from the newest response of each contact and day."""
    return daily.groupBy(*gold.CONTACT_KEYS).agg(
        F.max(F.struct(*gold.RECENCY_ORDER)).alias("best"), F.min("run_date").alias("first_day"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
    ).select(*gold.CONTACT_KEYS, "best.*", "first_day", "days_seen")


def upsert_lead_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored lead table after merging every day's gold by contact.

    Each day's contacts come from that day's responses alone and replace that
    day's partition, one slim row per contact. Days whose input hasn't changed
    are skipped, so a replay or restart changes nothing, while a late row makes
    its day count anew.
    """
    use_utc(spark)
    out = out or history_dir(spark, root, "leads")
    table = VersionedTable(spark, out)
    bronze = common.bronze_responses(spark, root)
    pending = unmerged_days(bronze, table.days())
    if pending:
        rows = with_run_date(bronze).where(F.col("run_date").cast("string").isin(list(pending)))
        labels = gold.question_label_map(silver.questions_dim(common.bronze_questions(spark, root)))
        answers = stage(dated_answers(rows), "dated-answers")
        daily = gold.daily_contacts(answers, rows.select(*silver.submission_columns(), "run_date"), labels)
        newest = latest_per_group(daily.select(*gold.CONTACT_KEYS, "run_date", *gold.RECENCY_ORDER),
                                  [*gold.CONTACT_KEYS, "run_date"], gold.RECENCY_ORDER)
        by_day = f"{out}/by_day"
        write_parquet_overwrite(newest.hint("rebalance", "run_date"), by_day, ["run_date"], dynamic=True)
        table.commit(leads_over_days(spark.read.schema(CONTACT_DAY).parquet(by_day)), pending)
    leads = table.current()
    if leads is None:
        return spark.createDataFrame([], LEAD_TABLE)
    return leads.select("email", "phone", "landing_id", "submitted_at_ts", "first_day", "days_seen")


def lead_history_scd2(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validity intervals of each contact's current response over ingest days.

    Rows are first reduced to one winner per (contact, day), so the per-contact
    window below sees at most one row per day even for the busiest contact.
    """
    from pyspark.sql import Window

    out = out or output_dir(spark, root, "history", "lead_history")
    cleaned = _daily_cleaned(spark, root).where(F.col("_day").isNotNull())
    slim = cleaned.select(F.struct("email", "phone").alias("contact"), "_day",
                          "submitted_at_ts", "landing_id", "ingested_at_ts")
    daily = latest_per_group(slim, ["contact", "_day"], gold.RECENCY_ORDER)
    rank_key = F.struct(*[F.col(c) for c in gold.RECENCY_ORDER])
    w = Window.partitionBy("contact").orderBy("_day")
    running = daily.withColumn(
        "current", F.max(rank_key).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("prev", F.lag(F.col("current.landing_id")).over(w))
    changes = running.where(
        F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("current.landing_id"))
    ).select("contact", F.col("current.landing_id").alias("landing_id"), F.col("_day").alias("valid_from"))
    w2 = Window.partitionBy("contact").orderBy("valid_from")
    history = changes.withColumn("valid_to", F.lead("valid_from").over(w2)).select(
        F.col("contact.email").alias("email"), F.col("contact.phone").alias("phone"),
        "landing_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )
    write_parquet_overwrite(history, out)
    return spark.read.parquet(out)
