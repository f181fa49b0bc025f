"""Erasing a person from bronze, silver and gold on request.

The tables are kept under one folder, partitioned by ingest day. A request
rewrites only the days that hold rows of the person. The log says how many rows
went from each table and nothing about whom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.config import history_dir, use_utc
from formlake.operators import gold, silver
from formlake.plans import common
from formlake.plans.history import NO_DAY
from formlake.sources import write_parquet_overwrite
from formlake.sources.staging import stage, within, without
from formlake.sources.tables import if_present

TABLES = {"bronze_responses": schemas.BRONZE_RESPONSES, "form_answers_f": schemas.ANSWERS_FACT,
          "form_submissions_f": schemas.SUBMISSIONS_FACT}
LEADS = "form_responses_wide"


def names_contact(email: str | None, phone: str | None) -> Column:
    """Whether a bronze row's answers give the email or phone. Emails are compared
    without case and surrounding white space, phones by their digits. In answers
    that don't parse, the email is looked for in the text."""
    wanted_email, wanted_phone = fx.normalize_email(F.lit(email).cast("string")), fx.phone_digits(F.lit(phone).cast("string"))
    answers = fx.parse_answers(F.col("answers"))
    given = F.exists(answers, lambda a: F.coalesce(
        ((a["type"] == "email") & (fx.normalize_email(fx.answer_value(a)) == wanted_email))
        | ((a["type"] == "phone_number") & (fx.phone_digits(fx.answer_value(a)) == wanted_phone)), F.lit(False)))
    unreadable = ~fx.is_blank(F.col("answers")) & F.lower("answers").contains(wanted_email)
    return F.coalesce(given, unreadable, F.lit(False))


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(f"{TABLES[name]}, _day STRING").parquet(f"{folder}/{name}")


def _replace_days(spark: SparkSession, folder: str, bronze: DataFrame, days: list[str]) -> None:
    """Replace some days in bronze and silver, also days without rows left.
    Without ``days`` the tables are loaded for the first time.

    Only bronze is shuffled by day. Silver is built from its stored files, each of
    which holds rows of one day.
    """
    def replace(name: str, rows: DataFrame) -> None:
        write_parquet_overwrite(rows, f"{folder}/{name}", ["_day"], dynamic=True)
        left = {r["_day"] for r in rows.select("_day").distinct().collect()} if days else set()
        for day in sorted(set(days) - left):
            write_parquet_overwrite(spark.createDataFrame([], TABLES[name]), f"{folder}/{name}/_day={day}")

    replace("bronze_responses", bronze.hint("rebalance", "_day"))
    stored = _read(spark, folder, "bronze_responses")
    stored = stored.where(F.col("_day").isin(days)) if days else stored
    replace("form_answers_f", silver.answers_fact(stored, ["_day"]))
    replace("form_submissions_f", stored.select(*silver.submission_columns(), "_day"))


def _build_gold(spark: SparkSession, folder: str, questions: DataFrame) -> None:
    answers, submissions = (_read(spark, folder, name).drop("_day") for name in ("form_answers_f", "form_submissions_f"))
    write_parquet_overwrite(gold.gold_leads(answers, submissions, silver.questions_dim(questions)), f"{folder}/{LEADS}")


def _row_counts(spark: SparkSession, folder: str, questions: DataFrame) -> dict[str, int]:
    """Rows of each table. Gold that isn't built yet counts as it would be."""
    counts = {name: _read(spark, folder, name).count() for name in TABLES}
    leads = if_present(lambda: spark.read.parquet(f"{folder}/{LEADS}"))
    return {**counts, LEADS: leads.count() if leads else gold.lead_count(_read(spark, folder, "form_answers_f"), silver.questions_dim(questions))}


def erase_contact(spark: SparkSession, root: str, email: str | None = "qa.inbox@formtest.example",
                  phone: str | None = "+15550100000", out: str | None = None) -> DataFrame:
    """Remove every response given with an email or phone, in all its exports,
    and return the bronze rows that remain.

    The tables lie under ``out``; the first request loads them from the landed
    responses and builds gold once, without the person. Rows without a landing id
    go only when they name the person themselves. A request that was cut off is
    finished by making it again, and making it once more removes nothing.
    """
    use_utc(spark)
    folder = out or history_dir(spark, root, "erasable")
    questions = common.bronze_questions(spark, root)
    first = if_present(lambda: spark.read.parquet(f"{folder}/{LEADS}")) is None
    if first:
        day = F.to_date(fx.parse_ingest_timestamp(F.col("ingested_at"))).cast("string")
        landed = common.bronze_responses(spark, root).withColumn("_day", F.coalesce(day, F.lit(NO_DAY)))
        _replace_days(spark, folder, landed, [])

    rows = _read(spark, folder, "bronze_responses").withColumn("_named", names_contact(email, phone))
    named = stage(rows.where("_named").select("landing_id", "_day"), "named-rows")
    ids = named.where("landing_id IS NOT NULL").select("landing_id")
    copies = within(rows.select("landing_id", "_day"), [F.col("landing_id")], ids, [F.col("landing_id")])
    days = sorted(r["_day"] for r in named.select("_day").union(copies.select("_day")).distinct().collect())
    if days:
        before = _row_counts(spark, folder, questions)
        touched = rows.where(F.col("_day").isin(days) & ~F.col("_named")).drop("_named")
        # Stored before the days it comes from are replaced.
        remaining = stage(without(touched, [F.col("landing_id")], ids, [F.col("landing_id")]), "remaining-rows")
        _replace_days(spark, folder, remaining, days)
    if days or first:
        _build_gold(spark, folder, questions)
    if days:
        after = _row_counts(spark, folder, questions)
        spark.createDataFrame([(name, before[name] - after[name]) for name in before], "table_name STRING, erased_rows BIGINT") \
            .withColumn("erased_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/erasures")
    return _read(spark, folder, "bronze_responses").drop("_day")
