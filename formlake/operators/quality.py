"""Data-quality checks over bronze and silver.

Distinct counts over keys that can be hot (a form, a question, a contact) are
written as two levels of grouping -- first by (key, item), then by key --
so both levels aggregate partially on the map side and no task receives all
items of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.operators import silver
from formlake.operators.ranking import latest_per_group
from formlake.sources.sizing import broadcast_if_small

# Quarantine reasons, in ascending order so the reasons array needs no sort.
REASONS = [
    "bad_answers", "bad_ingested_at", "bad_landed_at", "bad_metadata",
    "bad_submitted_at", "missing_landing_id", "missing_metadata", "no_answers",
]


def _with_answer_count(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``_n_answers``, NULL where the answers don't parse. Being
    a column of its own, the parse runs once for all checks that need it."""
    return bronze.select(*schemas.BRONZE_RESPONSE_COLUMNS, F.size(fx.parse_answers(F.col("answers"))).alias("_size")) \
        .withColumn("_n_answers", F.when(F.col("_size") >= 0, F.col("_size"))).drop("_size")


def reason_flags() -> dict[str, F.Column]:
    """Column per quarantine reason, true when a row of ``_with_answer_count`` carries it."""
    blank = fx.is_blank(F.col("answers"))
    return {
        "bad_answers": ~blank & F.col("_n_answers").isNull(),
        "bad_ingested_at": fx.parse_ingest_timestamp(F.col("ingested_at")).isNull(),
        "bad_landed_at": fx.parse_event_timestamp(F.col("landed_at")).isNull(),
        "bad_metadata": fx.metadata_is_unparseable(F.col("metadata")),
        "bad_submitted_at": fx.parse_event_timestamp(F.col("submitted_at")).isNull(),
        "missing_landing_id": F.col("landing_id").isNull(),
        "missing_metadata": F.col("metadata").isNull(),
        "no_answers": blank | F.coalesce(F.col("_n_answers") == 0, F.lit(False)),
    }


def with_reasons(bronze: DataFrame) -> DataFrame:
    flags = reason_flags()
    reasons = F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in REASONS]))
    return _with_answer_count(bronze).select(*schemas.BRONZE_RESPONSE_COLUMNS, reasons.alias("reasons"))


def quarantine_bad_responses(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver cannot use fully, each with its sorted reasons."""
    # A filter on the reasons would be moved below them and parse the texts again
    # for every check; exploding none or one array of them parses each text once.
    found = F.filter(F.array("reasons"), lambda r: F.size(r) > 0)
    return with_reasons(bronze).select(*schemas.BRONZE_RESPONSE_COLUMNS, F.explode(found).alias("reasons"))


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's texts, NULL and empty text told apart, so that whole
    rows can be compared without shuffling them."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def quality_by_ingest_day(bronze: DataFrame) -> DataFrame:
    """Daily quality counts by UTC ingest date (unparseable dates form one NULL day)."""
    flags = reason_flags()
    ingested = fx.parse_ingest_timestamp(F.col("ingested_at"))
    submitted = fx.parse_event_timestamp(F.col("submitted_at"))
    late = F.datediff(F.to_date(ingested), F.to_date(submitted)) >= 2
    rows = _with_answer_count(bronze).select(
        F.to_date(ingested).alias("ingest_date"), row_digest(schemas.BRONZE_RESPONSE_COLUMNS).alias("digest"),
        flags["bad_submitted_at"].cast("long").alias("bad_submitted"),
        flags["bad_metadata"].cast("long").alias("bad_metadata"),
        flags["bad_answers"].cast("long").alias("bad_answers"),
        flags["no_answers"].cast("long").alias("no_answers"),
        F.coalesce(late, F.lit(False)).cast("long").alias("late_rows"),
        F.coalesce(F.col("_n_answers"), F.lit(0)).cast("long").alias("answer_rows"),
    )
    measures = ["bad_submitted", "bad_metadata", "bad_answers", "no_answers", "late_rows", "answer_rows"]
    # Identical rows share every measure, so grouping by the row's digest first
    # yields the distinct-row count and collapses copies map-side.
    per_row = rows.groupBy("ingest_date", "digest").agg(
        F.count(F.lit(1)).alias("copies"), *[F.sum(m).alias(m) for m in measures]
    )
    return per_row.groupBy("ingest_date").agg(
        F.sum("copies").alias("row_count"),
        *[F.sum(m).cast("long").alias(m) for m in measures[:4]],
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.sum("answer_rows").cast("long").alias("answer_rows"),
    ).select("ingest_date", "row_count", "bad_submitted", "bad_metadata", "bad_answers",
             "no_answers", "repeated_rows", "late_rows", "answer_rows")


def duplicate_responses(bronze: DataFrame) -> DataFrame:
    """Landing ids exported more than once: copies, distinct rows, ingest span,
    and whether anything other than the ingest time differs."""
    other = [c for c in schemas.BRONZE_RESPONSE_COLUMNS if c != "ingested_at"]
    per_row = (
        bronze.where(F.col("landing_id").isNotNull())
        .select("landing_id", "ingested_at", row_digest(other).alias("content"))
        .groupBy("landing_id", "ingested_at", "content").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("ts", fx.parse_ingest_timestamp(F.col("ingested_at")))
    )
    grouped = per_row.groupBy("landing_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("ts").alias("first_ingested"),
        F.max("ts").alias("last_ingested"),
        (F.min("content") != F.max("content")).alias("content_differs"),
    )
    return grouped.where(F.col("copies") >= 2)


def late_arrivals(submissions: DataFrame, min_days: int = 2) -> DataFrame:
    """Submissions ingested ``min_days`` or more UTC days after submission."""
    days = F.datediff(F.to_date("ingested_at_ts"), F.to_date("submitted_at_ts"))
    return submissions.select(
        "landing_id", "submitted_at_ts", "ingested_at_ts", days.cast("int").alias("days_late")
    ).where(F.col("days_late") >= min_days)


def orphan_answer_refs(answers: DataFrame, dim: DataFrame) -> DataFrame:
    """Answered refs that the question dimension does not know."""
    keyed = answers.where(F.col("question_ref").isNotNull())
    per_response = keyed.groupBy("question_ref", "landing_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("question_id").alias("qid")
    )
    stats = per_response.groupBy("question_ref").agg(
        F.sum("n").alias("answer_rows"),
        F.count("landing_id").alias("responses"),
        F.min("qid").alias("example_question_id"),
    )
    known = dim.select("question_ref").where(F.col("question_ref").isNotNull()).distinct()
    return stats.join(known, "question_ref", "left_anti")


def responses_without_answers(submissions: DataFrame, answers: DataFrame) -> DataFrame:
    """Submitted responses that have no answer rows, so never reach gold."""
    subs = submissions.where(F.col("landing_id").isNotNull()).groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.max("submitted_at_ts").alias("latest_submitted_at_ts"),
    )
    answered = answers.select("landing_id").where(F.col("landing_id").isNotNull()).distinct()
    return subs.join(answered, "landing_id", "left_anti")


def response_forms(bronze: DataFrame) -> DataFrame:
    """Distinct (landing_id, form_id) with both known, the form read from the referer."""
    referer = fx.parse_metadata(F.col("metadata"))["referer"]
    return bronze.select(
        "landing_id", fx.form_id_from_referer(referer).alias("form_id")
    ).where(F.col("landing_id").isNotNull() & F.col("form_id").isNotNull()).distinct()


def missing_required_answers(bronze: DataFrame, answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Required questions of a response's form without an answer row, one row per
    response and question; of several forms the smallest id is named."""
    required = broadcast_if_small(
        questions.where(F.col("question_required") == "True")
        .select("form_id", "question_ref").distinct()
    )
    expected = response_forms(bronze).join(required, "form_id")
    answered = answers.select("landing_id", "question_ref").distinct()
    return expected.join(answered, ["landing_id", "question_ref"], "left_anti") \
        .groupBy("landing_id", "question_ref").agg(F.min("form_id").alias("form_id")) \
        .select("landing_id", "form_id", "question_ref")


def most_frequent_type(dim: DataFrame) -> DataFrame:
    """Per ref, its most frequent question type (ties to the smallest)."""
    counts = dim.where(F.col("question_ref").isNotNull()).groupBy("question_ref", "question_type").count()
    best = F.min(F.struct((-F.col("count")).alias("n"), F.col("question_type").alias("t")))
    return counts.groupBy("question_ref").agg(best.getField("t").alias("question_type"))


def answer_type_mix(answers: DataFrame, dim: DataFrame) -> DataFrame:
    """Answer payload types seen per declared question type, with unread values."""
    types = broadcast_if_small(most_frequent_type(dim))
    # Count per ref first: the join then touches one row per (ref, answer type).
    per_ref = answers.groupBy("question_ref", "answer_type").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(F.col("answer_value").isNull(), True)).alias("null_values"),
    )
    typed = per_ref.join(types, "question_ref", "left")
    return typed.groupBy("question_type", "answer_type").agg(
        F.sum("answers").alias("answers"), F.sum("null_values").alias("null_values")
    )


def kept_exports(bronze: DataFrame) -> DataFrame:
    """The bronze row kept per non-NULL landing id: latest ingest, then the
    greatest answers text (NULL lowest); remaining ties go to the greatest
    landed_at, submitted_at, ingested_at and metadata texts, in that order."""
    rows = bronze.where(F.col("landing_id").isNotNull()).withColumn(
        "_ingested_ts", fx.parse_ingest_timestamp(F.col("ingested_at"))
    )
    kept = latest_per_group(rows, ["landing_id"], ["_ingested_ts", "answers"])
    return kept.drop("_ingested_ts")


def kept_submissions(bronze: DataFrame) -> DataFrame:
    """Submissions of the kept export of each landing id, with its form id."""
    kept = kept_exports(bronze)
    referer = fx.parse_metadata(F.col("metadata"))["referer"]
    return kept.select(
        *silver.submission_columns(),
        fx.form_id_from_referer(referer).alias("form_id"),
        fx.parse_metadata(F.col("metadata")).alias("meta"),
        F.col("metadata").alias("_metadata_text"),
        F.col("answers"),
    )
