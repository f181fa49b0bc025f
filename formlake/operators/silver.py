"""Bronze -> silver: the answers fact, the submissions fact, the question dimension.

Every operator here is a narrow transformation (no shuffle): one bronze row
maps to zero or more silver rows independently of all other rows, so the
work splits by input file and scales with the number of executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake import schemas
from formlake.functions.urls import decode_param


def answers_fact(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per answer of every bronze response, with the columns to ``keep``.

    ``answer_pos`` is the answer's 0-based position in its response, which
    makes a response's first answer to a question well defined. Repeated
    bronze rows give repeated answer rows; a NULL landing id is kept.
    """
    # The parse sits inside posexplode so it is evaluated once per row.
    exploded = bronze.select(
        "landing_id", *keep,
        F.posexplode(fx.parse_answers(F.col("answers"))).alias("answer_pos", "a"),
    )
    return exploded.select(
        "landing_id",
        F.col("a.field.id").alias("question_id"),
        F.col("a.field.ref").alias("question_ref"),
        F.col("a.type").alias("answer_type"),
        fx.answer_value(F.col("a")).alias("answer_value"),
        F.col("answer_pos").cast("int").alias("answer_pos"),
        *keep,
    )


def submission_columns(decode: bool = False) -> list[Column]:
    """Projection from a bronze response to its submission columns."""
    referer = fx.parse_metadata(F.col("metadata"))["referer"]
    return [
        F.col("landing_id"),
        fx.parse_event_timestamp(F.col("landed_at")).alias("landed_at_ts"),
        fx.parse_event_timestamp(F.col("submitted_at")).alias("submitted_at_ts"),
        fx.parse_ingest_timestamp(F.col("ingested_at")).alias("ingested_at_ts"),
        *fx.url_attribution(referer, decode=decode),
    ]


def submissions_fact(bronze: DataFrame, decode: bool = False) -> DataFrame:
    """One submission row per bronze row: UTC times and referrer attribution.

    Attribution values stay undecoded unless ``decode`` is set.
    """
    return bronze.select(*submission_columns(decode))


def decoded_attribution(submissions: DataFrame) -> DataFrame:
    """URL-decode the attribution of submission rows.

    ``+`` becomes a space and ``%XX`` escapes are read as UTF-8; a malformed
    escape nulls only that column.
    """
    return submissions.select(
        "landing_id",
        *[decode_param(F.col(c)).alias(c) for c in schemas.ATTRIBUTION_COLUMNS],
    )


def questions_dim(questions: DataFrame, rules=fx.TITLE_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """One dimension row per bronze question: description and short label, with the
    columns to ``keep``."""
    props = fx.parse_question_properties(F.col("question_properties"))
    return questions.select(
        "question_id",
        "question_ref",
        "question_title",
        "question_required",
        "question_type",
        props["description"].alias("question_description"),
        fx.short_question_title(F.col("question_title"), rules).alias("question_title_short"),
        *keep,
    )


def metadata_fields(bronze: DataFrame) -> DataFrame:
    """The five client metadata fields of every bronze row."""
    meta = fx.parse_metadata(F.col("metadata"))
    return bronze.select(
        "landing_id", *[meta[name].alias(name) for name in schemas.METADATA_FIELDS]
    )


def question_choices(questions: DataFrame) -> DataFrame:
    """One row per choice offered by each question, with its 0-based position."""
    choices = fx.parse_question_properties(F.col("question_properties"))["choices"]
    exploded = questions.select(
        "question_id", "question_ref", F.posexplode(choices).alias("choice_pos", "c")
    )
    return exploded.select(
        "question_id",
        "question_ref",
        F.col("choice_pos").cast("int").alias("choice_pos"),
        F.col("c.id").alias("choice_id"),
        F.col("c.ref").alias("choice_ref"),
        F.col("c.label").alias("choice_label"),
    )


def day_bounds(run_date: dt.date | str) -> tuple[Column, Column]:
    """[run date minus one day, run date) as UTC timestamp literals."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    start = dt.datetime.combine(run_date - dt.timedelta(days=1), dt.time())
    end = dt.datetime.combine(run_date, dt.time())
    return (
        F.to_timestamp(F.lit(start.strftime("%Y-%m-%d %H:%M:%S"))),
        F.to_timestamp(F.lit(end.strftime("%Y-%m-%d %H:%M:%S"))),
    )


def daily_window(bronze: DataFrame, run_date: dt.date | str, column: str = "submitted_at") -> DataFrame:
    """Bronze rows submitted on the day before ``run_date`` (UTC), unchanged."""
    start, end = day_bounds(run_date)
    ts = fx.parse_event_timestamp(F.col(column))
    return bronze.where((ts >= start) & (ts < end))
