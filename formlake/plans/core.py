"""Jobs of the bronze -> silver -> gold chain.

Each job takes the session and the folder holding the landed tables, writes
the tables it owns (under ``out`` or the session's shared folder) and returns
its result as a DataFrame read back from what it wrote, when it writes one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import schemas
from formlake.config import output_dir, use_utc
from formlake.operators import gold, silver
from formlake.plans import common
from formlake.sources import (
    read_table,
    scan_bronze_csv,
    write_bronze_csv,
    write_parquet_overwrite,
)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_parquet_overwrite(df, path)
    return df.sparkSession.read.parquet(path)


def answers_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze responses -> ``form_answers_f``: one row per answer."""
    out = out or output_dir(spark, root, "jobs", "form_answers_f")
    return _write_and_read(silver.answers_fact(common.bronze_responses(spark, root)), out)


def submissions_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze responses -> ``form_submissions_f``: UTC times and attribution."""
    out = out or output_dir(spark, root, "jobs", "form_submissions_f")
    return _write_and_read(silver.submissions_fact(common.bronze_responses(spark, root)), out)


def questions_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze questions -> ``form_questions_d``: description and short label."""
    out = out or output_dir(spark, root, "jobs", "form_questions_d")
    return _write_and_read(silver.questions_dim(common.bronze_questions(spark, root)), out)


def parse_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The five client metadata fields of every bronze response."""
    return silver.metadata_fields(common.bronze_responses(spark, root))


def question_choices(spark: SparkSession, root: str) -> DataFrame:
    """Choices offered by each question, from its properties."""
    return silver.question_choices(common.bronze_questions(spark, root))


def daily_window(spark: SparkSession, root: str, run_date: str = "2025-03-24") -> DataFrame:
    """Bronze responses submitted on the day before ``run_date`` (UTC)."""
    return silver.daily_window(common.bronze_responses(spark, root), run_date)


def decoded_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Submissions with URL-decoded campaign attribution."""
    return silver.decoded_attribution(common.submissions(spark, root))


def silver_layer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the three silver tables from headed bronze CSV and report row counts.

    The landed bronze tables are first exported as headed CSV (the format the
    form service's export delivers); silver is then built from that CSV, read
    once with the declared all-text schema for both facts.
    """
    use_utc(spark)
    out = out or output_dir(spark, root, "silver_layer")
    bronze_csv = f"{out}/bronze/responses"
    questions_csv = f"{out}/bronze/questions"
    write_bronze_csv(read_table(spark, root, "bronze_responses"), bronze_csv)
    write_bronze_csv(read_table(spark, root, "bronze_questions"), questions_csv)
    return build_silver_from_csv(spark, bronze_csv, questions_csv, f"{out}/silver")


def build_silver_from_csv(spark: SparkSession, responses_csv: str, questions_csv: str,
                          silver_dir: str) -> DataFrame:
    """Headed bronze CSV -> the three silver Parquet tables; returns row counts."""
    use_utc(spark)
    bronze = scan_bronze_csv(spark, responses_csv, schemas.BRONZE_RESPONSES)
    questions = scan_bronze_csv(spark, questions_csv, schemas.BRONZE_QUESTIONS)
    common.write_silver(bronze, questions, silver_dir)
    return silver_counts(spark, silver_dir)


def silver_counts(spark: SparkSession, silver_dir: str) -> DataFrame:
    frames = [
        spark.read.parquet(f"{silver_dir}/{name}")
        .select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in ("form_answers_f", "form_submissions_f", "form_questions_d")
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def pivot_answers(spark: SparkSession, root: str) -> DataFrame:
    """One row per response, one column per question ref."""
    return gold.pivot_answers(common.answers(spark, root))


def wide_responses(spark: SparkSession, root: str) -> DataFrame:
    """Pivoted answers joined to their submissions."""
    a, s, _ = common.silver_tables(spark, root)
    return gold.wide_responses(a, s)


def question_label_map(spark: SparkSession, root: str) -> DataFrame:
    """One short label per question ref."""
    return gold.question_label_map(common.questions_dim(spark, root))


def gold_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Gold column name of every answered question ref."""
    a, _, d = common.silver_tables(spark, root)
    return gold.gold_column_names(a, gold.question_label_map(d))


def clean_leads(spark: SparkSession, root: str) -> DataFrame:
    """Renamed wide responses with standardized country, city and phone."""
    return common.cleaned_frame(spark, root)


def rank_by_recency(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned response ranked within its contact, newest first."""
    return gold.rank_by_recency(common.cleaned_frame(spark, root))


def latest_per_contact(spark: SparkSession, root: str, keep_anonymous: bool = False) -> DataFrame:
    """The response gold keeps for each contact."""
    return gold.latest_per_contact(common.cleaned_frame(spark, root), keep_anonymous)


def gold_leads(spark: SparkSession, root: str, out: str | None = None,
               keep_anonymous: bool = False) -> DataFrame:
    """Silver -> ``form_responses_wide``: one readable row per contact."""
    out = out or output_dir(spark, root, "gold", "form_responses_wide")
    a, s, d = common.silver_tables(spark, root)
    return _write_and_read(gold.gold_leads(a, s, d, keep_anonymous), out)


def bronze_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write bronze responses as headed CSV and read them back as text."""
    use_utc(spark)
    out = out or output_dir(spark, root, "bronze_roundtrip", uuid.uuid4().hex)
    write_bronze_csv(read_table(spark, root, "bronze_responses"), out)
    return scan_bronze_csv(spark, out, schemas.BRONZE_RESPONSES)


def run_date_default() -> dt.date:
    return dt.date(2025, 3, 24)
