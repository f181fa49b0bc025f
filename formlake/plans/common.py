"""Shared steps of the plans: reading landed tables and materializing silver.

Silver is written once per state of its input and then read back, which cuts
the lineage: every later job scans columnar Parquet instead of re-parsing JSON,
and a lost executor only recomputes from those files. When files of the input
are added, removed or rewritten, the next job builds silver anew beside the old
tables, so that jobs still reading those aren't disturbed.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formlake.config import output_dir, use_utc
from formlake.operators import gold, silver
from formlake.sources import read_table, scan_silver_tables, write_parquet_overwrite
from formlake.sources.staging import stage
from formlake.sources.tables import files_digest

_lock = threading.Lock()
# (application, root, table set) -> (digest of the input's files, folder)
_written: dict[tuple[str, str, str], tuple[str, str]] = {}


def forget_silver() -> None:
    """Forget which roots have silver written, so the next job rebuilds it."""
    with _lock:
        _written.clear()


def _written_for_input(spark: SparkSession, root: str, name: str, write: Callable[[str], None]) -> str:
    """Folder that ``write`` filled for the present state of the input."""
    digest = files_digest(spark, root, ["bronze_responses", "bronze_questions"])
    key = (spark.sparkContext.applicationId, root, name)
    with _lock:
        known, folder = _written.get(key, (None, ""))
        if known != digest:
            folder = output_dir(spark, root, name, uuid.uuid4().hex)
            write(folder)
            _written[key] = digest, folder
    return folder


def bronze_responses(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "bronze_responses")


def bronze_questions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "bronze_questions")


def write_silver(bronze: DataFrame, questions: DataFrame, silver_dir: str) -> None:
    """Write the three silver tables, replacing what was there. Responses are
    read once and stored as columns, from which both facts are built."""
    bronze = stage(bronze, "bronze-responses")
    write_parquet_overwrite(silver.answers_fact(bronze), f"{silver_dir}/form_answers_f")
    write_parquet_overwrite(silver.submissions_fact(bronze), f"{silver_dir}/form_submissions_f")
    write_parquet_overwrite(silver.questions_dim(questions), f"{silver_dir}/form_questions_d")


def silver_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Answers fact, submissions fact and question dimension of ``root``,
    built and written when its files have changed."""
    use_utc(spark)
    return scan_silver_tables(spark, _written_for_input(
        spark, root, "silver", lambda folder: write_silver(bronze_responses(spark, root), bronze_questions(spark, root), folder)))


def answers(spark: SparkSession, root: str) -> DataFrame:
    return silver_tables(spark, root)[0]


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return silver_tables(spark, root)[1]


def questions_dim(spark: SparkSession, root: str) -> DataFrame:
    return silver_tables(spark, root)[2]


def gold_frame(spark: SparkSession, root: str) -> DataFrame:
    """The gold lead table of ``root``, written when its files have changed and
    read back, so reports scan only the columns they use."""
    tables = silver_tables(spark, root)
    return spark.read.parquet(_written_for_input(
        spark, root, "gold_snapshot", lambda folder: write_parquet_overwrite(gold.gold_leads(*tables), folder)))


def cleaned_frame(spark: SparkSession, root: str) -> DataFrame:
    """Renamed, cleaned wide responses of ``root``, before deduplication."""
    a, s, d = silver_tables(spark, root)
    return gold.clean_leads(gold.renamed_wide(a, s, d))


def renamed_frame(spark: SparkSession, root: str) -> DataFrame:
    """Renamed wide responses of ``root`` with all needed labels, before cleaning."""
    a, s, d = silver_tables(spark, root)
    return gold.renamed_wide(a, s, d)
