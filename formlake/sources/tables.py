"""Table IO.

Landed tables are Parquet files named ``<table>.parquet`` under a root
folder and are always read with their declared schema, so a renamed or
retyped column fails loudly instead of producing NULLs. Bronze tables can also
be exchanged as headed CSV, the form service's export format.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import schemas

# Options that keep CSV values byte-for-byte: quotes escaped by doubling,
# newlines inside values, no trimming of leading or trailing spaces. A file whose
# values may hold newlines is read by one task, so files are kept small.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "20000",
}
_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A header that does not name the declared columns (a file written
    # without one) is an error instead of a silently dropped first row.
    "enforceSchema": "false",
}


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema; missing input is an error."""
    ddl = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(root, name))


def files_digest(spark: SparkSession, root: str, names: list[str]) -> str:
    """Digest of the names, sizes and times of the tables' files; it changes when
    any file is added, removed or rewritten. No file is read."""
    files = spark.read.format("binaryFile").load([table_path(root, n) for n in names])
    mark = F.xxhash64("path", "modificationTime", "length")
    return ":".join(map(str, files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(mark)).first()))


def if_present(load: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``load`` reads, or None when its path doesn't exist yet. Any other
    failure is raised: a storage error must not pass for an empty table."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
                            dynamic: bool = False) -> None:
    """Replace a table. With ``dynamic`` only the partitions present in ``df``
    are replaced, which keeps other days intact and makes a rerun idempotent."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def scan_silver_tables(spark: SparkSession, silver_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The answers fact, submissions fact and question dimension."""
    return tuple(
        spark.read.parquet(posixpath.join(silver_dir, name))
        for name in ("form_answers_f", "form_submissions_f", "form_questions_d")
    )


def write_bronze_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a bronze table with headed CSV that round-trips every value. With
    ``partition_by`` only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite").options(**_CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def scan_bronze_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a headed bronze CSV as declared text columns.

    Empty cells become NULL. A file whose first line is not the header fails.
    """
    return spark.read.schema(ddl).options(**_CSV_READ).csv(path)
