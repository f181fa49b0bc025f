"""Session-level helpers shared by the plans.

Plans never create or stop a session. They only make sure the session reads
and writes times in UTC, and they place the tables they write under a folder
that every executor can reach: the session's checkpoint folder
(``spark.checkpoint.dir``), unless the caller passes an explicit output path.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all form times are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, because falling back to a folder that
    only one machine can see would lose data when an executor goes away.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster, "
            "or pass an explicit output path"
        )
    return directory


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder for a table derived from the tables under ``root``.

    Different input roots get different folders, so jobs over two datasets
    never overwrite each other's output.
    """
    return posixpath.join(shared_dir(spark), "formlake", _digest(root), *parts)


def _digest(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def history_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder for a table that later applications carry on with.

    ``spark.formlake.warehouse`` names a lasting shared folder. Without it the
    table lives, like other outputs, as long as the application.
    """
    warehouse = spark.conf.get("spark.formlake.warehouse", None)
    if not warehouse:
        return output_dir(spark, root, "history", *parts)
    return posixpath.join(warehouse, _digest(root), *parts)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
