import os

import pytest
from pyspark.sql import functions as F

from formlake import schemas
from formlake.plans import core
from formlake.sources import scan_bronze_csv, write_bronze_csv


def test_csv_round_trip_keeps_values(spark, scratch):
    # Made-up values exercising CSV quoting.
    rows = [("a,b", ' "quoted" ', "line1\nline2", "  padded  ", "ü🙂", ""),
            (None, "x", "y", "z", "{'a': 'b'}", "[]")]
    df = spark.createDataFrame(rows, schemas.BRONZE_RESPONSES)
    path = os.path.join(scratch, "bronze")
    write_bronze_csv(df, path)
    write_bronze_csv(df, path)
    back = sorted(scan_bronze_csv(spark, path, schemas.BRONZE_RESPONSES).collect(), key=str)
    expected = sorted([tuple(None if v == "" else v for v in r) for r in rows], key=str)
    assert [tuple(r) for r in back] == expected


def test_csv_of_one_large_partition_is_read_by_several_tasks(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).select(F.col("id").cast("string").alias("landing_id"), *(
        F.lit("a\nb").alias(c) for c in schemas.BRONZE_RESPONSE_COLUMNS[1:]))
    path = os.path.join(scratch, "bronze")
    write_bronze_csv(rows, path)
    back = scan_bronze_csv(spark, path, schemas.BRONZE_RESPONSES)
    assert len(back.inputFiles()) == 3
    assert back.exceptAll(rows).count() == 0 and back.count() == 50_000


def test_headerless_csv_is_rejected(spark, scratch):
    path = os.path.join(scratch, "noheader.csv")
    with open(path, "w") as f:
        f.write("L1,a,b,c,d,e\n")
    with pytest.raises(Exception):
        scan_bronze_csv(spark, path, schemas.BRONZE_RESPONSES).collect()


def test_bronze_round_trip_job(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    back = core.bronze_csv_roundtrip(spark, root)
    src = spark.read.parquet(os.path.join(root, "bronze_responses.parquet"))
    fix = [tuple(None if v == "" else v for v in r) for r in src.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(fix, key=str)


def test_silver_layer_counts_and_rerun(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    first = dict(core.silver_layer(spark, root, out=scratch).collect())
    second = dict(core.silver_layer(spark, root, out=scratch).collect())
    assert first == second
    assert first["form_submissions_f"] == spark.read.parquet(os.path.join(root, "bronze_responses.parquet")).count()


def test_silver_layer_reads_its_csv_in_several_tasks(spark, scratch):
    rows = spark.range(0, 25_000, 1, 1).select(F.col("id").cast("string").alias("landing_id"), *(
        F.lit(None).cast("string").alias(c) for c in schemas.BRONZE_RESPONSE_COLUMNS[1:]))
    rows.write.parquet(f"{scratch}/bronze_responses.parquet")
    spark.createDataFrame([], schemas.BRONZE_QUESTIONS).write.parquet(f"{scratch}/bronze_questions.parquet")
    counts = dict(core.silver_layer(spark, scratch, out=f"{scratch}/out").collect())
    assert counts == {"form_answers_f": 0, "form_submissions_f": 25_000, "form_questions_d": 0}
    assert len(scan_bronze_csv(spark, f"{scratch}/out/bronze/responses", schemas.BRONZE_RESPONSES).inputFiles()) == 2
