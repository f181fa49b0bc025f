"""Exact quantiles over large groups, and changes of gold's columns. All rows are made up."""

import datetime as dt
import json
import random
import statistics

from formlake import schemas
from formlake.operators import ranking, reports
from formlake.plans import history
from formlake.sources.tables import table_path


def test_quantiles_of_a_group_that_spans_tasks(spark):
    rng = random.Random(3)
    groups = {"hot": [float(rng.randint(-50, 400)) for _ in range(3000)], None: [2.0, 1.0], "one": [5.0], "same": [7.0] * 10}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("empty", None)]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    got = ranking.ordered_values(df, ["k"], "v").groupBy("k").agg(
        ranking.median("v"), ranking.value_at("v", "(9 * total + 9) div 10")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        k: (statistics.median(v), sorted(v)[(9 * len(v) + 9) // 10 - 1]) for k, v in groups.items()}


def test_income_reports(spark):
    leads = [("a", "Peru", "10"), ("b", "Peru", "11"), ("c", "Peru", " 12 "), ("d", "Peru", "13"), ("e", "Peru", "900"),
             ("f", None, "5"), ("g", None, "8"), ("h", "Chad", "no"), ("i", "Chad", "-1")]
    gold = spark.createDataFrame(leads, "landing_id STRING, country_final STRING, annual_income STRING")
    medians = {r.country_final: tuple(r)[1:] for r in reports.median_income_by_country(gold).collect()}
    assert medians == {"Peru": (5, 12.0, 10.0, 900.0), None: (2, 6.5, 5.0, 8.0)}
    assert [tuple(r) for r in reports.income_outliers(gold).collect()] == [("e", "Peru", 900.0, 12.0, 1.0, 888.0)]


def test_completion_times_and_devices(spark):
    opened = dt.datetime(2025, 3, 1, 10)
    rows = [("F", ("web", None), 10), ("F", ("web", None), 30), ("F", ("web", "x"), None), (None, ("app", "x"), -5)]
    kept = spark.createDataFrame(
        [(f, m, opened, None if s is None else opened + dt.timedelta(seconds=s)) for f, m, s in rows],
        "form_id STRING, meta STRUCT<platform: STRING, browser: STRING>, landed_at_ts TIMESTAMP, submitted_at_ts TIMESTAMP")
    times = {tuple(r) for r in reports.completion_time_by_form(kept).collect()}
    assert times == {("F", 2, 20.0, 30.0, 20.0), (None, 1, -5.0, -5.0, -5.0)}
    devices = {tuple(r) for r in reports.device_breakdown(kept).collect()}
    assert devices == {("web", None, 2, 0.5, 20.0), ("web", "x", 1, 0.25, None), ("app", "x", 1, 0.25, -5.0)}


def test_shares_add_up(spark):
    gold = spark.createDataFrame([("s",), ("s",), (None,), ("S",)], "available_funding STRING")
    assert {tuple(r) for r in reports.funding_distribution(gold).collect()} == {("s", 2, 0.5), (None, 1, 0.25), ("S", 1, 0.25)}


def test_columns_appear_and_disappear(spark, scratch):
    def response(day, *refs):
        answers = [{"field": {"id": "q", "ref": r}, "type": "text", "text": "x"} for r in refs]
        return f"L{day}", None, None, f"2025-03-{day:02} 10:00:00" if day else None, "{}", json.dumps(answers)

    responses = [response(1, "r1", "r2"), response(2), response(3, "r2", "r2", "r3", "new"), response(4, None), response(0, "lost")]
    questions = [("q1", "What is your email?", "r1", "{}", "True", "email"), ("q2", "What is your email?", "r2", "{}", "True", "email"),
                 ("q3", "What is your email?", "r3", "{}", "True", "email")]
    spark.createDataFrame(responses, schemas.BRONZE_RESPONSES).write.parquet(table_path(scratch, "bronze_responses"))
    spark.createDataFrame(questions, schemas.BRONZE_QUESTIONS).write.parquet(table_path(scratch, "bronze_questions"))
    got = [(r.ingest_date.day, r.column_names, r.added, r.removed)
           for r in history.gold_schema_drift(spark, scratch).orderBy("ingest_date").collect()]
    assert got == [
        (1, ["email", "email_2"], ["email", "email_2"], []),
        (3, ["email", "email_2", "new"], ["new"], []),
        (4, [], [], ["email", "email_2", "new"]),
    ]
