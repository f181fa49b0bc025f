"""Gold refreshed day by day against gold built anew. All contacts are made up."""

import json

import pytest
from test_history import DAYS as RENAMING_DAYS
from test_history import QUESTIONS, response

from formlake import schemas
from formlake.operators import gold, silver
from formlake.plans import core, refresh
from formlake.sources.tables import table_path
from formlake.streaming.contacts import stream_latest_per_contact

TOWN = ("q9", "Which city do you live in?", "town", "{}", "False", "text")


def with_town(row, town):
    given = [*json.loads(row[5]), {"field": {"id": "q9", "ref": "town"}, "type": "text", "text": town}]
    return *row[:5], json.dumps(given)


STEADY_DAYS = {
    1: [response("a", 1, "10:00", mail_a="ann@x.example"), response("b", 1, "11:00", mail_a="ann@x.example"),
        response("c", 1, "12:00", mail_a="cy@x.example"), response(None, 1, "12:00", mail_a="no@x.example")],
    # "b" comes again with another address, so "ann" falls back to "a"; a new question appears.
    2: [response("b", 2, "11:00", mail_a="AA@x.example"), with_town(response("d", 2, "09:00", mail_a="dee@x.example"), "new york"),
        response("e", 2, "09:00")],
    3: [response("c", 3, "08:00", mail_a="cy@x.example"), with_town(response("f", 3, "10:00", mail_a="cy@x.example"), "bonn"),
        (*response("g", 3, "10:00", mail_a="zed@x.example")[:3], "never", "{}", response("g", 3, "10:00", mail_a="zed@x.example")[5])],
}


@pytest.mark.parametrize("days", [STEADY_DAYS, RENAMING_DAYS])
def test_refreshed_gold_equals_a_full_build(spark, scratch, days):
    root, out = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame([*QUESTIONS, TOWN], schemas.BRONZE_QUESTIONS).write.parquet(table_path(root, "bronze_questions"))
    for day, rows in days.items():
        spark.createDataFrame(rows, schemas.BRONZE_RESPONSES).coalesce(1).write.mode("append").parquet(table_path(root, "bronze_responses"))
        got = refresh.incremental_gold_refresh(spark, root, out)
        expected = core.gold_leads(spark, root, f"{scratch}/full{day}")
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    versions = [e["days"] for e in refresh.VersionedTable(spark, out).committed()]
    refresh.incremental_gold_refresh(spark, root, out)
    assert [e["days"] for e in refresh.VersionedTable(spark, out).committed()] == versions


def test_answers_unfold_after_the_only_shuffle_of_whole_responses(spark, capsys):
    bronze = spark.createDataFrame(STEADY_DAYS[1], schemas.BRONZE_RESPONSES).selectExpr("*", "'2025-01-01' AS _day")
    wanted = spark.createDataFrame([("a",), ("c",)], "landing_id STRING")
    leads = refresh._leads(refresh._parsed(bronze), wanted, [("mail_a", "email")])
    assert sorted((r["landing_id"], r["email"]) for r in leads.collect()) == [("a", "ann@x.example"), ("c", "cy@x.example")]
    leads.explain()
    above, unfolding, _ = capsys.readouterr().out.partition("Generate explode")
    assert unfolding and "Exchange" not in above


@pytest.mark.parametrize("days", [STEADY_DAYS, RENAMING_DAYS])
def test_streamed_contacts_equal_the_batch_result(spark, scratch, days):
    root, source = f"{scratch}/in", f"{scratch}/source"
    questions = spark.createDataFrame([*QUESTIONS, TOWN], schemas.BRONZE_QUESTIONS)
    questions.write.parquet(table_path(root, "bronze_questions"))
    labels = gold.question_label_map(silver.questions_dim(questions))
    # The stream stops after each day and goes on from its checkpoint; days arrive out of order.
    for day in (2, 1, 3):
        rows = spark.createDataFrame(days[day], schemas.BRONZE_RESPONSES).coalesce(1)
        rows.write.mode("append").parquet(source)
        rows.write.mode("append").parquet(table_path(root, "bronze_responses"))
        got = stream_latest_per_contact(spark, source, labels, f"{scratch}/out")
    expected = core.latest_per_contact(spark, root)
    assert sorted(map(str, got.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
