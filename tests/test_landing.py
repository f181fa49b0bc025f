"""Landing of fetched replies and the daily run. All replies and contacts are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from formlake import schemas
from formlake.functions.times import format_ingest_timestamp
from formlake.operators import landing, silver
from formlake.plans import history
from formlake.sources.tables import table_path

FETCHED = dt.datetime(2025, 3, 2, 0, 0, 5, 900_000)


def item(landing_id, at, **values):
    kinds = {"mail": "email", "call": "phone_number", "town": "text", "land": "text"}
    answers = [{"field": {"id": r, "ref": r}, "type": kinds[r], kinds[r]: v} for r, v in values.items()]
    return {"landing_id": landing_id, "landed_at": at, "submitted_at": at, "answers": answers,
            "metadata": {"referer": "https://x.example/to/f?utm_source=ads"}}


def page(page_id, payload, since="2025-03-01", until="2025-03-02", status=200):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return page_id, "f", f"{since}T00:00:00", f"{until}T00:00:00", FETCHED, status, text


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FORM_PAGES)


def test_page_items_become_bronze_rows(spark):
    full = {"landing_id": "a", "landed_at": "x", "submitted_at": "y", "metadata": {"k": None, "n": 1.5}, "answers": [{"new": "é\""}], "token": "t"}
    rows = landing.flatten_response_pages(pages_frame(spark, [
        page(1, {"items": [full, {}, {"landing_id": None, "answers": []}]}), page(2, {"items": []}), page(3, {}),
        page(4, '{"items": [{"landing_id": "cut'), page(5, {"code": "TOO_MANY"}, status=429),
    ])).collect()
    assert [(r.page_id, r.landing_id, r.landed_at, r.submitted_at, r.ingested_at) for r in rows] == [
        (1, "a", "x", "y", "2025-03-02 00:00:05"), (1, "", "", "", "2025-03-02 00:00:05"), (1, "", "", "", "2025-03-02 00:00:05")]
    assert json.loads(rows[0].metadata) == full["metadata"] and json.loads(rows[0].answers) == full["answers"]
    assert (rows[1].metadata, rows[1].answers, rows[2].answers) == ("[]", "[]", "[]")


def test_fetches_without_items_are_reported(spark):
    got = landing.failed_page_fetches(pages_frame(spark, [
        page(1, {"items": [{}]}), page(2, {"items": []}), page(3, {}), page(4, '{"items": ['), page(5, {"code": "TOO_MANY"}, status=429)])).collect()
    assert {(r.page_id, r.reason, r.code) for r in got} == {
        (2, "no_items", None), (3, "no_items", None), (4, "unparseable", None), (5, "http_error", "TOO_MANY")}


def test_items_outside_their_window(spark):
    times = ["2025-02-28T23:59:59Z", "2025-03-01T00:00:00Z", "2025-03-01T23:30:00-01:00", "bad"]
    got = landing.page_window_violations(pages_frame(spark, [page(1, {"items": [item(str(i), t) for i, t in enumerate(times)]})])).collect()
    assert {r.landing_id for r in got} == {"0", "2"}


def definition(version, fields, day=1):
    return "f", version, dt.datetime(2025, 3, day), json.dumps({"id": "f", "fields": fields})


def test_form_fields_become_question_rows(spark):
    group = {"id": "g", "ref": "g", "title": "About you", "type": "group", "properties": {"fields": [{"id": "inner"}]}}
    rows = [definition(1, [{"id": "old"}]), definition(2, [{}, group, {"id": "m", "validations": {"required": True}}]), ("f", 3, FETCHED, '{"fields": [')]
    got = landing.land_form_definitions(spark.createDataFrame(rows, schemas.FORM_DEFINITIONS)).collect()
    assert {(r.question_id, r.question_title, r.question_ref, r.question_required, r.question_type) for r in got} == {
        ("[]", "[]", "[]", "False", "[]"), ("g", "About you", "g", "False", "group"), ("m", "[]", "[]", "True", "[]")}
    assert {r.question_id: json.loads(r.question_properties) for r in got}["g"] == group["properties"]


def test_day_before_the_run_date(spark):
    times = ["2025-03-01T00:00:00Z", "2025-03-01T23:59:59.5Z", "2025-03-02T00:00:00Z", "2025-03-02T01:00:00+02:00", "2025-02-28T23:59:59Z", "bad", None]
    rows = spark.createDataFrame([(t, None, t, None, None, None) for t in times], schemas.BRONZE_RESPONSES)
    assert [r.submitted_at for r in silver.daily_window(rows, "2025-03-02").collect()] == [times[i] for i in (0, 1, 3)]


def test_ingest_stamp_has_whole_seconds(spark):
    assert spark.createDataFrame([(FETCHED,)], "t timestamp").select(format_ingest_timestamp(F.col("t"))).first()[0] == "2025-03-02 00:00:05"


@pytest.fixture
def landed(spark, scratch):
    """Two run dates; the later one has two contacts, an item outside its window and a repeated page."""
    later = page(2, {"items": [
        item("a", "2025-03-01T10:00:00Z", mail="ann@x.example", call="+1", town="new york", land="Peru"),
        item("b", "2025-03-01T12:00:00Z", mail="ann@x.example", call="+1", town="BONN"),
        item("c", "2025-03-01T09:00:00Z", mail="cy@x.example"), item("late", "2025-03-02T09:00:00Z", mail="no@x.example")]})
    pages = [page(1, {"items": [item("z", "2025-02-28T10:00:00Z", mail="zed@x.example")]}, "2025-02-28", "2025-03-01"), later, (3, *later[1:]),
             page(4, {}, "2025-03-05", "2025-03-06")]
    pages_frame(spark, pages).write.parquet(table_path(scratch, "form_pages"))
    titles = {"mail": "Your email?", "call": "Your phone?", "town": "Which city?", "land": "Which country?"}
    spark.createDataFrame([definition(1, [{"id": r, "ref": r, "title": t, "type": "text"} for r, t in titles.items()])],
                          schemas.FORM_DEFINITIONS).write.parquet(table_path(scratch, "form_definitions"))
    return scratch


def test_daily_run_from_pages_to_gold(spark, landed):
    got = history.medallion_daily_run(spark, landed, out=f"{landed}/out")
    assert {(r.landing_id, r.email, r.phone, r.city, r.name, r.country_final, r.utm_source, str(r.submitted_at_ts)) for r in got.collect()} == {
        ("b", "ann@x.example", "1", "Bonn", None, None, "ads", "2025-03-01 12:00:00"),
        ("c", "cy@x.example", None, None, None, None, "ads", "2025-03-01 09:00:00")}
    assert {r.email for r in history.medallion_daily_run(spark, landed, "2025-03-01").collect()} == {"zed@x.example"}
    assert history.medallion_daily_run(spark, landed, "2025-03-06").count() == 0


def test_failed_landing_writes_no_gold(spark, landed):
    os.rename(table_path(landed, "form_definitions"), f"{landed}/elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        history.medallion_daily_run(spark, landed, "2025-03-02", f"{landed}/out")
    assert not os.path.exists(f"{landed}/out/gold")
