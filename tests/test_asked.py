"""Answers joined to the form version live at the time. All forms are made up."""

import datetime as dt
import json

import pytest

from formlake import schemas
from formlake.operators.asked import answers_as_asked

NAME = {"id": "n", "title": "Name?", "validations": {"required": True}}
GROUP = {"id": "g", "title": "About you", "properties": {"fields": [
    {"id": "c", "title": "City?", "properties": {"fields": [{"id": "z", "title": "Zip?"}]}}, {"id": "n", "title": "Nested name?"}]}}


def form(*fields):
    return json.dumps({"id": "f", "fields": list(fields)})


def day(n):
    return dt.datetime(2025, 1, n)


DEFINITIONS = [
    ("f", 1, day(2), form(NAME, GROUP)),
    ("f", 2, day(4), form({**NAME, "title": "Full name?", "validations": {}})),
    ("f", 3, day(4), form({"id": "n"})),
    ("f", 4, day(6), '{"fields": [{"id"'),  # cut off
    ("f", None, day(7), form(NAME)),
    ("f", 2, day(8), form(GROUP, NAME)),  # an older version fetched again
    ("f", 2, day(8), form(GROUP, NAME)),
]


def response(landing_id, submitted, *ids, form_id="f"):
    answers = json.dumps([{"field": {"id": i}, "text": f"to {i}"} for i in ids])
    return landing_id, None, submitted, None, "{'referer': 'https://x.example/to/" + form_id + "?a=1'}", answers


@pytest.mark.parametrize("broadcast_versions", [100, 0])
def test_version_live_at_submission(spark, broadcast_versions):
    rows = [
        response("early", "2025-01-01T23:59:59Z", "n"), response("first", "2025-01-02T00:00:00Z", "n", "z", "g", "gone"),
        response("tie", "2025-01-05T00:00:00+00:00", "n"), response("again", "2025-01-09T00:00:00Z", "n"),
        response("other", "2025-01-05T00:00:00Z", "n", form_id="h"), response(None, "bad", "n"), ("none", None, None, None, None, "[]"),
        ("lost", None, "2025-01-05T00:00:00Z", None, None, '[{"text": "t"}]'),
    ]
    got = answers_as_asked(spark.createDataFrame(rows, schemas.BRONZE_RESPONSES),
                           spark.createDataFrame(DEFINITIONS, schemas.FORM_DEFINITIONS), broadcast_versions).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("early", "f", None, 0, "n", None, None, "to n"),
        ("first", "f", 1, 0, "n", "Name?", True, "to n"), ("first", "f", 1, 1, "z", "Zip?", False, "to z"),
        ("first", "f", 1, 2, "g", "About you", False, "to g"), ("first", "f", 1, 3, "gone", None, None, "to gone"),
        ("tie", "f", 3, 0, "n", None, False, "to n"), ("again", "f", 2, 0, "n", "Nested name?", False, "to n"),
        ("other", "h", None, 0, "n", None, None, "to n"), (None, "f", None, 0, "n", None, None, "to n"),
        ("lost", None, None, 0, None, None, None, "t")], key=str)


def test_no_definitions(spark):
    bronze = spark.createDataFrame([response("a", "2025-01-05T00:00:00Z", "n")], schemas.BRONZE_RESPONSES)
    got = answers_as_asked(bronze, spark.createDataFrame([], schemas.FORM_DEFINITIONS)).collect()
    assert [tuple(r) for r in got] == [("a", "f", None, 0, "n", None, None, "to n")]
