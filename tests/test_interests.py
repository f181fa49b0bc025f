"""Choices, scores, recovered responses and form versions against plain Python.
All responses and forms built here are made up."""

import datetime as dt
import itertools
import json
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formlake import schemas
from formlake.operators import asked, interests, scoring
from formlake.plans import analysis


def picks(*labels):
    return json.dumps([{"field": {"id": "s"}, "choices": {"labels": list(labels)}}, {"text": "x"}])


def chosen_sets(baskets, least):
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    return {s: n for s, n in counts.items() if n / len(baskets) >= least}


def test_service_interest_sets(spark):
    rows = [("a", picks("Ads", "ads")), ("a", picks("Coaching")), ("b", picks("Ads", "Ads", None)), ("c", picks("Ads", "Coaching", "É")),
            ("d", picks()), ("e", None), (None, picks("Ads")), ("f", '{"choices": {"labels": "Ads"}}'), ("g", "[" + picks("Ads"))]
    bronze = spark.createDataFrame([(i, None, None, None, None, a) for i, a in rows], schemas.BRONZE_RESPONSES)
    baskets = [{"Ads", "ads", "Coaching"}, {"Ads"}, {"Ads", "Coaching", "É"}]
    for least in (0.01, 2 / 3, 1.0):
        expected = chosen_sets(baskets, least)
        got = interests.service_interest_sets(bronze, least).collect()
        assert {tuple(r.labels): r.responses for r in got} == expected and len(got) == len(expected)
        for r in got:
            alone = [sum(x in b for b in baskets) / 3 for x in r.labels]
            assert r.support == r.responses / 3 and r.lift == pytest.approx(r.support / float(statistics.geometric_mean(alone) ** len(alone)))
    assert interests.service_interest_sets(bronze.limit(0)).count() == 0


def test_service_interest_sets_of_landed_responses(spark, data_root):
    root = f"{data_root}/sf0.001"
    baskets = defaultdict(set)
    for r in spark.read.parquet(f"{root}/bronze_responses.parquet").collect():
        text = (r.answers or "").strip('"')
        try:
            answers = json.loads(text)
        except ValueError:
            try:
                answers = json.loads(text.replace('""', '"'))
            except ValueError:
                continue
        for a in [answers] if isinstance(answers, dict) else answers:
            if r.landing_id is not None and isinstance((a.get("choices") or {}).get("labels"), list):
                baskets[r.landing_id].update(x for x in a["choices"]["labels"] if x is not None)
    expected = chosen_sets([b for b in baskets.values() if b], 0.01)
    assert {tuple(r.labels): r.responses for r in analysis.service_interest_sets(spark, root).collect()} == expected and expected


def scores_of(pages):
    """Latest source and score of each form's response, then counts and shares."""
    latest = {}
    for p in sorted(pages, key=lambda p: (p[2], p[0])):
        try:
            reply = json.loads(p[4])
        except ValueError:
            continue
        for item in (reply.get("items") or []) if isinstance(reply, dict) else []:
            score = (item.get("calculated") or {}).get("score")
            number = isinstance(score, (int, float)) and not isinstance(score, bool)
            latest[p[1], item.get("landing_id") or ""] = (item.get("hidden") or {}).get("source") or None, float(score) if number else None
    counts = Counter((form, source, score) for (form, _), (source, score) in latest.items())
    found = set()
    for (form, source, score), n in counts.items():
        peers = {s: m for (f, o, s), m in counts.items() if (f, o) == (form, source) and s is not None}
        share = None if score is None else sum(m for s, m in peers.items() if s <= score) / sum(peers.values())
        found.add((form, source, score, n, share))
    return found


def test_score_distribution(spark, data_root):
    def page(i, *items):
        return i, "f", dt.datetime(2025, 1, 1 + i // 2), 200, json.dumps({"items": list(items)})

    def item(i, source=None, score=None):
        return {"landing_id": i, "hidden": {"source": source}, "calculated": {"score": score}}

    pages = [
        page(1, item("a", " Google", 5), item("b", "", 1.5), item("c", "ads", -2)), page(2, item("a", "x", 1), item("a", "ads", 7), item("d", "ads", "7")),
        page(3, item("c", "ads", 3), {"landing_id": "e"}, {"calculated": {"score": 9}}, item("g", "ads", True)), page(4),
        (5, "f", dt.datetime(2025, 2, 1), 200, '{"items": [{"landing_id": "z"'), (6, "g", dt.datetime(2025, 2, 1), 429, "{}"),
    ]
    got = interests.score_distribution(spark.createDataFrame(pages, schemas.SCORED_PAGES)).collect()
    assert {tuple(r) for r in got} == scores_of(pages) and len(got) == len(scores_of(pages))
    root = f"{data_root}/sf0.01"
    landed = [tuple(r) for r in spark.read.parquet(f"{root}/scored_pages.parquet").select("page_id", "form_id", "fetched_at", "http_status", "payload").collect()]
    got = analysis.score_distribution(spark, root).collect()
    assert {tuple(r) for r in got} == scores_of(landed) and len(got) == len(scores_of(landed))


def test_form_version_performance(spark):
    def form(*fields):
        return json.dumps({"fields": [{"id": i, "validations": {"required": r}} for i, r in fields]})

    definitions = spark.createDataFrame([
        ("f", 1, dt.datetime(2025, 1, 1), form(("n", True), ("m", True), ("o", False))), ("f", 2, dt.datetime(2025, 1, 5), form(("n", False))),
    ], schemas.FORM_DEFINITIONS)
    responses = spark.createDataFrame([
        ("a", "f", dt.datetime(2025, 1, 2, 0, 1), dt.datetime(2025, 1, 2)), ("b", "f", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 3, 0, 0, 10)),
        ("c", "f", dt.datetime(2025, 1, 3), None), ("d", "f", dt.datetime(2025, 1, 5), None), ("e", "f", dt.datetime(2024, 1, 5), None),
        ("g", "h", dt.datetime(2025, 1, 5), None), ("h", None, dt.datetime(2025, 1, 5), None), ("i", "f", None, None),
    ], "landing_id string, form_id string, submitted_at_ts timestamp, landed_at_ts timestamp")
    answers = spark.createDataFrame([("a", "n", "x"), ("a", "m", None), ("a", "n", "y"), ("b", "n", ""), ("b", "o", "z"), ("b", None, "z"), ("c", "m", "1")],
                                    "landing_id string, question_id string, answer_value string")
    got = {tuple(r) for r in asked.form_version_performance(responses, answers, definitions).collect()}
    assert got == {("f", 1, 3, 1 / 3, 1.0, 25.0), ("f", 2, 1, 1.0, 0.0, None)}


def test_segments_divide_leads(spark):
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("landing_id"), F.lit("e").alias("email"), F.lit("p").alias("phone"),
        F.when(F.col("id") % 3 > 0, F.col("id") * 100).cast("string").alias("annual_income"), F.lit(None).cast("string").alias("available_funding"),
        F.element_at(F.array(*map(F.lit, ("France", "Peru", "Chad"))), (F.col("id") % 3 + 1).cast("int")).alias("country_final"),
        F.when(F.col("id") == 1, "rare").otherwise("ads").alias("utm_source"))
    sizes = [r["count"] for r in scoring.lead_segments(rows, k=3).groupBy("segment").count().collect()]
    assert sorted(sizes) == [200, 200, 200]


def test_every_word_has_a_topic(spark):
    texts = spark.createDataFrame([("Launch plan, launch",), ("launch",), ("the",), ("",), (None,), ("zebra",)], "text string")
    topics = scoring.free_text_topics(texts, k=2, terms=3).collect()
    assert sum(r.answers for r in topics) == 3
    assert {w for r in topics for w in r.top_terms} == {"launch", "plan", "zebra"}
