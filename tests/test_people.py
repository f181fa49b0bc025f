"""Who leads are, how they may score and what may be told about them, against
plain Python. All people and scores built here are made up."""

import datetime as dt
import hashlib
import hmac
import json
import math
from collections import Counter, defaultdict

import pytest

from formlake import schemas
from formlake.operators import anonymous, interests
from formlake.plans import analysis, common


def scored_page(i, form, *items):
    found = [{"landing_id": n, "hidden": {"source": source}, "calculated": {"score": score}} for n, source, score in items]
    return i, form, dt.datetime(2025, 1, i), 200, json.dumps({"items": found})


def estimates(spark, *pages):
    rows = interests.predict_lead_score(spark.createDataFrame(pages, schemas.SCORED_PAGES)).collect()
    found = {(r.form_id, r.landing_id): r.predicted_score for r in rows}
    assert len(found) == len(rows)
    return found


def test_estimates_ignore_the_own_score(spark):
    others = [("b", "ads", 4.5), ("c", None, -3), ("d", "ads", None), ("e", "rare", 7)]
    before = estimates(spark, scored_page(1, "f", ("a", "ads", 0.1), *others), scored_page(2, "g", ("a", "ads", 30)))
    after = estimates(spark, scored_page(1, "f", ("a", "ads", 1e300), *others), scored_page(2, "g", ("a", "ads", 30)))
    assert before["f", "a"] == after["f", "a"] and before["f", "b"] != after["f", "b"]
    overall, source = (4.5 - 3 + 7 + 30) / 4, 4.5 + 30
    assert before["f", "a"] == pytest.approx((4.5 + 20 * (source + 20 * overall) / 22) / 21)
    assert None not in before.values()


def test_estimates_need_another_score(spark):
    assert estimates(spark, scored_page(1, "f", ("a", "ads", 5), ("b", "ads", None))) == {("f", "a"): None, ("f", "b"): 5.0}
    assert estimates(spark, scored_page(1, "f")) == {}


def test_estimates_are_as_good_as_source_means(spark, data_root):
    root = f"{data_root}/sf0.1"
    sources = {(r.form_id, r.landing_id): r.source for r in
               interests.latest_scored_items(spark.read.parquet(f"{root}/scored_pages.parquet")).collect()}
    rows = [r for r in analysis.predict_lead_score(spark, root).collect() if r.score is not None]
    scores = defaultdict(list)
    for r in rows:
        scores[sources[r.form_id, r.landing_id]].append(r.score)
    simple = []
    for source, own in scores.items():
        assert len(own) > 1, source
        simple += [(s - (sum(own) - s) / (len(own) - 1)) ** 2 for s in own]
    learned = [(r.score - r.predicted_score) ** 2 for r in rows]
    assert len(rows) >= 100 and math.sqrt(sum(learned)) <= 1.02 * math.sqrt(sum(simple))


def test_people_count_once_per_topic(spark):
    answers = spark.createDataFrame([
        ("a", "job1", "choice", "Nurse", 0), ("a", "job1", "choice", "Cook", 1), ("b", "job2", "choice", " COOK\n", 3), ("b", "job2", "choice", " COOK\n", 3),
        ("c", "job1", "choice", "cook", 0), ("d", "job1", "choice", "Pilot", 0), ("x", "job1", "choice", "Lost", 0), (None, "job1", "choice", "Lost", 0),
        ("a", "us", "boolean", "true", 2), ("b", "us", "boolean", " ", 2), ("c", "name", "text", "Cy", 2), ("c", None, "choice", "y", 2), ("d", "us", "choice", None, 2),
    ], "landing_id string, question_ref string, answer_type string, answer_value string, answer_pos int")
    names = spark.createDataFrame([("job1", "job"), ("job2", "job"), ("us", "us"), ("name", "name")], "question_ref string, base_name string")
    people = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")], "landing_id string, component_id string")
    responses = spark.createDataFrame([("a", dt.datetime(2025, 1, 1)), ("b", dt.datetime(2025, 1, 2)), ("c", None), ("d", None), ("x", None)],
                                      "landing_id string, submitted_at_ts timestamp")
    got = sorted(map(tuple, interests.lead_demographics(answers, names, people, responses).collect()))
    assert got == [("job", "cook", 1, 0.5), ("job", "pilot", 1, 0.5), ("us", "true", 1, 1.0)]


def extract_of(leads, k):
    """Traits and channels to show, by withholding one trait after the other."""
    shown = [[r[2], r[3], r[4]] for r in leads]
    for place in (1, 2, 0):
        sizes = Counter(map(tuple, shown))
        for s in [s for s in shown if sizes[tuple(s)] < k]:
            s[place] = None
    sizes = Counter(map(tuple, shown))
    sources, funds = Counter(r[5] for r in leads), Counter(r[6] for r in leads)
    return Counter((*s, r[5] if sources[r[5]] >= k else None, r[6] if funds[r[6]] >= k else None)
                   for s, r in zip(shown, leads, strict=True) if sizes[tuple(s)] >= k)


def band_of(text):
    if text is None:
        return "unknown"
    return next(label for low, label in ((100000, "100k-250k"), (50000, "50k-100k"), (0, "0-25k")) if float(text) >= low)


def test_nobody_is_singled_out(spark):
    leads = [(f"{i}@x.example", None if i % 3 else str(i), ("Peru", "Chad", None)[i % 7 % 3], ("Lima", "Ica", None, "lima")[i % 11 % 4],
              (None, "10", "60000", "100000")[i * i % 13 % 4], ("ads", None, f"s{i}")[i % 3], "loan" if i < 4 else "cash") for i in range(90)]
    gold = spark.createDataFrame(leads, "email string, phone string, country_final string, city string, annual_income string, utm_source string, available_funding string")
    banded = [(*r[:4], band_of(r[4]), *r[5:]) for r in leads]
    for k in (1, 5, 12, 91):
        got = anonymous.anonymous_lead_extract(gold, "secret", k).collect()
        assert Counter(tuple(r)[1:] for r in got) == extract_of(banded, k)
        assert all(n >= k for n in Counter(tuple(r)[1:4] for r in got).values()) and len({r.lead_key for r in got}) == len(got)
    assert anonymous.anonymous_lead_extract(gold.drop("annual_income", "available_funding"), "s").where("available_funding IS NOT NULL").count() == 0


def test_keys_depend_on_the_secret(spark):
    row = spark.createDataFrame([("é@x.example", None)], "email string, phone string")
    for secret in ("short", "long" * 30):
        got = row.select(anonymous.keyed_digest(secret, row.email, row.phone)).first()[0]
        assert got == hmac.new(secret.encode(), "12:é@x.example-".encode(), hashlib.sha256).hexdigest()


def test_extract_of_landed_leads(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = analysis.anonymous_lead_extract(spark, root, "secret")
    assert min(r["count"] for r in got.groupBy("country_final", "city", "income_band").count().collect()) >= 5
    assert 0 < got.count() <= common.gold_frame(spark, root).count()
    shares = analysis.lead_demographics(spark, root).groupBy("topic").sum("share").collect()
    assert shares and all(r[1] == pytest.approx(1) for r in shares)
