"""Checks on fetches and forms against plain Python, over the landed tables."""

import datetime as dt
import json
import statistics
from collections import Counter, defaultdict

import pytest

from formlake.functions import form_id_from_referer, parse_metadata
from formlake.plans import analysis, common, core


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def time_of(text):
    """An instant with a zone, else None."""
    try:
        parsed = dt.datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None) if parsed.tzinfo and text[10] == "T" else None


def day_of(text):
    return time_of(text) and time_of(text).date()


def reply_items(payload):
    try:
        reply = json.loads(payload)
    except ValueError:
        return None
    return reply.get("items") if isinstance(reply, dict) else None


def with_form(spark, root, table):
    rows = spark.read.parquet(f"{root}/{table}.parquet")
    return rows.withColumn("form", form_id_from_referer(parse_metadata(rows["metadata"])["referer"])).collect()


@pytest.fixture(scope="module")
def pages(spark, root):
    return spark.read.parquet(f"{root}/form_pages.parquet").collect()


@pytest.fixture(scope="module")
def responses(spark, root):
    """Greatest form and times of each landing id."""
    found = defaultdict(lambda: [None] * 3)
    for r in with_form(spark, root, "bronze_responses"):
        if r.landing_id is not None:
            known = found[r.landing_id]
            for i, new in enumerate((r.form, time_of(r.submitted_at), time_of(r.landed_at))):
                known[i] = max(filter(None, (known[i], new)), default=None)
    return found


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_windows_to_refetch(spark, root, pages):
    asked, forms = defaultdict(list), defaultdict(list)
    for p in pages:
        try:
            day = dt.date.fromisoformat((p.window_since or "")[:10])
        except ValueError:
            continue
        forms[p.form_id].append(day)
        asked[p.form_id, day].append(p)
    expected = []
    for form, days in forms.items():
        for day in (min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)):
            tries = asked[form, day]
            good = [p for p in tries if p.http_status == 200 and reply_items(p.payload) is not None]
            ids = {i.get("landing_id") for p in good for i in reply_items(p.payload)}
            total = max((json.loads(p.payload).get("total_items", 0) for p in good), default=0)
            reason = "never_fetched" if not tries else "failed" if not good else "incomplete" if total > len(ids) else None
            if reason:
                expected.append((form, day, reason, len(tries), max((p.fetched_at for p in tries), default=None)))
    assert expected and rows_of(analysis.windows_to_refetch(spark, root)) == Counter(expected)


def test_page_item_reconciliation(spark, root, pages):
    items = {(p.form_id, day_of(i.get("submitted_at")), i.get("landing_id") or "") for p in pages for i in reply_items(p.payload) or ()}
    exports = with_form(spark, root, "page_exports")
    copies, fetched = Counter(r.landing_id or "" for r in exports), {i for *_, i in items}
    groups = defaultdict(lambda: [0] * 4)
    for form, day, i in items:
        for at, hit in enumerate((True, copies[i] == 0, copies[i] >= 2)):
            groups[form, day][at] += hit
    for r in exports:
        if (r.landing_id or "") not in fetched:
            groups[r.form, day_of(r.submitted_at)][3] += 1
    assert rows_of(analysis.page_item_reconciliation(spark, root)) == Counter((*k, *v) for k, v in groups.items())


def test_lead_funnel(spark, root, responses):
    required, answered = defaultdict(set), defaultdict(set)
    for q in analysis.land_form_definitions(spark, root).collect():
        required[q.form_id] |= {q.question_ref} if q.question_required == "True" else set()
    for a in common.answers(spark, root).select("landing_id", "question_ref").collect():
        answered[a.landing_id].add(a.question_ref)
    gold = {r.landing_id for r in core.gold_leads(spark, root).select("landing_id").collect()}
    groups = defaultdict(lambda: [0, 0, None, 0])
    for i, (form, submitted, landed) in responses.items():
        at = submitted or landed
        group = groups[form, at and at.date()]
        group[0] += 1
        group[1] += submitted is not None
        group[3] += i in gold
        if form in required:
            group[2] = (group[2] or 0) + (submitted is not None and required[form] <= answered[i])
    assert rows_of(analysis.lead_funnel_by_form(spark, root)) == Counter((*k, *v) for k, v in groups.items())


def test_lead_volume_anomalies(spark, root, responses):
    counts = defaultdict(Counter)
    for form, submitted, _ in responses.values():
        if form and submitted:
            counts[form][submitted.date()] += 1
    last, expected = max(map(max, counts.values())), []
    for form, found in counts.items():
        days = [min(found) + dt.timedelta(i) for i in range((last - min(found)).days + 1)]
        for i in range(28, len(days)):
            usual, n = statistics.median(found[d] for d in days[i - 28:i]), found[days[i]]
            if (n - usual) ** 2 > 9 * max(usual, 1):
                expected.append((form, days[i], n, float(usual), "high" if n > usual else "low"))
    assert expected and rows_of(analysis.lead_volume_anomalies(spark, root)) == Counter(expected)


def test_lead_journeys(spark, root, responses):
    people, steps = defaultdict(list), defaultdict(list)
    for r in analysis.contact_identity_components(spark, root).collect():
        form, submitted, _ = responses[r.landing_id]
        if form and submitted:
            people[r.component_id].append((submitted, r.landing_id, form))
    for person, path in people.items():
        path = [None, *sorted(path), None]
        for a, b in zip(path, path[1:], strict=False):
            steps[a and a[2], b and b[2]].append((person, (b[0] - a[0]) / dt.timedelta(hours=1) if a and b else None))
    got = {(r.from_form, r.to_form): r for r in analysis.lead_journeys(spark, root).collect()}
    assert got.keys() == steps.keys()
    for pair, taken in steps.items():
        assert (got[pair].steps, got[pair].people) == (len(taken), len({p for p, _ in taken}))
        assert got[pair].median_hours == (pytest.approx(statistics.median(h for _, h in taken)) if all(pair) else None)
