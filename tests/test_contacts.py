"""Contact operators against brute-force Python versions on built rows,
including a hot contact, NULL contact keys and tied times."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from formlake.operators import contacts
from formlake.operators.ranking import rank_within_groups

BASE = dt.datetime(2025, 1, 1)


def contact_rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.4
        email = "qa@test.example" if hot else rnd.choice(["a@x.example", "b@x.example", None])
        phone = "+15550100000" if hot else rnd.choice(["+1", None])
        minute = rnd.randrange(0, 600) if hot else rnd.randrange(0, 3000, 7)
        rows.append((email, phone, f"L{i:04d}", BASE + dt.timedelta(minutes=minute), None))
    rows.append(("a@x.example", "+1", "L9999", None, None))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "email string, phone string, landing_id string, submitted_at_ts timestamp, "
              "ingested_at_ts timestamp, utm_source string"
    ) if len(rows[0]) == 6 else spark.createDataFrame(
        rows, "email string, phone string, landing_id string, submitted_at_ts timestamp, ingested_at_ts timestamp"
    )


def test_rank_within_groups_matches_sorting(spark):
    rows = contact_rows()
    df = frame(spark, rows)
    order = [F.col("submitted_at_ts").desc_nulls_last(), F.col("landing_id").desc_nulls_last()]
    got = {r["landing_id"]: (r["rank"], r["size"]) for r in
           rank_within_groups(df, ["email", "phone"], order, "rank", "size", num_partitions=7).collect()}
    groups = defaultdict(list)
    for e, p, lid, ts, _ in rows:
        groups[(e, p)].append((ts, lid))
    expected = {}
    for members in groups.values():
        ranked = sorted(members, key=lambda m: (m[0] is not None, m[0] or BASE, m[1]), reverse=True)
        for i, (_, lid) in enumerate(ranked, start=1):
            expected[lid] = (i, len(members))
    assert got == expected


def test_sessionize_matches_brute_force(spark):
    rows = contact_rows(seed=5)
    got = sorted((tuple(r) for r in contacts.sessionize_contacts(frame(spark, rows), 1800).collect()), key=repr)
    groups = defaultdict(list)
    for e, p, lid, ts, _ in rows:
        if ts is not None:
            groups[(e, p)].append((ts, lid))
    expected = []
    for (e, p), members in groups.items():
        members.sort()
        sessions = []
        for ts, _ in members:
            if sessions and (ts - sessions[-1][1]).total_seconds() <= 1800:
                sessions[-1][1] = ts
                sessions[-1][2] += 1
            else:
                sessions.append([ts, ts, 1])
        for i, (start, end, n) in enumerate(sessions, start=1):
            expected.append((e, p, i, start, end, n))
    assert got == sorted(expected, key=repr)


def test_burst_networks_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        net = rnd.choice(["kiosk", "kiosk", "kiosk", "n1", "n2", None])
        minute = rnd.randrange(0, 120) if net == "kiosk" else rnd.randrange(0, 5000)
        rows.append((f"L{i}", BASE + dt.timedelta(minutes=minute, seconds=rnd.choice([0, 30])), net))
    rows.append(("L0", rows[0][1], rows[0][2]))
    df = spark.createDataFrame(rows, "landing_id string, submitted_at_ts timestamp, network_id string")
    got = {r["network_id"]: (r["peak_submissions"], r["burst_start"], r["total_responses"])
           for r in contacts.burst_networks(df, 600, 10).collect()}
    per_net = defaultdict(set)
    for lid, ts, net in rows:
        if net is not None:
            per_net[net].add((lid, ts))
    expected = {}
    for net, subs in per_net.items():
        times = [t for _, t in subs]
        best = None
        for t in sorted(set(times)):
            n = sum(1 for u in times if t <= u < t + dt.timedelta(minutes=10))
            if best is None or n > best[0]:
                best = (n, t)
        if best[0] >= 10:
            expected[net] = (best[0], best[1], len({lid for lid, _ in subs}))
    assert got == expected


def test_identity_components_match_union_find(spark):
    rows = [("L1", " Ann@X.example", None), ("L2", "ann@x.example", "+1 555"), ("L3", None, "1555"),
            ("L4", "bo@x.example", None), ("L5", None, None), ("L6", "", "n/a"), ("L1", "z@x.example", None)]
    df = spark.createDataFrame(rows, "landing_id string, email string, phone string")
    got = {r["landing_id"]: (r["component_id"], r["component_size"])
           for r in contacts.contact_identity_components(df).collect()}
    assert got["L1"] == got["L2"] == got["L3"] == ("L1", 3)
    assert got["L4"] == ("L4", 1) and got["L5"] == ("L5", 1) and got["L6"] == ("L6", 1)


def test_linear_attribution_credits_sum_to_contacts(spark):
    rows = [("e", "p", "A", None, None, "g"), ("e", "p", "B", None, None, "m"), ("e", "p", "B", None, None, "m"),
            (None, None, "C", None, None, None), ("f", None, "D", None, None, "g")]
    out = {r["utm_source"]: (round(r["credit"], 6), r["contacts"])
           for r in contacts.linear_attribution(frame(spark, rows)).collect()}
    assert out == {"g": (1.5, 2), "m": (0.5, 1), None: (1.0, 1)}


def test_question_pairs(spark):
    rows = [("A", "r1", "x"), ("A", "r2", "y"), ("A", "r3", "z"), ("A", "r3", "w"), ("B", "r1", "x"),
            ("B", "r2", None), ("C", "r2", "y"), ("C", "r1", "q")]
    df = spark.createDataFrame(rows, "landing_id string, question_ref string, answer_value string")
    got = {(r["ref_a"], r["ref_b"]): r["responses"] for r in contacts.question_pair_counts(df).collect()}
    assert got == {("r1", "r2"): 2, ("r1", "r3"): 1, ("r2", "r3"): 1}


def test_near_duplicates_are_exact_and_nearly_complete(spark):
    from itertools import combinations

    from formlake.operators.similarity import near_duplicate_leads

    # Made-up names and emails with small spelling differences.
    rnd = random.Random(2)
    base = ["ann lee", "bo chen", "cy diaz", "di evans", "ed fox", "flo gray"]
    rows = []
    for i in range(120):
        name = rnd.choice(base)
        if rnd.random() < 0.5:
            pos = rnd.randrange(len(name))
            name = name[:pos] + rnd.choice("xyz") + name[pos + 1:]
        email = f"{name.split()[0]}@mail.example" if rnd.random() < 0.7 else None
        rows.append((f"L{i:03d}", name.upper() if i % 7 == 0 else name, email))
    rows.append(("L999", "x", None))
    df = spark.createDataFrame(rows, "landing_id string, name string, email string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_leads(df).collect()}

    def text(name, email):
        return f"{(name or '').strip().lower()} {(email or '').strip().lower()}"

    def grams(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}

    docs = {lid: grams(text(n, e)) for lid, n, e in rows if len(text(n, e)) >= 3}
    truth = {}
    for a, b in combinations(sorted(docs), 2):
        sim = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
        if sim >= 0.8:
            truth[(a, b)] = sim
    assert set(got) <= set(truth)
    assert all(abs(got[p] - truth[p]) < 1e-9 for p in got)
    assert len(got) >= 0.95 * len(truth)


def test_near_duplicates_broadcast_no_leads(spark):
    from formlake.operators.similarity import near_duplicate_leads

    # Made-up leads: two alike, one that is another's copy, one on its own.
    rows = [("L1", "ann lee", "ann.lee@mail.example"), ("L2", "ann lee", "ann.lee1@mail.example"),
            ("L3", "ANN LEE", "ann.lee@mail.example"), ("L4", "bo chen", "bo@post.example")]
    pairs = near_duplicate_leads(spark.createDataFrame(rows, "landing_id string, name string, email string"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r[0], r[1]): r[2] == 1 for r in pairs.collect()} == {("L1", "L2"): False, ("L1", "L3"): True, ("L2", "L3"): False}
