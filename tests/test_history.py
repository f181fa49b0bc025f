"""Tables carried on from day to day. All contacts are made up."""

import json
import os

from formlake import schemas
from formlake.operators import gold, silver
from formlake.plans import common, core, history
from formlake.sources.tables import table_path

QUESTIONS = [
    ("q1", "What is your email?", "mail_a", "{}", "True", "email"),
    ("q2", "What is your email?", "mail_b", "{}", "True", "email"),
    ("q3", "Best phone number?", "call", "{}", "True", "phone_number"),
]
KEYS = {"mail_a": "email", "mail_b": "email", "call": "phone_number"}


def response(landing_id, day, at, **answers):
    given = [{"field": {"id": "q", "type": KEYS[r], "ref": r}, "type": KEYS[r], KEYS[r]: v} for r, v in answers.items()]
    stamp = f"2025-03-{day:02}"
    return landing_id, f"{stamp}T{at}:00Z", f"{stamp}T{at}:00Z", f"{stamp} 23:00:00", "{}", json.dumps(given)


DAYS = {
    1: [response("a", 1, "10:00", mail_a="ann@x.example", call="+1"), response("b", 1, "11:00", mail_a="bo@x.example", call="+2"),
        response("c", 1, "12:00", mail_b="cy@x.example", call="+3")],
    # More people answer the second email question, and "a" comes again with another address.
    2: [response("a", 2, "09:00", mail_b="new@x.example", call="+1"), response("d", 2, "10:00", mail_b="bo@x.example", call="+2"),
        response("e", 2, "10:00", mail_a="lost@x.example")],
    3: [response(None, 3, "08:00", mail_a="nobody@x.example"), response("f", 3, "07:00", mail_a="bo@x.example", call="+2"),
        response("f", 3, "07:00", mail_a="bo@x.example", call="+2"), response("g", 3, "07:00")],
}


def write_days(spark, root, *days):
    rows = [r for d in days for r in DAYS[d]]
    spark.createDataFrame(rows, schemas.BRONZE_RESPONSES).write.mode("overwrite").parquet(table_path(root, "bronze_responses"))
    spark.createDataFrame(QUESTIONS, schemas.BRONZE_QUESTIONS).write.mode("overwrite").parquet(table_path(root, "bronze_questions"))


def merged_day_by_day(spark):
    """The lead table by running gold over each day and merging in plain Python."""
    leads = {}
    dim = silver.questions_dim(spark.createDataFrame(QUESTIONS, schemas.BRONZE_QUESTIONS))
    for rows in DAYS.values():
        bronze = spark.createDataFrame(rows, schemas.BRONZE_RESPONSES)
        day = rows[0][3][:10]
        for r in gold.gold_leads(silver.answers_fact(bronze), silver.submissions_fact(bronze), dim).collect():
            key, new = (r.email, r.phone), (str(r.submitted_at_ts or ""), r.landing_id or "")
            best, first, seen = leads.get(key, (("", ""), day, 0))
            leads[key] = max(best, new), first, seen + 1
    return {k: (v[0][1] or None, v[1], v[2]) for k, v in leads.items()}


def lead_rows(table):
    return {(r.email, r.phone): (r.landing_id, str(r.first_day), r.days_seen) for r in table.collect()}


def test_leads_merge_day_by_day_and_carry_on(spark, scratch):
    root, expected = f"{scratch}/in", merged_day_by_day(spark)
    assert expected["bo@x.example", "2"] == ("f", "2025-03-01", 3)
    later = spark.newSession()
    for session in (spark, later):
        session.conf.set("spark.formlake.warehouse", f"{scratch}/warehouse")
    try:
        write_days(spark, root, 1, 2)
        history.upsert_lead_table(spark, root)
        write_days(spark, root, 1, 2, 3)
        # A new session finds what the first one left, and a replay adds nothing.
        assert lead_rows(history.upsert_lead_table(later, root)) == expected
        assert lead_rows(history.upsert_lead_table(spark, root)) == expected
    finally:
        spark.conf.unset("spark.formlake.warehouse")


def test_backfill_carries_on_after_a_stop(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    write_days(spark, root, 1)
    history.backfill_days_restartable(spark, root, out)
    write_days(spark, root, 1, 2, 3)
    got = {str(r.run_date): (r.submissions, r.answers) for r in history.backfill_days_restartable(spark, root, out).collect()}
    assert got == {"2025-03-01": (3, 6), "2025-03-02": (3, 5), "2025-03-03": (4, 5)}


def test_merged_facts_keep_the_newest_export(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    write_days(spark, root, 1)
    history.upsert_submissions_fact(spark, root, out)
    write_days(spark, root, 1, 2, 3)
    got = {r.landing_id: (str(r.first_ingested_at_ts)[:10], str(r.ingested_at_ts)[:10])
           for r in history.upsert_submissions_fact(spark, root, out).collect()}
    assert got["a"] == ("2025-03-01", "2025-03-02") and set(got) == set("abcdefg")
    answers = history.upsert_answers_fact(spark, root, out).where("landing_id = 'a'").collect()
    assert {r.answer_value for r in answers} == {"new@x.example", "+1"}


def test_late_rows_reach_merged_days(spark, scratch):
    root, late = f"{scratch}/in", ("z", "2025-03-01T09:00:00Z", "2025-03-01T09:00:00Z", "2025-03-01 23:30:00", "{}",
                                   response("z", 1, "09:00", mail_a="zoe@x.example", call="+9")[5])
    write_days(spark, root, 1, 2)
    jobs = {n: (getattr(history, n), f"{scratch}/{n}") for n in
            ("backfill_days_restartable", "upsert_submissions_fact", "upsert_answers_fact", "upsert_lead_table")}
    before = {n: job(spark, root, out).collect() for n, (job, out) in jobs.items()}
    spark.createDataFrame([late], schemas.BRONZE_RESPONSES).write.mode("append").parquet(table_path(root, "bronze_responses"))
    after = {n: job(spark, root, out).collect() for n, (job, out) in jobs.items()}
    assert {str(r.run_date): r.submissions for r in after["backfill_days_restartable"]} == {"2025-03-01": 4, "2025-03-02": 3}
    assert {r.landing_id for r in after["upsert_submissions_fact"]} == set("abcdez")
    assert len(after["upsert_answers_fact"]) == len(before["upsert_answers_fact"]) + 2
    # Contacts seen before count no day twice.
    assert set(after["upsert_lead_table"]) - set(before["upsert_lead_table"]) == {
        r for r in after["upsert_lead_table"] if r.email == "zoe@x.example"}
    assert len(after["upsert_lead_table"]) == len(before["upsert_lead_table"]) + 1


def test_backfill_resumes_after_its_first_record_was_cut_off(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    write_days(spark, root, 1)
    os.makedirs(f"{out}/_finished_days/_temporary/0")
    assert [tuple(r)[1:] for r in history.backfill_days_restartable(spark, root, out).collect()] == [(3, 6)]


def test_reports_follow_their_input(spark, scratch):
    root = f"{scratch}/in"
    write_days(spark, root, 1)
    assert core.pivot_answers(spark, root).count() == 3 and common.gold_frame(spark, root).count() == 3
    write_days(spark, root, 1, 2)
    assert core.pivot_answers(spark, root).count() == 5 and common.gold_frame(spark, root).count() == 5
