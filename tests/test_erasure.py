"""Erasing a contact. All contacts are made up."""

import json

from test_history import QUESTIONS, response

from formlake import schemas
from formlake.plans import core, erasure
from formlake.sources.tables import table_path


def test_every_trace_of_a_contact_goes(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    anonymous = response(None, 2, "09:00", mail_a="ann@x.example")
    broken = (*response("cut", 3, "09:00")[:5], '[{"email": "ANN@x.example"')
    gone = [
        response("a", 1, "10:00", mail_a=" Ann@X.example "), response("a", 2, "10:00", mail_b="other@x.example"),
        response("b", 4, "10:00", call="1 (555) 7"), anonymous, broken,
    ]
    kept = [
        response("c", 1, "10:00", mail_a="anna@x.example", call="+15578"), response(None, 2, "09:00", mail_a="bo@x.example"),
        # The email as a plain text answer is no contact.
        (*response("d", 3, "09:00")[:5], json.dumps([{"type": "text", "text": "ann@x.example", "field": {"ref": "mail_a"}}])),
        ("e", None, None, "never", None, None), ("e", None, None, "never", None, None),
    ]
    spark.createDataFrame([*gone, *kept], schemas.BRONZE_RESPONSES).write.parquet(table_path(root, "bronze_responses"))
    spark.createDataFrame(QUESTIONS, schemas.BRONZE_QUESTIONS).write.parquet(table_path(root, "bronze_questions"))

    def rows(df):
        return sorted(map(str, map(tuple, df.collect())))
    assert rows(erasure.erase_contact(spark, root, None, "no digits", out)) == sorted(map(str, [*gone, *kept]))
    for _ in range(2):
        assert rows(erasure.erase_contact(spark, root, "ann@x.example", "+1-555-7", out)) == sorted(map(str, kept))
    log = {r.table_name: r.erased_rows for r in spark.read.parquet(f"{out}/erasures").collect()}
    assert log["bronze_responses"] == log["form_submissions_f"] == 5 and log["form_answers_f"] == 4 and len(log) == 4

    clean = f"{scratch}/clean"
    spark.createDataFrame(kept, schemas.BRONZE_RESPONSES).write.parquet(table_path(clean, "bronze_responses"))
    spark.createDataFrame(QUESTIONS, schemas.BRONZE_QUESTIONS).write.parquet(table_path(clean, "bronze_questions"))
    assert rows(spark.read.parquet(f"{out}/form_answers_f").drop("_day")) == rows(core.answers_fact(spark, clean))
    assert rows(spark.read.parquet(f"{out}/form_submissions_f").drop("_day")) == rows(core.submissions_fact(spark, clean))
    assert rows(spark.read.parquet(f"{out}/form_responses_wide")) == rows(core.gold_leads(spark, clean))
    # A day that lost all its rows holds no data any more.
    assert spark.read.parquet(f"{out}/bronze_responses/_day=2025-03-04").count() == 0


def test_first_request_builds_gold_once(spark, scratch, monkeypatch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    rows = [response("a", 1, "10:00", mail_a="ann@x.example"), response("b", 1, "11:00", mail_a="ann@x.example", call="+15"),
            response("c", 2, "10:00", mail_a="bo@x.example"), response("d", 2, "10:00"), response("e", 3, "10:00")]
    spark.createDataFrame(rows, schemas.BRONZE_RESPONSES).write.parquet(table_path(root, "bronze_responses"))
    spark.createDataFrame(QUESTIONS, schemas.BRONZE_QUESTIONS).write.parquet(table_path(root, "bronze_questions"))
    full = core.gold_leads(spark, root).count()
    built = []
    build = erasure.gold.gold_leads
    monkeypatch.setattr(erasure.gold, "gold_leads", lambda *tables: built.append(1) or build(*tables))
    assert erasure.erase_contact(spark, root, "ann@x.example", None, out).count() == 3
    assert len(built) == 1
    log = {r.table_name: r.erased_rows for r in spark.read.parquet(f"{out}/erasures").collect()}
    assert log["form_responses_wide"] == full - spark.read.parquet(f"{out}/form_responses_wide").count() == 2
