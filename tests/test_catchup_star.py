"""Catching up on missed days and the star schema. All contacts are made up."""

import datetime as dt
import json
from collections import Counter

import pytest
from test_history import DAYS, write_days

from formlake import schemas
from formlake.plans import common, history, star
from formlake.sources.tables import table_path

COLUMNS = ["landing_id", "name", "email", "phone", "city", "landed_at_ts", "submitted_at_ts", "ingested_at_ts",
           "utm_source", "utm_medium", "utm_campaign", "country_final"]


def dated(leads):
    return Counter((str(r.run_date), *(r[c] for c in COLUMNS)) for r in leads.select("run_date", *COLUMNS).collect())


def daily(spark, root, scratch, dates):
    """The same leads by one daily run per date."""
    return Counter((d, *(r[c] for c in COLUMNS)) for d in dates
                   for r in history.medallion_daily_run(spark, root, d, f"{scratch}/daily-{d}").select(*COLUMNS).collect())


def write_pages(spark, root, *pages):
    rows = [(i, "f", f"2025-01-0{day - 1}T00:00:00", f"2025-01-0{day}T00:00:00", dt.datetime(2025, 1, day, 3), 200,
             json.dumps({"items": [{"landing_id": n, "landed_at": at, "submitted_at": at, "answers": [{"field": {"ref": ref}, "type": "email", "email": f"{n}@x.example"}]}
                                   for n, ref, at in items]})) for i, day, items in pages]
    spark.createDataFrame(rows, schemas.FORM_PAGES).write.mode("append").parquet(table_path(root, "form_pages"))


def write_definition(spark, root, version, day, *refs):
    fields = [{"id": r, "ref": r, "title": title, "type": "email"} for r, title in refs]
    spark.createDataFrame([("f", version, dt.datetime(2025, 1, day), json.dumps({"fields": fields}))], schemas.FORM_DEFINITIONS) \
        .write.mode("append").parquet(table_path(root, "form_definitions"))


def test_star_keys_never_change(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    members = {"contact_key": ("email", "phone"), "form_key": ("form_id",), "campaign_key": ("utm_source", "utm_medium", "utm_campaign")}

    def load(*days):
        write_days(spark, root, *days)
        rows = star.bi_star_schema(spark, root, out).collect()
        found = {key: {tuple(r[c] for c in columns): r[key] for r in rows} for key, columns in members.items()}
        for key, columns in members.items():
            pairs = {(r[key], *(r[c] for c in columns)) for r in rows}
            assert len(pairs) == len(found[key]) == len(set(found[key].values())) and None not in found[key].values()
        return rows, found

    _, first = load(1)
    rows, later = load(1, 2, 3)
    for key in members:
        assert {m: later[key][m] for m in first[key] if m in later[key]} == {m: k for m, k in first[key].items() if m in later[key]}
    assert sorted(r.landing_id for r in rows) == sorted({r[0] for d in DAYS.values() for r in d if r[0]})
    contacts = {r.landing_id: (r.email, r.phone) for r in common.cleaned_frame(spark, root).collect()}
    assert all((r.email, r.phone) == contacts.get(r.landing_id, (None, None)) for r in rows)
    assert load(1, 2, 3)[1] == later
