"""A star schema for BI tools: one fact per response, and dimensions for its
contact, form and campaign whose keys never change.

Facts and dimensions are the parts of one versioned table, so readers never see
facts whose members are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.config import history_dir, use_utc
from formlake.operators import silver
from formlake.plans import common, history
from formlake.sources.sizing import broadcast_if_small
from formlake.sources.staging import stage, without

DIMENSIONS = {
    "contact": ["email", "phone"],
    "form": ["form_id"],
    "campaign": ["utm_source", "utm_medium", "utm_campaign"],
}


def member(columns: list[str]) -> Column:
    """A dimension's columns as one value, in which NULL equals NULL."""
    return F.struct(*columns)


def grown_dimension(known: DataFrame | None, facts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``known`` members with their keys, followed by the new ones of ``facts``.

    New keys start above all known ones. They are unique but leave gaps, as every
    task numbers its own members.
    """
    members = facts.select(*columns).distinct()
    start = 1
    if known is not None:
        members = without(members, [member(columns)], known, [member(columns)])
        start = (known.agg(F.max(key)).first()[0] or 0) + 1
    # Stored before use: numbers given out by a task must not change when it runs again.
    new = stage(members.select((F.monotonically_increasing_id() + start).alias(key), *columns), f"new-{key}")
    return new if known is None else known.unionByName(new)


def keyed_facts(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Facts with the key of their member in each dimension."""
    for name, columns in DIMENSIONS.items():
        keys = broadcast_if_small(dimensions[name].select(F.col(f"{name}_key"), member(columns).alias("member")))
        facts = facts.withColumn("member", member(columns)).join(keys, "member").drop("member")
    return facts.select("landing_id", "landed_at_ts", "submitted_at_ts", *(f"{name}_key" for name in DIMENSIONS))


def response_facts(kept: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row per kept response with its times and the members it belongs to."""
    # A response exported more than once has one set of answers, so its rows agree on the contact.
    contacts = cleaned.where("landing_id IS NOT NULL").groupBy("landing_id").agg(F.max(F.struct("email", "phone")).alias("contact"))
    form = fx.form_id_from_referer(fx.parse_metadata(F.col("metadata"))["referer"])
    return kept.select(*silver.submission_columns(), form.alias("form_id")).join(contacts, "landing_id", "left").select(
        "landing_id", "landed_at_ts", "submitted_at_ts", "contact.email", "contact.phone", "form_id", *DIMENSIONS["campaign"])


def bi_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load new or changed ingest days into the star schema and return its facts
    joined with their dimensions.

    Loading a day again, or more days, adds members and never changes a key.
    """
    use_utc(spark)
    out = out or history_dir(spark, root, "star")
    table = history.VersionedTable(spark, out)
    pending = history.unmerged_days(common.bronze_responses(spark, root), table.days())
    if pending or not table.committed():
        kept = history.kept_exports(spark, root, f"{out}/kept_exports")
        facts = stage(response_facts(kept, common.cleaned_frame(spark, root)), "star-facts")
        dimensions = {name: grown_dimension(table.current(name), facts, f"{name}_key", columns) for name, columns in DIMENSIONS.items()}
        table.commit({"facts": keyed_facts(facts, dimensions), **dimensions}, pending)
    star = table.current("facts")
    for name in DIMENSIONS:
        star = star.join(table.current(name), f"{name}_key")
    return star.select("landing_id", "landed_at_ts", "submitted_at_ts",
                       *(c for name, columns in DIMENSIONS.items() for c in (f"{name}_key", *columns)))
