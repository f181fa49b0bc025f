"""Landed service replies -> bronze rows, and checks over the landed replies.

A responses page holds many items and a form definition many fields; both
are flattened with ``from_json`` + ``explode`` on the executors, one reply per
row, so landing scales with the number of replies and never collects a reply
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.operators.ranking import latest_per_group


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of every page whose payload is an object with an items array."""
    parsed = pages.select(
        "page_id", "form_id", "window_since", "window_until", "fetched_at",
        F.explode(fx.parse_page_payload(F.col("payload"))["items"]).alias("item"),
    )
    return parsed.select(
        "page_id", "form_id", "window_since", "window_until",
        F.coalesce(F.col("item.landing_id"), F.lit("")).alias("landing_id"),
        F.coalesce(F.col("item.landed_at"), F.lit("")).alias("landed_at"),
        F.coalesce(F.col("item.submitted_at"), F.lit("")).alias("submitted_at"),
        fx.format_ingest_timestamp(F.col("fetched_at")).alias("ingested_at"),
        F.coalesce(F.col("item.metadata"), F.lit("[]")).alias("metadata"),
        F.coalesce(F.col("item.answers"), F.lit("[]")).alias("answers"),
    )


def flatten_response_pages(pages: DataFrame) -> DataFrame:
    """Bronze response rows from landed pages, with the page id for tracing.

    Metadata and answers stay the JSON text of the item's objects; absent
    keys give ``""`` for ids and times and ``[]`` for nested fields.
    """
    return page_items(pages).select(
        "page_id", "landing_id", "landed_at", "submitted_at", "ingested_at", "metadata", "answers"
    )


def failed_page_fetches(pages: DataFrame) -> DataFrame:
    """Pages that delivered no item, with the reason and the error code."""
    parsed = fx.parse_page_payload(F.col("payload"))
    items = parsed["items"]
    no_item = items.isNull() | (F.size(items) == 0)
    is_object = fx.payload_is_object(F.col("payload"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~is_object, F.lit("unparseable"))
        .otherwise(F.lit("no_items"))
    )
    return pages.where(no_item).select(
        "page_id", "form_id", "http_status", reason.alias("reason"),
        F.when(is_object, parsed["code"]).alias("code"),
    )


def page_window_violations(pages: DataFrame) -> DataFrame:
    """Items submitted outside the [since, until) day window their fetch asked for."""
    items = page_items(pages)
    ts = fx.parse_event_timestamp(F.col("submitted_at"))
    start = F.try_to_date(F.substring("window_since", 1, 10))
    end = F.try_to_date(F.substring("window_until", 1, 10))
    out = items.select(
        "page_id", "landing_id", ts.alias("submitted_at_ts"),
        start.alias("window_start"), end.alias("window_end"),
    )
    day = F.to_date("submitted_at_ts")
    return out.where(
        F.col("submitted_at_ts").isNotNull()
        & ((day < F.col("window_start")) | (day >= F.col("window_end")))
    )


def parsed_definitions(definitions: DataFrame) -> DataFrame:
    """Definition rows whose payload is an object with a fields array."""
    parsed = definitions.select(
        "form_id", "version", "fetched_at", "payload",
        fx.parse_form_payload(F.col("payload"))["fields"].alias("fields"),
    )
    return parsed.where(F.col("fields").isNotNull())


def current_definitions(definitions: DataFrame) -> DataFrame:
    """Per form, the parseable definition with the greatest version, then the
    latest fetch; identical copies count once."""
    latest = latest_per_group(
        parsed_definitions(definitions).select("form_id", "version", "fetched_at", "payload", "fields"),
        ["form_id"], ["version", "fetched_at", "payload"],
    )
    return latest


def definitions_by_day(definitions: DataFrame, days: DataFrame) -> DataFrame:
    """The current definition of every form as of the end of each ``run_date`` of
    ``days``: ``run_date, form_id, fields``.

    Only versions and fetch times are compared with the days; payloads join the winners.
    """
    fetched = latest_per_group(
        parsed_definitions(definitions).select("form_id", "version", "fetched_at", "payload", "fields"),
        ["form_id", "version", "fetched_at"], ["payload"],
    ).select(F.struct("form_id", "version", "fetched_at").alias("fetch"), "form_id", "fields").checkpoint()
    live = fetched.select("fetch").join(days, F.col("fetch.fetched_at") < F.date_add("run_date", 1)) \
        .groupBy("run_date", F.col("fetch.form_id").alias("form")).agg(F.max("fetch").alias("fetch"))
    return live.join(fetched, "fetch").select("run_date", "form_id", "fields")


def _field_rows(defs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return defs.select("form_id", *keep, F.explode("fields").alias("f"))


def flatten_form_fields(defs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze question rows: one per top-level field of each definition, with the
    columns to ``keep``.

    Absent or null id, title, ref and type give the text ``[]``, as do absent
    properties; ``question_required`` is ``True`` only when
    ``validations.required`` is true.
    """
    def text(c):
        return F.coalesce(F.col(c), F.lit("[]"))

    return _field_rows(defs, keep).select(
        "form_id",
        text("f.id").alias("question_id"),
        text("f.title").alias("question_title"),
        text("f.ref").alias("question_ref"),
        text("f.properties").alias("question_properties"),
        F.when(F.col("f.validations.required"), F.lit("True")).otherwise(F.lit("False"))
        .alias("question_required"),
        text("f.type").alias("question_type"),
        *keep,
    )


def land_form_definitions(definitions: DataFrame) -> DataFrame:
    """Bronze questions from the current definition of every form."""
    return flatten_form_fields(current_definitions(definitions))


def form_version_changes(definitions: DataFrame) -> DataFrame:
    """Field-level changes between consecutive versions of each form.

    Definitions are a small, slowly growing table (a few versions per form),
    so a window per form is bounded by that form's version count.
    """
    versions = latest_per_group(
        parsed_definitions(definitions).where(F.col("version").isNotNull())
        .select("form_id", "version", "fetched_at", "payload", "fields"),
        ["form_id", "version"], ["fetched_at", "payload"],
    )
    w = Window.partitionBy("form_id").orderBy("version")
    linked = versions.select(
        "form_id", "version", "fields", F.lag("version").over(w).alias("prev_version")
    )

    def fields(df, version_col):
        return df.select(
            "form_id", F.col(version_col).alias("version"), F.explode("fields").alias("f")
        ).select(
            "form_id", "version",
            F.col("f.id").alias("field_id"), F.col("f.title").alias("title"),
            F.col("f.ref").alias("ref"), F.col("f.type").alias("type"),
            F.coalesce(F.col("f.validations.required"), F.lit(False)).alias("required"),
        )

    newer = fields(linked.where(F.col("prev_version").isNotNull()), "version")
    older_src = linked.select(
        "form_id", F.lead("version").over(w).alias("next_version"), "fields"
    ).where(F.col("next_version").isNotNull())
    older = fields(older_src, "next_version")
    n, o = newer.alias("n"), older.alias("o")
    joined = n.join(
        o,
        (F.col("n.form_id") == F.col("o.form_id")) & (F.col("n.version") == F.col("o.version"))
        & (F.col("n.field_id") == F.col("o.field_id")),
        "full_outer",
    )
    form_id = F.coalesce(F.col("n.form_id"), F.col("o.form_id"))
    version = F.coalesce(F.col("n.version"), F.col("o.version"))
    field_id = F.coalesce(F.col("n.field_id"), F.col("o.field_id"))
    only_new = F.col("o.form_id").isNull()
    only_old = F.col("n.form_id").isNull()
    both = ~only_new & ~only_old
    kinds = F.array_compact(F.array(
        F.when(only_new, F.lit("added")),
        F.when(only_old, F.lit("removed")),
        F.when(both & ~F.col("n.title").eqNullSafe(F.col("o.title")), F.lit("title_changed")),
        F.when(both & (F.col("n.required") != F.col("o.required")), F.lit("required_changed")),
        F.when(both & ~F.col("n.type").eqNullSafe(F.col("o.type")), F.lit("type_changed")),
    ))
    changes = joined.select(
        form_id.alias("form_id"), version.cast("int").alias("version"), field_id.alias("field_id"),
        F.explode(kinds).alias("change_kind"),
        F.when(only_old, F.col("o.ref")).otherwise(F.col("n.ref")).alias("question_ref"),
        F.when(only_old, F.col("o.title")).otherwise(F.col("n.title")).alias("question_title"),
    )
    return changes


def shared_ref_catalog(questions: DataFrame) -> DataFrame:
    """Which refs are shared across forms, under which titles, and how often required."""
    per_form = questions.groupBy("question_ref", "form_id").agg(
        F.max(F.col("question_required") == "True").alias("required"),
        F.collect_set("question_title").alias("titles"),
    )
    return per_form.groupBy("question_ref").agg(
        F.count(F.lit(1)).alias("forms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("titles")))).alias("titles"),
        F.count(F.when(F.col("required"), True)).alias("required_in"),
    )
