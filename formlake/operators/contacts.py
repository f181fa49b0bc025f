"""Per-contact analyses: touches, attribution, profiles, cohorts, sessions,
identities and bursts.

A contact is the exact pair (email, phone), NULL equal to NULL. Contacts are
heavily skewed (a shared test inbox submits a tenth of all rows, and every
response without contact details shares the NULL/NULL contact), so nothing
here partitions by contact alone without a partial aggregate or the
range-partitioned ranking of ``formlake.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.operators.graph import connected_components
from formlake.operators.ranking import col, rank_within_groups
from formlake.sources.staging import stage

CONTACT = ["email", "phone"]


def _recency(*extra: Column) -> Column:
    """Struct ordered like rank_by_recency: greatest is ranked first."""
    return F.struct(F.col("submitted_at_ts").alias("s"), F.col("landing_id").alias("l"),
                    F.col("ingested_at_ts").alias("i"), *extra)


def first_last_touch(cleaned: DataFrame) -> DataFrame:
    """Source of each contact's first and latest submission, and its touches."""
    per_response = cleaned.groupBy(*CONTACT, "landing_id").agg(
        F.max(_recency(F.col("utm_source").alias("src"))).alias("last"),
        F.min(F.when(F.col("submitted_at_ts").isNotNull(),
                     F.struct("submitted_at_ts", "landing_id", F.col("utm_source").alias("src")))
              ).alias("first"),
    )
    grouped = per_response.groupBy(*CONTACT).agg(
        F.max("last").alias("last"), F.min("first").alias("first"),
        F.count("landing_id").alias("touches"),
    )
    return grouped.select(
        *CONTACT,
        F.col("first.landing_id").alias("first_landing_id"), F.col("first.src").alias("first_source"),
        F.col("last.l").alias("last_landing_id"), F.col("last.src").alias("last_source"),
        "touches",
    )


def linear_attribution(cleaned: DataFrame) -> DataFrame:
    """Each contact's credit of 1 split evenly over its distinct
    (landing_id, utm_source) rows, summed per source."""
    reduced = cleaned.where(F.col("landing_id").isNotNull()).select(
        *CONTACT, "landing_id", "utm_source"
    ).distinct()
    per_source = reduced.groupBy(*CONTACT, "utm_source").agg(F.count(F.lit(1)).alias("k"))
    # One list entry per distinct source of a contact: bounded by the sources.
    per_contact = per_source.groupBy(*CONTACT).agg(
        F.collect_list(F.struct("utm_source", "k")).alias("parts"), F.sum("k").alias("n")
    )
    parts = per_contact.select(F.explode("parts").alias("p"), "n").select(
        F.col("p.utm_source").alias("utm_source"), (F.col("p.k") / F.col("n")).alias("credit")
    )
    return parts.groupBy("utm_source").agg(
        F.sum("credit").alias("credit"), F.count(F.lit(1)).alias("contacts")
    )


PROFILE_FIELDS = ["name", "city", "country_final", "annual_income", "available_funding", "utm_source"]


def merged_contact_profile(cleaned: DataFrame) -> DataFrame:
    """Per contact, each field's value from its newest response where it is non-empty."""
    aggs = []
    for name in PROFILE_FIELDS:
        value = col(name) if name in cleaned.columns else F.lit(None).cast("string")
        usable = value.isNotNull() & (value != "")
        aggs.append(F.max(F.when(usable, _recency(value.alias("v")))).getField("v").alias(name))
    grouped = cleaned.groupBy(*CONTACT).agg(
        *aggs,
        F.count(F.lit(1)).alias("responses"),
        F.max(_recency()).getField("l").alias("latest_landing_id"),
    )
    return grouped.select(*CONTACT, *PROFILE_FIELDS, "responses", "latest_landing_id")


def normalized_contacts(renamed: DataFrame) -> DataFrame:
    return renamed.withColumns({
        "email_norm": fx.normalize_email(F.col("email")),
        "phone_digits": fx.phone_digits(F.col("phone")),
    })


def normalized_contact_dedupe(renamed: DataFrame) -> DataFrame:
    """Leads deduplicated on normalized email and phone digits."""
    rows = normalized_contacts(renamed)
    keys = ["email_norm", "phone_digits"]
    per_variant = rows.groupBy(*keys, "email", "phone").agg(
        F.count(F.lit(1)).alias("n"), F.max(_recency()).alias("best")
    )
    grouped = per_variant.groupBy(*keys).agg(
        F.max("best").getField("l").alias("kept_landing_id"),
        F.sum("n").alias("responses"),
        F.count(F.lit(1)).alias("raw_variants"),
    )
    return grouped


def weekly_cohorts(cleaned: DataFrame) -> DataFrame:
    """Contacts per cohort week (week of first submission, Monday UTC) and
    how many submit again each later week."""
    weeks = cleaned.where(F.col("submitted_at_ts").isNotNull()).select(
        *CONTACT, F.to_date(F.date_trunc("week", "submitted_at_ts")).alias("week")
    ).distinct()
    # A contact's distinct weeks are bounded by the weeks the data spans.
    per_contact = weeks.groupBy(*CONTACT).agg(F.collect_list("week").alias("weeks"))
    exploded = per_contact.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    return exploded.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("contacts"))


def sessionize_contacts(cleaned: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each contact's submissions, split where the gap to the
    previous submission exceeds ``gap_seconds``.

    Skew-safe: a row starts a session when no earlier row of its contact lies
    within the gap, which is a difference of two ranks (rows before it, rows
    before its time minus the gap), both from the range-partitioned ranking.
    Session ends and sizes then come from equi-joins on unique
    (contact, rank) keys.
    """
    # The contact as one struct key: struct equality treats NULL fields as
    # equal, so the NULL/NULL contact joins to itself.
    # Stored once, as each ranking reads them.
    rows = stage(cleaned.where(F.col("landing_id").isNotNull() & F.col("submitted_at_ts").isNotNull())
                 .select(F.struct(*CONTACT).alias("contact"), "landing_id",
                         F.unix_micros("submitted_at_ts").alias("t")).distinct(), "contact-times")
    key = ["contact"]
    gap = gap_seconds * 1_000_000
    # Union of rows (kind 1) and probes at t - gap (kind 0, sorted before rows at equal time).
    elements = rows.select(*key, "landing_id", "t", F.col("t").alias("x"), F.lit(1).alias("kind")) \
        .unionByName(rows.select(*key, "landing_id", "t", (F.col("t") - gap).alias("x"),
                                 F.lit(0).alias("kind")))
    order = [F.col("x").asc(), F.col("kind").asc(), F.col("landing_id").asc(), F.col("t").asc()]
    ranked = rank_within_groups(elements, key, order, rank_col="r_all")
    probes = rank_within_groups(elements.where(F.col("kind") == 0), key, order, rank_col="r_probe")
    row_rank = rank_within_groups(rows, key, [F.col("t").asc(), F.col("landing_id").asc()],
                                  rank_col="r_row", size_col="n_rows")
    # Rows of the contact with time < t - gap.
    before_gap = ranked.where(F.col("kind") == 0).join(
        probes.select(*key, "landing_id", "t", "r_probe"), [*key, "landing_id", "t"]
    ).select(*key, "landing_id", "t", (F.col("r_all") - F.col("r_probe")).alias("n_before_gap"))
    flagged = row_rank.join(before_gap, [*key, "landing_id", "t"]).withColumn(
        "is_start", (F.col("r_row") - 1 - F.col("n_before_gap")) == 0
    )
    starts = rank_within_groups(
        flagged.where("is_start").select(*key, "t", "landing_id", "r_row", "n_rows"),
        key, [F.col("r_row").asc()], rank_col="session_index",
    )
    nxt = starts.select(*key, (F.col("session_index") - 1).alias("session_index"),
                        F.col("r_row").alias("next_start"))
    sessions = starts.join(nxt, [*key, "session_index"], "left").select(
        *key, "session_index", F.col("t").alias("start_t"), "r_row",
        F.coalesce(F.col("next_start") - 1, F.col("n_rows")).alias("end_rank"),
    )
    ends = row_rank.select(*key, F.col("r_row").alias("end_rank"), F.col("t").alias("end_t"))
    out = sessions.join(ends, [*key, "end_rank"]).select(
        F.col("contact.email").alias("email"), F.col("contact.phone").alias("phone"), F.col("session_index").cast("int").alias("session_index"),
        F.timestamp_micros("start_t").alias("session_start"),
        F.timestamp_micros("end_t").alias("session_end"),
        (F.col("end_rank") - F.col("r_row") + 1).cast("long").alias("submissions"),
    )
    return out


def burst_networks(meta_subs: DataFrame, span_seconds: int = 600, threshold: int = 10) -> DataFrame:
    """Networks whose submissions within some [t, t + span) reach ``threshold``.

    The count for a submission at t is (rows before t + span) - (rows before
    t); both come from ranking a union of the rows with probe points, so a
    network holding a large share of all rows is still split over many tasks.
    """
    rows = stage(meta_subs.where(
        F.col("network_id").isNotNull() & F.col("landing_id").isNotNull()
        & F.col("submitted_at_ts").isNotNull()
    ).select("network_id", "landing_id", F.unix_micros("submitted_at_ts").alias("t")).distinct(), "network-times")
    span = span_seconds * 1_000_000
    key = ["network_id"]

    def probe(shift, which):
        return rows.select(*key, "landing_id", "t", (F.col("t") + shift).alias("x"),
                           F.lit(0).alias("kind"), F.lit(which).alias("which"))

    probes = probe(0, 0).unionByName(probe(span, 1))
    elements = probes.unionByName(
        rows.select(*key, "landing_id", "t", F.col("t").alias("x"), F.lit(1).alias("kind"),
                    F.lit(2).alias("which"))
    )
    order = [F.col(c).asc() for c in ("x", "kind", "landing_id", "which", "t")]
    r_all = rank_within_groups(elements, key, order, rank_col="r_all").where(F.col("kind") == 0)
    r_probe = rank_within_groups(probes, key, order, rank_col="r_probe")
    before = r_all.join(r_probe.select(*key, "landing_id", "t", "which", "r_probe"),
                        [*key, "landing_id", "t", "which"]) \
        .select(*key, "landing_id", "t", "which", (F.col("r_all") - F.col("r_probe")).alias("n"))
    counts = before.groupBy(*key, "landing_id", "t").agg(
        (F.max(F.when(F.col("which") == 1, F.col("n"))) - F.max(F.when(F.col("which") == 0, F.col("n"))))
        .alias("in_span")
    )
    peaks = counts.groupBy(*key).agg(
        F.min(F.struct((-F.col("in_span")).alias("neg"), F.col("t").alias("t"))).alias("peak")
    ).select(*key, (-F.col("peak.neg")).cast("long").alias("peak_submissions"),
             F.timestamp_micros(F.col("peak.t")).alias("burst_start"))
    totals = rows.select(*key, "landing_id").distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("total_responses")
    )
    return peaks.where(F.col("peak_submissions") >= threshold).join(totals, key)


def contact_identity_components(renamed: DataFrame) -> DataFrame:
    """Connected components of responses linked by a shared normalized email
    or phone; each component is named by its smallest landing id.

    Every response is linked with the smallest one of its email and of its
    phone, which is found before the shuffle, so a contact shared by millions
    of responses adds one link for each. Chains of any length are followed.
    """
    rows = normalized_contacts(renamed).where(F.col("landing_id").isNotNull())
    nodes = rows.select("landing_id").distinct()
    keys = F.explode(F.array(F.concat(F.lit("e:"), F.col("email_norm")), F.concat(F.lit("p:"), F.col("phone_digits"))))
    shared = rows.select("landing_id", keys.alias("key")).where(F.col("key").isNotNull()).distinct()
    first = shared.groupBy("key").agg(F.min("landing_id").alias("first"))
    labels = connected_components(shared.join(first, "key"), "landing_id", "first")
    labels = nodes.join(labels, F.col("landing_id") == F.col("node"), "left") \
        .select("landing_id", F.coalesce("component", "landing_id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("landing_id", "component_id", "component_size")


def question_pair_counts(answers: DataFrame) -> DataFrame:
    """How many responses answer both questions of each pair of refs.

    Pairs are generated inside each response's (bounded) set of refs with
    array functions, then counted with a partial aggregate.
    """
    refs = answers.where(
        F.col("landing_id").isNotNull() & F.col("question_ref").isNotNull()
        & F.col("answer_value").isNotNull()
    ).groupBy("landing_id").agg(F.array_sort(F.collect_set("question_ref")).alias("refs"))
    pairs = refs.select(F.explode(F.flatten(F.transform(
        "refs",
        lambda a, i: F.transform(F.slice("refs", i + 2, F.size("refs")), lambda b: F.struct(a.alias("ref_a"), b.alias("ref_b"))),
    ))).alias("p"))
    return pairs.groupBy(F.col("p.ref_a").alias("ref_a"), F.col("p.ref_b").alias("ref_b")).agg(
        F.count(F.lit(1)).alias("responses")
    )


def approx_distinct_leads(renamed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct normalized emails per submission day from HLL sketches.

    ``daily_contact_sketches`` keeps the sketches, which merge into the
    estimate of any period with ``hll_union_agg``.
    """
    sketches = daily_contact_sketches(renamed, lg_k)
    return sketches.select("submit_date", F.hll_sketch_estimate("sketch").alias("approx_contacts"))


def daily_contact_sketches(renamed: DataFrame, lg_k: int = 14) -> DataFrame:
    rows = normalized_contacts(renamed).where(
        F.col("submitted_at_ts").isNotNull() & F.col("email_norm").isNotNull()
    )
    return rows.groupBy(F.to_date("submitted_at_ts").alias("submit_date")).agg(
        F.hll_sketch_agg("email_norm", lg_k).alias("sketch")
    )


def period_contacts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into one estimate for the whole period."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_contacts"))
