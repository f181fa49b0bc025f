"""Lead and response reports.

Reports aggregate with ``groupBy`` (partial aggregation before the shuffle).
Shares of a global total divide by a one-row aggregate. Exact medians are read
from values ranked over several tasks, so a large group stays spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.operators.ranking import col, median, ordered_values, value_at


def optional_text(df: DataFrame, name: str) -> F.Column:
    """A text column of ``df``, or NULL text when the column is absent."""
    return col(name) if name in df.columns else F.lit(None).cast("string")


def with_share(grouped: DataFrame, count_col: str, share_col: str = "share",
               by: Sequence[str] = ()) -> DataFrame:
    """Add each row's part of the total, or of its group's total with ``by``."""
    total = F.sum(count_col)
    total = total.over(Window.partitionBy(*by)) if by else grouped.select(total).scalar()
    return grouped.withColumn(share_col, F.col(count_col) / total)


def leads_by_source(gold: DataFrame) -> DataFrame:
    return gold.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("email").alias("with_email"),
        F.count("phone").alias("with_phone"),
    )


def leads_by_country(gold: DataFrame) -> DataFrame:
    grouped = gold.groupBy("country_final").agg(F.count(F.lit(1)).alias("leads"))
    return with_share(grouped, "leads")


def funding_distribution(gold: DataFrame) -> DataFrame:
    grouped = gold.select(optional_text(gold, "available_funding").alias("available_funding")) \
        .groupBy("available_funding").agg(F.count(F.lit(1)).alias("leads"))
    return with_share(grouped, "leads")


def funding_by_source(gold: DataFrame) -> DataFrame:
    grouped = gold.select(
        "utm_source", optional_text(gold, "available_funding").alias("available_funding")
    ).groupBy("utm_source", "available_funding").agg(F.count(F.lit(1)).alias("leads"))
    return with_share(grouped, "leads", "share_of_source", by=["utm_source"])


# Income band lower bounds and labels, from the lowest band up.
INCOME_BANDS = ((0, "0-25k"), (25000, "25k-50k"), (50000, "50k-100k"),
                (100000, "100k-250k"), (250000, "250k+"))


def income_band(income_text: F.Column, bands=INCOME_BANDS) -> tuple[F.Column, F.Column]:
    value = fx.parse_income(income_text)
    valid = value.isNotNull() & (value >= 0)
    band = None
    for lower, label in reversed(bands):
        cond = valid & (value >= lower)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = (F.when(income_text.isNull(), F.lit("unknown"))
            .when(~valid, F.lit("invalid"))
            .otherwise(band))
    return band, F.when(valid, value)


def income_bands(gold: DataFrame, bands=INCOME_BANDS) -> DataFrame:
    band, value = income_band(optional_text(gold, "annual_income"), bands)
    return gold.select(band.alias("band"), value.alias("v")).groupBy("band").agg(
        F.count(F.lit(1)).alias("leads"), F.avg("v").alias("mean_income")
    )


def valid_incomes(gold: DataFrame) -> DataFrame:
    value = fx.parse_income(optional_text(gold, "annual_income"))
    return gold.select(
        "landing_id", "country_final", value.alias("income")
    ).where(F.col("income").isNotNull() & (F.col("income") >= 0))


def median_income_by_country(gold: DataFrame) -> DataFrame:
    return ordered_values(valid_incomes(gold), ["country_final"], "income").groupBy("country_final").agg(
        F.max("total").alias("leads_with_income"),
        median("income").alias("median_income"),
        F.min("income").alias("min_income"),
        F.max("income").alias("max_income"),
    )


def income_outliers(gold: DataFrame, min_group: int = 5, cutoff: float = 5.0) -> DataFrame:
    """Leads whose income deviates from their country's median by more than
    ``cutoff`` median absolute deviations."""
    from formlake.sources.sizing import broadcast_if_small

    incomes = valid_incomes(gold)
    medians = broadcast_if_small(
        ordered_values(incomes, ["country_final"], "income").where(F.col("total") >= min_group)
        .groupBy("country_final").agg(median("income").alias("median_income"))
    )
    dev = incomes.join(medians, incomes["country_final"].eqNullSafe(medians["country_final"])) \
        .select(incomes["landing_id"], incomes["country_final"], "income", "median_income",
                F.abs(F.col("income") - F.col("median_income")).alias("dev"))
    mads = broadcast_if_small(
        ordered_values(dev, ["country_final"], "dev").groupBy("country_final").agg(median("dev").alias("mad"))
    )
    scored = dev.join(mads, dev["country_final"].eqNullSafe(mads["country_final"])).select(
        dev["landing_id"], dev["country_final"], F.col("income").alias("annual_income"),
        "median_income", "mad", (F.col("dev") / F.col("mad")).alias("robust_score"), "dev",
    )
    return scored.where((F.col("mad") > 0) & (F.col("dev") > cutoff * F.col("mad"))).drop("dev")


def source_country_cube(gold: DataFrame) -> DataFrame:
    return gold.cube("utm_source", "country_final").agg(
        (F.grouping("utm_source") == 1).alias("all_sources"),
        (F.grouping("country_final") == 1).alias("all_countries"),
        F.count(F.lit(1)).alias("leads"),
    ).select("utm_source", "country_final", "all_sources", "all_countries", "leads")


def email_domain_counts(gold: DataFrame) -> DataFrame:
    return gold.select(fx.email_domain(F.col("email")).alias("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("leads")
    )


def daily_leads_by_campaign(submissions: DataFrame) -> DataFrame:
    """Distinct responses per submission day and campaign."""
    rows = submissions.where(F.col("landing_id").isNotNull() & F.col("submitted_at_ts").isNotNull())
    per_response = rows.select(
        F.to_date("submitted_at_ts").alias("submit_date"), "utm_source", "utm_campaign", "landing_id"
    ).distinct()
    return per_response.groupBy("submit_date", "utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("responses")
    )


def completion_seconds(kept: DataFrame) -> F.Column:
    """Seconds from opening to submitting (fractional, may be negative)."""
    return (F.unix_micros("submitted_at_ts") - F.unix_micros("landed_at_ts")) / F.lit(1_000_000.0)


def completion_time_by_form(kept: DataFrame) -> DataFrame:
    rows = kept.select("form_id", completion_seconds(kept).alias("seconds"))
    return ordered_values(rows, ["form_id"], "seconds").groupBy("form_id").agg(
        F.max("total").alias("responses"),
        median("seconds").alias("median_seconds"),
        value_at("seconds", "(9 * total + 9) div 10").alias("p90_seconds"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("mean_seconds"),
    )


def approx_completion_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 per form from mergeable quantile sketches (rank error 1/accuracy)."""
    rows = kept.select("form_id", completion_seconds(kept).alias("seconds")).where(
        F.col("seconds").isNotNull()
    )
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("form_id").agg(F.count(F.lit(1)).alias("responses"), q.alias("q")).select(
        "form_id", "responses",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
        F.col("q")[2].alias("p99_seconds"),
    )


def dropoff_by_position(kept: DataFrame) -> DataFrame:
    given = F.coalesce(F.size(fx.parse_answers(F.col("answers"))), F.lit(0))
    given = F.when(given < 0, 0).otherwise(given).cast("int")
    counts = kept.select("form_id", given.alias("answers_given")).groupBy(
        "form_id", "answers_given"
    ).agg(F.count(F.lit(1)).alias("responses"))
    w = Window.partitionBy("form_id").orderBy("answers_given")
    running = F.sum("responses").over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("responses").over(Window.partitionBy("form_id"))
    return counts.withColumn("cumulative_share", running / total)


def device_breakdown(kept: DataFrame) -> DataFrame:
    rows = kept.select(
        F.col("meta.platform").alias("platform"), F.col("meta.browser").alias("browser"),
        completion_seconds(kept).alias("seconds"),
    )
    device = ["platform", "browser"]
    grouped = with_share(rows.groupBy(*device).agg(F.count(F.lit(1)).alias("responses")), "responses").alias("g")
    medians = ordered_values(rows, device, "seconds").groupBy(*device).agg(median("seconds").alias("median_seconds")).alias("m")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"m.{c}")) for c in device]
    return grouped.join(medians, same, "left").select("g.*", "median_seconds")


def referrer_host_counts(kept: DataFrame) -> DataFrame:
    rows = kept.select(
        fx.url_host(F.col("meta.referer")).alias("host"), "utm_source", "typeform_source"
    )
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("utm_source").alias("tagged"),
        F.count("typeform_source").alias("typeform_sourced"),
    )


def approx_top_campaigns(submissions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (utm_source, utm_campaign) pairs.

    Pair counts are summed partially on every map task, so only one partial
    count per pair and task is shuffled; the exact counts are within any
    approximation bound, and the top ``k`` are taken without a global sort.
    """
    counts = submissions.groupBy("utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counts.orderBy(F.col("approx_count").desc(), "utm_source", "utm_campaign").limit(k)
