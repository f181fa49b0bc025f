"""Lead tables that can be handed on without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.operators.reports import income_band, optional_text
from formlake.sources.sizing import broadcast_if_small

#: What could single a lead out, in the order in which it is withheld.
TRAITS = ["city", "income_band", "country_final"]


def keyed_digest(secret: str, *values: Column) -> Column:
    """HMAC-SHA-256 of text columns as hex text, NULL unlike any text."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    # Lengths keep neighbouring values apart.
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    message = F.concat(*parts).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def withheld_traits(groups: DataFrame, k: int) -> DataFrame:
    """What to show of each combination of traits: ``groups`` with a struct
    ``shown``, without the combinations that stay too rare.

    ``groups`` has one row per combination (``traits``) with its number of ``leads``.
    City, income band and country are withheld one after the other where fewer than
    ``k`` leads share what is shown.
    """
    shown = groups.withColumn("shown", F.col("traits"))
    for trait in [*TRAITS, None]:
        common = shown.groupBy("shown").agg(F.sum("leads").alias("sharing")).where(F.col("sharing") >= k)
        common = broadcast_if_small(common.select("shown", F.lit(True).alias("common")))
        if trait is None:
            return shown.join(common, "shown").select("traits", "shown")
        hidden = F.col("shown").withField(trait, F.lit(None).cast("string"))
        shown = shown.join(common, "shown", "left").select(
            "traits", "leads", F.when(F.col("common"), F.col("shown")).otherwise(hidden).alias("shown"))


def anonymous_lead_extract(gold: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Leads without personal data: ``lead_key, country_final, city, income_band,
    utm_source, available_funding``.

    Every combination of country, city and income band that appears is shared by at
    least ``k`` leads; leads for which that can't be reached are left out. Sources
    and fundings of fewer than ``k`` leads are withheld. ``lead_key`` stays the same
    for a contact as long as the ``secret`` does, and can't be computed without it.
    Combinations are judged on their counts, and leads are joined to them once.
    """
    traits = F.struct("city", income_band(optional_text(gold, "annual_income"))[0].alias("income_band"), "country_final")
    leads = gold.select(keyed_digest(secret, F.col("email"), F.col("phone")).alias("lead_key"), traits.alias("traits"),
                        "utm_source", optional_text(gold, "available_funding").alias("available_funding")).checkpoint()
    shown = broadcast_if_small(withheld_traits(leads.groupBy("traits").agg(F.count(F.lit(1)).alias("leads")), k))
    extract = leads.join(shown, "traits")
    for name in ("utm_source", "available_funding"):
        common = leads.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
        extract = extract.join(broadcast_if_small(common.select(name, F.col(name).alias(f"common_{name}"))), name, "left")
    return extract.select("lead_key", "shown.country_final", "shown.city", "shown.income_band",
                          F.col("common_utm_source").alias("utm_source"), F.col("common_available_funding").alias("available_funding"))
