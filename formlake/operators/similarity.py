"""Near-duplicate leads by MinHash banding with exact verification.

Each lead's comparison text is split into its set of 3-character substrings.
MinHash signatures of ``bands * rows`` hashes are cut into bands; leads that
agree on a whole band become candidates, and every candidate pair is scored
with the exact Jaccard index, so the output never holds a false pair. With 20
bands of 5 rows a pair at similarity 0.8 is missed with probability
(1 - 0.8**5)**20, about 0.0004.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.config import shuffle_partitions
from formlake.operators.reports import optional_text
from formlake.sources.staging import stage


def comparison_text(gold: DataFrame) -> DataFrame:
    name = F.coalesce(F.lower(F.regexp_replace(optional_text(gold, "name"), r"(?U)^\s+|\s+$", "")), F.lit(""))
    email = F.coalesce(fx.normalize_email(F.col("email")), F.lit(""))
    text = F.concat(name, F.lit(" "), email)
    return gold.where(F.col("landing_id").isNotNull()).select("landing_id", text.alias("s")) \
        .where(F.length("s") >= 3).distinct()


def shingles(text: F.Column) -> F.Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2),
                                        lambda i: F.substring(text, i, 3)))


def similar_texts(texts: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs of different texts ``s_a < s_b`` with their exact similarity."""
    # Hashing is the most work and a text is short, so the number of tasks doesn't follow the bytes.
    spread = texts.select("s").repartition(shuffle_partitions(texts.sparkSession), "s").distinct()
    signed = spread.select("s", F.explode(shingles(F.col("s"))).alias("x")).groupBy("s").agg(
        F.count("x").alias("n"), F.bit_or(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("x"), F.lit(64)).cast("int"))).alias("bits"),
        *(F.min(F.xxhash64(F.lit(j), "x")).alias(f"h{j}") for j in range(bands * rows)))
    keys = F.array(*(F.struct(F.lit(b).alias("band"), F.xxhash64(*(f"h{j}" for j in range(b * rows, (b + 1) * rows))).alias("key"))
                     for b in range(bands)))
    keyed = signed.select("s", "n", "bits", F.explode(keys).alias("k")).select("s", "n", "bits", "k.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    # A bit that only one text sets stands for a substring that only one has. Similar texts have few of those.
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) * (1 + threshold) \
        <= (F.col("a.n") + F.col("b.n")) * (1 - threshold) + 1e-6
    # There is a row per band and text, far more than the planner expects from the size of
    # the leads' files: without the hint it would broadcast them all.
    pairs = a.join(b.hint("merge"), (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.s") < F.col("b.s")) & near).select(F.col("a.s").alias("s_a"), F.col("b.s").alias("s_b")).distinct()
    # Stored, so that only these few pairs are compared in full, not every pair that shares a band.
    pairs = stage(pairs, "candidate-pairs")
    sh_a, sh_b = shingles(F.col("s_a")), shingles(F.col("s_b"))
    similarity = F.size(F.array_intersect(sh_a, sh_b)) / F.size(F.array_union(sh_a, sh_b))
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)


def near_duplicate_leads(gold: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of leads whose texts are similar. Equal texts are compared with others once."""
    leads = stage(comparison_text(gold), "lead-texts")
    similar = similar_texts(leads, threshold, bands, rows)
    a, b = (leads.select(F.col("landing_id").alias(f"id_{x}"), F.col("s").alias(f"s_{x}")) for x in "ab")
    different = similar.join(a.hint("merge"), "s_a").join(b.hint("merge"), "s_b").select("id_a", "id_b", "similarity")
    equal = a.join(b.hint("merge"), (F.col("s_a") == F.col("s_b")) & (F.col("id_a") < F.col("id_b"))) \
        .select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    return different.unionByName(equal).where("id_a != id_b").select(
        F.least("id_a", "id_b").alias("landing_id_a"), F.greatest("id_a", "id_b").alias("landing_id_b"), "similarity",
    ).dropDuplicates(["landing_id_a", "landing_id_b"])
