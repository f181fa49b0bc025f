"""Spam, test and bot signals per response, and learned segments and topics.

Signals are counts over keys that are hot by nature (a shared inbox, a
kiosk's identical metadata text, a busy network), so every count is a
two-level grouping that aggregates partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake import functions as fx
from formlake.operators.reports import completion_seconds, optional_text


def _responses_per(df: DataFrame, key: str, alias: str) -> DataFrame:
    per = df.where(F.col(key).isNotNull()).select(key, "landing_id").distinct()
    return per.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def spam_response_scoring(kept: DataFrame, renamed: DataFrame, bursts: DataFrame,
                          shared_contact_min: int = 20, shared_metadata_min: int = 20,
                          fast_seconds: float = 5.0) -> DataFrame:
    """Score each response (its kept export) for being spam, a test or a bot.

    One point each for: an email shared by at least ``shared_contact_min``
    responses, a metadata text shared by at least ``shared_metadata_min``
    responses, a network flagged by burst detection, and a completion time
    under ``fast_seconds`` (or negative). ``is_suspect`` marks two points or more.
    """
    emails = renamed.where(F.col("landing_id").isNotNull()).select(
        "landing_id", fx.normalize_email(F.col("email")).alias("email_norm")
    )
    email_counts = _responses_per(emails, "email_norm", "shared_contact_responses")
    meta = kept.select("landing_id", F.col("meta.network_id").alias("network_id"),
                       F.sha2("_metadata_text", 256).alias("metadata_text"),
                       completion_seconds(kept).alias("completion_seconds"))
    meta_counts = _responses_per(meta, "metadata_text", "identical_metadata_responses")
    burst_nets = bursts.select("network_id", F.lit(True).alias("burst_network"))
    scored = (
        meta.join(emails, "landing_id", "left")
        .join(email_counts, "email_norm", "left")
        .join(meta_counts, "metadata_text", "left")
        .join(burst_nets, "network_id", "left")
    )
    flags = {
        "shared_contact": F.coalesce(F.col("shared_contact_responses"), F.lit(0)) >= shared_contact_min,
        "identical_metadata": F.coalesce(F.col("identical_metadata_responses"), F.lit(0)) >= shared_metadata_min,
        "burst_network": F.coalesce(F.col("burst_network"), F.lit(False)),
        "too_fast": F.coalesce(F.col("completion_seconds") < fast_seconds, F.lit(False)),
    }
    score = sum(F.when(c, 1).otherwise(0) for c in flags.values())
    return scored.select(
        "landing_id",
        F.coalesce(F.col("shared_contact_responses"), F.lit(0)).alias("shared_contact_responses"),
        F.coalesce(F.col("identical_metadata_responses"), F.lit(0)).alias("identical_metadata_responses"),
        flags["burst_network"].alias("burst_network"),
        "completion_seconds",
        score.alias("score"),
        F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(flags.items())])).alias("reasons"),
        (score >= 2).alias("is_suspect"),
    ).dropDuplicates(["landing_id"])


def lead_segments(gold: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster gold leads with k-means over income, funding, country and source.

    Income enters as log1p of the valid value (0 when unknown), scaled to unit
    spread, plus a known-income flag. Funding, country and source are hashed into
    0/1 features (NULL as its own category), so no list of categories is
    gathered. They aren't scaled: that would let rare categories set the segments.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler

    income = fx.parse_income(optional_text(gold, "annual_income"))
    rows = gold.select(
        "landing_id", "email", "phone",
        F.coalesce(F.log1p(F.when(income >= 0, income)), F.lit(0.0)).alias("log_income"),
        F.when(income >= 0, 1.0).otherwise(0.0).alias("has_income"),
        F.coalesce(optional_text(gold, "available_funding"), F.lit("(none)")).alias("funding"),
        F.coalesce(F.col("country_final"), F.lit("(none)")).alias("country"),
        F.coalesce(F.col("utm_source"), F.lit("(none)")).alias("source"),
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["log_income"], outputCol="income"),
        StandardScaler(inputCol="income", outputCol="scaled_income"),
        FeatureHasher(inputCols=["funding", "country", "source"], outputCol="categories", numFeatures=1 << 12),
        VectorAssembler(inputCols=["scaled_income", "has_income", "categories"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(rows)
    return model.transform(rows).select(
        "landing_id", "email", "phone", F.col("segment").cast("int").alias("segment"),
        F.expm1("log_income").alias("annual_income"), "funding", "country", "source",
    )


#: Buckets that words are hashed into; their number bounds the topic model's size.
WORD_BUCKETS = 1 << 18


def free_text_topics(texts: DataFrame, k: int = 8, terms: int = 8, seed: int = 7) -> DataFrame:
    """Topics of free-text answers with LDA; one row per topic with its top
    terms and the answers whose strongest topic it is.

    Words are hashed into buckets, so every word counts however many there are. A
    topic's terms are the most frequent words of its strongest buckets. Answers
    without a word other than stop words have no topic.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
    from pyspark.ml.functions import vector_to_array

    split = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
    ])
    texts = texts.where("text IS NOT NULL")
    docs = split.fit(texts).transform(texts).where(F.size("words") > 0).select(
        "words", F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BUCKETS)).cast("string")).alias("buckets")).checkpoint()
    model = Pipeline(stages=[
        CountVectorizer(inputCol="buckets", outputCol="counts", vocabSize=WORD_BUCKETS, minDF=1.0),
        LDA(k=k, seed=seed, maxIter=20, featuresCol="counts", topicDistributionCol="mix"),
    ]).fit(docs)
    buckets, lda = model.stages[0].vocabulary, model.stages[1]
    described = texts.sparkSession.createDataFrame(
        [(int(r["topic"]), place, buckets[i]) for r in lda.describeTopics(terms).collect() for place, i in enumerate(r["termIndices"])],
        "topic INT, place INT, bucket STRING")
    words = docs.select(F.explode(F.arrays_zip("buckets", "words")).alias("w")).select("w.buckets", "w.words") \
        .join(F.broadcast(described.select(F.col("bucket").alias("buckets")).distinct()), "buckets") \
        .groupBy("buckets", "words").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(F.col("buckets").alias("bucket")).agg(F.max(F.struct("n", "words"))["words"].alias("word"))
    topic_terms = described.join(words, "bucket").groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("top_terms"))
    mix = vector_to_array(F.col("mix"))
    assigned = model.transform(docs).select((F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic")) \
        .groupBy("topic").agg(F.count(F.lit(1)).alias("answers"))
    return topic_terms.join(assigned, "topic", "left").select(
        "topic", "top_terms", F.coalesce(F.col("answers"), F.lit(0)).cast("long").alias("answers")
    )
