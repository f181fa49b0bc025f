"""Quality rules whose limits follow the corpus: quantile sketches per language
and source set the thresholds that documents are then filtered by."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formlake.sources.staging import stage, without

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5
#: Ratio of neighbouring sketch buckets: quantiles are right to within 1%.
GAMMA = 1.02
ZERO_BUCKET = -1_000_000
#: A group's limits count as this many documents of its language's limits, and those of all.
PRIOR = 100
#: A value above q75 + REACH * (q75 - q25) is an outlier.
REACH = 8.0
#: Least spread of each feature, for groups in which nearly all documents are alike.
SPREAD = {"symbol_share": 0.004, "word_length": 0.1, "dup_line_share": 0.07}
#: Mean lengths of few words scatter: by so much over the root of their number.
SCATTER = {"word_length": 3.0}


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def _let(value: Column, then) -> Column:
    """Compute ``value`` once and use it several times in ``then``."""
    return F.transform(F.array(value), then)[0]


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def count(s: Column) -> Column:
        def same(e: Column, j: Column) -> Column:
            return F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
        repeated = F.filter(s, lambda e, j: same(e, j - 1) | same(e, j + 1))
        places = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return _let(pairs, count)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts of each document's whole text, computed in place.

    ``n_words, word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words in 5-word windows found twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       text.alias("text"), split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    rows = rows.withColumns({"lines": lines, "windows": windows})
    return rows.select(
        "doc_id", F.xxhash64("text").alias("tag"), "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
    )


def sketch(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mergeable quantile sketch: how many values fall in each bucket of a
    logarithmic scale. Sketches merge by adding counts, in any order and with
    the same result, so a group of any size is combined before the shuffle."""
    v = F.col(value)
    at = F.when(v > 0, F.ceil(F.log(v) / math.log(GAMMA))).otherwise(ZERO_BUCKET).cast("int")
    return values.groupBy(*keys, at.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def quantiles(sketches: DataFrame, keys: list[str], **ranks: float) -> DataFrame:
    """Read quantiles (and ``total``) from sketches, merging rows of a key."""
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    summed = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bucket")), "total": F.sum("n").over(group)})
    middle = F.when(F.col("bucket") == ZERO_BUCKET, 0.0).otherwise(
        F.pow(F.lit(GAMMA), F.col("bucket")) * (2 / (1 + GAMMA)))
    return summed.groupBy(*keys).agg(
        F.max("total").alias("total"),
        *(F.min(F.when(F.col("upto") >= F.col("total") * rank, middle)).alias(name) for name, rank in ranks.items()))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the upper limit of each feature.

    Limits follow the group's own quantiles. The fewer documents it has, the more
    those of its language count, and likewise those of all documents.
    """
    features = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in SPREAD)))
    own = sketch(measured.select("lang", "source", features.alias("f")).select("lang", "source", "f.*"),
                 ["lang", "source", "feature"], "value")
    own = stage(own, "quantile-sketches")
    levels = {"own": ["lang", "source", "feature"], "language": ["lang", "feature"], "every": ["feature"]}
    limits = own.select("lang", "source", "feature").distinct()
    least = F.create_map(*(F.lit(x) for pair in SPREAD.items() for x in pair))[F.col("feature")]
    for level, keys in levels.items():
        limit = F.col("high") + REACH * F.greatest(F.col("high") - F.col("low"), least)
        q = quantiles(own, keys, low=0.25, high=0.75)
        q = q.select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct("total", limit.alias("limit")).alias(level))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        limits = limits.join(q, same, "left").drop(*(f"_{k}" for k in keys))

    def blend(level: str, wider: Column) -> Column:
        n = F.col(f"{level}.total")
        return (n * F.col(f"{level}.limit") + PRIOR * wider) / (n + PRIOR)
    limits = limits.withColumn("limit", blend("own", blend("language", F.col("every.limit"))))
    return limits.groupBy("lang", "source").agg(
        *(F.max(F.when(F.col("feature") == f, F.col("limit"))).alias(f"max_{f}") for f in SPREAD))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Measure every document and judge it against its group's limits.

    ``base_failed`` marks documents of under 10 words, or with more than a
    fifth of their words in repeated 5-word windows. The others shape the
    limits of their language and source, and are ``kept`` unless a share of
    symbols, mean word length or share of repeated lines lies far above what is
    usual there. Groups are sketched before any shuffle, and only the
    counts, not the texts, are joined with the limits.

    One row per input row. A NULL or empty text has no words and fails. NULL
    languages or sources form groups of their own. Repeated rows are judged
    alike. Columns other than the four named are ignored.
    """
    share = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stage(measure(docs, id_col, text_col, lang_col, source_col)
                     .withColumns(share).withColumn("base_failed", failed), "quality")
    limits = adaptive_limits(measured.where("NOT base_failed")) \
        .select(F.struct("lang", "source").alias("group"), *(f"max_{f}" for f in SPREAD))
    judged = measured.withColumn("group", F.struct("lang", "source")).join(limits, "group", "left").drop("group")
    usual = F.lit(True)
    for f in SPREAD:
        scatter = SCATTER.get(f, 0.0) / F.sqrt(F.greatest("n_words", F.lit(1)))
        usual = usual & (F.col(f) <= F.col(f"max_{f}") + scatter)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """The documents that ``apply_quality_rules`` keeps, with all columns."""
    judged = apply_quality_rules(docs, id_col, text_col, **columns)
    tag = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return without(docs, [F.col(id_col), tag], judged.where("NOT kept"), [F.col("doc_id"), F.col("tag")])
