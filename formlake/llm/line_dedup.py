"""Removal of repeated runs of lines by distributed prefix doubling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.sources.staging import narrow, stage, whole_row

#: A run of lines counts as a repeat when it has this many lines, or this many words.
MIN_LINES, MIN_WORDS = 3, 50
_PLACE = ["id", "tag", "pos"]
#: A word is a run of characters other than ASCII white space.
_WORD = "[^\\x20\\x09-\\x0D]+"
#: In scripts written without spaces each letter is one. They lie beyond U+0DFF.
_SCRIPTS = "".join(f"\\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_WORD_OR_LETTER = f"[{_SCRIPTS}]|[^{_SCRIPTS}\\x20\\x09-\\x0D]+"


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that belong to a later copy of a repeated run: ``id, tag, pos``.

    The corpus is one long sequence of line ids and each line starts a suffix.
    Suffixes are grouped by their first line, then by their first 2, 4, ...
    lines: the group at depth 2h is the pair of groups at depth h of the suffix
    and of the one h lines on. A suffix alone in its group has no repeat and
    leaves. At depth ``min_lines`` the groups are the suffix array's intervals
    with a common prefix of at least that length, and each suffix but the first
    of its group starts a later copy. A longer maximal run is the union of such
    starts, so going deeper would mark the same lines. Shorter runs count where
    they have ``min_words``; the depths between two doublings are pairs of
    groups that overlap.

    Groups are named by 64-bit hashes. ``tag`` is a hash of the text: rows that
    repeat an id and its text count as one document. ``pos`` counts lines with
    a word; lines without one are no part of a run.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    # A suffix has the number of words of each line of its group's run.
    names = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("name"), F.array(_count_words(line)).alias("words")))
    suffixes = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("tag"), F.posexplode(names).alias("pos", "line")) \
        .select(*_PLACE, "line.*")
    suffixes = stage(_tied(stage(suffixes, "suffixes")).distinct(), "suffixes")
    depth, later = 1, _later(suffixes, min_lines, min_words)
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ahead = suffixes.select(F.struct(*_PLACE).alias("at"), F.col("name").alias("next"), F.col("words").alias("more"))
        pairs = suffixes.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(step)))) \
            .withColumn("at", F.struct("id", "tag", (F.col("pos") + F.col("step")).alias("pos"))).join(ahead, "at") \
            .select(*_PLACE, F.xxhash64("name", "next", "step").alias("name"),
                    F.concat("words", F.slice("more", depth + 1 - F.col("step"), F.col("step"))).alias("words"))
        depth += step
        longer = stage(_tied(stage(pairs, "suffixes")), "suffixes")
        later = later.unionByName(_later(longer, min_lines, min_words))
        suffixes = longer.where(F.size("words") == depth)
    return later.distinct()


def _count_words(line: Column) -> Column:
    """Few lines need the slower pattern that knows scripts."""
    return F.when(line.rlike("[^\\x00-\\u0DFF]"), F.regexp_count(line, F.lit(_WORD_OR_LETTER))).otherwise(F.regexp_count(line, F.lit(_WORD)))


def _later(suffixes: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Lines of the runs that count and aren't the first of their group."""
    counts = (F.size("words") >= min_lines) | (F.aggregate("words", F.lit(0), lambda a, b: a + b) >= min_words)
    return suffixes.where(counts & (F.struct(*_PLACE) != F.col("first"))) \
        .select("id", "tag", F.explode(F.sequence("pos", F.col("pos") + F.size("words") - 1)).alias("pos"))


def _tied(suffixes: DataFrame) -> DataFrame:
    """Suffixes that share their group, with the group's ``first`` place.
    Groups are reduced before the shuffle and stored before the join, which can
    then split a very common line over tasks."""
    place = F.struct(*_PLACE)
    groups = suffixes.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first != last").drop("last")
    return suffixes.join(stage(groups, "groups"), "name").select(*suffixes.columns, "first")


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete later copies of runs of ``min_lines`` lines or ``min_words`` words.

    The first copy, by id and place, stays. Returns all input rows and columns
    with the text shortened, plus ``n_lines_removed``. Texts without a repeat,
    NULL ones included, come back unchanged and are not shuffled unless they
    share a bucket with a changed one. A text whose lines all go becomes what
    is left of its blank lines, or empty.
    """
    removed = stage(repeated_runs(docs, min_lines, min_words, id_col, text_col), "removed-lines") \
        .select(F.struct("id", "tag").alias("doc"), "pos")
    gone = removed.groupBy("doc").agg(F.collect_list("pos").alias("gone"))
    text = F.col(text_col)
    rows = docs.select(whole_row(docs, "n_lines_removed").alias("row"), text.alias("text"), F.struct(
        F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("tag")).alias("doc"))
    marked = narrow(rows, [F.col("doc")], removed, [F.col("doc")])
    # Positions count lines with a word; find them among all lines.
    has_word = F.transform("lines", lambda line, i: F.when(line.rlike("[^\\x20\\x09-\\x0D]"), i))
    changed = marked.where("_maybe").join(gone, "doc", "left").withColumn("lines", F.split("text", "\n")) \
        .withColumn("spots", F.when(F.col("gone").isNotNull(), F.array_compact(has_word))) \
        .withColumn("gone_at", F.transform("gone", lambda p: F.get("spots", p))) \
        .withColumn("stay", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone_at")) \
        .withColumn("new", F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
    changed = changed.select(F.col("row").withField(f"`{text_col}`", F.coalesce("new", "text")).alias("row"),
                             F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_lines_removed"))
    plain = marked.where("NOT _maybe").select("row", F.lit(0).cast("long").alias("n_lines_removed"))
    return plain.unionByName(changed).select("row.*", "n_lines_removed")
