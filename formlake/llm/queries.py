"""Jobs over the tables ``documents``, ``pages`` and ``benchmark`` under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm import (
    exact_dedup,
    html_text,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    ranked_search,
    substring_dedup,
    url_filter,
)
from formlake.sources.staging import stage
from formlake.sources.tables import read_table


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document and whether quality rules keep it."""
    return quality.apply_quality_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's host, path, rule and verdict."""
    return url_filter.filter_urls(read_table(spark, root, "pages"))


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "n_lines_removed", "text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its token ids."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"))
    return packing.place_pieces(stage(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document earlier ones have, and a digest of the rest."""
    return substring_dedup.drop_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and expressions found in each document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
