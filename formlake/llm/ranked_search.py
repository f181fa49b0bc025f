"""Ranked search: for each item, the documents that its terms weigh most in.

The index is a K2-treap over the grid of terms and documents. Each cell of the
grid holds what one occurrence of a term in an item adds to a document's score.
Four neighbouring cells make one of the next level, which keeps the greatest of
them; cells without an entry aren't stored. For a range of documents, the cells on
the paths of an item's terms so bound the score of every document in it.

An item's paths descend together: the most promising ranges first, down to single
documents, which sets a floor; the others follow only while their bound reaches
the floor. No document that belongs to the result is passed over.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.words import LOWER, chunks, find_words, hash_words
from formlake.sources.staging import stage

#: Most documents, and entries of theirs, that one treap takes on; a task builds one after another.
BLOCK, ENTRIES = 1 << 16, 8_000_000
#: Most items, and most distinct terms of theirs, that are searched for in one pass.
ITEMS, TERMS = 10_000, 1_000_000
#: Ranges that descend first.
BEAM = 128

# All ASCII characters but letters and digits stand between terms.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of the texts: its first row, a 64-bit hash of every term in lower
    case, and where each text's terms begin and end."""
    for first, _, data, offsets in chunks(texts):
        words = find_words(LOWER[data], offsets, _BETWEEN)
        yield first, hash_words(words), words.bounds


def _postings(vocabulary: np.ndarray):
    """Per document the number of its terms, and which of the vocabulary it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in term_hashes(batch["text"]):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                cells, times = np.unique(docs[known] * len(vocabulary) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(bounds)) * len(vocabulary)), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(bounds) - 1), "n": pa.array(np.diff(bounds), pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(cells % len(vocabulary), pa.int32())),
                    "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))})
    return count


class Treap:
    """Maxima of a grid of ``rows`` (terms) and ``columns`` (documents) on every level."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.levels = []
        while True:
            order = np.lexsort((columns, rows))
            rows, columns, values = rows[order], columns[order], values[order]
            new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])]) if len(rows) else np.zeros(0, int)
            if len(new):
                rows, columns, values = rows[new], columns[new], np.maximum.reduceat(values, new)
            starts = np.searchsorted(rows, np.arange(rows[-1] + 2 if len(rows) else 1))
            self.levels.append((starts, columns, values))
            if width <= 1:
                return
            rows, columns, width = rows >> 1, columns >> 1, (width + 1) >> 1

    def bounds(self, level: int, ranges: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Greatest score that a document in each of the (ascending) ranges can have."""
        starts, columns, values = self.levels[level]
        total = np.zeros(len(ranges), np.int64)
        rows, inverse = np.unique(terms >> level, return_inverse=True)
        for row, n in zip(rows, np.bincount(inverse, times).astype(np.int64), strict=True):
            if row + 1 >= len(starts):
                continue
            begin, end = starts[row], starts[row + 1]
            if begin == end:
                continue
            path = columns[begin:end]
            at = np.minimum(np.searchsorted(path, ranges), len(path) - 1)
            total += np.where(path[at] == ranges, values[begin:end][at], 0) * n
        return total

    def _descend(self, level: int, ranges: np.ndarray, terms: np.ndarray, times: np.ndarray, floor: int, beam: int | None):
        """Documents below ``ranges`` that can reach the floor, with their scores."""
        while True:
            bounds = self.bounds(level, ranges, terms, times)
            keep = bounds >= max(floor, 1)
            ranges, bounds = ranges[keep], bounds[keep]
            if level == 0 or not len(ranges):
                return ranges, bounds
            if beam and len(ranges) > beam:
                ranges = np.sort(ranges[np.argpartition(-bounds, beam)[:beam]])
            ranges = np.repeat(ranges * 2, 2)
            ranges[1::2] += 1
            level -= 1

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of all documents that may be among the ``k`` best;
        none of those left out scores as much as the ``k``-th."""
        top, root = len(self.levels) - 1, np.zeros(1, np.int64)
        _, scores = self._descend(top, root, terms, times, floor, BEAM)
        if len(scores) >= k:
            floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        return self._descend(top, root, terms, times, floor, None)


def _search(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of each item among those that a task reads."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size, entries = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            entries += len(batch["terms"].flatten())
            if size >= BLOCK or entries >= ENTRIES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size, entries = [], 0, 0
        if size:
            yield pa.Table.from_batches(held).combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for table in blocks(batches):
            # Documents of like length stand together, so that maxima bound them closely.
            table = table.sort_by("n")
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            terms, times = table["terms"].combine_chunks(), table["times"].combine_chunks()
            columns = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
            terms, times = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            values = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * m[columns]))
            treap = Treap(terms[values > 0], columns[values > 0], values[values > 0], max(len(n), len(weights)))
            for i, (rows, counts) in enumerate(items):
                known, scores = best[i]
                found, new = treap.best(rows, counts, k, int(scores[-1]) if len(scores) == k else 0)
                known, scores = np.r_[known, ids[found]], np.r_[scores, new]
                order = np.lexsort((known, -scores))[:k]
                best[i] = known[order], scores[order]
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(items)), [len(s) for _, s in best]), pa.int32()),
            "doc_id": pa.array(np.concatenate([d for d, _ in best]), pa.int64()),
            "score": pa.array(np.concatenate([s for _, s in best]), pa.int64())})
    return search


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """Items with their counted terms, so many at a time as one pass takes."""
    block, terms = [], set()
    for item_id, text in items.toLocalIterator():
        counted = Counter(h for _, hashes, _ in term_hashes(pa.array([text], pa.string())) for h in hashes.tolist())
        if block and (len(block) >= ITEMS or len(terms | counted.keys()) > TERMS):
            yield block
            block, terms = [], set()
        block.append((item_id, counted))
        terms |= counted.keys()
    if block:
        yield block


def _rank_block(docs: DataFrame, items: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = np.array(sorted({h for _, terms in items for h in terms}), np.uint64)
    if not len(vocabulary):
        return spark.createDataFrame([], _RANKED)
    postings = stage(docs.mapInArrow(_postings(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"), "postings")
    n_docs, n_terms = postings.agg(F.count(F.when(F.col("n") > 0, True)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the items.
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    queries = []
    for _, terms in items:
        found = np.searchsorted(vocabulary, np.array(list(terms), np.uint64))
        queries.append((found.astype(np.int64), np.array(list(terms.values()), np.int64)))
    found = postings.where("size(terms) > 0").mapInArrow(_search(queries, weights, n_docs, n_terms, k), "item int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ids = F.broadcast(spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score")


_RANKED = "item_id long, rank int, doc_id long, score long"


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank,
    doc_id, score``, equal scores by ascending id.

    A term is a run of letters, digits and characters beyond ASCII; A to Z are
    lower-cased. A document's score sums, over an item's terms with repeats, the
    term's rarity times its frequency in the document, which counts for less the
    longer the document is. Documents that score 0 are left out.

    A NULL text has no terms. Repeated items are ranked one by one, and repeated
    documents are documents of their own. Other columns are ignored. Items are
    searched for in blocks, each in one pass over all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ranked = docs.sparkSession.createDataFrame([], _RANKED)
    for block in _item_blocks(items.select(F.col(item_col).cast("long"), F.col(item_text_col))):
        ranked = ranked.unionByName(_rank_block(docs, block, k))
    return ranked
