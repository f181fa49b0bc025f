"""Removal of word passages that an earlier document has, by suffix subtrees
partitioned on their prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm import words as tw
from formlake.sources.staging import narrow, stage

#: Words of a passage, and of the prefix that suffixes are grouped by.
PASSAGE, PREFIX = 13, 6
#: Passages that contain a given prefix, by where it stands in them.
TURNS = PASSAGE - PREFIX + 1
#: Words around a prefix that its passages can reach.
REACH = PASSAGE + TURNS - 1
#: Bytes of text behind each subtree block, and prefixes a task holds at a time.
BLOCK_BYTES, HELD = 32 << 20, 4_000_000
#: A place in a text: a prefix all of whose passages repeat, the start of one
#: passage that repeats, or a prefix that needs a closer look.
FULL, SINGLE, OPEN = 0, 1, 2
_PLACES = "doc_id long, tag long, word int, kind byte"


def prefixes(words: tw.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, word, key)`` of the prefixes that stand for all passages.

    Of the prefixes inside a passage, the one with the smallest hash stands for
    it (the first, if equal). Equal passages so choose the same prefix, and
    about a fifth of all suffixes represent the rest.
    """
    keys, n = tw.hash_windows(hashes, PREFIX), len(hashes) - PASSAGE + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), keys[:0]
    best, turn = keys[:n].copy(), np.zeros(n, np.int64)
    for j in range(1, TURNS):
        less = keys[j:j + n] < best
        best[less], turn[less] = keys[j:j + n][less], j
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = text[:n] == text[PASSAGE - 1:]
    at = (np.arange(n) + turn)[inside]
    at = at[np.r_[True, at[1:] != at[:-1]]] if len(at) else at
    return text[at], at, keys[at]


def surroundings(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of all words that the passages around each prefix can cover. Where
    a text begins or ends nearer, the missing words count as such."""
    total = np.zeros(len(at), np.uint64)
    for j in range(1 - TURNS, PASSAGE):
        word = at + j
        known = (word >= low) & (word < high)
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(known, hashes[np.clip(word, 0, len(hashes) - 1)], np.uint64(j + 99))
    return tw.mix(total)


def _packed(columns: dict[str, np.ndarray], key: np.ndarray, blocks: int) -> pa.RecordBatch:
    """One row per block of the key's range, with each column's numbers packed."""
    block = (key >> np.uint64(32)) % np.uint64(blocks)
    by = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[by], np.arange(blocks + 1, dtype=np.uint64))
    full = [b for b in range(blocks) if cuts[b] < cuts[b + 1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), *(pa.array([c[by[cuts[b]:cuts[b + 1]]].tobytes() for b in full], pa.binary()) for c in columns.values())],
        names=["block", *columns])


def _unpacked(table: pa.Table, **types: type) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(x.as_py(), t) for x in table[c]]) for c, t in types.items()]


def _places(doc: np.ndarray, tag: np.ndarray, word: np.ndarray, kind: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": doc, "tag": tag, "word": word, "kind": kind.astype(np.int8)})


def _subtrees(table: pa.Table) -> pa.Table:
    """Compare the suffixes of each prefix by what surrounds it.

    Same surroundings as in an earlier document: all passages there repeat. The
    earliest place of each surrounding stays open when its prefix has others,
    for only a part may be common.
    """
    key, around, doc, tag, word = _unpacked(table, key=np.uint64, around=np.uint64, doc=np.int64, tag=np.int64, word=np.int32)
    by = np.argsort(key, kind="stable")
    same = key[by][1:] == key[by][:-1]
    by = by[np.r_[False, same] | np.r_[same, False]]
    by = by[np.lexsort((doc[by], around[by], key[by]))]
    key, around, doc, tag, word = (x[by] for x in (key, around, doc, tag, word))
    if not len(key):
        return _places(doc, tag, word, word)
    branch = np.r_[True, key[1:] != key[:-1]]
    leaf = branch | np.r_[True, around[1:] != around[:-1]]
    first = doc[leaf][np.cumsum(leaf) - 1]
    at = np.flatnonzero(branch)
    leaves = np.add.reduceat(leaf.astype(np.int64), at)[np.cumsum(branch) - 1]
    docs = (np.maximum.reduceat(doc, at) > np.minimum.reduceat(doc, at))[np.cumsum(branch) - 1]
    full = doc > first
    opened = ~full & (leaves > 1) & docs
    chosen = full | opened
    return _places(doc[chosen], tag[chosen], word[chosen], np.where(full, FULL, OPEN)[chosen])


def _deep_nodes(table: pa.Table) -> pa.Table:
    """Nodes of passage depth: a suffix repeats when its node holds a suffix of
    an earlier document."""
    key, doc, tag, word = _unpacked(table, key=np.uint64, doc=np.int64, tag=np.int64, word=np.int32)
    by = np.lexsort((doc, key))
    key, doc, tag, word = (x[by] for x in (key, doc, tag, word))
    node = np.r_[True, key[1:] != key[:-1]]
    later = doc > doc[node][np.cumsum(node) - 1]
    return _places(doc[later], tag[later], word[later], np.full(int(later.sum()), SINGLE))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tw.Words, np.ndarray]]:
    for first, end, data, offsets in tw.chunks(batch.column(2)):
        words = tw.find_words(data, offsets)
        yield first, end, words, tw.hash_words(words)


def _numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """Numbers of each row; none for NULL."""
    values, cuts = column.values.to_numpy().astype(np.int64), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where passages stand that a smaller id has too: ``doc_id, tag, word, kind``,
    one row per place, so that rows grow with the repeated text."""
    blocks = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            doc_id, tag = _numbers(batch)
            for first, _, words, hashes in _texts(batch):
                text, at, key = prefixes(words, hashes)
                low, high = words.bounds[text], words.bounds[text + 1]
                held.append((key, surroundings(hashes, low, high, at), doc_id[first + text], tag[first + text], (at - low).astype(np.int32)))
            if sum(len(h[0]) for h in held) > HELD:
                yield from flush(held)
                held = []
        yield from flush(held)

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if any(len(h[0]) for h in held):
            columns = dict(zip(("key", "around", "doc", "tag", "word"), map(np.concatenate, zip(*held, strict=True)), strict=True))
            yield _packed(columns, columns["key"], blocks)

    first = docs.mapInArrow(send, "block int, key binary, around binary, doc binary, tag binary, word binary") \
        .groupBy("block").applyInArrow(_subtrees, _PLACES)
    first = stage(first, "subtrees")
    opened = stage(first.where(F.col("kind") == OPEN).groupBy("doc_id", "tag").agg(F.collect_list("word").alias("at")), "open-prefixes")

    def deepen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (doc_id, tag), wanted = _numbers(batch), _lists(batch.column(3))
            for first, end, words, hashes in _texts(batch):
                passages, starts, texts = tw.hash_windows(hashes, PASSAGE), [], []
                for i in range(end - first):
                    low, high = words.bounds[i], words.bounds[i + 1]
                    start = np.unique((wanted[first + i][:, None] - np.arange(TURNS)).ravel())
                    start = start[(start >= 0) & (start <= high - low - PASSAGE)]
                    starts.append(start + low)
                    texts.append(np.full(len(start), i))
                start, text = np.concatenate(starts), np.concatenate(texts)
                if len(start):
                    key = passages[start]
                    yield _packed({"key": key, "doc": doc_id[first + text], "tag": tag[first + text],
                                   "word": (start - words.bounds[text]).astype(np.int32)}, key, blocks)

    second = _with_text(docs, opened).mapInArrow(deepen, "block int, key binary, doc binary, tag binary, word binary") \
        .groupBy("block").applyInArrow(_deep_nodes, _PLACES)
    return first.where(F.col("kind") == FULL).unionByName(stage(second, "deep-nodes"))


def _with_text(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Texts of the documents in ``found``, with its other columns."""
    key = [F.col("doc_id"), F.col("tag")]
    return narrow(docs, key, found, key).where("_maybe").drop("_maybe").join(found, ["doc_id", "tag"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "n_removed", "kept_text"]
    for batch in batches:
        full, single = _lists(batch.column(3)), _lists(batch.column(4))
        rows = []
        for i, text in enumerate(batch.column(2)):
            words = (text.as_py() or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for at, before in ((full[i], TURNS - 1), (single[i], 0)):
                np.add.at(change, np.maximum(at - before, 0), 1)
                np.add.at(change, np.minimum(at + PASSAGE, len(words)), -1)
            kept = [w for w, gone in zip(words, (np.cumsum(change) > 0).tolist(), strict=False) if not gone]
            rows.append((batch.column(0)[i].as_py(), len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=names)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a 13-word passage that also stands in a document
    with a smaller id.

    All suffixes of the corpus are split by a 6-word prefix into subtrees, those
    into blocks of bounded size. Most suffixes of a subtree are settled by the
    words around the prefix; where these differ, longer prefixes split the
    subtree down to the nodes at passage depth. A maximal repeat is the union
    of its passages.

    One row per input row: ``doc_id, n_words, n_removed, kept_text`` (the other
    words, joined by a space). Passages are judged on the input. A NULL text has
    no words. Rows that repeat an id never remove each other's words, and a row
    with a NULL id comes before all others. Passages are compared by 64-bit
    hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("string")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64(text).alias("tag"), text.alias("text"))
    found = stage(repeated_passages(rows).groupBy("doc_id", "tag").agg(*(
        F.collect_list(F.when(F.col("kind") == kind, F.col("word"))).alias(name) for name, kind in (("full", FULL), ("single", SINGLE)))), "passages")
    key = [F.col("doc_id"), F.col("tag")]
    marked = narrow(rows, key, found, key)
    none = F.lit(None).cast("array<int>")
    plain = marked.where("NOT _maybe").select("doc_id", "tag", "text", none.alias("full"), none.alias("single"))
    touched = marked.where("_maybe").drop("_maybe").join(found, ["doc_id", "tag"], "left").select(*plain.columns)
    return plain.unionByName(touched).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string") \
        .withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
