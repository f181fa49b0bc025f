"""Near-duplicate documents: a Jaccard self-join of word n-gram sets that shares
partial overlaps in a trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm import words as tw
from formlake.operators.graph import connected_components
from formlake.sources.staging import narrow, stage, whole_row, without

#: Words of a gram, and the least similarity of a link in percent.
GRAM, PERCENT = 5, 80
#: Sets joined in one trie; larger groups are split into blocks.
TRIE_SETS = 1000
#: Counters of the frequency sketch, and the slices it is summed in.
COUNTERS, SLICES = 1 << 21, 64
#: Smallest-gram keys per document in the first round.
KEYS = 4
#: Bytes of text behind each block of the gram exchange.
BLOCK_BYTES = 32 << 20


def gram_sets(batch: pa.RecordBatch, text: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct gram hashes of each text, A-Z in lower case. A
    text of fewer words than a gram is one gram; one without words has none."""
    for first, _, data, offsets in tw.chunks(batch.column(text)):
        words = tw.find_words(tw.LOWER[data], offsets)
        hashes = tw.hash_words(words)
        grams = tw.hash_windows(hashes, GRAM)
        bounds = words.bounds.tolist()
        for i in range(len(bounds) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= GRAM:
                own = np.sort(grams[a:b - GRAM + 1])
                yield first + i, own[np.r_[True, own[1:] != own[:-1]]]
            else:
                yield first + i, tw.hash_windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else grams[:0]


def node_name(grams: np.ndarray) -> int:
    """A signed 64-bit name of a set, whatever its order."""
    return int(tw.mix(grams + np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def parity_bits(grams: np.ndarray) -> bytes:
    """For each of about as many cells as there are grams, whether an odd number
    of them falls in it. Two sets differ in at least as many grams as their
    bits do, which rules out most pairs without the sets themselves."""
    cells = max(64, 1 << (len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams >> np.uint64(20)).astype(np.int64) & (cells - 1), minlength=cells) & 1, bitorder="little").tobytes()


def may_link(sizes: np.ndarray, labels: np.ndarray, bits: list[bytes]) -> np.ndarray:
    """Which sets of a cell could be linked with one of another label."""
    able, widths = np.zeros(len(sizes), bool), np.array([len(b) // 8 for b in bits])
    for width in np.unique(widths):
        # Linked sets are near in size, so their bits are as wide or one step apart.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        table = np.empty((len(rows), width), np.uint64)
        for k, i in enumerate(rows):
            own = np.frombuffer(bits[i], np.uint64)
            table[k] = own if len(own) == width else own[:width] ^ own[width:]
        size, label = sizes[rows], labels[rows]
        for k in range(len(rows)):
            apart = np.bitwise_count(table[k + 1:] ^ table[k]).sum(axis=1, dtype=np.int64)
            near = (label[k + 1:] != label[k]) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (size[k + 1:] + size[k]))
            if near.any():
                able[rows[k]] = True
                able[rows[k + 1:][near]] = True
    return able


def _prune_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop sets without a possible partner in their cell; rows come by cell."""
    names, cell, held = ["cell", "node", "label", "doc_id"], None, []

    def rest() -> pa.RecordBatch:
        keep = may_link(np.array([r[4] for r in held]), np.array([r[2] for r in held]), [r[5] for r in held]) if len(held) > 1 else [False] * len(held)
        rows = [r[:4] for r, k in zip(held, keep, strict=True) if k]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [()] * 4)], names=names)
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != cell:
                yield rest()
                cell, held = row[0], []
            held.append(row)
    yield rest()


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name, smallest grams and bits of each set; last, this task's counts."""
    counts = np.zeros(COUNTERS, np.uint32)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary()]
    names = ["doc_id", "tag", "n_shingles", "node", "keys", "bits", "slice", "counts"]
    seeds = tw.mix(np.arange(1, KEYS + 1, dtype=np.uint64))
    for batch in batches:
        ids, tags, rows = batch.column(0).to_pylist(), batch.column(2).to_pylist(), []
        held: list[np.ndarray] = []
        for i, grams in gram_sets(batch):
            held.append(grams)
            if len(grams):
                keys = [int(tw.mix(grams ^ s).min().view(np.int64)) for s in seeds]
                node = node_name(grams)
                rows.append((ids[i], tags[i], len(grams), node, keys, parity_bits(grams), None, None))
            else:
                rows.append((ids[i], tags[i], 0, None, None, None, None, None))
            if len(held) == 2000:
                _count(counts, held)
                held = []
        _count(counts, held)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    if counts.any():
        for k, part in enumerate(np.split(counts, SLICES)):
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((None, None, None, None, None, None, k, part.tobytes()), kinds, strict=True)], names=names)


def _count(counts: np.ndarray, sets: list[np.ndarray]) -> None:
    if sets:
        at, n = np.unique(np.concatenate(sets) & np.uint64(COUNTERS - 1), return_counts=True)
        counts[at.astype(np.int64)] += n.astype(np.uint32)


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // SLICES, np.uint64)
    for part in table["counts"]:
        total += np.frombuffer(part.as_py(), np.uint32)
    return pa.table({"slice": table["slice"][:1], "counts": pa.array([np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()], pa.binary())})


def prefix(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The grams of which two linked sets share one at least: the rarest
    n - ceil(0.8 n) + 1 in the global order (corpus count, then hash)."""
    size = len(grams) - -(-PERCENT * len(grams) // 100) + 1
    order = np.lexsort((grams, counts[(grams & np.uint64(COUNTERS - 1)).astype(np.int64)]))
    return grams[order[:size]]


class Trie:
    """Sets as paths of shared elements, most common first.

    Sorted paths make the trie: a node is a range of them with a common prefix,
    and its edge the part that its parent doesn't have.
    """

    def __init__(self, sets: list[np.ndarray]):
        _, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        shared = int((count > 1).sum())
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        paths = [np.sort(p)[:int((p < shared).sum())] for p in np.split(rank[at], cuts)]
        order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.order, self.paths = order, [paths[i] for i in order]
        self.sizes = np.array([len(sets[i]) for i in order])
        self.elements = shared
        self.nodes: dict[tuple[int, int, int], list] = {}

    def children(self, low: int, high: int, depth: int) -> list[tuple]:
        """Branches of the node: range, depth, edge, least size, most elements below."""
        key = (low, high, depth)
        if key not in self.nodes:
            found, a = [], low
            while a < high and len(self.paths[a]) == depth:
                a += 1
            while a < high:
                head, b = self.paths[a][depth], a + 1
                while b < high and self.paths[b][depth] == head:
                    b += 1
                first, last = self.paths[a][depth:], self.paths[b - 1][depth:]
                n = min(len(first), len(last))
                differ = np.flatnonzero(first[:n] != last[:n])
                step = int(differ[0]) if len(differ) else n
                most = max(len(p) for p in self.paths[a:b]) - depth - step
                found.append((a, b, depth + step, first[:step], int(self.sizes[a:b].min()), most))
                a = b
            self.nodes[key] = found
        return self.nodes[key]


def trie_links(sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what ``group`` (a label per set) holds apart.

    Each set walks the trie once, carrying the overlap with the path so far, so
    sets with a common beginning share that count. A subtree is left when its
    overlap, with all that remains on either side, can't reach the similarity,
    or when all its sets are connected with this one already.
    """
    trie, links = Trie(sets), []
    group = np.unique(group, return_inverse=True)[1][trie.order]
    mask = np.zeros(trie.elements + 1, bool)
    for x, path in enumerate(trie.paths):
        if (group[x:] == group[x]).all():
            continue
        mask[path] = True
        size = int(trie.sizes[x])
        stack = [(0, len(trie.paths), 0, 0)]
        while stack:
            low, high, depth, overlap = stack.pop()
            for y in range(max(low, x + 1), high):
                if len(trie.paths[y]) > depth:
                    break
                if group[y] != group[x] and 100 * overlap >= PERCENT * (size + int(trie.sizes[y]) - overlap):
                    links.append((trie.order[x], trie.order[y]))
                    group[group == group[y]] = group[x]
            for a, b, end, edge, least, most in trie.children(low, high, depth):
                if b <= x + 1 or (group[max(a, x + 1):b] == group[x]).all():
                    continue
                shared = overlap + int(np.count_nonzero(mask[edge]))
                rest = len(path) - int(np.searchsorted(path, edge[-1], side="right"))
                reach = shared + min(rest, most)
                if (100 + PERCENT) * reach >= PERCENT * (size + least):
                    stack.append((a, b, end, shared))
        mask[path] = False
    return links


def _join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sets of each cell; rows come sorted by cell."""
    cell, nodes, labels, sets = None, [], [], []

    def links() -> pa.RecordBatch:
        found = trie_links(sets, np.array(labels)) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], pa.int64()),
                                           pa.array([nodes[j] for _, j in found], pa.int64())], names=["a", "b"])
    for batch in batches:
        for key, node, label, grams in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != cell:
                yield links()
                cell, nodes, labels, sets = key, [], [], []
            nodes.append(node)
            labels.append(label)
            sets.append(np.frombuffer(grams, np.uint64))
    yield links()


def _attach_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (doc_id, text, wanted cells) into one row per cell with the set."""
    for batch in batches:
        wanted, rows, size = batch.column(2).to_pylist(), [], 0
        for i, grams in gram_sets(batch):
            data = grams.tobytes()
            node = node_name(grams) if len(grams) else None
            for w in wanted[i]:
                if w["node"] == node:
                    rows.append((w["cell"], node, w["label"], data))
                    size += len(data)
            if size > 8 << 20:
                yield _cells(rows)
                rows, size = [], 0
        yield _cells(rows)


def _cells(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                      names=["cell", "node", "label", "grams"])


def _join_groups(docs: DataFrame, members: DataFrame, nodes: DataFrame, whole: bool) -> DataFrame:
    """Links between sets that share a group but not a label.

    ``members`` has ``group, node, label``. A group of more than TRIE_SETS sets
    is dealt into blocks. With ``whole``, every pair of blocks meets in a cell
    of its own; else each block is joined for itself, which leaves the rest of
    its links to the round after.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low != high").select("group", F.ceil(F.col("n") / TRIE_SETS).cast("long").alias("blocks"))
    cells = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("node", "group"), "blocks"))
    if whole:
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        cells = cells.withColumn("other", other)
    else:
        cells = cells.withColumn("other", F.col("own"))
    cells = cells.select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "label")
    cells = cells.join(nodes, "node").select("cell", "node", "label", "doc_id", "n", "bits").repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(_prune_cells, "cell long, node long, label long, doc_id long")
    wanted = stage(cells.groupBy("doc_id").agg(F.collect_set(F.struct("cell", "node", "label")).alias("wanted")), "join-cells")
    rows = narrow(docs, [F.col("doc_id")], wanted, [F.col("doc_id")]).where("_maybe") \
        .join(wanted, "doc_id").select("doc_id", "text", "wanted")
    sets = rows.mapInArrow(_attach_grams, "cell long, node long, label long, grams binary")
    return stage(sets.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(_join_cells, "a long, b long"), "links")


def _labels(links: DataFrame, *known: DataFrame) -> DataFrame:
    for more in known:
        links = links.unionByName(more)
    return stage(connected_components(links), "labels")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of 0.8 or more.

    Documents with the same set of 5-word grams are one node. A first round
    joins nodes that share a smallest gram under one of a few hashes, which
    connects clusters of near copies at little cost. The second round is
    complete: two linked sets share a gram among their rarest fifth, so nodes
    are grouped by those grams and every group that isn't connected yet is
    joined. Both rounds join in a trie. Common grams come last in the global
    order, counted over all documents in a sketch of fixed size, so a passage
    that many texts share makes no large groups.

    One row per input row: ``doc_id, n_shingles, component_id`` (smallest
    connected id, its own included). Texts without words are linked with
    nothing. A row with a NULL id is linked only through rows with its very set
    of grams. Grams and sets are compared by 64-bit hashes.
    """
    named = _classes(docs, id_col, text_col)
    least = named.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _tag(text: Column) -> Column:
    """A hash that tells rows with the same id apart by their text."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, tag, n_shingles, class`` of each row; no class without words."""
    tag = _tag(F.col(text_col)).alias("tag")
    tagged = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), tag)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, tag long, n_shingles long, node long, keys array<long>, bits binary, slice int, counts binary"
    summary = stage(tagged.mapInArrow(_summary, schema), "gram-sets")
    rows = summary.where("slice IS NULL")
    slices = summary.where("slice IS NOT NULL").select("slice", "counts").groupBy("slice") \
        .applyInArrow(_add_counts, "slice int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in sorted(slices, key=lambda r: r["slice"])]) \
        if slices else np.zeros(COUNTERS, np.uint32)
    nodes = stage(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"),
                                                                      F.first("n_shingles").alias("n"), F.first("bits").alias("bits")), "gram-nodes")
    first = nodes.select("node", F.posexplode("keys").alias("turn", "key")) \
        .select(F.xxhash64("turn", "key").alias("group"), "node", F.col("node").alias("label"))
    places = nodes.select("node", "doc_id", "n", "bits")
    labels = _labels(_join_groups(docs, first, places, whole=False))
    members = stage(_rare_gram_groups(docs, counts), "gram-groups").distinct() \
        .join(labels.withColumnRenamed("component", "known"), F.col("member") == F.col("node"), "left") \
        .select("group", F.col("member").alias("node"), F.coalesce("known", "member").alias("label"))
    links = _join_groups(docs, stage(members, "gram-groups"), places, whole=True)
    labels = _labels(links, labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return rows.join(labels, "node", "left").select("doc_id", "tag", "n_shingles", F.coalesce("component", "node").alias("class"))


def _rare_gram_groups(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Groups of nodes that share one of their rarest grams: ``group, member``.

    Each task sends its grams in packed blocks, one per part of the hash range,
    so the exchange moves little more than the hashes themselves.
    """
    spark = docs.sparkSession
    blocks = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    shared = spark.sparkContext.broadcast(counts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = shared.value, set()
        for batch in batches:
            keys, nodes, sizes = [], [], []
            for _, grams in gram_sets(batch):
                if len(grams):
                    node = node_name(grams)
                    if node not in seen:
                        seen.add(node)
                        keys.append(prefix(grams, order))
                        nodes.append(node)
                        sizes.append(len(grams))
            if keys:
                key, n = np.concatenate(keys), [len(k) for k in keys]
                node, size = np.repeat(np.array(nodes, np.int64), n), np.repeat(np.array(sizes, np.uint32), n)
                block = (key >> np.uint64(32)) % np.uint64(blocks)
                by = np.argsort(block, kind="stable")
                cuts = np.searchsorted(block[by], np.arange(blocks + 1, dtype=np.uint64))
                rows = [(b, *(x[by[cuts[b]:cuts[b + 1]]].tobytes() for x in (key, node, size))) for b in range(blocks) if cuts[b] < cuts[b + 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                                                 names=["block", "keys", "nodes", "sizes"])

    def group(table: pa.Table) -> pa.Table:
        key, node, size = (np.concatenate([np.frombuffer(x.as_py(), t) for x in table[c]]) for c, t in (("keys", np.uint64), ("nodes", np.int64), ("sizes", np.uint32)))
        # Only grams seen twice matter.
        by = np.argsort(key, kind="stable")
        same = key[by][1:] == key[by][:-1]
        by = by[np.r_[False, same] | np.r_[same, False]]
        by = by[np.lexsort((node[by], size[by], key[by]))]
        key, node, size = key[by], node[by], size[by].astype(np.int64)
        if not len(key):
            return pa.table({"group": pa.array([], pa.int64()), "member": pa.array([], pa.int64())})
        once = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
        key, node, size = key[once], node[once], size[once]
        # No link crosses a gap where the next larger set is too large.
        new = np.r_[True, (key[1:] != key[:-1]) | (100 * size[:-1] < PERCENT * size[1:])]
        start = np.flatnonzero(new)
        n = np.diff(np.r_[start, len(key)])
        # Groups with the same members are one group.
        name = tw.mix(np.add.reduceat(tw.mix(node.view(np.uint64)), start) + n.astype(np.uint64))
        keep = np.zeros(len(start), bool)
        keep[np.unique(name, return_index=True)[1]] = True
        keep &= n > 1
        rows = np.repeat(keep, n)
        return pa.table({"group": np.repeat(name, n)[rows].view(np.int64), "member": node[rows]})

    return docs.mapInArrow(send, "block int, keys binary, nodes binary, sizes binary") \
        .groupBy("block").applyInArrow(group, "group long, member long")


def keep_one_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: each class keeps its smallest id,
    and one text of it. Of rows that repeat an id and its text, one stays."""
    found = stage(_classes(docs, id_col, text_col), "similar")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tag")
    stays = found.where("class IS NOT NULL").groupBy("class").agg(F.min(place).alias("stays"))
    gone = found.join(stays, "class").where(place != F.col("stays"))
    left = without(docs, [F.col(id_col).cast("long"), _tag(F.col(text_col))], gone, [F.col("doc_id"), F.col("tag")])
    again = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = narrow(left.select(whole_row(left).alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                    [F.col("id")], again, [F.col("doc_id")])
    return marked.where("NOT _maybe").select("row").unionByName(
        marked.where("_maybe").dropDuplicates(["id", "text"]).select("row")).select("row.*")
