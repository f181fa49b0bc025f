"""A manifest of a dataset: a tree of SHA-256 digests that proves every document.

A document's leaf is a digest of its fields. Leaves of one source, in order of
their ids, are hashed three at a time up to the source's digest, and those of
all sources up to the root. Whoever knows the root can check one document by
hashing it and folding its leaf up the tree with its siblings.

Each parent retains copies of its hash state from before every child's slot.
Folding a changed child resumes that state and adds only the child and its right
siblings; what lies to the left is never hashed again.

A tree is cut into blocks of 3^8 nodes. One task works on one block, so a source
of any size spreads over many, and what lies above a block is one short path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.operators.ranking import rank_within_groups
from formlake.sources.staging import stage

FANOUT = 3
#: Levels of a block.
HEIGHT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "grp string, at long, total long, digest string, name string"
_ABOVE = "grp string, at long, name string, path array<struct<before:string,after:string>>, subroot string, root string"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of fields one after another: ``-`` for NULL, else the number of
    UTF-8 bytes, a colon and the value, so that no two rows read the same."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Block:
    """Part of a tree over some digests, with the hash states its parents retain."""

    def __init__(self, digests: Iterable[str], total: int, height: int):
        """``total`` nodes stand on the level of ``digests``; a level is hashed
        as long as it has several nodes, of which some may lie in other blocks."""
        self.states, self.after, self.siblings = [], [], []
        nodes = [d.encode() for d in digests]
        for _ in range(height):
            if total == 1:
                break
            parents, states, after, siblings = [], [], [], []
            for i in range(0, len(nodes), FANOUT):
                run, state = nodes[i:i + FANOUT], hashlib.sha256()
                for j, child in enumerate(run):
                    states.append(state.copy())
                    after.append(b"".join(run[j + 1:]))
                    siblings.append(b"".join(run[:j] + run[j + 1:]))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.after.append(after)
            self.siblings.append(siblings)
            nodes, total = parents, -(-total // FANOUT)
        self.top = nodes[0].decode()

    def fold(self, at: int, digest: str) -> str:
        """The block's top if the node ``at`` had another digest."""
        for states, after in zip(self.states, self.after, strict=True):
            state = states[at].copy()
            state.update(digest.encode())
            state.update(after[at])
            digest, at = state.hexdigest(), at // FANOUT
        return digest

    def siblings_of(self, at: int) -> list[tuple[bytes, bytes]]:
        """Digests left and right of the path from node ``at`` to the top, by level."""
        path = []
        for siblings, after in zip(self.siblings, self.after, strict=True):
            cut = len(siblings[at]) - len(after[at])
            path.append((siblings[at][:cut], siblings[at][cut:]))
            at //= FANOUT
        return path


class _Blocks:
    """The work on one block of nodes, of which each is a pandas group."""

    def __init__(self, height: int):
        self.height, self.size = height, FANOUT**height

    def top(self, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        first = rows.iloc[0]
        return pd.DataFrame({"grp": [first["grp"]], "at": [first["at"] // self.size], "total": [-(-first["total"] // self.size)],
                             "digest": [Block(rows["digest"], first["total"], self.height).top], "name": [None]})

    def paths(self, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        """The path to the root of every node of a block."""
        rows, above = rows.sort_values("at"), above.iloc[0]
        block = Block(rows["digest"], rows["total"].iloc[0], self.height)
        paths = [[{"before": a.decode(), "after": b.decode()} for a, b in block.siblings_of(i)] + list(above["path"]) for i in range(len(rows))]
        return rows[["grp", "at", "name"]].assign(path=paths, subroot=above["subroot"], root=above["root"])

    def proofs(self, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        """Proof and folded root of every document of a block."""
        rows, above = rows.sort_values("at"), above.iloc[0]
        block = Block(rows["digest"], rows["total"].iloc[0], self.height)
        higher = [(hashlib.sha256(level["before"].encode()), level["after"].encode()) for level in above["path"]]
        shared = "".join(level["before"] + level["after"] for level in above["path"]).encode()

        def folded(at: int, digest: str) -> str:
            digest = block.fold(at, digest)
            for retained, after in higher:
                state = retained.copy()
                state.update(digest.encode())
                state.update(after)
                digest = state.hexdigest()
            return digest

        proofs = [hashlib.sha256(b"".join(a + b for a, b in block.siblings_of(i)) + shared).hexdigest() for i in range(len(rows))]
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": [folded(i, d) for i, d in enumerate(rows["now"])]})

    def levels(self, nodes: DataFrame) -> list[DataFrame]:
        """Nodes, then the tops of their blocks, and so on up to one node per group."""
        levels = [nodes]
        while True:
            slim = levels[-1].select("grp", "at", "total", "digest")
            tops = slim.groupBy("grp", F.floor(F.col("at") / self.size)).applyInPandas(lambda rows: self.top(rows), _NODE)
            levels.append(stage(tops, "manifest-level"))
            if levels[-1].where("total > 1").isEmpty():
                return levels

    def below(self, nodes: DataFrame, above: DataFrame, work, schema: str) -> DataFrame:
        """``work`` on each block with the path above it."""
        return nodes.groupBy("grp", F.floor(F.col("at") / self.size).alias("block")) \
            .cogroup(above.groupBy("grp", F.col("at").alias("block"))).applyInPandas(lambda rows, path: work(rows, path), schema)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Places from 0 within each group; a large group is numbered by several tasks."""
    ranked = rank_within_groups(nodes.withColumn("one", F.lit(1)), ["grp"], [F.col(c).asc_nulls_first() for c in order], "place", "total", weight="one")
    return ranked.withColumn("at", F.col("place") - 1).drop("place", "one")


def check_documents(docs: DataFrame, now: Mapping[str, Column] | None = None, fields: Iterable[str] = FIELDS,
                    id_col: str = "doc_id", source_col: str = "source", height: int = HEIGHT) -> DataFrame:
    """Seal documents and check their present state against the seal.

    ``now`` gives present values of fields that may have changed since. Returned
    are, per row: ``doc_id, leaf, subroot`` (its source's digest), ``root``,
    ``proof_sha256`` (a digest of all siblings up to the root), ``folded_root``
    (from the present leaf and the sealed siblings) and ``verified``, whether the
    two roots agree.

    NULL ids, sources and texts are values of their own and come first. Rows with
    equal ids are ordered by their leaves. Other columns are ignored. An empty
    table has no rows and no root. ``height`` is that of the blocks one task works on.
    """
    now, fields, blocks = now or {}, list(fields), _Blocks(height)
    sealed = leaf_digest(F.col(f) for f in fields)
    present = leaf_digest(now.get(f, F.col(f)) for f in fields) if now else sealed
    # Text order of the names is that of the sources, NULL first.
    group = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = stage(docs.select(F.col(id_col).alias("doc_id"), group.alias("grp"), sealed.alias("digest"), present.alias("now")), "leaves")
    levels = blocks.levels(stage(_numbered(leaves, "doc_id", "digest", "now"), "numbered-leaves"))

    sources = levels[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest")
    tops = blocks.levels(stage(_numbered(sources, "name"), "sources"))
    above = tops[-1].select("grp", "at", "name", F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        above = blocks.below(nodes.select("grp", "at", "total", "digest", "name"), above, blocks.paths, _ABOVE)
    above = above.select(F.col("name").alias("grp"), "path", "root").join(levels[-1].select("grp", "at", "name", F.col("digest").alias("subroot")), "grp") \
        .select("grp", "at", "name", "path", "subroot", "root")
    for nodes in reversed(levels[1:-1]):
        above = blocks.below(nodes, above, blocks.paths, _ABOVE)
    proofs = blocks.below(levels[0], stage(above, "paths"), blocks.proofs, _PROOF)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
