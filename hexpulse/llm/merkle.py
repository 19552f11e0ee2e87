"""A Merkle manifest of a document table, with a proof for every document.

Each document is a leaf.  The leaves of a source, by doc_id, form a tree in which
every three neighbouring nodes have one parent, and the roots of the sources form
another such tree.  Proofs are made for many leaves at once: a task holds some
leaves, works out the smallest set of nodes that their proofs need and that it
cannot derive from these leaves, gets each of those nodes once, derives all shared
inner nodes, and writes out the single proofs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexpulse.operators.sampling import with_ordinal
from hexpulse.sources.tables import materialize

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
WIDTH = 3
#: Levels of a tree that one task builds from neighbouring leaves: WIDTH ** LEVELS leaves are held at once.
LEVELS = 5

NODE = pa.schema([("tree", pa.int64()), ("level", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("hash", pa.string())])
NEED = pa.schema([("tree", pa.int64()), ("part", pa.int64()), ("level", pa.int64()), ("place", pa.int64())])
PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256, in hex, of values: each as its number of UTF-8 bytes, a colon and its text, or - for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text])
                  .cast("binary"), 256)


def _parent(hashes: list[str]) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def level_sizes(leaves: int) -> list[int]:
    """The number of nodes on each level of a tree, from the leaves to the root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // WIDTH))
    return sizes


def missing_nodes(places: list[int], leaves: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that, with the leaves at places, suffice to prove all of those leaves."""
    known, missing = set(places), []
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        parents = {p // WIDTH for p in known}
        missing += [(level, p) for parent in sorted(parents) for p in range(WIDTH * parent, min(WIDTH * (parent + 1), size)) if p not in known]
        known = parents
    return missing


def _climb_from(level: int):
    """A function from neighbouring nodes of a level to all nodes up to LEVELS levels above them."""

    def climb(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        tree, size, place = (nodes[c][0].as_py() for c in ("tree", "size", "place"))
        hashes, found = nodes["hash"].to_pylist(), []
        for above in range(level + 1, min(level + LEVELS, len(level_sizes(size)) - 1) + 1):
            hashes, place = [_parent(hashes[i:i + WIDTH]) for i in range(0, len(hashes), WIDTH)], place // WIDTH
            found += [(tree, above, place + i, size, h) for i, h in enumerate(hashes)]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*found), NODE.types)], schema=NODE) if found else NODE.empty_table()

    return climb


def build_nodes(leaves: DataFrame) -> DataFrame:
    """(tree, level, place, size, hash) of all nodes of all trees, leaves on level 0.

    leaves has tree, place (from 0), size (the tree's number of leaves) and hash.
    """
    level, part = 0, F.floor(F.col("place") / WIDTH**LEVELS)
    built = [leaves.select("tree", F.lit(0).cast("long").alias("level"), "place", "size", "hash")]
    highest = len(level_sizes(leaves.agg(F.max("size")).first()[0] or 1)) - 1
    while level < highest:
        nodes = built[-1].where(F.col("level") == level)
        built.append(materialize(nodes.groupBy("tree", part.alias("part")).applyInArrow(
            _climb_from(level), "tree long, level long, place long, size long, hash string")))
        level += LEVELS
    nodes = built[0]
    for more in built[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def prove_leaves(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """leaves with their tree's root and proof: for each level, the hashes before and after the node, from the leaf up.

    leaves has tree, place, size and hash, and may be any part of the leaves from which nodes were built.
    """
    parts = leaves.withColumn("part", F.floor(F.col("place") / WIDTH**LEVELS))

    def need(held: pa.Table) -> pa.Table:
        tree, part, size = (held[c][0].as_py() for c in ("tree", "part", "size"))
        missing = [(tree, part, *m) for m in missing_nodes(held["place"].to_pylist(), size)]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*missing), NEED.types)], schema=NEED) if missing else NEED.empty_table()

    def expand(held: pa.Table, fetched: pa.Table) -> pa.Table:
        places, sizes = held["place"].to_pylist(), level_sizes(held["size"][0].as_py())
        known = [{} for _ in sizes]
        for level, place, value in zip(*[fetched[c].to_pylist() for c in ("level", "place", "hash")]):
            known[level][place] = value
        known[0].update(zip(places, held["hash"].to_pylist()))
        around = [{} for _ in sizes]  # for each level, what stands before and after each node
        derived = set(places)
        for level, size in enumerate(sizes[:-1]):
            for parent in {p // WIDTH for p in derived}:
                run = [known[level][p] for p in range(WIDTH * parent, min(WIDTH * (parent + 1), size))]
                known[level + 1][parent] = _parent(run)
                around[level].update((WIDTH * parent + i, {"before": "".join(run[:i]), "after": "".join(run[i + 1:])}) for i in range(len(run)))
            derived = {p // WIDTH for p in derived}
        proofs = [[around[level][place // WIDTH**level] for level in range(len(sizes) - 1)] for place in places]
        return held.drop_columns("part").append_column("root", pa.array([known[-1][0]] * len(places), pa.string())).append_column(
            "proof", pa.array(proofs, PROOF))

    needed = parts.groupBy("tree", "part").applyInArrow(need, "tree long, part long, level long, place long")
    fetched = needed.join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
    return parts.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        expand, f"{fields}, root string, proof array<struct<before:string,after:string>>")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and a proof lead to."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]).cast("binary"), 256))


def prove_documents(docs: DataFrame, present: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, present_leaf, subroot, root, proof) for every row of docs.

    present tells how columns read now, where that may differ from what the
    manifest records; present_leaf is the hash of the row with them, and
    folded(present_leaf, proof) equals root only if the row is unchanged.

    Within a source, rows stand by doc_id, null first, and rows of one doc_id by
    their hash; a row without source belongs to a source of its own, which is
    first.  Repeated rows are leaves of their own.  An empty table gives an empty
    result, and columns other than LEAF_COLUMNS are not looked at.
    """
    now = [(present or {}).get(c, F.col(c)) for c in LEAF_COLUMNS]
    rows = docs.select("doc_id", "source", leaf_hash([F.col(c) for c in LEAF_COLUMNS]).alias("hash"), leaf_hash(now).alias("present_leaf"))
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "hash")]
    numbered = with_ordinal(rows, order, "ordinal")
    # A source's tree is named by the place of its first row.
    sources = materialize(numbered.groupBy("source").agg(F.min("ordinal").alias("tree"), F.count(F.lit(1)).alias("size")))
    leaves = numbered.alias("row").join(sources.alias("of"), F.expr("row.source <=> of.source")).select(
        "tree", (F.col("ordinal") - F.col("tree")).alias("place"), "size", "hash", "doc_id", "present_leaf")
    nodes = build_nodes(leaves)
    roots = nodes.where("place = 0").groupBy("tree").agg(F.max_by("hash", "level").alias("hash"))
    placed = with_ordinal(roots, [F.col("tree")], "place")
    tops = materialize(placed.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(placed.count()).cast("long").alias("size"), "hash",
                                     F.col("tree").alias("source_tree")))
    above = prove_leaves(tops, build_nodes(tops)).select(F.col("source_tree").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    return prove_leaves(leaves, nodes).join(above, "tree").select(
        "doc_id", F.col("hash").alias("leaf"), "present_leaf", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "rest").alias("proof"))
