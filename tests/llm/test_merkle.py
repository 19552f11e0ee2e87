"""Merkle trees and proofs against a version that holds everything in lists."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hexpulse.llm import merkle

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, place string, proof string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_proofs(nodes):
    """(root, siblings of each node)"""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, p in enumerate(at):
            run = range(p - p % 3, min(p - p % 3 + 3, len(nodes)))
            proofs[leaf] += "".join(nodes[i] for i in run if i != p)
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [p // 3 for p in at]
    return nodes[0], proofs


def plain_manifest(rows):
    """Sorted (doc_id, leaf, subroot, root, siblings)"""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r[0], plain_leaf(r)) for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *plain_proofs([leaf for _, leaf in own])))
    root, above = plain_proofs([t[1] for t in trees])
    return sorted((str(doc_id), leaf, sub, root, proof + top) for (own, sub, proofs), top in zip(trees, above)
                  for (doc_id, leaf), proof in zip(own, proofs))


def found_manifest(proved):
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return sorted((str(r[0]), *r[1:]) for r in proved.select("doc_id", "leaf", "subroot", "root", siblings).collect())


def test_manifest_equals_plain_version(spark):
    rows = [(i, "big", "en", i, f"text {i}", "x", "y") for i in range(800)]
    rows += [(i, f"s{i % 7}é", None, None, None, "x", "y") for i in range(30)] + [(9, "one", "de", 3, "ä\nb", "x", "y")]
    rows += [(None, None, None, None, "", "x", "y"), (4, None, "en", 1, "b", "x", "y"), (4, None, "en", 1, "a", "x", "y")] + [(5, "big", "en", 5, "text 5", "x", "y")] * 3
    proved = merkle.prove_documents(spark.createDataFrame(rows, DOCUMENT).repartition(5), {"text": F.replace("text", F.lit("\n"), F.lit(""))})
    assert found_manifest(proved) == plain_manifest(rows)
    fits = {(r.doc_id, r.fits) for r in proved.select("doc_id", (merkle.folded(F.col("present_leaf"), F.col("proof")) == F.col("root")).alias("fits")).collect()}
    assert {d for d, f in fits if not f} == {9} and (5, True) in fits


def test_tables_of_one_row_and_none(spark):
    row = (1, "a", "en", 1, "x", "x", "y")
    one = spark.createDataFrame([row], DOCUMENT)
    assert found_manifest(merkle.prove_documents(one)) == [("1", plain_leaf(row), plain_leaf(row), plain_leaf(row), "")]
    assert merkle.prove_documents(one.where("false")).collect() == []


def test_some_leaves_need_few_nodes(spark):
    assert merkle.missing_nodes(list(range(27)), 27) == []
    assert merkle.missing_nodes([0], 4) == [(0, 1), (0, 2), (1, 1)]
    assert merkle.missing_nodes([0, 1, 3], 10) == [(0, 2), (0, 4), (0, 5), (1, 2), (2, 1)]
    leaves = spark.range(500).select(F.lit(7).cast("long").alias("tree"), F.col("id").alias("place"), F.lit(500).cast("long").alias("size"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    nodes = merkle.build_nodes(leaves)
    whole = {r.place: (r.root, r.proof) for r in merkle.prove_leaves(leaves, nodes).collect()}
    some = merkle.prove_leaves(leaves.where("place % 97 = 1"), nodes).collect()
    assert len(some) == 6 and all(whole[r.place] == (r.root, r.proof) for r in some)
