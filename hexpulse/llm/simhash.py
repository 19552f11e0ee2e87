"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are linked, and linked documents
form groups.  The search embeds each fingerprint as the bit counts of its 32
two-bit segments.  The Manhattan distance of two embeddings never exceeds the
number of differing bits, so close fingerprints are close in the embedding.
The segments are cut into strips: if the total distance is at most ``max_bits``,
all but ``max_bits`` strips have distance zero.  Fingerprints therefore meet in
a grid cell, which is one choice of strips with the counts in them.  Pairs in a
cell are held to the Manhattan bound and then to the exact bit distance.

Counts are kept in unary (0 as 00, 1 as 01, 2 as 11), which makes the Manhattan
distance the number of differing bits of two such codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexpulse.llm.components import connected_components
from hexpulse.sources.tables import materialize

HASH_SEED = 42
STRIPS = 6
LOW_BITS = 0x5555555555555555
#: Fingerprints of a cell that one task compares at once; larger cells are cut into blocks.
CELL_BLOCK = 4096
#: Cells up to this size are compared side by side, many cells at a time.
SMALL_CELL = 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash, as a signed number, of the text's word shingles."""
    words = text.lower().split() if text else []  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[shingle - 1:]) if len(words) > shingle else [(0, len(joined) + 1)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row of docs; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text").cast("binary")).alias("fingerprint"))


def _unary_counts(fp: Column) -> Column:
    """The counts of the 32 two-bit segments, each in unary."""
    high = F.shiftrightunsigned(fp, 1)
    return (fp.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
            .bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS)), 1)))


def _cell_masks(max_bits: int, strips: int) -> list[int]:
    """Bit masks, as signed numbers, of every choice of strips that may be at distance zero."""
    if strips <= max_bits:
        raise ValueError("the search needs more strips than differing bits")
    cuts = [32 * i // strips for i in range(strips + 1)]
    strip = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(strip, strips - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(fp: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """At most one link fewer than fingerprints, which join what any links of a large cell would."""
    label, links = np.arange(len(fp)), []
    for at in range(0, len(fp), 256):
        near = np.bitwise_count(counts[at:at + 256, None] ^ counts) <= max_bits
        rows = np.flatnonzero(near.sum(axis=1) > 1)
        near = near[rows] & (np.bitwise_count(fp[at + rows, None] ^ fp) <= max_bits)
        for i, close in zip(at + rows, near):
            others = np.flatnonzero(close & (label != label[i]))
            if len(others):
                joined, first = np.unique(label[others], return_index=True)
                links += [(i, j) for j in others[first]]
                label[np.isin(label, joined)] = label[i]
    return links


def _links_of_cells(cell: np.ndarray, fp: np.ndarray, counts: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links among the fingerprints of each run of equal cell numbers."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        if links := _spanning_links(fp[at:at + size], counts[at:at + size], max_bits):
            i, j = np.array(links).T
            left.append(at + i)
            right.append(at + j)
    rest = np.repeat(np.where(sizes > SMALL_CELL, 0, starts + sizes), sizes)  # where each small cell ends
    for step in range(1, SMALL_CELL):
        i = np.flatnonzero(np.arange(len(cell)) + step < rest)
        i = i[np.bitwise_count(counts[i] ^ counts[i + step]) <= max_bits]
        i = i[np.bitwise_count(fp[i] ^ fp[i + step]) <= max_bits]
        left.append(i)
        right.append(i + step)
    return pd.DataFrame({"left": fp[np.concatenate(left)].view("<i8"), "right": fp[np.concatenate(right)].view("<i8")})


def close_fingerprints(distinct: DataFrame, max_bits: int, strips: int = STRIPS) -> DataFrame:
    """Links (left, right) that connect all fingerprints at most max_bits apart.

    distinct holds each fingerprint once.  Not every close pair gets a link of
    its own, but any two close fingerprints are connected through links.
    """
    fp = F.col("fingerprint")
    masks = F.array(*[F.lit(m) for m in _cell_masks(max_bits, strips)])
    cells = distinct.select(fp, _unary_counts(fp).alias("counts")).select(
        fp, "counts", F.posexplode(masks).alias("choice", "mask")).select(
        fp, "counts", F.col("choice").cast("byte").alias("choice"), F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    large = (cells.groupBy("choice", "cell").count().where(F.col("count") > CELL_BLOCK)
             .select("choice", "cell", F.ceil(F.col("count") / CELL_BLOCK).cast("int").alias("blocks")))
    # A block of a large cell meets every block of that cell, itself included, in a task of their own.
    own = F.pmod(F.xxhash64(fp), F.coalesce("blocks", F.lit(1))).cast("int")
    placed = (cells.join(large, ["choice", "cell"], "left")
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
              .select(F.xxhash64("choice", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
                      "fingerprint", "counts"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            meeting = rows["meeting"].to_numpy()
            whole = np.searchsorted(meeting, meeting[-1]) if len(meeting) else 0  # the last cell may go on
            held = rows.iloc[whole:]
            if whole:
                yield links(rows.iloc[:whole])
        if held is not None and len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return _links_of_cells(rows["meeting"].to_numpy(), rows["fingerprint"].to_numpy().astype("<i8").view("<u8"),
                               rows["counts"].to_numpy().astype("<i8").view("<u8"), max_bits)

    return (placed.repartition("meeting").sortWithinPartitions("meeting")
            .mapInPandas(compare, "left long, right long"))


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, strips: int = STRIPS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) for every row of docs.

    component_id is the smallest doc_id that can be reached through links of at
    most max_bits differing bits; component, one of the group's fingerprints,
    tells groups apart even where they share a doc_id.  Texts without a word, null ones included,
    have fingerprint zero and are linked like any other.  A row without doc_id
    takes part and gets its group's id; repeated rows are returned as often as
    they occur.  An empty table gives an empty result, and columns other than
    doc_id and text are not looked at.
    """
    rows = materialize(fingerprints(docs, shingle))
    groups = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_fingerprints(groups.select("fingerprint"), max_bits, strips))
    member = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    # Saved, so that the join can split a group of very many fingerprints.
    lowest = materialize(member.groupBy("component").agg(F.min("first_id").alias("component_id")))
    ids = member.join(lowest, "component").select("fingerprint", "component", "component_id")
    return rows.join(ids, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The row of docs with the smallest doc_id of each group of near-duplicates.

    Rows without a doc_id cannot be told apart and all stay.  Rows with the same
    doc_id but texts of different groups stay as well.
    """
    groups = near_duplicates(docs, shingle, max_bits).where("doc_id is not null").groupBy("component")
    kept = groups.agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    boxed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    named = boxed.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
