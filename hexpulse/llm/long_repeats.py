"""Remove every byte that a long string repeated from earlier in the corpus covers.

Two places that hold the same string of ``length`` bytes also share its anchor: of
all places in the string, the one with the smallest hash of the bytes that follow.
Texts are cut into pieces, one for each stretch of strings with the same anchor, and
only pieces around equal anchors are compared.

They are compared by columns, counted from the anchor and taken from right to left.
Each round puts one more byte of every piece in front of what was read of it, and
keeps the pieces in the order of what was read, as the construction of a
Burrows-Wheeler transform over many documents does: a stable sort by the new bytes is
enough.  The lengths of the prefixes that neighbours share are kept up to date.  Where
they reach ``length``, neighbours start with the same string, and its first occurrence
in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexpulse.sources.tables import run_dir

LENGTH = 100
#: Bytes that an anchor's hash is made of.
ANCHOR = 32
#: Pieces sorted at once, in whole groups of pieces around equal anchors.
PIECES_AT_ONCE = 1 << 15
#: An anchor that occurs more often may have more pieces than can be sorted as a whole, so these are cut into single strings.
LARGEST_GROUP = PIECES_AT_ONCE
#: Bytes of text whose anchors are searched at once.
BYTES_AT_ONCE = 1 << 20
#: Stands for a missing doc_id, before all others.
NO_ID = -2**63
#: Spark's setting to remove a query's shuffle files when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SPOTS = pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("anchor", pa.int64()), ("spot", pa.int64())])
PIECES = pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("anchor", pa.int64()), ("before", pa.int32()),
                    ("piece", pa.binary())])
FIRSTS = pa.schema([("doc", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", SPANS), ("kept", pa.large_binary())])


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ANCHOR bytes from each place on."""
    factor, size = 0x9E3779B97F4A7C15, 1
    sums = {1: data.astype("u8") + np.uint64(1)}
    while 2 * size <= ANCHOR:
        power = np.uint64(pow(factor, size, 1 << 64))
        sums[2 * size] = sums[size][:-size] * power + sums[size][size:]
        size *= 2
    found, done = sums[size], size
    while done < ANCHOR:
        size = max(s for s in sums if s <= ANCHOR - done)
        more = sums[size][done:]
        found = found[:len(more)] * np.uint64(pow(factor, size, 1 << 64)) + more
        done += size
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def find_spots(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, first, strings, anchor's place, anchor's hash) of each stretch of strings of the texts with the same anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    hashes, place = _hashes(data), np.uint64(0xFFFFFFFF)
    lowest, width, wanted = hashes & ~place | np.arange(len(hashes), dtype="u8"), 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchor = (lowest & place).astype("i8")
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    long = sizes >= length
    steps = np.zeros(len(data) + 1, np.int8)  # +1 where a text's strings begin, -1 after its last one
    steps[begins[long]] = 1
    steps[(begins + sizes - length + 1)[long]] -= 1
    inside = np.cumsum(steps[:len(anchor)], dtype=np.int8) > 0
    new = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]]
    firsts = np.flatnonzero(new)
    # A stretch ends where the next one begins, or with its text.
    text = np.searchsorted(begins, firsts, side="right") - 1
    ends = np.minimum(np.r_[firsts[1:], len(data)], (begins + sizes - length + 1)[text])
    places = anchor[firsts]
    return text, firsts - begins[text], ends - firsts, places - begins[text], hashes[places].view("<i8")


def find_all_spots(texts: DataFrame, length: int) -> DataFrame:
    """(doc, text_hash, anchor, spot) of the stretches of all texts.

    spot holds where the stretch starts, its number of strings, and how far its anchor is, in 48, 8 and 8 bits.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for row, text in enumerate(batch["text"].to_pylist()):
                # Long texts are cut so that each string lies in one part.
                for at in range(0, max(1, len(text) - length + 1), BYTES_AT_ONCE):
                    parts.append((row, at, text[at:at + BYTES_AT_ONCE + length - 1]))
                    size += len(parts[-1][2])
                    if size >= BYTES_AT_ONCE:
                        yield spots(batch, parts)
                        parts, size = [], 0
            if parts:
                yield spots(batch, parts)

    def spots(batch: pa.RecordBatch, parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        part, first, strings, place, anchor = find_spots([t for _, _, t in parts], length)
        rows, offsets = np.array([p[0] for p in parts])[part], np.array([p[1] for p in parts])[part]
        spot = first + offsets << 16 | strings << 8 | place - first
        return pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(rows)), batch["text_hash"].take(pa.array(rows)), pa.array(anchor), pa.array(spot)], schema=SPOTS)

    return texts.mapInArrow(search, "doc long, text_hash long, anchor long, spot long")


def cut_pieces(texts: DataFrame, spots: DataFrame, length: int) -> DataFrame:
    """(doc, text_hash, start, anchor, before, piece): the bytes that the strings of each stretch cover, before of them before the anchor."""
    chosen = spots.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("anchor", "spot")).alias("spots"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                spots = part["spots"].flatten()
                rows = np.repeat(np.arange(len(part)), part["spots"].value_lengths().to_numpy())
                spot, texts = spots.field("spot").to_numpy(), part["text"].to_pylist()
                start, strings = spot >> 16, spot >> 8 & 255
                pieces = [texts[r][a:b] for r, a, b in zip(rows.tolist(), start.tolist(), (start + strings + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays([
                    part["doc"].take(pa.array(rows)), part["text_hash"].take(pa.array(rows)), pa.array(start), spots.field("anchor"),
                    pa.array((spot & 255).astype("i4")), pa.array(pieces, pa.binary())], schema=PIECES)

    return texts.join(chosen, ["doc", "text_hash"]).select("doc", "text_hash", "text", "spots").mapInArrow(
        cut, "doc long, text_hash long, start long, anchor long, before int, piece binary")


def first_strings(pieces: list[bytes], before: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each piece and each of its strings, whether no earlier piece of its group holds that string in the same column.

    Pieces stand in the order of the corpus, group by group.
    """
    sizes = np.array([len(p) for p in pieces])
    begins, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces), np.uint8)
    first = np.zeros((len(pieces), int(sizes.max()) - length + 1), bool)
    order, common = np.arange(len(pieces)), np.zeros(len(pieces) + 1, np.int16)
    for column in range(int((sizes - before).max()) - 1, -int(before.max()) - 1, -1):
        place = before + column
        inside = (place >= 0) & (place < sizes)
        byte = np.where(inside, data[np.where(inside, begins + place, 0)].astype("i8") + 1, 0)  # 0: nothing to read here
        key = (group << 9 | byte)[order]
        moved = np.argsort(key, kind="stable")
        order, key = order[moved], key[moved]
        alike = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] & 511 > 0)) + 1
        # Two neighbours share the new byte and the least that any two neighbours between them shared before.
        spans = np.stack([moved[alike - 1] + 1, moved[alike] + 1], axis=1).ravel()
        shared = np.minimum.reduceat(common, spans)[::2] + 1 if len(spans) else 0
        common = np.zeros_like(common)
        common[alike] = shared
        holds = place + length <= sizes
        holds &= place >= 0
        if holds.any():
            earliest = np.minimum.reduceat(order, np.flatnonzero(common[:-1] < length))
            earliest = earliest[holds[earliest]]
            first[earliest, place[earliest]] = True
    return first


def keep_first_strings(pieces: DataFrame, length: int) -> DataFrame:
    """(doc, text_hash, start, end): ranges of places where a string starts that occurs nowhere earlier."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if len(held) < PIECES_AT_ONCE:
                continue
            anchor = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on
            if whole:
                yield from firsts(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield from firsts(held)

    def firsts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, pieces = rows["anchor"].to_numpy(), rows["piece"].to_pylist()
        new = np.r_[True, anchor[1:] != anchor[:-1]]
        alone = new & np.r_[new[1:], True]
        strings = np.array([len(p) for p in pieces]) - length + 1
        several = np.flatnonzero(~alone)
        row, start, end = [np.flatnonzero(alone)], [np.zeros(alone.sum(), np.int64)], [strings[alone]]
        if len(several):
            first = first_strings([pieces[i] for i in several], rows["before"].to_numpy()[several].astype("i8"), np.cumsum(new)[several], length)
            edges = np.diff(np.pad(first, ((0, 0), (1, 1))).astype("i1"), axis=1)
            piece, begin = np.nonzero(edges == 1)
            row.append(several[piece])
            start.append(begin)
            end.append(np.nonzero(edges == -1)[1])
        taken, offset = np.concatenate(row), rows["start"].to_numpy()
        yield pa.RecordBatch.from_arrays([
            *[pa.array(rows[c].to_numpy()[taken]) for c in ("doc", "text_hash")],
            pa.array(offset[taken] + np.concatenate(start)), pa.array(offset[taken] + np.concatenate(end))], schema=FIRSTS)

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "text_hash", "start")
            .mapInArrow(compare, "doc long, text_hash long, start long, end long"))


def _distinct(pieces: DataFrame) -> DataFrame:
    """Each piece once, at its first place in the corpus; later copies hold no string that does not occur earlier."""
    place = F.min(F.struct("doc", "text_hash", "start")).alias("place")
    return pieces.groupBy("anchor", "before", "piece").agg(place).select("place.*", "anchor", "before", "piece")


def remove_long_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of docs.

    A byte is removed if a string of length bytes covers it that also starts earlier:
    in a smaller doc_id, or in the same document.  removed lists the start and end of
    the removed stretches, and kept is the rest, both in UTF-8 bytes.  A null text
    counts as empty.  Rows without doc_id come before all others; texts of the same
    doc_id are told apart by their hash and ordered by it, and repeated rows are taken
    for one document.  Columns other than doc_id and text are not looked at.
    """
    if not ANCHOR <= length <= ANCHOR + 250:
        raise ValueError(f"length must lie between {ANCHOR} and {ANCHOR + 250}")
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "long-repeats")

    def saved(df: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(REMOVE_SHUFFLES, "false")
        spark.conf.set(REMOVE_SHUFFLES, "true")  # df is used once, so its shuffle files need not outlive it
        try:
            df.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(REMOVE_SHUFFLES, before)
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spots = find_all_spots(texts, length)
    # Saved first, so that the join can split an anchor that occurs very often.
    repeated = saved(spots.groupBy("anchor").count().where("count > 1"), "anchors")
    spots = saved(spots.join(repeated, "anchor", "left_semi"), "spots")
    pieces = saved(_distinct(cut_pieces(texts, spots, length)), "pieces")
    # Few, and saved, so that Spark sees their size and need not shuffle the pieces to find theirs.
    crowded = saved(repeated.where(F.col("count") > LARGEST_GROUP).select("anchor"), "crowded")
    single = pieces.join(crowded, "anchor", "left_semi").select("doc", "text_hash", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("piece") - length + 1), lambda i: F.substring("piece", i, F.lit(length)))).alias("at", "piece"))
    single = _distinct(single.select("doc", "text_hash", (F.col("start") + F.col("at")).alias("start"), F.xxhash64("piece").alias("anchor"),
                                     F.lit(0).alias("before"), "piece"))
    firsts = keep_first_strings(pieces.join(crowded, "anchor", "left_anti").unionByName(single), length)
    compared = spots.select("doc", "text_hash", F.shiftright("spot", 16).alias("start"),
                            (F.shiftright("spot", 16) + F.shiftright("spot", 8).bitwiseAND(F.lit(255))).alias("end"), F.lit(False).alias("first"))
    marks = compared.unionByName(firsts.withColumn("first", F.lit(True))).groupBy("doc", "text_hash").agg(
        F.collect_set(F.struct("start", "end", "first")).alias("marks"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part["text"].to_pylist()
                found = [repeated_spans(len(t), m, length) if m else [] for t, m in zip(texts, _mark_arrays(part["marks"]))]
                yield pa.RecordBatch.from_arrays([
                    pc.if_else(pc.equal(part["doc"], NO_ID), None, part["doc"]), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in spans] for spans in found], SPANS),
                    pa.array([_without(t, spans) for t, spans in zip(texts, found)], pa.large_binary())], schema=RESULT)

    return texts.join(marks, ["doc", "text_hash"], "left").select("doc", "text", "marks").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def _mark_arrays(marks: pa.ListArray) -> Iterator[tuple[np.ndarray, ...] | None]:
    """(start, end, first) of each row's marks, or None."""
    for m in marks:
        yield tuple(m.values.field(f).to_numpy(zero_copy_only=False) for f in ("start", "end", "first")) if m.is_valid else None


def repeated_spans(size: int, marks: tuple[np.ndarray, ...], length: int) -> list[tuple[int, int]]:
    """Stretches of a text that are covered by strings which were compared and are not first."""
    start, end, first = marks
    change = np.zeros(size + 1, np.int64)
    for sign, chosen in ((1, ~first), (-1, first)):
        np.add.at(change, start[chosen], sign)
        np.add.at(change, end[chosen], -sign)
    repeated = np.flatnonzero(np.cumsum(change) > 0)
    if not len(repeated):
        return []
    apart = np.flatnonzero(np.diff(repeated) > length)  # nearer strings touch or overlap
    return list(zip(repeated[np.r_[0, apart + 1]].tolist(), (repeated[np.r_[apart, len(repeated) - 1]] + length).tolist()))


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])
