"""Remove passages that occur earlier in the corpus.

Texts are cut into pieces at line ends, sentence ends and capitalised words.
Where none of these is near, they are cut before words chosen by their hash among
their neighbours, so that equal stretches are cut alike whatever surrounds them; a
few words at the ends of a passage without marks may then stay.  In scripts without
spaces between words, such as Chinese or Thai, two characters count as a word.
Pieces may be very short, so neighbours are compared together, in groups that
hold a set number of words and overlap, so that any repeated passage of whole
pieces with that many words consists of repeated groups.  Groups are normalised
(lower case, single spaces) and their digests grouped over the whole corpus.
The earliest occurrence, by doc_id and position, is kept and later ones are
removed; stock phrases have too few words and stay.  Offsets refer to the
original text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexpulse.sources.tables import materialize

#: A repeated passage must hold this many words to be removed.
MIN_WORDS = 20

_UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
#: Characters of scripts that put no spaces between words, with their marks.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3001-\u312f\u31a0-\u9fff\uf900-\ufaff\uff01-\uffdc\U00020000-\U0003ffff"
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
#: A break: a line end, or white space after a single sentence mark or between a small letter and a capital that starts a
#: word.  Every break starts with white space, which lets the search skip all else.
_MARKS = ".!?।॥؟۔"
BREAK = re.compile(rf"\s(?:(?:(?<=\n)|[^\S\n]*\n)\s*|(?<=[^{_MARKS}\s][{_MARKS}]\s)\s*"
                   rf"|(?<=[^\W\d_{_UPPER}][ \t])[ \t]*(?=[{_UPPER}][^{_UPPER}]))")
#: In scripts without spaces, a sentence mark is enough.
BREAK_UNSPACED = re.compile(rf"(?<=[。！？｡།။។])\s*|{BREAK.pattern}")
WORD = re.compile(r"\S+")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")

#: Words between a break and the nearest cut by hash, and between such a cut and any word with a smaller hash.
CALM, NEAR = 12, 6


def hash_cuts(words: list[str]) -> list[int]:
    """The words of a piece before which it is cut: far from its ends, and with the smallest hash around."""
    hashes = [zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    cuts, at = [], CALM
    while at < len(words) - CALM:
        around = hashes[at - NEAR:at + NEAR + 1]
        smallest = min(around)
        if smallest in around[NEAR + 1:] and around[NEAR] != smallest:
            at += 1 + around[NEAR + 1:].index(smallest)  # nothing before it has the smallest hash around
            continue
        first = around.index(smallest)
        if first == NEAR:
            cuts.append(at)
        at += max(1, first + 1)  # out of reach of the smallest one
    return cuts


def pieces(text: str) -> Iterator[tuple[int, int, int, str]]:
    """(start, end, half words, normal form) of the pieces of a text that hold a word."""
    unspaced = bool(ANY_UNSPACED.search(text))
    word, breaks = (WORD_OR_CHARACTER, BREAK_UNSPACED) if unspaced else (WORD, BREAK)

    def piece(start: int, end: int, words: list[str]) -> tuple[int, int, int, str]:
        return start, end, sum(1 if ANY_UNSPACED.match(w) else 2 for w in words) if unspaced else 2 * len(words), " ".join(words)

    at = 0
    for cut in [*breaks.finditer(text), None]:
        end = cut.start() if cut else len(text)
        whole = text[at:end]
        words = word.findall(whole.lower()) if unspaced else whole.lower().split()
        if len(words) > 2 * CALM and (cuts := hash_cuts(words)):
            places = [m.span() for m in word.finditer(whole)]
            for first, last in zip([0, *cuts], [*cuts, len(words)]):
                yield piece(at + places[first][0] if first else at, at + places[last - 1][1] if last < len(words) else end, words[first:last])
        elif words:
            yield piece(at, end, words)
        at = cut.end() if cut else end


def groups(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(place, size, start, end, digest) of the groups of neighbouring pieces; place and size count half words.

    From each piece and up to each piece goes the shortest group with at least
    min_words words.  A text with fewer words has none.
    """
    starts, ends, places, offsets, parts = [], [], [0], [0], []
    for start, end, size, normal in pieces(text):
        starts.append(start)
        ends.append(end)
        places.append(places[-1] + size)
        parts.append(normal.encode("utf-8", "surrogatepass"))
        offsets.append(offsets[-1] + len(parts[-1]) + 1)
    normal, last = memoryview(b" ".join(parts)), 0
    for first in range(len(parts)):
        while last < len(parts) and places[last + 1] - places[first] < 2 * min_words:
            last += 1
        if last == len(parts):
            return
        while True:
            yield (places[first], places[last + 1] - places[first], starts[first], ends[last],
                   xxhash.xxh3_128_digest(normal[offsets[first]:offsets[last + 1] - 1]))
            # The next piece may also end a shortest group that starts here.
            if last + 1 == len(parts) or places[last + 2] - places[first + 1] >= 2 * min_words:
                break
            last += 1


def document_groups(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_hash, place, size, start, end, high, low) for every group of every text; high and low are its digest."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                found = [list(groups(t, min_words)) for t in part["text"]]
                times = [len(f) for f in found]
                numbers = np.array([g[:4] for f in found for g in f], "int32").reshape(-1, 4)
                digests = np.frombuffer(b"".join([g[4] for f in found for g in f]), "<i8").reshape(-1, 2)
                yield pd.DataFrame({
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), times), "text_hash": np.repeat(part["text_hash"].to_numpy(), times),
                    **dict(zip(("place", "size", "start", "end"), numbers.T)), "high": digests[:, 0], "low": digests[:, 1]})

    return docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
            split, "doc_id long, text_hash long, place int, size int, start int, end int, high long, low long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: (doc_id, text_hash, start, end, words, first_doc_id, first_start).

    start and end count characters of the original text; first_doc_id and
    first_start tell where the passage's first group occurs earliest.  Null or
    empty texts and rows without doc_id have no passages.  Rows with the same
    doc_id and text are taken for copies of one row and judged as one; other
    texts of the same doc_id are told apart by text_hash, their xxhash64.
    """
    found = document_groups(docs, min_words)
    where = F.struct("doc_id", "text_hash", "place", "start")
    # Saved, so that the join can split a group that occurs very often.
    first = materialize(found.groupBy("high", "low").agg(F.min(where).alias("first"), F.max(where).alias("last"))
                        .where(F.col("first") != F.col("last")).drop("last"))
    # A text that repeats itself without a pause keeps its first group whole.
    overlaps = ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
                & (F.col("place") < F.col("first.place") + F.col("size")))
    later = found.join(first, ["high", "low"]).where(~overlaps).dropDuplicates(["doc_id", "text_hash", "place", "size"])
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("place", "size")
    reached = F.max(F.col("place") + F.col("size")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("apart", F.coalesce(F.col("place") > reached, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("doc_id", "text_hash", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.ceil((F.max(F.col("place") + F.col("size")) - F.min("place")) / 2).cast("int").alias("words"),
                 F.min_by("first", F.struct("place", "size")).alias("first"))
            .select("doc_id", "text_hash", "start", "end", "words", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.start").alias("first_start")))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """docs with repeated passages cut out of the texts; all rows and columns stay.

    n_chars, where docs has it, is set to the new length of a changed text.
    """
    spans = (repeated_passages(docs, min_words).groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))

    @F.pandas_udf("string")
    def without(text: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or c is None else _cut(t, c) for t, c in zip(text, cuts)], dtype=object)

    # Whole rows travel as one column, so that no name of docs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    column = F.col("row").getField
    text = F.when(F.col("cuts").isNull(), column("text")).otherwise(without(column("text"), "cuts"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cuts").isNull(), column("n_chars")).otherwise(F.length(text))
    return rows.join(spans, ["doc_id", "text_hash"], "left").select(*[changed.get(c, column(c)).alias(c) for c in docs.columns])


def _cut(text: str, cuts: list[dict]) -> str:
    kept, at = [], 0
    for cut in cuts:
        kept.append(text[at:cut["start"]])
        at = cut["end"]
    return "".join([*kept, text[at:]])
