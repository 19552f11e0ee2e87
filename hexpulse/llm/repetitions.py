"""Find stretches of text that repeat with a fixed period, and collapse them to one round.

A run is a stretch of words in which every word equals the one a period later,
and that no neighbouring word continues.  Runs of short periods show when a text
is compared with itself a few words on.  Longer periods are searched at one scale
for each power of two: equal groups of K words inside a run of a period between
K/2 and K lie whole periods apart, and so do the smallest hashes of groups in a
sliding window.  Neighbouring window minima of equal value thus give the period
and a place from which the run is measured word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_ROUNDS = 6, 4
#: Periods up to this many words are found by direct comparison; a power of two.
SHORT_PERIOD = 8
#: Texts are searched together up to this many bytes; a longer text is searched alone.
BYTES_AT_ONCE = 4 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", RUNS), ("collapsed", pa.large_string())])


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of hashes."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    return both ^ both >> np.uint64(32)


def _same_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays have in common before they first differ."""
    end, at, size = min(len(a), len(b)), 0, 64
    while at < end:
        stop = min(end, at + size)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, size = stop, 2 * size
    return end


def _repeats_inside(block: np.ndarray) -> bool:
    """Whether a period's words are themselves a shorter text, several times over."""
    n = len(block)
    return any(n % d == 0 and (block[d:] == block[:-d]).all() for d in {n // k for k in range(2, n + 1) if n % k == 0})


def _short_runs(words: np.ndarray, rounds: int, least: int) -> Iterator[tuple[int, int, int]]:
    for period in range(1, SHORT_PERIOD + 1):
        same = np.r_[False, words[period:] == words[:-period], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(least, rounds * period)
        for start, length in zip(starts[long].tolist(), lengths[long].tolist()):
            if not _repeats_inside(words[start:start + period]):
                yield start, length, period


def _seeds(groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window minimum of groups of size words comes again size/2 to size words later, and how much later."""
    place = np.uint64(0xFFFFFFFF)
    lowest = groups & ~place | np.arange(len(groups), dtype="u8")
    width = 1
    while width < size // 2:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    chosen = lowest & place
    chosen = chosen[np.r_[True, chosen[1:] != chosen[:-1]]].astype("i8")  # in ascending order, as windows move on
    order = np.argsort(groups[chosen], kind="stable")
    chosen, value = chosen[order], groups[chosen[order]]
    apart = chosen[1:] - chosen[:-1]
    paired = (value[1:] == value[:-1]) & (apart > size // 2) & (apart <= size)
    return chosen[:-1][paired], apart[paired]


def _long_runs(words: np.ndarray, longest: int, rounds: int, least: int) -> Iterator[tuple[int, int, int]]:
    groups, size = _mixed(words.astype("u8"), np.uint64(1)), 1
    while size <= SHORT_PERIOD or rounds * (size // 2) < longest:
        if len(groups) <= 2 * size:
            return
        groups, size = _mixed(groups[:-size], groups[size:]), 2 * size
        if size <= SHORT_PERIOD:
            continue
        starts, periods = _seeds(groups, size)
        order = np.lexsort((starts, periods))
        reached = (0, 0)  # the period looked at, and where its last run ends
        for at, period in zip(starts[order].tolist(), periods[order].tolist()):
            if reached[0] == period and at < reached[1]:
                continue
            after = _same_start(words[at:], words[at + period:])
            before = _same_start(words[:at][::-1], words[:at + period][::-1])
            reached = (period, at + after)
            length = before + after + period
            if length >= max(least, rounds * period) and not _repeats_inside(words[at - before:at - before + period]):
                yield at - before, length, period


def find_runs(texts: list[list], rounds: int = MIN_ROUNDS, least: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each list of words, by start and period."""
    sizes = [len(t) for t in texts]
    firsts = np.cumsum([0, *[n + 1 for n in sizes]])
    joined = np.empty(firsts[-1], dtype=object)
    for first, text in zip(firsts, texts):
        joined[first:first + len(text)] = text
    ends = firsts[1:] - 1
    joined[ends] = ends  # a number that occurs once ends each text
    words = pd.factorize(joined)[0]
    found = [[] for _ in texts]
    runs = {*_short_runs(words, rounds, least), *_long_runs(words, max(sizes, default=0), rounds, least)} if any(sizes) else set()
    for start, length, period in sorted(runs, key=lambda r: (r[0], r[2])):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        found[text].append((start - int(firsts[text]), length, period))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame, rounds: int = MIN_ROUNDS, least: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of docs.

    Words stand between ASCII white space.  runs lists, by start and period, the
    start, length and smallest period of every run with at least that many rounds
    and words.  collapsed is the text without the words that follow the first
    round of a run, with single spaces.  A null or empty text has no words, no runs
    and an empty collapsed text; repeated rows and rows without doc_id are returned
    like any other; columns other than doc_id and text are not looked at.
    """
    if rounds < 4:
        raise ValueError("runs need at least four rounds to be found at every scale")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype("i8"))
            at = 0
            while at < len(batch):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, side="right")))
                part = batch.slice(at, end - at)
                texts = [(t or b"").split() for t in part["text"].to_pylist()]
                runs = find_runs(texts, rounds, least)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], RUNS),
                    pa.array([_collapsed(t, r) for t, r in zip(texts, runs)], pa.large_binary()).cast(pa.large_string())], schema=FOUND)
                at = end

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
