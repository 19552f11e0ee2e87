"""Judge documents by rules that may be wrong, weighed by how accurate they are.

Each rule looks at one count of a text and votes good, bad or not at all.  No
labels are needed: expectation-maximisation estimates from all documents how
often each rule votes either way on good and on bad texts, and Bayes' rule turns
a document's votes into the probability that it is good.  Everything runs on
built-in Spark functions; the steps of the estimate need only the numbers of
documents by votes, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexpulse.sources.tables import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Each rule by name: a count, what it is taken as a share of, and the shares up to which the
#: rule votes good and from which it votes bad.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.25),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.4),
    "marks": ("n_marks", "n_words", 0.05, 0.4),
    "repeated_words": ("n_repeat_words", "n_words", 0.05, 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.4),
    "long_words": ("word_chars", "n_words", 9.0, 15.0),
}
#: How often a rule votes good (1), bad (-1) or not (0) on good and on bad texts, before anything is known:
#: a bad vote is rare on good texts, while a bad text breaks few of the rules.
START = {"good": {1: 0.9, -1: 0.005, 0: 0.095}, "bad": {1: 0.6, -1: 0.3, 0: 0.1}}
PRIOR = 0.8
#: The estimate ends when no probability changes by more than this in a step.
PRECISION = 1e-6


def _let(value: Column, use) -> Column:
    """use(value), with value computed once for a row and not once for each element that use looks at."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of window words that occurs twice or more among words."""

    def covered(starts: Column) -> Column:  # of repeated runs, in rising order
        following = lambda i: F.coalesce(F.get(starts, i + 1), F.element_at(starts, -1) + window)
        return F.aggregate(F.transform(starts, lambda s, i: F.least(F.lit(window), following(i) - s)),
                           F.lit(0), lambda total, n: total + n)

    def starts(ordered: Column) -> Column:  # of runs by hash: equal ones are neighbours
        repeated = F.filter(ordered, lambda r, i: (r["hash"] == F.get(ordered, i - 1)["hash"])
                            | (r["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.array_sort(F.transform(repeated, lambda r: r["at"]))

    def of(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(runs, lambda r: _let(starts(r), covered)))

    def within(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))
        return F.when(F.size(w) <= window, 0).otherwise(_let(runs, of))

    return _let(words, within)


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that rules look at, for every row of docs; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    bare = F.length(_without(F.col("text"), " \t\n\x0b\x0c\r"))
    long = lambda c: c.cast("long")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", _let(words, lambda w: F.struct(long(F.size(w)).alias("n_words"), long(repeated_words(w)).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(long(F.size(x)).alias("n_lines"), long(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        long(bare).alias("word_chars"),
        long(F.length("text") - F.length(_without(F.col("text"), "#*$%&|<>"))).alias("n_symbols"),
        long(F.length(F.regexp_replace("text", r"[\p{L}\p{M}\p{N}\s.,;:'\"()?-]+", ""))).alias("n_marks"),
        long(F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}", ""))).alias("n_capitals"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_marks", "n_capitals")


def votes(rules: dict[str, tuple[str, str, float, float]] = RULES) -> list[Column]:
    """A column for each rule: 1 for good, -1 for bad, 0 where the rule abstains."""
    share = lambda count, of: F.try_divide(F.col(count), F.col(of))  # null without words: no vote
    return [F.when(share(count, of) >= bad, -1).when(share(count, of) <= good, 1).otherwise(0).alias(name)
            for name, (count, of, good, bad) in rules.items()]


def estimate_accuracies(cast: DataFrame, rules: list[str]) -> Column:
    """The probability, as a column over the votes, that a document is good.

    cast has a column of votes for each rule.
    """
    patterns = sorted(tuple(row) for row in cast.groupBy(*rules).count().collect())
    chances, prior = {r: START for r in rules}, PRIOR
    change = 1.0 if patterns else 0.0
    while change > PRECISION:
        total = {kind: 0.0 for kind in START}
        cast_by = {r: {kind: {1: 0.0, -1: 0.0, 0: 0.0} for kind in START} for r in rules}
        told = _evidence(chances)
        for *cast_votes, count in patterns:
            good = 1 / (1 + math.exp(-_log_odds(prior) - sum(told[r][v] for r, v in zip(rules, cast_votes))))
            for kind, weight in (("good", count * good), ("bad", count * (1 - good))):
                total[kind] += weight
                for r, v in zip(rules, cast_votes):
                    cast_by[r][kind][v] += weight
        before = [prior, *_flat(chances)]
        prior = (total["good"] + 1) / (total["good"] + total["bad"] + 2)
        chances = {r: {kind: {v: (cast_by[r][kind][v] + START[kind][v]) / (total[kind] + 1) for v in START[kind]}
                       for kind in START} for r in rules}
        change = max(abs(new - old) for new, old in zip([prior, *_flat(chances)], before))
    odds = F.lit(_log_odds(prior))
    for rule, told in _evidence(chances).items():
        odds = odds + F.when(F.col(rule) == 1, told[1]).when(F.col(rule) == -1, told[-1]).otherwise(told[0])
    return 1 / (1 + F.exp(-odds))


def _log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _evidence(chances: dict) -> dict[str, dict[int, float]]:
    """By rule and vote, how much the vote adds to the logarithm of the odds that a text is good."""
    return {rule: {vote: math.log(on["good"][vote] / on["bad"][vote]) for vote in (1, 0, -1)} for rule, on in chances.items()}


def _flat(chances: dict) -> list[float]:
    return [chance for on in chances.values() for of in on.values() for chance in of.values()]


def judge_documents(docs: DataFrame, rules: dict[str, tuple[str, str, float, float]] = RULES) -> DataFrame:
    """Counts, votes and good_probability for every row of docs.

    Texts without a word get no vote from rules on shares and so the chance that
    abstaining suggests.  Null texts count as empty and repeated rows as often as
    they occur; an empty table gives an empty result.
    """
    judged = materialize(text_counts(docs).select("*", *votes(rules)))
    return judged.withColumn("good_probability", estimate_accuracies(judged, list(rules)))
