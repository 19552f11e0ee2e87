"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of a few hundred characters, always between a word
and white space, where the tokenizer starts a new pre-token whatever stands
around it, or between a mark and a letter.  Token counts therefore add up over leaves.  A segment tree over the
leaves holds the sums of characters and tokens.  An edit encodes only the leaves
that it touches, and their neighbours where a cut is no longer such a place, and
renews the sums above them.  Leaves that have grown to more than twice their
usual length are split.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this kind split text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that never belong to the same pre-token as a letter after them; they cut texts in scripts without spaces.
MARKS = "。，、！？；：.,!?;:"
LEAF = 512
DOCUMENTS_AT_ONCE = 256


@lru_cache(maxsize=1)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a .tiktoken rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _is_cut(text: str, at: int) -> bool:
    return (at in (0, len(text)) or text[at] in " \n" and not text[at - 1].isspace()
            or text[at - 1] in MARKS and text[at].isalpha())


def cut_leaves(text: str, leaf: int = LEAF) -> list[str]:
    """text in pieces of leaf characters or somewhat more, cut where pre-tokens start in any case."""
    pieces, start = [], 0
    while start < len(text):
        end = min(start + leaf, len(text))
        while not _is_cut(text, end):
            end += 1
        pieces.append(text[start:end])
        start = end
    return pieces


def _counted(pieces: list[str], encoding: tiktoken.Encoding) -> np.ndarray:
    """(characters, tokens) of each piece."""
    return np.array([(len(p), len(encoding.encode_ordinary(p))) for p in pieces], np.int64).reshape(-1, 2)


def _summed(leaves: np.ndarray) -> np.ndarray:
    """The nodes of a tree over the given leaves."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros((2 * width, 2), np.int64)
    sums[width:width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        sums[width:2 * width] = sums[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)
    return sums


class CountTree:
    """Sums of characters and tokens over leaves: node i sums nodes 2i and 2i + 1, node 1 everything."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.leaves = sums, len(sums) // 2

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> CountTree:
        return cls(_summed(_counted(cut_leaves(text), encoding)))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf with the character at position at, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, at: int, removed: int, inserted: str, encoding: tiktoken.Encoding) -> tuple[str, int]:
        """Replace removed characters of text from at on; gives the new text and how many characters were encoded."""
        at = min(max(at, 0), len(text))
        removed = min(max(removed, 0), len(text) - at)
        new = text[:at] + inserted + text[at + removed:]
        last_at = max(len(text) - 1, 0)
        first, start = self.leaf_at(min(at, last_at))
        last, last_start = self.leaf_at(min(at + removed, last_at))
        end, grown = last_start + int(self.sums[self.leaves + last, 0]), len(new) - len(text)
        while not _is_cut(new, start):
            first -= 1
            start -= int(self.sums[self.leaves + first, 0])
        while not _is_cut(new, end + grown):
            last += 1
            end += int(self.sums[self.leaves + last, 0])
        region, places = new[start:end + grown], last - first + 1
        if len(region) > 2 * LEAF * places:  # more leaves are needed; the others keep their counts
            leaves = self.sums[self.leaves:]
            leaves = np.concatenate([leaves[:first], _counted(cut_leaves(region), encoding), leaves[last + 1:]])
            self.__init__(_summed(leaves[leaves[:, 0] > 0]))
            return new, len(region)
        # The leaves keep their places; the region's characters are dealt out over them.
        pieces = cut_leaves(region, max(LEAF, -(-len(region) // places)))
        self.sums[self.leaves + first:self.leaves + last + 1] = _counted(pieces + [""] * (places - len(pieces)), encoding)
        low, high = (self.leaves + first) // 2, (self.leaves + last) // 2
        while low:
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            low, high = low // 2, high // 2
        return new, len(region)


def index_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """docs with n_tokens and count_tree, the saved segment tree; a null text counts as empty.

    ranks is the path of a .tiktoken rank file that every executor can read.
    """

    @F.pandas_udf("n_tokens long, count_tree binary")
    def index(text: pd.Series) -> pd.DataFrame:
        trees = [CountTree.of(t or "", rank_encoding(ranks)) for t in text]
        return pd.DataFrame({"n_tokens": [t.tokens for t in trees], "count_tree": [t.sums.astype("<i8").tobytes() for t in trees]})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "count_tree")]
    return docs.select(*kept, index("text").alias("_index")).select(*kept, "_index.*")


def apply_edits(indexed: DataFrame, ranks: str) -> DataFrame:
    """Carry out each row's edits and count its tokens anew.

    indexed comes from index_documents and has a column edits, an array of
    (at, removed, inserted): how many characters to take out at a position and
    what to put there.  Edits of a row apply in order, each to the text that the
    one before left; positions beyond the text mean its end, null edits none and
    a null inserted text an empty one.  Returns doc_id, text, count_tree,
    n_tokens_before, n_tokens and encoded_chars, the characters encoded again.
    """

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = rank_encoding(ranks)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                rows = []
                for row in batch.iloc[start:start + DOCUMENTS_AT_ONCE].itertuples(index=False):
                    tree = CountTree(np.frombuffer(row.count_tree, "<i8").reshape(-1, 2).copy())
                    text, before, encoded = row.text or "", tree.tokens, 0
                    for edit in row.edits if row.edits is not None else []:
                        text, n = tree.edit(text, edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "", encoding)
                        encoded += n
                    rows.append((row.doc_id, text, tree.sums.tobytes(), before, tree.tokens, encoded))
                yield pd.DataFrame(rows, columns=["doc_id", "text", "count_tree", "n_tokens_before", "n_tokens", "encoded_chars"]
                                   ).astype({"doc_id": "Int64"})

    return indexed.select(F.col("doc_id").cast("long"), "text", "count_tree", "edits").mapInPandas(
        update, "doc_id long, text string, count_tree binary, n_tokens_before long, n_tokens long, encoded_chars long")
