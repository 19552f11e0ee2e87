"""Cut tokenised documents into sequences that never cross a document.

Each document's tokens are cut into pieces whose lengths are powers of two:
first pieces of the longest length, then one for each binary digit of the rest.
Every piece is a training sequence of its own, so nothing is padded and no
sequence mixes documents.  Sequences of equal length form a bucket, from which
a trainer draws batches of even shape.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_LENGTH = 4096
#: Words whose tokens a worker process remembers, from task to task, before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 700_000
DOCUMENTS_AT_ONCE = 256
#: Marks that end a word's token when they follow a letter.
MARKS = b".,;:!?*#$%&|"
PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64())])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their token ids, as little-endian 32-bit numbers.

    The tokenizer must ignore case, take white space for a break and not for a
    token, and digits one by one, as this kind of word-level BPE does.  Then each
    distinct word is encoded once and looked up afterwards, with the same ids as
    encoding the whole text.
    """
    tokenizer, known = Tokenizer.from_file(path), {}
    encode_ids = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
    stop = encode_ids("0")

    def learn(words: list[bytes]) -> None:
        """Encode new words in one text, with a lone 0 after each, which is always a token of its own."""
        ids = encode_ids(" 0 ".join([*[w.decode() for w in words], ""]))
        ends = np.flatnonzero(ids == stop[0])
        ids, starts = ids.tobytes(), [0, *(4 * (ends + 1)).tolist()]
        known.update((w, ids[a:b]) for w, a, b in zip(words, starts, (4 * ends).tolist()))

    def encode(texts: list[bytes]) -> list[bytes]:
        # The tokenizer ignores case, but not in the names of its special tokens.
        split = [t.split() if b"<|" in t else t.lower().split() for t in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = set().union(*split).difference(known)
        marked = {w: (word, w[len(word):]) for w in new
                  if len(word := w.rstrip(MARKS)) < len(w) and word[-1:].isalpha()}
        bare = new.difference(marked).union(*marked.values()).difference(known)
        known.update((w, encode_ids(w.decode()).tobytes()) for w in bare if b"0" in w)
        plain = [w for w in bare if b"0" not in w]
        for at in range(0, len(plain), 50_000):
            learn(plain[at:at + 50_000])
        known.update((w, known[word] + known[marks]) for w, (word, marks) in marked.items())
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, in falling order, that add up to tokens."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = MAX_LENGTH) -> DataFrame:
    """Every document's pieces: (doc_id, start, length, tokens, doc_tokens, sequence_id, offset).

    tokenizer is the path of a word-level tokenizer file that every executor can
    read; end_id closes each document.  tokens holds length little-endian 32-bit
    ids.  start counts the document's ids before the piece.  A sequence holds one
    piece, so offset is 0, and length names its bucket.  A null or empty text
    gives one piece with the end token; a repeated row is packed again, with
    sequences of its own.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                texts = [t or b"" for t in part["text"].to_pylist()]
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(texts)):
                    ids, tokens, start = ids + end, len(ids) // 4 + 1, 0
                    for length in piece_lengths(tokens, longest):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], tokens))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE.types)], schema=PIECE)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, tokens binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> str:
    """Save packed pieces with one folder for each sequence length."""
    pieces.write.partitionBy("length").parquet(path)
    return path
