"""Byte-level BPE encoding and decoding of whole text columns.

A tokenizer file (the JSON format of byte-level BPE tokenizers) is read once
and sent to the executors; its size is fixed by the vocabulary.  Within an
Arrow batch, every word not seen before is encoded together with the others:
their symbols lie in one flat array, each round looks up the rank of every
adjacent pair by binary search over the sorted pair keys, and merges the
lowest-ranked pair of each word, until no word has a pair left to merge.
Encoded words are kept in a bounded table, so frequent words cost one lookup.

Token ids are packed as little-endian unsigned 32-bit integers in a binary
column, the usual layout of token shards; ``unpack`` gives them as an array.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.texts import add_columns, free_name

#: Contractions, letters, digits, other signs (each with one space before it), and white space.
WORDS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"

#: Encoded words a task remembers before it starts its table anew.
REMEMBERED_WORDS = 100_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """Arrays of a byte-level BPE vocabulary.

    ``keys`` are the sorted pair keys ``left * size + right``; ``ranks`` and
    ``merged`` give each pair's priority and the id it becomes.
    """

    size: int
    of_byte: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]
    encoded: dict[str, bytes] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encoded": {}}


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file in JSON; other kinds of tokenizer are refused."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab, letters = model["vocab"], byte_letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    size = max([*vocab.values(), *special.values()]) + 1
    of_byte = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        of_byte[byte] = vocab[letter]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
    merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    token_bytes = [b""] * size
    for token, i in vocab.items():
        token_bytes[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        token_bytes[i] = token.encode()
    return Vocabulary(size, of_byte, keys[order], order.astype(np.int64), merged[order], token_bytes, special)


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """Packed token ids of each word, by merge rounds over all words at once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    out: list[bytes] = [b""] * len(words)
    none = np.int64(len(vocabulary.keys))
    while len(symbols):
        inside = owner[1:] == owner[:-1]
        pair = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.keys, pair), len(vocabulary.keys) - 1)
        rank = np.where(inside & (vocabulary.keys[at] == pair), vocabulary.ranks[at], none)
        rank = np.append(rank, none)
        starts = np.flatnonzero(np.append(True, ~inside))
        best = np.minimum.reduceat(rank, starts)
        sizes = np.diff(np.append(starts, len(symbols)))
        done = best == none
        if done.any():  # these words are final: give them out and go on with the rest
            packed = symbols.astype("<u4")
            for word, begin, size in zip(owner[starts[done]].tolist(), starts[done].tolist(), sizes[done].tolist()):
                out[word] = packed[begin : begin + size].tobytes()
            going = np.repeat(~done, sizes)
            symbols, owner, rank, at = symbols[going], owner[going], rank[going], np.append(at, 0)[going]
            best, sizes = best[~done], sizes[~done]
            if not len(symbols):
                break
        else:
            at = np.append(at, 0)
        hit = (rank == np.repeat(best, sizes)).nonzero()[0]
        # In a run such as "aaaa" the pairs overlap: take the first, third, ... of each run.
        fresh = np.append(True, np.diff(hit) > 1)
        run_start = hit[np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))]
        hit = hit[(hit - run_start) % 2 == 0]
        symbols[hit] = vocabulary.merged[at[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return out


def encode_texts(vocabulary: Vocabulary, texts: Iterable[str | None]) -> list[bytes]:
    """Packed token ids of each text (NULL: none)."""
    find = regex.compile(WORDS).findall
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
    split: list[list[str]] = []
    known = vocabulary.encoded
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    known |= {token: np.array([i], "<u4").tobytes() for token, i in vocabulary.special.items()}
    for text in texts:
        if not text:
            split.append([])
        elif special is None or special.search(text) is None:
            split.append(find(text))
        else:
            parts = special.split(text)
            split.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else find(part))])
    new = list(set().union(*split).difference(known)) if split else []
    fresh = dict(zip(new, encode_words(vocabulary, [w.encode() for w in new])))
    known.update(fresh)
    look = known.__getitem__
    return [b"".join(map(look, words)) for words in split]


def decode_ids(vocabulary: Vocabulary, packed: bytes | None) -> str:
    """Text of packed token ids; byte sequences that are not UTF-8 become replacement characters."""
    ids = np.frombuffer(packed or b"", "<u4").tolist()
    return b"".join(map(vocabulary.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode(df: DataFrame, tokenizer: str, column: str = "text", into: str = "token_ids", count: str = "n_tokens",
           decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian unsigned 32-bit integers, and their number.

    NULL and empty texts give no tokens.  The strings of special tokens
    become their ids, as the tokenizer file asks.  ``tokenizer`` is the path
    of the tokenizer file on the machine that plans the job.  Columns named
    like the new ones are replaced.  ``decoded`` names a further column for
    the text that the ids decode to; one Python worker a task then does both.
    """
    shared = df.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer))

    def make(texts: pa.Array) -> dict[str, pa.Array]:
        packed = encode_texts(shared.value, texts.to_pylist())
        made = {into: pa.array(packed, pa.binary()), count: pa.array([len(p) // 4 for p in packed], pa.int64())}
        if decoded is not None:
            made[decoded] = pa.array([decode_ids(shared.value, p) for p in packed], pa.string())
        return made

    fields = [T.StructField(into, T.BinaryType()), T.StructField(count, T.LongType())]
    if decoded is not None:
        fields.append(T.StructField(decoded, T.StringType()))
    return add_columns(df, column, make, fields)


def decode(df: DataFrame, tokenizer: str, column: str = "token_ids", into: str = "text") -> DataFrame:
    """Add the text of packed token ids, special tokens included (NULL: the empty text)."""
    shared = df.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer))

    def make(packed: pa.Array) -> dict[str, pa.Array]:
        vocabulary = shared.value
        return {into: pa.array([decode_ids(vocabulary, p.as_py()) for p in packed], pa.string())}

    return add_columns(df, column, make, [T.StructField(into, T.StringType())])


def unpack(packed: str) -> Column:
    """Packed token ids as an array of integers, with SQL functions only."""
    digits = F.hex(F.col(packed))
    index = F.sequence(F.lit(0), (F.length(digits) / 8 - 1).cast("int"))
    part = lambda i, k: F.substring(digits, (i * 8 + 1 + 2 * k).cast("int"), F.lit(2))
    one = lambda i: F.conv(F.concat(part(i, 3), part(i, 2), part(i, 1), part(i, 0)), 16, 10).cast("long")
    return F.when(F.length(digits) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(index, one))


def round_trip(df: DataFrame, tokenizer: str, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Encode every text and decode it again: token count and digests of the ids and of the decoded text, per row."""
    text = free_name(df.select(key), "decoded")
    return encode(df.select(key, column), tokenizer, column, decoded=text).select(
        key, "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col(text).cast("binary"), 256).alias("decoded_sha256"),
    )
