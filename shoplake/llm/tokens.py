"""Byte-pair vocabularies and a streaming encoder and decoder for whole text columns.

The encoder is a transducer with bounded lookahead.  `sufficient_lookahead` computes from
the merge list how far beyond a token's end later bytes can still change it; a token is
emitted as soon as that many bytes follow it, so a run without a split point takes constant
memory however long it is.  The decoder feeds token bytes to an incremental UTF-8 state
machine.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import text_slices, with_fields

VOCABULARY = "byte_bpe_50k.json"
#: Distinct words whose tokens one Python worker keeps.
CACHED_WORDS = 400_000
#: Characters of text that are split into words at a time.
SEGMENT_CHARS = 1 << 16
_NEVER = 1 << 62


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_of_letter() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranges(codes: list[int]) -> str:
    """The inside of a character class that holds these ascending code points."""
    codes = np.array(codes)
    breaks = np.flatnonzero(np.diff(codes) != 1)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[np.r_[0, breaks + 1]], codes[np.r_[breaks, -1]]))


@functools.cache
def word_patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """Patterns that split a text into words: (exact, fast, characters that need exact).

    A word is a contraction, letters, digits or signs with one leading space, or a run of white
    space.  `re` counts some number signs as letters and some control characters as white
    space; texts that hold any of those are split with written-out classes.
    """
    kinds = [unicodedata.category(chr(code)) for code in range(sys.maxunicode + 1)]
    letter = _ranges([c for c, k in enumerate(kinds) if k[0] == "L"])
    number = _ranges([c for c, k in enumerate(kinds) if k[0] == "N"])
    unlike = _ranges([c for c, k in enumerate(kinds)
                      if k in ("No", "Nl") or 28 <= c <= 31 or chr(c).isalnum() != (k[0] in "LN")])
    space = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    start = "'s|'t|'re|'ve|'m|'ll|'d"
    exact = f"{start}| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    fast = start + r"| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"
    return re.compile(exact), re.compile(fast), re.compile(f"[{unlike}]")


def split_words(text: str) -> list[str]:
    exact, fast, unlike = word_patterns()
    try:
        text.encode("latin-1")
        plain = not any(c in text for c in "\x1c\x1d\x1e\x1f²³¹¼½¾")  # all that are unlike below U+0100
    except UnicodeEncodeError:
        plain = not unlike.search(text)
    return (fast if plain else exact).findall(text)


_CUT = re.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """The text in pieces that end before a single space, where no word crosses."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that can still change it.

    Merges apply in list order.  What lies beyond the known bytes first matters where it
    merges with the last agreed token u.  A later merge (u', v') carries the difference on
    only if v' begins with that u.  The heaviest such chain of left parts is the bound.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        total = len(left) + before
        if total > reach.get(left, 0):
            reach[left] = total
        longest = max(longest, total)
    return longest


class Encoder(dict):
    """Word -> its token ids as packed 32-bit integers; missing words are computed."""

    #: How byte-level vocabularies split a text into words, in the syntax of their libraries.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)
        letters = byte_of_letter()
        raw = lambda token: bytes(letters[c] for c in token)
        vocabulary = model["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.bytes_of = {i: raw(t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self._byte_id = [0] * 256
        for letter, byte in letters.items():
            self._byte_id[byte] = vocabulary[letter]
        self._rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        self._made = [vocabulary[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead([(raw(a), raw(b)) for a, b in merges])
        self.by_rank = self._made == sorted(self._made)  # then a token's id is also its rank
        self._whole = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=self.ranks(),
                                        special_tokens={}) if self.by_rank else None
        self._split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def ranks(self) -> dict[bytes, int]:
        return {token: i for i, token in self.bytes_of.items() if i not in self.special.values()}

    def _merged(self, ids: list[int]) -> list[int]:
        rank, made = self._rank.get, self._made
        ranks = list(map(rank, zip(ids, ids[1:]), repeat(_NEVER)))
        while ranks and (best := min(ranks)) != _NEVER:
            if ranks.count(best) == 1:
                at = ranks.index(best)
                new = ids[at] = made[best]
                del ids[at + 1], ranks[at]
                if at:
                    ranks[at - 1] = rank((ids[at - 1], new), _NEVER)
                if at < len(ranks):
                    ranks[at] = rank((new, ids[at + 1]), _NEVER)
                continue
            out, i, last = [], 0, len(ranks)
            while i <= last:
                if i < last and ranks[i] == best:
                    out.append(made[best])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
            ranks = list(map(rank, zip(ids, ids[1:]), repeat(_NEVER)))
        return ids

    def stream(self, data: bytes, window: int = 256) -> Iterator[int]:
        """Token ids of one word, each emitted once no later byte can change it."""
        start, size = 0, window + self.lookahead
        while start < len(data):
            ids = self._merged([self._byte_id[b] for b in data[start:start + size]])
            if start + size >= len(data):
                yield from ids
                return
            stable, end = start + window, start
            for token in ids:
                end += len(self.bytes_of[token])
                if end > stable:
                    break
                start = end
                yield token
            else:
                continue
            if end - len(self.bytes_of[token]) == stable - window:  # one token longer than the window
                size += window
                window *= 2

    def __missing__(self, word: str) -> bytes:
        if len(word) > self.lookahead:
            return array("i", self.stream(word.encode())).tobytes()
        # Its end comes before the lookahead is full, so all of it is emitted at once.
        ids = self._whole.encode_ordinary(word) if self._whole else self.stream(word.encode())
        packed = array("i", ids).tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; special tokens in it keep their own id."""
        out = []
        parts = self._split_special.split(text) if self._split_special else [text]
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                out += [b"".join(map(self.__getitem__, split_words(s))) for s in segments(part)]
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, column: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows of `docs` with `ids`, the token ids of the whole text (array of int).

    A null or empty text has an empty array.  Only the columns in `keep` are carried along, an
    older `ids` is replaced; repeated rows stay repeated.
    """
    keep = tuple(c for c in keep if c != "ids")
    with open(vocabulary, encoding="utf-8") as fh:
        definition = spark.sparkContext.broadcast(fh.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition.value)
        for batch in text_slices(batches, "__text"):
            packed = [tool.encode(t) if t else b"" for t in batch.column("__text").to_pylist()]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), ids], [*keep, "ids"])

    source = docs.select(*keep, F.col(column).alias("__text"))
    schema = with_fields(source.drop("__text").schema, "ids array<int>")
    return source.mapInArrow(run, schema)


def decode_ids(spark: SparkSession, encoded: DataFrame, vocabulary: str,
               keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows with `text`, decoded from `ids`; broken UTF-8 becomes U+FFFD, unknown ids nothing.

    Only the columns in `keep` are carried along, an older `text` is replaced.
    """
    keep = tuple(c for c in keep if c != "text")
    with open(vocabulary, encoding="utf-8") as fh:
        definition = spark.sparkContext.broadcast(fh.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition.value).bytes_of
        table = [known.get(i, b"") for i in range(max(known) + 1)]
        step = 1 << 16
        for batch in batches:
            column = batch.column("ids")
            ends, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            texts = []
            for a, b in zip(ends, ends[1:]):
                machine = codecs.getincrementaldecoder("utf-8")("replace")
                texts.append("".join([machine.decode(b"".join(map(table.__getitem__, flat[i:min(i + step, b)].tolist())))
                                      for i in range(a, b, step)]) + machine.decode(b"", True))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())],
                                             [*keep, "text"])

    schema = with_fields(encoded.select(*keep).schema, "text string")
    return encoded.mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary or vocabulary_path()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = encode_texts(spark, docs, path).withColumns({
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)})
    kept = ("doc_id", "n_tokens", "ids_sha256")
    decoded = decode_ids(spark, encoded, path, kept)
    return decoded.select(*kept, F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
