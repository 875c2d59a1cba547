"""Exact repeated passages: every byte covered by a string of `length` bytes that occurs twice.

Sorting all suffixes of a corpus would move each suffix's text.  Instead every window of `length`
bytes names an anchor, the gram in it with the smallest hash; equal windows have equal anchors at
equal places.  Neighbouring windows share one, so about one anchor in 180 bytes is shuffled.

* Runs of windows whose whole context occurs again are repeated throughout.
* Other runs with a shared anchor are compared by sorting.  The texts right of the anchor, and
  those left of it read backwards, are ordered by deep-shallow sorting: multikey quicksort to a
  shallow depth, then a blind trie for each group that is still equal there.  The common prefixes
  of neighbours give the windows that two texts share.
* An anchor with more contexts than one task should sort has its windows counted by digest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import PrefixHash, buffers, sliding_min, text_slices, with_fields
from shoplake.session import new_folder

LENGTH, GRAM = 400, 48
#: Key bytes that multikey quicksort compares at once, and how many such keys are shallow.
KEY, SHALLOW = 8, 2
#: Contexts of one anchor that a single task sorts.
SORTED_TOGETHER = 10_000
_PLACE = np.uint64((1 << 30) - 1)
#: Scripts without blanks between words: an ideograph or syllable sign counts as a word, as do five signs of Thai and the like.
_DENSE, _LONG = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff", "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_WORD = re.compile(f"[{_DENSE}]|[{_LONG}]{{1,5}}|[^\\s{_DENSE}{_LONG}]+")


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(row, anchor hash, context hash, start, size, lead) of each run of windows with one anchor.

    `start` is the first window's place in its text, `lead` the anchor's distance from it.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes, at = PrefixHash(data), np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    least = sliding_min((grams & ~_PLACE) | at.astype(np.uint64), length - gram + 1)
    anchor, start = (least & _PLACE).astype(np.int64), np.arange(len(least))
    row = np.searchsorted(offsets, start, side="right") - 1
    inside = start + length <= offsets[row + 1]
    anchor, start, row = anchor[inside], start[inside], row[inside]
    if len(start) == 0:
        return anchored_runs(data[:0], offsets, length, gram)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    first, last = start[new], start[np.r_[new[1:], len(start)] - 1]
    return (row[new], grams[anchor[new]], hashes.of(first, last + length), first - offsets[row[new]],
            last - first + 1, anchor[new] - first)


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings that share a long prefix, comparing whole strings once per insertion.

    A node is [depth, {byte: child}]; a leaf is a list of equal strings' numbers as a tuple.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root = None

    def add(self, i: int) -> None:
        text, path, node = self.strings[i], [], self.root
        if node is None:
            self.root = (i,)
            return
        while isinstance(node, list):  # blind: only the branching bytes are looked at
            path.append(node)
            byte = text[node[0]] if node[0] < len(text) else -1
            node = node[1].get(byte) or next(iter(node[1].values()))
        other = self.strings[node[0]]
        shared = _common(text, other)
        byte = text[shared] if shared < len(text) else -1
        above = None
        for step in path:
            if step[0] >= shared:
                break
            above = step
        key = (text[above[0]] if above[0] < len(text) else -1) if above else None
        below = above[1].get(key) if above else self.root
        if isinstance(below, list) and below[0] == shared:
            below[1][byte] = (i,) if byte not in below[1] else below[1][byte] + (i,)
            return
        if shared == len(text) == len(other):
            branch = node + (i,)
        else:
            branch = [shared, {byte: (i,), (other[shared] if shared < len(other) else -1): below}]
        if above:
            above[1][key] = branch
        else:
            self.root = branch

    def ordered(self) -> Iterator[tuple[int, int]]:
        """(number, common prefix with the one before) in order; the first has its depth as 0."""
        stack = [(self.root, 0)]
        while stack:
            node, shared = stack.pop()
            if isinstance(node, tuple):
                for k, i in enumerate(node):
                    yield i, len(self.strings[i]) if k else shared
            else:
                children = [node[1][b] for b in sorted(node[1])]
                stack += [(c, node[0] if k else shared) for k, c in reversed(list(enumerate(children)))]


def deep_shallow_sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): the strings' numbers in order; common prefix of each with the one before."""
    order, shared = [], []

    def place(pairs: Iterable[tuple[int, int]]) -> None:
        for k, (i, common) in enumerate(pairs):
            if k == 0:
                common = _common(strings[order[-1]], strings[i]) if order else 0
            order.append(i)
            shared.append(common)

    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            place([(group[0], 0)])
        elif depth == SHALLOW * KEY:
            trie = BlindTrie(strings)
            for i in group:
                trie.add(i)
            place(trie.ordered())
        elif group:
            keys = [strings[i][depth:depth + KEY] for i in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, same, more = [], [], []
            for i, key in zip(group, keys):
                (less if key < pivot else same if key == pivot else more).append(i)
            stack += [(more, depth), (same, depth + KEY), (less, depth)]
    return np.array(order, np.int64), np.array(shared, np.int64)


def shared_windows(contexts: list[bytes], leads: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each context of one anchor, the ranges of window starts that another one holds too."""
    right, right_shared = deep_shallow_sort([c[a:] for c, a in zip(contexts, leads)])
    left, left_shared = deep_shallow_sort([c[:a][::-1] for c, a in zip(contexts, leads)])
    rank = np.empty(len(left), np.int64)
    rank[left] = np.arange(len(left))
    left_shared = np.append(left_shared, 0)
    found: list[list[tuple[int, int]]] = [[] for _ in contexts]
    lead, size = np.array(leads), np.array([len(c) for c in contexts]) - length + 1

    def mark(begin: int, end: int, depth: int) -> None:
        """The contexts right[begin:end] agree in `depth` bytes from the anchor on."""
        members = right[begin:end]
        if depth + lead[members].max() < length:
            return
        members = members[np.argsort(rank[members])]
        ranks = rank[members]
        common = np.minimum.reduceat(left_shared, ranks + 1)[:-1] if len(ranks) > 1 else np.zeros(0, np.int64)
        best = np.maximum(np.r_[0, common], np.r_[common, 0])
        first = np.maximum(lead[members] - best, 0)
        stop = np.minimum(lead[members] - (length - depth) + 1, size[members])
        for k in np.flatnonzero(first < stop):
            found[members[k]].append((int(first[k]), int(stop[k])))

    # Every set of neighbours with its own common depth, as nodes of the implied trie.
    open_: list[tuple[int, int]] = []
    for at, depth in enumerate([*right_shared[1:], -1], 1):
        begin = at - 1
        while open_ and open_[-1][1] > depth:
            begin, inner = open_.pop()
            mark(begin, at, int(inner))
        if depth >= 0 and (not open_ or open_[-1][1] < depth):
            open_.append((begin, depth))
    return found


def _packed(docs: DataFrame) -> DataFrame:
    """row, _key and the text in compressed form, for the shuffles that bring texts to their spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in text_slices(batches):
            data, offsets = buffers(batch.column("text"))
            texts = [pack(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("_key"), pa.array(texts, pa.binary())],
                                             ["row", "_key", "packed"])

    return docs.select("row", "_key", "text").mapInArrow(run, with_fields(docs.select("row", "_key").schema, "packed binary"))


def _find_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, anchor, context, start, size, lead = anchored_runs(*buffers(batch.column("text")), length, gram)
            place = start | size << 31 | lead << 47
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("_key").to_numpy()[row]), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), pa.array(place)],
                ["_key", "anchor", "context", "place"])

    return docs.select("_key", "text").mapInArrow(run, "_key long, anchor long, context long, place long")


_START, _SIZE = "(place & 2147483647)", "((place >> 31) & 65535)"


def _cut_contexts(requests: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The text around each requested run: anchor, how often the context occurs, and its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for key, packed, runs in zip(*(batch.column(c).to_pylist() for c in ("_key", "packed", "runs"))):
                text = unpack(packed)
                for r in runs:
                    start, size = r["place"] & 2147483647, r["place"] >> 31 & 65535
                    out.append((key, r["anchor"], r["n"], r["m"], r["place"], text[start:start + size - 1 + length]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["_key", "anchor", "n", "m", "place", "context"])

    per_text = requests.groupBy("_key").agg(F.collect_list(F.struct("anchor", "n", "m", "place")).alias("runs"))
    return texts.join(per_text, "_key").select("_key", "packed", "runs").mapInArrow(
        run, "_key long, anchor long, n long, m long, place long, context binary")


def _compare_sorted(contexts: DataFrame, length: int) -> DataFrame:
    """(_key, first, stop): spans of window starts that a different context of the anchor shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(group: list) -> Iterator[tuple[int, int, int]]:
            ranges = shared_windows([g[4] for g in group], [g[3] >> 47 for g in group], length) if len(group) > 1 else []
            for (key, _, n, place, _), found in zip(group, ranges):
                if n == 1:
                    yield from ((key, (place & 2147483647) + a, (place & 2147483647) + b) for a, b in found)

        def emit(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["_key", "first", "stop"])

        group, out = [], []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("_key", "anchor", "n", "place", "context"))):
                if group and group[-1][1] != row[1]:
                    out += solve(group)
                    group = []
                group.append(row)
            if out:
                yield emit(out)
                out = []
        if out := [*out, *solve(group)]:
            yield emit(out)

    together = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return together.select("_key", "anchor", "n", "place", "context").mapInArrow(run, "_key long, first long, stop long")


def _compare_counted(contexts: DataFrame, length: int) -> DataFrame:
    """The same spans for anchors with very many contexts, by counting digests of windows."""
    window = F.expr(f"substring(context, w + 1, {length})")
    windows = contexts.withColumn("w", F.explode(F.expr(f"sequence(0, cast({_SIZE} as int) - 1)"))).select(
        "_key", "n", F.expr(f"{_START} + w").alias("first"), F.struct(
            "anchor", F.expr("(place >> 47) - w").alias("lead"), F.xxhash64(window).alias("digest")).alias("window"))
    again = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    return windows.where("n = 1").join(again, "window").select("_key", "first", (F.col("first") + 1).alias("stop"))


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH, together: int = SORTED_TOGETHER) -> DataFrame:
    """(_key, spans) of texts that hold bytes of a repeated string; spans of window starts."""
    gram = min(GRAM, length // 4)
    folder = new_folder(spark, "runs")
    _find_runs(docs, length, gram).write.parquet(folder)
    runs = spark.read.parquet(folder)
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("times"), F.min("context").alias("low"), F.max("context").alias("high"))
    anchors = anchors.where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    folder = new_folder(spark, "repeated-runs")
    runs.join(anchors, "anchor").write.parquet(folder)
    repeated = spark.read.parquet(folder)

    # Contexts of an anchor that has several: n copies of each; m, how many the anchor has.
    mixed = repeated.where("mixed")
    classes = mixed.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("_key", "place")).alias("one"))
    several = classes.groupBy("anchor").agg(F.count("*").alias("m"))
    folder = new_folder(spark, "contexts")
    classes.join(several, "anchor").write.parquet(folder)
    classes = spark.read.parquet(folder)

    whole = F.expr(_START).alias("first"), F.expr(f"{_START} + {_SIZE}").alias("stop")
    spans = repeated.where("not mixed").select("_key", *whole).union(
        mixed.join(classes.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select("_key", *whole))
    folder = new_folder(spark, "context-texts")
    _cut_contexts(classes.select("one.*", "anchor", "n", "m"), _packed(docs), length).write.parquet(folder)
    contexts = spark.read.parquet(folder)
    spans = spans.union(_compare_sorted(contexts.where(F.col("m") <= together), length))
    spans = spans.union(_compare_counted(contexts.where(F.col("m") > together), length))
    return spans.groupBy("_key").agg(F.collect_set(F.struct("first", "stop")).alias("spans"))


def count_words(text: bytes, first: int, stop: int) -> int:
    """The words that lie wholly in text[first:stop]."""
    part = text[first:stop].decode("utf-8", "ignore")
    cut = (first > 0 and not text[first - 1:first].isspace() and not part[:1].isspace()) + (
        stop < len(text) and not text[stop:stop + 1].isspace() and not part[-1:].isspace())
    return max(len(_WORD.findall(part)) - cut, 0)


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, together: int = SORTED_TOGETHER,
                   words: int | None = None) -> DataFrame:
    """`docs` with removed (byte ranges as [start, stop]) and kept (remaining bytes) in place of text.

    A byte goes if a string of `length` bytes over it also starts anywhere else in any text, the
    same one included.  With `words`, it goes only if an unbroken run of such strings over it holds
    more words than that.  Null texts count as empty; repeated rows are copies of each other.
    Texts meet their spans by a 64-bit hash of doc_id and text.
    """
    others = [F.col(c) for c in docs.columns if c not in ("text", "removed", "kept")]
    keyed = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("doc_id", "text").alias("_key"))
    spans = repeated_spans(spark, keyed, length, together)

    def joined(pairs: Iterable[tuple[int, int]]) -> list[list[int]]:
        ranges: list[list[int]] = []
        for first, stop in sorted(pairs):
            if ranges and first <= ranges[-1][1]:
                ranges[-1][1] = max(ranges[-1][1], stop)
            else:
                ranges.append([first, stop])
        return ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            removed, kept = [], []
            for packed, found in zip(batch.column("packed").to_pylist(), batch.column("spans").to_pylist()):
                text, rest, end = unpack(packed), [], 0
                runs = joined((s["first"], s["stop"]) for s in found or ())
                ranges = joined((first, stop - 1 + length) for first, stop in runs
                                if words is None or count_words(text, first, stop - 1 + length) > words)
                for first, stop in ranges:
                    rest.append(text[end:first])
                    end = stop
                removed.append(ranges)
                kept.append(b"".join([*rest, text[end:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                ["row", "removed", "kept"])

    packed = _packed(keyed).join(spans, "_key", "left").select("row", "packed", "spans")
    return packed.mapInArrow(run, with_fields(packed.select("row").schema, "removed array<array<long>>, kept binary")).select(
        "row.*", "removed", "kept")


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """`docs` with repeated strings cut out of text, and n_chars renewed if there is such a column.

    With `words`, only passages of more words than that are cut.  A letter of which a cut leaves only some bytes goes as well.
    """
    cut = remove_repeats(spark, docs, length, words=words)
    text = F.col("kept").cast("string")
    whole = F.when(F.size("removed") == 0, text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    cut = cut.withColumn("text", whole)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        docs.columns) if "n_chars" in docs.columns else cut.select(docs.columns)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    cut = remove_repeats(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return cut.select("doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
