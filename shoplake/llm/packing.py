"""Best-fit packing of token pieces into fixed-size training sequences.

Every sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths).  Pieces of one length are alike, so the packing is planned on the histogram of
lengths, which is never larger than the sequence size, whatever the input.  From the longest
length down, the plan places whole runs of pieces at once in the open sequences that fit best.
Spark then numbers the pieces of each length and looks every piece up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import text_slices, with_fields
from shoplake.llm.tokens import encoder, vocabulary_path
from shoplake.session import new_folder


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  The defaults of documents and cost follow from the tokens."""
    tokens: int = 1024
    documents: int | None = None
    cost: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.cost or self.tokens**2], np.int64)


def plan_packing(counts: dict[int, int], capacity: Capacity = Capacity(), score: str = "norm",
                 weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> dict[str, np.ndarray]:
    """Vector best fit of `counts[length]` pieces per length, longest first.

    `score` picks among the sequences with room in all three dimensions: "norm" the one whose
    weighted residual after the piece is smallest, "dot" the one whose residual has the largest
    weighted dot product with the piece.  Returns parallel arrays: pieces of `length` numbered
    from `first` up to the next row go to consecutive sequences from `sequence` at `offset`.
    """
    room = capacity.vector()
    scale = np.asarray(weights) / room
    start, size, left = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    opened, plan = 0, []
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence")
        placed, count = 0, counts[length]
        while placed < count:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits) == 0:
                new = -(-(count - placed) // int((room // need).min()))
                start, size, left = np.append(start, opened), np.append(size, new), np.vstack([left, room])
                opened += new
                continue
            rest = (left[fits] - need) * scale
            value = (rest**2).sum(axis=1) if score == "norm" else -(left[fits] * scale) @ (need * scale)
            at = fits[np.argmin(value)]
            take = int(min(size[at], count - placed))
            plan.append((length, placed, start[at], room[0] - left[at, 0]))
            if take < size[at]:
                start, size = np.append(start, start[at] + take), np.append(size, size[at] - take)
                left = np.vstack([left, left[at]])
            size[at] = take
            left[at] -= need
            placed += take
        open_ = left[:, :2].min(axis=1) > 0
        start, size, left = start[open_], size[open_], left[open_]
    columns = np.array(plan, np.int64).reshape(-1, 4)
    columns = columns[np.lexsort((columns[:, 1], columns[:, 0]))]
    return dict(zip(("length", "first", "sequence", "offset"), columns.T.copy()))


def pack(spark: SparkSession, pieces: DataFrame, capacity: Capacity = Capacity(), score: str = "norm") -> DataFrame:
    """`pieces` (any columns, and `length` from 1 to the capacity) with sequence_id and offset.

    Sequences are numbered from 0; offsets in a sequence are gapless from 0.  Repeated rows are
    separate pieces.  An empty input gives an empty result.  Columns of these two names in
    `pieces` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity.tokens + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            nth = np.empty(len(ranked), np.int64)
            nth[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(lengths, minlength=len(seen))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), part, np.int32)), pa.array(nth)],
                                             [*names, "_part", "_nth"])

    # The numbers must not change when a lost task runs again, so they are written down.
    folder = new_folder(spark, "pieces")
    pieces.mapInArrow(number, with_fields(pieces.schema, "_part int, _nth long")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    per_part = numbered.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_packing(histogram, capacity, score)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = np.int64(1) << 40
        keys = plan["length"] * stride + plan["first"]
        for batch in batches:
            nth = batch.column("_nth").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * stride + nth, side="right") - 1
            sequence = plan["sequence"][at] + nth - plan["first"][at]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(plan["offset"][at])],
                                             [*names, "sequence_id", "offset"])

    ranked = numbered.join(bases, ["_part", "length"]).select(*names, (F.col("_nth") + F.col("_base")).alias("_nth"))
    return ranked.mapInArrow(place, with_fields(pieces.schema, "sequence_id long, offset long"))


def token_pieces(spark: SparkSession, docs: DataFrame, vocabulary: str, tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Documents as pieces of at most `tokens` tokens: doc_id, piece, start, length, ids_crc32.

    A document is its token ids (none for a null text) and `end_id`.  Longer documents are cut
    into full pieces; the first one takes the remainder.  ids_crc32 is the checksum of the ids
    as little-endian 32-bit integers, by which a written sequence can be verified.
    """
    with open(vocabulary, encoding="utf-8") as fh:
        definition = spark.sparkContext.broadcast(fh.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(definition.value)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(np.frombuffer(tool.encode(text or ""), np.uint32), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(spark, token_pieces(spark, docs, vocabulary or vocabulary_path()))
