"""What each of several filters removes, in every order in which they could be applied.

Documents are counted by the set of filters that they fail.  The states of a cleaning run are the
subsets of filters applied so far, and an edge applies one more.  Counting the orders that reach
and leave each state, forwards and backwards over this lattice, gives the weight of every edge in
the Shapley value of its filter; the steps of a single order are read from the same edges.
"""

from __future__ import annotations

import hashlib
import itertools
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import text_slices, with_fields
from shoplake.session import new_folder

FILTERS = "ABCDE"
NOT_UPPER = bytes(set(range(256)) - set(string.ascii_uppercase.encode()))
SYMBOLS = b"#$%&*|"


def orders_through(n: int) -> dict[tuple[int, int], int]:
    """(state, filter) -> number of the n! orders that apply this filter in this state.

    A state is the bit set of filters applied before.
    """
    full = (1 << n) - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(n) if state >> f & 1)
        back = full ^ state
        leave[back] = sum(leave[back | 1 << f] for f in range(n) if not back >> f & 1)
    return {(state, f): reach[state] * leave[state | 1 << f]
            for state in range(full) for f in range(n) if not state >> f & 1}


def audit_steps(failed: np.ndarray, counts: np.ndarray, n: int) -> Iterator[tuple[tuple[int, ...], int, list[int]]]:
    """(order, step, figures) for every order of `n` filters, from counts[:, i] of documents failing the set failed[i].

    The figures are those of `audit_filters`, in its order.
    """
    total = lambda use: counts[:, use].sum(axis=1)
    edges = orders_through(n)
    removed = {(state, f): total((failed >> f & 1 == 1) & (failed & state == 0)) for state, f in edges}
    left = [int(total(failed & state == 0)[0]) for state in range(1 << n)]
    fails = [int(total(failed >> f & 1 == 1)[0]) for f in range(n)]
    alone = [int(total(failed == 1 << f)[0]) for f in range(n)]
    shapley = [sum(ways * int(removed[edge][0]) for edge, ways in edges.items() if edge[1] == f) for f in range(n)]
    for order in itertools.permutations(range(n)):
        state = 0
        for step, f in enumerate(order, 1):
            gone, *lost = removed[state, f].tolist()
            state |= 1 << f
            yield order, step, [left[state], gone, fails[f] - gone, alone[f], *lost, shapley[f]]


def audit_filters(failures: DataFrame, names: Sequence[str], weights: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters (their `names` joined) and step, zeros included.

    `failures` has `part`, `failed` (bit i is set if the document fails filter i of `names`), `n`
    (how many such documents) and further counts named in `weights`.  Counts within the part:
    kept after the step, removed in it, redundant (fail its filter but were gone before),
    unique_fails (fail no other filter), `<weight>_lost` of those removed, and shapley, what its
    filter removes summed over all orders.  A NULL part is a part.  No rows give no rows.
    """
    figures = ["kept", "removed", "redundant", "unique_fails", *(f"{w}_lost" for w in weights), "shapley"]
    columns = ["failed", "n", *weights]
    sets = failures.groupBy("part", F.col("failed").cast("long").alias("failed")).agg(*[F.sum(c).cast("long").alias(c) for c in columns[1:]])
    parts = sets.groupBy("part").agg(F.collect_list(F.struct(*columns)).alias("sets"))  # at most one per set of filters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column("part"), batch.column("sets").to_pylist()):
                table = np.array([[s[c] for c in columns] for s in found], np.int64).T
                orders, steps, rows = zip(*audit_steps(table[0], table[1:], len(names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(steps), part.type), pa.array(["".join(names[i] for i in o) for o in orders]),
                     pa.array(steps, pa.int32()), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                    ["part", "filter_order", "step", *figures])

    schema = with_fields(parts.select("part").schema, "filter_order string, step int, " + ", ".join(f"{c} long" for c in figures))
    return parts.mapInArrow(run, schema)


def text_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, digest) per row of `docs` (doc_id, text, lang).

    Filters on the text alone: A under 200 words, B fewer than half of the words distinct, C over
    3 % of the characters are capitals A-Z, D any of the characters #$%&*|.  Words are separated by
    ASCII white space.  A null text is empty; a null lang is the part with the empty name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            failed, digests = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                text = text or b""
                words = text.split()
                characters = int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
                failed.append((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words))
                              + 4 * (100 * len(text.translate(None, NOT_UPPER)) > 3 * characters)
                              + 8 * (len(text.translate(None, SYMBOLS)) < len(text)))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                                             ["doc_id", "part", "failed", "digest"])

    part = F.coalesce("lang", F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), "text", part).mapInArrow(run, "doc_id long, part string, failed int, digest binary")


def filter_audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of the text filters and of E, a text that a smaller doc_id has too, per language.

    `labels` (doc_id, quality, toxic) says which documents are good and which toxic; an id with
    several labels counts as either if any row says so.  Of rows that repeat a doc_id with its
    text, one passes E; a null doc_id ranks last.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = text_failures(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies are counted before they meet, so a text that many documents share is a few rows.
    alike = ["digest", "part", "failed", "good", "toxic"]
    folder = new_folder(spark, "text-copies")
    (facts.groupBy(*alike).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("id"), F.count("*").alias("n"))
     .write.parquet(folder))
    copies = spark.read.parquet(folder)
    # Count every document as a repeat, then move the first one of each text over.
    repeat = F.col("failed") + (1 << FILTERS.index("E"))
    first = copies.groupBy("digest").agg(F.min(F.struct("id", *alike[1:])).alias("doc")).select("doc.*")
    counts = copies.select("part", repeat.alias("failed"), "good", "toxic", "n").union(
        first.select("part", repeat.alias("failed"), "good", "toxic", F.lit(-1))).union(
        first.select("part", "failed", "good", "toxic", F.lit(1)))
    return audit_filters(counts.withColumns({c: F.col(c) * F.col("n") for c in ("good", "toxic")}), FILTERS, ("good", "toxic"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit over all documents and their labels."""
    return filter_audit(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
