"""Runs of words that repeat with one period, found by minimizers at several scales.

In a run of period q, windows q words apart hold the same words, so their minima are equal and
q apart.  For each scale of periods, pairs of neighbouring equal minima give candidate periods,
which are extended as far as words that far apart agree.  Periods too short for a scale are
found by comparing all words with those at each short distance.  All texts of a slice are
searched together in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import PrefixHash, buffers, sliding_min, text_slices

#: A run has so many words, and so many periods, at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods from here on are found by minimizers.
SCALED = 12
_HIGHEST = np.uint64(2**64 - 1)


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the smallest of some window of `width` neighbours."""
    if len(values) < width:
        return np.arange(len(values))
    low = sliding_min(values, width)
    edge = np.full(width - 1, _HIGHEST)
    return np.flatnonzero(~sliding_min(np.concatenate([edge, ~low, edge]), width) == values)


def _common(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """Number of equal words from places a and b on, forwards (step 1) or before them (step -1)."""
    low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        else:
            same = hashes.of(a - middle, a) == hashes.of(b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _at_distance(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """(start, length, lag) of all stretches of `least` words or more that agree with those `lag` before."""
    breaks = np.r_[-1, np.flatnonzero(words[lag:] != words[:-lag]), max(len(words) - lag, 0)]
    length = np.diff(breaks) - 1 + lag
    use = length >= max(least, lag + 1)
    return np.column_stack([breaks[:-1][use] + 1, length[use], np.full(use.sum(), lag)])


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, in order of start and period.

    `words` holds one code per word; texts lie one after another, and each of the `sizes` counts
    its words and one code of its own behind them, so that no run passes from text to text.
    """
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(SCALED, int(sizes.max(initial=0)) // LEAST_PERIODS + 1)):
        found.append(_at_distance(words, lag, max(LEAST_WORDS, LEAST_PERIODS * lag)))

    hashes = PrefixHash(words) if sizes.max(initial=0) > LEAST_PERIODS * SCALED else None
    low = SCALED
    while sizes.max(initial=0) > LEAST_PERIODS * low:
        # Periods from low to high - 1.  Grams as long as the longest period recur only a whole period later,
        # and two windows one period apart fit into three times the shortest period.
        high = low * 3 // 2
        gram = high - 1
        places = np.flatnonzero(np.repeat(sizes > LEAST_PERIODS * low, sizes))
        places = places[places + gram <= len(words)]
        grams = hashes.of(places, places + gram)
        chosen = _minima(grams, 2 * low - gram + 1)
        order = chosen[np.argsort(grams[chosen], kind="stable")]
        one, two = places[order[:-1]], places[order[1:]]
        seed = (grams[order[:-1]] == grams[order[1:]]) & (two - one >= low) & (two - one < high)
        one, two = one[seed], two[seed]
        ahead = _common(hashes, one, two, len(words) - two, 1)
        behind = _common(hashes, one, two, one, -1)
        lag = two - one
        runs = np.column_stack([one - behind, behind + ahead + lag, lag])[behind + ahead + lag >= np.maximum(LEAST_WORDS, LEAST_PERIODS * lag)]
        found.append(_checked(words, np.unique(runs, axis=0)))
        low = high
    runs = np.concatenate(found)
    # A run also agrees at multiples of its period; only the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _checked(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """`runs` as they are if all their words agree; where hashes misled, that distance is compared in full."""
    for start, length, lag in runs.tolist():
        if not np.array_equal(words[start:start + length - lag], words[start + lag:start + length]):
            exact = [_at_distance(words, int(n), max(LEAST_WORDS, LEAST_PERIODS * int(n))) for n in np.unique(runs[:, 2])]
            return np.concatenate(exact)
    return runs


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) per row of `docs` (doc_id, text): its periodic runs and the text without repeats.

    Words are separated by ASCII white space.  A run is a longest stretch of at least 24 words and
    three periods in which words one period apart are identical; `runs` lists start, length and
    period of each by start, then period.  Of every run only the first period stays; where runs
    overlap, a word goes if any of them drops it.  `text` has the remaining words, joined by one
    blank.  A null or empty text has no runs and gives an empty text.  Repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = buffers(batch.column("text"))
            texts = [data[a:b].tobytes().split() for a, b in zip(offsets, offsets[1:])]
            sizes = np.array([len(t) + 1 for t in texts], np.int64)
            ends = np.cumsum(sizes)
            code = defaultdict(count(len(texts)).__next__)
            words = np.empty(ends[-1], np.int64)
            for i, (text, end) in enumerate(zip(texts, ends.tolist())):
                words[end - len(text) - 1:end - 1] = np.fromiter(map(code.__getitem__, text), np.int64, len(text))
                words[end - 1] = i
            runs = periodic_runs(words, sizes)
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(cover) == 0
            for i in np.unique(owner).tolist():
                begin = ends[i] - sizes[i]
                texts[i] = compress(texts[i], keep[begin:ends[i] - 1].tolist())
            runs[:, 0] -= (ends - sizes)[owner]
            bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, spans),
                 pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: number of runs, the run with the most periods, and digests of all runs and of the text left.

    Ties go to the smallest start, then period.  exponent_milli is the number of periods in
    thousandths, cut off.  runs_sha256 is taken over a line `start,length,period` per run.
    Without a run, the four columns of the strongest are NULL.
    """
    # Runs come in order of start and period, so only a greater number of periods takes the lead.
    stronger = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), stronger))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
