"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of every learned document are summed by Spark per language and n-gram bucket.  The
resulting matrix of log-probabilities has a fixed number of rows, so it is broadcast; texts are
scored in numpy, a slice of rows at a time.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import mix, text_slices, with_fields

#: Bytes of text per pass, each of which takes some hundred bytes in n-gram arrays.
PASS_BYTES = 500_000
BUCKETS = 1 << 15
SIZES = (1, 2, 3)
UNKNOWN = "und"
#: More distinct language names than this mean that the column holds something else.
MOST_LANGUAGES = 500


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every n-gram of letters in lower case; all else counts as one space."""
    lowered = [(t or "").lower() for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in lowered])
    codes = np.frombuffer(("  ".join(lowered) + "  ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes[~_letters()[codes]] = 32
    blank = codes == 32
    for size in SIZES:
        gram = np.full(len(codes) - size + 1, size, np.uint64)
        for i in range(size):
            gram = (gram << np.uint64(21)) ^ codes[i:len(codes) - size + 1 + i]
        # One blank may open or close an n-gram; two in a row carry nothing.
        use = ~blank[:len(gram)] if size == 1 else ~(blank[:len(gram)] & blank[1:len(gram) + 1])
        yield rows[:len(gram)][use], (mix(gram[use]) >> np.uint64(64 - 15)).astype(np.int64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all `docs`; bucket -1 counts documents.  Null languages are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, limit=PASS_BYTES):
            names, langs = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            part = np.zeros((len(names), BUCKETS + 1), np.int64)
            part[:, BUCKETS] = np.bincount(langs, minlength=len(names))
            for rows, buckets in ngrams(batch.column("text").to_pylist()):
                flat = np.bincount(langs[rows] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
                part[:, :BUCKETS] += flat.reshape(len(names), BUCKETS)
            for name, row in zip(names, part):
                totals[str(name)] = totals.get(str(name), 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(np.where(at == BUCKETS, -1, at).astype(np.int32)),
                 pa.array(row[at])], ["lang", "bucket", "n"])

    counts = docs.where("lang is not null").select("lang", "text").mapInArrow(run, "lang string, bucket int, n long")
    return counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """(languages, log-probabilities [BUCKETS + 1, languages]; the last row holds the priors)."""
    if docs.select("lang").distinct().limit(MOST_LANGUAGES + 1).count() > MOST_LANGUAGES:
        raise ValueError("the lang column holds too many distinct values to be languages")
    rows = count_ngrams(docs).collect()
    langs = sorted({r["lang"] for r in rows})
    counts = np.zeros((BUCKETS + 1, len(langs)))
    place = {name: i for i, name in enumerate(langs)}
    for r in rows:
        counts[r["bucket"], place[r["lang"]]] += r["n"]
    counts += smoothing
    grams = np.log(counts[:-1] / counts[:-1].sum(axis=0))
    return langs, np.vstack([grams, np.log(counts[-1] / counts[-1].sum())])


def predict_languages(spark: SparkSession, docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """`docs` with lang_pred and score, the posterior probability of that language.

    A text that is null or has no letter gets `und` and 0, as does every text if no language
    was learned.  Columns of these two names in `docs` are replaced.
    """
    langs = model[0]
    shared = spark.sparkContext.broadcast(model[1])
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in text_slices(batches, limit=PASS_BYTES):
            total = np.tile(table[-1], (batch.num_rows, 1))
            letters = np.zeros(batch.num_rows, np.int64)
            for size, (rows, buckets) in zip(SIZES, ngrams(batch.column("text").to_pylist())):
                if size == 1:
                    letters = np.bincount(rows, minlength=batch.num_rows)
                for k in range(len(langs)):
                    total[:, k] += np.bincount(rows, table[buckets, k], batch.num_rows)
            known = (letters > 0) & (len(langs) > 0)
            best = total.argmax(axis=1) if langs else np.zeros(batch.num_rows, int)
            score = np.zeros(batch.num_rows)
            if langs:
                score[known] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)[known]
            guess = [langs[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(guess, pa.string()), pa.array(score)],
                                             [*names, "lang_pred", "score"])

    return docs.mapInArrow(run, with_fields(docs.schema, "lang_pred string, score double"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning: crc32 of its id leaves `part`.  A null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return predict_languages(spark, docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
