"""A quality score for documents: ridge regression on random Fourier features.

Statistics of the whole text are standardised and mapped to random cosines, whose inner products
approximate a Gaussian kernel.  Every partition of labelled rows sums its part of the normal
equations; their size is fixed, so the driver adds and solves them.  Isotonic regression on a
separate fifth of the labels turns the raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.language import held_out
from shoplake.llm.nearcopies import multisets, word_runs
from shoplake.llm.textbuffers import buffers, text_slices, with_fields
from shoplake.session import new_folder

#: Random cosines, kernel width in standard deviations, ridge strength per labelled row.
COSINES, WIDTH, RIDGE = 200, 2.5, 1e-4
#: Tasks that sum the normal equations, and steps of the calibration curve.
SUMMING_TASKS, STEPS = 16, 1000
_ALL = np.arange(256)
_CLASSES = {
    "space": np.isin(_ALL, [9, 10, 11, 12, 13, 32]), "line": _ALL == 10, "digit": (_ALL >= 48) & (_ALL < 58),
    "upper": (_ALL >= 65) & (_ALL < 91), "stop": np.isin(_ALL, [*b".,;:!?"]), "sign": np.isin(_ALL, [*b"#*$%&|<>{}[]\\^~=_+@/"]),
    "other": _ALL >= 128,
}
STATISTICS = (*_CLASSES, "length", "word_length", "repeated_runs", "echoes", "distinct")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text, all between 0 and about 1; zeros for an empty text."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    out = np.zeros((n, len(STATISTICS)))
    row = np.repeat(np.arange(n), np.diff(offsets))
    for k, member in enumerate(_CLASSES.values()):
        out[:, k] = np.sqrt(np.bincount(row, member[data], n) / size)
    rows, words = word_runs(data, offsets, 1)
    count = np.maximum(np.bincount(rows, minlength=n), 1)
    echo = np.r_[False, (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])] if len(words) else np.zeros(0, bool)
    run_rows, _, times = multisets(*word_runs(data, offsets))
    runs = np.maximum(np.bincount(run_rows, times, n), 1)
    out[:, -5] = np.log1p(np.diff(offsets)) / 15
    out[:, -4] = np.minimum(size * (1 - out[:, 0] ** 2) / count, 30) / 30
    out[:, -3] = np.sqrt(np.bincount(run_rows, times * (times > 1), n) / runs)
    out[:, -2] = np.sqrt(np.bincount(rows, echo, n) / count)
    out[:, -1] = np.bincount(multisets(rows, words)[0], minlength=n) / count**0.9
    return out


@dataclass
class Scorer:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray | None = None  # calibrated value for each step of the raw one

    def cosines(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(11)
        axes, shift = rng.standard_normal((x.shape[1], COSINES)) / WIDTH, rng.uniform(0, 2 * np.pi, COSINES)
        z = np.clip((x - self.mean) / self.scale, -5, 5)
        return np.column_stack([np.sqrt(2 / COSINES) * np.cos(z @ axes + shift), np.ones(len(x))])

    def steps(self, x: np.ndarray) -> np.ndarray:
        return np.clip((self.cosines(x) @ self.weights + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(np.int64)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[:] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks]) if blocks else np.zeros(0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def learn_quality(spark: SparkSession, labelled: DataFrame) -> Scorer | None:
    """A scorer from rows with statistics, quality (0 or 1) and `calibrates`; None without labels."""
    labelled = labelled.where("quality in (0, 1)").repartition(SUMMING_TASKS)
    fitted = labelled.where("not calibrates")
    parts = [F.struct(F.mean(F.col("statistics")[i]), F.stddev_pop(F.col("statistics")[i])) for i in range(len(STATISTICS))]
    moments = fitted.agg(*parts).first()
    if moments[0][0] is None:
        return None
    scorer = Scorer(np.array([m[0] for m in moments]), np.array([max(m[1], 1e-3) for m in moments]), np.zeros(COSINES + 1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            z = scorer.cosines(_matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = fitted.select("statistics", "quality").mapInArrow(add_up, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]) for r in sums).reshape(COSINES + 1, COSINES + 2)
    ridge = np.eye(COSINES + 1) * RIDGE * total[-1, -2]
    scorer.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(scorer.steps(_matrix(batch))), batch.column("quality")], ["step", "quality"])

    curve = labelled.where("calibrates").select("statistics", F.col("quality").cast("int").alias("quality")).mapInArrow(
        count, "step long, quality int").groupBy("step").agg(F.avg("quality").alias("good"), F.count("*").alias("n")).orderBy("step").collect()
    if curve:
        level = isotonic(np.array([r["good"] for r in curve]), np.array([float(r["n"]) for r in curve]))
        # Between and beyond the calibrated steps the curve is linear, and never quite 0 or 1.
        scorer.levels = np.interp(np.arange(STEPS), [r["step"] for r in curve], level) * 0.998 + np.arange(STEPS) / STEPS * 0.002
    else:
        scorer.levels = np.arange(STEPS) / STEPS
    return scorer


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of `docs`; a null text counts as empty.

    Labels of documents whose id's crc32 is a multiple of 5 are not learned from.  Without any label
    the score is 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = statistics(*buffers(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    folder, source = new_folder(spark, "statistics"), docs.select("doc_id", "text")
    source.mapInArrow(measure, with_fields(source.drop("text").schema, "statistics array<double>")).write.parquet(folder)
    measured = spark.read.parquet(folder).withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    scorer = learn_quality(spark, measured.where("not held_out").join(labels.select("doc_id", "quality"), "doc_id").select(
        "statistics", "quality", held_out(F.col("doc_id"), 5, 4).alias("calibrates")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = scorer.levels[scorer.steps(_matrix(batch))] if scorer else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(value),
                                              pa.array((value >= least).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return measured.mapInArrow(score, with_fields(measured.drop("statistics").schema, "score double, predicted int"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
