"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is written as Parquet
below the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.language import UNKNOWN, learn_languages, predict_languages
from shoplake.llm.nearcopies import without_near_copies
from shoplake.llm.packing import pack, token_pieces
from shoplake.llm.qualityrules import with_quality
from shoplake.llm.repeats import without_repeats
from shoplake.llm.tokens import vocabulary_path
from shoplake.session import new_folder

#: Bytes by which a repeated passage is found; it is cut if it holds more than so many words.
#: Fifty-one words and the blanks between them have at least so many bytes.
PASSAGE, WORDS = 100, 50


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; texts without letters go.

    If no row names a language to learn from, every text with a letter stays.
    """
    model = learn_languages(docs)
    if not model[0]:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    own = {name: f"{name} of the document" for name in ("lang_pred", "score")}
    found = predict_languages(spark, docs.withColumnsRenamed(own), model)
    found = found.where(found["lang_pred"] != UNKNOWN).drop(*own)
    return found.withColumnsRenamed({new: name for name, new in own.items()}).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels."""
    return with_quality(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return without_near_copies(spark, docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of more than 50 words that they share."""
    return without_repeats(spark, docs, PASSAGE, WORDS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in the training sequences."""
    return pack(spark, token_pieces(spark, docs, vocabulary_path()))


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("near copies", one_of_each),
    ("repeated passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
