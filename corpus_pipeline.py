"""Prepare a training corpus: drop toxic texts, keep one of each group of near copies, mix the sources, pack sequences.

Each stage takes the rows that the one before it kept, and all but the last return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import mixing, neardup, packing, queries, toxicity
from tallyhouse.session import new_run_dir

TOXIC_FROM = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that score under ``TOXIC_FROM``. A third of the labels stays out of training, for measuring."""
    model = toxicity.fit(docs.where(queries.fold(3) != 1), queries.table(spark, sf_dir, "labels"))
    return model.keep(docs, TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return neardup.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the documents under ``sf_dir``; each stage's rows are written before the next one reads them."""
    folder = new_run_dir(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
