"""The operators applied to whole tables under a folder, each returning a digest of its real output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyhouse.llm import decontaminate, hmm, mixing, neardup, neighbours, packing, search, token_store, toxicity, warc
from tallyhouse.llm.files import work_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names; every machine has it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    rows = mixing.repetitions(table(spark, root, "documents"))
    return rows.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in a compressed token store, as read back from it."""
    folder = work_folder(spark, "token-store")
    token_store.write_store(table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    rows = token_store.read_store(spark, folder)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    rows = packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return rows.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Payload size, digest and record type of every page, as read back from the archives written for it."""
    records = warc.read_archives(warc.write_archives(table(spark, root, "pages"), work_folder(spark, "archives")))

    def page(name: str):
        return F.try_to_number(F.substring_index(name, ":", -1), F.lit("S9999999999999999999")).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def fold(of: int):
    """A document's fold for holding rows out, from its id alone; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of)), F.lit(0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the labels of a third of them are held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(fold(3) != 1), table(spark, root, "labels"))
    return model.score(docs).select("key.doc_id", "score").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document; a fifth of them are held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text", (fold(5) != 1).alias("train"))
    return hmm.score(docs).withColumn("held_out", fold(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    found = neardup.group_documents(table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.search(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of passages of test items, and of which."""
    found = decontaminate.find(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each test item best."""
    return search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
