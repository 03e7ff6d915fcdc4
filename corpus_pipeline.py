"""The document pipeline: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a table; its result is
written as Parquet and read back as the next stage's input, so a lost executor
or a stopped run costs one stage at most.  All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import materialize, materialize_only, table_path
from llm import bpe_codec, decontamination, jaccard_join, quality_rules, substring_dedup
from llm.queries import tokenizer_file


def keep_sound_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that break a fixed rule or are outliers of their language and source."""
    judged = lambda: quality_rules.reject_outliers(quality_rules.text_statistics(docs))
    return materialize_only(lambda: judged().where("kept").select(*docs.columns), "sound-texts")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that stand more than once out of all texts; other texts stay as they are."""
    cut = substring_dedup.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumns({"text": text, "n_chars": size}).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every remaining text, packed as little-endian unsigned 32-bit integers."""
    return bpe_codec.encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
