"""Ready-to-run queries over a folder of Parquet tables: ``query(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import table_path
from llm import bpe_codec, class_lm, decontamination, html_extraction, jaccard_join, nearest_neighbours, quality_classifier, quality_rules, substring_dedup, token_alignment, token_counts, url_filters

#: Texts longer than this many tokens don't fit the model's window.
TOKEN_LIMIT = 2048
#: (host, path, verdict) of the crawl's own site rules.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(table_path(base_dir, name))
    return table.select(*columns) if columns else table


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds by the id's text; a null id is in none of them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(-1))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark windows, and which items those are from."""
    docs, benchmark = _table(spark, base_dir, "documents", "doc_id", "text"), _table(spark, base_dir, "benchmark", "item_id", "text")
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return decontamination.find_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, base_dir, "pages", "page_id", "url", "html")
    texts = html_extraction.extract_text(pages, html_extraction.train_extractor(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near copies and how many documents it is linked to."""
    return jaccard_join.near_copies(_table(spark, base_dir, "documents", "doc_id", "text")).select("doc_id", "class_id", "n_links")


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a class model trained on four fifths of them."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text").withColumn("held_out", _fold() == 1)
    model, counts = class_lm.train(docs.where("NOT held_out"))
    scored = class_lm.score_texts(docs, model, counts).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    coded = bpe_codec.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the text without them."""
    cut = substring_dedup.remove_repeats(_table(spark, base_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds the model's window."""
    docs = token_counts.count_tokens(_table(spark, base_dir, "documents", "doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether rules and outlier test keep it."""
    rows = quality_rules.text_statistics(_table(spark, base_dir, "documents", "doc_id", "lang", "source", "text")).drop("text")
    return quality_rules.reject_outliers(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the labels is held out by id."""
    docs, labels = _table(spark, base_dir, "documents", "doc_id", "text"), _table(spark, base_dir, "labels", "doc_id", "quality")
    trees = quality_classifier.train_classifier(docs, labels.where(_fold() != 0))
    scored = quality_classifier.score_quality(docs, trees)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether site rules or spam patterns allow or block every page's URL."""
    pages = _table(spark, base_dir, "pages", "page_id", "url")
    return url_filters.filter_urls(pages, SITE_RULES, list(url_filters.SPAM_PATTERNS)).select("page_id", "host", "path", "rule", "verdict", "pattern")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def token_alignment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligned = token_alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json"), file.read())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
