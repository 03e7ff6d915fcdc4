"""Every operator on nulls, empty tables, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import class_lm, decontamination, html_extraction, jaccard_join, quality_classifier, quality_rules, substring_dedup, token_counts, url_filters
from llm import bpe_codec
from llm.queries import SITE_RULES, tokenizer_file


def _benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


OPERATORS = {
    "passages": lambda spark, docs: decontamination.find_passages(docs, _benchmark(spark, [(1, "the cat the cat"), (None, "one"), (2, None), (2, "")])),
    "clean": lambda spark, docs: decontamination.decontaminate(docs, _benchmark(spark, [])),
    "near copies": lambda spark, docs: jaccard_join.near_copies(docs),
    "likelihood": lambda spark, docs: class_lm.score_texts(docs, *class_lm.train(docs)),
    "token ids": lambda spark, docs: bpe_codec.encode_documents(docs, tokenizer_file("byte_bpe_50k.json")),
    "repeats": lambda spark, docs: substring_dedup.remove_repeats(docs, 5),
    "token counts": lambda spark, docs: token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")),
    "rules": lambda spark, docs: quality_rules.reject_outliers(quality_rules.text_statistics(docs)),
    "classifier": lambda spark, docs: quality_classifier.score_quality(
        docs, quality_classifier.train_classifier(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    ),
    "pages": lambda spark, docs: html_extraction.extract_text(docs, html_extraction.train_extractor(docs, "doc_id", "text"), "text", "score"),
    "urls": lambda spark, docs: url_filters.filter_urls(docs, SITE_RULES, ["spam-farm"], "text"),
}
#: Operators that judge repeated rows once.
MERGING = {"passages"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd_docs, name):
    found = OPERATORS[name](spark, odd_docs).collect()
    assert len(found) == odd_docs.count() - 2 * (name in MERGING)
    assert OPERATORS[name](spark, odd_docs.where("false")).count() == 0


def test_pipeline_stages_keep_columns_of_odd_tables(spark, odd_docs, tmp_path):
    docs = odd_docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    _benchmark(spark, [(1, "nothing of this is in any document at all here now")]).write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).columns == docs.columns
            stage(spark, table, str(tmp_path)).collect()


def test_pipeline_keeps_one_text_of_repeated_rows(spark):
    long = [" ".join(f"{w}{i}" for i in range(60)) for w in "abcd"]
    rows = [(1, long[0]), (1, long[0]), (2, long[1]), (2, long[1] + " more"), (None, long[2]), (None, long[2]), (4, long[3]), (3, long[3]), (None, long[3]), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_copy(spark, docs, ""), "").collect()
    assert sorted((r.text.removesuffix(" more"), r.doc_id or 0) for r in kept) == [("", 5), ("", 5), (long[0], 1), (long[1], 2), (long[2], 0), (long[3], 3)]
