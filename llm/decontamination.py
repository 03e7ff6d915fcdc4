"""Benchmark decontamination by winnowing: find the benchmark passages that documents share.

Of every window of ten words the smallest hash of its five-word runs is kept as
a fingerprint, in documents and benchmark alike.  Equal windows have equal
fingerprints, so no shared window can be missed; documents' fingerprints that
the benchmark has too are extended to whole windows and compared word for word.
Benchmark items of fewer than ten words are one window each and are looked up
by all their words.

All of it is DataFrame and SQL work.  The benchmark's fingerprints are broadcast
while their measured number is below a bound, and joined by a shuffle beyond it.
Documents move only as counts and hits.
"""

from __future__ import annotations

from feedworks.session import materialize
from llm.text_columns import PLAIN_WORD, gram_hashes, lower_ascii, words_of
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
GRAM = 5
#: Most rows of the benchmark's tables that are sent to every executor: some 100 MB of short texts.
MAX_BROADCAST_ROWS = 500_000


def _fingerprints(grams: str) -> Column:
    """The smallest gram hash of each window."""
    picks = ", ".join(f"{grams}[i + {k}]" if k else f"{grams}[i]" for k in range(WINDOW - GRAM + 1))
    smallest = f"transform(sequence(0, size({grams}) - {WINDOW - GRAM + 1}), i -> least({picks}))"
    return F.expr(f"CASE WHEN size({grams}) > {WINDOW - GRAM} THEN {smallest} ELSE array() END")


def _bounded(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its counted rows are few enough."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def _benchmark_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Each distinct window's words, length and fingerprint, with the items that have it."""
    words = benchmark.select(F.col(item_id).alias("item"), words_of(lower_ascii(F.col(text)), PLAIN_WORD).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    windows = (
        words.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start") + 1, WINDOW).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("grams", gram_hashes("words", GRAM))
    )
    full = F.size("words") == WINDOW
    return windows.select(
        F.array_join("words", " ").alias("window"),
        F.size("words").alias("length"),
        F.when(full, F.array_min("grams")).otherwise(F.xxhash64(F.array_join("words", " "))).alias("fingerprint"),
        "items",
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark windows in each document: ``n_words``, ``n_hit`` and ``items``.

    A word counts as hit if any occurrence of a window covers it; ``items`` holds
    the ids of the items with such windows.  Returns one row for each distinct
    pair of id and text, with the id and ``text_hash``: repeated rows are judged
    once, a null text has no words, a null item id marks words but isn't listed,
    and an empty benchmark hits nothing.
    """
    windows = materialize(_benchmark_windows(benchmark, item_id, text), "benchmark-windows")
    short = [r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]  # 9 at most
    marks = _bounded(windows.select("fingerprint", "length").distinct())
    texts = _bounded(windows.select("window", "items"))

    read = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("text_hash"), words_of(lower_ascii(F.col(text)), PLAIN_WORD).alias("_words"))
    grams = read.withColumn("_grams", gram_hashes("_words", GRAM)).withColumn("_least", _fingerprints("_grams"))
    # A window is marked where the last place of its smallest gram is new: no more than six windows share a place, however often the gram comes again.
    new = f"x.i = 0 OR _least[greatest(x.i - 1, 0)] != x.h OR _grams[x.i + {WINDOW - GRAM}] = x.h"
    runs = f"filter(transform(_least, (h, i) -> struct(h, i, {WINDOW} AS n)), x -> {new})"
    whole = "transform(sequence(0, size(_words) - {n}), i -> struct(xxhash64(array_join(slice(_words, i + 1, {n}), ' ')) AS h, i, {n} AS n))"
    others = [f"CASE WHEN size(_words) >= {n} THEN {whole.format(n=n)} ELSE array() END" for n in sorted(short)]
    # One more mark without a hash keeps documents without any hit.
    marked = grams.select(
        "_id", "text_hash", "_words", F.explode(F.expr(f"concat(array(struct(NULL AS h, -1 AS i, 0 AS n)), {', '.join([runs, *others])})")).alias("_mark")
    ).select(
        "_id",
        "text_hash",
        F.when(F.col("_mark.i") < 0, F.size("_words")).alias("_size"),
        F.col("_mark.h").alias("fingerprint"),
        F.col("_mark.n").alias("length"),
        F.col("_mark.i").alias("_at"),
        F.slice("_words", F.greatest("_mark.i", F.lit(0)) + 1, 2 * WINDOW - GRAM).alias("_near"),
    )
    shared = marked.join(marks.withColumn("_shared", F.lit(True)), ["fingerprint", "length"], "left").where("_shared OR _at < 0")
    # The windows that can have this fingerprint begin here or up to five words on.
    steps = F.when(F.col("_at") < 0, F.array(F.lit(0))).when(F.col("length") < WINDOW, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(WINDOW - GRAM)))
    part = F.slice("_near", F.col("_step") + 1, F.col("length"))
    # Past the text's last window only fewer words are left, which could equal a shorter item.
    spans = shared.withColumn("_step", F.explode(steps)).where(F.size(part) == F.col("length")).select(
        "_id",
        "text_hash",
        "_size",
        (F.col("_at") + F.col("_step")).cast("long").alias("_from"),
        "length",
        F.array_join(part, " ").alias("window"),
    )
    hits = spans.join(texts, "window", "left").where("items IS NOT NULL OR _size IS NOT NULL")
    found = hits.groupBy("_id", "text_hash").agg(
        F.max("_size").cast("long").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("_from", (F.col("_from") + F.col("length")).alias("_to"))))).alias("_spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    union = (
        "aggregate(_spans, struct(0L AS past, 0L AS total), (a, x) -> struct(greatest(a.past, x._to) AS past,"
        " a.total + greatest(0L, x._to - greatest(a.past, x._from)) AS total), a -> a.total)"
    )
    return found.select(F.col("_id").alias(doc_id), "text_hash", "n_words", F.expr(union).alias("n_hit"), "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that share any window with the benchmark; all others stay as they are."""
    found = find_passages(docs, benchmark, doc_id, text=text).where("n_hit > 0")
    found = found.select(F.col(doc_id).alias("_found"), F.col("text_hash").alias("_hash"))
    return docs.join(found, F.col(doc_id).eqNullSafe(F.col("_found")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
