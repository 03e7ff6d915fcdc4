"""Quality classifier: histogram gradient-boosted trees over statistics of the text.

The trees are fitted on a bounded sample of labelled texts, with every statistic
cut into a fixed number of bins, and flattened into arrays.  Scoring walks all
texts of a batch down all trees at once with numpy, where the texts are read;
there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.word_arrays import chunks, split_words, text_buffers, window_hashes

#: Most labelled texts that the trees are fitted on, drawn evenly by a hash of the id.
MAX_TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_CLASSES = {
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>{}[]@^~=_\\")),
    "stops": np.isin(_BYTES, list(b".!?")),
    "commas": np.isin(_BYTES, list(b",;:")),
    "digits": (_BYTES >= 48) & (_BYTES < 58),
    "capitals": (_BYTES >= 65) & (_BYTES < 91),
    "beyond_ascii": _BYTES >= 128,
    "lines": _BYTES == 10,
}


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; all 0 for a null or empty one."""
    parts = [_features(texts.slice(a, b - a)) for a, b in chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(_CLASSES) + 6))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _features(texts: pa.Array) -> np.ndarray:
    data, bounds = text_buffers(texts)
    words = split_words(texts, lower=True)
    rows, count = words.rows(), np.diff(words.bounds)
    sizes, some = np.diff(bounds), np.maximum(count, 1)

    def repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, owner))
        same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        return np.bincount(owner[order][1:][same], minlength=len(texts))

    at, grams = window_hashes(words, 3)
    lengths = words.end - words.start
    columns = [_per_text(flags[data], bounds) / np.maximum(sizes, 1) for flags in _CLASSES.values()]
    columns += [
        np.log1p(count),
        _per_text(lengths, words.bounds) / some,
        _per_text(lengths.astype(float) ** 2, words.bounds) / some,
        repeated(words.hash, rows) / some,
        repeated(grams, rows[at]) / some,
        _per_text(lengths == 1, words.bounds) / some,
    ]
    return np.stack(columns, axis=1)


class Trees(NamedTuple):
    """Complete binary trees: node i of a tree has children 2i + 1 and 2i + 2, its leaves come last."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15) -> Trees:
    """Boosted trees for logistic loss.  Without rows of both labels, every score is their mean (0.5 without any)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    total, found = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first) * width)[:, None] + np.arange(width)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for x in (slope, curve)]
            (g, h), (all_g, all_h) = sums, (x[:, :, -1:] for x in sums)
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            f, b = best // (bins - 1), best % (bins - 1)
            use = gain[np.arange(nodes), f, b] > 1e-6
            here = slice(first, first + nodes)
            feature[here], limit[here] = f, np.where(use, edges[b, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += value[leaf]
        found.append((feature, limit, value))
    return Trees(*(np.stack(x) for x in zip(*found, strict=True)), start)


def _feature_column():
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = text_features(texts)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))

    return features


def train_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> Trees:
    """Trees for the 0 or 1 in ``labels[label]``, fitted on at most ``MAX_TRAINING_ROWS`` labelled texts.

    Rows without an id or a label are left out.
    """
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(doc_id, F.col(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id).limit(MAX_TRAINING_ROWS)
    # The sample's size is bounded, so its ids can go to every executor.
    sample = docs.select(doc_id, F.col(text).alias("_text")).join(F.broadcast(chosen), doc_id)
    found = sample.select("_label", _feature_column()("_text").alias("_row")).toPandas()
    rows = np.stack(found["_row"]) if len(found) else np.zeros((0, len(_CLASSES) + 6))
    return fit_trees(rows, found["_label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is labelled 1, in column ``name`` (replaced if it exists).

    Null and empty texts are scored by their statistics, which are all 0.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(trees.score(text_features(texts)))

    return docs.withColumn(name, score(F.col(text)))
