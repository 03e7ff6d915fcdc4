"""Substring dedup by level-wise doubling: remove passages whose words also stand elsewhere.

A window of words can only repeat if the shorter windows within it do.  The
first level looks at windows of half the length or less, and only at those with
the smallest hash of their surroundings: equal long windows choose the same
ones, so none is missed.  Windows around those found twice are extended to
twice the length and looked for again, until the wanted length is reached or
no candidate survives.

What moves between tasks is one hash and place for each candidate.  A task
reports a window that it holds many times as known to repeat, so a passage that
a third of all texts share puts no more than one row a batch under its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.summaries import join_groups
from llm.word_arrays import Words, chunks, mix, split_words, spread, window_hashes

_FOUND = "window long, _text_hash long, place int, times int"
#: The first level's windows are about this long.
_FIRST_LENGTH = 20


def level_lengths(window: int) -> list[int]:
    """Window lengths from the first level to ``window``, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > _FIRST_LENGTH:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each value and the ``width - 1`` after it, where they exist."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.concatenate([pick(out[:-step], out[step:]), out[-step:]]) if step < len(out) else out
        done += step
    return out


def _anchors(words: Words, first: int, second: int) -> np.ndarray:
    """Starts of the windows of ``first`` words with the smallest hash within some window of ``second``."""
    count, width = len(words.hash), second - first + 1
    at, hashes = window_hashes(words, first)
    grams = np.zeros(count, np.uint64)
    grams[at] = hashes
    whole = window_hashes(words, second)[0]
    least = np.zeros(count, np.uint64)
    least[whole] = _sliding(grams, width, np.minimum)[whole]
    reach = _sliding(least[::-1], width, np.maximum)[::-1]
    return np.flatnonzero((grams == reach) & (grams > 0))


def _found(hashes: np.ndarray, texts: np.ndarray, places: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    """Rows for one batch: a window's first place carries its hash; further ones are known to repeat."""
    _, first, back, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    times = np.where((counts[back] > 1) | known, 2, 1).astype(np.int32)
    later = np.ones(len(hashes), bool)
    later[first] = False
    keys = np.where(later, mix(texts ^ mix(places.astype(np.uint64) + np.uint64(1))), hashes)
    columns = [keys.view(np.int64), texts.view(np.int64), places.astype(np.int32), times]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "_text_hash", "place", "times"])


def _first_level(text: str, first: int, second: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column("_text_hash").to_numpy(zero_copy_only=False).view(np.uint64), batch.column(text)
            parts = []
            for a, b in chunks(texts):
                words = split_words(texts.slice(a, b - a))
                at = _anchors(words, first, second) if second > first else window_hashes(words, first)[0]
                hashes = np.zeros(len(words.hash), np.uint64)
                every, found = window_hashes(words, first)
                hashes[every] = found
                rows = np.searchsorted(words.bounds, at, "right") - 1
                parts.append((hashes[at], keys[a:b][rows], at - words.bounds[rows]))
            if parts:
                hashes, owners, places = map(np.concatenate, zip(*parts, strict=True))
                yield _found(hashes, owners, places, np.zeros(len(hashes), bool))

    return scan


def _next_level(text: str, length: int, second: int, anchored: bool):
    """Windows of ``second`` words that hold repeated windows of ``length``: any anchor, or both ends."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_text_hash").to_numpy(zero_copy_only=False).view(np.uint64)
            _, one, back, copies = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            single = np.sort(one)  # equal texts have equal windows: one of them speaks for all
            batch, keys, copied = batch.take(pa.array(single)), keys[single], copies[back[single]] > 1
            texts, starts = batch.column(text), batch.column("_places")
            parts = []
            for a, b in chunks(texts):
                words = split_words(texts.slice(a, b - a))
                marked = np.zeros(len(words.hash) + 1, bool)
                marked[_absolute(starts.slice(a, b - a), words)] = True
                at, hashes = window_hashes(words, second)
                if anchored:
                    sums = np.concatenate([[0], np.cumsum(marked)])
                    live = sums[at + second - length + 1] > sums[at]
                else:
                    live = marked[at] & marked[at + second - length]
                at, hashes = at[live], hashes[live]
                rows = np.searchsorted(words.bounds, at, "right") - 1
                parts.append((hashes, keys[a:b][rows], at - words.bounds[rows], copied[a:b][rows]))
            if parts:
                yield _found(*map(np.concatenate, zip(*parts, strict=True)))

    return scan


def _absolute(places: pa.Array, words: Words) -> np.ndarray:
    """Places within each text as places among all words."""
    counts = np.diff(places.offsets.to_numpy()) if len(places) else np.zeros(0, np.int64)
    return places.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], counts)


def _repeated(found: DataFrame) -> DataFrame:
    """For each text, the places of its windows that were found more than once in all."""
    times = F.sum("times").over(Window.partitionBy("window"))
    repeated = found.withColumn("times", times).where("times > 1")
    return repeated.groupBy("_text_hash").agg(F.collect_set("place").alias("_places"))


def _remover(window: int):
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            places = places.fill_null([])
            parts = [_remove_run(texts.slice(a, b - a), places.slice(a, b - a), window) for a, b in chunks(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}))

    return remove


def _remove_run(texts: pa.Array, places: pa.Array, window: int) -> pa.Array:
    words = split_words(texts)
    count = len(words.hash)
    change = np.zeros(count + window + 1, np.int64)
    starts = _absolute(places, words)
    change[starts] += 1
    change[starts + window] -= 1
    keep = np.cumsum(change)[:count] == 0
    sums = np.concatenate([[0], np.cumsum(keep)])
    kept_words = np.diff(sums[words.bounds])
    # Each kept word with a space after it; the last word of a text without.
    start, length = words.start[keep], words.end[keep] - words.start[keep] + 1
    last = np.cumsum(kept_words)[kept_words > 0] - 1
    length[last] -= 1
    ends = np.cumsum(length)
    data = np.append(words.data, np.uint8(32))[np.minimum(spread(start, length), len(words.data))]
    spaces = np.delete(ends, last) - 1
    data[spaces] = 32
    offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept_words)])].astype(np.int32)
    kept = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])
    n_words = np.diff(words.bounds)
    return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_words - kept_words), kept], ["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    A word goes if a run of ``window`` words that covers it also starts at any
    other place, in the same text or another; every copy goes, as judged on the
    input.  ``kept`` joins the remaining words by one space.  Words are runs
    without white space.  Null and empty texts have none and keep empty text;
    repeated rows are copies of each other.  Input columns of the added names
    are replaced.
    """
    keyed = docs.drop("n_words", "n_removed", "kept").withColumn("_text_hash", F.xxhash64(text))
    lengths = level_lengths(window)
    first = _first_level(text, lengths[0], lengths[min(1, len(lengths) - 1)])
    found = _repeated(keyed.select("_text_hash", text).mapInArrow(first, _FOUND))
    for level, (length, second) in enumerate(zip(lengths, lengths[1:], strict=False)):
        # Whole rows join here as they do below, so Spark moves the texts once for all levels.
        found = _repeated(join_groups(keyed, found, "_text_hash").mapInArrow(_next_level(text, length, second, level == 0), _FOUND))
    judged = join_groups(keyed, found, "_text_hash", "left").withColumn("_cut", _remover(window)(F.col(text), F.col("_places")))
    names = ["n_words", "n_removed", "kept"]
    return judged.withColumns({n: F.col(f"_cut.{n}") for n in names}).drop("_cut", "_places", "_text_hash")
