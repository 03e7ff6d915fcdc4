"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the whole text.  Where a token of each ends at the same byte
and both next tokens begin with a space, the text is split into windows.  A
window's alignment depends on its token ids alone, so it is worked out once for
each pair of id tuples and looked up wherever the same words come again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from feedworks.session import materialize
from llm.word_arrays import HashTable, chunks, hash_spans, mix, spread, text_buffers

#: White space, and the last bytes of white space beyond ASCII.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
#: Longer stretches and windows are too rare to be looked up.
_LONGEST_KEY = 256
_MEMORY = 100_000
_COUNTS = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
_LINK = StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("times", LongType())])
_COLUMNS = StructType([*_COUNTS, StructField("groups", StringType()), StructField("links", ArrayType(_LINK))])


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Vocabulary:
    """Token ids of many texts; every stretch between spaces is encoded once and then looked up."""

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._start = np.cumsum(self.length) - self.length
        self.spaced = np.fromiter((t[:1] == b" " for t in tokens), bool, len(tokens))
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids, self._first = HashTable(2 * _MEMORY), np.zeros(0, np.int64), np.zeros(1, np.int64)
        self._right = np.zeros(0, bool)

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all stretches, how many each has, and whether their bytes are the stretch's.

        ``keys`` are the distinct hashes of the stretches, a place of each, and the hash of each stretch.
        """
        if len(self._right) > _MEMORY:
            self._forget()
        distinct, one, back = keys
        known, at = self._known.find(distinct)
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            stretches = [raw[a:b] for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist(), strict=True)]
            found = self._encode([s.decode("utf-8", "replace") for s in stretches])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
            joined = self._data[spread(self._start[ids], self.length[ids])].tobytes()
            ends = np.concatenate([[0], np.cumsum(self.length[ids])])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
            right = np.fromiter((joined[a:b] == s for a, b, s in zip(ends, ends[1:], stretches, strict=False)), bool, len(found))
            at[new] = np.arange(len(new)) + len(self._right)
            self._ids, self._right = np.concatenate([self._ids, ids]), np.concatenate([self._right, right])
            self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(sizes)])
            self._known.add(distinct[new], at[new])
        at = at[back]
        sizes = self._first[at + 1] - self._first[at]
        return self._ids[spread(self._first[at], sizes)], sizes, self._right[at]


#: How byte-level tokenizers cut a text before they merge bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_vocabulary(tokenizer_json: str) -> _Vocabulary:
    from tiktoken import Encoding

    file, byte = json.loads(tokenizer_json), _byte_of_letter()
    tokens = sorted(file["model"]["vocab"], key=file["model"]["vocab"].get)
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in file["model"]["merges"]]
    if file["normalizer"] or file["pre_tokenizer"]["type"] != "ByteLevel" or tokens[256 : 256 + len(merged)] != merged:
        raise ValueError("not a byte-level tokenizer whose ids follow its merges")
    special = {t["content"] for t in file["added_tokens"]}
    data = [t.encode() if t in special else bytes(byte[c] for c in t) for t in tokens]
    ranks = {d: i for i, (t, d) in enumerate(zip(tokens, data, strict=True)) if t not in special}
    encode = Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return _Vocabulary(data, lambda texts: [encode(t) for t in texts])


def _piece_vocabulary(model: bytes) -> _Vocabulary:
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in range(len(pieces)) for p in [pieces.id_to_piece(i)]]
    if any(b" " in t.lstrip(b" ") for t in tokens):
        raise ValueError("a piece holds a space after other characters, so texts can't be cut before spaces")
    # The tokenizer adds the space that every stretch begins with.
    return _Vocabulary(tokens, lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1))


class _Aligned(NamedTuple):
    """Alignments of many windows: window w has the pairs from ``first[w]`` to ``first[w + 1]``."""

    groups: np.ndarray  # how many groups each window has
    links: np.ndarray  # how many pairs of tokens share a group
    written: list[str]  # the groups as text
    first: np.ndarray
    pairs: np.ndarray  # distinct linked id pairs, the first id in the upper half
    times: np.ndarray  # how often each pair is linked in its window

    def join(self, other: _Aligned) -> _Aligned:
        arrays = [np.concatenate([x, y]) for x, y in ((self.groups, other.groups), (self.links, other.links))]
        first = np.concatenate([self.first, self.first[-1] + other.first[1:]])
        return _Aligned(*arrays, self.written + other.written, first, np.concatenate([self.pairs, other.pairs]), np.concatenate([self.times, other.times]))


_NONE = _Aligned(np.zeros(0, np.int64), np.zeros(0, np.int64), [], np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _align(a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray, first: _Vocabulary, second: _Vocabulary) -> _Aligned:
    """Aligns windows given end to end, by the bytes at which tokens of both end."""
    count = len(sizes_a)
    _, x, y = np.intersect1d(np.cumsum(first.length[a]), np.cumsum(second.length[b]), assume_unique=True, return_indices=True)
    ours, theirs = np.diff(x, prepend=-1), np.diff(y, prepend=-1)
    start_a, start_b = x + 1 - ours, y + 1 - theirs
    window = np.searchsorted(np.cumsum(sizes_a), x, "right")
    groups = np.bincount(window, minlength=count)
    links = np.bincount(window, ours * theirs, count).astype(np.int64)

    # Every token of a group with every other: the pair's places follow from its number within the group.
    size = ours * theirs
    group = np.repeat(np.arange(len(x)), size)
    nth = spread(np.zeros(len(x), np.int64), size)
    pairs = a[start_a[group] + nth // theirs[group]] << 32 | b[start_b[group] + nth % theirs[group]]
    owner = window[group]
    order = np.lexsort((pairs, owner))
    pairs, owner = pairs[order], owner[order]
    new = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(pairs, prepend=-1).astype(bool))
    times = np.diff(np.append(new, len(pairs)))

    # Ids in writing order, each with the mark that follows it.
    ids = np.concatenate([a, b]).tolist()
    marks = np.full(len(ids), ",")
    marks[x], marks[len(a) + y] = "|", ";"
    side = np.concatenate([np.searchsorted(x, np.arange(len(a))) * 2, np.searchsorted(y, np.arange(len(b))) * 2 + 1])
    text, marks = np.argsort(side, kind="stable").tolist(), marks.tolist()
    words = [f"{ids[i]}{marks[i]}" for i in text]
    ends = np.cumsum(sizes_a + sizes_b).tolist()
    written = ["".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends, strict=False)]
    return _Aligned(groups, links, written, np.searchsorted(owner[new], np.arange(count + 1)), pairs[new], times)


def _run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of numbers, by their sums weighted with the place in the run."""
    place = np.arange(len(values)) - np.repeat(start, end - start)
    weights = mix(np.arange(1, int((end - start).max(initial=0)) + 1, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values.view(np.uint64) + np.uint64(1)) * weights[place], dtype=np.uint64)])
    return mix(sums[end] - sums[start] + (end - start).view(np.uint64))


class _Aligner:
    """Aligns runs of texts; keeps the windows it has seen."""

    def __init__(self, tokenizer_json: str, model: bytes) -> None:
        self.first, self.second = _byte_vocabulary(tokenizer_json), _piece_vocabulary(model)
        self.places: dict[tuple[bytes, bytes], int] = {}
        self.seen = _NONE

    def run(self, texts: pa.Array) -> pa.RecordBatch:
        """One row of results for each text."""
        count = len(texts)
        usable = np.flatnonzero(np.asarray(pc.greater(pc.binary_length(texts), 0).fill_null(False)))
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        data, bounds = text_buffers(pc.binary_join_element_wise(space, texts.take(pa.array(usable)).cast(pa.large_string()), nothing))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & ~_MAYBE_SPACE[data[:-2]]
        cut[bounds[1:] - 1] = False
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        keys = hash_spans(data, start, end)
        long = np.flatnonzero(end - start > _LONGEST_KEY)
        keys[long] = mix(keys[long] + mix(start[long].view(np.uint64) + np.uint64(id(texts) % (1 << 60))))
        owner = np.searchsorted(bounds, start, "right") - 1
        keys = np.unique(keys, return_index=True, return_inverse=True)
        a, sizes_a, right_a = self.first.ids(data, start, end, keys)
        b, sizes_b, right_b = self.second.ids(data, start, end, keys)
        sound = np.bincount(owner, ~(right_a & right_b), len(usable)) == 0
        owner_a, owner_b = np.repeat(owner, sizes_a), np.repeat(owner, sizes_b)
        a, owner_a, b, owner_b = a[sound[owner_a]], owner_a[sound[owner_a]], b[sound[owner_b]], owner_b[sound[owner_b]]
        return self._results(count, usable, a, owner_a, b, owner_b)

    def _results(self, count: int, usable: np.ndarray, a: np.ndarray, owner_a: np.ndarray, b: np.ndarray, owner_b: np.ndarray) -> pa.RecordBatch:
        starts_a, ends_a, starts_b, ends_b = self._cut(a, owner_a, b, owner_b)
        hashes = mix(_run_hashes(a, starts_a, ends_a) + mix(_run_hashes(b, starts_b, ends_b)))
        long = np.flatnonzero(ends_a - starts_a > _LONGEST_KEY)
        hashes[long] = mix(hashes[long] + long.view(np.uint64))
        _, one, window = np.unique(hashes, return_index=True, return_inverse=True)
        window = self._look_up(a, b, starts_a[one], ends_a[one], starts_b[one], ends_b[one])[window]
        text = usable[owner_a[starts_a]]
        total = lambda values: np.bincount(text, values[window], count).astype(np.int64)
        bounds = np.searchsorted(text, np.arange(count + 1)).tolist()
        parts = [self.seen.written[w] for w in window.tolist()]
        written = [";".join(parts[x:y]) for x, y in zip(bounds, bounds[1:], strict=False)]
        pairs, times, first = self._linked(text, window, count)
        columns = [
            pa.array(np.bincount(usable[owner_a], minlength=count)),
            pa.array(np.bincount(usable[owner_b], minlength=count)),
            pa.array(total(self.seen.groups)),
            pa.array(total(self.seen.links)),
            pa.array(written, pa.string()),
            pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times)], ["a", "b", "times"]),
            ),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _cut(self, a: np.ndarray, owner_a: np.ndarray, b: np.ndarray, owner_b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Windows of both id sequences: they end where both tokens end and spaces or other texts follow."""
        ends_a, ends_b = np.cumsum(self.first.length[a]), np.cumsum(self.second.length[b])
        at = np.searchsorted(ends_b, ends_a)
        follows_a = np.append(self.first.spaced[a[1:]] | (owner_a[1:] != owner_a[:-1]), True)[: len(a)]
        follows_b = np.append(self.second.spaced[b[1:]] | (owner_b[1:] != owner_b[:-1]), True)[: len(b)]
        anchors = np.flatnonzero((ends_b[at] == ends_a) & follows_a & follows_b[at]) if len(a) else np.zeros(0, np.int64)
        stop_a, stop_b = anchors + 1, at[anchors] + 1
        return np.concatenate([[0], stop_a])[: len(stop_a)].astype(np.int64), stop_a, np.concatenate([[0], stop_b])[: len(stop_b)].astype(np.int64), stop_b

    def _look_up(self, a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
        """The place of each window's alignment among those seen; new ones are worked out together."""
        if len(self.places) > _MEMORY:
            self.places, self.seen = {}, _NONE
        a_bytes, b_bytes = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes()
        bounds = zip(*((4 * x).tolist() for x in (starts_a, ends_a, starts_b, ends_b)), strict=True)
        known = len(self.places)
        at = np.fromiter((self.places.setdefault((a_bytes[i:j], b_bytes[k:m]), len(self.places)) for i, j, k, m in bounds), np.int64, len(starts_a))
        new = np.flatnonzero(np.maximum.accumulate(np.append(known - 1, at))[:-1] < at)
        if len(new):
            sizes = (ends_a - starts_a)[new], (ends_b - starts_b)[new]
            found = _align(a[spread(starts_a[new], sizes[0])], sizes[0], b[spread(starts_b[new], sizes[1])], sizes[1], self.first, self.second)
            self.seen = self.seen.join(found)
        return at

    def _linked(self, text: np.ndarray, window: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct id pairs, how often they are linked there, and where each text's begin."""
        if not len(text):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(count + 1, np.int64)
        first = self.seen.first
        size = first[window + 1] - first[window]
        at = spread(first[window], size)
        text, pairs, times = np.repeat(text, size), self.seen.pairs[at], self.seen.times[at]
        order = np.lexsort((pairs, text))
        text, pairs, times = text[order], pairs[order], times[order]
        new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.diff(pairs, prepend=-1).astype(bool))
        return pairs[new], np.add.reduceat(times, new), np.searchsorted(text[new], np.arange(count + 1))


def align_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without the text, with both tokenizers' tokens of it in aligned groups.

    ``tokenizer_json`` is the content of a byte-level tokenizer file and cuts the
    text after a space; ``piece_model`` is that of a piece model, which adds the
    space itself.  Special strings are plain text.  A group ends where tokens of
    both end.  Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs
    of tokens that share a group), ``groups`` (``a1,a2|b1;a3|b2,b3``) and ``links``
    (distinct id pairs and how often they are linked).  A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and empty values.
    Repeated rows stay; input columns of the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"files": (tokenizer_json, piece_model)})
    kept = docs.drop(text, "n_a", "n_b", "n_groups", "n_links", "groups", "links")

    names = [*kept.columns, *_COLUMNS.names]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "aligner" not in own:
            own["aligner"] = _Aligner(*own["files"])
        for batch in batches:
            texts, others = batch.column(0), batch.select(range(1, batch.num_columns))
            for a, b in chunks(texts):
                found = own["aligner"].run(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([*others.slice(a, b - a).columns, *found.columns], names=names)

    schema = StructType(kept.schema.fields + _COLUMNS.fields)
    return docs.select(F.col(text).alias("_text"), *kept.columns).mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align_texts` with how common their links are among all rows.

    An id pair counts once for each text that links it.  Adds ``n_best``, the
    links whose pair is the commonest (or one of them) of its first id, and
    ``count_sum``, the sum of the counts over all links; drops ``links``.
    """
    rows = materialize(aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    counts = materialize(links.groupBy("a", "b").agg(F.count("*").alias("texts")), "link-counts")
    most = counts.groupBy("a").agg(F.max("texts").alias("_most"))
    counts = materialize(counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("_most")).alias("best")), "link-counts")
    # The table of pairs grows with the texts: it is joined by its keys at every size.
    sums = links.join(counts.hint("merge"), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    found = rows.drop("links").join(sums, "_row", "left").drop("_row")
    return found.withColumns({"n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)})
