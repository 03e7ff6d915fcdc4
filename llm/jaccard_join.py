"""N-gram Jaccard join: near copies by MinHash, with Bayesian pruning and exact counts.

Texts are sets of five-word shingles.  Bands of MinHash values propose pairs.
The pairs' values are compared a few at a time, and a pair is dropped as soon as
the posterior probability that its similarity reaches the threshold falls below
a tolerance; the rest are verified on the shingles themselves.

Pairs only exist inside tasks.  Copies with equal shingle sets are joined first
and count as one.  Surviving pairs tie sets into groups; a group's sets are
compared in blocks, each task reporting how many links it found for each set and
a few edges that connect them.  So neither a very common text nor a very large
group of near copies is listed as pairs or has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.components import connected_components
from feedworks.operators.summaries import join_groups
from feedworks.session import materialize, materialize_only
from llm.word_arrays import PUNCTUATION, chunks, mix, split_words, spread, window_hashes

SHINGLE = 5
BANDS, BAND_VALUES = 48, 6
#: MinHash values that are compared at once before pairs are dropped.
_STEP = 32
_BLOCK = 512
_PAIRS_AT_ONCE = 400_000
_MULTIPLIERS = (mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, BANDS * BAND_VALUES + 1001, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end and sorted, and where each text's begin.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = split_words(texts, PUNCTUATION, lower=True)
    counts = np.diff(words.bounds)
    at, hashes = window_hashes(words, SHINGLE)
    owner = np.searchsorted(words.bounds, at, "right") - 1
    for length in range(1, SHINGLE):
        rows = np.flatnonzero(counts == length)
        if len(rows):
            starts, found = window_hashes(words, length)
            hashes = np.concatenate([hashes, found[np.searchsorted(starts, words.bounds[rows])]])
            owner = np.concatenate([owner, rows])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for a in range(0, len(low), 1024):
        values = _MULTIPLIERS[:, None] * low[None, a : a + 1024]
        values += _OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with words: a hash of its shingle set, its bands' keys and one byte of each MinHash value."""
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        for a, b in chunks(texts):
            shingles, bounds = shingle_sets(texts.slice(a, b - a))
            rows = np.flatnonzero(np.diff(bounds))
            if not len(rows):
                continue
            least = np.stack([_signature(shingles[bounds[r] : bounds[r + 1]]) for r in rows])
            sums = np.add.reduceat(mix(shingles), bounds[rows])
            bands = np.zeros((len(rows), BANDS), np.uint64)
            for k in range(BAND_VALUES):
                bands = mix(bands + least[:, k * BANDS : (k + 1) * BANDS].astype(np.uint64) + np.uint64(1))
            bands ^= mix(np.arange(BANDS, dtype=np.uint64))[None, :]
            values = mix(least.astype(np.uint64)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    keys.slice(a, b - a).take(pa.array(rows)),
                    pa.array(mix(sums).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel().view(np.int64))),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                ],
                names=["text_hash", "set_hash", "bands", "values"],
            )


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matches among ``compared`` MinHash values below which a pair is dropped.

    The similarity's prior is uniform; the posterior probability that it is at
    least ``threshold`` is then that of a beta distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(compared + 1):
        density = matches * np.log(grid) + (compared - matches) * np.log1p(-grid)
        weight = np.exp(density - density.max())
        if weight[grid >= threshold].sum() / weight.sum() >= tolerance:
            return matches
    return compared


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in runs that hold all rows of each ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column("group").to_numpy(zero_copy_only=False)
        if not len(groups):
            continue
        last = int(np.searchsorted(groups == groups[-1], True))
        if last or (held and held[-1].column("group")[-1].as_py() != groups[-1]):
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _pairs(groups: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group, each once, a bounded number at a time.

    In a group of two blocks only pairs between the blocks count: the others
    are met in the blocks' own groups.
    """
    ends = np.searchsorted(groups, groups, "right")
    first = np.unique(np.searchsorted(groups, groups))
    mixed = np.maximum.reduceat(sides, first) != np.minimum.reduceat(sides, first)
    mixed = np.repeat(mixed, np.diff(np.append(first, len(groups))))
    partners = ends - np.arange(len(groups)) - 1
    total = np.cumsum(partners)
    a = 0
    while a < len(groups):
        done = total[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(total, done + _PAIRS_AT_ONCE, "right")))
        left = np.repeat(np.arange(a, b), partners[a:b])
        right = spread(np.arange(a, b) + 1, partners[a:b])
        use = ~mixed[left] | (sides[left] != sides[right])
        yield left[use], right[use]
        a = b


def _survivors(values: np.ndarray, left: np.ndarray, right: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that keep a fair chance to reach the threshold, step by step."""
    matches = np.zeros(len(left), np.int64)
    for k, least in enumerate(limits):
        part = slice(k * _STEP, (k + 1) * _STEP)
        matches += (values[left, part] == values[right, part]).sum(axis=1)
        stay = matches >= least
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def _unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give the rows that the pairs connect the same smallest root."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def _tie(limits: list[int]):
    """Edges between sets of one band that may be similar enough."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            groups, sides, ids, values = _columns(table)
            root = np.arange(len(ids))
            for left, right in _pairs(groups, sides):
                _unite(root, *_survivors(values, left, right, limits))
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], names=["a", "b"])

    return scan


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint8).reshape(len(table), -1)
    return (*(table[c].to_numpy() for c in ("group", "side", "set_hash")), values)


def _verify(limits: list[int], threshold: float):
    """Links of each set within its group's block, and edges that connect linked sets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            groups, sides, ids, values = _columns(table)
            copies = table["copies"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            _, terms = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            marked = np.zeros(int(terms.max()) + 1, bool)
            root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for left, right in _pairs(groups, sides):
                left, right = _survivors(values, left, right, limits)
                cuts = np.flatnonzero(np.diff(left, prepend=-1))
                for a, b in zip(cuts, np.append(cuts[1:], len(left)), strict=True):
                    one, others = left[a], right[a:b]
                    own = terms[starts[one] : starts[one] + sizes[one]]
                    marked[own] = True
                    lengths = sizes[others]
                    shared = np.add.reduceat(marked[terms[spread(starts[others], lengths)]].astype(np.int64), np.cumsum(lengths) - lengths)
                    marked[own] = False
                    others = others[shared >= threshold * (sizes[one] + lengths - shared) - 1e-9]
                    links[one] += copies[others].sum()
                    links[others] += copies[one]
                    _unite(root, np.full(len(others), one), others)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked])], names=["a", "b", "links"])

    return scan


def _read_sets(text: str):
    """The shingles of each set, once a task however many copies it reads."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = []
            for row, key in enumerate(batch.column("set_hash").to_pylist()):
                if key not in seen:
                    seen.add(key)
                    new.append(row)
            batch = batch.take(pa.array(new, pa.int64()))
            for a, b in chunks(batch.column(text)):
                rows = batch.slice(a, b - a)
                shingles, bounds = shingle_sets(rows.column(text))
                packed = [shingles[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("set_hash"), pa.array(packed, pa.binary())], names=["set_hash", "shingles"])

    return scan


def _in_blocks(rows: DataFrame, key: str, size: str) -> DataFrame:
    """Deal the rows of each ``key`` to groups of one or two blocks, so that any two rows meet in one group."""
    blocks = F.ceil(F.col(size) / _BLOCK).cast("int")
    return (
        rows.withColumn("side", F.pmod("set_hash", blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("group", F.xxhash64(key, F.least("side", "_other"), F.greatest("side", "_other")))
        .drop("_other")
    )


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Each document's class of near copies and its number of links.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``threshold``; a class holds all that links connect.  Words are runs
    of letters and digits, A-Z as a-z.  Returns one row for each input row:
    its id, ``text_hash``, ``class_id`` (the smallest id in the class) and
    ``n_links``, exact copies included.  A text without words is linked to none
    and is a class of its own.
    """
    limits = [fewest_matches(n, threshold, tolerance) for n in range(_STEP, BANDS * BAND_VALUES + 1, _STEP)]
    keyed = docs.select(F.col(doc_id), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text"))
    sketches = materialize(
        keyed.select("text_hash", "_text").mapInArrow(_sketch, "text_hash long, set_hash long, bands array<long>, values binary"), "sketches"
    )
    sets = sketches.groupBy("set_hash").agg(F.count("*").alias("copies"), F.min("text_hash").alias("text_hash"))
    values = sketches.join(sets.select("set_hash", "text_hash"), ["set_hash", "text_hash"]).dropDuplicates(["set_hash"])
    values = materialize(values.join(sets.select("set_hash", "copies"), "set_hash"), "sets")

    bands = values.select("set_hash", F.explode("bands").alias("band"))
    common = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = _in_blocks(join_groups(bands, common, "band"), "band", "size").select("group", "side", "set_hash")
    compared = members.join(values.select("set_hash", "values"), "set_hash")
    ties = compared.repartition("group").sortWithinPartitions("group").mapInArrow(_tie(limits), "a long, b long")
    groups = materialize(connected_components(ties), "groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    grouped = join_groups(groups, sizes, "component").withColumnRenamed("node", "set_hash").join(values.drop("bands"), "set_hash")
    wanted = grouped.select("text_hash", "set_hash")
    # Copies are dropped after this join, not by its key, so that Spark may split a text that very many rows share.
    texts = keyed.select("text_hash", "_text").join(wanted, "text_hash").select("set_hash", "_text")
    shingles = texts.mapInArrow(_read_sets("_text"), "set_hash long, shingles binary").dropDuplicates(["set_hash"])
    blocks = _in_blocks(grouped.join(shingles, "set_hash"), "component", "size").select("group", "side", "set_hash", "copies", "values", "shingles")
    links = blocks.repartition("group").sortWithinPartitions("group").mapInArrow(_verify(limits, threshold), "a long, b long, links long")
    links = materialize(links, "links")

    counts = links.groupBy(F.col("a").alias("set_hash")).agg(F.sum("links").alias("_links"))
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_hash")
    described = values.select("set_hash", "copies").join(classes, "set_hash", "left").join(counts, "set_hash", "left")
    own = sketches.select("text_hash", "set_hash").distinct().join(described, "set_hash")
    rows = keyed.select(doc_id, "text_hash").join(own, "text_hash", "left")
    rows = rows.withColumn("_class", F.coalesce("component", "set_hash"))
    names = rows.where("_class IS NOT NULL").groupBy("_class").agg(F.min(doc_id).alias("class_id"))
    return join_groups(rows, names, "_class", "left").select(
        doc_id,
        "text_hash",
        F.coalesce("class_id", doc_id).alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies: that with the smallest id.

    Of rows that share this id, or if all ids are null, one stays.  All texts
    without words stay.
    """
    # Written, so that a row keeps its number however often the table is read.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    keyed = rows.select(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row").alias("_key"), F.col(text).alias("_text"))
    others = materialize_only(lambda: near_copies(keyed, "_key", "_text").where("class_id._row != _key._row").select("_key._row"), "further-copies")
    return rows.join(others, "_row", "left_anti").drop("_row")
