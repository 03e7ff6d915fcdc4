"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

Vectors that share a neighbour are likely neighbours themselves.  Starting from
lists found inside blocks of random projection trees, each round lets every
vector meet the others that name the same neighbour, and keeps the best, until
hardly any list changes.  A query then walks the graph: it visits the nearest
vectors that it has not visited yet and takes in those that name them.

Vectors are dealt to home blocks of bounded size.  What moves in a round is one
short code of a vector for each block that it has business in, never a pair of
vectors.  Equal vectors are one node of the graph.  The last step measures the
best nodes on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.summaries import join_groups
from feedworks.session import drop_scratch, materialize, write_scratch
from llm.word_arrays import mix, spread

#: Neighbours that a vector keeps, and those that each tree proposes.
NEIGHBOURS, PROPOSED = 24, 14
TREES = 6
#: Most vectors in a block, and most codes that a block takes in at once.
BLOCK, VISITORS = 8192, 1 << 18
#: Vectors that the trees' cuts are fitted on.
SAMPLE = 4096
#: Descent ends when a smaller share of all list entries is new, or after so many rounds.
SETTLED, ROUNDS = 0.03, 8
#: A query remembers so many vectors, and visits so many in each of its steps.
POOL, VISITS, STEPS = 128, 40, 3
_GROUP, _ADOPTED = 48, 8
_PLACE_BITS, _PART_BITS = 16, 24

_LISTS = "node long, code binary, near binary, sims binary, fresh binary"
_VISITS = "block long, node long, code binary, least float, places binary, fresh binary, asks boolean"
_FOUND = "node long, near binary, sims binary"


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of an array, from each bound to the next, as a binary column."""
    offsets = (np.asarray(bounds) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())])


def _flat(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, end to end, and how many each row has."""
    rows = column.to_pylist()
    size = np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(rows), dtype), np.fromiter((len(r) // size for r in rows), np.int64, len(rows))


def _pack(size: int, dtype):
    """Usable vectors as bytes: of ``size`` finite numbers, not all of them zero."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            usable = np.flatnonzero(np.asarray(pc.equal(pc.list_value_length(vectors), size).fill_null(False)))
            batch = batch.take(pa.array(usable))
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, size)
            good = np.flatnonzero(np.isfinite(values).all(axis=1) & values.any(axis=1))
            values = values[good]
            norms = np.sqrt((values.astype(np.float64) ** 2).sum(axis=1))
            columns = [batch.column(0).take(pa.array(good)), _binaries(values, np.arange(len(good) + 1) * size), pa.array(norms)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(2).take(pa.array(good))], names=["id", "vector", "norm", "asks"])

    return scan


def _encode(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Codes of one byte a number, with the vector's scale and what it lacks to the longest one's length.

    With that last coordinate, all vectors are equally long, so that the nearest
    are those with the largest product and long vectors don't crowd every list.
    """
    vectors = vectors.astype(np.float64) / longest
    lacking = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-30) / 127
    head = np.stack([scale, lacking], axis=1).astype(np.float32)
    return np.hstack([head.view(np.int8), np.rint(vectors / scale[:, None]).astype(np.int8)])


def _decode(codes: list[bytes]) -> np.ndarray:
    """Vectors of codes, with the lacking length as last coordinate."""
    raw = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    head = np.ascontiguousarray(raw[:, :8]).view(np.float32)
    return np.hstack([raw[:, 8:] * head[:, :1], head[:, 1:]])


def _leaves(planes: np.ndarray, cuts: np.ndarray, longest: float, dtype):
    """Each vector's code and its leaf in every tree."""
    trees, depth, size = planes.shape

    @F.arrow_udf("code binary, leaves array<long>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            vectors = _flat(batch, dtype)[0].reshape(-1, size)
            sides = vectors @ planes.reshape(-1, size).T > cuts.ravel()
            leaves = (sides.reshape(len(vectors), trees, depth) * (1 << np.arange(depth))).sum(axis=2).astype(np.int64)
            codes = _encode(vectors, longest)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * trees), pa.array(leaves.ravel()))
            yield pa.StructArray.from_arrays([_binaries(codes, np.arange(len(codes) + 1) * codes.shape[1]), lists], ["code", "leaves"])

    return place


def _best(rows: np.ndarray, near: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
    """Places of each row's ``keep`` most similar distinct neighbours."""
    by = np.lexsort((-sims, near, rows))
    new = np.ones(len(by), bool)
    new[1:] = (rows[by[1:]] != rows[by[:-1]]) | (near[by[1:]] != near[by[:-1]])
    by = by[new]
    by = by[np.lexsort((near[by], -sims[by], rows[by]))]
    return by[np.arange(len(by)) - np.searchsorted(rows[by], rows[by]) < keep]


def _leaf_lists(keep: int):
    """The most similar vectors of each vector in one leaf."""

    def search(leaf: pa.Table) -> pa.Table:
        nodes, vectors = leaf["node"].to_numpy(), _decode(leaf["code"].to_pylist())
        count, near, sims = min(keep, len(nodes) - 1), [], []
        for a in range(0, len(nodes), 512):
            part = vectors[a : a + 512] @ vectors.T
            part[np.arange(len(part)), a + np.arange(len(part))] = -np.inf
            best = np.argpartition(part, len(nodes) - 1 - count, axis=1)[:, len(nodes) - count :]
            near.append(nodes[best].ravel())
            sims.append(np.take_along_axis(part, best, 1).ravel())
        bounds = np.arange(len(nodes) + 1) * count
        return pa.table({"node": nodes, "near": _binaries(np.concatenate(near), bounds), "sims": _binaries(np.concatenate(sims).astype(np.float32), bounds)})

    return search


def _merge(keep: int, searching: bool):
    """Each node's list after taking in what was found for it.

    Entries not held before are fresh; in a query's pool, others stay so until they are visited.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, sizes = _flat(batch.column("near"), np.int64)
            sims, fresh = _flat(batch.column("sims"), np.float32)[0], _flat(batch.column("fresh"), np.int8)[0]
            found = batch.column("found")
            lists = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
            more, lengths = _flat(found.flatten().field("near"), np.int64)
            rows = np.concatenate([np.repeat(np.arange(len(batch)), sizes), np.repeat(lists, lengths)])
            near = np.concatenate([near, more])
            sims = np.concatenate([sims, _flat(found.flatten().field("sims"), np.float32)[0]])
            new = np.arange(len(near)) >= len(fresh)
            marks = np.concatenate([fresh if searching else np.zeros(len(fresh), np.int8), np.ones(len(more), np.int8)])
            # An entry found again keeps its mark.
            by = np.lexsort((new, near, rows))
            first = np.diff(rows[by], prepend=-1).astype(bool) | np.diff(near[by], prepend=-1).astype(bool)
            marks[by] = marks[by[first]][np.cumsum(first) - 1]
            best = _best(rows, near, sims, keep)
            bounds = np.searchsorted(rows[best], np.arange(len(batch) + 1))
            columns = [_binaries(x[best], bounds) for x in (near, sims, marks)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("code"), *columns], names=["node", "code", "near", "sims", "fresh"])

    return scan


def _visits(keep: int, asks: bool):
    """What each node sends to the blocks of its neighbours: its code, and which of them it names.

    A query visits the nearest ``keep`` that it has not visited before.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            near, sizes = _flat(batch.column("near"), np.int64)
            sims, fresh = _flat(batch.column("sims"), np.float32)[0], _flat(batch.column("fresh"), np.int8)[0]
            rows = np.repeat(np.arange(len(batch)), sizes)
            least = np.full(len(batch), -np.inf, np.float32)
            full = sizes >= (POOL if asks else NEIGHBOURS)
            if len(sims):
                least[full] = np.minimum.reduceat(sims, np.minimum(np.cumsum(sizes) - sizes, len(sims) - 1))[full]
            if asks:
                open_ = np.flatnonzero(fresh)
                use = open_[_best(rows[open_], near[open_], sims[open_], keep)]
                rows, near, fresh = rows[use], near[use], fresh[use]
            else:
                rows, near, fresh = np.append(rows, np.arange(len(batch))), np.append(near, nodes), np.append(fresh, np.zeros(len(batch), np.int8))
            blocks = near >> _PLACE_BITS
            order = np.lexsort((blocks, rows))
            rows, near, fresh, blocks = rows[order], near[order], fresh[order], blocks[order]
            first = np.flatnonzero(np.diff(rows, prepend=-1).astype(bool) | np.diff(blocks, prepend=-1).astype(bool))
            bounds, owner = np.append(first, len(rows)), rows[first]
            places = (near & ((1 << _PLACE_BITS) - 1)).astype(np.uint16)
            columns = [pa.array(blocks[first]), pa.array(nodes[owner]), batch.column("code").take(pa.array(owner)), pa.array(least[owner])]
            columns += [_binaries(places, bounds), _binaries(fresh, bounds), pa.array(np.full(len(first), asks))]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "node", "code", "least", "places", "fresh", "asks"])

    return scan


def _named(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places that a block's visitors name, who names them, and whether anew; sorted by place."""
    places, sizes = _flat(table["places"], np.uint16)
    who = np.repeat(np.arange(len(table)), sizes)
    order = np.lexsort((mix(table["node"].to_numpy().view(np.uint64))[who], places))
    return places[order], who[order], _flat(table["fresh"], np.int8)[0][order] > 0


def _meet(table: pa.Table) -> pa.Table:
    """Vectors that name the same neighbour meet; each takes home those that improve its list."""
    nodes, vectors, least = table["node"].to_numpy(), _decode(table["code"].to_pylist()), table["least"].to_numpy()
    places, who, fresh = _named(table)
    rank = np.arange(len(places)) - np.searchsorted(places, places)
    group = np.cumsum(rank % _GROUP == 0) - 1
    members = np.full((group[-1] + 1 if len(group) else 0, _GROUP), -1)
    members[group, rank % _GROUP] = who
    new = np.zeros(members.shape, bool)
    new[group, rank % _GROUP] = fresh
    rows, near, sims = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
    for a in range(0, len(members), 1024):
        some, flags = members[a : a + 1024], new[a : a + 1024]
        found = vectors[some] @ vectors[some].transpose(0, 2, 1)
        # Two that both named this neighbour before have met before.
        useful = (flags[:, :, None] | flags[:, None, :]) & (some >= 0)[:, None, :] & (some >= 0)[:, :, None] & (some[:, :, None] != some[:, None, :])
        found[~useful | (found <= least[some][:, :, None])] = -np.inf
        best = np.argpartition(found, _GROUP - _ADOPTED, axis=2)[:, :, _GROUP - _ADOPTED :]
        values = np.take_along_axis(found, best, 2)
        g, m, k = np.nonzero(values > -np.inf)
        rows.append(some[g, m])
        near.append(nodes[some[g, best[g, m, k]]])
        sims.append(values[g, m, k])
    return _send_home(nodes, np.concatenate(rows), np.concatenate(near), np.concatenate(sims), NEIGHBOURS)


def _send_home(nodes: np.ndarray, rows: np.ndarray, near: np.ndarray, sims: np.ndarray, keep: int) -> pa.Table:
    best = _best(rows, near, sims, keep)
    owners, first = np.unique(rows[best], return_index=True)
    bounds = np.append(first, len(best))
    return pa.table({"node": nodes[owners], "near": _binaries(near[best], bounds), "sims": _binaries(sims[best].astype(np.float32), bounds)})


def _walk(table: pa.Table) -> pa.Table:
    """Queries look at all vectors that name the neighbour they visit."""
    nodes, vectors, least = table["node"].to_numpy(), _decode(table["code"].to_pylist()), table["least"].to_numpy()
    vectors = vectors.astype(np.float32)
    asks = np.asarray(table["asks"].combine_chunks())
    places, who, _ = _named(table)
    asking = asks[who]
    known, holders = places[~asking], who[~asking]
    places, who = places[asking], who[asking]
    start = np.searchsorted(known, places)
    size = np.searchsorted(known, places, "right") - start
    ends = np.cumsum(size)
    rows, near, sims = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
    a = 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + 200_000, "right")))
        one, other = np.repeat(who[a:b], size[a:b]), holders[spread(start[a:b], size[a:b])]
        # The lacking length says nothing about the product with a query.
        value = np.einsum("ij,ij->i", vectors[one, :-1], vectors[other, :-1])
        use = (value > least[one]) & (nodes[one] != nodes[other])
        rows.append(one[use])
        near.append(nodes[other[use]])
        sims.append(value[use])
        a = b
    return _send_home(nodes, np.concatenate(rows), np.concatenate(near), np.concatenate(sims), POOL)


def _visitors(visits):
    """How many visitors each block gets, one row for each block and batch of lists."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in visits(batches):
            blocks, counts = np.unique(batch.column("block").to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(counts)], names=["block", "visitors"])

    return scan


def _in_parts(*senders: tuple[DataFrame, Callable]) -> DataFrame:
    """Visits that lists send, with ``part``: blocks with very many visitors are dealt to several tasks."""
    visits = reduce(DataFrame.unionByName, [lists.mapInArrow(scan, _VISITS) for lists, scan in senders])
    counts = reduce(DataFrame.unionByName, [lists.mapInArrow(_visitors(scan), "block long, visitors long") for lists, scan in senders])
    crowds = materialize(counts.groupBy("block").agg(F.ceil(F.sum("visitors") / VISITORS).alias("_parts")).where("_parts > 1"), "crowds")
    return visits.join(crowds, "block", "left").withColumn("part", F.pmod(F.xxhash64("node"), F.coalesce("_parts", F.lit(1)))).drop("_parts")


def _take_in(lists: DataFrame, found: DataFrame, searching: bool = False) -> DataFrame:
    gathered = found.groupBy("node").agg(F.collect_list(F.struct("near", "sims")).alias("found"))
    none = F.array().cast("array<struct<near:binary,sims:binary>>")
    return lists.join(gathered, "node", "left").withColumn("found", F.coalesce("found", none)).mapInArrow(_merge(POOL if searching else NEIGHBOURS, searching), _LISTS)


def _descend(lists: DataFrame) -> tuple[str, DataFrame]:
    """Rounds of meetings until few lists change; the folder and table of the last lists."""
    spark, path = lists.sparkSession, write_scratch(lists, "neighbours")
    lists = spark.read.parquet(path)
    for _ in range(ROUNDS):
        found = _in_parts((lists, _visits(NEIGHBOURS, False))).groupBy("block", "part").applyInArrow(_meet, _FOUND)
        after = write_scratch(_take_in(lists, found), "neighbours")
        drop_scratch(spark, path)
        path, lists = after, spark.read.parquet(after)
        counts = lists.agg(F.sum(F.length("fresh")), F.sum(F.length(F.replace("fresh", F.lit(b"\x00"), F.lit(b""))))).first()
        if not counts[0] or counts[1] < SETTLED * counts[0]:
            break
    return path, lists


def _measure(size: int, dtype, keep: int):
    """Ids of the nodes that each query wants measured in this block, by their product with its vector."""

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        order = np.argsort(nodes)
        vectors = _flat(block["vector"], dtype)[0].reshape(-1, size).astype(np.float64)[order]
        ids, counts = block["same"].combine_chunks(), np.diff(block["same"].combine_chunks().offsets.to_numpy())[order]
        starts = ids.offsets.to_numpy()[:-1][order] - ids.offsets.to_numpy()[0]
        ids = ids.flatten().to_numpy()
        wanted, sizes = _flat(asked["near"], np.int64)
        rows, at = np.repeat(np.arange(len(asked)), sizes), np.searchsorted(nodes[order], wanted)
        queries = _flat(asked["vector"], dtype)[0].reshape(-1, size).astype(np.float64)
        score = np.concatenate([np.einsum("ij,ij->i", queries[rows[a : a + 65536]], vectors[at[a : a + 65536]]) for a in range(0, max(len(rows), 1), 65536)])
        rows, score, found = np.repeat(rows, counts[at]), np.repeat(score, counts[at]), ids[spread(starts[at], counts[at])]
        best = _best(rows, found, score, keep)
        owners = asked["node"].to_numpy()[rows[best]]
        return pa.table({"node": owners, "id": found[best], "score": score[best]})

    return search


def _wanted(keep: int):
    """The best ``keep`` nodes of each query's pool, and the query itself, by block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, sizes = _flat(batch.column("near"), np.int64)
            rows = np.repeat(np.arange(len(batch)), sizes)
            best = _best(rows, near, _flat(batch.column("sims"), np.float32)[0], keep)
            rows, near = np.append(rows[best], np.arange(len(batch))), np.append(near[best], batch.column("node").to_numpy())
            order = np.lexsort((near, rows))
            rows, near = rows[order], near[order]
            first = np.flatnonzero(np.diff(rows, prepend=-1).astype(bool) | np.diff(near >> _PLACE_BITS, prepend=-1).astype(bool))
            columns = [pa.array(near[first] >> _PLACE_BITS), batch.column("node").take(pa.array(rows[first])), batch.column("vector").take(pa.array(rows[first]))]
            yield pa.RecordBatch.from_arrays([*columns, _binaries(near, np.append(first, len(near)))], names=["block", "node", "vector", "near"])

    return scan


def _graph_nodes(rows: DataFrame, count: int, longest: float, size: int, dtype, keep: int) -> DataFrame:
    """Distinct vectors with their number, home block, code, leaves and smallest ids."""
    sample = rows.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toPandas()["vector"]
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / BLOCK * 1.25))))
    planes = np.random.default_rng(7).standard_normal((TREES, depth, size))
    cuts = np.median(np.frombuffer(b"".join(sample), dtype).reshape(-1, size) @ planes.reshape(-1, size).T, axis=0).reshape(TREES, depth)
    numbered = rows.select("id", "vector").distinct().withColumn("_nth", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("_nth") <= keep)
    same = numbered.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("same"))
    asked = rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    placed = same.join(asked, "vector", "left").withColumn("_p", _leaves(planes, cuts, longest, dtype)("vector"))
    placed = materialize(placed.select("vector", "same", F.coalesce("asks", F.lit(False)).alias("asks"), "_p.*"), "vectors")
    home = F.col("leaves")[0]
    parts = materialize(placed.groupBy(home.alias("_home")).agg(F.ceil(F.count("*") / BLOCK).alias("_parts")), "parts")
    dealt = placed.join(parts, home == F.col("_home")).withColumn("_part", F.pmod(F.xxhash64("vector"), "_parts"))
    block = F.shiftleft("_home", _PART_BITS) + F.col("_part")
    place = F.row_number().over(Window.partitionBy("block").orderBy("vector"))
    return dealt.withColumn("block", block).withColumn("node", F.shiftleft("block", _PLACE_BITS) + place).drop("_home", "_part", "_parts")


def _first_lists(nodes: DataFrame) -> DataFrame:
    """Lists from all trees' leaves; a leaf with too many vectors is dealt to several at random."""
    leaves = nodes.select("node", "code", F.posexplode("leaves").alias("tree", "leaf"))
    parts = leaves.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("_parts"))
    dealt = leaves.join(materialize(parts, "parts"), ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("node", "tree"), "_parts"))
    found = dealt.groupBy("tree", "leaf", "part").applyInArrow(_leaf_lists(PROPOSED), _FOUND)
    empty = F.lit(b"")
    return _take_in(nodes.select("node", "code", empty.alias("near"), empty.alias("sims"), empty.alias("fresh")), found)


def nearest(rows: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the product
    in double precision; ties go to smaller ids and no row finds its own id.
    The search is approximate: which rows are found depends on the graph, their
    scores and order are exact.  Where fewer rows exist, all that are found are
    returned.  Rows without an id, and vectors that are null, all zero, of another
    length than most, or hold a null or a number that is not finite, take no part.
    Repeated rows count once.
    """
    spark, given = rows.sparkSession, rows.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0))
    sizes = given.groupBy(F.size(vector).alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    size = sizes["n"] if sizes else 1
    kind = rows.schema[vector].dataType.elementType.typeName()
    dtype = np.float32 if kind == "float" else np.float64
    usable = given.where(~F.exists(vector, lambda x: x.isNull())).select(F.col(vec_id).cast("long").alias("id"), vector, F.coalesce(queries, F.lit(False)).alias("asks"))
    packed = materialize(usable.mapInArrow(_pack(size, dtype), "id long, vector binary, norm double, asks boolean"), "vectors")
    count, longest = packed.agg(F.count("*"), F.max("norm")).first()

    nodes = materialize(_graph_nodes(packed, count, longest or 1.0, size, dtype, k + 1), "nodes")
    path, lists = _descend(_first_lists(nodes))

    pool = lists.join(nodes.where("asks").select("node"), "node", "left_semi").mapInArrow(_entries, _LISTS)
    for _ in range(STEPS):
        pool = materialize(pool, "pools")
        visits = _in_parts((lists, _visits(NEIGHBOURS, False)), (pool, _visits(VISITS, True)))
        pool = _take_in(_visited(pool), visits.groupBy("block", "part").applyInArrow(_walk, _FOUND), searching=True)
    pool = materialize(pool, "pools")
    drop_scratch(spark, path)

    asked = pool.select("node", "near", "sims").join(nodes.select("node", "vector"), "node").mapInArrow(_wanted(2 * k), "block long, node long, vector binary, near binary")
    measured = asked.groupBy("block").cogroup(nodes.select("block", "node", "vector", "same").groupBy("block"))
    scores = measured.applyInArrow(_measure(size, dtype, k + 1), "node long, id long, score double")
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    answers = scores.groupBy("node").agg(F.slice(best, 1, k + 1).alias("best")).join(nodes.select("node", "vector"), "node").select("vector", "best")
    found = join_groups(packed.where("asks").select("id", "vector").distinct(), answers, "vector")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("id")), 1, k)
    return found.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "_b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("_b.id").alias("vec_id"), (-F.col("_b.minus")).alias("score")
    )


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First pools: a query's own neighbours, all still to be visited.

    Lists are ordered by likeness, queries by product.  Until a neighbour is
    visited and measured, it ranks below all that are.
    """
    for batch in batches:
        near, sizes = _flat(batch.column("near"), np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        sims = _flat(batch.column("sims"), np.float32)[0] - np.float32(4)
        columns = [batch.column(c) for c in ("node", "code", "near")]
        yield pa.RecordBatch.from_arrays([*columns, _binaries(sims, bounds), _binaries(np.ones(len(near), np.int8), bounds)], names=["node", "code", "near", "sims", "fresh"])


def _visited(pool: DataFrame) -> DataFrame:
    """Pools with the entries that the last step visited marked as done."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, sizes = _flat(batch.column("near"), np.int64)
            fresh = _flat(batch.column("fresh"), np.int8)[0].copy()
            rows, open_ = np.repeat(np.arange(len(batch)), sizes), np.flatnonzero(fresh)
            fresh[open_[_best(rows[open_], near[open_], _flat(batch.column("sims"), np.float32)[0][open_], VISITS)]] = 0
            columns = [batch.column(c) for c in ("node", "code", "near", "sims")]
            yield pa.RecordBatch.from_arrays([*columns, _binaries(fresh, np.concatenate([[0], np.cumsum(sizes)]))], names=["node", "code", "near", "sims", "fresh"])

    return pool.mapInArrow(scan, _LISTS)
