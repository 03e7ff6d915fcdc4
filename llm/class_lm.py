"""Language-model scores from Brown classes: class transitions times word emissions.

``P(word | previous) = P(class | previous class) * P(word | class)``.  Every word
of the training corpus has a class.  Exchange clustering moves the most common
words between classes as long as that raises the likelihood of the word pairs;
every other word joins the class that suits its neighbours best.  Classes and
exchanged words grow with the vocabulary.  The most common words are held by
every task; all others are a table that texts meet in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.session import drop_scratch, materialize, write_scratch
from llm.word_arrays import chunks, mix, split_words

#: Words for each class that are exchanged one by one, and that every task holds.
EXCHANGED, HELD = 32, 512
PASSES = 12
SMOOTHING = 0.5
#: Cells that a task sums before it passes them on.
_CELLS = 2_000_000
#: Stands for the end of a text in word counts.
_END = mix(np.array([0x454E44], np.uint64))[0]


class Model(NamedTuple):
    """The common words in hash order with counts and classes, and what every word's score needs.

    Classes are numbered from 0; the next code stands for words never seen in
    training, the last one for the end of a text.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    size: int  # number of classes
    transitions: np.ndarray  # log10 P(code | previous code)
    totals: np.ndarray  # log10 of each class's smoothed number of words, then that of unseen words
    tokens: int
    types: int
    ends: int

    def codes(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the common words, or -1, and its code: that of unseen words where it has no class here."""
        at = _places(self.words, tokens)
        return at, np.where(tokens == _END, self.size + 1, np.append(self.classes, self.size)[at])


def _places(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and where each text begins."""
    words = split_words(texts, lower=True)
    tokens = np.full(len(words.hash) + len(texts), _END, np.uint64)
    tokens[np.arange(len(words.hash)) + words.rows()] = words.hash
    return tokens, words.bounds + np.arange(len(words.bounds))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for a, b in chunks(batch.column(0)):
            yield _sequence(batch.column(0).slice(a, b - a))[0]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def _tally(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each key comes (``key``, ``n``); ``keys_of`` takes all tokens and those before them.

    Tasks sum what they can hold before anything moves.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for tokens in _runs(batches):
            waiting.append(np.unique(keys_of(np.concatenate([[_END], tokens[:-1]]), tokens), return_counts=True))
            size += len(waiting[-1][0])
            if size > _CELLS:
                keys, counts = _sums(*(np.concatenate(x) for x in zip((keys, counts), *waiting, strict=True)))
                waiting, size = [], 0
                if len(keys) > _CELLS:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])
                    keys, counts = keys[:0], counts[:0]
        keys, counts = _sums(*(np.concatenate(x) for x in zip((keys, counts), *waiting, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])

    return texts.mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _table(found: DataFrame, *shape: int) -> np.ndarray:
    """A tally over the cells of a table of the given shape."""
    rows, table = found.toArrow(), np.zeros(int(np.prod(shape)))
    table[rows["key"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(shape)


def _gain(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(pairs: np.ndarray, classes: int, passes: int = PASSES) -> np.ndarray:
    """Classes of words by exchange: each word in turn moves where the pairs' likelihood is highest.

    ``pairs[a, b]`` counts word a right before word b.  Stops when no word moves
    or after ``passes`` rounds over all words.
    """
    count = len(pairs)
    own = np.arange(count) % classes
    member = np.eye(classes, dtype=np.float64)[own]
    table = member.T @ pairs @ member
    for _ in range(passes):
        moved = False
        for word in range(count):
            here, itself = own[word], float(pairs[word, word])
            after = np.bincount(own, pairs[word], classes)
            before = np.bincount(own, pairs[:, word], classes)
            after[here] -= itself
            before[here] -= itself
            table[here] -= after
            table[:, here] -= before
            table[here, here] -= itself
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            # What each class would gain: its row, its column, their crossing, and its totals.
            old = _gain(table)
            gain = (_gain(table + after) - old).sum(axis=1) + (_gain(table + before[:, None]) - old).sum(axis=0)
            cross = np.diag(table)
            gain += _gain(cross + after + before + itself) - _gain(cross + after) - _gain(cross + before) + _gain(cross)
            gain -= _gain(rows + after.sum() + itself) - _gain(rows) + _gain(columns + before.sum() + itself) - _gain(columns)
            best = int(np.argmax(gain)) if gain.max() > gain[here] + 1e-9 else here
            own[word], moved = best, moved or best != here
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
        if not moved:
            break
    return own


class _Fit(NamedTuple):
    """How well neighbours suit each class; neighbours without a class say nothing."""

    before: np.ndarray
    after: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, before: np.ndarray, after: np.ndarray) -> _Fit:
        """From how often each class (row) has each code before and after it."""
        logs = []
        for table in (before, after):
            table = table + SMOOTHING
            logs.append(np.log(table / table.sum(axis=1, keepdims=True)).T)
            logs[-1][-2] = 0
        share = before.sum(axis=1) + SMOOTHING
        return cls(*logs, np.log(share / share.sum()))

    def best(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The class of each word (row) by the codes before and after it."""
        return np.argmax(before @ self.before + after @ self.after + self.share, axis=1)


def _rare_words(tokens: np.ndarray, at: np.ndarray, codes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Places of words that tasks don't hold, the codes around them as one number, and places of those followed by another."""
    rare = (at < 0) & (tokens != _END)
    place = np.flatnonzero(rare)
    before = np.where(place > 0, codes[place - 1], width - 1)
    # Every text closes with its end, so a word always has a token after it.
    return place, before * width + codes[place + 1], place[rare[place + 1]]


def _common_classes(texts: DataFrame, words: np.ndarray, core: np.ndarray, size: int) -> np.ndarray:
    """Classes of the common ``words``: those at ``core`` by exchange, the others by their neighbours among these."""
    exchanged, order = np.sort(words[core]), np.argsort(words[core])
    count, width = len(core), size + 2

    def pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        left, right = _places(exchanged, before), _places(exchanged, tokens)
        return (left * count + right)[(left >= 0) & (right >= 0)]

    table = _table(_tally(texts, pairs), count, count)
    # The commonest words start in different classes.
    classes = np.empty(count, np.int64)
    rank = np.argsort(order)
    classes[rank] = exchange(table[np.ix_(rank, rank)], size)

    def neighbours(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        at, code = _places(words, tokens), np.append(classes, size)[_places(exchanged, tokens)]
        code[tokens == _END] = width - 1
        first = np.concatenate([[width - 1], code[:-1]])
        last = _places(words, before)
        return np.concatenate([(at * 2 * width + first)[at >= 0], ((last * 2 + 1) * width + code)[last >= 0]])

    around = _table(_tally(texts, neighbours), len(words), 2, width)
    places = _places(words, exchanged)
    sums = np.zeros((size, 2, width))
    np.add.at(sums, classes, around[places])
    chosen = _Fit.of(sums[:, 0], sums[:, 1]).best(around[:, 0], around[:, 1])
    chosen[places] = classes
    return chosen


def _rare_classes(texts: DataFrame, model: Model, fit: _Fit) -> tuple[DataFrame, np.ndarray]:
    """All words that tasks don't hold, with their classes, and how often codes follow each other where these words stand."""
    spark, size, width = texts.sparkSession, model.size, model.size + 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _runs(batches):
            place, around, linked = _rare_words(tokens, *model.codes(tokens), width)
            words, pairs = tokens.view(np.int64), len(linked)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([words[place], words[linked]])),
                    pa.array(np.concatenate([np.zeros_like(words[place]), words[linked + 1]]), mask=np.arange(len(place) + pairs) < len(place)),
                    pa.array(np.concatenate([around, np.zeros(pairs, np.int64)])),
                ],
                names=["word", "next", "around"],
            )

    @F.arrow_udf("int")
    def choose(around: pa.Array) -> pa.Array:
        cells, counts = (around.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        owner = np.repeat(np.arange(len(around)), around.value_lengths().to_numpy(zero_copy_only=False))
        table = lambda codes: np.bincount(owner * width + codes, counts, len(around) * width).reshape(-1, width)
        return pa.array(fit.best(table(cells // width), table(cells % width)).astype(np.int32))

    path = write_scratch(texts.mapInArrow(scan, "word long, next long, around long").groupBy("word", "next", "around").agg(F.count("*").alias("n")), "contexts")
    contexts = spark.read.parquet(path)
    # At most one entry for each pair of codes.
    met = contexts.where("next IS NULL").groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("around", "n")).alias("around"))
    words = materialize(met.withColumn("class", choose("around")), "word-classes")
    before, after = F.expr(f"around div {width}"), F.col("around") % width
    moves = F.array(
        F.struct((before * width + F.col("class")).alias("key"), (before != size).alias("known")),
        F.struct((F.col("class") * width + after).alias("key"), (after != size).alias("known")),
    )
    alone = words.select("class", F.inline("around")).select("n", F.inline(moves)).where("known").select("key", "n")
    classes = words.select("word", "class").hint("merge")
    both = (
        contexts.where("next IS NOT NULL")
        .join(classes.withColumnRenamed("class", "_first"), "word")
        .join(classes.withColumnRenamed("word", "next"), "next")
        .select((F.col("_first") * width + F.col("class")).cast("long").alias("key"), "n")
    )
    found = _table(alone.unionByName(both).groupBy("key").agg(F.sum("n").alias("n")), width, width)
    drop_scratch(spark, path)
    return words.select("word", "n", "class"), found


def train(docs: DataFrame, text: str = "text", classes: int | None = None, held: int | None = None) -> tuple[Model, DataFrame]:
    """The class model of ``docs`` and the table of the words that tasks don't hold (``word``, ``n``, ``class``).

    There are ``classes`` classes, by default twice the fourth root of the number
    of distinct words; ``held`` words stay with every task, by default 512 for
    each class.  A null or empty text counts as its end alone.  Without any text,
    every word is unseen.
    """
    texts = docs.select(text)
    counts = materialize(_tally(texts, lambda _, tokens: tokens.view(np.int64)), "word-counts")
    is_end = F.col("key") == int(_END.view(np.int64))
    tokens, types, ends = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(is_end, F.col("n")))).first())
    size = classes or max(2, round(2 * types**0.25))
    width = size + 2
    common = counts.where(~is_end).orderBy(F.desc("n"), "key").limit(HELD * size if held is None else held).toArrow()
    words = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    core = np.argsort(order)[: EXCHANGED * size]
    own = _common_classes(texts, words[order], core, size) if len(words) else np.zeros(0, np.int64)
    model = Model(words[order], common["n"].to_numpy()[order], own, size, np.zeros((width, width)), np.zeros(size + 1), tokens, types, ends)

    def moved(_: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        code = model.codes(tokens)[1]
        cells = np.concatenate([[width - 1], code[:-1]]) * width + code
        return cells[(cells // width != size) & (code != size)]

    moves = _table(_tally(texts, moved), width, width)
    mass = np.bincount(own, model.counts, size)
    kinds = np.bincount(own, minlength=size)

    rare, more = _rare_classes(texts, model, _Fit.of(moves[:, :size].T, moves[:size]))
    moves += more
    for found in rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        mass[found["class"]] += found["n"]
        kinds[found["class"]] += found["kinds"]

    # Codes share their smoothing by how common they are; unseen words get as much as one more word would.
    prior = np.concatenate([mass, [0], [ends]]) / max(tokens, 1) * SMOOTHING * size
    prior[size] = SMOOTHING
    moves += np.maximum(prior, 1e-9)
    totals = np.log10(np.maximum(np.append(mass + SMOOTHING * kinds, SMOOTHING), SMOOTHING))
    return model._replace(transitions=np.log10(moves / moves.sum(axis=1, keepdims=True)), totals=totals), rare


def _scorer(model: Model):
    """Scores of each text's common words, and its other words with the codes around them and the pairs they form."""
    width = model.size + 2
    pair = lambda second, kind: pa.list_(pa.struct([("word", pa.int64()), (second, kind)]))
    fields = [
        ("n_tokens", pa.int64()),
        ("common", pa.int64()),
        ("base", pa.float64()),
        ("score", pa.float64()),
        ("rare", pair("around", pa.int32())),
        ("pairs", pair("next", pa.int64())),
    ]
    counts, totals = np.log10(np.append(model.counts, 0) + SMOOTHING), np.append(model.totals, 0.0)
    ends = np.log10(model.ends + SMOOTHING)

    @F.arrow_udf(
        "n_tokens long, common long, base double, score double, rare array<struct<word: long, around: int>>, pairs array<struct<word: long, next: long>>"
    )
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [run(texts.slice(a, b - a)) for a, b in chunks(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    def run(texts: pa.Array) -> pa.Array:
        tokens, bounds = _sequence(texts)
        at, codes = model.codes(tokens)
        end, held = tokens == _END, at >= 0
        own = np.where(held, counts[at], 0.0)
        known = held | end
        both = known & np.concatenate([[True], known[:-1]])
        steps = model.transitions[np.concatenate([[width - 1], codes[:-1]]), codes]
        value = np.where(both, steps, 0.0) + np.where(held, own - totals[np.minimum(codes, model.size)], 0.0)
        sums = lambda x: np.add.reduceat(x, bounds[:-1])
        place, around, linked = _rare_words(tokens, at, codes, width)
        words = tokens.view(np.int64)
        lists = []
        for places, name, second in ((place, "around", around.astype(np.int32)), (linked, "next", words[linked + 1])):
            entries = pa.StructArray.from_arrays([pa.array(words[places]), pa.array(second)], ["word", name])
            lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(places, bounds).astype(np.int32)), entries))
        seen = sums((held | (end & (model.ends > 0))).astype(np.int64))
        columns = [pa.array(np.diff(bounds)), pa.array(seen), pa.array(sums(np.where(end, ends, own))), pa.array(sums(value)), *lists]
        return pa.StructArray.from_arrays(columns, [name for name, _ in fields])

    return score


def score_texts(docs: DataFrame, model: Model, words: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``model`` and ``words`` are those of :func:`train`.  ``score`` is the log10
    probability of the text and its end under the class model, ``base_score``
    that under single-word frequencies; ``n_known`` counts the tokens seen in
    training.  Common words are scored where the text is read; only the rest
    move to meet their counts and classes.  None of them is frequent, so no
    word's rows crowd one task.  A null or empty text is its end alone; repeated
    rows stay.  Input columns of the added names are replaced.
    """
    size, width = model.size, model.size + 2
    scored = docs.withColumn("_s", _scorer(model)(F.col(text))).drop(text, "n_tokens", "n_known", "base_score", "score")
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()), "scores")
    transitions, totals = F.lit(model.transitions.ravel()), F.lit(model.totals)

    def move(before: Column, after: Column) -> Column:
        return F.get(transitions, (before * width + after).cast("int"))

    def met(rows: DataFrame, key: str, code: str) -> DataFrame:
        """``rows`` with the code of the word in ``key``, and how often training had it; the table grows with the texts, so it is joined by key at every size."""
        found = rows.join(words.select(F.col("word").alias(key), F.col("class").alias(code), "n").hint("merge"), key, "left")
        return found.withColumns({code: F.coalesce(code, F.lit(size)), "n": F.coalesce("n", F.lit(0))})

    before, after, code = F.expr(f"around div {width}"), F.col("around") % width, F.col("_code")
    number = F.log10(F.col("n") + SMOOTHING)
    none = F.lit(0.0)
    alone = met(scored.select("_row", F.inline("_s.rare")), "word", "_code").select(
        "_row",
        number.alias("_base"),
        (
            number
            - F.get(totals, code)
            + F.when(before != size, move(before, code)).otherwise(none)
            + F.when(after != size, move(code, after)).otherwise(none)
        ).alias("_more"),
        (F.col("n") > 0).cast("long").alias("_seen"),
    )
    pairs = met(met(scored.select("_row", F.inline("_s.pairs")), "word", "_first").drop("n"), "next", "_code")
    both = pairs.select("_row", none.alias("_base"), move(F.col("_first"), code).alias("_more"), F.lit(0).cast("long").alias("_seen"))
    sums = alone.unionByName(both).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("_base", "_more", "_seen")])
    per_token = float(np.log10(model.tokens + SMOOTHING * (model.types + 1)))
    return (
        scored.join(sums, "_row", "left")
        .withColumns(
            {
                "n_tokens": F.col("_s.n_tokens"),
                "n_known": F.col("_s.common") + F.coalesce("_seen", F.lit(0)),
                "base_score": F.col("_s.base") + F.coalesce("_base", none) - F.col("_s.n_tokens") * per_token,
                "score": F.col("_s.score") + F.coalesce("_more", none),
            }
        )
        .drop("_s", "_row", "_base", "_more", "_seen")
    )
