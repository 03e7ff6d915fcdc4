"""Byte-pair encoding by speculation: guess tokens greedily, verify pairs, merge only what fails.

A pre-token is first cut by longest match.  That cut is the byte-pair encoding
exactly if no merge across any of its token borders comes before the merges
that built the two neighbours, which is tested for all borders of a run of
texts at once.  Only pre-tokens with a failing border go through the merges
one by one.  Encoded pre-tokens are kept for reuse, so common ones cost a
lookup.  Everything happens where the text is read, without a shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.word_arrays import HashTable, chunks, hash_spans, spread, text_buffers

_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)
_NEVER = np.int64(1 << 40)
#: Longer pre-tokens are merged at once: guessing cuts one token a step.
_LONGEST_GUESS = 128


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _character_classes() -> np.ndarray:
    import regex

    table = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            first = ord(every[run.start()])
            table[first : ord(every[run.end() - 1]) + 1] = kind
    return table


class ByteBpe:
    """The encoder and decoder of one byte-level tokenizer, given as its file's content.

    ``tables`` are those of another codec for the same file; without them they are built.
    """

    def __init__(self, tokenizer_json: str, tables: dict | None = None) -> None:
        self._json, self._exact = tokenizer_json, None
        if tables is None:
            self._build(json.loads(tokenizer_json))
        else:
            self.__dict__.update(tables)
        self._forget()

    def tables(self) -> dict:
        """What is worth handing to other processes: arrays of a fixed size for each vocabulary."""
        kept = ("_special", "_bytes", "_length", "_start", "_rank", "_left", "_right", "_pair_keys", "_pair_ranks", "_size")
        return {k: getattr(self, k) for k in (*kept, "_sound", "_steps", "_below", "_token", "_classes")}

    def _merge_exactly(self, words: list[str]) -> list[list[int]]:
        if self._exact is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self._exact = Tokenizer.from_str(self._json)
            self._exact.no_truncation()
            self._exact.no_padding()
        return [x.ids for x in self._exact.encode_batch_fast(words, add_special_tokens=False)]

    def _build(self, spec: dict) -> None:
        alphabet = _byte_alphabet()
        vocabulary = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        self._special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        spelled = vocabulary | self._special
        size = max(spelled.values()) + 1
        texts = [b""] * size
        for word, token in spelled.items():
            texts[token] = word
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._length = np.array([len(t) for t in texts])
        self._start = np.cumsum(self._length) - self._length
        self._load_merges(spec, size)
        self._load_trie(vocabulary)
        self._classes = _character_classes()

    def _load_merges(self, spec: dict, size: int) -> None:
        ids = spec["model"]["vocab"]
        self._rank = np.full(size, -1, np.int64)
        self._left, self._right = np.arange(size), np.arange(size)
        keys = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            token = ids[a + b]
            self._rank[token], self._left[token], self._right[token] = rank, ids[a], ids[b]
            keys.append(ids[a] * size + ids[b])
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks, self._size = np.array(keys)[order], order, size
        built = np.flatnonzero(self._rank >= 0)
        #: Tokens that their own merges don't lead to are never guessed right.
        self._sound = np.ones(size, bool)
        self._sound[built] = ~self._crossed(self._left[built], self._right[built], self._rank[built])

    def _load_trie(self, vocabulary: dict[bytes, int]) -> None:
        """Nodes for all beginnings of tokens; a step is found by its node and byte in one sorted list."""
        nodes: dict[bytes, int] = {b"": 0}
        steps = []
        for word in vocabulary:
            at = 0
            for i in range(1, len(word) + 1):
                below = nodes.get(word[:i])
                if below is None:
                    below = nodes[word[:i]] = len(nodes)
                    steps.append(at * 256 + word[i - 1])
                at = below
        # Nodes are numbered as their steps are listed, so the order gives the node.
        order = np.argsort(steps)
        self._steps, self._below = np.array(steps, np.int32)[order], (order + 1).astype(np.int32)
        self._token = np.full(len(nodes), -1, np.int32)
        for word, token in vocabulary.items():
            self._token[nodes[word]] = token

    def _forget(self) -> None:
        self._known, self._ids = HashTable(500_000), np.zeros(0, np.uint32)
        self._known_start, self._known_length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _crossed(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether a merge across the border of two tokens comes before both are built.

        Walks back in time: the later built neighbour is taken apart first.  With
        ``before``, the rank at which the two join, their own join doesn't count.
        """
        out = np.zeros(len(left), bool)
        at = np.arange(len(left))
        a, b = left.copy(), right.copy()
        ends_a = np.full(len(a), _NEVER) if before is None else before.copy()
        ends_b = ends_a.copy()
        while len(at):
            keys = a * self._size + b
            place = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
            merge = np.where(self._pair_keys[place] == keys, self._pair_ranks[place], _NEVER)
            hit = (merge < ends_a) & (merge <= ends_b) & (merge < _NEVER)
            if before is not None:
                hit &= merge != before[at]
            out[at[hit]] = True
            rank_a, rank_b = self._rank[a], self._rank[b]
            go = ~hit & ((rank_a >= 0) | (rank_b >= 0))
            at, a, b, ends_a, ends_b, rank_a, rank_b = (x[go] for x in (at, a, b, ends_a, ends_b, rank_a, rank_b))
            undo_b = rank_b >= rank_a
            ends_b, b = np.where(undo_b, rank_b, ends_b), np.where(undo_b, self._left[b], b)
            ends_a, a = np.where(undo_b, ends_a, rank_a), np.where(undo_b, a, self._right[a])
        return out

    def _guess(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest-match tokens of each span, in order, and the span each belongs to."""
        tokens, owners, at, span = [], [], start.copy(), np.arange(len(start))
        while len(at):
            token, after = np.full(len(at), -1, np.int64), at.copy()
            walk, place, node = np.arange(len(at)), at.copy(), np.zeros(len(at), np.int32)
            while len(walk):
                step = node * 256 + data[place]
                found = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
                node = np.where(self._steps[found] == step, self._below[found], -1)
                place = place + 1
                accepted = (node >= 0) & (self._token[node] >= 0)
                token[walk[accepted]], after[walk[accepted]] = self._token[node[accepted]], place[accepted]
                go = (node >= 0) & (place < end[span[walk]])
                walk, place, node = walk[go], place[go], node[go]
            tokens.append(token)
            owners.append(span)
            more = after < end[span]
            at, span = after[more], span[more]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(tokens)[order], owner[order]

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode new pre-tokens and keep them; returns their places."""
        short = end - start <= _LONGEST_GUESS
        fails = ~short
        spans = np.flatnonzero(short)
        tokens, owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(spans):
            tokens, owner = self._guess(data, start[spans], end[spans])
            owner = spans[owner]
            fails[owner[~self._sound[tokens]]] = True
            border = np.flatnonzero(owner[1:] == owner[:-1])
            pairs, back = np.unique(tokens[border] * self._size + tokens[border + 1], return_inverse=True)
            crossed = self._crossed(pairs // self._size, pairs % self._size)
            fails[owner[border[crossed[back]]]] = True
        lengths = np.bincount(owner, minlength=len(start))
        again = np.flatnonzero(fails)
        good = ~fails[owner]
        kept, lengths[again] = tokens[good], 0
        if len(again):
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[again].tolist(), end[again].tolist(), strict=True)]
            merged = self._merge_exactly(words)
            lengths_again = np.fromiter(map(len, merged), np.int64, len(merged))
            flat = np.fromiter((i for ids in merged for i in ids), np.int64, int(lengths_again.sum()))
            first = np.cumsum(lengths) - lengths
            first[again] = len(kept) + np.cumsum(lengths_again) - lengths_again
            lengths[again] = lengths_again
            kept = np.concatenate([kept, flat])
        else:
            first = np.cumsum(lengths) - lengths
        base, count = len(self._ids), len(self._known_start)
        self._ids = np.concatenate([self._ids, kept.astype(np.uint32)])
        self._known_start = np.concatenate([self._known_start, first + base])
        self._known_length = np.concatenate([self._known_length, lengths])
        places = np.arange(count, count + len(start))
        self._known.add(hashes, places)
        return places

    def _split(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """First byte of every pre-token.

        Runs of letters, of numbers and of other signs, each with one space before
        it; English contractions apart; white space otherwise by itself.
        """
        size = len(data)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        kind = self._classes[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            byte = padded[lead].astype(np.int64)
            more = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            code = byte & (0x3F >> more)
            for i in (1, 2, 3):
                code = np.where(more >= i, code << 6 | (padded[lead + i] & 0x3F), code)
            classes = self._classes[np.minimum(code, 0x10FFFF)]
            kind[lead] = classes
            for i in (1, 2, 3):
                inside = (more >= i) & (lead + i < size)
                kind[lead[inside] + i] = classes[inside]
        edge = np.zeros(size + 1, bool)
        edge[bounds] = True
        raw = data.tobytes()
        for word in self._special:
            at = raw.find(word)
            while at >= 0:
                if not edge[at + 1 : at + len(word)].any():
                    kind[at : at + len(word)] = _SPECIAL
                    edge[[at, at + len(word)]] = True
                at = raw.find(word, at + len(word))
        first = edge[:-1].copy()
        first[1:] |= kind[1:] != kind[:-1]
        # One space goes with what follows; other white space before a word stands alone.
        ends = np.flatnonzero(first[1:] & (kind[:-1] == _SPACE) & ~edge[1:-1])
        last = ends - _width(data, ends)
        blank = data[ends] == 32
        first[last + 1] = True
        first[ends[blank] + 1] = False
        # Contractions begin at an apostrophe that no space precedes.
        quote = np.flatnonzero((data == 39) & first[:size])
        if len(quote):
            one, two = padded[quote + 1], padded[quote + 2]
            short = np.isin(one, list(b"stmd"))
            long = (two == 101) & ((one == 114) | (one == 118)) | (one == 108) & (two == 108)
            length = np.where(short, 2, np.where(long, 3, 0))
            past = np.minimum(quote + length, size)
            cut = (length > 0) & ~edge[np.minimum(quote + 1, size)] & ~((length == 3) & edge[np.minimum(quote + 2, size)])
            quote, past = quote[cut], past[cut]
            first[quote + 1] = False
            first[past[past < size]] = True
        return np.flatnonzero(first)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers, end to end."""
        runs = [self._encode_run(texts.slice(a, b - a)) for a, b in chunks(texts)]
        return pa.concat_arrays(runs) if runs else pa.array([], pa.binary())

    def _encode_run(self, texts: pa.Array) -> pa.Array:
        data, bounds = text_buffers(texts)
        if not len(data):
            return pa.array([b""] * len(texts), pa.binary())
        start = self._split(data, bounds[bounds < len(data)])
        end = np.append(start[1:], len(data))
        distinct, one, place = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        if self._known.full(len(distinct)):
            self._forget()
        known, places = self._known.find(distinct)
        new = np.flatnonzero(~known)
        if len(new):
            places[new] = self._learn(data, start[one[new]], end[one[new]], distinct[new])
        lengths = self._known_length[places][place]
        ids = self._ids[spread(self._known_start[places][place], lengths)]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return _binary(ids.astype("<u4").view(np.uint8), sums[np.searchsorted(start, bounds)] * 4)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
        ids = ids.fill_null(b"")
        parts = []
        for a, b in chunks(ids):
            data, bounds = text_buffers(ids.slice(a, b - a))
            tokens = np.ascontiguousarray(data).view("<u4").astype(np.int64)
            lengths = self._length[tokens]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            raw = _binary(self._bytes[spread(self._start[tokens], lengths)], sums[bounds // 4])
            try:
                parts.append(raw.cast(pa.string()))
            except pa.ArrowInvalid:
                parts.append(pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _width(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Bytes of the character that ends at each place."""
    width = np.ones(len(last), np.int64)
    for _ in range(3):
        inside = (data[last - width + 1] & 0xC0) == 0x80
        width += inside
    return width


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(bounds.astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data).tobytes())])


def encoder(spark: SparkSession, tokenizer_json: str):
    """A column function: text to its packed ids and the text that these decode to.

    The vocabulary's tables are built once and broadcast; their size depends on
    the vocabulary alone.  A Python worker keeps its codec, with the pre-tokens
    it has met, for all its tasks.
    """
    shared = spark.sparkContext.broadcast({"tables": ByteBpe(tokenizer_json).tables(), "json": tokenizer_json})

    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        if "codec" not in own:
            own["codec"] = ByteBpe(own["json"], own["tables"])
        codec = own["codec"]
        for texts in batches:
            ids = codec.encode(texts)
            yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and ``decoded`` for each text.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers; null
    and empty texts have none, and decode to empty text.  Input columns of these
    names are replaced; repeated rows stay.
    """
    coded = docs.withColumn("_coded", encoder(docs.sparkSession, tokenizer_json)(F.col(text)))
    return coded.withColumns(
        {
            "ids": F.col("_coded.ids"),
            "n_tokens": (F.octet_length("_coded.ids") / 4).cast("long"),
            "decoded": F.col("_coded.decoded"),
        }
    ).drop("_coded")
