"""Phrase mining, nearest neighbours and token alignment against brute force, on made-up rows."""

import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from llm import nearest_neighbours, token_alignment
from llm.queries import tokenizer_file
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(_LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        holders = defaultdict(int)
        for p, a in common.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    holders[p[i : i + k]] = max(holders[p[i : i + k]], a)
        rows = []
        for p, a in common.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * holders[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], words[lang]))
        out += [(lang, i + 1, p.decode(), *rest, -score) for i, (score, _, p, *rest) in enumerate(sorted(rows)[:top])]
    return sorted(out)


VECTORS = "vec_id long, embedding array<float>, score string, node long"


def test_neighbours_of_few_vectors_are_exact(spark):
    draw = np.random.default_rng(3)
    # Lengths differ widely, 30 rows share one vector, and odd rows take no part.
    vectors = [(draw.standard_normal(8) * draw.choice([0.1, 1, 5])).astype(np.float32).tolist() for _ in range(150)] + [[1.0] * 8] * 30
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 3]
    rows = [(i, v, "mine", 1) for i, v in enumerate([*vectors, *odd])] + [(None, vectors[0], None, None), (0, vectors[0], "again", 2)]
    found = defaultdict(list)
    for r in nearest_neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, round(r.score, 9)))
    table = np.array(vectors, float)
    want = {}
    for q in range(0, len(vectors), 20):
        score = table @ table[q]
        order = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-round(score[i], 9), i))[:10]
        want[q] = [(i, round(score[i], 9)) for i in order]
    assert found == want


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], None, None), (20, [0.5, 0.5], None, None)], VECTORS)
    found = nearest_neighbours.nearest(rows, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 20, 0.5), (20, 1, 0, 0.5)]
    assert nearest_neighbours.nearest(rows.where("false"), F.lit(True)).count() == 0
    assert nearest_neighbours.nearest(rows.where("vec_id = 0"), F.lit(True)).count() == 0


def test_visitors_are_counted_in_one_row_for_each_block():
    draw = np.random.default_rng(11)
    near = (draw.integers(0, 5, (400, nearest_neighbours.NEIGHBOURS)) << 16) + draw.integers(1, 900, (400, nearest_neighbours.NEIGHBOURS))
    columns = {"node": np.arange(400) + 1, "code": [b"made up"] * 400, "near": [n.tobytes() for n in near]}
    columns |= {"sims": [np.ones(near.shape[1], np.float32).tobytes()] * 400, "fresh": [np.ones(near.shape[1], np.int8).tobytes()] * 400}
    lists = [pa.RecordBatch.from_pydict(columns)] * 2
    visits = nearest_neighbours._visits(nearest_neighbours.NEIGHBOURS, False)
    sent = Counter(block for batch in visits(lists) for block in batch.column("block").to_pylist())
    rows = [(r["block"], r["visitors"]) for batch in nearest_neighbours._visitors(visits)(lists) for r in batch.to_pylist()]
    assert sorted(rows) == sorted([(block, count // 2) for block, count in sent.items()] * 2)


def test_crowded_blocks_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "VISITORS", 100)
    # 350 vectors name one neighbour in block 7; each also visits its own home, block 0.
    near, sims, fresh = np.array([(7 << 16) + 1]).tobytes(), np.ones(1, np.float32).tobytes(), b"\x01"
    lists = spark.createDataFrame([(i, b"made up", near, sims, fresh) for i in range(1, 351)], nearest_neighbours._LISTS)
    some = lists.where("node <= 50")
    scan = nearest_neighbours._visits(nearest_neighbours.NEIGHBOURS, False)
    found = nearest_neighbours._in_parts((lists, scan), (some, scan)).select("block", "part", "node").collect()
    assert Counter(r.block for r in found) == {0: 400, 7: 400}
    assert {r.part for r in found} == {0, 1, 2, 3}
    assert len({(r.block, r.part, r.node) for r in found}) == 700


def _groups(text, first, second):
    """Aligned groups by the bytes at which tokens of both end."""
    if not text:
        return ""
    one, two = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    letters = token_alignment._byte_of_letter()
    a = [bytes(letters[c] for c in t) for t in one.tokens]
    b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in two for p in [second.id_to_piece(i)]]
    if not b"".join(a) == b"".join(b) == (" " + text).encode():
        return ""
    ends_a, ends_b = np.cumsum([len(t) for t in a]), np.cumsum([len(t) for t in b])
    shared = [-1, *np.flatnonzero(np.isin(ends_a, ends_b))], [-1, *np.flatnonzero(np.isin(ends_b, ends_a))]
    cut = lambda ids, ends: [",".join(map(str, ids[i + 1 : j + 1])) for i, j in zip(ends, ends[1:])]
    return ";".join(f"{x}|{y}" for x, y in zip(cut(one.ids, shared[0]), cut(two, shared[1])))


def test_alignment_equals_both_tokenizers(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, second = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path)
    first.encode_special_tokens = True
    texts = [
        " ", "  two  spaces \n and\tmore  ", "a  b 　c à la", "▁mark", "<|endoftext|> <s></s> <0x41>", "it's 1234567 ½ ﬁ don't",
        "the cat " * 3, "the cat " * 3, "word" * 400 + " end", "  x ", "🙂🙃 é́", "x " * 40_000,
    ]
    docs = odd_docs.select("text", "score", "n_tokens").union(spark.createDataFrame([(t, "mine", 0) for t in texts], "text string, score string, n_tokens long"))
    texts = [r.text for r in docs.collect()]
    with open(path, "rb") as file:
        aligned = token_alignment.align_texts(docs.withColumn("own", F.col("text")), tokenizer_file("byte_bpe_50k.json"), file.read())
    found = token_alignment.count_links(aligned).collect()
    links, seen = [], Counter()
    for text in texts:
        groups = [[side.split(",") for side in g.split("|")] for g in _groups(text, first, second).split(";") if g]
        links.append([(a, b) for x, y in groups for a in x for b in y])
        seen.update(set(links[-1]))
    most = defaultdict(int)
    for (a, _), n in seen.items():
        most[a] = max(most[a], n)
    want = [(t or "", _groups(t, first, second), len(x), sum(seen[p] == most[p[0]] for p in x), sum(seen[p] for p in x)) for t, x in zip(texts, links)]
    assert sorted((r.own or "", r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == sorted(want)
