"""Operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from llm import bpe_codec, class_lm, decontamination, html_extraction, jaccard_join, quality_classifier, quality_rules, substring_dedup, token_counts, url_filters
from llm.queries import SITE_RULES, tokenizer_file
from llm.word_arrays import split_words

DRAW = random.Random(11)
WORDS = "sun moon tree river stone cloud bird fish wind rain snow leaf root seed hill".split()


def _text(size, words=WORDS):
    return " ".join(DRAW.choices(words, k=size))


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _plain(text):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))


def _check_passages(spark, items, texts):
    windows = {}
    for i, item in enumerate(items):
        words = _plain(item)
        size = min(10, len(words))
        for s in range(len(words) - size + 1):
            if size:
                windows.setdefault(tuple(words[s : s + size]), set()).add(i)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(_docs(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = _plain(text), set(), set()
        for window, owners in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s : s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    ids |= owners
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(words), len(hit), ids)


def test_passages_match_brute_force(spark):
    items = [_text(30) for _ in range(4)] + ["sun moon", "River", "", _text(10)]
    texts = [_text(40) + ". " + " ".join(items[i % 4].split()[i : i + 12]).upper() + "! " + _text(9, ["zig", "zag", "sun", "moon"]) for i in range(15)] + [None, ""]
    _check_passages(spark, items, texts)


def test_passages_in_text_that_repeats_words_match_brute_force(spark):
    periods = [" ".join(f"{w}{k}" for k in range(size)) for size in range(1, 8) for w in ("ba", "du", "ki")]
    tails = [f"this is the final answer {i}" for i in range(len(periods))]
    items = [" ".join(p.split() * 10) for p in periods[::2]] + [" ".join((p.split() * 5)[:5]) + " " + t for p, t in zip(periods, tails, strict=True)]
    items += ["no " * 10, "no " * 7]
    texts = [" ".join((p.split() * 30)[:30]) + " " + " ".join((p.split() * 5)[:5]) + " " + t for p, t in zip(periods, tails, strict=True)]
    _check_passages(spark, items, [*texts, "no " * 100, "no " * 12])


@pytest.mark.parametrize("window", [3, 35, 50])
def test_repeated_windows_match_brute_force(spark, window):
    shared = _text(70)
    texts = [_text(DRAW.randrange(80)) + " " + shared[DRAW.randrange(60) :] + "\n" + _text(20) for _ in range(12)] + ["a " * 120, None, "", texts_copy := _text(60), texts_copy]
    counts = Counter(tuple(w[i : i + window]) for t in texts for w in [_spaced(t)] for i in range(len(w) - window + 1))
    for row in substring_dedup.remove_repeats(_docs(spark, texts), window).collect():
        words, gone = _spaced(row.text), set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        assert (row.n_words, row.n_removed, row.kept) == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_near_copies_match_all_pairs(spark, monkeypatch):
    # Small blocks, so that groups are split as very large ones are.
    monkeypatch.setattr(jaccard_join, "_BLOCK", 8)
    texts = []
    for _ in range(4):
        base = _text(120, [f"w{i}" for i in range(500)]).split()
        for _ in range(20):
            copy = list(base)
            for _ in range(DRAW.randrange(4)):
                copy[DRAW.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), "two words", "Two, words", "", None]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := _plain(t)) else set() for t in texts]
    near = [[bool(a and b) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    label = list(range(len(sets)))
    for _ in label:
        label = [min([label[i], *(label[j] for j in range(len(sets)) if near[i][j])]) for i in range(len(sets))]
    for row in jaccard_join.near_copies(_docs(spark, texts)).collect():
        assert (row.class_id, row.n_links) == (label[row.doc_id], max(0, sum(near[row.doc_id]) - 1))


def test_pruning_spares_pairs_that_may_reach_the_threshold():
    draw = np.random.default_rng(3)
    for size in (32, 128, 288):
        least = jaccard_join.fewest_matches(size, 0.8, 1e-6)
        assert 0 < least < 0.8 * size and (draw.binomial(size, 0.8, 100_000) >= least).mean() > 0.9999


PIECES = ["a", "aa", "'", "'s", "'re", " ", "  ", "\n", "\t", "é", "ç", "1", "23", "!", "<|endoftext|>", "<|endof", "日本", "the", "ing", "́", "x" * 140, "\r\n", " ", "ThE", ".", ","]


def test_token_ids_and_counts_equal_the_tokenizers():
    from llm.word_arrays import HashTable
    from tokenizers import Tokenizer

    texts = [None, "", " ", *("".join(DRAW.choices(PIECES, k=DRAW.randrange(1, 15))) for _ in range(3000)), *("".join(DRAW.choices("aeithn ", k=30)) for _ in range(3000))]
    source = tokenizer_file("byte_bpe_50k.json")
    codec, exact = bpe_codec.ByteBpe(source), Tokenizer.from_str(source)
    coded = codec.encode(pa.array(texts))
    want = [exact.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in coded.to_pylist()] == want
    assert codec.decode(coded).to_pylist() == [exact.decode(ids, skip_special_tokens=False) for ids in want]
    counter = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    counts = token_counts._count_run(pa.array(texts), counter, HashTable())
    assert counts.tolist() == [len(counter.encode(t or "", add_special_tokens=False)) for t in texts]


def test_class_model_separates_kinds_of_text_and_sums_to_one(spark):
    kinds = [[f"{c}{i}" for i in range(30)] for c in "ab"]
    texts = [_text(40, kinds[i % 2]) for i in range(80)]
    model, counts = class_lm.train(_docs(spark, texts))
    held = class_lm.score_texts(_docs(spark, [_text(40, kinds[0]), _text(20, kinds[0]) + " " + "never seen"]), model, counts).orderBy("doc_id").collect()
    assert held[0].score > held[0].base_score and (held[0].n_tokens, held[0].n_known, held[1].n_known) == (41, 41, 21)
    assert np.allclose((10**model.transitions).sum(axis=1), 1)


def test_every_training_word_has_a_class_and_scores_match_brute_force(spark):
    texts = [_text(30, [f"{c}{i}" for i in range(40)]) for c in "abab" * 10] + ["Once only", "", None]
    held = [_text(12, ["a1", "b2", "never", "seen", "once"]) for _ in range(8)] + ["", None]
    model, rare = class_lm.train(_docs(spark, texts), classes=4, held=10)
    scored = class_lm.score_texts(_docs(spark, held), model, rare).orderBy("doc_id").collect()

    lists = [[*(w.lower() for w in _spaced(t)), None] for t in texts]
    counts = Counter(w for words in lists for w in words)
    names = [w for w in counts if w]
    hashes = split_words(pa.array([" ".join(names)])).hash
    classes = dict(zip(model.words.tolist(), model.classes.tolist(), strict=True)) | {r.word % 2**64: r["class"] for r in rare.collect()}
    code = {w: classes[h] for w, h in zip(names, hashes.tolist(), strict=True)} | {None: 5}
    assert len(classes) == len(names) and len(model.words) == 10 and len({code[w] for w in names if w[0] in "ab"}) > 1

    mass = Counter()
    for word, n in counts.items():
        mass[code[word]] += n
    kinds, tokens = Counter(code.values()), sum(counts.values())
    moves = Counter((code[a], code[b]) for words in lists for a, b in zip([None, *words], words, strict=False))
    prior = [mass[c] / tokens * 2 if c != 4 else 0.5 for c in range(6)]
    for row, text in zip(scored, held, strict=True):
        words = [*(w.lower() for w in _spaced(text)), None]
        score = base = 0.0
        for before, word in zip([None, *words], words, strict=False):
            a, b = code.get(before, 4), code.get(word, 4)
            score += np.log10((moves[a, b] + prior[b]) / sum(moves[a, c] + prior[c] for c in range(6)))
            if word:
                score += np.log10((counts[word] + 0.5) / (mass[b] + 0.5 * max(kinds[b], 1)))
            base += np.log10((counts[word] + 0.5) / (tokens + 0.5 * (len(counts) + 1)))
        assert np.allclose([row.score, row.base_score], [score, base], rtol=1e-9)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))


def test_statistics_match_brute_force_and_outliers_go(spark):
    texts = [_text(200) + "\n" + _text(50) for _ in range(60)] + ["a b c d e f " * 9, "same line x\nsame line x\n\n", "#1 | <b> & $", None, " ".join(w + "***" for w in _text(200).split())]
    docs = _docs(spark, texts).selectExpr("*", "'en' AS lang", "'s' AS source")
    rows = {r.doc_id: r for r in quality_rules.reject_outliers(quality_rules.text_statistics(docs)).collect()}
    for i, text in enumerate(texts):
        words, again = _spaced(text), set()
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        for k, gram in enumerate(grams):
            if grams.count(gram) > 1:
                again |= set(range(k, k + 5))
        lines = [x for x in (text or "").split("\n") if _spaced(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 65))


def test_classifier_is_accurate_on_held_out_texts(spark):
    texts = [_text(DRAW.randrange(30, 90)) if i % 3 else " | ".join(_text(40).split()) for i in range(600)]
    docs = _docs(spark, texts)
    trees = quality_classifier.train_classifier(docs, docs.where("doc_id < 400").selectExpr("doc_id", "CAST(doc_id % 3 > 0 AS int) AS quality"))
    held = quality_classifier.score_quality(docs.where("doc_id >= 400"), trees).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held]) > 0.98


MENU = "<nav><a href=1>Home</a><a href=2>News</a></nav>"
PARTS = {"aside": "<aside>Read more</aside>", "comments": '<div class="comments"><p>I agree with all of this, really.</p></div>', "form": "<form>Name <input></form>"}


def test_article_text_is_found_on_pages_of_other_shapes(spark):
    body = lambda: "".join(f"<p>{_text(30).capitalize()} &amp; {_text(9)}.<br>" for _ in range(4))
    telling = [(i, f"<html><body>{MENU}<div class=ad>Buy now</div><article><h1>{_text(5)}</h1>{body()}</article><footer>&copy; us</footer>") for i in range(60)]
    field = html_extraction.train_extractor(spark.createDataFrame(telling, "page_id long, html string"))
    inner = f"<h1>A title</h1>{body()}"
    want = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner)).split())
    pages = [f"<body>{MENU}<article>{inner}{part}</article>{part}<script>x='<p>no</p>'</script>" for part in PARTS.values()]
    pages += [f"<body>{MENU}<div><div>{inner}</div></div><footer>Contact</footer>"]
    pages += [f'<body>{MENU}<div class="layout no-sidebar"><article>{inner}</article></div><footer>Contact</footer>']
    pages += [f'<body>{MENU}<article class="post category-social">{inner}</article>{PARTS["comments"]}<footer>Contact</footer>']
    pages += [f"<body><form>{MENU}{part}<footer>Contact</footer></form>" for part in (f"<article>{inner}</article>", f"<div>{inner}</div>")]
    pages += [f'<body>{MENU}<article>{inner}</article><div class="comments"><article class="comment"><p>I agree with all of this, really.</p></article></div>']
    found = html_extraction.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"), field).orderBy("page_id")
    assert [r.text for r in found.collect()] == [want] * len(pages)


def test_longest_article_is_not_lost_beside_a_teaser():
    page = f'<article>Read this too</article><article class="post category-social"><h1>A title</h1><div class="entry"><p>{_text(50)}</p></div></article>'
    assert [b.place for b in html_extraction.page_blocks(page)] == ["article"] * 3


def test_site_rules_and_patterns(spark):
    urls = {
        "https://A.Example.org/en/12?x#y": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://x.com/fr/1": ("com/fr/", "allow"),
        "http://x.com/FR/1": (None, "allow"),
        "http://spam-farm.net/": (None, "block"),
        "http://spam-farmer.net/": (None, "allow"),
        "http://x.org": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_filters.filter_urls(pages, SITE_RULES, ["spam-farm"])
    assert {r.url: (r.rule, r.verdict) for r in found.collect()} == urls


def test_rules_from_tables_match_brute_force(spark):
    sites = [(f"site{i}.org", f"/{'ab'[i % 2]}/", "block" if i % 3 else "allow") for i in range(3000)]
    patterns = [f"Bad-{i}" for i in range(500)]
    urls = [f"https://www.site{i}.org/{'ab'[i % 4 // 2]}/bad-{i * 7}" for i in range(0, 3100, 31)] + [None] * 50
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    tables = spark.createDataFrame([*sites, (None, "/", "block")], "host string, path string, verdict string"), spark.createDataFrame([(p,) for p in patterns], "pattern string")
    verdicts = {host + path: verdict for host, path, verdict in sites}
    want = []
    for url in urls:
        rule = re.sub(r"https://www\.(.*/)bad.*", r"\1", url or "")
        blocked = url is not None and int(url.rsplit("-", 1)[1]) < 500
        want.append((url, rule if rule in verdicts else None, verdicts.get(rule, "block" if blocked else "allow")))
    found = url_filters.filter_urls(pages, *tables).collect()
    assert Counter((r.url, r.rule, r.verdict) for r in found) == Counter(want)


def test_repeats_keep_a_column_that_is_named_like_a_hash(spark):
    docs = _docs(spark, [_text(50)]).selectExpr("*", "'mine' AS text_hash")
    assert substring_dedup.remove_repeats(docs).first().text_hash == "mine"
