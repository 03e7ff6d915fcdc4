"""Main text of web pages: a linear-chain conditional random field over their text blocks.

A page is cut into blocks, the runs of text between block tags.  Each block gets
features from its enclosing tags and from its text, and the chain decides for
all blocks of a page at once which of them belong to the article.

Pages whose markup names their parts label themselves: blocks nearest to an
article or main element are text, those nearest to menus, notices and the like
are not.  Every such page also trains once without the features of its
containers, so that pages without telling markup are judged by their text, and
once with its texts' features in reverse order, so that containers keep their weight.
"""

from __future__ import annotations

import html as html_entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most pages that the field is trained on, drawn evenly by a hash of the id.
MAX_TRAINING_PAGES = 400

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<(?P<raw>script|style|noscript|template|title|svg|iframe|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names join words by marks, digits or capitals: comment-list, commentList.
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

_INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
#: Tags, and words in class, id or role, that mark what surrounds an article.
_AROUND = frozenset(
    "nav menu footer aside sidebar ad ads advert advertisement banner promo sponsor sponsored cookie cookies consent notice popup modal"
    " share sharing social related recommended comment comments disqus reply replies respond responses opinions form search login signup subscribe newsletter"
    " breadcrumb breadcrumbs pagination pager widget toolbar masthead copyright button select dialog navigation contentinfo complementary".split()
)
_ARTICLE = frozenset("article main content post entry story".split())


class Block(NamedTuple):
    text: str
    place: str  # "article", "around" or "" by the nearest telling container
    wrapped: bool  # whether a container further out is named like an article's surroundings
    tag: str
    linked: int  # characters within links


#: Telling containers from the outermost in: what each says, and where on the page it begins.
Containers = tuple[tuple[str, int], ...]


def _within(tag: str, rest: str, above: Containers, at: int) -> Containers:
    """``above`` with what an element's names say, and then its tag, which counts for more."""
    if tag in ("html", "body"):
        return above
    names = {w.lower() for m in _NAMES.finditer(rest) for w in _NAME_WORD.findall(m[1] or m[2] or m[3] or "")} if "=" in rest else set()
    if names & _AROUND:
        above += (("around", at),)
    elif names & _ARTICLE and tag not in _AROUND:
        above += (("article", at),)
    if tag in _AROUND or (tag == "header" and (not above or above[-1][0] != "article")):
        return (*above, ("around", at))
    return (*above, ("article", at)) if tag in ("article", "main") else above


def _places(containers: list[Containers], sizes: list[int]) -> list[tuple[str, bool]]:
    """Each block's ``place`` and ``wrapped``, judged by all blocks of the page and their ``sizes``.

    What holds the whole page surrounds no article.  An article within comments or
    a sidebar is part of them, unless it is the page's longest or all articles of
    the page stand in such containers.
    """
    shared = set(containers[0]).intersection(*containers) if containers else set()
    own = [[(kind, at) for kind, at in c if kind == "article" or (kind, at) not in shared] for c in containers]
    articles, lengths, free = [], Counter(), False
    for held, size in zip(own, sizes, strict=True):
        last = max((i for i, (kind, _) in enumerate(held) if kind == "around"), default=-1)
        article = held[last + 1][1] if last + 1 < len(held) else None
        articles.append(article)
        if article is not None:
            lengths[article] += size
            free |= last < 0
    longest = max(lengths, key=lengths.__getitem__, default=None)
    places = []
    for held, every, article in zip(own, containers, articles, strict=True):
        place = held[-1][0] if held else ""
        if free and article != longest and any(kind == "around" for kind, _ in held):
            place = "around"
        places.append((place, any(kind == "around" for kind, _ in every[:-1])))
    return places


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space as single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, Containers]] = []
    containers: list[Containers] = []
    linked = links = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html_entities.unescape("".join(parts)).split())
        if text:
            block_tag = next((t for t, _ in reversed(open_tags) if t not in _INLINE), "")
            blocks.append(Block(text, "", False, block_tag, linked))
            containers.append(open_tags[-1][1] if open_tags else ())
        parts.clear()
        linked = 0

    def shut(tag: str, implied: bool = False) -> None:
        """Close the nearest open ``tag``; where no end tag says so, only one that no other block stands in."""
        nonlocal links
        for i in range(len(open_tags) - 1, -1, -1):
            if implied and open_tags[i][0] not in (tag, "p") and open_tags[i][0] not in _INLINE:
                return
            if open_tags[i][0] == tag:
                links -= sum(t == "a" for t, _ in open_tags[i:])
                del open_tags[i:]
                return

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += links and token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            finish()
        if token["close"]:
            shut(tag)
        elif tag not in _VOID and not token["rest"].endswith("/"):
            if tag not in _INLINE:
                shut("p", implied=True)
            if tag in _CLOSED_BY_SAME:
                shut(tag, implied=True)
            open_tags.append((tag, _within(tag, token["rest"], open_tags[-1][1] if open_tags else (), at)))
            links += tag == "a"
    parts.append(page[at:])
    finish()
    return [b._replace(place=place, wrapped=wrapped) for b, (place, wrapped) in zip(blocks, _places(containers, [len(b.text) for b in blocks]), strict=True)]


_FEATURES = ["bias", "article", "around", "wrapped", "heading", "paragraph", "item", "other", *[f"words{i}" for i in range(6)], *[f"links{i}" for i in range(4)]]
_FEATURES += ["sentence", "rights", "first", "last"]
_INDEX = {name: i for i, name in enumerate(_FEATURES)}


def _block_features(blocks: list[Block], markup: bool = True, wording: bool = True) -> list[list[int]]:
    """Features of each block's containers (``markup``) and of its text (``wording``)."""
    rows = []
    for i, block in enumerate(blocks):
        places = [block.place] * bool(block.place) + ["wrapped"] * block.wrapped if markup else []
        if not wording:
            rows.append([_INDEX[n] for n in ["bias", *places]])
            continue
        words = block.text.count(" ") + 1
        kind = "heading" if re.fullmatch("h[1-6]", block.tag) else {"p": "paragraph", "li": "item"}.get(block.tag, "other")
        names = ["bias", kind, f"words{min(5, int(math.log2(words)))}", f"links{min(3, 4 * block.linked // max(1, len(block.text)))}"]
        names += ["sentence"] * (block.text[-1] in ".!?…\"»”") + ["rights"] * ("©" in block.text)
        names += ["first"] * (i == 0) + ["last"] * (i == len(blocks) - 1) + places
        rows.append([_INDEX[n] for n in names])
    return rows


class Field(NamedTuple):
    """Scores of features for a block being text, and of two neighbours' labels."""

    weights: np.ndarray
    moves: np.ndarray  # [label before, label]

    def decode(self, rows: list[list[int]]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        weights, ((stay, enter), (leave, keep)) = self.weights.tolist(), self.moves.tolist()
        no, yes, back = 0.0, 0.0, []
        for i, row in enumerate(rows):
            score = sum(weights[f] for f in row)
            if not i:
                no, yes = 0.0, score
                continue
            back.append((leave + yes > stay + no, keep + yes > enter + no))
            no, yes = max(stay + no, leave + yes), score + max(enter + no, keep + yes)
        label = yes > no
        out = [label] if rows else []
        for from_no, from_yes in reversed(back):
            label = from_yes if label else from_no
            out.append(label)
        return out[::-1]


def fit_field(pages: list[tuple[list[list[int]], list[bool]]], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Weights by gradient ascent on the pages' log-likelihood, all pages side by side."""
    weights, moves = np.zeros(len(_FEATURES)), np.zeros((2, 2))
    pages = [p for p in pages if p[0]]
    if not pages:
        weights[[_INDEX["article"], _INDEX["around"], _INDEX["links3"]]] = 4, -4, -2
        return Field(weights, moves)
    length = max(len(rows) for rows, _ in pages)
    x = np.zeros((len(pages), length, len(_FEATURES)), np.float32)
    y, real = np.zeros((len(pages), length)), np.zeros((len(pages), length), bool)
    for i, (rows, labels) in enumerate(pages):
        for j, row in enumerate(rows):
            x[i, j, row] = 1
        y[i, : len(labels)], real[i, : len(labels)] = labels, True
    label = np.stack([1 - y, y], axis=2)
    both = real[:, 1:]
    seen_moves = np.einsum("nta,ntb,nt->ab", label[:, :-1], label[:, 1:], both)
    total, memory = real.sum(), [np.zeros(len(weights)), np.zeros((2, 2))]
    for _ in range(steps):
        score = np.stack([np.zeros((len(pages), length)), x @ weights], axis=2) * real[:, :, None]
        ahead, behind = [score[:, 0]], [np.zeros((len(pages), 2))]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[-1][:, :, None] + moves, axis=1) + score[:, t]
            ahead.append(np.where(real[:, t, None], step, ahead[-1]))
        for t in range(length - 1, 0, -1):
            step = np.logaddexp.reduce(moves + (score[:, t] + behind[-1])[:, None, :], axis=2)
            behind.append(np.where(real[:, t, None], step, behind[-1]))
        ahead, behind = np.stack(ahead, axis=1), np.stack(behind[::-1], axis=1)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        chance = np.exp(ahead + behind - whole)[:, :, 1] * real
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - whole[..., None]) * both[:, :, None, None]
        slopes = np.einsum("nt,ntf->f", (y - chance) * real, x) / total - decay * weights, (seen_moves - pair.sum(axis=(0, 1))) / total - decay * moves
        for value, slope, past in zip((weights, moves), slopes, memory, strict=True):
            past += slope**2
            value += rate * slope / np.sqrt(past + 1e-8)
    return Field(weights, moves)


def labelled_pages(pages: list[str]) -> list[tuple[list[list[int]], list[bool]]]:
    """Training chains from pages whose markup names an article.

    Each page comes whole, without its containers' features, and with its texts'
    features in reverse order.  The last teaches that a telling container says more
    than the text: a reader's comment can read like an article.
    """
    found = []
    for page in pages:
        blocks = page_blocks(page)
        labels = [b.place == "article" for b in blocks]
        if any(labels):
            texts, places = _block_features(blocks, markup=False), _block_features(blocks, wording=False)
            turned = [place + text[1:] for place, text in zip(places, texts[::-1], strict=True)]
            found += [(rows, labels) for rows in (_block_features(blocks), texts, turned)]
    return found


def train_extractor(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> Field:
    """A field trained on at most ``MAX_TRAINING_PAGES`` pages that label themselves.

    Without any such page it falls back to plain weights for containers and links.
    """
    telling = pages.where(F.col(html).rlike(r"(?i)<(article|main)\b")).select(F.xxhash64(page_id, html).alias("_key"), F.col(html).alias("_page"))
    # Only hashes are ranked; whole pages move for the chosen ones alone, whose number is bounded.
    chosen = telling.select("_key").distinct().orderBy("_key").limit(MAX_TRAINING_PAGES)
    sample = telling.join(F.broadcast(chosen), "_key").dropDuplicates(["_key"]).orderBy("_key").toPandas()
    return fit_field(labelled_pages(sample["_page"].tolist()))


def extract_text(pages: DataFrame, field: Field, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the article's text in column ``name`` (replaced if it exists).

    Blocks are joined in page order by one space.  A null or empty page, or one
    without an article, gives empty text; repeated rows stay.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for page in batch:
                blocks = page_blocks(page.as_py() or "")
                texts.append(" ".join(b.text for b, use in zip(blocks, field.decode(_block_features(blocks)), strict=True) if use))
            yield pa.array(texts, pa.string())

    return pages.withColumn(name, extract(F.col(html)))
