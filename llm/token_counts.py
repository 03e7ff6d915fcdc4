"""Token counts of documents under a vocabulary that drops white space.

Each distinct pre-token of a run of texts is cut into pieces once; the piece
counts are joined to the pre-tokens' frequencies in each document and summed.
No token ids are kept.  Everything happens where the text is read: there is no
shuffle, so a source or a group of copies of any size costs only its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.word_arrays import HashTable, chunks, split_words, text_buffers


def token_counter(spark: SparkSession, tokenizer_json: str):
    """A column function: the number of tokens of a text, 0 for a null or empty one.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokens never
    span white space.  Special strings inside texts count as the tokenizer's
    default has it: one token each.  A Python worker keeps the pieces it has
    counted for all its tasks.
    """
    shared = spark.sparkContext.broadcast({"json": tokenizer_json})

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        if "pieces" not in own:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            own["tokenizer"], own["pieces"] = Tokenizer.from_str(own["json"]), HashTable()
            own["tokenizer"].no_truncation()
            own["tokenizer"].no_padding()
        tokenizer, pieces = own["tokenizer"], own["pieces"]
        for texts in batches:
            found = [_count_run(texts.slice(a, b - a), tokenizer, pieces) for a, b in chunks(texts)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return count


_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_STOP = np.isin(np.arange(256), list(b".,"))


def _stops(data: np.ndarray) -> np.ndarray:
    """Borders between an ASCII letter and a full stop or comma: pre-tokens always end there."""
    letter, stop = _ASCII_LETTER[data], _STOP[data]
    return np.flatnonzero(letter[:-1] & stop[1:] | stop[:-1] & letter[1:]) + 1


def _count_run(texts: pa.Array, tokenizer, pieces: HashTable) -> np.ndarray:
    # Case is dropped, but for special strings, which only count as they are written.
    special = b"<|" in text_buffers(texts)[0].tobytes()
    words = split_words(texts, lower=not special, breaks=_stops)
    distinct, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
    known, counts = pieces.find(distinct)
    new = np.flatnonzero(~known)
    if len(new):
        counts[new] = _count_pieces([w.decode("utf-8", "replace") for w in words.texts(first[new])], tokenizer)
        if pieces.full(len(new)):
            pieces.clear()
        pieces.add(distinct[new], counts[new])
    sums = np.concatenate([[0], np.cumsum(counts[place])])
    return np.diff(sums[words.bounds])


def _count_pieces(words: list[str], tokenizer) -> np.ndarray:
    """Pieces of each word.  Plain ASCII words are one pre-token as they stand and go to the model at once."""
    plain = np.fromiter((w.isascii() and w.isalpha() for w in words), bool, len(words))
    counts = np.zeros(len(words), np.int64)
    cut = tokenizer.model.tokenize
    counts[plain] = [len(cut(w.lower())) for w, p in zip(words, plain, strict=True) if p]
    others = [w for w, p in zip(words, plain, strict=True) if not p]
    counts[~plain] = [len(x) for x in tokenizer.encode_batch_fast(others, add_special_tokens=False)]
    return counts


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str | Column = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each text in column ``name`` (replaced if it exists).

    Null and empty texts have 0 tokens; repeated rows stay and count alike.
    """
    return docs.withColumn(name, token_counter(docs.sparkSession, tokenizer_json)(text))
