"""Column expressions over the words of a text, for operators that stay inside Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of anything but the space and the controls 9 to 13.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of ASCII letters and digits and of everything beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order; an empty array for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def gram_hashes(words: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words in the array column ``words``; empty when it is shorter."""
    picks = ", ".join(f"{words}[i + {k}]" if k else f"{words}[i]" for k in range(length))
    grams = f"transform(sequence(0, size({words}) - {length}), i -> xxhash64({picks}))"
    return F.expr(f"CASE WHEN size({words}) >= {length} THEN {grams} ELSE array() END")


def covered(starts: str, length: int) -> Column:
    """Places within ``length`` of any of the sorted distinct ``starts``, counted once."""
    step = f"CASE WHEN k + 1 < size({starts}) THEN least({length}, {starts}[k + 1] - p) ELSE {length} END"
    return F.expr(f"aggregate(transform({starts}, (p, k) -> CAST({step} AS BIGINT)), 0L, (a, b) -> a + b)")
