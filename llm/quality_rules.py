"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics.  For every language and
source the centre and covariance of the most concentrated half of its texts
(the minimum covariance determinant) are estimated by concentration steps:
take the half nearest to the present centre, estimate anew, repeat.  Texts far
from their group's centre by Mahalanobis distance are rejected.

Everything is DataFrame and SQL work.  Statistics need one pass over the texts
without a shuffle; the steps aggregate the few numbers kept for each text, with
partial sums before the shuffle.  The estimates, one row for each group, are
broadcast while the counted groups are few enough, so a source with a third of
all rows stays spread over all tasks.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from feedworks.session import materialize
from llm.text_columns import SPACED_WORD, covered, gram_hashes, words_of
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Most groups whose estimates, some 200 bytes each, are sent to every executor.
MAX_BROADCAST_GROUPS = 100_000

#: The vector's parts, each with the least spread that it is given: below it, differences are no sign of junk.
FEATURES = {
    "ln(word_chars / greatest(n_words, 1) + 0.01)": 0.08,
    "ln(1 + 100 * n_symbols / greatest(n_words, 1))": 0.5,
    "ln(1 + 10 * n_dup_lines / greatest(n_lines, 1))": 0.25,
    "ln(1 + 10 * n_repeat_words / greatest(n_words, 1))": 0.25,
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol, repeated-line and repeated-word counts of each whole text.

    A word is any run without white space.  A null or empty text counts 0
    throughout.  Input columns of these names are replaced.
    """
    blank = r"[^\x20\x09-\x0D]"
    counted = (
        docs.withColumn("_words", words_of(F.col(text), SPACED_WORD))
        .withColumn("_lines", F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(blank)))
        .withColumn("_grams", gram_hashes("_words", REPEAT_WINDOW))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.coalesce(F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                # Only a text in which some window comes twice has its windows sorted.
                "_sorted": F.expr(
                    "CASE WHEN size(array_distinct(_grams)) < size(_grams)"
                    " THEN sort_array(transform(_grams, (h, i) -> struct(h, i))) ELSE array() END"
                ),
            }
        )
        .drop("_words", "_lines", "_grams")
    )
    twice = (
        "array_sort(transform(filter(_sorted, (x, k) -> (k > 0 AND _sorted[greatest(k - 1, 0)].h = x.h)"
        " OR (k + 1 < size(_sorted) AND _sorted[least(k + 1, size(_sorted) - 1)].h = x.h)), x -> x.i))"
    )
    return (
        counted.withColumn("_starts", F.expr(twice))
        .withColumn("n_repeat_words", covered("_starts", REPEAT_WINDOW))
        .drop("_sorted", "_starts")
    )


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _distance(names: list[str], factor: dict[tuple[int, int], str], centre: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution through a Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(centre[i])
        for j in range(i):
            rest = rest - F.col(factor[i, j]) * solved[j]
        solved.append(rest / F.col(factor[i, i]))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, keys: list[str], names: list[str], floors: list[float]) -> DataFrame:
    """Centre ``m0..`` and Cholesky factor ``l00..`` of each group's vectors."""
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = rows.groupBy(*keys).agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.avg(F.col(names[i]) * F.col(names[j])).alias(f"s{i}{j}") for i, j in pairs],
    )
    for j in range(len(names)):
        for i in range(j, len(names)):
            value = F.col(f"s{j}{i}") - F.col(f"m{i}") * F.col(f"m{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + floors[j] ** 2) if i == j else value / F.col(f"l{j}{j}")
            sums = sums.withColumn(f"l{i}{j}", value)
    return sums.drop(*[f"s{i}{j}" for i, j in pairs])


def reject_outliers(
    rows: DataFrame, groups: tuple[str, ...] = ("lang", "source"), cutoff: float = 40.0, steps: int = 4
) -> DataFrame:
    """``rows`` of :func:`text_statistics` with ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the squared Mahalanobis distance to the robust centre of the
    text's group; ``kept`` is false where a fixed limit fails or the distance is
    over ``cutoff``.  Texts that fail a limit don't take part in the estimates;
    they have no distance.  Null languages or sources form groups of their own.
    Repeated rows stay and are judged alike.  Input columns of the added names
    are replaced.
    """
    rows = rows.drop("distance", "kept").withColumn("base_failed", base_failed())
    names = [f"_f{i}" for i in range(len(FEATURES))]
    rows = materialize(rows.withColumns({n: F.expr(f) for n, f in zip(names, FEATURES, strict=True)}), "text-statistics")
    return _judge(rows, groups, names, cutoff, steps).drop(*names)


def _judge(rows: DataFrame, groups: tuple[str, ...], names: list[str], cutoff: float, steps: int) -> DataFrame:
    keys = [f"_g{i}" for i in range(len(groups))]
    rows = rows.withColumns({k: F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")) for k, g in zip(keys, groups, strict=True)})
    factor = {(i, j): f"l{i}{j}" for i in range(len(names)) for j in range(i + 1)}
    centre = [f"m{i}" for i in range(len(names))]
    sound = rows.where(~F.col("base_failed")).select(*keys, *names)
    few = sound.select(*keys).distinct().count() <= MAX_BROADCAST_GROUPS
    each = F.broadcast if few else lambda table: table  # every table below has one row for each group
    # The start: vectors near the group's medians, each part by itself.
    spans = sound.groupBy(*keys).agg(*[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000)).alias(f"_q{i}") for i, n in enumerate(names)])
    near = sound.join(each(spans), keys)
    for i, name in enumerate(names):
        near = near.where(F.col(name).between(F.col(f"_q{i}")[0] - 1e-9, F.col(f"_q{i}")[1] + 1e-9))
    floors = list(FEATURES.values())
    medians = sound.groupBy(*keys).agg(*[F.percentile_approx(n, 0.5, F.lit(1000)).alias(n) for n in names])
    estimate = materialize(_estimates(near.select(*keys, *names).unionByName(medians), keys, names, floors), "estimates")
    for _ in range(steps):
        measured = sound.join(each(estimate), keys).withColumn("_d", _distance(names, factor, centre))
        half = measured.groupBy(*keys).agg(F.percentile_approx("_d", 0.5, F.lit(1000)).alias("_half"))
        nearest = measured.join(each(half), keys).where(F.col("_d") <= F.col("_half"))
        estimate = materialize(_estimates(nearest, keys, names, floors), "estimates")
    judged = rows.join(each(estimate), keys, "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(names, factor, centre)))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.withColumn("kept", kept).drop(*keys, *centre, *factor.values())
