"""Rejecting documents whose text statistics lie far from those of their
language and source, by robust estimates of location and scatter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import keep

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5

# The transformed statistics. Each is smoothed by so many typical words, so that
# short texts don't stray by chance, and has a least deviation that counts.
SMOOTHING = 40
STATISTICS = {"word_length": 0.12, "symbols": 0.05, "capitals": 0.04, "marks": 0.06, "repeats": 0.05}
HALF = 0.75
STEPS = 3
PRIOR_ROWS = 50
# Squared distance: the 0.9999 quantile of chi-square with five degrees of freedom,
# one for each statistic, so one ordinary document in ten thousand passes it.
MAX_DISTANCE = 25.745
_MEDIAN = 4.35  # of the squared distance of five normal statistics


def _count(text: str | Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of docs and n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals and n_marks of the whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    counted = (
        docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, BLANKS, "")).cast("long"))
        .withColumn("n_symbols", _count(text, SYMBOLS).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_capitals", _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long"))
        .withColumn("n_marks", _count(text, ".,;:!?").cast("long"))
        .drop("_lines"))
    # hashes of all runs of five words; only texts that repeat one go on
    runs = F.slice(
        F.transform("_words", lambda w, i: F.xxhash64(
            w, *(F.get("_words", i + k) for k in range(1, REPEAT_WORDS)))),
        F.lit(1), F.greatest(F.size("_words") - (REPEAT_WORDS - 1), F.lit(0)))
    ordered = F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    repeated = F.filter("_ordered", lambda x, i: F.coalesce(
        (x["h"] == F.get("_ordered", i - 1)["h"]) | (x["h"] == F.get("_ordered", i + 1)["h"]),
        x["h"] == F.get("_ordered", F.when(i > 0, i - 1).otherwise(i + 1))["h"]))
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get("_places", i + 1) - p, F.lit(REPEAT_WORDS)))),
        F.lit(0), lambda total, n: total + n)
    return (
        counted.withColumn("_runs", runs).drop("_words")
        .withColumn("_ordered", ordered).drop("_runs")
        .withColumn("_places", places).drop("_ordered")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places"))


def _transformed() -> dict[str, Column]:
    words = F.col("n_words") + SMOOTHING
    return {
        "word_length": F.log((F.col("word_chars") + 5 * SMOOTHING) / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "capitals": F.log1p((F.col("n_capitals") + 0.1 * SMOOTHING) / words),
        "marks": F.log1p((F.col("n_marks") + 0.15 * SMOOTHING) / words),
        "repeats": F.log1p(F.col("n_repeat_words") / words)}


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Squared Mahalanobis distances d2 from each group's centre m0, m1, ...,
    by forward substitution through the Cholesky factor l00, l10, l11, ..."""
    centres = groups.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(
            c for c in groups.columns if c not in ("lang", "source")))
    out = rows.join(
        centres, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("d2", sum((F.col(f"y{i}") ** 2 for i in range(len(STATISTICS))), F.lit(0.0))).select(
        *rows.columns, "d2")


def _moments(rows: DataFrame) -> DataFrame:
    """Rows, means and mean products per language and source."""
    names = list(STATISTICS)
    return rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.avg(name).alias(f"m{i}") for i, name in enumerate(names)),
        *(F.avg(F.col(names[i]) * F.col(names[j])).alias(f"p{i}{j}") for i, j in _pairs()))


def _scatter(moments: DataFrame, scale: Column | None = None) -> DataFrame:
    """Centres and Cholesky factors of the covariances. A small group's
    covariance leans on the mean one of all groups, and each variance has the
    statistic's least deviation, so no factor is ever singular."""
    cov = {(i, j): F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") for i, j in _pairs()}
    pooled = moments.agg(*(
        (F.sum(F.col("n") * c) / F.sum("n")).alias(f"c{i}{j}") for (i, j), c in cov.items())).first()
    out = moments
    least = list(STATISTICS.values())
    for (i, j), c in cov.items():
        mean = pooled[f"c{i}{j}"] or 0.0
        entry = (F.col("n") * c + F.lit(PRIOR_ROWS * mean)) / (F.col("n") + PRIOR_ROWS)
        out = out.withColumn(f"s{i}{j}", entry + (least[i] ** 2 if i == j else 0.0))
    for i, j in _pairs():
        rest = F.col(f"s{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(
            f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(least[i] ** 2 / 4))) if i == j else rest / F.col(f"l{j}{j}"))
    factors = [f"l{i}{j}" for i, j in _pairs()]
    return out.select("lang", "source", *(f"m{i}" for i in range(len(STATISTICS))), *factors)


def robust_distances(rows: DataFrame) -> DataFrame:
    """All columns of rows and d2, the squared distance from the centre of the
    row's language and source.

    The minimum covariance determinant estimate of each group starts from its
    medians and repeats: keep the HALF of its rows that lie nearest, take their
    mean and covariance, measure again. Quantiles and moments are aggregated
    before the shuffle, so a source of any size costs its task one row."""
    names = list(STATISTICS)
    middle = rows.groupBy("lang", "source").agg(
        *(F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(names)))
    least = list(STATISTICS.values())
    groups = middle.select("*", *(
        F.lit(least[i] if i == j else 0.0).alias(f"l{i}{j}") for i, j in _pairs()))
    for _ in range(STEPS):
        measured = _distances(rows, keep(groups, "centres"))
        near = measured.groupBy("lang", "source").agg(F.percentile_approx("d2", HALF, 1000).alias("limit"))
        near = keep(near.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limit"), "limits")
        inner = measured.join(
            near, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
        ).where("d2 <= limit")
        groups = _scatter(keep(_moments(inner), "moments"))
    measured = _distances(rows, keep(groups, "centres"))
    # the nearest rows vary less than all do; bring the median to where it belongs
    spread = measured.groupBy("lang", "source").agg(F.percentile_approx("d2", 0.5, 1000).alias("median"))
    spread = spread.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "median")
    return measured.join(
        spread, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("d2", F.col("d2") / F.greatest(F.col("median") / _MEDIAN, F.lit(1.0))).select(
        *rows.columns, "d2")


def apply_quality_rules(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """doc_id, lang, source, the text statistics, base_failed, distance and kept.

    Texts of fewer than ten words, or of which more than a fifth of the words
    lie in repeated runs of five, fail outright; of the others those are rejected
    whose squared distance from their language and source passes max_distance.
    A missing text is empty and fails; missing languages or sources are groups
    of their own; repeated rows are judged alike."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = text_statistics(docs.select("doc_id", "lang", "source", "text"))
    stats = keep(counted.select(
        "doc_id", "lang", "source", *counts, *(c.alias(k) for k, c in _transformed().items())), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = stats.withColumn("base_failed", failed)
    passed = robust_distances(judged.where("not base_failed"))
    return passed.unionByName(judged.where("base_failed").withColumn("d2", F.lit(None).cast("double"))).select(
        "doc_id", "lang", "source", *counts, "base_failed", F.sqrt("d2").alias("distance"),
        (~F.col("base_failed") & (F.col("d2") <= max_distance)).alias("kept"))
