"""Text statistics, and outliers among them per language and source.

The centre and spread of each group's transformed statistics are estimated by minimum
covariance determinant: starting from medians, mean and covariance are taken again and
again over the half of the rows closest to the last estimate until they settle, so that
junk can't hide by shifting them unless it is about half of the group. Last, all rows
near that centre are taken in. The same is done for each language as a whole and for all
texts, and every estimate is drawn towards the wider one, the more so the fewer rows it
rests on. A document too far from its group's centre, by Mahalanobis distance, is rejected.
Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import new_job_dir

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The wider group counts like this many rows beside a group's own: as many as there are
# means and covariances to estimate.
WIDER_ROWS = 20
SUBSET = 0.5
# The closest half is taken in whole steps of distance, this many for each doubling.
STEPS = 16
# Estimates have settled when no group's log determinant falls by more than this.
SETTLED = 0.01
# The share of normally distributed rows that the default cutoff rejects.
FALSE_REJECTS = 0.001
# The share of them that the last estimates are taken over.
INNER = 0.975
# The least standard deviation of each transformed statistic, so that groups whose rows
# nearly all agree in one don't reject small deviations. Most texts repeat nothing, which
# says little about those that do: the last two are about the usual size of these
# statistics in prose with a repeated line.
LEAST_SPREAD = {"x0": 0.3, "x1": 0.05, "x2": 0.1, "x3": 0.2, "x4": 0.07}


def _chi_squared(value: float, degrees: int) -> float:
    """The chance that a chi-squared variable of an odd number of degrees is at most ``value``."""
    chance, term = math.erf(math.sqrt(value / 2)), math.sqrt(2 * value / math.pi) * math.exp(-value / 2)
    for k in range(3, degrees + 1, 2):
        chance -= term
        term *= value / k
    return chance


def squared_distance(share: float) -> float:
    """The squared distance that ``share`` of normally distributed rows stay within."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_squared(middle, len(LEAST_SPREAD)) < share else (low, middle)
    return high


def _stretch(share: float) -> float:
    """How much larger the covariance of all normally distributed rows is than that of the closest ``share``."""
    return share / _chi_squared(squared_distance(share), len(LEAST_SPREAD) + 2)


CUTOFF = squared_distance(1 - FALSE_REJECTS)
STATISTICS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_words")
_PAIRS = [(a, b) for a in LEAST_SPREAD for b in LEAST_SPREAD if b <= a]
_MOMENTS = [f"m_{x}" for x in LEAST_SPREAD] + [f"c_{a}_{b}" for a, b in _PAIRS]


def text_statistics(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words beside all columns of ``docs``.

    Words are runs without white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line. ``n_repeat_words`` counts the words inside any run of three words that the
    text holds at least twice. All are 0 for a null text.
    """
    text = F.coalesce("text", F.lit(""))
    dense = F.translate(text, " \t\n\x0b\x0c\r", "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    words = F.array_remove(F.split(text, WHITE), "")
    runs = F.when(
        F.size("_words") >= 3,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - 3),
                lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")),
            )
        ),
    )
    again = F.filter(
        "_runs",
        lambda run, k: F.coalesce(run["h"] == F.get("_runs", k - 1)["h"], F.lit(False))
        | F.coalesce(run["h"] == F.get("_runs", k + 1)["h"], F.lit(False)),
    )
    places = F.sort_array(F.transform(again, lambda run: run["i"]))
    covered = F.aggregate(
        F.transform("_places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_places", k + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, more: total + more,
    )
    return (
        docs.withColumns(
            {
                "_words": words,
                "word_chars": F.length(dense).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            }
        )
        .withColumn("_runs", runs)
        .withColumn("_places", places)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .drop("_words", "_runs", "_places")
    )


def _transformed() -> dict[str, Column]:
    """The statistics to compare; null for texts without words."""
    n_words, word_chars = (F.nullif(F.col(name), F.lit(0)) for name in ("n_words", "word_chars"))
    share = {name: F.col(name) / n_words for name in ("n_repeat_words", "n_dup_lines")}
    return {
        "x0": F.log(n_words),
        "x1": F.log(word_chars / n_words),
        "x2": F.log1p(100 * F.col("n_symbols") / word_chars),
        "x3": F.asin(F.sqrt(share["n_repeat_words"])),
        "x4": F.asin(F.sqrt(F.least(F.lit(1.0), share["n_dup_lines"]))),
    }


def reject_outliers(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, lang, source) by its text statistics.

    Returns doc_id, the statistics, base_failed (under MIN_WORDS words, or more than
    MAX_REPEATED_PERCENT of them repeated), distance (squared, null where base_failed) and
    kept. Groups of every size are judged alike: one with few rows is held mostly against
    its language, and a language with few rows mostly against all texts. Null languages and
    sources form groups like any other value.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "outliers")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    every, lang = F.lit("all"), F.concat(F.lit("lang "), F.to_json(F.struct("lang")))
    own = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    rows = _stored(
        text_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source"))
        .withColumn("base_failed", failed)
        .withColumns({"grp": own, "wider": lang})
        .drop("text", "lang", "source"),
        f"{folder}/statistics",
    )
    names = list(LEAST_SPREAD)
    chain = [(F.col("grp"), F.col("wider")), (F.col("wider"), every), (every, F.lit(None).cast("string"))]
    groups = F.array(*[F.struct(group.alias("grp"), wider.alias("wider")) for group, wider in chain])
    usable = rows.where("not base_failed").withColumns(_transformed())
    grouped = _stored(usable.select(F.explode(groups).alias("g"), *names).select("g.*", *names), f"{folder}/grouped")

    middle = grouped.groupBy("grp").agg(*[F.percentile_approx(x, 0.5).alias(f"m_{x}") for x in names])
    spread = [F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5).alias(f"s_{x}") for x in names]
    start = grouped.join(middle, "grp").groupBy("grp", "wider", *[f"m_{x}" for x in names]).agg(*spread)
    variance = {f"c_{a}_{b}": F.pow(1.4826 * F.col(f"s_{a}"), 2) if a == b else F.lit(0.0) for a, b in _PAIRS}
    start = start.withColumns(variance).withColumn("n", F.lit(0))
    moving = _stored(_whitening(start).withColumn("least", F.lit(float("inf"))), f"{folder}/fits-0")
    settled = []
    for step in count(1):
        last = moving.select("grp", F.least("least", "log_det").alias("least"))
        fits = _stored(_whitening(_closest_half(grouped, moving)).join(last, "grp"), f"{folder}/fits-{step}")
        # A step hardly ever raises the determinant, which has a lower bound.
        falls = F.col("log_det") < F.col("least") - SETTLED
        settled.append(fits.where(~falls).drop("least"))
        moving = fits.where(falls)
        if moving.isEmpty():
            break
    found = reduce(DataFrame.unionByName, settled).select("grp", "wider", "n", *_MOMENTS)
    fits = _drawn(_stored(found, f"{folder}/settled"), f"{folder}/drawn")
    for step, share in enumerate((SUBSET, INNER, INNER)):
        within = _distance() <= _stretch(share) * squared_distance(INNER)
        sums = _with_distance_to(grouped, fits).groupBy("grp", "wider").agg(*_sums(within))
        fits = _drawn(_stored(_moments(sums), f"{folder}/inner-{step}"), f"{folder}/inner-drawn-{step}")
    own_fits = fits.drop("wider", "n")
    distance = F.when(~F.col("base_failed"), _distance() / _stretch(INNER))
    return (
        rows.withColumns(_transformed())
        .join(own_fits, "grp", "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
        .select("doc_id", *STATISTICS, "base_failed", "distance", "kept")
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_distance_to(grouped: DataFrame, fits: DataFrame) -> DataFrame:
    return grouped.join(fits.drop("wider", "n"), "grp")


def _sums(taken: Column) -> list[Column]:
    """The count, sums and sums of products of the rows ``taken``."""
    names = list(LEAST_SPREAD)
    one = F.when(taken, F.lit(1.0)).otherwise(0.0)
    return [
        F.sum(one).alias("n"),
        *[F.sum(one * F.col(x)).alias(f"m_{x}") for x in names],
        *[F.sum(one * F.col(a) * F.col(b)).alias(f"c_{a}_{b}") for a, b in _PAIRS],
    ]


def _moments(sums: DataFrame) -> DataFrame:
    """Means and covariances from sums; all 0 for a group without rows."""
    n = F.greatest("n", F.lit(1.0))
    means = {f"m_{x}": F.col(f"m_{x}") / n for x in LEAST_SPREAD}
    return sums.withColumns(means | {f"c_{a}_{b}": F.col(f"c_{a}_{b}") / n - means[f"m_{a}"] * means[f"m_{b}"] for a, b in _PAIRS})


def _closest_half(grouped: DataFrame, fits: DataFrame) -> DataFrame:
    """Means and covariances of the half of each group's rows that is closest to its last estimate.

    Rows are first summed up by group and step of distance, so that a group of any size
    sends few rows on.
    """
    step = F.floor(STEPS * F.log2(F.greatest(_distance(), F.lit(1e-9))))
    summed = _with_distance_to(grouped, fits).groupBy("grp", "wider", step.alias("step")).agg(*_sums(F.lit(True)))
    by_group = Window.partitionBy("grp")
    closer = F.sum("n").over(by_group.orderBy("step")) - F.col("n")
    near = summed.withColumns({"closer": closer, "whole": F.sum("n").over(by_group)}).where(F.col("closer") < SUBSET * F.col("whole"))
    return _moments(near.groupBy("grp", "wider").agg(*[F.sum(c).alias(c) for c in ("n", *_MOMENTS)]))


def _drawn(fits: DataFrame, path: str) -> DataFrame:
    """Draw each language's estimate towards that of all texts, then each source's towards its language's.

    The result is stored at ``path``.
    """
    level = fits.where("wider is null").select("grp", "wider", "n", *_MOMENTS)
    levels = [level]
    for within in (F.col("wider") == "all", F.col("wider") != "all"):
        wider = level.select(F.col("grp").alias("wider"), *[F.col(c).alias(f"wider_{c}") for c in _MOMENTS])
        share = F.col("n") / (F.col("n") + WIDER_ROWS)
        drawn = {c: share * F.col(c) + (1 - share) * F.col(f"wider_{c}") for c in _MOMENTS}
        level = fits.where(within).join(wider, "wider").withColumns(drawn).select("grp", "wider", "n", *_MOMENTS)
        levels.append(level)
    return _whitening(_stored(reduce(DataFrame.unionByName, levels), path))


def _whitening(fits: DataFrame) -> DataFrame:
    """Each group's mean, w_a_b (the inverse of its covariance's Cholesky factor) and log_det (of its covariance)."""
    names = list(LEAST_SPREAD)
    for i, a in enumerate(names):
        for b in names[:i]:
            done = sum((F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in names[: names.index(b)]), F.lit(0.0))
            fits = fits.withColumn(f"l_{a}_{b}", (F.col(f"c_{a}_{b}") - done) / F.col(f"l_{b}_{b}"))
        done = sum((F.pow(f"l_{a}_{k}", F.lit(2)) for k in names[:i]), F.lit(0.0))
        left = F.greatest(F.col(f"c_{a}_{a}") - done, F.lit(0.0)) + LEAST_SPREAD[a] ** 2
        fits = fits.withColumn(f"l_{a}_{a}", F.sqrt(left))
        for b in names[:i]:
            inner = sum((F.col(f"l_{a}_{k}") * F.col(f"w_{k}_{b}") for k in names[names.index(b) : i]), F.lit(0.0))
            fits = fits.withColumn(f"w_{a}_{b}", -inner / F.col(f"l_{a}_{a}"))
        fits = fits.withColumn(f"w_{a}_{a}", 1 / F.col(f"l_{a}_{a}"))
    log_det = sum(2 * F.log(f"l_{x}_{x}") for x in names).alias("log_det")
    return fits.select("grp", "wider", "n", log_det, *_MOMENTS, *[f"w_{a}_{b}" for a, b in _PAIRS])


def _distance() -> Column:
    names = list(LEAST_SPREAD)
    whitened = [sum(F.col(f"w_{a}_{b}") * (F.col(b) - F.col(f"m_{b}")) for b in names[: i + 1]) for i, a in enumerate(names)]
    return sum(w * w for w in whitened)
