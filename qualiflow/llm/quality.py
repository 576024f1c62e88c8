"""Reject documents by fixed rules and as outliers among their own kind.

Each document is a vector of transformed text statistics. For each language and source,
the minimum-covariance-determinant estimate finds the mean and covariance of the most
concentrated three quarters of the documents, so junk does not shape what counts as usual;
documents far from it by Mahalanobis distance are rejected. Where a source has few documents
of a language, all documents of that language say what is usual. All documents take part in
every step: a step is two aggregations, of which one row per group leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import kept
from .text_stats import text_counts

FEATURES = ("_x0", "_x1", "_x2", "_x3")
#: Spread that each statistic counts with at least, for groups in which it hardly varies.
LEAST_SPREAD = (0.02, 0.03, 0.3, 0.3)
#: Share of documents whose covariance is kept smallest, and what makes up for the others
#: in a normal distribution of four dimensions.
CORE = 0.75
CONSISTENCY = 1.487
STEPS = 4
#: Documents that an estimate takes at least.
SMALL_GROUP = 50
#: Distance in robust standard deviations beyond which a document is rejected.
FARTHEST = 8.0


def base_failed() -> Column:
    """Too short, or over a fifth of the words stand in repeated runs of five."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> list[Column]:
    """Roughly normal statistics: share of symbols, word length (drawn to five letters in
    short texts, where it varies more), words, and words a line."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.log((F.col("word_chars") + 150) / (words + 30)),
        F.log(words.cast("double")),
        F.log(words / lines),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance to the joined estimate."""
    gap = [F.col(x) - F.col("mean")[i] for i, x in enumerate(FEATURES)]
    p = len(FEATURES)
    return sum((gap[i] * gap[j] * F.col("precision")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def _invert(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and precision matrix of each group from its sums."""
    p = len(FEATURES)
    for g in groups:
        rows = []
        for group, n, first, second in zip(g["_group"], g["n"], g["first"], g["second"], strict=True):
            mean = np.array(first) / n
            covariance = np.array(second).reshape(p, p) / n - np.outer(mean, mean)
            precision = np.linalg.inv(covariance * CONSISTENCY + np.diag(np.square(LEAST_SPREAD)))
            rows.append((group, mean.tolist(), precision.ravel().tolist()))
        yield pd.DataFrame(rows, columns=["_group", "mean", "precision"])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """mean and precision for each ``_group`` of rows with the features.

    Starts at the median with the median deviation as spread, then repeats the
    concentration step: keep the nearest documents, and estimate from those.
    """
    p = len(FEATURES)
    # What is joined with the rows is a small table each time, so a large group can be split.
    middle = kept(rows.groupBy("_group").agg(F.array(*[F.percentile_approx(x, 0.5, 1000) for x in FEATURES]).alias("mean")), "medians")
    off = rows.join(middle, "_group").groupBy("_group", "mean").agg(*[F.percentile_approx(F.abs(F.col(x) - F.col("mean")[i]), 0.5, 1000).alias(f"_d{i}") for i, x in enumerate(FEATURES)])
    spread = [1 / (F.pow(F.col(f"_d{i}") * 1.4826, 2) + LEAST_SPREAD[i] ** 2) for i in range(p)]
    estimates = off.select("_group", "mean", F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]).alias("precision"))
    first = F.array(*[F.sum(x) for x in FEATURES]).alias("first")
    second = F.array(*[F.sum(F.col(x) * F.col(y)) for x in FEATURES for y in FEATURES]).alias("second")
    for _ in range(STEPS):
        near = rows.join(kept(estimates, "estimates"), "_group").withColumn("_d", _distance())
        edge = kept(near.groupBy("_group").agg(F.percentile_approx("_d", CORE, 1000).alias("_edge")), "edges")
        core = near.join(edge, "_group").where(F.col("_d") <= F.col("_edge"))
        sums = core.groupBy("_group").agg(F.count(F.lit(1)).alias("n"), first, second)
        estimates = sums.mapInPandas(_invert, "_group string, mean array<double>, precision array<double>")
    return kept(estimates, "estimates")


def judge_quality(docs: DataFrame, farthest: float = FARTHEST, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """A verdict on each document.

    Returns a row per input row: doc_id, the counts of :func:`text_counts`, base_failed,
    distance (robust standard deviations from its group; null if base_failed) and kept.

    Null and blank texts fail the base rules. A null language or source is a value of its
    own, repeated rows count each, and other columns are not carried. Groups under fifty
    documents are measured against their whole language; if that has under fifty too, no
    document of it is an outlier, and distance is null.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.to_json(F.array(docs[lang_col].cast("string"))).alias("_lang"), F.to_json(F.array(docs[lang_col].cast("string"), docs[source_col].cast("string"))).alias("_kind"), docs[text_col].alias("_body"))
    counted = text_counts(rows, "_body", ("doc_id", "_lang", "_kind"))
    x = F.when(~base_failed(), F.array(*features()))
    counted = kept(counted.withColumn("base_failed", base_failed()).select("*", *[x[i].alias(name) for i, name in enumerate(FEATURES)]), "text-counts")
    passed = counted.where(~F.col("base_failed"))
    kinds = passed.groupBy("_lang", "_kind").agg(F.count(F.lit(1)).alias("_n"))
    languages = kinds.groupBy("_lang").agg(F.sum("_n").alias("_all"), F.min("_n").alias("_least"))
    own = F.when(F.col("_n") >= SMALL_GROUP, F.col("_kind"))
    shared = F.when((F.col("_all") >= SMALL_GROUP) & (F.col("_least") < SMALL_GROUP), F.col("_lang"))
    groups = kept(kinds.join(languages, "_lang").select("_kind", F.coalesce(own, shared).alias("_group"), F.array_compact(F.array(own, shared)).alias("_shapes")), "groups")
    estimates = robust_estimates(passed.join(groups.select("_kind", "_shapes"), "_kind").select(F.explode("_shapes").alias("_group"), *FEATURES))
    judged = counted.join(groups.select("_kind", "_group"), "_kind", "left").join(estimates, "_group", "left")
    judged = judged.withColumn("distance", F.when(~F.col("base_failed") & F.col("mean").isNotNull(), F.sqrt(F.greatest(_distance(), F.lit(0.0)))))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= farthest, F.lit(True))).drop("_lang", "_kind", "_group", "mean", "precision", *FEATURES)
