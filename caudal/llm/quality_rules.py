"""Quality rules whose cutoffs limit how many good documents they reject.

A rule rejects a document when a statistic lies above a cutoff.  Cutoffs come
from labelled documents: a cutoff is allowed in a stratum only if an exact
binomial test shows that it rejects at most ``risk`` of the good documents
there, with the error level divided among all cutoffs tried (Bonferroni).  Of
the allowed cutoffs each rule takes the lowest.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.statistics import RATIOS, text_statistics
from caudal.llm.storage import stored

#: Ratio cutoffs that are tried, from strict to lenient.
CUTOFFS = {
    "symbols": (0.02, 0.05, 0.1, 0.2),
    "repeats": (0.1, 0.15, 0.2),
    "dup_lines": (0.2, 0.3, 0.5),
    "upper": (0.15, 0.3, 0.5, 0.8),
    "marks": (0.02, 0.05, 0.1, 0.2),
}


def fails_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Log of the chance of at most k successes in n trials of chance p, for k at most n * p.

    The terms are added from the kth down, each found from the one before, so
    that no term underflows.
    """
    odds = (1 - p) / p
    top = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.expr("cast(array() as array<int>)")),
        n * F.log1p(F.lit(-p)),
        lambda s, i: s + F.log((n - i + 1) / i / F.lit(odds)),
    )
    tail = F.aggregate(
        F.when(k > 0, F.reverse(F.sequence(F.lit(1), k.cast("int")))).otherwise(F.expr("cast(array() as array<int>)")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * i / (n - i + 1) * F.lit(odds)).alias("term"),
            (a["sum"] + a["term"] * i / (n - i + 1) * F.lit(odds)).alias("sum"),
        ),
        lambda a: a["sum"],
    )
    return top + F.log(tail)


def safe_cutoffs(good: DataFrame, strata: DataFrame, risk: float, error: float) -> DataFrame:
    """Per stratum one column per rule with its lowest allowed cutoff, or null.

    ``good`` holds ``stratum`` and ``stats`` of documents known to be good.
    """
    tried = [(rule, c) for rule, cuts in CUTOFFS.items() for c in cuts]
    passed = good.where(~fails_base(F.col("stats.n_words"), F.col("stats.n_repeat_words")))
    hits = passed.groupBy("stratum").agg(
        F.count("*").alias("n"), *(F.count(F.when(F.expr(RATIOS[rule]) > c, 1)).alias(f"k{i}") for i, (rule, c) in enumerate(tried))
    )
    tests = F.lit(len(tried)) * F.lit(strata.count())
    wide = hits.withColumn("level", F.log(F.lit(error) / tests))

    def cutoff(rule: str) -> Column:
        return F.coalesce(
            *(
                F.when((F.col(f"k{i}") <= F.col("n") * risk) & (log_binomial_cdf(F.col(f"k{i}"), F.col("n"), risk) <= F.col("level")), F.lit(c))
                for i, (r, c) in enumerate(tried)
                if r == rule
            )
        )

    return wide.select("stratum", *(cutoff(rule).alias(rule) for rule in CUTOFFS))


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    carry: list[str] | None = None,
    risk: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """``carry`` columns (the id by default) of every row, its ``stats`` and ``verdict``.

    ``verdict`` has ``base_failed`` and ``kept``.  ``labels`` has the id and
    ``quality``, 1 for good documents.  A stratum with too few good documents to
    prove any cutoff has the base rules only; a null stratum is one of its own.
    Null texts are empty and so fail.  ``carry`` names no column ``stats``,
    ``stratum`` or ``verdict``.
    """
    carry = carry or [id_col]
    rows = docs.select(
        F.struct(*carry).alias("row"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
    )
    stats = stored(text_statistics(rows, "text", ["row", "id", "stratum"]), "statistics")
    good = labels.where("quality = 1").select(F.col(id_col).alias("id")).distinct()
    known = stats.select("id", "stratum", "stats").join(good, "id", "left_semi")
    cutoffs = stored(safe_cutoffs(known, stats.select("stratum").distinct(), risk, error), "cutoffs")
    limits = cutoffs.select("stratum", F.struct(*CUTOFFS).alias("limits"))
    rejected = F.lit(False)
    for rule in CUTOFFS:
        rejected = rejected | F.coalesce(F.expr(RATIOS[rule]) > F.col(f"limits.{rule}"), F.lit(False))
    base = fails_base(F.col("stats.n_words"), F.col("stats.n_repeat_words"))
    return stats.join(limits, "stratum", "left").select(
        "row.*", "stats", F.struct(base.alias("base_failed"), (~base & ~rejected).alias("kept")).alias("verdict")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    inner = docs.select(F.struct("*").alias("document"), F.col("doc_id"), F.col("text"), F.col("lang"))
    return judge_documents(inner, labels, carry=["document"], **options).where("verdict.kept").select("document.*")
