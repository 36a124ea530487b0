"""Approximate aggregates: distinct counts, quantiles, heavy hitters and
sample-based estimates.

Each runs as a mergeable sketch inside an ordinary aggregation, so partial
results combine map-side and no group is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group_cols: Sequence[str | Column], col: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``col`` values per group (HyperLogLog++), as double."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    col: str,
    quantiles: dict[str, float],
    extra: Sequence[Column] = (),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of ``col`` per group: ``{output name: q}``.
    Each value is an actual input value whose rank is within n / accuracy of
    the exact rank."""
    probs = list(quantiles.values())
    agg = df.groupBy(*group_cols).agg(*extra, F.percentile_approx(col, probs, accuracy).alias("_q"))
    return agg.select(
        *[c for c in agg.columns if c != "_q"],
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def heavy_hitters(
    df: DataFrame, col: str, min_share: float, name: str = "est_count", support: float | None = None
) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of the rows.

    A frequent-items summary (one pass, a bounded map per task) proposes at
    most ``1 / support`` candidates; the candidates are then counted in a
    second pass filtered to them, and values under ``support`` of the rows
    are left out. With ``support = min_share / 2`` every value of at least
    ``min_share`` is found and none under ``min_share / 2`` is reported.
    """
    support = support if support is not None else min_share / 2
    candidates = df.stat.freqItems([col], support).first()[0]
    total = df.count()
    counted = (
        df.where(F.col(col).isin(list(candidates)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
    )
    threshold = (min_share + support) / 2 * total
    return counted.where(F.col(name) >= F.lit(threshold))


def sample_estimate(
    df: DataFrame, group_cols: Sequence[str], value: str, fraction: float, seed: int | None = None
) -> DataFrame:
    """Per-group row count and estimated total of ``value`` from an
    independent Bernoulli sample of the rows."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.coalesce(F.sum(F.col(value).cast("double")), F.lit(0.0)) / fraction).alias("est_sales"),
    )
