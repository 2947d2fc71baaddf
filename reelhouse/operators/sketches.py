"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
percentile sketch; both aggregate partially in every task and merge small
sketches, so their cost does not depend on how skewed the values are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.agg(F.approx_count_distinct(col, rsd).cast("long").alias(alias))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q with an approximate q-quantile of ``col``; no values give no rows."""
    vals = df.where(F.col(col).isNotNull())
    agg = vals.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.where("n > 0").select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))


def heavy_hitters(tokens: DataFrame, col: str, share: float) -> DataFrame:
    """Tokens whose occurrences reach ``share`` of all occurrences, with their counts.

    Counts are exact partially aggregated group counts, so every reported
    count is within any approximation bound; the total is one count job.
    """
    total = tokens.count()
    counts = tokens.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select(col, F.col("n").alias("n_estimate"))
