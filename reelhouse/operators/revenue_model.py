"""Revenue estimates for films whose revenue is unknown.

A linear regression on the logarithm of revenue, fitted by Spark over all films
with a known revenue. A missing feature counts as its usual value and sets a flag
that has a weight of its own. Films whose id is divisible by ``TEST_SHARE`` are
never learned from; they show how good the estimates are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import parse_number
from reelhouse.operators.catalog import release_key_of
from reelhouse.schemas import BUDGET, RATING, REVENUE

TEST_SHARE = 5
# Keeps the weights small where few films are known.
RIDGE = 0.01


def _features(film_rows: DataFrame) -> dict[str, Column]:
    """Each feature, null where the row doesn't tell it; revenue columns are not among them."""
    def log_of(col: str) -> Column:
        value = parse_number(col)
        return F.when((value > 0) & (value < 1e30), F.ln(value))

    year = F.substring(release_key_of(film_rows), 1, 4).cast("double")
    rating = parse_number(RATING)
    return {"log_budget": log_of(BUDGET), "log_nominal_budget": log_of("budget"), "year": year,
            "rating": F.when(rating.between(0, 10), rating), "log_votes": log_of("vote_count")}


def is_test_row(film_id: Column) -> Column:
    return F.coalesce(film_id % TEST_SHARE == 0, F.lit(False))


def estimate_revenue(film_rows: DataFrame) -> DataFrame:
    """``film_id``, known ``budget`` and ``revenue``, and a positive ``estimate`` for every row.

    A known amount is above 0, others are null. Estimates stay within the range of
    the revenues learned from; without any, every estimate is 1.
    """
    features = _features(film_rows)
    revenue, budget = parse_number(REVENUE), parse_number(BUDGET)
    rows = film_rows.select("film_id", F.when(revenue > 0, revenue).alias("revenue"), F.when(budget > 0, budget).alias("budget"),
                            *[c.alias(name) for name, c in features.items()])
    known = rows.where(F.col("revenue").isNotNull() & ~is_test_row(F.col("film_id"))).withColumn("label", F.ln("revenue"))
    usual = known.agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"),
                      *[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in features]).first()
    columns = ["film_id", "budget", "revenue"]
    if not usual.n:
        return rows.select(*columns, F.lit(1.0).alias("estimate"))

    def filled(df: DataFrame) -> DataFrame:
        return df.withColumns({f"no_{name}": F.col(name).isNull().cast("double") for name in features}).fillna(
            {name: usual[name] for name in features})

    inputs = [*features, *(f"no_{name}" for name in features)]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LinearRegression(regParam=RIDGE, solver="normal").fit(assembler.transform(filled(known)).select("features", "label"))
    estimated = model.transform(assembler.transform(filled(rows)))
    within = F.greatest(F.lit(usual.low), F.least(F.lit(usual.high), F.col("prediction")))
    return estimated.select(*columns, F.exp(within).alias("estimate"))


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Over the test rows with known revenue and budget: how many, and the median error of the logarithm.

    ``constant_error`` is that of giving the median revenue of the other such rows to every film.
    """
    known = estimates.where(F.col("revenue").isNotNull() & F.col("budget").isNotNull())
    test = is_test_row(F.col("film_id"))
    middle = known.where(~test).agg(F.percentile_approx("revenue", 0.5)).first()[0]
    return known.where(test).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.percentile_approx(F.abs(F.ln("estimate") - F.ln("revenue")), 0.5).alias("median_error"),
        F.percentile_approx(F.abs(F.ln(F.lit(middle).cast("double")) - F.ln("revenue")), 0.5).alias("constant_error"))
