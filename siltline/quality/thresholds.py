"""Learn score outlier thresholds as suggestions for the manually maintained threshold list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltline.curation.assessments import SCORE_COLUMNS, TEST_KEY_COLUMNS, with_measures
from siltline.operators.aggregates import QUANTILE_ACCURACY
from siltline.operators.broadcast import broadcast_if_small

THRESHOLD_KEY = ["test_name", "measure"]


def get_finite_scores(tests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Unpivot scores to one row per named, started test and ``measure`` with a finite ``value``."""
    valid_tests = tests.select(*TEST_KEY_COLUMNS, "test_name", "started_at").dropna()
    return (
        with_measures(valid_tests, outcomes, SCORE_COLUMNS)
        .unpivot(valid_tests.columns, list(SCORE_COLUMNS.values()), "measure", "value")
        .where(F.abs("value") < float("inf"))
    )


def learn_thresholds(training_df: DataFrame, tail_fraction: float = 0.01) -> DataFrame:
    """Compute limits per test and measure that cut off ``tail_fraction`` of values in each tail.

    Quantiles assume no distribution and, unlike the mean, are robust to outliers. They are exact,
    so the result does not depend on partitioning. Approximate percentiles only bracket each limit;
    values beyond the bracket are counted, and only the few inside it are sorted.
    """
    value = F.col("value")
    tail_key = [*THRESHOLD_KEY, "is_high"]
    # Derive the upper limit from the lower limit of the negated values.
    signed_values = F.posexplode(F.array(value, -value).cast("array<double>")).alias(
        "is_high", "value"
    )
    tails = training_df.select(*THRESHOLD_KEY, signed_values)
    error_margin = 3 / QUANTILE_ACCURACY
    probabilities = [
        max(tail_fraction - error_margin, 0.0),
        min(tail_fraction + error_margin, 1.0),
    ]
    brackets = tails.groupBy(*tail_key).agg(
        F.count("*").alias("train_count"),
        F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias("bracket"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*tail_key).orderBy("value")
    )
    return (
        tails.join(broadcast_if_small(brackets), tail_key)
        .where(value <= F.col("bracket")[1])
        .groupBy(
            *tail_key,
            "train_count",
            F.greatest(value, F.col("bracket")[0]).alias("value")
        )
        .count()
        .withColumn("reached", cumulative_count)
        .where(F.col("reached") >= F.col("train_count") * tail_fraction)
        .groupBy(*THRESHOLD_KEY, "train_count")
        .agg(
            F.min(F.when(F.col("is_high") == 0, value)).alias("low_limit"),
            (0.0 - F.min(F.when(F.col("is_high") == 1, value))).alias("high_limit"),
        )
    )


def flag_scores(scores: DataFrame, limits: DataFrame) -> DataFrame:
    """Flag scores strictly outside their limits as ``unusual``, dropping scores without limits."""
    bounds = broadcast_if_small(
        limits.select(*THRESHOLD_KEY, "low_limit", "high_limit")
    )
    is_within_bounds = F.col("value").between(F.col("low_limit"), F.col("high_limit"))
    return scores.join(bounds, THRESHOLD_KEY).withColumn("unusual", ~is_within_bounds)
