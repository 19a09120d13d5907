"""Estimates of rating drivers, adjusted for confounding factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.ratings import score, rating_count_aggs
from survey_lake.functions.text import label
from survey_lake.functions.times import truncate_to_utc_date
from survey_lake.operators import ridge
from survey_lake.operators.raking import rake
from survey_lake.reports.motives import (
    POLARITY_SIGNS,
    extract_cited_motives,
    signed_motives,
)
from survey_lake.reports.scores import answers


def estimate_factor_effects(surveys: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the adjusted rating of each store, employee and journey, controlling for the other two.

    The ridge penalty acts like that many extra answers at the global mean, so small samples shrink toward it.
    """
    factors = {
        "store": F.col("store_id"),
        "employee": F.col("employee_id"),
        "journey": label("journey"),
    }
    levels = [
        F.concat(F.lit(f"{factor}:"), level.cast("string"))
        for factor, level in factors.items()
    ]
    patterns = ridge.aggregate_by_features(
        answers(surveys), F.array_compact(F.array(*levels)), "rating_value"
    )
    global_mean = (
        patterns.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    )
    effects = ridge.fit_ridge(
        patterns.withColumn("total", F.col("total") - global_mean * F.col("n")), penalty
    )
    feature_parts = F.split("feature", ":", 2)
    return effects.select(
        feature_parts[0].alias("factor"),
        feature_parts[1].alias("level"),
        F.col("n").alias("n_answers"),
        (F.col("coefficient") + global_mean).alias("adjusted_rating"),
    )


def estimate_motive_effects(documents: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each motive's effect in rating points, controlling for the other cited motives.

    The row with polarity ``intercept`` is the baseline rating of a survey that cites no motives.
    """
    signs = {**POLARITY_SIGNS, "intercept": "="}
    rated = answers(extract_cited_motives(documents, "rating.value AS rating_value"))
    patterns = ridge.aggregate_by_features(
        rated, F.array_append(signed_motives(), signs["intercept"]), "rating_value"
    )
    feature = F.col("feature")
    return ridge.fit_ridge(patterns, penalty, unpenalized=[signs["intercept"]]).select(
        F.coalesce(
            *[F.when(feature.startswith(sign), name) for name, sign in signs.items()]
        ).alias("polarity"),
        F.substr(feature, F.lit(2)).alias("motive"),
        F.col("n").alias("n_surveys"),
        "coefficient",
    )


def compute_mix_adjusted_score(surveys: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Compute monthly scores reweighted to the overall mix of journey, type and channel.

    Raking keeps mix shifts from appearing as trends. ``effective_n`` is the effective sample size:
    the number of equally weighted answers that would give the same precision.
    """
    dimensions = ["journey", "type", "rating_source"]
    cells = (
        answers(surveys, "rating_dateTime")
        .groupBy(
            truncate_to_utc_date("month", "rating_dateTime").alias("month"),
            *[F.coalesce(label(name), F.lit("")).alias(name) for name in dimensions],
        )
        .agg(*rating_count_aggs())
        .withColumnRenamed("n_answers", "n")
    )
    weight = F.col("weight")
    count_cols = ("n_promoters", "n_detractors", "n")
    return (
        rake(cells, "month", dimensions, n_iterations)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_answers"),
            score(*map(F.sum, count_cols)).alias("score"),
            score(*[F.sum(weight * F.col(name)) for name in count_cols]).alias(
                "adjusted_score"
            ),
            (
                F.pow(F.sum(weight * F.col("n")), 2)
                / F.sum(weight * weight * F.col("n"))
            ).alias("effective_n"),
        )
    )
