"""Entry points that fit and apply each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from survey_lake.models import comments, effects, forecast, risk, segments, topics
from survey_lake.sources.tables import open_tables


def store_employee_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of store, employee and journey on ratings."""
    return effects.estimate_factor_effects(open_tables(spark, data_dir).surveys())


def motive_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each motive's effect in rating points."""
    return effects.estimate_motive_effects(open_tables(spark, data_dir).survey_docs())


def mix_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly score at a constant mix of journey, type and channel."""
    return effects.compute_mix_adjusted_score(open_tables(spark, data_dir).surveys())


def detractor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each survey's probability of a detractor rating from purchase features only."""
    return risk.predict_detractor_risk(open_tables(spark, data_dir).surveys())


def recovery_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each detractor's probability of recovery."""
    tables = open_tables(spark, data_dir)
    return risk.predict_recovery_propensity(tables.raw_surveys(), tables.surveys())


def comment_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each comment as a complaint, praise, suggestion or question, based on operator labels."""
    tables = open_tables(spark, data_dir)
    return comments.predict_comment_types(tables.surveys(), tables.raw_revisions())


def motive_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely negative motives for each comment."""
    return comments.suggest_motives(open_tables(spark, data_dir).survey_docs())


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring comment topics and their monthly shares."""
    return topics.compute_monthly_topics(
        open_tables(spark, data_dir).surveys(with_motives=True)
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five segments by complaint profile."""
    return segments.segment_stores(open_tables(spark, data_dir).survey_docs())


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's answered survey forecast against actuals for the last two weeks."""
    return forecast.backtest_volume(open_tables(spark, data_dir).surveys())


def volume_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's answered survey volume for the next two weeks."""
    return forecast.forecast_volume(open_tables(spark, data_dir).surveys())
