"""Forecasts of daily answered survey volume per store.

Store-level counts are too noisy to show weekly seasonality, so the chain-wide total is forecast per
weekday and allocated by each store's share. Both estimates weight history with exponential decay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.times import utc_date
from survey_lake.session import materialize

# Decay half-lives in days. Store shares change slowly, so they use the longer one.
TOTAL_HALF_LIFE, SHARE_HALF_LIFE = 14, 56


def forecast_volume(surveys: DataFrame, horizon: int = 14) -> DataFrame:
    """Return each store's ``forecast`` for the ``horizon`` days after the latest answer."""
    counts, totals = _compute_daily_counts(surveys)
    forecasts = _forecast_from_day(counts, totals, max(totals, default=0) + 1, horizon)
    return forecasts.withColumn("day", F.date_from_unix_date("day"))


def backtest_volume(surveys: DataFrame, horizon: int = 14) -> DataFrame:
    """Return each store's ``forecast`` and ``actual`` for the last ``horizon`` days, fitted on earlier data."""
    counts, totals = _compute_daily_counts(surveys)
    start_day = max(totals, default=0) - horizon + 1
    actuals = counts.where(F.col("day") >= start_day)
    return (
        _forecast_from_day(counts, totals, start_day, horizon)
        .join(actuals, ["store_id", "day"], "left")
        .select(
            "store_id",
            F.date_from_unix_date("day").alias("day"),
            F.zeroifnull("n").alias("actual"),
            "forecast",
        )
    )


def _compute_daily_counts(surveys: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return answered survey counts per store and epoch day, and the chain-wide total for each day."""
    answered = surveys.dropna(subset=["store_id", "rating_dateTime"])
    day = F.unix_date(utc_date("rating_dateTime")).alias("day")
    counts = materialize(answered.groupBy("store_id", day).agg(F.count("*").alias("n")))
    return counts, dict(counts.groupBy("day").agg(F.sum("n")).collect())


def _forecast_from_day(
    counts: DataFrame, totals: dict[int, int], start_day: int, horizon: int
) -> DataFrame:
    """Forecast from ``start_day`` using only earlier data. Stores with no earlier surveys are omitted."""
    history = {day: total for day, total in totals.items() if day < start_day} or {
        start_day - 1: 0
    }
    days_desc = range(start_day - 1, min(history) - 1, -1)
    last_day = max(history)

    def forecast_total(day: int) -> float:
        reference_days = [
            past_day for past_day in days_desc if (day - past_day) % 7 == 0
        ] or days_desc
        weights = {
            past_day: 0.5 ** ((reference_days[0] - past_day) / TOTAL_HALF_LIFE)
            for past_day in reference_days
        }
        return sum(
            weight * history.get(past_day, 0) for past_day, weight in weights.items()
        ) / sum(weights.values())

    chain_volume = sum(
        total * 0.5 ** ((last_day - day) / SHARE_HALF_LIFE)
        for day, total in history.items()
    )
    store_volume = F.sum(
        F.col("n") * F.pow(0.5, (last_day - F.col("day")) / SHARE_HALF_LIFE)
    )
    shares = (
        counts.where(F.col("day") < start_day)
        .groupBy("store_id")
        .agg((store_volume / chain_volume).alias("share"))
    )

    forecast_totals = F.lit(
        [forecast_total(start_day + offset) for offset in range(horizon)]
    )
    return shares.select(
        "store_id", "share", F.posexplode(forecast_totals).alias("ahead", "total")
    ).select(
        "store_id",
        (F.col("ahead") + start_day).alias("day"),
        (F.col("share") * F.col("total")).alias("forecast"),
    )
