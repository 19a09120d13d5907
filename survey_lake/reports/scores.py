"""Net promoter score (NPS) reports by store, employee, period and purchase attributes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from survey_lake.functions.ratings import is_valid_rating, score, rating_count_aggs
from survey_lake.functions.text import label
from survey_lake.functions.times import (
    business_date,
    micros,
    micros_between,
    truncate_to_utc_date,
)
from survey_lake.operators.joins import join_on
from survey_lake.operators.ordered import (
    group_sum,
    rank_descending,
    scan_groups,
    sum_before,
)
from survey_lake.session import materialize

_COUNT_COLUMNS = ("n_promoters", "n_detractors", "n_answers")


def answers(surveys: DataFrame, *required_columns: str) -> DataFrame:
    """Return the surveys with a valid rating and no nulls in ``required_columns``."""
    return surveys.where(is_valid_rating()).dropna(
        subset=["rating_value", *required_columns]
    )


def _pooled_score(window: WindowSpec | None = None) -> Column:
    """Compute the score from summed rating counts, as an aggregate or over a window."""
    return score(
        *[
            F.sum(name).over(window) if window else F.sum(name)
            for name in _COUNT_COLUMNS
        ]
    )


def by_store_month(surveys: DataFrame) -> DataFrame:
    """Compute each store's monthly score alongside its score for the previous calendar month."""
    monthly_counts = (
        answers(surveys)
        .groupBy(
            "store_id", truncate_to_utc_date("month", "rating_dateTime").alias("month")
        )
        .agg(*rating_count_aggs(), F.avg("rating_value").alias("mean_rating"))
    )
    store_window = Window.partitionBy("store_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(store_window) == F.add_months(
        "month", -1
    )
    return monthly_counts.select(
        "store_id",
        "month",
        "n_answers",
        "n_promoters",
        (F.col("n_answers") - F.col("n_promoters") - F.col("n_detractors")).alias(
            "n_passives"
        ),
        "n_detractors",
        "mean_rating",
        score().alias("score"),
        F.when(is_consecutive_month, F.lag(score()).over(store_window)).alias(
            "previous_score"
        ),
    )


def cube(surveys: DataFrame) -> DataFrame:
    """Compute the score per journey, type and channel, with all subtotals.

    ``level`` is the grouping ID, which distinguishes subtotals from null dimension values. Its bits are
    4 (journey), 2 (type) and 1 (source), each set when that dimension is rolled up.
    """
    dimensions = {"journey": "journey", "type": "type", "source": "rating_source"}
    # Pre-aggregate by customer so the cube expands fewer rows.
    customer_counts = (
        answers(surveys)
        .groupBy(
            *[label(column).alias(name) for name, column in dimensions.items()],
            "customer_id",
        )
        .agg(*rating_count_aggs())
    )
    cube_scores = customer_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n_answers").alias("n_answers"),
        F.count_distinct("customer_id").alias("n_customers"),
        _pooled_score().alias("score"),
    )
    return cube_scores.select("level", *dimensions, "n_answers", "n_customers", "score")


def compute_rolling_scores(surveys: DataFrame) -> DataFrame:
    """Compute each store's trailing 30-day and year-to-date scores by business date, pooling the answers."""
    daily_counts = (
        answers(surveys, "store_id", "rating_dateTime")
        .groupBy("store_id", business_date("rating_dateTime").alias("day"))
        .agg(*rating_count_aggs())
    )
    trailing_window = (
        Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    )
    ytd_window = Window.partitionBy("store_id", F.year("day")).orderBy("day")
    return daily_counts.select(
        "store_id",
        "day",
        "n_answers",
        F.sum("n_answers").over(trailing_window).alias("n_answers_30d"),
        _pooled_score(trailing_window).alias("score_30d"),
        _pooled_score(ytd_window).alias("score_ytd"),
    )


def rank_stores(surveys: DataFrame, min_answers: int = 5) -> DataFrame:
    """Rank stores per quarter, using a 95% margin of error to flag significant differences from the overall score."""
    store_counts = materialize(
        answers(surveys, "store_id", "rating_dateTime")
        .groupBy(
            truncate_to_utc_date("quarter", "rating_dateTime").alias("quarter"),
            "store_id",
        )
        .agg(*rating_count_aggs())
    )
    # Safe to broadcast: only four rows per year.
    quarter_scores = F.broadcast(
        store_counts.groupBy("quarter").agg(_pooled_score().alias("quarter_score"))
    )
    eligible_stores = store_counts.where(F.col("n_answers") >= min_answers).withColumn(
        "score", score()
    )

    promoter_share, detractor_share = (
        F.col(name) / F.col("n_answers") for name in ("n_promoters", "n_detractors")
    )
    variance = (
        promoter_share + detractor_share - F.pow(promoter_share - detractor_share, 2)
    )
    margin = 196 * F.sqrt(F.greatest(variance, F.lit(0.0)) / F.col("n_answers"))
    score_diff = F.col("score") - F.col("quarter_score")
    standing = (
        F.when(score_diff > margin, "above")
        .when(-score_diff > margin, "below")
        .otherwise("even")
    )
    return (
        rank_descending(eligible_stores, ["quarter"], "score", "rank")
        .join(quarter_scores, "quarter")
        .select(
            "quarter",
            "store_id",
            "n_answers",
            "score",
            margin.alias("margin"),
            "rank",
            "quarter_score",
            standing.alias("standing"),
        )
    )


def compute_employee_scores(surveys: DataFrame) -> DataFrame:
    """Compute each employee's score per store alongside the pooled score of that store's other employees."""
    employee_stats = (
        answers(surveys, "store_id", "employee_id")
        .groupBy("store_id", "employee_id")
        .agg(*rating_count_aggs())
    )
    employee_stats = materialize(employee_stats.withColumn("score", score()))
    store_totals = employee_stats.groupBy("store_id").agg(
        *[F.sum(name).alias(f"store_{name}") for name in _COUNT_COLUMNS]
    )
    peer_counts = {
        name: F.col(f"store_{name}") - F.col(name) for name in _COUNT_COLUMNS
    }
    ranked = rank_descending(employee_stats, ["store_id"], "score", "rank_in_store")
    return join_on(ranked, store_totals, ["store_id"]).select(
        "store_id",
        "employee_id",
        "n_answers",
        "score",
        peer_counts["n_answers"].alias("n_peer_answers"),
        score(*peer_counts.values()).alias("peer_score"),
        "rank_in_store",
    )


def detect_score_drops(
    surveys: DataFrame, threshold: float = 2.33, min_answers: int = 5
) -> DataFrame:
    """Test each store's weekly share of detractors against a baseline of its previous four weeks.

    ``z`` is the two-proportion z-statistic. The default threshold gives a one-sided test at the 1% level.
    """
    weekly_counts = (
        answers(surveys, "store_id", "rating_dateTime")
        .groupBy(
            "store_id", truncate_to_utc_date("week", "rating_dateTime").alias("week")
        )
        .agg(*rating_count_aggs())
    )
    baseline_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-28, -1)
    )
    weekly_counts = weekly_counts.select(
        "store_id",
        "week",
        "n_answers",
        "n_detractors",
        F.zeroifnull(F.sum("n_answers").over(baseline_window)).alias("n_base"),
        F.zeroifnull(F.sum("n_detractors").over(baseline_window)).alias(
            "n_base_detractors"
        ),
    )
    n_week, x_week, n_base, x_base = map(
        F.col, ("n_answers", "n_detractors", "n_base", "n_base_detractors")
    )
    p_pooled = (x_week + x_base) / (n_week + n_base)
    z = F.when(
        n_base > 0,
        F.try_divide(
            x_week / n_week - x_base / n_base,
            F.sqrt(p_pooled * (1 - p_pooled) * (1 / n_week + 1 / n_base)),
        ),
    )
    should_alert = (
        (n_week >= min_answers) & (n_base >= min_answers) & (F.col("z") > threshold)
    )
    return weekly_counts.withColumn("z", z).withColumn(
        "alert", F.coalesce(should_alert, F.lit(False))
    )


def by_spend_and_delay(surveys: DataFrame) -> DataFrame:
    """Compute the score per purchase amount decile and response delay band.

    Deciles are exact, and equal amounts fall in the same decile. Purchases without a positive amount
    get a null decile.
    """
    delay = micros_between("timestamp", "rating_dateTime")
    delay_band = (
        F.when(delay.isNull() | (delay < 0), "unknown")
        .when(delay < micros(timedelta(days=1)), "day")
        .when(delay < micros(timedelta(weeks=1)), "week")
        .otherwise("later")
    )
    positive_amount = F.when(F.col("amount") > 0, F.col("amount"))
    band_counts = (
        answers(surveys)
        .groupBy(positive_amount.alias("amount"), delay_band.alias("delay_band"))
        .agg(*rating_count_aggs())
    )
    amount_counts = band_counts.groupBy("amount").agg(
        F.sum("n_answers").alias("n"),
        F.collect_list(F.struct("delay_band", *_COUNT_COLUMNS)).alias("bands"),
    )
    n_with_amount = F.when(F.col("amount").isNotNull(), F.col("n"))
    cumulative_counts = scan_groups(
        amount_counts,
        [],
        ["amount"],
        smaller=sum_before(n_with_amount),
        priced=group_sum(n_with_amount),
    )
    decile = F.when(
        F.col("amount").isNotNull(), F.expr("CAST(1 + 10 * smaller DIV priced AS INT)")
    )
    return (
        cumulative_counts.select(
            decile.alias("spend_decile"), "amount", F.inline("bands")
        )
        .groupBy("spend_decile", "delay_band")
        .agg(
            F.sum("n_answers").alias("n_answers"),
            _pooled_score().alias("score"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
