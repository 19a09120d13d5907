"""Topic modelling of survey comments with latent Dirichlet allocation (LDA)."""

import math

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.functions.text import terms
from survey_lake.functions.times import truncate_to_utc_date
from survey_lake.functions.vectors import sparse_vector
from survey_lake.reports.motives import POLARITY_SIGNS
from survey_lake.session import materialize

_RESULT_SCHEMA = "month date, topic int, terms string, n_comments bigint, share double, unticked_share double"


def compute_monthly_topics(
    surveys: DataFrame,
    n_topics: int = 12,
    language: str = "portuguese",
    seed: int = 0,
    max_buckets: int | None = 1 << 18,
    batch_size: int | None = 50_000,
    n_batches: int = 15,
) -> DataFrame:
    """Return one row per month and topic, with the topic's top ``terms``.

    ``share`` is the topic's fraction of the month's total topic weight, and ``n_comments`` counts the
    comments where it is dominant. ``unticked_share`` is the fraction of its weight from surveys with no
    motive selected: a high value suggests a gap in the predefined motive lists.

    Every comment is scored. Terms are hashed into at most ``max_buckets`` buckets; with None, the bucket count
    grows with the vocabulary. The model is trained on ``n_batches`` random mini-batches of up to roughly
    ``batch_size`` comments; with None, every batch contains all comments.
    """
    stop_words = terms(F.lit(" ".join(StopWordsRemover.loadDefaultStopWords(language))))
    motive_lists = [
        F.nullif(f"rating_motives_{polarity}_description", F.lit("[]"))
        for polarity in POLARITY_SIGNS
    ]
    comments = materialize(
        surveys.select(
            truncate_to_utc_date("month", "rating_dateTime").alias("month"),
            F.coalesce(*motive_lists).isNull().alias("unticked"),
            F.sort_array(F.array_except(terms("rating_comment"), stop_words)).alias(
                "terms"
            ),
        )
    ).where(F.size("terms") > 0)
    tokens = comments.select(F.posexplode("terms").alias("place", "term"))
    n_comments, n_terms = tokens.agg(
        F.count_if(F.col("place") == 0), F.approx_count_distinct("term")
    ).first()
    if n_comments == 0:
        return surveys.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    n_buckets = min(max_buckets or math.inf, max(1024, 8 * n_terms))
    sampling_rate = min(0.2, batch_size / n_comments) if batch_size else 1.0
    lda = LDA(
        k=n_topics,
        maxIter=n_batches,
        subsamplingRate=sampling_rate,
        learningOffset=2.0,
        seed=seed,
    )
    model = lda.fit(_with_features(comments, n_buckets))

    # Short comments often repeat, so deduplicate within each month before scoring.
    deduped = comments.groupBy("month", "terms").agg(
        F.count("*").alias("n"), F.count_if("unticked").alias("unticked")
    )
    monthly_totals = _sum_by_month(model.transform(_with_features(deduped, n_buckets)))
    return monthly_totals.select(
        "month",
        "topic",
        F.lit(_describe_topics(model, tokens, n_buckets))[F.col("topic")].alias(
            "terms"
        ),
        "n_comments",
        (F.col("written") / F.sum("written").over(Window.partitionBy("month"))).alias(
            "share"
        ),
        (F.col("unticked") / F.col("written")).alias("unticked_share"),
    )


def _term_bucket(term: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(n_buckets)).cast("int")


def _with_features(comments: DataFrame, n_buckets: int) -> DataFrame:
    buckets = F.sort_array(
        F.array_distinct(
            F.transform("terms", lambda term: _term_bucket(term, n_buckets))
        )
    )
    ones = F.array_repeat(F.lit(1.0), F.size("slots"))
    return comments.withColumn("slots", buckets).withColumn(
        "features", sparse_vector(n_buckets, F.col("slots"), ones)
    )


def _describe_topics(
    model: LDAModel, tokens: DataFrame, n_buckets: int, length: int = 6
) -> list[str]:
    """Describe each topic by the most frequent term in each of its top hash buckets."""
    top_buckets = [
        topic.termIndices
        for topic in model.describeTopics(length).orderBy("topic").collect()
    ]
    top_tokens = tokens.withColumn(
        "slot", _term_bucket(F.col("term"), n_buckets)
    ).where(F.col("slot").isin(sum(top_buckets, [])))
    term_counts = top_tokens.groupBy("slot", "term").count()
    term_by_bucket = dict(
        term_counts.groupBy("slot")
        .agg(F.max(F.struct("count", "term"))["term"])
        .collect()
    )
    return [
        ", ".join(
            term_by_bucket[bucket] for bucket in buckets if bucket in term_by_bucket
        )
        for buckets in top_buckets
    ]


def _sum_by_month(scored: DataFrame) -> DataFrame:
    """Aggregate by month and topic: dominant-topic count, total weight, and weight from surveys with no motive."""
    # A plain explode would run topic inference twice, because Spark adds a filter for non-empty arrays.
    topic_weights = scored.withColumn(
        "mix", vector_to_array("topicDistribution")
    ).select(
        "month",
        "n",
        "unticked",
        (F.array_position("mix", F.array_max("mix")) - 1).alias("leading"),
        F.posexplode_outer("mix").alias("topic", "part"),
    )
    return topic_weights.groupBy("month", "topic").agg(
        F.sum(
            F.when(F.col("topic") == F.col("leading"), F.col("n")).otherwise(0)
        ).alias("n_comments"),
        F.sum(F.col("part") * F.col("n")).alias("written"),
        F.sum(F.col("part") * F.col("unticked")).alias("unticked"),
    )
