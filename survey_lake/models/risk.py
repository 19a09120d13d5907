"""Logistic regression models for detractor risk and recovery propensity."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions.ratings import in_rating_class, is_valid_rating
from survey_lake.functions.text import has_text, label
from survey_lake.functions.times import utc_date
from survey_lake.functions.vectors import slice_sparse_vectors, collect_active_indices
from survey_lake.models import held_out
from survey_lake.operators.versions import get_first_versions
from survey_lake.session import materialize, passing_folder

# Cap the model size, since the driver and every task hold the coefficients in memory.
MAX_COEFFICIENTS = 1 << 22


def predict_outcome(
    df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    output_col: str,
    penalty: float = 20.0,
    max_coefficients: int | None = MAX_COEFFICIENTS,
) -> DataFrame:
    """Return ``id``, ``held_out``, ``label_col`` and the positive-class probability as ``output_col``.

    Fits a logistic regression on the labelled rows outside the holdout set. String features are
    categorical, numeric features are used as is, and null or unseen values are ignored. Features are
    not standardized, so regularization keeps rarely seen stores and employees near the average.
    The hash space has at least eight buckets per distinct value, capped at ``max_coefficients`` unless
    that is None; collisions increase once the cap is reached. Only buckets active in the training set
    get a coefficient: the rest would stay zero but still be sent to the driver on every iteration.
    """
    passthrough_cols = ["id", "held_out", label_col]
    feature_cols = [value.alias(feature) for feature, value in features.items()]
    df = materialize(
        df.withColumn("held_out", held_out()).select(*passthrough_cols, *feature_cols)
    )
    is_training = ~F.col("held_out") & F.col(label_col).isNotNull()
    train_df = df.where(is_training)
    n_train, n_positive, *cardinalities = train_df.agg(
        F.count("*"),
        F.count_if(label_col),
        *[F.approx_count_distinct(feature) for feature in features]
    ).first()
    if n_positive in (0, n_train):
        return df.select(
            *passthrough_cols, F.lit((n_positive + 1) / (n_train + 2)).alias(output_col)
        )

    n_buckets = min(
        max_coefficients or math.inf, 1 << (8 * sum(cardinalities)).bit_length()
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=n_buckets
    )
    active_indices = collect_active_indices(hasher.transform(train_df), "features")
    vectors = materialize(
        hasher.transform(df).select(
            *passthrough_cols,
            slice_sparse_vectors("features", active_indices).alias("features")
        )
    )
    estimator = LogisticRegression(
        regParam=penalty / n_train, standardization=False, maxIter=25
    )
    model = estimator.fit(
        vectors.where(is_training).select(
            "features", F.col(label_col).cast("double").alias("label")
        )
    )
    scored = _strip_training_summary(df.sparkSession, model).transform(vectors)
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Return a serializable copy of a fitted model, without its training summary.

    The summary references the session, which cannot be serialized once any of its queries has used an
    ``Observation``. Saving and reloading the model drops the summary.
    """
    with passing_folder(spark, "model") as temp_dir:
        model.save(temp_dir)
        return LogisticRegressionModel.load(temp_dir)


def _to_category(value: Column) -> Column:
    """Cast a value to a categorical string, treating null as its own category."""
    return F.coalesce(value.cast("string"), F.lit(""))


def _purchase_features() -> dict[str, Column]:
    # Log-scale the amount and cap it to limit the influence of outliers.
    log_amount = F.least(F.log10("amount"), F.lit(4.0)) - 2
    return {
        "store": _to_category(F.col("store_id")),
        "employee": _to_category(F.col("employee_id")),
        "journey_name": _to_category(label("journey")),
        "type_name": _to_category(label("type")),
        "spend": F.when(F.col("amount") > 0, log_amount),
        "weekday": _to_category(F.weekday(utc_date("timestamp"))),
    }


def predict_detractor_risk(
    surveys: DataFrame, max_coefficients: int | None = MAX_COEFFICIENTS
) -> DataFrame:
    """Predict the detractor probability of every survey, rated or not, from purchase features only."""
    labelled = surveys.withColumn(
        "is_detractor", F.when(is_valid_rating(), in_rating_class("detractor"))
    )
    features = _purchase_features()
    return predict_outcome(
        labelled,
        "is_detractor",
        features,
        "risk",
        penalty=5.0,
        max_coefficients=max_coefficients,
    )


def predict_recovery_propensity(
    deliveries: DataFrame,
    surveys: DataFrame,
    max_coefficients: int | None = MAX_COEFFICIENTS,
) -> DataFrame:
    """Predict the probability that a survey with an initial detractor rating ends up rated 7 or higher.

    Features come from the first version only, since that is all an operator has when choosing whom to call.
    """
    outcomes = surveys.select(
        "id",
        F.when(is_valid_rating(), ~in_rating_class("detractor")).alias("recovered"),
    )
    detractors = (
        get_first_versions(deliveries)
        .where(in_rating_class("detractor"))
        .join(outcomes, "id")
    )
    complaints = F.col("rating_motives_negative_description")
    features = {
        **_purchase_features(),
        "first_rating": (F.col("rating_value") - 3).cast("double"),
        "n_complaints": F.when(
            complaints != "[]", F.regexp_count(complaints, F.lit(", ")) + 1
        ).cast("double"),
        "channel": _to_category(label("rating_source")),
        "commented": has_text("rating_comment"),
        "reachable": has_text("customer_phone"),
    }
    return predict_outcome(
        detractors,
        "recovered",
        features,
        "propensity",
        penalty=50.0,
        max_coefficients=max_coefficients,
    )
