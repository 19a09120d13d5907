"""Ridge regression on indicator features, using the preconditioned conjugate gradient method.

MLlib keeps all coefficients in one vector, and its exact solver is limited to 4,096 features; here
every store and employee is a feature. Observations with identical features are first aggregated into one
*pattern*. Small problems are solved on the driver. Otherwise vectors are DataFrames, patterns are stored in
*blocks* of bounded size, and each matrix-vector product joins a block with only the features it contains.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from survey_lake.session import materialize, passing_folder

# Maximum number of (pattern, feature) entries for the in-memory solver.
MAX_IN_MEMORY_ENTRIES = 500_000
# Approximate number of entries per block in the distributed solver.
BLOCK_ENTRIES = 200_000

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 2_000
_COEFFICIENTS_SCHEMA = "feature string, n bigint, coefficient double"
_BLOCKS_SCHEMA = "block int, features array<string>, sizes array<int>, places array<int>, n array<bigint>"


def aggregate_by_features(
    observations: DataFrame, features: Column, target: str
) -> DataFrame:
    """Group observations by their ``features`` array, returning the count ``n`` and the target sum ``total``."""
    grouped = observations.groupBy(features.alias("features"))
    return materialize(
        grouped.agg(F.count("*").alias("n"), F.sum(target).alias("total"))
    )


def fit_ridge(
    patterns: DataFrame,
    penalty: float,
    unpenalized: Sequence[str] = (),
    in_memory_entries: int = MAX_IN_MEMORY_ENTRIES,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Fit the model and return each ``feature`` with its observation count ``n`` and ``coefficient``.

    Minimizes the sum of squared errors plus ``penalty`` times the sum of squared coefficients.
    """
    patterns = patterns.where(F.size("features") > 0)
    n_entries = patterns.agg(F.sum(F.size("features"))).first()[0] or 0
    if n_entries <= in_memory_entries:
        return _solve_in_memory(patterns, penalty, unpenalized)
    return _solve_with_joins(
        patterns, penalty, unpenalized, math.ceil(n_entries / block_entries)
    )


def _solve_in_memory(
    patterns: DataFrame, penalty: float, unpenalized: Sequence[str]
) -> DataFrame:
    table = patterns.toArrow()
    feature_lists = table["features"].combine_chunks()
    features = feature_lists.flatten().dictionary_encode()
    row_idx = feature_lists.value_parent_indices().to_numpy()
    col_idx = features.indices.to_numpy()
    n = table["n"].to_numpy()

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(col_idx, values[row_idx], len(features.dictionary)).astype(
            float
        )

    penalties = np.where(
        np.isin(features.dictionary.to_pylist(), unpenalized), 0.0, penalty
    )
    diagonal = sum_by_feature(n) + penalties
    residual = sum_by_feature(table["total"].to_numpy())
    coefficients = np.zeros_like(residual)
    direction = residual / diagonal
    error = residual @ direction
    threshold = error * _TOLERANCE**2
    for _ in range(_MAX_ITERATIONS):
        if error <= threshold:
            result = {
                "feature": features.dictionary,
                "n": sum_by_feature(n).astype("int64"),
                "coefficient": coefficients,
            }
            return patterns.sparkSession.createDataFrame(
                pa.table(result), _COEFFICIENTS_SCHEMA
            )
        matvec = (
            sum_by_feature(n * np.bincount(row_idx, direction[col_idx], len(n)))
            + penalties * direction
        )
        alpha = error / (direction @ matvec)
        coefficients += alpha * direction
        residual -= alpha * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    raise ArithmeticError("ridge regression did not converge")


def _pack_block(patterns: pa.Table) -> pa.Table:
    """Pack a block into one row: its distinct ``features`` and each pattern's indices into them (``places``)."""
    feature_lists = patterns["features"].combine_chunks()
    features = feature_lists.flatten().dictionary_encode()
    arrays = {
        "features": features.dictionary,
        "sizes": feature_lists.value_lengths(),
        "places": features.indices,
        "n": patterns["n"].combine_chunks(),
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"block": patterns["block"][:1], **packed})


def _block_matvec(block: pa.Table, vector: pa.Table) -> pa.Table:
    """Compute a packed block's partial product of the normal-equations matrix and a vector."""
    sizes, col_idx, n = (
        block[name][0].values.to_numpy() for name in ("sizes", "places", "n")
    )
    vector = vector.sort_by("place")
    row_idx = np.repeat(np.arange(len(n)), sizes)
    fitted = n * np.bincount(row_idx, vector["scaled"].to_numpy()[col_idx])
    return pa.table(
        {"feature": vector["feature"], "product": np.bincount(col_idx, fitted[row_idx])}
    )


def _solve_with_joins(
    patterns: DataFrame, penalty: float, unpenalized: Sequence[str], n_blocks: int
) -> DataFrame:
    """Solve with one Spark write per iteration, which also yields both inner products (Chronopoulos and Gear, 1989).

    Only those two scalars reach the driver. Broadcast joins must be avoided, as they would collect a full
    vector on the driver in every iteration.
    """
    entries = patterns.withColumn("feature", F.explode("features"))
    # Patterns adjacent in sort order share most features, so range partitioning replicates few features across blocks.
    partitioned = patterns.repartitionByRange(n_blocks, "features").withColumn(
        "block", F.spark_partition_id()
    )
    penalties = F.when(F.col("feature").isin(*unpenalized), 0.0).otherwise(
        float(penalty)
    )
    residual = F.col("residual")
    product = F.col("product")
    preconditioned = residual / (F.col("n") + penalties)

    def with_product(state: DataFrame, blocks: DataFrame) -> DataFrame:
        """Add the ``product`` of the normal-equations matrix and the preconditioned residual."""
        block_features = blocks.select(
            F.col("block").alias("needed_by"),
            F.posexplode("features").alias("place", "feature"),
        )
        vector = block_features.join(
            state.select("feature", preconditioned.alias("scaled")).hint(
                "shuffle_hash"
            ),
            "feature",
        )
        cogrouped = (
            blocks.drop("features")
            .groupBy("block")
            .cogroup(vector.groupBy("needed_by"))
        )
        partial_products = cogrouped.applyInArrow(
            _block_matvec, "feature string, product double"
        )
        products = partial_products.groupBy("feature").agg(
            F.sum("product").alias("product")
        )
        state = state.drop("product").join(products.hint("shuffle_hash"), "feature")
        return state.withColumn("product", product + penalties * preconditioned)

    state = entries.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("total").cast("double").alias("residual")
    )
    state = state.withColumns(
        dict.fromkeys(("coefficient", "direction", "image"), F.lit(0.0))
    )
    inner_products = F.sum(residual * preconditioned).alias("error"), F.sum(
        product * preconditioned
    ).alias("curvature")
    errors, alpha = [], 1.0
    with passing_folder(patterns.sparkSession, "ridge") as temp_dir:
        blocks = materialize(
            partitioned.groupBy("block").applyInArrow(_pack_block, _BLOCKS_SCHEMA),
            f"{temp_dir}/blocks",
        )
        for iteration in range(_MAX_ITERATIONS):
            metrics = Observation()
            state = with_product(state, blocks).observe(metrics, *inner_products)
            state = materialize(state, f"{temp_dir}/{iteration % 2}", reuse=True)
            errors.append(error := metrics.get["error"])
            if error <= errors[0] * _TOLERANCE**2:
                return materialize(state.select("feature", "n", "coefficient"))
            beta = error / errors[-2] if iteration else 0.0
            alpha = error / (metrics.get["curvature"] - beta * error / alpha)
            direction, matvec = preconditioned + beta * F.col(
                "direction"
            ), product + beta * F.col("image")
            state = state.withColumns(
                {
                    "direction": direction,
                    "image": matvec,
                    "coefficient": F.col("coefficient") + alpha * direction,
                    "residual": residual - alpha * matvec,
                }
            )
    raise ArithmeticError("ridge regression did not converge")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
