"""K-means clustering of stores by complaint profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.vectors import sparse_vector
from survey_lake.operators.joins import join_on, with_group_aggregates
from survey_lake.operators.ordered import row_number, scan_groups
from survey_lake.reports.motives import extract_cited_motives
from survey_lake.session import materialize

# The initial centroids are held in memory. Above this limit, some motives share a dimension.
MAX_DIMENSIONS = 1 << 20

_KMEANS_RESTARTS = 20
# Reassign a store only if its squared distance improves by more than floating-point error.
_MIN_IMPROVEMENT = 1e-9


def segment_stores(
    documents: DataFrame,
    n_segments: int = 5,
    min_mentions: int = 5,
    max_dimensions: int = MAX_DIMENSIONS,
) -> DataFrame:
    """Return each store's k-means ``segment`` and the ``distance`` from its profile to the centroid.

    A store's profile is each negative motive's share of its mentions. Initial clustering uses at most
    ``max_dimensions`` dimensions. Stores are then reassigned on their full profiles, with centroids kept in
    DataFrames, until none has a nearer centroid. The cap affects initialization, not the convergence guarantee.
    """
    cited_motives = extract_cited_motives(documents, "store.id AS store_id")
    mentions = cited_motives.select(
        "store_id", F.explode_outer("negative").alias("motive")
    )
    counts = materialize(mentions.dropna().groupBy("store_id", "motive").count())
    shares = (
        with_group_aggregates(counts, ["store_id"], F.sum("count").alias("n_mentions"))
        .where(F.col("n_mentions") >= min_mentions)
        .withColumn("share", F.col("count") / F.col("n_mentions"))
    )

    assignments = _cluster_stores(shares, n_segments, max_dimensions)
    while True:
        stores = materialize(
            _with_centroid_distances(materialize(shares.join(assignments, "store_id")))
        )
        has_nearer_centroid = (
            F.col("nearest.squared") < F.col("squared") - _MIN_IMPROVEMENT
        )
        if stores.where(has_nearer_centroid).isEmpty():
            distance = F.sqrt(F.greatest("squared", F.lit(0.0))).alias("distance")
            return stores.select("store_id", "n_mentions", "segment", distance)
        # Retain one store per segment so that reassignment never leaves a segment empty.
        retained_store = F.min(
            F.struct(has_nearer_centroid.alias("moves"), "store_id")
        )["store_id"].alias("keeper")
        should_reassign = has_nearer_centroid & (F.col("store_id") != F.col("keeper"))
        new_segment = (
            F.when(should_reassign, F.col("nearest.segment"))
            .otherwise(F.col("segment"))
            .alias("segment")
        )
        assignments = with_group_aggregates(stores, ["segment"], retained_store).select(
            "store_id", new_segment
        )


def _with_centroid_distances(members: DataFrame) -> DataFrame:
    """Return each store's ``squared`` distance to its centroid, plus the ``nearest`` segment and its distance."""
    sizes = dict(
        members.groupBy("segment").agg(F.count_distinct("store_id")).collect()
    ) or {1: 1}
    share = F.col("share")
    mean_cols = {segment: F.col(f"mean_{segment}") for segment in sizes}
    centroids = members.groupBy("motive").agg(
        *[
            F.expr(f"sum(if(segment = {segment}, share, 0)) / {size} AS mean_{segment}")
            for segment, size in sizes.items()
        ]
    )
    sq_norms = centroids.agg(
        *[F.zeroifnull(F.sum(value * value)) for value in mean_cols.values()]
    ).first()
    # |x - c|^2 = sum(x * (x - 2c)) + |c|^2, so the centroid norm accounts for motives that a store never cites.
    sq_dists = {
        segment: F.sum(share * (share - 2 * mean_cols[segment])) + norm
        for segment, norm in zip(sizes, sq_norms)
    }
    candidates = [
        F.struct(value.alias("squared"), F.lit(segment).alias("segment"))
        for segment, value in sq_dists.items()
    ]
    assigned_sq_dist = F.coalesce(
        *[
            F.when(F.col("segment") == segment, value)
            for segment, value in sq_dists.items()
        ]
    )
    by_store = join_on(members, centroids, ["motive"]).groupBy(
        "store_id", "n_mentions", "segment"
    )
    return by_store.agg(
        assigned_sq_dist.alias("squared"),
        F.array_min(F.array(*candidates)).alias("nearest"),
    )


def _cluster_stores(
    shares: DataFrame, n_segments: int, max_dimensions: int
) -> DataFrame:
    """Assign stores to non-empty segments numbered from 1, at most one segment per distinct profile."""
    motives = scan_groups(
        shares.select("motive").distinct(), [], ["motive"], number=row_number()
    )
    n_dimensions = min(max_dimensions, motives.agg(F.max("number")).first()[0] or 1)
    indexed = join_on(shares, motives, ["motive"]).withColumn(
        "index", (F.col("number") % n_dimensions).cast("int")
    )
    entries = indexed.groupBy("store_id", "index").agg(F.sum("share").alias("share"))
    profiles = materialize(
        entries.groupBy("store_id").agg(
            F.sort_array(F.collect_list(F.struct("index", "share"))).alias("entries")
        )
    )
    k = profiles.select("entries").distinct().limit(n_segments).count()
    if k < 2:
        return profiles.select("store_id", F.lit(1).alias("segment"))

    vector = sparse_vector(n_dimensions, F.col("entries.index"), F.col("entries.share"))
    points = profiles.select("store_id", vector.alias("features"))
    for seed in range(_KMEANS_RESTARTS):
        model = KMeans(k=k, maxIter=500, tol=1e-4, seed=seed).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points).select(
                "store_id", (F.col("prediction") + 1).alias("segment")
            )
    raise ArithmeticError(
        f"k-means left a segment empty in each of {_KMEANS_RESTARTS} attempts"
    )
