"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so two long identical baskets would make it enumerate every subset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.operators.joins import join_on
from survey_lake.operators.selection import union_batches
from survey_lake.session import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` whose baskets have a total ``weight`` of at least ``min_weight``.

    ``baskets`` has sorted, distinct ``items`` and a ``weight``. Only frequent itemsets are extended, using
    the remaining items of the baskets that contain them. Identical suffixes are merged at each level.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), F.col("items").alias("rest"), "weight"
    )
    frequent_by_size = []
    for size in range(1, max_size + 1):
        suffix = F.slice(
            "rest", F.col("index") + 2, F.size("rest") if size < max_size else 0
        )
        candidates = materialize(
            prefixes.select("*", F.posexplode("rest").alias("index", "item"))
            .groupBy(
                F.concat("itemset", F.array("item")).alias("itemset"),
                suffix.alias("rest"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        frequent = (
            candidates.groupBy("itemset")
            .agg(F.sum("weight").alias("weight"))
            .where(F.col("weight") >= min_weight)
        )
        frequent_by_size.append(frequent)
        prefixes = join_on(candidates, frequent, ["itemset"], "left_semi")
    return union_batches(*frequent_by_size)
