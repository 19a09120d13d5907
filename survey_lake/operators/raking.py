"""Raking (iterative proportional fitting): reweight each group to match the table's marginal distributions."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.operators.joins import join_on, with_group_aggregates
from survey_lake.session import materialize, passing_folder

# Maximum cells one task sums per (group, dimension value). Larger keys are aggregated across multiple tasks.
CELLS_PER_TASK = 500_000

# Adaptive query execution replans after every shuffle, so a longer lineage costs more than materializing it.
_STEPS_PER_PLAN = 6


def rake(
    cells: DataFrame,
    group_col: str,
    dimensions: Sequence[str],
    iterations: int,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Add the ``weight`` of each of a cell's ``n`` members, up to a constant factor per group.

    Each iteration loops over the dimensions and scales the weights for every value to match its overall
    count. ``cells`` must have one row per group and combination of dimension values, with no null keys.
    Each step shuffles by group and dimension value, so no task has to hold a whole group.
    """
    weighted_total = F.sum(F.col("n") * F.col("weight"))
    with passing_folder(cells.sparkSession, "raking") as temp_dir:
        cells = materialize(cells, f"{temp_dir}/cells")
        cell_counts = cells.groupingSets(
            [[group_col, name] for name in dimensions], group_col, *dimensions
        ).count()
        is_skewed = not cell_counts.where(F.col("count") > cells_per_task).isEmpty()
        raked = cells.withColumn("weight", F.lit(1.0))
        for dimension in dimensions:
            raked = join_on(
                raked,
                cells.groupBy(dimension).agg(F.sum("n").alias(f"_goal_{dimension}")),
                [dimension],
            )

        checkpoint_paths = cycle([f"{temp_dir}/even", f"{temp_dir}/odd"])
        for step, dimension in enumerate(list(dimensions) * iterations):
            if is_skewed or step % _STEPS_PER_PLAN == 0:
                raked = materialize(raked, next(checkpoint_paths), reuse=True)
            if is_skewed:
                raked = with_group_aggregates(
                    raked, [group_col, dimension], weighted_total.alias("_mass")
                )
            else:
                raked = raked.withColumn(
                    "_mass",
                    weighted_total.over(Window.partitionBy(group_col, dimension)),
                )
            scaled_weight = (
                F.col("weight") * F.col(f"_goal_{dimension}") / F.col("_mass")
            )
            raked = raked.withColumn("weight", scaled_weight).drop("_mass")
        return materialize(raked.select(*cells.columns, "weight"))
