"""Connected components by randomized contraction.

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then contracts
the graph to those groups. A new hash salt per iteration shrinks any graph by a constant factor in
expectation, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.operators.joins import join_on, with_group_aggregates
from survey_lake.session import materialize, passing_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (the minimum node id) and the component ``size``.

    ``edges`` has two columns of node ids. Self-loops are ignored.
    """
    with passing_folder(edges.sparkSession, "components") as temp_dir:
        members = materialize(_contract_components(edges.toDF("a", "b"), temp_dir))
    component_aggs = F.min("node").alias("component"), F.count("*").alias("size")
    return with_group_aggregates(members, ["group"], *component_aggs).drop("group")


def _contract_components(edges: DataFrame, temp_dir: str) -> DataFrame:
    """Map each connected ``node`` to its fully contracted ``group``, writing every iteration to ``temp_dir``."""
    edges = materialize(_normalize_edges(edges), f"{temp_dir}/edges")
    contractions = []
    for salt in count():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        min_hash = F.least(
            *[
                F.struct(F.xxhash64(end, F.lit(salt)), F.col(end).alias("id"))
                for end in ("a", "b")
            ]
        )
        groups = materialize(
            endpoints.groupBy("node").agg(F.min(min_hash)["id"].alias("group")),
            f"{temp_dir}/groups-{salt}",
        )
        contractions.append(groups)
        contracted = edges.join(groups.toDF("a", "group_a"), "a").join(
            groups.toDF("b", "group_b"), "b"
        )
        edges = materialize(
            _normalize_edges(contracted.select("group_a", "group_b").toDF("a", "b")),
            f"{temp_dir}/edges-{salt}",
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order, starting with the last and therefore smallest.
    members = contractions.pop()
    for groups in reversed(contractions):
        members = join_on(
            groups, members.toDF("group", "root"), ["group"], "left"
        ).select("node", F.coalesce("root", "group").alias("group"))
    return members


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
