"""Making MLlib's sparse vectors from list columns, and narrowing them."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.model import struct


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A vector with the given ``values`` at ascending ``indices``, and zero elsewhere.

    SQL has no constructor for sparse vectors, but it can read one from JSON.
    """
    parts = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(parts.alias("vector"))), struct(vector=VectorUDT())
    )["vector"]


def collect_active_indices(rows: DataFrame, vectors: str) -> np.ndarray:
    """The indices that any of the sparse ``vectors`` has, ascending. They take less room than one dense vector."""
    used = rows.select(
        F.explode(F.unwrap_udt(vectors)["indices"]).alias("index")
    ).distinct()
    return np.sort(used.toArrow()["index"].to_numpy())


def slice_sparse_vectors(vectors: str, dimensions: np.ndarray) -> Column:
    """Sparse ``vectors`` with only the ascending ``dimensions``, numbered from 0; with none, a single zero.

    MLlib's ``VectorSlicer`` does the same, but goes through all the dimensions for every row.
    """

    @F.arrow_udf("indices array<int>, values array<double>")
    def narrow(indices: pa.Array, values: pa.Array) -> pa.Array:
        old = indices.flatten().to_numpy()
        new = np.searchsorted(dimensions, old)
        kept = np.searchsorted(dimensions, old, "right") > new
        ends = np.r_[0, kept.cumsum()][
            np.r_[0, indices.value_lengths().to_numpy().cumsum()]
        ]
        parts = pa.array(new[kept], pa.int32()), values.flatten().filter(kept)
        lists = [pa.ListArray.from_arrays(ends, part) for part in parts]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    wide = F.unwrap_udt(vectors)
    entries = narrow(wide["indices"], wide["values"])
    return sparse_vector(max(len(dimensions), 1), entries["indices"], entries["values"])
