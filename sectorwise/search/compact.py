"""A compact encoding of TF-IDF vectors that greatly reduces shuffle and file sizes.

After division by its term's ``idf``, a weight depends only on term frequency, so nearly all weights in a vector
become equal and compress well. Multiplying restores them to within a few ULPs, comparable to the error from
reordering a sum. If ``idf`` is empty, the conversion functions return their vectors unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorwise.functions.expressions import array_literal_sql

# Quotients within this relative tolerance differ only by floating-point rounding in the division.
_ROUNDING_TOLERANCE = 1e-15


def idf_sql(term: str, idf: Sequence[float]) -> str:
    return f"{array_literal_sql(idf, 'double')}[{term}]" if len(idf) else "1D"


def _with_vector(
    df: DataFrame, vector_col: str, id_type: str, weights_sql: str
) -> DataFrame:
    vector_sql = f"struct(CAST({vector_col}.terms AS array<{id_type}>) AS terms, {weights_sql} AS weights)"
    return df.withColumn(
        vector_col, expr(f"if({vector_col} IS NULL, NULL, {vector_sql})")
    )


def compact_vectors(
    df: DataFrame, idf: Sequence[float], vector_col: str = "vector"
) -> DataFrame:
    """Convert the vectors in ``vector_col`` to compact form."""
    if not len(idf):
        return df
    quotients_sql = f"zip_with({vector_col}.terms, {vector_col}.weights, (id, weight) -> weight / {idf_sql('id', idf)})"
    snap_to_min_sql = f"transform(_quotients, quotient -> if(quotient <= lowest * {1 + _ROUNDING_TOLERANCE}D, lowest, quotient))"
    weights_sql = (
        f"transform(array(array_min(_quotients)), lowest -> {snap_to_min_sql})[0]"
    )
    quotients_df = df.withColumn("_quotients", expr(quotients_sql))
    return _with_vector(
        quotients_df,
        vector_col,
        "smallint" if len(idf) <= 2**15 else "int",
        weights_sql,
    ).drop("_quotients")


def restore_vectors(
    df: DataFrame, idf: Sequence[float], vector_col: str = "vector"
) -> DataFrame:
    """Restore the TF-IDF weights of vectors encoded by :func:`compact_vectors`."""
    weights_sql = f"zip_with({vector_col}.terms, {vector_col}.weights, (id, quotient) -> quotient * {idf_sql('id', idf)})"
    return _with_vector(df, vector_col, "int", weights_sql) if len(idf) else df


def restore_arrow_vectors(
    vectors: pa.StructArray, idf: Sequence[float]
) -> pa.StructArray:
    """Reverse :func:`compact_vectors` on an Arrow array inside a task."""
    if not len(idf):
        return vectors
    terms, quotients = (
        pc.struct_field(vectors, field) for field in ("terms", "weights")
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
    term_ids = pc.list_flatten(terms).to_numpy().astype(np.int32)
    weights = pc.list_flatten(quotients).to_numpy() * np.take(idf, term_ids)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (term_ids, weights)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])
