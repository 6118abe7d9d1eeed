"""Row-wise NumPy UDFs, where each row holds an entire series or matrix."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from driftline.functions.ragged import list_offsets, list_values


def numpy_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Wrap a per-row function as a UDF that receives array columns as NumPy arrays and other columns as scalars.

    Rows are transferred in Arrow batches, and the arrays are views into them. Return a tuple to produce a struct.
    """

    def decorator(row_func: Callable) -> Callable[..., Column]:
        def wrapper(*columns: Column | str) -> Column:
            spark_type = DataType.fromDDL(return_type)
            arrow_type = to_arrow_type(spark_type)

            def process_batch(*arrays: pa.Array) -> pa.Array:
                return pa.array(
                    [row_func(*row) for row in zip(*map(_to_row_values, arrays))],
                    arrow_type,
                )

            return arrow_udf(process_batch, spark_type)(*columns)

        return wrapper

    return decorator


def as_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Split an Arrow list column into one NumPy view per row."""
    return np.split(list_values(lists), list_offsets(lists)[1:])[:-1]


def _to_row_values(column: pa.Array) -> Sequence:
    return (
        as_arrays(column)
        if isinstance(column, (pa.ListArray, pa.LargeListArray))
        else column.to_pylist()
    )
