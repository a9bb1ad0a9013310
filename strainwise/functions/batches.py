"""The bridge between Spark columns and the NumPy kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.types import DataType

# The kernels need some tens of bytes per character, so they get a batch in slices of this size.
SLICE_BYTES = 1 << 22
ROW_OVERHEAD_BYTES = 128


def bounded_slices(
    *columns: pa.Array, slice_bytes: int | None = None
) -> Iterator[slice]:
    """Consecutive ranges of rows, in each of which the string columns hold about one slice."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    slice_of = np.cumsum(sizes + ROW_OVERHEAD_BYTES) // (slice_bytes or SLICE_BYTES)
    cuts = [0, *(np.flatnonzero(np.diff(slice_of)) + 1), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def text_udf(
    function: Callable[..., pa.Array],
    returns: DataType | str,
    slice_bytes: int | None = None,
) -> Callable[..., Column]:
    """An Arrow UDF over string columns that works in bounded memory and maps null to null."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(*columns, slice_bytes=slice_bytes)
        result = pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in slices]
        )
        missing = np.any([np.asarray(column.is_null()) for column in columns], axis=0)
        if missing.any():
            return result.take(pa.array(np.arange(len(result)), mask=missing))
        return result

    in_slices.__name__ = function.__name__
    return arrow_udf(in_slices, returns)


def with_pushdown_barrier(costly: Column) -> Column:
    """The same values, behind a generator. Otherwise the optimizer would copy the expression into
    every filter that it pushes down, and compute it again there."""
    return explode(array(costly))
