"""Utilities for applying Python functions to Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Maximum number of rows converted to Python objects at a time.
_MAX_BATCH_ROWS = 512


def make_arrow_udf(
    function: Callable[..., object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a row-wise ``function`` in a UDF that transfers data as Arrow batches."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], return_type)]
        for start in range(0, len(columns[0]), _MAX_BATCH_ROWS):
            args = (
                column.slice(start, _MAX_BATCH_ROWS).to_pylist() for column in columns
            )
            chunks.append(pa.array(list(map(function, *args)), return_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, from_arrow_type(return_type))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Binary values can be passed to Python even if not valid UTF-8."""
    return F.coalesce(text, F.lit("")).cast("binary")


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into batches, each exceeding ``limit`` by at most the size of its last item."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )
