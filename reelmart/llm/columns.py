"""Shared column expressions and Arrow UDF helpers for the text operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate number of text bytes or list elements that a task processes at once.
SLICE_SIZE = 1 << 20


def sanitize_text(column: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null key that sorts by id and uses a content hash to distinguish rows with the same id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of a string or list array with about ``size`` bytes or elements each. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_SIZE
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to one slice at a time to bound memory usage."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, size))

    # Marked nondeterministic only to stop the optimizer from duplicating the call and evaluating it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()
