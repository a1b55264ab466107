"""Helpers for sizing Arrow record batches and converting their columns to and from NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap in transit. At the default of 64 MB, the copies
    from just a few tasks exceed an executor's memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4000000b")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so a string or binary column holds at most ``max_bytes``, or a single row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            )
            end = max(end_within_limit, start + 1)
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column from one NumPy array per row."""
    offsets = lengths_to_offsets(np.fromiter(map(len, arrays), np.int64))
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def iter_row_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each row of a numeric list column as a NumPy array."""
    values = column.flatten().to_numpy()
    for start, end in pairwise(
        lengths_to_offsets(column.value_lengths().to_numpy()).tolist()
    ):
        yield values[start:end]


def iter_struct_groups(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Yield each row of a list-of-structs column as a dict with one NumPy array per field.

    A list-typed field becomes a 2-D array, so its lists must have equal length within a group.
    """
    structs = column.flatten()
    scalar_fields, list_fields = {}, {}
    for field, values in zip(structs.type, structs.flatten()):
        if pa.types.is_list(field.type):
            offsets = lengths_to_offsets(values.value_lengths().to_numpy())
            list_fields[field.name] = values.flatten().to_numpy(), offsets
        else:
            scalar_fields[field.name] = values.to_numpy(zero_copy_only=False)
    for start, end in pairwise(
        lengths_to_offsets(column.value_lengths().to_numpy()).tolist()
    ):
        group = {name: values[start:end] for name, values in scalar_fields.items()}
        for name, (values, offsets) in list_fields.items():
            group[name] = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        yield group
