"""Helpers for passing data to NumPy in size-bounded Arrow slices, while the other columns stay in the JVM."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Text is processed in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**18
# Each batch has several copies outside the executor heap: in Arrow, in the socket buffer and in Python.
BATCH_BYTES = 2**21
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"scratch_{uuid.uuid4().hex}"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about BATCH_BYTES, unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _slices(values: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    split_indices = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(values)]):
        yield values[start:stop]


def add_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` using an Arrow UDF, replacing existing columns with the same names.

    `compute_fn` takes a slice of `input_col` and returns one array or list per field. Values are never split, so a
    slice exceeds SLICE_BYTES by at most one value. Only `input_col` is sent to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_struct(values: pa.Array) -> pa.Array:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(compute_fn(values), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @F.arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute_struct(chunk) for chunk in _slices(values)])

    temp_col = temp_column_name()
    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    annotated_df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_col))
    return annotated_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the first row of each group in a batch sorted by `keys`. Comparison is null-safe."""
    is_group_start = np.zeros(batch.num_rows, bool)
    is_group_start[:1] = True
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return is_group_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans two batches. The caller must bound the group size."""
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = int(np.flatnonzero(group_start_mask(combined, keys))[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending_group = combined[last_group_start:]
    if pending_group is not None:
        yield pending_group
