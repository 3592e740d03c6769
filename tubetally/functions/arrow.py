"""Running per-image Python code over Arrow batches.

Pixel work is the one place the library leaves the JVM. ``map_rows`` hands
each Arrow batch to Python once, calls a per-row function that returns zero or
more output rows, and sends the results back in Arrow batches. Rows never
travel through the driver. A worker holds one input batch, one row of it as
Python objects, and one output batch, so its memory doesn't grow with the
table. Input batches are bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``
(see :func:`tubetally.session.bound_batches`), output batches by
:data:`OUTPUT_BATCH_BYTES`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tubetally.session import bound_batches, ship_package


def as_struct(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def _column(values: list, field: pa.Field) -> pa.Array:
    """Build one output column; numeric lists given as numpy arrays skip Python objects."""
    if pa.types.is_list(field.type) and any(isinstance(v, np.ndarray) for v in values):
        item = field.type.value_type.to_pandas_dtype()
        lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int64)
        offsets = np.zeros(len(values) + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        flat = [np.asarray(v, dtype=item) for v in values if v is not None]
        data = np.concatenate(flat) if flat else np.zeros(0, dtype=item)
        mask = pa.array([v is None for v in values])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(data, type=field.type.value_type), mask=mask)
    return pa.array(values, type=field.type)


# Output rows are sent back in batches of about this many bytes, so a task
# holding large rasters or tensors never builds one huge Arrow batch.
OUTPUT_BATCH_BYTES = 8 * 1024 * 1024
# What a Python object takes besides its content.
OBJECT_BYTES = 40


def _size(value) -> int:
    """About the memory that an output value takes until its batch is sent."""
    if isinstance(value, (bytes, bytearray, str)):
        return OBJECT_BYTES + len(value)
    if isinstance(value, np.ndarray):
        return 3 * OBJECT_BYTES + value.nbytes
    if isinstance(value, (list, tuple)):
        return OBJECT_BYTES + sum(map(_size, value))
    if isinstance(value, dict):
        return 5 * OBJECT_BYTES + sum(map(_size, value.values()))
    return OBJECT_BYTES


def _value(column: pa.Array, i: int):
    """One input value; a list of floating-point numbers comes as a numpy array, nulls in it as NaN."""
    value = column[i]
    if value.is_valid and pa.types.is_list(value.type) and pa.types.is_floating(value.type.value_type):
        return value.values.to_numpy(zero_copy_only=False)
    return value.as_py()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an under-partitioned input before heavy per-row work.

    A small table read from a single file arrives as one partition, which
    would put every image of the job into one task. When the input has fewer
    partitions than the cluster's default parallelism it is spread evenly;
    a large input, already split into many partitions, is left untouched.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def map_rows(
    df: DataFrame,
    per_row: Callable[[dict], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``per_row(row_dict) -> iterable of output dicts`` to every row."""
    ship_package(df.sparkSession)
    bound_batches(df.sparkSession)
    spark_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    names = [f.name for f in spark_schema.fields]

    def flush(out):
        arrays = [_column(out[f.name], f) for f in arrow_schema]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def run(batches):
        out, held = {n: [] for n in names}, 0
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for i in range(batch.num_rows):
                row = {k: _value(column, i) for k, column in columns.items()}
                for result in per_row(row):
                    for n in names:
                        value = result.get(n)
                        out[n].append(value)
                        held += _size(value)
                    if held >= OUTPUT_BATCH_BYTES:
                        yield flush(out)
                        out, held = {n: [] for n in names}, 0
        if out[names[0]]:
            yield flush(out)

    return df.mapInArrow(run, spark_schema)
