"""Shared steps of the corpus operators: Arrow mapping and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tubetally.session import scratch_path, ship_package

#: Rows handed to a Python function at a time, so that long texts stay a few MB.
SLICE_ROWS = 500


def map_slices(
    df: DataFrame,
    schema: str | StructType,
    function: Callable[[list[dict[str, list]]], Iterator[dict[str, list]]],
) -> DataFrame:
    """Run ``function`` once per partition over column slices of ``df``.

    It receives an iterator of ``{column: values}`` with at most ``SLICE_ROWS``
    values each and yields the same shape for ``schema``, so it can keep a cache
    for the whole partition and never holds more than one slice.
    """
    ship_package(df.sparkSession)
    struct = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    out = to_arrow_schema(struct)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield {name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(slices(batches)):
            arrays = [pa.array(columns[field.name], field.type) for field in out]
            yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return df.mapInArrow(run, struct)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage without relying on any executor's own disk.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
