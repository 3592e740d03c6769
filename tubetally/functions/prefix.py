"""Running counts in a global order without a window over a whole group.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key into one
task; with a key holding a third of the data that task dominates the job.
Instead the rows are range-partitioned on ``(key, order)``, so a key spreads
over many partitions; each partition computes its local running counts in
order and the result is written once as a table in the shared checkpoint
folder (partition ids must not change if a task is retried). The offsets of
earlier partitions then come from a table of ``keys x partitions`` rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tubetally.session import scratch_path, ship_package


def _local_counts(key_idx: list[int], flag_idx: int):
    """Per-partition running rank and hit count, reset at every key change."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key, rank, hits = None, 0, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [np.asarray(batch.column(i).to_numpy(zero_copy_only=False)) for i in key_idx]
            flags = np.asarray(batch.column(flag_idx).to_numpy(zero_copy_only=False), dtype=np.int64)
            new = np.zeros(n, dtype=bool)
            for k in keys:
                new[1:] |= k[1:] != k[:-1]
            new[0] = True
            starts = np.flatnonzero(new)
            seg = np.cumsum(new) - 1
            cum = np.cumsum(flags)
            base = np.concatenate([[0], cum])[starts]
            ranks = np.arange(n) - starts[seg] + 1
            local_hits = cum - base[seg]
            if last_key is not None and tuple(k[0] for k in keys) == last_key:
                head = seg == 0
                ranks[head] += rank
                local_hits[head] += hits
            last_key = tuple(k[-1] for k in keys)
            rank, hits = int(ranks[-1]), int(local_hits[-1])
            yield pa.RecordBatch.from_arrays(
                list(batch.columns)
                + [pa.array(np.full(n, pid, dtype=np.int32)), pa.array(ranks.astype(np.int64)), pa.array(local_hits.astype(np.int64))],
                schema=pa.schema(
                    list(batch.schema)
                    + [pa.field("_pid", pa.int32(), False), pa.field("_local_rank", pa.int64(), False),
                       pa.field("_local_hits", pa.int64(), False)]
                ),
            )

    return run


def running_counts(
    df: DataFrame,
    keys: list[str],
    order: list,
    flag: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank`` (1-based position in ``order`` within the key) and
    ``hits`` (running count of rows with ``flag`` true, this row included)."""
    spark = df.sparkSession
    ship_package(spark)
    range_cols = [*[F.col(k) for k in keys], *order]
    # Without a fixed count, adaptive execution sizes the range partitions;
    # merged partitions are still contiguous ranges, so offsets stay valid.
    ranged = df.repartitionByRange(n_partitions, *range_cols) if n_partitions else df.repartitionByRange(*range_cols)
    ordered = ranged.sortWithinPartitions(*range_cols)
    in_fields = ordered.schema.fields
    out_schema = StructType(
        in_fields
        + [
            StructField("_pid", IntegerType(), False),
            StructField("_local_rank", LongType(), False),
            StructField("_local_hits", LongType(), False),
        ]
    )
    run = _local_counts([ordered.columns.index(k) for k in keys], ordered.columns.index(flag))
    path = scratch_path(spark, "running-counts")
    ordered.mapInArrow(run, out_schema).write.mode("overwrite").parquet(path)
    local = spark.read.parquet(path)
    totals = local.groupBy(*keys, "_pid").agg(F.max("_local_rank").alias("_n"), F.max("_local_hits").alias("_h"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_h").over(before), F.lit(0)).alias("_off_h"),
    )
    return local.join(offsets, [*keys, "_pid"]).select(
        *[F.col(f.name) for f in in_fields],
        (F.col("_off_n") + F.col("_local_rank")).alias("rank"),
        (F.col("_off_h") + F.col("_local_hits")).alias("hits"),
    )
