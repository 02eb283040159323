"""Replay a stored table as a file stream in arrival order.

Back-testing a streaming job needs the recorded rows delivered in the order
they arrived.  The table is cut into ranges by arrival, so every file holds one
stretch of arrivals, and the files' modification times are set in that order,
which is the order in which Spark's file stream source picks them up.  The number of files grows with the table; the number of
micro-batches does not.

Optionally a closing marker row arrives last: it carries an event time far past
the data and nulls everywhere else, so event time moves on and windows still
open at the end of the recording close, while no operator counts it.
"""

from __future__ import annotations

import math
import re
import time

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

ROWS_PER_FILE = 1_000_000
# Ranges are dealt to tasks by hash, so each task should get several.
ROWS_PER_RANGE = 250_000
MICRO_BATCHES = 8


def _date_in_order(spark: SparkSession, folder: str) -> None:
    """Give each file or range, by number, a modification time one second after the one before it, all in the past."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((int(number[1]), f.getPath()) for f in fs.listStatus(path)
                   if (number := re.match(r"(?:part-|range=)(\d+)", f.getPath().getName())))
    start_ms = int(time.time() * 1000) - 1000 * (len(found) + 1)
    for i, (_, entry) in enumerate(found):
        for file in fs.listStatus(entry):
            fs.setTimes(file.getPath(), start_ms + 1000 * i, -1)


def _add_marker(df: DataFrame, folder: str, marker: dict) -> None:
    row = {name: marker.get(name) for name in df.columns}
    df.sparkSession.createDataFrame([row], df.schema).coalesce(1).write.mode("append").parquet(folder)


def land_replay(df: DataFrame, folder: str, order_col: str, marker: dict | None = None) -> None:
    """Write ``df`` to the new folder ``folder`` as files to be replayed in the order of ``order_col``.

    Rows that share a value of ``order_col`` share a file.  ``marker`` (column ->
    value) adds a last file with one row; columns it does not name are null.
    """
    n_files = max(MICRO_BATCHES, math.ceil(df.count() / ROWS_PER_FILE))
    df.repartitionByRange(n_files, order_col).write.parquet(folder)
    _date_in_order(df.sparkSession, folder)
    if marker is not None:
        _add_marker(df, folder, marker)


def land_clocked_replay(df: DataFrame, folder: str, order_col: str, value_col: str, out: str, marker: dict) -> None:
    """Like :func:`land_replay` by a timestamp, with the column ``out``: the greatest ``value_col`` of all earlier rows.

    Earlier means a strictly smaller ``order_col``; the first rows have a null.
    The rows are moved once: the ranges' bounds and greatest values are found
    first, so each range is finished where it is sorted.
    """
    timed = df.where(F.col(order_col).isNotNull()).withColumn("_at", F.unix_micros(order_col).cast("double"))
    n_ranges = max(MICRO_BATCHES, math.ceil(df.count() / ROWS_PER_RANGE))
    bounds = timed.approxQuantile("_at", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges)
    # An empty table has no bounds, but one is needed.
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    ranged = (Bucketizer(splits=splits, inputCol="_at", outputCol="range").transform(timed)
              .withColumn("range", F.col("range").cast("int")))
    # One row per range.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.max(value_col).alias("_most")).select("range", F.max("_most").over(earlier).alias("_before"))
    inside = Window.partitionBy("range").orderBy(F.unix_micros(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    clocked = (ranged.withColumn("_inside", F.max(value_col).over(inside)).join(F.broadcast(before), "range")
               .select(*df.columns, F.greatest("_inside", "_before").alias(out), "range"))
    clocked.write.partitionBy("range").parquet(folder)
    _date_in_order(df.sparkSession, folder)
    _add_marker(clocked.drop("range"), folder, marker)


def read_replay(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Stream the landed files in order, in about ``MICRO_BATCHES`` micro-batches."""
    n_files = len(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder).inputFiles())
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, math.ceil(n_files / MICRO_BATCHES)))
            .option("recursiveFileLookup", "true").parquet(folder))
