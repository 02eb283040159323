"""Intermediate tables on the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from roadwatch.session import work_dir

_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a step's rows below ``spark.checkpoint.dir`` and read them back.

    Later steps then start from files that every executor can read, whichever
    executors are lost meanwhile.  ``options`` are those of the Parquet writer.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
