"""Writers for tables and headerless CSV outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table; the write is spread over all tasks."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headerless CSV into the folder ``path``, replacing earlier runs.

    With ``single_file`` the rows are first moved into one partition by a
    shuffle, so the work before it stays parallel and only the write itself
    runs as one task; otherwise every task writes its own part file.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "false").csv(path)
