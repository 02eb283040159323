"""Tables that a stream keeps up to date.

A table's rows lie in buckets by a hash of their key.  Each micro-batch rewrites
only the buckets it touches and then publishes, in one step, which folder holds
each bucket now.  Readers see a batch in whole or not at all, and reading costs
the rows that stand, however many batches there were.  Folders written in this run
are deleted once two later batches no longer use them.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F


class VersionedTable:
    """Rows of ``schema`` below ``path``, in ``buckets`` buckets by ``key``.

    The number of buckets is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: tuple[str, ...], buckets: int = 32):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._written: set[str] = set()
        self._unused: set[str] = set()
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs = self._paths.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._paths.Path(f"{self.path}/{folder}")
        return [f.getPath().getName() for f in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Which folder holds each bucket, as of the last version (before ``before``)."""
        versions = [int(name.removesuffix(".json")) for name in self._names("versions") if name.endswith(".json")]
        versions = [v for v in versions if before is None or v < before]
        if not versions:
            return {}
        text = self.spark.read.text(f"{self.path}/versions/{max(versions)}.json", wholetext=True).first().value
        return {int(bucket): folder for bucket, folder in json.loads(text).items()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as of the last published batch, or as the batch ``before`` found them."""
        return self._read(list(self._folders(before).values()))

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def update(self, batch_id: int, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Publish ``change(rows)`` in place of the rows in all buckets of the keys in ``touched``.

        ``change`` has to keep rows of other keys as they are.  A batch that is
        delivered again starts from the version before it, so it has no effect
        twice.
        """
        folders = self._folders(before=batch_id)
        buckets = [row.bucket for row in touched.select(self.bucket().alias("bucket")).distinct().collect()]
        rows = change(self._read([folders[b] for b in buckets if b in folders]))
        (rows.withColumn("bucket", self.bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/{batch_id}"))
        replaced = {folders.pop(bucket) for bucket in buckets if bucket in folders}
        new = {int(name.removeprefix("bucket=")): f"rows/{batch_id}/{name}"
               for name in self._names(f"rows/{batch_id}") if name.startswith("bucket=")}
        self._publish(batch_id, folders | new)
        for folder in self._unused & self._written:
            self._fs.delete(self._paths.Path(f"{self.path}/{folder}"), True)
        self._unused = replaced
        self._written |= set(new.values())

    def _publish(self, batch_id: int, folders: dict[int, str]) -> None:
        draft, final = (self._paths.Path(f"{self.path}/versions/{name}") for name in (f"_{batch_id}.draft", f"{batch_id}.json"))
        out = self._fs.create(draft, True)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        if self._fs.exists(final):  # this batch was published before a restart; its rows are the same
            self._fs.delete(draft, False)
        elif not self._fs.rename(draft, final):
            raise OSError(f"could not publish {final}")


def upsert(table: VersionedTable, batch_id: int, rows: DataFrame) -> None:
    """Put ``rows``, one per key, in place of the table's rows with these keys."""
    rows = rows.persist()
    table.update(batch_id, rows, lambda old: old.join(rows, list(table.key), "left_anti").unionByName(rows))
    rows.unpersist()
