"""A stored table with one row for each key, kept up to date by batches of rows.

Each batch writes the merged table as a new numbered version. Readers take the newest complete one, so
a write that fails leaves the table as it was, and a job that still reads an older version isn't disturbed.
Batches must be applied one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.features import upsert


class KeyedTable:
    """The table in folder ``path``; of the rows of a key, the one with the greatest ``order`` stays."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: str):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order

    def _versions(self, file: str = "") -> list[int]:
        """Numbers of the versions written so far, or only of those that hold ``file``."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version-*{file}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = (status.getPath().getParent() if file else status.getPath() for status in found)
        return [int(folder.getName().removeprefix("version-")) for folder in folders]

    def read(self) -> DataFrame | None:
        """The newest complete version; None before the first batch."""
        complete = self._versions("/_SUCCESS")
        return self.spark.read.parquet(f"{self.path}/version-{max(complete)}") if complete else None

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch. Applying it again, or applying batches in another order, gives the same table."""
        merged = upsert(self.read(), batch, self.key, self.order)
        merged.write.mode("error").parquet(f"{self.path}/version-{max(self._versions(), default=0) + 1}")
