"""Tables in which the rows of single devices can be erased or merged without rewriting the rest.

A ``DeviceStore`` is a catalog table whose folders hold the rows of one device or of a bucket of devices.
A change writes the folders concerned anew, then points the table's partitions at the new
folders.  Readers see a folder as it was or as it is, never half of it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import lake

#: Buckets of stores that would have too many small folders with one for each device.
BUCKETS = 64


class DeviceStore:
    """A table of rows that belong to devices; those with a null device belong to nobody and always stay.

    ``buckets`` sets how many folders share the devices; None gives each device its own.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, buckets: int | None = None, key: str = "device_id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.table, self.buckets = lake.new_table_name(name), buckets
        self.part = key if buckets is None else "part"
        self.columns: list[str] = []
        #: Folders written by this object and still in use, by partition.
        self.written: dict[int, str] = {}

    def fill(self, rows: DataFrame) -> None:
        """Store ``rows`` and declare the table over them."""
        self.columns = rows.columns
        rows = self._with_part(rows)
        path = f"{self.root}/{time.time_ns()}"
        # Laying out by range would work out the rows twice; buckets are alike enough to go by size.
        lake.write_partitioned(rows, path, [self.part], [self.key], by_size=self.buckets is not None)
        lake.create_external_table(self.spark, self.table, path, rows.schema, [self.part])
        lake.recover_partitions(self.spark, self.table)
        self.written = {}
        self.first = path

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows if self.buckets is None else rows.withColumn("part", F.pmod(F.col(self.key), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        return self.spark.table(self.table).select(*self.columns)

    def erase(self, devices: list[int]) -> None:
        """Remove all rows of ``devices``; unknown ones change nothing.

        Their folders are rewritten without them, and the replaced ones deleted once the table has left them:
        they were written by this object, like everything below its root.
        """
        own = F.col(self.key).isin([int(d) for d in set(devices)])
        stored = self.spark.table(self.table)
        parts = self._parts_of(stored.where(own))
        if parts:
            self._replace(parts, stored.where(F.col(self.part).isin(parts) & ~F.coalesce(own, F.lit(False))))

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge the rows of ``batch``, each with a device, into the folders of their devices.

        ``combine(stored, batch)`` gives the rows to keep, from those of the folders concerned and the new ones.
        With a folder for each device, a batch must be of few devices.
        """
        stored = self.spark.table(self.table)
        parts = self._parts_of(self._with_part(batch))
        if not parts:
            return
        old = stored.where(F.col(self.part).isin(parts))
        known = self._parts_of(old)
        for part in set(parts) - set(known):
            # A new folder appears empty first, then with its rows.
            self.spark.sql(f"ALTER TABLE `{self.table}` ADD IF NOT EXISTS PARTITION (`{self.part}`={part}) LOCATION '{self.first}/{self.part}={part}'")
        self._replace(parts, self._with_part(combine(old.select(*self.columns), batch.select(*self.columns))))

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.part).distinct().collect()]

    def _replace(self, parts: list[int], rows: DataFrame) -> None:
        """Give the folders ``parts`` the content ``rows``; one without rows is dropped."""
        path = f"{self.root}/{time.time_ns()}_{uuid.uuid4().hex[:6]}"
        schema = self.spark.table(self.table).schema
        lake.write_partitioned(rows, path, [self.part], [self.key])
        kept = set(self._parts_of(self.spark.read.schema(schema).parquet(path)))
        for part in parts:
            where = f"`{self.table}` PARTITION (`{self.part}`={part})"
            if part in kept:
                self.spark.sql(f"ALTER TABLE {where} SET LOCATION '{path}/{self.part}={part}'")
        gone = ", ".join(f"PARTITION (`{self.part}`={part})" for part in parts if part not in kept)
        if gone:
            self.spark.sql(f"ALTER TABLE `{self.table}` DROP {gone}")
        for part in parts:
            self._delete(self.written.pop(part, f"{self.first}/{self.part}={part}"))
        self.written |= {part: f"{path}/{self.part}={part}" for part in kept}
        self.spark.catalog.refreshTable(self.table)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def devices_of(registry: DataFrame, users: list[int]) -> list[int]:
    """The devices registered to ``users``: a few for each person."""
    return [row[0] for row in registry.where(F.col("user_id").isin([int(u) for u in set(users)])).select("device_id").distinct().collect()]
