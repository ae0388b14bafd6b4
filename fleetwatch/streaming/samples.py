"""Even samples of every device's readings that are kept up to date by a stream.

Each reading has a fixed draw in [0, 1).  It belongs to the sample of a device with ``n`` readings if its draw
lies below ``size / n``.  That bound only falls as readings arrive, so the sample of a whole history lies within
what was kept of it before: a batch reads the samples of its own devices and never the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.functions.hashing import unit_hash
from fleetwatch.streaming.tables import BatchTable

#: Folders that devices share; a batch reads those of its devices.
PARTS = 16
ROW_SCHEMA = (
    "topic STRING, kafka_partition INT, log_offset BIGINT, device_id INT, event_time TIMESTAMP, "
    "temperature DOUBLE, humidity DOUBLE, pressure DOUBLE, value_sha STRING, part INT"
)


def draw(value_sha: Column) -> Column:
    """The draw of a reading, fixed by its message."""
    return unit_hash("device-sample", value_sha)


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("device_id", "part").agg(F.sum("n").alias("n"))


class DeviceSamples:
    """About ``size`` readings of each device, or all if it has no more, stored under ``root``."""

    def __init__(self, root: str, size: int, fold_after: int = 100):
        self.size = size
        self.rows = BatchTable(f"{root}/rows", T.StructType.fromDDL(ROW_SCHEMA), ["part"], fold_after)
        self.counts = BatchTable(f"{root}/counts", T.StructType.fromDDL("device_id INT, n BIGINT, part INT"), ["part"], fold_after, _totals)

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Take in a batch of readings that were not there before, once per batch id."""
        spark, new = new.sparkSession, self._with_part(new)
        if not self.counts.is_committed(spark, batch_id):
            self.counts.write(new.groupBy("device_id", "part").agg(F.count("*").alias("n")), batch_id)
        if not self.rows.is_committed(spark, batch_id):
            self.rows.write(self._sampled(new, self._parts(new)), batch_id)

    def of(self, readings: DataFrame) -> DataFrame:
        """The current samples of the devices among ``readings``."""
        devices = self._with_part(readings).select("device_id", "part").distinct()
        parts = self._parts(devices)
        stored = self.rows.read(readings.sparkSession).where(F.col("part").isin(parts))
        # No hint: the device list is broadcast only if Spark measures it as small.
        return self._sampled(stored.join(devices, ["device_id", "part"], "left_semi"), parts)

    def _with_part(self, readings: DataFrame) -> DataFrame:
        return readings.withColumn("part", F.pmod("device_id", F.lit(PARTS)).cast("int"))

    def _parts(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select("part").distinct().collect()]

    def _sampled(self, rows: DataFrame, parts: list[int]) -> DataFrame:
        totals = _totals(self.counts.read(rows.sparkSession).where(F.col("part").isin(parts)))
        return rows.join(totals, ["device_id", "part"]).where(draw(F.col("value_sha")) * F.col("n") < self.size).drop("n")
