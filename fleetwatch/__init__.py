"""fleetwatch: per-device anomaly detection on telemetry, built on Spark.

Readings from a message log, an MQTT gateway and a wearable vendor API are
decoded, cleaned and unified with DataFrame expressions; each device gets its
own Isolation Forest, fitted and applied by grouped pandas functions that Spark
partitions by device (and by salt, for very large devices); alerts, history and
models are kept in partitioned Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Python workers receive the package's grouped functions by value, so the
# package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
