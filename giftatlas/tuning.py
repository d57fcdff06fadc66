"""Performance tuning settings. They affect how work is distributed, never the results."""

import contextlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A DataFrame backed by at most this many bytes on disk may be broadcast, and skips hot key detection.
SMALL_TABLE_BYTES = IntSetting("spark.giftatlas.smallBytes", 10 * 1024 * 1024)

# Approximate row count at which a key is considered hot. A hot key's rows are never all sent to a single task.
HOT_KEY_ROWS = IntSetting("spark.giftatlas.hotKeyRows", 100_000)

# Target on-disk input bytes per task when rows are shuffled by key.
TASK_BYTES = IntSetting("spark.giftatlas.taskBytes", 8 * 1024 * 1024)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


@contextlib.contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
