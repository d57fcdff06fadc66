"""Append-only storage for stream history, partitioned so that a micro-batch lookup reads only the files it needs."""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from giftatlas.operators.joins import skew_safe_join
from giftatlas.sources import files

# Up to this many keys are pushed down to the scan to skip Parquet pages. Larger lookups fall back to a semi join.
MAX_LOOKUP_KEYS = 200
PARQUET_PAGE_ROWS = 1000


@dataclass(frozen=True)
class AppendOnlyStore:
    """An append-only Parquet dataset, partitioned by ``part`` and sorted by ``key`` within each file.

    A batch that is replayed after a failure appends its rows again, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    key: str

    def add(self, df: DataFrame, version: int) -> None:
        """Append rows, tagged with ``version``. They must have an integer ``part`` column."""
        # Partition by a copy of ``part``, so that it stays in the files and a scan can filter on it along with the key.
        versioned = df.withColumns({"version": lit(version), "folder": col("part")})
        ordered = versioned.hint("rebalance", "folder").sortWithinPartitions(
            "folder", self.key
        )
        ordered.write.option("parquet.page.row.count.limit", PARQUET_PAGE_ROWS).parquet(
            self.path, "append", ["folder"]
        )

    def find(self, lookup_df: DataFrame, before: int, reach: int = 0) -> DataFrame:
        """Return rows older than version ``before`` that match a lookup row's key, within ``reach`` of its ``part``.

        The result may include extra rows. ``lookup_df`` should be materialized, as it is read several times.
        """
        existing_folders = set(files.list_folder(self.spark, self.path))
        parts = (
            [row.part for row in lookup_df.select("part").distinct().collect()]
            if existing_folders
            else []
        )
        folders = existing_folders & {
            f"folder={part + offset}"
            for part in parts
            for offset in range(-reach, reach + 1)
        }
        if not folders:
            return lookup_df.limit(0)

        reader = self.spark.read.schema(lookup_df.withColumn("version", lit(0)).schema)
        history = reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).filter(col("version") < before)
        key_parts = (
            lookup_df.select(self.key, "part").distinct().take(MAX_LOOKUP_KEYS + 1)
        )
        if len(key_parts) > MAX_LOOKUP_KEYS:
            keys = lookup_df.select(self.key).distinct()
            return skew_safe_join(history, keys, self.key, "left_semi").select(
                *lookup_df.columns
            )
        # Parquet skips pages using each equality predicate, but uses only the min and max of an IN list.
        filters = (
            (col(self.key) == key) & col("part").between(part - reach, part + reach)
            for key, part in key_parts
        )
        return history.filter(functools.reduce(operator.or_, filters)).select(
            *lookup_df.columns
        )
