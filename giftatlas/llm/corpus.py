"""Readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from giftatlas.operators.skew import repartition_if_small
from giftatlas.sources.readers import DataLocation, resolve_table_location


def read(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(resolve_table_location(data, table))


def read_documents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    return repartition_if_small(read(spark, data, "documents"))
