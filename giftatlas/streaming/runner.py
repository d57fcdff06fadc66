"""Helpers that run a stream over all available data and checkpoint it, so that the next run resumes from there."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from giftatlas.sources.tables import OutputTable
from giftatlas.sources.workspace import materialize, release
from giftatlas.tuning import overridden

# Late rows are never dropped, so state grows with the data. Keep it on disk in RocksDB, with changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ``id_col``, however far apart the duplicates arrive.

    Unlike a batch ``distinct``, a streaming ``dropDuplicates`` shuffles every duplicate to the one task that owns its
    ID. Each Arrow batch is therefore deduplicated first, which cuts the rows of a hot key by a factor of thousands.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )


def prune_superseded_rows(
    stream: DataFrame, id_col: str, version_col: str
) -> DataFrame:
    """Drop superseded rows within each task, always keeping the row with the highest ``version_col`` per ID.

    Older rows may remain, but a hot key is reduced to a few rows per task. If an ID repeats within an Arrow batch, its
    latest row is carried over to the next batch, for as long as the ID keeps repeating.
    """

    def prune_batches(batches):
        carryover = []
        for batch in batches:
            table = pa.Table.from_batches([*carryover, batch]).sort_by(
                [(version_col, "descending")]
            )
            _, latest_indices, counts = np.unique(
                table[id_col].to_numpy(), return_index=True, return_counts=True
            )
            yield from table.take(latest_indices[counts == 1]).to_batches()
            carryover = table.take(latest_indices[counts > 1]).to_batches()
        yield from carryover

    return stream.mapInArrow(prune_batches, stream.schema)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    defaults = {
        name: value
        for name, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    # A query copies the session config when it starts, so the override is only needed until then.
    with overridden(spark, defaults):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(stream: DataFrame, folder: str) -> DataFrame:
    """Append the stream's new rows to ``<folder>/rows`` exactly once, and return all rows written there so far."""
    spark = stream.sparkSession
    path = f"{folder}/rows"
    _run_until_caught_up(
        spark, stream.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with the new or changed rows of each micro-batch, and the table version to write.

    Versions start at 1. After a failure, the unfinished batch is replayed with the same version.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id + 1)
    )
    _run_until_caught_up(stream.sparkSession, writer, folder)


def upsert_aggregate(
    aggregate: DataFrame, folder: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``<folder>/table``, and return the full table."""
    spark = aggregate.sparkSession
    table = OutputTable(spark, f"{folder}/table", key=key)
    for_each_batch(aggregate, folder, table.upsert)
    return (
        table.read() if table.exists() else spark.createDataFrame([], aggregate.schema)
    )


def upsert_running_totals(
    stream: DataFrame,
    folder: str,
    key: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_totals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the aggregates of each micro-batch into the totals in ``<folder>/table``, and return the full table.

    ``merge_totals`` receives up to two rows per key: the existing one, and the one produced by ``aggregate_batch``.
    """
    spark = stream.sparkSession
    table = OutputTable(spark, f"{folder}/table", key=key)

    def process_batch(batch: DataFrame, version: int) -> None:
        incoming = materialize(batch, "arrived")
        table.update(
            aggregate_batch(incoming),
            lambda existing, new: merge_totals(existing.unionByName(new)),
            version,
        )
        release(incoming)

    for_each_batch(stream, folder, process_batch)
    return (
        table.read()
        if table.exists()
        else merge_totals(aggregate_batch(spark.createDataFrame([], stream.schema)))
    )
