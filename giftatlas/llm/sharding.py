"""Shuffle a corpus into shards with equal row counts, using only Spark SQL expressions.

Implements the two-pass external shuffle of Rao (1961) and Sandelius (1962). A seeded hash partitions the records into
buckets that fit in memory, and each bucket is then permuted with Fisher-Yates and written. Concatenated, the buckets
form a uniform permutation of the corpus, which is split into shards. Records are sent over the network only once.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from giftatlas.llm.arrays import bind_once
from giftatlas.llm.rows import pack_columns, unpack_columns, with_unique_shuffle_keys
from giftatlas.operators.joins import broadcast_if_small
from giftatlas.operators.ordered import with_running_total
from giftatlas.sources.tables import OutputTable
from giftatlas.sources.workspace import materialize
from giftatlas.tuning import SHUFFLE_PARTITIONS

# Per-record overhead for the length header.
HEADER_BYTES = 8


def record_size(text: Column | str) -> Column:
    """Return the record size in bytes: the UTF-8 length of the text (0 for null) plus the header."""
    return coalesce(octet_length(text), lit(0)).cast("long") + HEADER_BYTES


def fisher_yates(count: Column, key: Column) -> Column:
    """Return the final index of each of ``count`` items after a Fisher-Yates shuffle seeded by ``key``.

    Step ``i`` swaps index ``i`` with a hash-selected index ``j <= i``. SQL arrays are immutable, and copying on every
    swap would take quadratic time, so each item's moves are traced instead (after Shun et al., SODA 2015). Step ``i``
    makes two moves: move ``2 i`` writes item ``i`` to index ``j``, and move ``2 i + 1`` writes the displaced item to
    index ``i``. An item stays at its index until a later step selects that index, and then takes that step's second
    move. Pointer doubling resolves each item's first move to its last.
    """
    steps = sequence(lit(0), count - 1)

    def build_moves(step: Column) -> Column:
        targets = pmod(xxhash64(key, step), step + 1).cast("int"), step
        return array(
            *(
                struct(target.alias("place"), (2 * step + offset).alias("move"))
                for offset, target in enumerate(targets)
            )
        )

    def with_successors(moves_by_target: Column) -> Column:
        def link_successor(current: Column, i: Column) -> Column:
            next_move = get(moves_by_target, i + 1)
            successor = when(
                next_move["place"] == current["place"], next_move["move"].bitwiseOR(1)
            ).otherwise(current["move"])
            return struct(
                current["move"].alias("move"),
                current["place"].alias("place"),
                successor.alias("successor"),
            )

        return sort_array(transform(moves_by_target, link_successor))

    def resolve_final_indices(moves: Column) -> Column:
        doubling_rounds = sequence(lit(0), log2(2 * count).cast("int"))
        last_moves = aggregate(
            doubling_rounds,
            moves["successor"],
            lambda successors, _: transform(successors, lambda move: successors[move]),
        )
        return transform(
            F.filter(last_moves, lambda _, move: move % 2 == 0),
            lambda move: moves[move]["place"],
        )

    return bind_once(
        bind_once(sort_array(flatten(transform(steps, build_moves))), with_successors),
        resolve_final_indices,
    )


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for shuffling a corpus into ``shards`` shards with a given ``seed``.

    ``bucket_bytes`` and ``bucket_rows`` limit the expected bucket size. At least ``min_buckets`` buckets are used, so
    that even a small corpus is distributed across many tasks.
    """

    shards: int
    seed: int = 0
    bucket_bytes: int = 128 * 1024 * 1024
    bucket_rows: int = 100_000
    min_buckets: int = 1024

    def __post_init__(self):
        if min(self.shards, self.bucket_bytes, self.bucket_rows, self.min_buckets) < 1:
            raise ValueError(f"shards and bucket sizes must be at least 1, got {self}")

    def _positions(self, keys_df: DataFrame) -> DataFrame:
        """Compute the ``position`` in the global permutation for each ``bucket`` and shuffle key (``lot``)."""
        counts_df = materialize(
            keys_df.groupBy("bucket").count().withColumn("corpus", lit(0)), "buckets"
        )
        offsets_df = materialize(
            with_running_total(counts_df, ["corpus"], ["bucket"], col("count"), "end"),
            "bucket-ends",
        )
        # Keys are small but expensive to permute, so set the partition count to stop AQE from coalescing by size.
        buckets_df = keys_df.repartition(
            SHUFFLE_PARTITIONS.value(keys_df.sparkSession), "bucket"
        ).groupBy("bucket")
        buckets_df = buckets_df.agg(sort_array(collect_list("lot")).alias("lot")).join(
            broadcast_if_small(offsets_df), "bucket"
        )
        permutation = fisher_yates(
            F.size("lot"), struct(lit(self.seed), "bucket")
        ).alias("place")
        shuffled_df = buckets_df.select(
            "bucket",
            expr("end - count AS start"),
            inline(arrays_zip("lot", permutation)),
        )
        return shuffled_df.selectExpr("bucket", "lot", "start + place AS position")

    def shuffle(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        size: Column | None = None,
    ) -> DataFrame:
        """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, and order the rows by them.

        Shard row counts differ by at most one. ``size`` is the row size in bytes and defaults to the ``record_size`` of
        the text. The result depends on the settings, ids and sizes, not on the input order or partitioning.

        Duplicate texts are distributed like any others. Duplicate rows and rows with duplicate or null ids each get
        their own slot. A very long text only increases the size of its bucket. If there are fewer rows than shards,
        some shards are empty. Empty input produces empty output.
        """
        size = record_size("text") if size is None else size
        packed_df, keys_df = with_unique_shuffle_keys(
            pack_columns(documents, lot=xxhash64(lit(self.seed), id_column), size=size),
            "size",
        )
        n_rows, total_bytes = keys_df.selectExpr(
            "greatest(count(*), 1)", "coalesce(sum(size), 0)"
        ).first()
        required_buckets = math.ceil(
            max(total_bytes / self.bucket_bytes, n_rows / self.bucket_rows)
        )
        n_buckets = max(required_buckets, self.min_buckets)
        n_tasks = min(
            max(required_buckets, SHUFFLE_PARTITIONS.value(documents.sparkSession)),
            n_buckets,
        )

        bucket = pmod("lot", lit(n_buckets)).alias("bucket")
        # Union records with their positions to co-locate them in one shuffle. A join would shuffle the records again.
        partitioned_df = (
            packed_df.select("row", "lot", bucket)
            .unionByName(
                self._positions(keys_df.select("lot", bucket)), allowMissingColumns=True
            )
            .withColumn("task", expr(f"int(bucket * {n_tasks} div {n_buckets})"))
            .repartitionById(n_tasks, "task")
        )
        positioned_df = partitioned_df.withColumn(
            "position", F.max("position").over(Window.partitionBy("task", "lot"))
        )
        positioned_df = positioned_df.filter("row IS NOT NULL").selectExpr(
            "*", f"position * {self.shards} div {n_rows} AS shard"
        )
        slot = expr(
            f"position - (shard * {n_rows} + {self.shards - 1}) div {self.shards}"
        )
        return unpack_columns(
            positioned_df, {"shard": col("shard").cast("int"), "slot": slot}
        ).sortWithinPartitions("shard", "slot")

    def write(self, documents: DataFrame, path: str, **shuffle_kwargs) -> DataFrame:
        """Publish the ``shuffle`` as Parquet in ``<path>/current/shard=<number>``, and return it as stored.

        Read in the order of their names, a shard's files give its rows by slot.
        """
        table = OutputTable(documents.sparkSession, path, partition_by=["shard"])
        return table.replace(self.shuffle(documents, **shuffle_kwargs))
