"""Mix sources to target weights, producing shards that each resemble a random sample of the whole mix.

Each source's documents are concatenated in a seeded order and repeated for as many epochs as its target requires. That
stream is split into blocks of words. A binary tree then distributes each source's exact block count across the shards:
every node splits its blocks between its two children with one multivariate hypergeometric draw. Each shard traverses
only its own path through the tree to find its range of each source's draws. A keyed permutation maps those disjoint
ranges to blocks. Finally, each shard is shuffled independently. No step needs a global sort or row numbering, and the
plan is computed from document sizes alone, before the texts are fetched.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from giftatlas.llm.batches import lengths_to_offsets, map_text_batches, mix64
from giftatlas.llm.rows import pack_columns, unpack_columns, with_unique_shuffle_keys
from giftatlas.llm.words import count_words
from giftatlas.operators.joins import broadcast_if_small
from giftatlas.sources.workspace import materialize
from giftatlas.tuning import SHUFFLE_PARTITIONS

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

BLOCK_WORDS = 2048

# NumPy's hypergeometric sampler requires fewer than a billion items.
MAX_BLOCKS = 500_000_000

# Each source is sorted in slices, so a large source is never sorted in a single task.
SLICE_DOCUMENTS, MAX_SLICES = 256, 65_536


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix with ``scale`` times the corpus word count and at most ``max_epochs`` epochs per source.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a callable that receives all
    sources sorted by code point, nulls last. A shard holds up to ``shard_blocks`` blocks of ``block_words`` words. The
    block size defaults to ``BLOCK_WORDS``, increased if needed to keep the mix within ``MAX_BLOCKS``. Every task holds
    one count per source, so inputs with more than ``max_sources`` sources are rejected.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: float = 2.0
    block_words: int | None = None
    shard_blocks: int = 1024
    seed: int = 0
    max_sources: int = 200_000

    def __post_init__(self):
        if (
            min(self.scale, self.max_epochs, self.seed) < 0
            or min(self.block_size(0), self.shard_blocks) < 1
        ):
            raise ValueError(
                "scale, max_epochs and seed may not be negative; blocks and shards may not be empty"
            )

    def block_size(self, total_words: Fraction | int) -> int:
        """Return the number of words per block for a mix of ``total_words`` words."""
        min_block_words = math.ceil(total_words / MAX_BLOCKS)
        if self.block_words is None:
            return max(BLOCK_WORDS, min_block_words)
        if self.block_words < min_block_words:
            raise ValueError(
                f"a mix of {math.ceil(total_words)} words needs block_words of at least {min_block_words}"
            )
        return self.block_words

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Allocate words to sources in proportion to weight, redistributing any excess over the ``max_epochs`` cap."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else (self.weights.get(source, 0) for source in sources)
        )
        weights = {
            source: Fraction(str(weight))
            for source, weight in zip(sources, raw_weights)
            if weight > 0
        }
        caps = {
            source: Fraction(str(self.max_epochs)) * sizes[source] for source in weights
        }

        targets = dict.fromkeys(sources, Fraction(0))
        words_left = Fraction(str(self.scale)) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            weights, key=lambda source: caps[source] / weights[source]
        ):
            targets[source] = min(
                caps[source], words_left * weights[source] / weight_left
            )
            words_left = words_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


def compute_shard_ranges(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and count of a shard's draws from each source. Shards differ by at most one block."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each value, using a Feistel network with cycle walking."""
    values, sizes, keys = (array.astype(np.uint64) for array in (values, sizes, keys))
    half_bits = (np.log2(sizes) // 2 + 1).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(4):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for every ``block`` of every source, identified by its ``index`` in ``quotas``."""

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_ranges(quotas, num_shards, shard, seed)
            source_index = np.repeat(np.arange(len(quotas)), counts)
            draws = (
                np.arange(len(source_index))
                + (offsets - lengths_to_offsets(counts)[:-1])[source_index]
            )
            blocks = permute(
                draws,
                quotas[source_index],
                mix64(source_index.astype(np.uint64)) + np.uint64(seed),
            )
            yield pa.record_batch(
                {
                    "index": source_index,
                    "block": blocks,
                    "shard": np.full(len(source_index), shard),
                }
            )

    num_partitions = max(min(num_shards, SHUFFLE_PARTITIONS.value(spark)), 1)
    return spark.range(num_shards, numPartitions=num_partitions).mapInArrow(
        generate_assignments, "index long, block long, shard long"
    )


def _broadcast_source_table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    return broadcast(spark.createDataFrame(pa.table(columns)))


def _assign_shuffle_keys(
    documents: DataFrame,
    seed: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Return the packed documents with a shuffle key (``lot``), and their materialized metadata.

    The metadata has only the columns ``lot``, ``id``, ``source`` and ``size``.
    """
    metadata_columns = {
        "id": col(id_column),
        "source": col(source_column).cast("string"),
        "size": map_text_batches(count_words, "long", text_column),
    }
    return with_unique_shuffle_keys(
        pack_columns(
            documents,
            lot=xxhash64(lit(seed), id_column, text_column),
            **metadata_columns,
        ),
        *metadata_columns,
    )


def _build_mix_plan(metadata: DataFrame, config: MixConfig) -> DataFrame:
    spark = metadata.sparkSession
    source_stats = (
        metadata.groupBy("source")
        .agg(count("*"), F.sum("size"))
        .take(config.max_sources + 1)
    )
    if len(source_stats) > config.max_sources:
        raise ValueError(
            f"there are more than max_sources={config.max_sources} sources: mix by a coarser column"
        )
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    sources = [row.source for row in source_stats]
    source_index = np.arange(len(source_stats))
    document_counts, sizes = (
        np.array([row[column] for row in source_stats], np.int64) for column in (1, 2)
    )

    targets = list(config.targets(dict(zip(sources, sizes.tolist()))).values())
    block_words = config.block_size(sum(targets))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    num_shards = math.ceil(quotas.sum() / config.shard_blocks)
    blocks = materialize(
        assign_blocks_to_shards(spark, quotas, num_shards, config.seed), "blocks"
    )

    source_lookup = {
        "name": pa.array(sources, pa.string()),
        "index": source_index,
        "slices": np.minimum(document_counts // SLICE_DOCUMENTS + 1, MAX_SLICES),
        "source_size": sizes,
        "target": np.array(targets, float),
    }
    source_lookup = broadcast(spark.createDataFrame(pa.table(source_lookup)))
    sliced = metadata.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).withColumn("slice", pmod("lot", "slices"))
    slice_totals = materialize(
        sliced.groupBy("index", "slice").agg(F.sum("size").alias("words")), "slices"
    )
    source_window = Window.partitionBy("index").orderBy("slice")
    slice_window = Window.partitionBy("index", "slice").orderBy("lot")
    slice_offsets = slice_totals.select(
        "index",
        "slice",
        (F.sum("words").over(source_window) - col("words")).alias("slice_start"),
    )

    # A document is sampled in every epoch in which its midpoint falls before the source's target word count.
    epochs = ceil(
        try_divide(col("target") - col("start") - col("size") / 2, "source_size")
    )
    return (
        sliced.join(broadcast_if_small(slice_offsets), ["index", "slice"])
        .withColumn(
            "start", col("slice_start") + F.sum("size").over(slice_window) - col("size")
        )
        .withColumn(
            "epoch",
            explode_outer(
                when(least("size", epochs) > 0, sequence(lit(0), epochs - 1))
            ),
        )
        # Give unsampled documents distinct, nonexistent block ids to avoid skewing the join.
        .withColumn(
            "block",
            expr(
                f"coalesce(div(epoch * source_size + start, {block_words}), lot | {-(2**62)})"
            ),
        )
        .join(broadcast_if_small(blocks), ["index", "block"], "left")
        .groupBy("index", "slice", *metadata.columns, "source_size", "target")
        .agg(sort_array(collect_list("shard")).alias("shards"))
        .drop("index", "slice")
    )


def plan_mix(documents: DataFrame, config: MixConfig, **columns: str) -> DataFrame:
    """Plan how each document is sampled. ``columns`` may set ``id_column``, ``text_column`` and ``source_column``.

    Returns each document's ``id``, ``source`` and ``size`` in words, its source's ``source_size`` and ``target``, and
    its ``shards``, with one entry for each time it is sampled.

    Documents are never truncated, so a source misses its target by at most half a document. Null is treated as a
    separate source. Null texts and texts without words are never sampled. Duplicate rows count as separate documents,
    and empty input produces empty output. The plan depends on the seed and the rows, not on row order or partitioning.
    """
    _, metadata = _assign_shuffle_keys(documents, config.seed, **columns)
    return _build_mix_plan(metadata, config).drop("lot")


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    *,
    shard_column: str | None = "shard",
    **columns: str,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with each shard shuffled within a single partition.

    A document appears once for each time it is sampled. Its shard is added as ``shard_column``, unless that is None.
    """
    packed, metadata = _assign_shuffle_keys(documents, config.seed, **columns)
    plan = materialize(
        _build_mix_plan(metadata, config)
        .filter("size(shards) > 0")
        .select("lot", "shards"),
        "mix-plan",
    )
    sampled = packed.join(broadcast_if_small(plan), "lot").selectExpr(
        "row", "lot", "posexplode(shards) AS (epoch, shard)"
    )
    shuffled = sampled.repartition("shard").sortWithinPartitions(
        "shard", xxhash64("lot", "epoch")
    )
    return unpack_columns(
        shuffled, {shard_column: col("shard")} if shard_column else {}
    )
