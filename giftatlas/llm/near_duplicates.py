"""Near-duplicate detection using similarity sketches, LSH banding, and exact verification on the full shingle sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    zip_with,
)

from giftatlas.llm.batches import (
    map_text_batches,
    matrix_to_list_array,
    mix64,
    to_struct_array,
)
from giftatlas.llm.linking import (
    assign_node_ids,
    find_linked_components,
    filter_shared_buckets,
    with_canonical_ids,
)
from giftatlas.llm.rows import fingerprint, pack_columns, unpack_columns
from giftatlas.llm.words import Words, first_occurrence_mask, factorize_rows
from giftatlas.operators.joins import broadcast_if_small, skew_safe_join
from giftatlas.sources.workspace import materialize, release

PARITY_WORDS = 16
EMPTY_BIN = np.iinfo(np.uint64).max


def compute_similarity_sketches(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int, size: int
) -> np.ndarray:
    """Compute one sketch per set, following Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017).

    In each of the first ``size`` rounds, every element is hashed to a bin and a value; each bin keeps its minimum, and
    earlier rounds take precedence. Round ``size + i`` then assigns all elements to bin ``i``, so a non-empty set has no
    empty bins. A set is skipped once its sketch is full, which takes one round for large sets. Two sketches match in a
    bin with probability equal to the Jaccard similarity, and the fraction of matching bins obeys Chernoff bounds.
    """
    sketches = np.full((num_sets, size), EMPTY_BIN)
    unfinished = np.bincount(set_ids, minlength=num_sets) > 0
    for round_index, seed in enumerate(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(hashes):
            break
        round_hashes = mix64(hashes ^ seed)
        bins = (
            ((round_hashes & np.uint64(0xFFFF)).astype(np.int64) * size) >> 16
            if round_index < size
            else round_index - size
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_ids * size + bins,
            (round_hashes >> np.uint64(16)) | np.uint64(round_index << 48),
        )
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == EMPTY_BIN
        active_mask = unfinished[set_ids]
        hashes = hashes[active_mask]
        set_ids = set_ids[active_mask]
    return sketches


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. ASCII letters are lowercased, and a text shorter than one shingle is treated as a single shingle.

    The LSH bands are made as selective as possible while keeping the false negative rate for a pair exactly at the
    threshold at or below ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 256
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 1 <= self.sketch_size <= 4096
        ):
            raise ValueError(
                f"need shingle_words >= 1, 0 < threshold <= 1 and 1 <= sketch_size <= 4096, got {self}"
            )

    @property
    def band_width(self) -> int:
        def false_negative_rate(width: int) -> float:
            return (1 - self.threshold**width) ** (self.sketch_size // width)

        return max(
            (
                width
                for width in range(1, self.sketch_size + 1)
                if false_negative_rate(width) <= self.miss_rate
            ),
            default=1,
        )

    def _distinct_shingles(self, words: Words, num_sets: int) -> np.ndarray:
        """Return the first start offset of each distinct shingle per set. Text ``i`` is in set ``i % num_sets``."""
        starts = words.window_starts(self.shingle_words, short_texts=True)
        shingles = factorize_rows(
            words.owner[starts] % num_sets,
            words.window_columns(starts, self.shingle_words),
        )
        return starts[first_occurrence_mask(shingles)]

    def _summarise(self, texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        starts = self._distinct_shingles(words, len(texts))
        vocabulary_bytes = [
            *words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
        )
        hashes = np.zeros(len(starts), np.uint64)
        text_ids = words.owner[starts]
        for word_ids in words.window_columns(starts, self.shingle_words):
            hashes = mix64(hashes ^ word_hashes[word_ids])

        sketches = compute_similarity_sketches(
            hashes, text_ids, len(texts), self.sketch_size
        )
        width = self.band_width
        bands = np.tile(
            np.arange(self.sketch_size // width, dtype=np.uint64), (len(texts), 1)
        )
        for offset in range(width):
            bands = mix64(bands) ^ sketches[:, offset : bands.shape[1] * width : width]

        parity = np.zeros(len(texts) * PARITY_WORDS, np.uint64)
        slots = text_ids * PARITY_WORDS + (hashes % np.uint64(PARITY_WORDS)).astype(
            np.int64
        )
        np.bitwise_xor.at(parity, slots, np.uint64(1) << (hashes >> np.uint64(58)))
        return to_struct_array(
            size=np.bincount(text_ids, minlength=len(texts)),
            parity=matrix_to_list_array(
                parity.view(np.int64).reshape(-1, PARITY_WORDS)
            ),
            bands=matrix_to_list_array(bands.view(np.int64)),
        )

    def summary(self, text: Column) -> Column:
        """Return a struct of a text's shingle set ``size``, shingle ``parity`` bitmap and LSH keys (``bands``)."""
        return map_text_batches(
            self._summarise, "size long, parity array<long>, bands array<long>", text
        )

    def _union_sizes(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(pa.concat_arrays([texts, other_texts])))
        num_pairs = len(texts)
        return pa.array(
            np.bincount(
                words.owner[self._distinct_shingles(words, num_pairs)] % num_pairs,
                minlength=num_pairs,
            )
        )

    def _reached(self, intersection_size: Column, union_size: Column) -> Column:
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def could_link(self, left: Column, right: Column) -> Column:
        """Prefilter on a similarity upper bound: each differing parity bit implies a shingle found in only one text."""
        bit_counts = zip_with(
            left["parity"], right["parity"], lambda x, y: bit_count(x.bitwiseXOR(y))
        )
        min_difference = aggregate(
            bit_counts, lit(0), lambda total, count: total + count
        )
        min_difference = greatest(min_difference, F.abs(left["size"] - right["size"]))
        total_size = left["size"] + right["size"]
        return self._reached(total_size - min_difference, total_size + min_difference)

    def is_link(self, left: Column, right: Column) -> Column:
        """Check the exact Jaccard similarity against the threshold, comparing words rather than their hashes."""
        union_size = map_text_batches(
            self._union_sizes, "long", left["text"], right["text"]
        )
        return self._reached(
            left["traits"]["size"] + right["traits"]["size"] - union_size, union_size
        )


def _cluster_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster rows of ``id``, ``content`` (the text's fingerprint) and ``text`` by similarity.

    Returns ``n_shingles``, ``copies`` and the canonical id (``leader``) for each ``content`` with at least one word.
    """
    summaries = texts.select(
        "id", "content", config.summary(col("text")).alias("summary")
    )
    agg_exprs = "min(id) AS first", "count(*) AS copies", "first(summary) AS summary"
    distinct_contents = summaries.groupBy("content").agg(*map(expr, agg_exprs))
    sketches = assign_node_ids(
        distinct_contents.select("content", "first", "copies", "summary.*"), "sketches"
    )
    nodes = sketches.filter("size > 0")

    members = filter_shared_buckets(
        nodes.select("node", explode("bands").alias("bucket"))
    )
    candidates = materialize(
        nodes.join(broadcast_if_small(members), "node", "left_semi").selectExpr(
            "struct(first AS id, content) AS copy",
            "node",
            "struct(size, parity) AS traits",
        ),
        "candidates",
    )
    keyed_texts = texts.select(struct("id", "content").alias("copy"), "text")
    items = (
        skew_safe_join(keyed_texts, candidates, "copy")
        .drop("copy")
        .dropDuplicates(["node"])
    )

    components = find_linked_components(
        members, items, config.could_link, config.is_link
    )
    labelled = with_canonical_ids(nodes, components)
    clusters = materialize(
        labelled.selectExpr("content", "size AS n_shingles", "copies", "leader"),
        "verdicts",
    )
    release(sketches, candidates, components)
    return clusters


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    text = col(text_column)
    packed = pack_columns(
        documents, id=col(id_column), content=fingerprint(text), text=text
    )
    clusters = _cluster_texts(packed.drop("row"), config)
    grouped = skew_safe_join(packed.drop("text"), clusters, "content", "left")
    grouped = grouped.withColumn("leader", coalesce("leader", "id"))
    return grouped.withColumn("kept", col("id").eqNullSafe(col("leader")))


def mark_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` (whether the row has that id).

    Exact duplicates are collapsed before the search, and buckets are searched in full regardless of size. Null texts
    and texts without words have no shingles and match nothing. Duplicate rows get identical results. A null id is
    canonical only if all ids in its component are null. Texts are never truncated, and empty input produces empty
    output.
    """
    grouped = _assign_duplicate_groups(documents, config, id_column, text_column)
    n_shingles = coalesce("n_shingles", lit(0))
    return unpack_columns(
        grouped,
        {"n_shingles": n_shingles, "component_id": col("leader"), "kept": col("kept")},
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``mark_near_duplicates`` flags as ``kept``, deduplicated on id and text."""
    canonical = _assign_duplicate_groups(
        documents, config, id_column, text_column
    ).filter("kept")
    # A text that occurs only once cannot be in a duplicate row, so it can skip the deduplication shuffle.
    is_unique = col("copies").eqNullSafe(1)
    return unpack_columns(
        canonical.filter(is_unique).unionByName(
            canonical.filter(~is_unique).dropDuplicates(["id", "content"])
        ),
        {},
    )
