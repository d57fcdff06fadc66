"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams (n = 1 to 3). Spherical k-means fits several
centroids per language, so that distinct scripts or styles are not averaged into one unrepresentative centroid. A text
is assigned the language of the most cosine-similar centroid, unless it is much farther from it than its members are.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from giftatlas.llm.batches import (
    as_text,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    matrix_to_list_array,
    slices,
    to_struct_array,
)
from giftatlas.operators.ordered import top_k

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# A centroid's radius is the 99th percentile of its members' cosine distances, extended by this fraction
# of the remaining gap to the maximum distance of 1.
RADIUS_MARGIN = 0.3


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, feature and count arrays, sorted by text. Anything but a letter or mark is a word boundary."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = to_code_points(f" {' '.join(lowered)}  ")
    letter_lookup = np.zeros(code_points.max() + 1, np.uint32)
    letters = [
        point
        for point in np.flatnonzero(np.bincount(code_points))
        if category(chr(point))[0] in "LM"
    ]
    letter_lookup[letters] = letters
    code_points = letter_lookup[code_points]

    previous = code_points[:-2]
    current = code_points[1:-1]
    following = code_points[2:]
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
        [len(text) + 1 for text in lowered],
    )
    keys, hashes = [], np.uint32(0)
    for letter, mask in (
        (current, current > 0),
        (previous, previous | current > 0),
        (following, current > 0),
    ):
        hashes = ((hashes ^ (hashes >> 15)) + letter + 1) * np.uint32(0x9E3779B1)
        keys.append((text_keys | (hashes >> (32 - FEATURE_BITS)))[mask])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> FEATURE_BITS, (keys % NUM_FEATURES).astype(np.int32), counts


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in a CSR-like layout: vector ``i`` has ``lengths[i]`` entries in ``features`` and ``weights``."""

    lengths: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> "Vectors":
        text_indices, features, counts = _count_ngrams(texts)
        weights = (1 + np.log(counts)) * idf[features]
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        return cls(
            np.bincount(text_indices, minlength=len(texts)),
            features,
            weights.astype(np.float32),
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per vector and one column per column of ``centroids``."""
        row_slices = itertools.starmap(
            slice, itertools.pairwise(lengths_to_offsets(self.lengths))
        )
        return np.array(
            [
                self.weights[row] @ centroids.take(self.features[row], axis=0)
                for row in row_slices
            ]
        )

    def centroids(self, labels: np.ndarray) -> np.ndarray:
        """Return the normalized mean of each non-empty cluster as a column. Vectors with negative labels are ignored."""
        masks = (
            np.repeat(labels == label, self.lengths)
            for label in np.unique(labels[labels >= 0])
        )
        sums = np.column_stack(
            [
                np.bincount(self.features[mask], self.weights[mask], NUM_FEATURES)
                for mask in masks
            ]
        )
        return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


def spherical_k_means(
    vectors: Vectors, num_clusters: int, tolerance: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` centroids as columns and their cosine-distance radii, using k-means++ seeding."""
    rng = np.random.default_rng(0)
    num_vectors = len(vectors.lengths)
    labels, distances = np.full(num_vectors, -1), np.ones(num_vectors)
    for label in range(num_clusters):
        sampling_weights = distances**2 + 1e-12
        labels[rng.choice(num_vectors, p=sampling_weights / sampling_weights.sum())] = (
            label
        )
        distances = 1.0 - vectors.cosines(vectors.centroids(labels)).max(axis=1).astype(
            float
        )

    previous_loss = np.inf
    while True:
        centroids = vectors.centroids(labels)
        cosines = vectors.cosines(centroids)
        labels, distances = cosines.argmax(axis=1), 1 - cosines.max(axis=1)
        if previous_loss - distances.mean() < tolerance:
            break
        previous_loss = distances.mean()

    used_labels = np.unique(labels)
    # Small clusters overfit and underestimate their radius, so use the language-wide radius as a lower bound.
    radii = np.array(
        [np.quantile(distances[labels == label], 0.99) for label in used_labels]
    )
    radii = np.maximum(radii, np.quantile(distances, 0.99))
    return centroids[:, used_labels], radii + RADIUS_MARGIN * (1 - radii)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: IDF weights per feature, and one ``centroids`` column per entry of ``languages`` and ``radii``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def _nearest(self, texts: pa.Array) -> pa.Array:
        cosines = Vectors.of(texts, self.idf).cosines(self.centroids)
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).astype(float).clip(0, 1)
        return to_struct_array(
            lang=pa.array(self.languages).take(nearest),
            score=score,
            far=1 - score > self.radii[nearest],
        )

    def identify(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``nearest_lang``, its cosine similarity as ``score``, and ``accepted_lang`` (``und`` outside the radius).

        Predictions use the full text and no other column. If the text is null or has no letters, or the model had no
        training data, both languages are ``und`` and the score is 0. Ties go to the language that sorts first. Empty
        input produces empty output.
        """
        nearest = map_text_batches(
            self._nearest, "lang string, score double, far boolean", text_column
        )
        has_letters = col(text_column).rlike(r"\p{L}")
        return documents.withColumns(
            {
                "nearest_lang": when(has_letters, nearest["lang"]).otherwise(
                    UNDETERMINED
                ),
                "score": when(has_letters, nearest["score"]).otherwise(0.0),
                "accepted_lang": when(
                    has_letters & ~nearest["far"], nearest["lang"]
                ).otherwise(UNDETERMINED),
            }
        )


def _compute_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Return the number of texts that contain each feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for (chunk,) in slices(batch.columns):
                frequencies += np.bincount(
                    _count_ngrams(chunk)[1], minlength=NUM_FEATURES
                )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(frequencies),
                "texts": frequencies[frequencies > 0],
            }
        )

    totals = (
        texts_df.mapInArrow(count_partition, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), NUM_FEATURES)


def _sample_training_examples(
    labeled_df: DataFrame, counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts per language by lowest hash, prefiltering to about twice as many."""
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts.items()
            for item in (lang, 2 * max_examples / count)
        )
    )
    sampled_df = labeled_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53
    )
    sampled_df = sampled_df.filter(col("draw") < fractions[col("lang")]).dropDuplicates(
        ["lang", "draw"]
    )
    return top_k(sampled_df, ["lang"], ["draw"], max_examples)


def fit_language_model(
    documents: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_examples: int = 1000,
    max_centroids: int = 1024,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the documents that have a language label and at least one letter.

    Document frequencies are computed over all of these documents. Each language's centroids are fitted on at most
    ``max_examples`` distinct texts, sampled by hash. The model is shipped to every task at 256 KB per centroid, so
    exceeding ``max_centroids`` raises a ``ValueError``.
    """
    labeled_df = documents.select(
        col(lang_column).alias("lang"), as_text(text_column).alias("text")
    )
    labeled_df = labeled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        labeled_df.groupBy("lang")
        .agg(F.count("*"), approx_count_distinct("text"))
        .take(max_centroids + 1)
    )
    if len(lang_counts) * centroids_per_language > max_centroids:
        raise ValueError(
            f"languages times centroids_per_language may not exceed max_centroids={max_centroids}"
        )
    if not lang_counts:
        return LanguageModel(
            np.ones(NUM_FEATURES),
            np.zeros((NUM_FEATURES, 1), np.float32),
            [UNDETERMINED],
            np.zeros(1),
        )
    idf = 1 + np.log(
        (1 + sum(row[1] for row in lang_counts))
        / (1 + _compute_document_frequencies(labeled_df.select("text")))
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = Vectors.of(texts, idf)
        return to_struct_array(
            **{
                name: to_list_array(getattr(vectors, name), vectors.lengths)
                for name in ("features", "weights")
            }
        )

    def fit_centroids(examples: pa.Table) -> pa.Table:
        features, weights = (
            examples.sort_by("place")["vector"].combine_chunks().flatten()
        )
        arrays = features.value_lengths(), features.flatten(), weights.flatten()
        vectors = Vectors(*(array.to_numpy() for array in arrays))
        centroids, radii = spherical_k_means(vectors, centroids_per_language)
        lang = examples["lang"].take([0] * len(radii))
        return pa.table(
            {
                "lang": lang,
                "centroid": matrix_to_list_array(centroids.T),
                "radius": radii.astype(float),
            }
        )

    fitted = (
        _sample_training_examples(
            labeled_df,
            {lang: num_distinct for lang, _, num_distinct in lang_counts},
            max_examples,
        )
        .withColumn(
            "vector",
            map_text_batches(
                vectorize, "features array<int>, weights array<float>", "text"
            ),
        )
        .select("lang", "place", "vector")
        .groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, centroid array<float>, radius double"
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("radius", "ascending")])
    )
    centroids = (
        pc.list_flatten(fitted["centroid"])
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .T.copy()
    )
    return LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), fitted["radius"].to_numpy()
    )
