"""Token counting, encoding and decoding with a SentencePiece unigram or BPE model."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat, size, transform

from giftatlas.llm.batches import map_text_batches, cache_per_worker
from giftatlas.llm.segmenter import Segmenter
from giftatlas.llm.vocabulary import read_model

ENCODING_FIELDS = {
    "ids": "array<int>",
    "n_tokens": "long",
    "score": "double",
    "alternatives": "array<struct<score: double, departures: int, start: int, length: int, ids: array<int>>>",
    "round_trip": "boolean",
}

# A lattice uses about 200 bytes per character of the uncached words in a batch.
TOKENIZE_BATCH_BYTES = 1 << 21
DECODE_BATCH_ROWS = 512


class Tokenizer:
    """Tokenizer built from a serialized SentencePiece model. Token counts and best encodings match SentencePiece.

    With ``follow_merges=False``, a BPE vocabulary is treated as a unigram model with merge priorities as its scores.
    """

    def __init__(self, model: bytes, follow_merges: bool = True):
        self._segmenter = cache_per_worker(lambda: Segmenter(model, follow_merges))

    @classmethod
    def from_file(
        cls, path: str | None = None, follow_merges: bool = True
    ) -> "Tokenizer":
        return cls(read_model(path), follow_merges)

    def count_tokens(
        self, documents: DataFrame, *, text_column: str = "text"
    ) -> DataFrame:
        """Add ``n_tokens``, the token count of each full text, without materializing its encoding.

        The forward pass tracks the count alongside the score. Null or empty text has 0 tokens, and empty input
        produces empty output. Texts do not need to contain spaces. The only slow case is a long run with no safe split
        point, such as a single repeated letter, which is processed one character at a time.
        """
        counts = map_text_batches(
            lambda texts: self._segmenter().count(texts),
            "long",
            text_column,
            slice_bytes=TOKENIZE_BATCH_BYTES,
        )
        return documents.withColumn("n_tokens", counts)

    def encode(
        self, documents: DataFrame, n_best: int = 4, *, text_column: str = "text"
    ) -> DataFrame:
        """Add the ``n_best`` segmentations of each full text.

        ``ids`` holds the best segmentation, ``n_tokens`` its length, and ``score`` the sum of its pieces' model scores.
        ``round_trip`` indicates whether it decodes to the original text. It is false when the model's normalisation is
        lossy, for example by conflating "▁" with a space.

        ``alternatives`` holds the remaining segmentations, or as many as exist. Each has its own ``score`` and is
        stored as a diff: its ``ids`` replace ``length`` tokens of the best segmentation, beginning at ``start``. Use
        ``expand_segmentations`` to get the full sequences. ``departures`` counts the pieces that a BPE model's merges
        would not produce at that position. Alternatives are sorted by departures, then by descending score, with
        unknown characters ranked below every piece. Ties go to the alternative whose changes end in an earlier word.

        These five columns overwrite existing columns of the same name. Null text is encoded as empty text, with no
        ids, and empty input produces empty output. See ``count_tokens`` for performance on long texts.
        """
        if n_best < 1:
            raise ValueError(f"n_best must be at least 1, got {n_best}")

        def encode(texts: pa.Array) -> pa.Array:
            return self._segmenter().encode(texts, n_best)

        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in ENCODING_FIELDS.items()
        )
        encoding = map_text_batches(
            encode, schema, text_column, slice_bytes=TOKENIZE_BATCH_BYTES
        )
        return documents.withColumns({name: encoding[name] for name in ENCODING_FIELDS})

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Returns null for a null array.

        Control ids produce no output, null or out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes
        become U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), DECODE_BATCH_ROWS):
                    yield self._segmenter().decode(
                        batch[start : start + DECODE_BATCH_ROWS]
                    )

        return arrow_udf(decode_batches, "string")(ids)


def expand_segmentations(ids: Column, alternatives: Column) -> Column:
    """Expand the output of ``Tokenizer.encode`` into a full array of token ids per segmentation, best first."""

    def apply_alternative(alternative: Column) -> Column:
        stop = alternative["start"] + alternative["length"]
        return concat(
            F.slice(ids, 1, alternative["start"]),
            alternative["ids"],
            F.slice(ids, stop + 1, size(ids) - stop),
        )

    return concat(array(ids), transform(alternatives, apply_alternative))
