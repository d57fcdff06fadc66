"""Array-based tokenization for a batch of texts. Words are split on ASCII whitespace."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from giftatlas.llm.batches import lengths_to_offsets


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(non_empty),
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
    )


def count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.bincount(_split_words(texts)[1], minlength=len(texts)))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    For each word in order, ``ids`` holds its index in ``vocabulary`` and ``owner`` the index of its source text.
    ``counts`` holds the number of words per text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, text_indices = _split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def total(self, vocab_weights: pa.Array) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        word_weights = vocab_weights.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.owner, word_weights, len(self.counts)).astype(np.int64)

    def window_starts(self, width: int, short_texts: bool = False) -> np.ndarray:
        """Return the start position of every ``width``-word window that fits within a single text.

        With ``short_texts``, also include the first position of each text shorter than ``width``.
        """
        offsets = lengths_to_offsets(self.counts)
        positions = np.arange(len(self.ids))
        in_bounds = positions + width <= offsets[1:][self.owner]
        return np.flatnonzero(
            in_bounds | (positions == offsets[self.owner]) if short_texts else in_bounds
        )

    def window_columns(self, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array of word ids per window position, padding with ``len(vocabulary)`` past the end of a text."""
        ends = np.cumsum(self.counts)[self.owner[starts]]
        for offset in range(width):
            yield np.where(
                starts + offset < ends,
                self.ids.take(starts + offset, mode="clip"),
                len(self.vocabulary),
            )


def factorize_rows(group_ids: np.ndarray, columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign collision-free ids to distinct rows in order of first appearance. Values must be integers below 2**32."""
    for column in columns:
        group_ids = pd.factorize(group_ids * (int(column.max(initial=0)) + 1) + column)[
            0
        ]
    return group_ids


def first_occurrence_mask(group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each id in a ``factorize_rows`` result."""
    return np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0
