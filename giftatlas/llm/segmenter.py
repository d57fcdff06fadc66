"""Executor-side batch processing for ``tokens.Tokenizer``: segment words with lattices and assemble per-text results."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from giftatlas.llm.batches import to_list_array, lengths_to_offsets, to_struct_array
from giftatlas.llm.lattice import (
    MERGE_PENALTY,
    Lattice,
    PathSearch,
    WordCache,
    pretokenize,
)
from giftatlas.llm.vocabulary import SPACE_MARKER, Vocabulary


def _find_best_alternatives(
    paths: dict[int, list[tuple[float, list]]], count: int
) -> list[tuple[float, dict]]:
    """Combine ranked per-word paths into the top ``count`` alternatives, as (cost, replacement ids by word position)."""
    beam = [(0.0, {})]
    for position, (_, *alt_paths) in paths.items():
        candidates = [
            (cost + extra_cost, edits | {position: ids})
            for cost, edits in beam
            for extra_cost, ids in alt_paths
        ]
        beam = sorted(beam + candidates, key=lambda candidate: candidate[0])[
            : count + 1
        ]
    return beam[1:]


class Segmenter:
    """Segments text with a model's vocabulary, caching the results for recently seen words."""

    def __init__(self, model: bytes, follow_merges: bool):
        self.vocabulary = Vocabulary(model)
        self.follow_merges = follow_merges
        self._piece_counts = WordCache(lambda words: self._lattice(words).best_counts())
        self._best_paths = WordCache(lambda words: self._lattice(words).best_paths())

    def _lattice(self, words: pa.Array) -> Lattice:
        return Lattice(self.vocabulary, words, self.follow_merges)

    def count(self, texts: pa.Array) -> pa.Array:
        words = pretokenize(self.vocabulary, texts)
        return pa.array(words.total(self._piece_counts(words.vocabulary)))

    def encode(self, texts: pa.Array, n_best: int) -> pa.StructArray:
        words = pretokenize(self.vocabulary, texts)
        word_tokens, margins = (
            self._best_paths(words.vocabulary).take(words.ids).flatten()
        )
        ids = word_tokens.flatten().to_numpy()
        word_starts = word_tokens.offsets.to_numpy()
        text_starts = lengths_to_offsets(words.counts)
        n_tokens = np.diff(word_starts[text_starts]).astype(np.int64)
        piece_scores = self.vocabulary.model_scores
        scores = np.bincount(
            np.repeat(np.arange(len(texts)), n_tokens), piece_scores[ids], len(texts)
        ).astype(float)

        # Only the n_best - 1 words with the smallest margins can vary among a text's n-best segmentations, because
        # changing any one of them ranks higher than changing any other word.
        margins = np.split(margins.to_numpy(), text_starts[1:-1])
        candidate_positions = [
            start + np.argsort(text_margins, kind="stable")[: n_best - 1]
            for start, text_margins in zip(text_starts, margins)
        ]
        candidate_word_ids = np.unique(words.ids[np.concatenate(candidate_positions)])
        search = PathSearch(self._lattice(words.vocabulary.take(candidate_word_ids)))
        paths = {
            word_id: list(itertools.islice(search.ranked_paths(i), n_best))
            for i, word_id in enumerate(candidate_word_ids)
        }

        def iter_alternatives(
            score: float, first_word: int, positions: np.ndarray
        ) -> Iterator[tuple]:
            ranked_paths = {
                position: paths[words.ids[position]] for position in sorted(positions)
            }
            for cost, edits in _find_best_alternatives(ranked_paths, n_best - 1):
                start = word_starts[min(edits)]
                end = word_starts[max(edits) + 1]
                replacement = ids[start:end].tolist()
                for position in sorted(edits, reverse=True):
                    replacement[
                        word_starts[position]
                        - start : word_starts[position + 1]
                        - start
                    ] = edits[position]
                score_delta = (
                    piece_scores[replacement].sum() - piece_scores[ids[start:end]].sum()
                )
                yield score + score_delta, round(
                    cost / MERGE_PENALTY
                ), start - word_starts[first_word], end - start, replacement

        encoded = to_list_array(ids, n_tokens)
        alternatives = [
            list(iter_alternatives(*args))
            for args in zip(scores, text_starts, candidate_positions)
        ]
        int_fields = dict.fromkeys(("departures", "start", "length"), pa.int32())
        alternative_type = pa.struct(
            {"score": pa.float64(), **int_fields, "ids": encoded.type}
        )
        return to_struct_array(
            ids=encoded,
            n_tokens=n_tokens,
            score=scores,
            alternatives=pa.array(alternatives, pa.list_(alternative_type)),
            round_trip=pc.equal(self.decode(encoded), texts),
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        vocabulary = self.vocabulary
        ids = pc.fill_null(encoded.flatten(), -1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.pieces)), ids, vocabulary.unknown
        )
        lengths = pc.fill_null(encoded.value_lengths(), 0).to_numpy()
        texts = pc.binary_join(
            to_list_array(vocabulary.surfaces.take(ids), lengths),
            pa.scalar(b"", pa.large_binary()),
        )
        adds_dummy_prefix = vocabulary.processor.normalize("a").startswith(SPACE_MARKER)

        def decode_text(text: bytes, token_ids: np.ndarray) -> str:
            first_piece = next(
                (
                    vocabulary.pieces[id_]
                    for id_ in token_ids
                    if vocabulary.surfaces[id_].as_py()
                ),
                "",
            )
            return text.removeprefix(
                b" "
                if adds_dummy_prefix and first_piece.startswith(SPACE_MARKER)
                else b""
            ).decode(errors="replace")

        decoded = map(decode_text, texts.to_pylist(), np.split(ids, np.cumsum(lengths)))
        return pa.array(
            list(decoded),
            pa.string(),
            mask=encoded.is_null().to_numpy(zero_copy_only=False),
        )
