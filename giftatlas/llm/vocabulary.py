"""Load a SentencePiece model into lookup arrays, an Aho-Corasick automaton and BPE merge rules."""

import functools
import math
import os
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece

from giftatlas.llm.batches import to_code_points, mix64

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

PAIR_CACHE_BITS, NEIGHBOUR_BITS = 21, 22


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default from ``TOKENIZER_DIR``. Tasks receive the bytes, so they need no file access."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a SentencePiece model file, or set TOKENIZER_DIR to a folder with "
            + DEFAULT_MODEL
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def _hash_char_bigrams(code_points: np.ndarray) -> np.ndarray:
    return (
        code_points[:-1] * np.uint32(0x9E3779B1)
        + code_points[1:] * np.uint32(0x85EBCA77)
    ) >> np.uint32(32 - NEIGHBOUR_BITS)


class Vocabulary:
    """A model's pieces, with ``model_scores``, ``lengths`` (in characters) and ``surfaces`` (as bytes) indexed by id.

    ``scores`` is used to rank paths and gives the unknown piece the lowest score.
    """

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(processor.vocab_size()))
        self.unknown = processor.unk_id()
        self.pieces = processor.id_to_piece(ids)
        self.model_scores = np.array(processor.get_score(ids))
        self.scores = self.model_scores.copy()

        bytes_by_id = {
            id_: bytes.fromhex(self.pieces[id_][3:-1])
            for id_ in ids
            if processor.is_byte(id_)
        }
        self.byte_ids = np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32)
        for id_ in ids:
            if (
                id_ in bytes_by_id
                or id_ == self.unknown
                or processor.is_control(id_)
                or processor.is_unused(id_)
            ):
                self.pieces[id_] = ""
        self.id_of = {piece: id_ for id_, piece in enumerate(self.pieces) if piece}
        self.scores[self.unknown] = self.scores.min() - UNKNOWN_PENALTY
        self.lengths = np.array([len(piece) or 1 for piece in self.pieces], np.int32)

        bytes_by_id[self.unknown] = processor.decode([self.unknown]).encode()
        surfaces = (
            bytes_by_id.get(id_) or piece.replace(SPACE_MARKER, " ").encode()
            for id_, piece in enumerate(self.pieces)
        )
        self.surfaces = pa.array(surfaces, pa.large_binary())

    @functools.cached_property
    def character_ids(self) -> np.ndarray:
        """Lookup table from code point to single-character piece id, defaulting to the unknown id."""
        ids = np.full(0x110000, self.unknown, np.int32)
        for piece, id_ in self.id_of.items():
            if len(piece) == 1:
                ids[ord(piece)] = id_
        return ids

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds all occurrences of multi-character pieces in a single pass."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, id_ in self.id_of.items():
            if len(piece) > 1:
                automaton.add_word(piece, id_)
        automaton.make_automaton()
        return automaton

    @functools.cached_property
    def _neighbours(self) -> np.ndarray:
        """Hash-indexed bitmap of the character bigrams that occur in any piece."""
        code_points = to_code_points("\0".join(self.id_of).replace(SPACE_MARKER, " "))
        bitmap = np.zeros(1 << NEIGHBOUR_BITS, bool)
        bitmap[
            _hash_char_bigrams(code_points)[
                (code_points[:-1] > 0) & (code_points[1:] > 0)
            ]
        ] = True
        return bitmap

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether one token could span each pair of adjacent characters. False marks a safe split point."""
        joinable = self._neighbours[_hash_char_bigrams(code_points)]
        if not len(self.byte_ids):
            is_unknown = (
                self.character_ids[
                    np.where(code_points == ord(" "), ord(SPACE_MARKER), code_points)
                ]
                == self.unknown
            )
            joinable |= is_unknown[:-1] & is_unknown[1:]
        return joinable

    @functools.cached_property
    def has_merges(self) -> bool:
        """Whether this is a BPE model, detected by SentencePiece not supporting n-best encoding for BPE."""
        try:
            return not self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return True

    @functools.cached_property
    def _merge_scores(self) -> dict[str, float]:
        return dict(zip(self.id_of, self.scores[list(self.id_of.values())].tolist()))

    def _survives_merging(self, first: str, second: str) -> bool:
        """Return whether greedy BPE merging (highest score first, leftmost on ties) yields exactly these two pieces."""
        symbols = list(first + second)
        get_score = self._merge_scores.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == [piece for piece in (first, second) if piece]

    @functools.cached_property
    def _pair_cache(self) -> np.ndarray:
        return np.full(1 << PAIR_CACHE_BITS, -1, np.int64)

    def may_follow(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether a BPE encoder can emit each piece after its predecessor. The unknown id means "no piece".

        A segmentation is the BPE encoding of its text if and only if this holds for every adjacent pair (Berglund and
        van der Merwe, "Formalizing BPE tokenization", 2023). Results are memoized in a fixed-size cache.
        """
        pair_keys = previous_ids.astype(np.int64) * len(self.pieces) + piece_ids
        slots = (
            mix64(pair_keys.view(np.uint64)) >> np.uint64(64 - PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._pair_cache[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            uncached_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            id_pairs = (divmod(key, len(self.pieces)) for key in uncached_keys.tolist())
            is_valid = [
                self._survives_merging(self.pieces[first], self.pieces[second])
                for first, second in id_pairs
            ]
            entries[misses] = self._pair_cache[slots[misses]] = (
                2 * uncached_keys + is_valid
            )[inverse]
        return entries & 1 == 1
