"""Subword segmentation lattices, with Viterbi decoding and n-best search.

Here, a word ends at any boundary that no piece can span: before a space, but also between most Chinese characters. A
text's lattice is therefore a chain of word lattices, and a task only needs to search each distinct word once. Words
are concatenated into shared arrays and processed together in vectorized steps.
"""

import heapq
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from giftatlas.llm.batches import (
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    slices,
    to_struct_array,
)
from giftatlas.llm.vocabulary import SPACE_MARKER, Vocabulary
from giftatlas.llm.words import Words

MAX_CACHE_BYTES = 16 << 20

# A lattice uses about 200 bytes of memory per input character.
LATTICE_BATCH_BYTES = 1 << 17

# Penalty for a piece that the BPE merges would not produce at its position. Large enough to outweigh any score.
MERGE_PENALTY = 1e12


def pretokenize(vocabulary: Vocabulary, texts: pa.Array) -> Words:
    """Apply the model's normalization and split the texts into words at boundaries that no piece can span."""
    normalized = [
        vocabulary.processor.normalize(text).replace(SPACE_MARKER, " ")
        for text in texts.to_pylist()
    ]
    joined = "".join(normalized)
    text_starts = lengths_to_offsets([len(text) for text in normalized])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.may_join(to_code_points(joined))
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = (joined + "\0").encode()
    byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)[
        boundaries
    ]
    occurrences = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)
    )
    words = occurrences.dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries, text_starts))
    distinct_words = pc.replace_substring(words.dictionary, " ", SPACE_MARKER)
    return Words(
        distinct_words,
        words.indices.to_numpy(),
        np.repeat(np.arange(len(texts)), counts),
        counts,
    )


class WordCache:
    """LFU cache of per-word results. Calls ``compute`` in small batches, and only for cache misses."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute = compute
        self.words = pa.array([], pa.large_string())
        self.uses = np.zeros(0, np.int32)
        self.results = compute(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the requested words, which are the smaller side, and probe it with the cached words.
        request_indices = pc.fill_null(pc.index_in(self.words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))

        computed = (
            self.compute(batch) for (batch,) in slices([misses], LATTICE_BATCH_BYTES)
        )
        self.words, self.results = pa.concat_arrays(
            [self.words, misses]
        ), pa.concat_arrays([self.results, *computed])
        self.uses = np.pad(self.uses + (request_indices >= 0), (0, len(misses)))
        results = self.results.take(cache_indices)
        while self.words.nbytes + self.results.nbytes > MAX_CACHE_BYTES:
            retained = np.sort(np.argsort(-self.uses)[: len(self.uses) * 2 // 3])
            self.words, self.results, self.uses = (
                self.words.take(retained),
                self.results.take(retained),
                self.uses[retained],
            )
        return results


class Lattice:
    """Segmentation lattices for a batch of words, after the Viterbi forward pass.

    Word ``i`` spans positions ``firsts[i]`` to ``lasts[i]``. Edge ``j`` is the piece ``pieces[j]`` from ``starts[j]``
    to ``ends[j]``, with score ``scores[j]``. For each position, ``best`` is the highest score of any path from the
    start of its word, ``counts`` is the number of token IDs on that path, and ``final`` is the path's last piece.

    Ties are broken as in SentencePiece: edges are relaxed in order of start position, and only a strictly better edge
    replaces the current one. With ``follow_merges``, pieces that a BPE model would not produce at their position are
    penalized, so the best path matches that model's encoding.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, follow_merges: bool):
        self.vocabulary = vocabulary
        # NUL is a safe separator: no piece contains it, so no match can span two words.
        self.text = "\0".join(words.to_numpy(zero_copy_only=False)) + "\0"
        lengths = pc.utf8_length(words).to_numpy()
        self.firsts = lengths_to_offsets(lengths + 1)[:-1]
        self.lasts = self.firsts + lengths
        self.points = to_code_points(self.text)

        match_iter = (
            vocabulary.automaton.iter(self.text) if len(vocabulary.automaton) else ()
        )
        matches = np.fromiter(
            itertools.chain.from_iterable(match_iter), np.int32
        ).reshape(-1, 2)
        char_positions = np.delete(
            np.arange(lengths.sum() + len(words), dtype=np.int32), self.lasts
        )
        self.pieces = np.concatenate(
            [vocabulary.character_ids[self.points[char_positions]], matches[:, 1]]
        )
        self.ends = np.concatenate([char_positions, matches[:, 0]]) + 1
        self.starts = self.ends - vocabulary.lengths[self.pieces]
        self.scores = vocabulary.scores[self.pieces]

        self.best = np.full(len(self.text), -np.inf)
        self.best[self.firsts] = 0
        self.counts = np.zeros(len(self.text), np.int32)
        self.final = np.full(len(self.text), vocabulary.unknown, np.int32)
        self._merged = np.zeros(len(self.text), bool)
        depths = self.starts - np.repeat(self.firsts, lengths + 1)[self.starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, stop in itertools.pairwise(lengths_to_offsets(np.bincount(depths))):
            self._relax(order[start:stop], follow_merges and vocabulary.has_merges)

    def _relax(self, edges: np.ndarray, follow_merges: bool) -> None:
        """Relax edges that all start at the same offset within their words, so no two share an end position."""
        starts = self.starts[edges]
        ends = self.ends[edges]
        pieces = self.pieces[edges]
        if follow_merges:
            # Under BPE, each word prefix has exactly one final piece: the single character if no longer piece applies.
            is_valid = ~self._merged[ends]
            candidates = np.flatnonzero(is_valid & (ends - starts > 1))
            is_valid[candidates] = self.vocabulary.may_follow(
                self.final[starts[candidates]], pieces[candidates]
            )
            self._merged[ends[is_valid]] = True
            self.scores[edges[~is_valid]] -= MERGE_PENALTY
        path_scores = self.best[starts] + self.scores[edges]
        improved = np.flatnonzero(path_scores > self.best[ends])
        starts = starts[improved]
        ends = ends[improved]
        pieces = pieces[improved]
        self.best[ends], self.final[ends], self.counts[ends] = (
            path_scores[improved],
            pieces,
            self.counts[starts] + 1,
        )

        unk_starts = starts[pieces == self.vocabulary.unknown]
        if len(unk_starts) and len(self.vocabulary.byte_ids):
            self.counts[unk_starts + 1] += np.searchsorted(
                [0x80, 0x800, 0x10000], self.points[unk_starts], "right"
            )
        elif len(unk_starts):
            self.counts[unk_starts + 1] -= (
                self.final[unk_starts] == self.vocabulary.unknown
            ) & (self.counts[unk_starts] > 0)

    def spell(self, path: Sequence[tuple[int, int]]) -> list[int]:
        """Convert (start, piece) pairs to token IDs. Unknown characters use byte fallback, or else one ID per run."""
        ids = []
        unk_id = self.vocabulary.unknown
        byte_ids = self.vocabulary.byte_ids
        for start, piece in path:
            if piece == unk_id and len(byte_ids):
                ids += byte_ids[list(self.text[start].encode())].tolist()
            elif piece != unk_id or ids[-1:] != [unk_id]:
                ids.append(piece)
        return ids

    def regrets(self) -> np.ndarray:
        """Return each edge's regret: the score lost by reaching its end through that edge instead of the best path."""
        return self.best[self.ends] - (self.best[self.starts] + self.scores)

    def best_counts(self) -> pa.Array:
        """Return the number of token IDs on each word's best path."""
        return pa.array(self.counts[self.lasts])

    def best_paths(self) -> pa.StructArray:
        """Return the token ``ids`` of each word's best path and its score ``margin`` over the second-best path."""
        vocabulary = self.vocabulary
        is_alternative = self.pieces != self.final[self.ends]
        min_regrets = np.full(len(self.text), np.inf)
        np.minimum.at(
            min_regrets, self.ends[is_alternative], self.regrets()[is_alternative]
        )

        offsets = lengths_to_offsets(self.counts[self.lasts])
        ids = np.empty(offsets[-1], np.int32)
        margins = np.full(len(self.lasts), np.inf)
        words = np.arange(len(self.lasts))
        ends = self.lasts
        while len(words):
            pieces = self.final[ends]
            stops = offsets[words] + self.counts[ends]
            ids[stops - 1], margins[words] = pieces, np.minimum(
                margins[words], min_regrets[ends]
            )
            for i in np.flatnonzero(pieces == vocabulary.unknown):
                fallback_ids = self.spell([(ends[i] - 1, vocabulary.unknown)])
                ids[stops[i] - len(fallback_ids) : stops[i]] = fallback_ids
            ends = ends - vocabulary.lengths[pieces]
            unfinished = ends > self.firsts[words]
            words, ends = words[unfinished], ends[unfinished]
        return to_struct_array(ids=to_list_array(ids, np.diff(offsets)), margin=margins)


class PathSearch:
    """Backward A* search from the end of a word.

    A path's score is the best score minus the sum of its edge regrets. Ordering partial paths by accumulated regret is
    therefore equivalent to ordering by score plus the forward score of the remaining prefix, an exact heuristic.
    """

    def __init__(self, lattice: Lattice):
        by_end = np.argsort(lattice.ends, kind="stable")
        self.lattice = lattice
        self.arrivals = lengths_to_offsets(
            np.bincount(lattice.ends, minlength=len(lattice.text))
        )
        self.pieces = lattice.pieces[by_end]
        self.starts = lattice.starts[by_end]
        self.regrets = lattice.regrets()[by_end]

    def ranked_paths(self, word_index: int) -> Iterator[tuple[float, list[int]]]:
        """Yield the regret and token IDs of every path through a word, best first. The first matches ``best_paths``."""
        word_start = int(self.lattice.firsts[word_index])
        final_pieces = self.lattice.final
        tiebreaker = itertools.count(0, -1)
        # Break ties in LIFO order, so the current path is completed before others with equal regret are expanded.
        frontier = [(0.0, next(tiebreaker), int(self.lattice.lasts[word_index]), None)]
        while frontier:
            regret, _, position, tail = heapq.heappop(frontier)
            if position == word_start:
                path = []
                while tail:
                    step, tail = tail
                    path.append(step)
                yield regret, self.lattice.spell(path)
                continue
            incoming = slice(self.arrivals[position], self.arrivals[position + 1])
            edges = zip(
                *(
                    column[incoming].tolist()
                    for column in (self.pieces, self.starts, self.regrets)
                )
            )
            best_piece = int(final_pieces[position])
            for piece, start, cost in sorted(
                edges, key=lambda edge: edge[0] == best_piece
            ):
                heapq.heappush(
                    frontier,
                    (regret + cost, next(tiebreaker), start, ((start, piece), tail)),
                )
