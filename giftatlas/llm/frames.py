"""Store texts as seekable compressed frames.

A text's UTF-8 bytes are split into fixed-size chunks, and each chunk is compressed as an independent zstandard frame.
A seek table stores the cumulative number of units and code points started by the end of each frame. Seeking to a
position therefore decompresses only one frame, and the others can be rearranged while still compressed. Any sequence
of frames concatenates to a valid ``.zst`` stream.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    concat,
    element_at,
    greatest,
    least,
    lit,
    size,
    when,
)

from giftatlas.llm.batches import map_text_batches

Frames = Sequence[bytes]

# Returns a boolean mask of the bytes that start a unit. It may only depend on each byte and the preceding one.
UnitCounter = Callable[[np.ndarray], np.ndarray]

FRAMES_TYPE = pa.list_(pa.binary())
FRAMED_TEXT_TYPE = pa.struct(
    {
        "frames": FRAMES_TYPE,
        "units": pa.list_(pa.int64()),
        "chars": pa.list_(pa.int64()),
    }
)
DECODED_FRAMES_TYPE = pa.struct(
    {"pieces": FRAMES_TYPE, "chars_left": pa.list_(pa.int64())}
)

DECOMPRESS_BATCH_ROWS = 256


def characters(data: np.ndarray) -> np.ndarray:
    """Return a mask of unit starts, treating each code point as a unit."""
    return data & 0xC0 != 0x80


def letter_runs(data: np.ndarray) -> np.ndarray:
    """Return a mask of unit starts, treating each run of ASCII letters and each other code point as a unit."""
    is_start = characters(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return is_start


def lines(data: np.ndarray) -> np.ndarray:
    """Return a mask of unit starts, treating each line, including its line feed, as a unit."""
    is_start = np.ones(len(data), bool)
    is_start[1:] = data[:-1] == ord("\n")
    return is_start


class FrameCodec:
    """Executor-side operations on the frames of a single text. Methods decompress one frame at a time."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor().compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def sha256(self, frames: Frames) -> str:
        digest = hashlib.sha256()
        for frame in frames:
            digest.update(self.decompress(frame))
        return digest.hexdigest()

    def find(self, frames: Frames, patterns: Sequence[bytes]) -> list[int]:
        """Return the byte offset of each pattern's first match after the previous one. Matches may span frames."""
        offsets, window, start = [], b"", 0
        for frame in frames:
            window += self.decompress(frame)
            while (index := window.find(pattern := patterns[len(offsets)])) >= 0:
                offsets.append(start + index)
                if len(offsets) == len(patterns):
                    return offsets
                window = window[index + len(pattern) :]
                start = start + index + len(pattern)
            consumed = max(len(window) - len(pattern) + 1, 0)
            window = window[consumed:]
            start = start + consumed
        raise ValueError(f"the frames lack {patterns[len(offsets)]!r}")

    def between(self, frames: Frames, start: int, stop: float) -> Iterator[bytes]:
        """Yield the frames for a byte range. Only frames that partially overlap the range are decompressed."""
        offsets = itertools.accumulate(
            map(zstandard.frame_content_size, frames), initial=0
        )
        for frame, (begin, end) in zip(frames, itertools.pairwise(offsets)):
            if start <= begin and end <= stop:
                yield frame
            elif max(start, begin) < min(stop, end):
                yield self.compress(
                    self.decompress(frame)[
                        max(start, begin) - begin : min(stop, end) - begin
                    ]
                )


def map_frames(
    func: Callable, result_type: str, arrow_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to a ``FrameCodec`` and each row's values. Returns null where the first column is null."""

    def map_batch(*batch: pa.Array) -> pa.Array:
        codec = FrameCodec()
        rows = zip(*(column.to_pylist() for column in batch))
        return pa.array(
            [None if row[0] is None else func(codec, *row) for row in rows], arrow_type
        )

    return arrow_udf(map_batch, result_type)(*columns)


def frames_sha256(frames: Column | str) -> Column:
    """Return the hex SHA-256 of the decompressed frames without materializing the full text."""
    return map_frames(FrameCodec.sha256, "string", pa.string(), frames)


def decompress_frames(frames: Column | str) -> Column:
    """Decompress an array of frames into a string. Returns null for null input."""

    def decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decompress = FrameCodec().decompress
        for batch in batches:
            for start in range(0, len(batch), DECOMPRESS_BATCH_ROWS):
                rows = batch[start : start + DECOMPRESS_BATCH_ROWS].to_pylist()
                yield pa.array(
                    [
                        None if row is None else b"".join(map(decompress, row))
                        for row in rows
                    ],
                    pa.string(),
                )

    return arrow_udf(decompress_batches, "string")(frames)


def unit_count(framed: Column) -> Column:
    return element_at(framed["units"], -1)


@dataclass(frozen=True)
class FrameFormat:
    """Frame layout: ``frame_bytes`` uncompressed bytes per frame, with a seek table indexed by ``unit``."""

    unit: UnitCounter = letter_runs
    frame_bytes: int = 16 * 1024

    def __post_init__(self):
        if self.frame_bytes < 1:
            raise ValueError(f"frame_bytes must be at least 1, got {self.frame_bytes}")

    def _framed(self, codec: FrameCodec, text: bytes) -> tuple:
        if not text:
            return [codec.compress(text)], [0], [0]
        starts = range(0, len(text), self.frame_bytes)
        data = np.frombuffer(text, np.uint8)
        counts = (
            np.add.reduceat(unit(data), starts, dtype=np.int64).cumsum()
            for unit in (self.unit, characters)
        )
        return [
            codec.compress(text[start : start + self.frame_bytes]) for start in starts
        ], *counts

    def compress(self, text: Column | str) -> Column:
        """Compress text to ``frames`` and a seek table (``units``, ``chars``). Null or empty text is one empty frame."""

        def compress_batch(texts: pa.Array) -> pa.Array:
            codec = FrameCodec()
            return pa.array(
                [
                    self._framed(codec, text)
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ],
                FRAMED_TEXT_TYPE,
            )

        return map_text_batches(
            compress_batch,
            "frames array<binary>, units array<long>, chars array<long>",
            text,
        )

    def _seek(
        self, codec: FrameCodec, frame: bytes, units_left: int
    ) -> tuple[bytes, int, int]:
        """Return a frame's text, the byte offset of its last ``units_left`` units, and the code points left from there.

        Units are counted from the end, so this also works for a frame that starts in the middle of a unit.
        """
        text = codec.decompress(frame)
        data = np.frombuffer(text, np.uint8)
        offset = (
            np.flatnonzero(self.unit(data))[-units_left] if units_left else len(text)
        )
        return text, offset, np.count_nonzero(characters(data[offset:]))

    def _opened(
        self,
        codec: FrameCodec,
        first: bytes,
        first_units_left: int,
        second: bytes | None,
        second_units_left: int,
    ) -> tuple:
        """Split the boundary frames at the two split points. If ``second`` is None, both points are in ``first``."""
        first_text, low, low_chars = self._seek(codec, first, first_units_left)
        second_text, high, high_chars = self._seek(
            codec, second or first, second_units_left
        )
        middle = (
            (first_text[low:], second_text[:high])
            if second
            else (first_text[low:high], b"")
        )
        pieces = [
            codec.compress(piece) if piece else None
            for piece in (first_text[:low], *middle, second_text[high:])
        ]
        return pieces, [low_chars, high_chars]

    def cut(self, framed: Column, low: Column, high: Column) -> dict[str, Column]:
        """Split a framed text at unit offsets ``low`` and ``high``. All outputs are null for null input.

        Returns the frames of ``prefix``, ``middle`` and ``suffix``, plus ``prefix_chars`` and ``middle_chars``. The
        seek table lookup runs in Spark, so only the one or two boundary frames are sent to Python.
        """
        frames, units, chars = (framed[name] for name in FRAMED_TEXT_TYPE.names)

        def find_frame_index(offset: Column) -> Column:
            return least(
                size(F.filter(units, lambda cumulative: cumulative <= offset)),
                size(units) - 1,
            )

        def slice_frames(start: Column, stop: Column) -> Column:
            return F.slice(frames, start + 1, greatest(stop - start, lit(0)))

        first = find_frame_index(low)
        second = find_frame_index(high)
        split_args = (
            frames[first],
            units[first] - low,
            when(second > first, frames[second]),
            units[second] - high,
        )
        split = map_frames(
            self._opened,
            "pieces array<binary>, chars_left array<long>",
            DECODED_FRAMES_TYPE,
            *split_args,
        )
        pieces = [array_compact(array(split["pieces"][i])) for i in range(4)]
        prefix_chars = chars[first] - split["chars_left"][0]
        return {
            "prefix": concat(slice_frames(lit(0), first), pieces[0]),
            "middle": concat(pieces[1], slice_frames(first + 1, second), pieces[2]),
            "suffix": concat(pieces[3], slice_frames(second + 1, size(frames))),
            "prefix_chars": prefix_chars,
            "middle_chars": chars[second] - split["chars_left"][1] - prefix_chars,
        }
