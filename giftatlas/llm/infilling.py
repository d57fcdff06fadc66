"""Build fill-in-the-middle (FIM) examples: move a text's middle to the end so a left-to-right model learns to infill.

Based on Bavarian et al., "Efficient training of language models to fill in the middle" (2022). The corpus is stored
once as seekable frames. For each seed, at most two frames per text are decompressed; the rest are reordered as is.
"""

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    sha2,
    when,
)

from giftatlas.llm.frames import (
    FRAMES_TYPE,
    FrameCodec,
    Frames,
    FrameFormat,
    map_frames,
    unit_count,
)
from giftatlas.llm.rows import pack_columns, unpack_columns

PARTS = ("prefix", "middle", "suffix")
PLAIN_FORMAT = "plain"

# Order of the parts in each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


def _has_ambiguous_sentinels(sentinels: list[str]) -> bool:
    """Return whether a sentinel contains or can overlap a sentinel, which could cause false matches in the output."""
    has_substring = any(
        sentinel in other for sentinel, other in itertools.permutations(sentinels, 2)
    )
    suffixes = (
        sentinel[start:] for sentinel in sentinels for start in range(1, len(sentinel))
    )
    return has_substring or any(
        other.startswith(suffix) for suffix in suffixes for other in sentinels
    )


@dataclass(frozen=True)
class FillInMiddle:
    """FIM transform applied to ``percent`` of the texts, of which ``spm_percent`` use the suffix-first (SPM) format.

    Each part is preceded by its sentinel. Split points fall on the unit boundaries of ``framing`` and are sampled
    deterministically from the ``seed`` and the document ID.
    """

    percent: int = 50
    spm_percent: int = 50
    seed: int = 0
    sentinels: Mapping[str, str] = field(
        default_factory=lambda: {"prefix": "<P>", "middle": "<M>", "suffix": "<S>"}
    )
    framing: FrameFormat = FrameFormat()

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        if set(self.sentinels) != set(PARTS) or _has_ambiguous_sentinels(
            list(self.sentinels.values())
        ):
            raise ValueError(
                f"need a sentinel for each of {PARTS}, and none may overlap another: {self.sentinels}"
            )

    def compress(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Replace the text column with ``framed`` and ``has_sentinel``. The result is reusable across seeds and rates."""
        text = col(text_column)
        has_sentinel = array_contains(
            array(*map(text.contains, self.sentinels.values())), True
        ).eqNullSafe(True)
        new_columns = {
            "framed": self.framing.compress(text),
            "has_sentinel": has_sentinel,
        }
        return documents.withColumns(new_columns).drop(text_column)

    def _draws(self, document_id: Column) -> Column:
        """Return four pseudorandom 32-bit integers from the first 16 bytes of the SHA-256 of ``<seed>:<id>``."""
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), document_id.cast("string")), 256
        )
        return array(
            *(
                conv(digest.substr(start, 8), 16, 10).cast("long")
                for start in (1, 9, 17, 25)
            )
        )

    def rearrange(
        self, compressed_df: DataFrame, *, id_column: str = "doc_id"
    ) -> DataFrame:
        """Build FIM examples from the result of ``compress``. Decode ``output`` with ``frames.decompress_frames``.

        Also adds ``n_units``, ``form`` (``psm``, ``spm`` or ``plain``), and the code point counts ``prefix_chars`` and
        ``middle_chars``, which are null for plain texts.

        Texts that are empty or contain a sentinel stay plain. Null texts and null IDs are treated as empty strings.
        Equal split points produce an empty middle. Duplicate rows get identical results, long texts are not chunked
        before splitting, and empty input produces empty output.
        """
        framed = col("framed")
        units = col("units")
        draws = col("draws")
        df = pack_columns(
            compressed_df,
            framed=framed,
            units=unit_count(framed),
            draws=self._draws(col(id_column)),
        )
        is_plain = (
            (units == 0) | col("row.has_sentinel") | (draws[2] % 100 >= self.percent)
        )
        split_points = [draws[i] % (units + 1) for i in (0, 1)]
        form = (
            when(is_plain, PLAIN_FORMAT)
            .when(draws[3] % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        df = df.withColumns(
            {"form": form, "low": least(*split_points), "high": greatest(*split_points)}
        )

        form = col("form")
        df = df.withColumns(
            self.framing.cut(
                when(form != PLAIN_FORMAT, framed), col("low"), col("high")
            )
        )
        sentinel_frames = {
            part: array(lit(FrameCodec().compress(token.encode())))
            for part, token in self.sentinels.items()
        }
        outputs = (
            when(
                form == name,
                concat(*(concat(sentinel_frames[part], part) for part in order)),
            )
            for name, order in FIM_FORMATS.items()
        )
        result_columns = {
            "n_units": units,
            "form": form,
            "prefix_chars": col("prefix_chars"),
            "middle_chars": col("middle_chars"),
            "output": coalesce(*outputs, framed["frames"]),
        }
        return unpack_columns(df, result_columns).drop("framed", "has_sentinel")

    def _restored(self, codec: FrameCodec, output: Frames, form: str) -> Frames:
        if form == PLAIN_FORMAT:
            return output
        sentinels = [self.sentinels[part].encode() for part in FIM_FORMATS[form]]
        offsets = codec.find(output, sentinels)
        starts = (
            offset + len(sentinel) for offset, sentinel in zip(offsets, sentinels)
        )
        spans = dict(zip(FIM_FORMATS[form], zip(starts, [*offsets[1:], math.inf])))
        return [
            frame for part in PARTS for frame in codec.between(output, *spans[part])
        ]

    def restore(self, output: Column | str, form: Column | str) -> Column:
        """Reconstruct the frames of the original text using only ``form`` and the sentinels in ``output``."""
        return map_frames(self._restored, "array<binary>", FRAMES_TYPE, output, form)
