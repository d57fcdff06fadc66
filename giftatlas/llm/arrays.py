"""Array and string column expressions that run in near-linear time in the input length."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    decode,
    encode,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. A direct reference in a lambda is re-evaluated per element."""
    return transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes (Hillis-Steele algorithm)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(levels, array, scan_step)

    return bind_once(values, scan)


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 for random access with ``characters``. ``substr`` on a string scans from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def characters(utf32: Column, start: Column, length: Column | int) -> Column:
    """Decode up to ``length`` code points of UTF-32 encoded text, from the zero-based offset ``start``."""
    # Prepend a byte order mark so that the decoder does not strip a U+FEFF at the start of the slice.
    return decode(
        concat(lit(codecs.BOM_UTF32_BE), utf32.substr(4 * start + 1, lit(4 * length))),
        "UTF-32",
    )
