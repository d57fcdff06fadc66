"""PII detection and redaction, implemented as Spark SQL expressions with no shuffle.

A regex finds candidate spans, a validator filters them, and context words adjust their confidence scores. The patterns
use possessive quantifiers and start only where a match is possible, so long runs of digits or letters are scanned in
linear time without overflowing the stack.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from giftatlas.llm.arrays import characters, bind_once, prefix_scan, encode_utf32
from giftatlas.llm.rows import pack_columns, unpack_columns

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2
OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Context words that suggest a nearby number is a false positive.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)
PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "fax",
    "call",
    "telefon",
    "téléphone",
    "teléfono",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _to_base36_values(chars: Column) -> Column:
    """Convert a string to an array of integers, mapping digits to 0-9 and letters to 10-35."""
    return transform(split(chars, ""), lambda char: conv(char, 36, 10).cast("int"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, value: acc + value)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of 10."""
    weighted = transform(
        _to_base36_values(reverse(digits)), lambda digit, i: digit * (1 + i % 2)
    )
    return (
        _array_sum(
            transform(
                weighted, lambda value: when(value > 9, value - 9).otherwise(value)
            )
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, the number modulo 97 is 1."""

    def update_remainder(acc: Column, value: Column) -> Column:
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    return (
        aggregate(
            _to_base36_values(regexp_replace(account, "^(.{4})(.*)", "$2$1")),
            lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_iban(value: Column) -> Column:
    account = replace(value, lit(" "))
    return length(account).between(15, 34) & passes_mod_97(account)


def _is_routing_number(value: Column) -> Column:
    return (
        _array_sum(
            transform(
                _to_base36_values(value), lambda digit, i: digit * lit([3, 7, 1])[i % 3]
            )
        )
        % 10
        == 0
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit(":(?=:)"))
    return when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``pattern`` runs only on texts that contain the ``cue`` substring."""

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    is_valid: Callable[[Column], Column] = isnotnull
    cue: str = ""


EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    cue="@",
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    0.7,
    ("ip", "host", "server", "address", "client", "login"),
    lambda value: value.rlike(rf"^{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}$"),
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    0.8,
    (
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    _is_card,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.7,
    PHONE_CONTEXT_WORDS,
    lambda value: length(_extract_digits(value)).between(10, 15),
    "+",
)
IBAN = Recognizer(
    "iban",
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,4}){1,6})\b",
    0.9,
    ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    _is_iban,
)
IPV6 = Recognizer(
    "ipv6",
    r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    0.7,
    IP.context,
    _is_ipv6,
    cue=":",
)

# These formats also match many non-PII numbers, so they need a context word to reach the default score threshold.
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.4,
    ("ssn", "social security", "taxpayer"),
    lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    "-",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![\w+.-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    0.3,
    PHONE_CONTEXT_WORDS,
)
ROUTING_NUMBER = Recognizer(
    "routing",
    r"[0-9](?<!\w.)[0-9]{8}(?!\w)",
    0.3,
    ("routing", "aba", "rtn"),
    _is_routing_number,
)

BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (*BASE_RECOGNIZERS, IBAN, IPV6, SSN, LOCAL_PHONE, ROUTING_NUMBER)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b({'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return least(F.round(score, 2), lit(1.0))


def _find_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return spans for the leftmost matches that pass validation, deriving offsets from match and gap lengths."""

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "start": end - length(matches[i]),
                "rank": lit(rank),
                "end": end,
                "kind": lit(recognizer.kind),
                "score": _score_match(recognizer, gaps[i], gaps[i + 1]),
            }
            return when(
                recognizer.is_valid(matches[i]),
                struct(*(fields[name].alias(name) for name in fields)),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return array_compact(
            transform(prefix_scan(segment_lengths, operator.add), build_span)
        )

    def locate_matches(matches: Column) -> Column:
        parts = struct(
            matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
        )
        return when(array_size(matches) > 0, bind_once(parts, build_spans))

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.contains(recognizer.cue), bind_once(matches, locate_matches))


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``) structs, sorted by start, then recognizer order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap.
    """
    spans_by_kind = array(
        *(
            _find_valid_matches(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    spans = F.filter(
        sort_array(flatten(array_compact(spans_by_kind))),
        lambda span: span["score"] >= min_score,
    )
    output_fields = "kind", "start", "end", "score"
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in output_fields))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans are merged and use the first span's tag."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def text_before_span(i: Column, stop: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            return characters(utf32, start, stop - start)

        def render_span(span: Column, i: Column) -> Column:
            overlaps = span["start"] < get(max_ends, i - 1)
            tag = format_string("<%s>", upper(span["kind"]))
            return when(overlaps, "").otherwise(
                concat(text_before_span(i, span["start"]), tag)
            )

        return concat(
            array_join(transform(spans, render_span), ""),
            text_before_span(array_size(spans), length(text)),
        )

    redacted = bind_once(
        encode_utf32(text),
        lambda utf32: bind_once(
            prefix_scan(spans["end"], greatest), lambda ends: replace_spans(utf32, ends)
        ),
    )
    return when(array_size(spans) > 0, redacted).otherwise(text)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column (see ``detect_pii_spans``) and a ``redacted`` text column.

    Rows are processed independently and without truncation. Null or empty text has no spans and is returned unchanged.
    At the default ``min_score``, negative context never suppresses a validated email, IP address, card number or
    international phone number. Empty input produces empty output.
    """
    text = col("row")[text_column]
    packed_df = pack_columns(
        documents, spans=detect_pii_spans(col(text_column), recognizers, min_score)
    )
    return unpack_columns(
        packed_df, {"spans": col("spans"), "redacted": redact(text, col("spans"))}
    )
