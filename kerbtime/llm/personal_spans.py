"""Detect and mask PII spans within a text using built-in Spark functions.

A span has a `start` and an exclusive `end` in code points, and a `kind`. Runtime is linear in the
length of the text: the patterns do not backtrack over long runs, and no span rescans the text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    concat,
    concat_ws,
    create_map,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from kerbtime.llm.expressions import let, prefix_scan

# The lookbehinds and possessive quantifiers only speed up the search; they do not affect matches.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Replacement text for each kind of span. Spans with the same start are sorted in this order.
MASKS = {
    "email": "<EMAIL>",
    "ip": "<IP>",
    "card": "<CARD>",
    "phone": "<PHONE>",
    "removed": "",
    "name": "<NAME>",
    "number": "<NUMBER>",
    "term": "<TERM>",
}
SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, idx: Column) -> Column:
        return when(idx % 2 == 0, digit).otherwise(
            digit * 2 - (digit > 4).cast("int") * 9
        )

    terms = transform(split(reverse(digits), "").cast("array<int>"), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return when(
            F.length(extract_digits(match)).between(12, 19),
            _passes_luhn(extract_digits(match)),
        )
    if kind == "phone":
        return F.length(extract_digits(match)).between(9, 15)
    return lit(True)


def spans_if(condition: Column, spans: Column) -> Column:
    """Return `spans` if the condition is true, otherwise an empty array."""
    return when(condition, spans).otherwise(array().cast(SPANS_TYPE))


def find_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches, dropping any with a null kind."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            matches,
            F.slice(
                prefix_scan(segment_lengths, lambda acc, length: acc + length),
                2,
                size(matches),
            ),
            lambda match, end: struct(end - F.length(match), end, classify(match)),
        )
        valid_spans = F.filter(
            spans.cast(SPANS_TYPE), lambda span: span.kind.isNotNull()
        )
        return spans_if(size(matches) > 0, valid_spans)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def in_order(spans: Column) -> Column:
    """Sort spans by start offset, then by the order of their kind in `MASKS`."""
    kinds = lit(list(MASKS))
    keyed_spans = transform(
        spans,
        lambda span: struct(
            span.start, array_position(kinds, span.kind), span.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def find_entity_spans(text: Column) -> Column:
    """Find email addresses, IP addresses, card numbers and phone numbers. Spans may overlap."""

    def find_by_kind(kind: str) -> Column:
        return find_spans(
            text, PII_PATTERNS[kind], lambda match: when(_is_valid(kind, match), kind)
        )

    return spans_if(
        text.rlike("[0-9@]"), in_order(concat(*map(find_by_kind, PII_PATTERNS)))
    )


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so `slice_code_points` can slice it without scanning."""
    return encode(text, "UTF-32")


def slice_code_points(points: Column, start: Column, end: Column) -> Column:
    """Decode the characters in [`start`, `end`) from the output of `to_code_points`."""
    byte_order_mark = lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))
    byte_slice = substring(points, 4 * start + 1, 4 * (end - start))
    return decode(concat(byte_order_mark, byte_slice), "UTF-32")


def running_max_end(spans: Column) -> Column:
    """Return the maximum `end` preceding each sorted span, followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda max_end, end: greatest(max_end, end))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with their masks, merging overlapping spans under the first mask."""
    masks = create_map(*(lit(item) for pair in MASKS.items() for item in pair))

    def build_masked_text(bindings: Column) -> Column:
        points = bindings["points"]
        max_ends = bindings["covered"]
        segments = transform(
            spans,
            lambda span, idx: when(
                span.start >= max_ends[idx],
                concat(
                    slice_code_points(points, max_ends[idx], span.start),
                    masks[span.kind],
                ),
            ),
        )
        return concat_ws(
            "",
            segments,
            slice_code_points(points, element_at(max_ends, -1), F.length(text)),
        )

    fields = to_code_points(text).alias("points"), running_max_end(spans).alias(
        "covered"
    )
    return let(struct(*fields), build_masked_text)
