"""Column expressions that detect, locate and mask identifiers in text, without leaving the JVM.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, end-exclusive.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes over the array."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values.cast("array<int>"), scan)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return regex matches in order, with ``value``, ``start``, ``end`` and the gaps ``before`` and ``after``.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            fields = {"value": values[i], "start": end - length(values[i]), "end": end}
            fields |= {"before": gaps[i], "after": gaps[i + 1]}
            return struct(*(value.alias(name) for name, value in fields.items()))

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_match)

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: add_offsets(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class PiiFormat:
    """A kind of PII that is detected by a regex and a validator.

    Attributes:
        pattern: The regex. Quantifiers are possessive wherever that does not affect the matches, so that
            a long run of letters or digits neither overflows the stack nor takes quadratic time.
        is_valid: Validates a match. Invalid matches are dropped without retrying a shorter match.
        needs: A substring that every match contains, used as a cheap prefilter.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    needs: str = ""

    def spans(self, text: Column) -> Column:
        """Return the spans of the valid matches in ``text``, ordered by start."""
        matches = find_matches_with_offsets(
            when(text.contains(self.needs), text).otherwise(""), self.pattern
        )
        valid_matches = F.filter(matches, lambda match: self.is_valid(match["value"]))
        return transform(
            valid_matches,
            lambda match: struct(lit(self.kind), match["start"], match["end"]),
        ).cast(SPANS_TYPE)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        needs="@",
    ),
    PiiFormat("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        needs="+",
    ),
)


def find_format_spans(text: Column) -> Column:
    """Return spans for all `PII_FORMATS`, ordered by kind and start. Spans of different kinds may overlap."""
    spans = concat(*(pii_format.spans(text) for pii_format in PII_FORMATS))
    return when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(SPANS_TYPE))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, merging overlapping spans."""

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 uses four bytes per character, so slicing does not need to scan the preceding text.
            return decode(
                concat(
                    lit(UTF32_BOM),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_text(prev_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, mask_segment), ""), suffix)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: let(
                encode(text, "UTF-32"),
                lambda utf32_bytes: build_masked_text(
                    sorted_spans, max_ends, utf32_bytes
                ),
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return when(
        size(spans) > 0, let(sort_array(sortable_spans), mask_sorted_spans)
    ).otherwise(text)
