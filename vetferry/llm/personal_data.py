"""Detect and replace mentions of PII and other protected entities within a row, using only native expressions.

Span offsets are measured in code points, and the end offset is exclusive.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from vetferry.llm.expressions import let, prefix_scan

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class Detector:
    """A Java regex for one kind of entity, and a function that maps a match to its entity, or to null if invalid.

    `clue` is a prefilter: texts that do not contain this substring are not searched.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = lower
    clue: str = ""

    @classmethod
    def of_phrases(cls, kind: str, phrases: Sequence[str]) -> Detector:
        """Build a case-insensitive, whole-word detector for names, diagnoses or other phrases."""
        alternatives = "|".join(
            re.escape(phrase)
            for phrase in sorted(phrases, key=len, reverse=True)
            if phrase
        )
        return cls(
            kind,
            f"(?iu)(?<![{TERM_CHARACTERS}])(?:{alternatives or '(?!)'})(?![{TERM_CHARACTERS}])",
        )


def _parse_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    return let(
        regexp_replace(match, "[^0-9]", ""),
        lambda digits: when(length(digits).between(min_digits, max_digits), digits),
    )


def _parse_ip_address(match: Column) -> Column:
    return when(
        forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255), match
    )


def _parse_card_number(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def validate_luhn(digits: Column) -> Column:
        weighted_digits = transform(split(reverse(digits), ""), apply_luhn_weight)
        return when(
            aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0, digits
        )

    return let(_parse_digits(match, 13, 19), validate_luhn)


def _parse_phone_number(match: Column) -> Column:
    return _parse_digits(match, 9, 15)


# The lookbehinds and possessive quantifiers don't change the matches; they keep time linear and avoid stack overflows.
CONTACT_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _parse_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _parse_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _parse_phone_number, clue="+"),
)


def _apply_detector(text: Column, detector: Detector) -> Column:
    def build_mention(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        kind = lit(detector.kind).alias("kind")
        entity = detector.entity(match).alias("entity")
        return struct(kind, start, end.alias("end"), entity)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        valid_mentions = F.filter(
            zip_with(matches, ends, build_mention),
            lambda mention: mention["entity"].isNotNull(),
        )
        return when(size(matches) > 0, valid_mentions)

    mentions = let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)
    return coalesce(when(text.contains(detector.clue), mentions), array())


def find_mentions(
    text: Column, detectors: Sequence[Detector] = CONTACT_DETECTORS
) -> Column:
    """Return an array of `kind, start, end, entity` structs, ordered by detector and then by start offset.

    Each detector yields its leftmost non-overlapping matches, minus those that fail validation. Mentions of different
    kinds may overlap.
    """
    return concat(*(_apply_detector(text, detector) for detector in detectors))


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices the text by start and end offset.

    `substring` scans from the start of the string, which is quadratic for many spans. Fixed-width UTF-32 avoids this.
    """

    def slice_text(utf32_bytes: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
        with_bom = concat(
            lit(codecs.BOM_UTF32_BE),
            substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
        )
        return decode(with_bom, "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: body(partial(slice_text, utf32_bytes)),
    )


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Spans must be sorted by start; overlaps are merged into the first."""

    def rebuild_text(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = max_ends[index]
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    rebuilt = with_slicer(
        text,
        lambda slice_text: let(
            running_max_end(spans), lambda max_ends: rebuild_text(slice_text, max_ends)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
