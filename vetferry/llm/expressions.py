"""Native column expressions for strings and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)


def to_valid_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. `translate` is slow, so it is used only for text with non-ASCII characters."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def in_fold(id_column: str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ID as a string, modulo `num_folds`, equals `fold`. A null ID is in no fold."""
    return (crc32(col(id_column).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of an array of non-negative integers with an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return let(values.cast("array<int>"), scan)
