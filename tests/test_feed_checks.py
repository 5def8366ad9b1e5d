"""Tests for invoice number and date checks, using synthetic and deliberately malformed data."""

from __future__ import annotations

import random
from itertools import pairwise

from tests.support import row_multiset
from vetferry.quality.feed_rules import find_number_gaps
from vetferry.quality.repairs import suggest_dates

INVOICES_SCHEMA = (
    "source STRING, clinic_id STRING, invoice_id STRING, invoice_date STRING"
)


def test_gaps_match_brute_force_within_and_across_bitmap_words(frame, either_size):
    full_word_numbers = [*range(64, 192), *range(256, 320)]
    boundary_numbers = [0, 62, 321, 383, 384, 447, 449, 10**18 - 1]
    numbers = sorted(
        {
            *full_word_numbers,
            *boundary_numbers,
            *random.Random(0).sample(range(500, 1500), 700),
        }
    )
    invoice_ids = [f"A-{n:05}/9" for n in numbers * 2] + ["A-", "A-" + "7" * 19, "a-5"]

    gaps_df = find_number_gaps(
        frame(
            [("s", "north", invoice_id, None) for invoice_id in invoice_ids],
            INVOICES_SCHEMA,
        )
    )
    assert row_multiset(gaps_df) == row_multiset(
        ("s", "north", "A-", a + 1, b - 1, b - a - 1)
        for a, b in pairwise(numbers)
        if b - a > 1
    )


def test_ambiguous_dates_use_format_inferred_per_clinic(frame, either_size):
    expected = [
        ("east", "25/04/2021", "day_first", "2021-04-25"),
        ("east", "03/04/2021", "day_first", "2021-04-03"),
        ("west", "04/25/2021", "month_first", "2021-04-25"),
        ("west", "03/04/2021", "month_first", "2021-03-04"),
        ("both", "25.4.2021", "day_first", "2021-04-25"),
        ("both", "04/25/2021", "month_first", "2021-04-25"),
        ("both", "03/04/2021", "ambiguous", None),
        ("none", "03/04/2021", "ambiguous", None),
        ("none", "04/04/2021", "day_first", "2021-04-04"),
        ("none", " 2022-6-3 ", "year_first", "2022-06-03"),
        ("none", "2023-04-11 00:00:00", "year_first", "2023-04-11"),
        *(
            ("none", raw_date, "unreadable", None)
            for raw_date in ("2021-02-30", "0000-00-00", "1/2/21", "n/a", "")
        ),
    ]
    clinic_dates = [row[:2] for row in expected] + [
        ("none", "2021-01-01"),
        ("none", None),
    ]
    suggestions_df = suggest_dates(
        frame(
            [("s", clinic, "i", raw_date) for clinic, raw_date in clinic_dates],
            INVOICES_SCHEMA,
        )
    )
    assert row_multiset(suggestions_df.drop("source", "invoice_id")) == row_multiset(
        expected
    )
