"""Test documents and text helpers. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import data_folder

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo ku ha".split(),
    "bb": "str eng sch ört ung ßen lich dra zw pf".split(),
    "cc": "бо ли ра ст ве ны ко да же шу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  padded   with  spaces  ",
    "ÉCOLE École İstanbul ΟΔΟΣ Straße",
    "no\u00a0break\u2003and\u2028other\x85spaces\x1c",
    "e\u0301 \u0301alone J\u030c 🐕‍🦺 𠮷 日本語のテキスト",
    "nul\x00inside \ufeffmark \N{LOWER ONE EIGHTH BLOCK}marker <|endoftext|> it's",
    "12 345 !!! ...",
    "x" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate synthetic words, grouped into sentences of up to ten words."""
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(
        f"{data_folder(scale)}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_clashing_columns(df, *column_names: str):
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in column_names))
