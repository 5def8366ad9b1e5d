"""Compression-based language identification (Benedetto, Caglioti and Loreto, Physical Review Letters 2002).

Each language has a zstandard raw-content dictionary of sample text. A document is compressed with each dictionary
and assigned the language with the smallest output. The prediction is rejected if the runner-up is nearly as small,
which happens with mixed-language text, unknown scripts and texts of only a word or two.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
)

from vetferry.llm.batches import broadcast, slice_by_bytes
from vetferry.llm.corpus import sample_distinct
from vetferry.llm.expressions import to_valid_text

UNDETERMINED = "und"

# Compress in independent blocks, since a long text would otherwise act as its own dictionary.
BLOCK_BYTES = 4096

_TO_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase, map whitespace to spaces, and strip digits and punctuation, which carry little language signal."""
    return [
        text.translate(_TO_SPACES, _IGNORED_BYTES)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content dictionary for each language, and the compression level to use."""

    dictionaries: dict[str, bytes]
    level: int = 5

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=BLOCK_BYTES,
            dict_size=max(map(len, self.dictionaries.values())),
            min_match=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def encoded_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed bytes per text and language. A one-language model adds an empty-dictionary baseline."""
        contents = [*self.dictionaries.values(), b""][: max(2, len(self.dictionaries))]
        normalized = [b" " + text + b" " for text in _normalize_texts(texts)]
        blocks = [
            [
                text[offset : offset + BLOCK_BYTES]
                for offset in range(0, len(text), BLOCK_BYTES)
            ]
            for text in normalized
        ]
        compressors = map(self._compressor, contents)
        return np.array(
            [
                [
                    sum(map(len, map(compressor.compress, text_blocks)))
                    for text_blocks in blocks
                ]
                for compressor in compressors
            ]
        ).T

    def judge(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.dictionaries)
        if is_scorable.any():
            sizes = self.encoded_sizes(texts.filter(is_scorable))
            language_sizes = sizes[:, : len(self.dictionaries)]
            languages[is_scorable] = np.array(list(self.dictionaries), object)[
                language_sizes.argmin(axis=1)
            ]
            margins[is_scorable] = (
                1 - language_sizes.min(axis=1) / np.sort(sizes, axis=1)[:, 1]
            )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(margins),
            pa.array(~is_scorable | (margins < min_margin)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def train_language_identifier(
    labelled: DataFrame, sample_documents: int = 500, dictionary_chars: int = 2**18
) -> LanguageModel:
    """Build a dictionary for each non-null `lang` from the `text` of up to `sample_documents` of its documents.

    Each sampled document contributes an equal share of `dictionary_chars`, starting at an offset derived from its hash.
    Texts are deduplicated, and those with no letters are skipped. More than 1,000 languages raises an error.
    """
    examples = labelled.select(
        col("lang").cast("string"), to_valid_text().alias("text")
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    chars_per_doc = ceil(
        dictionary_chars / count("*").over(Window.partitionBy("lang"))
    ).cast("int")
    start = (
        pmod(F.hash("text"), greatest(length("text") - col("share") + 1, lit(1))) + 1
    )
    sample = sample_distinct(examples, sample_documents, per="lang").withColumn(
        "share", chars_per_doc
    )
    passages = array_join(
        sort_array(collect_list(substring("text", start, col("share")))), " "
    )
    contents = sorted(sample.groupBy("lang").agg(passages).collect())
    return LanguageModel(
        {
            language: _normalize_texts(pa.array([f" {text} "]))[0]
            for language, text in contents
        }
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.005
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, based only on each row's full `text`.

    `score` is the margin: the fraction of bytes the best language saves over the runner-up. Below `min_margin` the
    document is `rejected` but keeps its prediction; ties go to the first language in the model. If the text is null or
    has no letters, or the model has no languages, the row is rejected as `und` with score 0. All rows are preserved,
    including duplicates, as are all columns except existing ones with these three names, which are overwritten.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.judge(texts[chunk], min_margin)
                for chunk in slice_by_bytes(texts)
            ]
        )

    prediction = predict_language(to_valid_text())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )
