"""Jobs that run each corpus operator with its production settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from vetferry.llm.corpus import read_table, table_path
from vetferry.llm.embedding_dedup import find_near_duplicate_vectors
from vetferry.llm.exact_dedup import find_duplicate_groups_in_files
from vetferry.llm.expressions import in_fold
from vetferry.llm.language import identify_languages, train_language_identifier
from vetferry.llm.lm_scoring import score_documents
from vetferry.llm.packing import pack_documents
from vetferry.llm.personal_data import CONTACT_DETECTORS
from vetferry.llm.quality import train_quality_model, score_quality
from vetferry.llm.sanitising import GENERALISED, REMOVED, sanitise
from vetferry.llm.simhash import find_near_duplicate_groups
from vetferry.llm.tokenizing import JsonTokenizer, RankTokenizer, tokenizer_file
from vetferry.llm.unigram import UnigramModel, encode_documents, read_pieces
from vetferry.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)

END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents", "doc_id")


def with_predicted_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language, training on 75% of the labelled ones. The remaining fold is `held_out`."""
    held_out = in_fold("doc_id", 2, 4)
    return identify_languages(
        documents, train_language_identifier(documents.filter(~held_out))
    ).withColumn("held_out", held_out)


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and add a CRC-32 checksum of each piece's token IDs."""
    tokenizer = JsonTokenizer(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(documents, tokenizer, END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on heuristics, without labelled data."""
    documents = _read_documents(spark, corpus_dir)
    return score_quality(documents, train_quality_model(documents)).select(
        "doc_id", "score", "kept"
    )


def sentencepiece_ids(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece IDs, then decode them to verify a lossless round trip."""
    model = UnigramModel(
        *read_pieces(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    )
    encoded = encode_documents(_read_documents(spark, corpus_dir), model, verify=True)
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "n_byte_pieces", "round_trip"
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the spans of each document's contact details and of terms that could re-identify them after masking."""
    contact_kinds = [detector.kind for detector in CONTACT_DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(_read_documents(spark, corpus_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in contact_kinds
        ),
        sha2(format_spans(contact_kinds), 256).alias("base_sha256"),
        format_spans([*contact_kinds, GENERALISED, REMOVED]).alias("spans"),
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in (GENERALISED, REMOVED)
        ),
        sha2(coalesce("text", lit("")), 256).alias("sanitised_sha256"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify each document's language by the dictionary that compresses it best, rejecting low-margin predictions."""
    return with_predicted_languages(_read_documents(spark, corpus_dir)).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.9 and keep the first of each group."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings", "vec_id"), threshold=0.9
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train an attention model on six of seven folds and return the log probability of every document."""
    tokenizer = RankTokenizer(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return score_documents(
        _read_documents(spark, corpus_dir), in_fold("doc_id", 2, 7), tokenizer
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find exact duplicates with a streaming query and mark the largest ID in each group as kept."""
    groups = find_duplicate_groups_in_files(spark, table_path(corpus_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents into connected components of SimHash fingerprints within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token training sequences and return each piece's placement."""
    return pack_with_checksums(_read_documents(spark, corpus_dir), tokenizer_dir).drop(
        "ids"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked by rule, falling back to boosted trees when no rule matches.

    The model is trained on 80% of the URLs, labelled by whether the host contains a blocklisted word.
    """
    pages = spark.read.parquet(table_path(corpus_dir, "pages")).select("page_id", "url")
    held_out = in_fold("page_id", 2, 5)
    model = train_url_model(pages, label_by_host_words(pages.filter(~held_out)))
    classified = classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        held_out.alias("held_out"),
    )
