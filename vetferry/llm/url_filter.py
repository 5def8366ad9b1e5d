"""Classify URLs with explicit rules, falling back to gradient-boosted trees on lexical features.

The features follow Ma, Saul, Savage and Voelker (KDD 2009): lexical properties of the URL and host suffix statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from vetferry.llm.corpus import sample_distinct
from vetferry.llm.expressions import let, lower_ascii, to_valid_text
from vetferry.operators.joins import lookup_join
from vetferry.runtime.workspace import materialize, temporary_table

ALLOW, BLOCK = "allow", "block"

# Host name keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKLIST_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "tracker", "tracking"),
    *("spam", "warez"),
)

SUFFIX_LABELS = 3
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SUFFIX_SQL = "substring_index(site, '.', -labels) AS suffix"
_ROWS_PER_TRAINING_TASK = 25_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to a `/`, `?` or `#`, ASCII-lowercased; empty if there is no `://`."""
    return let(regexp_extract(url, _HOST_PATH_PATTERN, 1), lower_ascii)


def extract_path(url: Column) -> Column:
    return regexp_extract(url, _HOST_PATH_PATTERN, 2)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Bootstrap `url, blocked` labels from host name keywords, for use when no labelled URLs exist yet."""
    host_words = split(extract_host(to_valid_text("url")), "[^a-z]+")
    return pages.select(
        "url",
        arrays_overlap(host_words, lit(list(words)).cast("array<string>")).alias(
            "blocked"
        ),
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(text, character, lit(""))) / length(text)
        return acc - let(frequency, lambda p: p * log2(p))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "entropy": _entropy(url),
        "parameters": count_matches(
            regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
        "host_length": length(host),
        "host_labels": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "host_entropy": _entropy(host),
    }


def _parse_url(url: Column) -> list[Column]:
    site = substring_index(extract_host(url), ".", -SUFFIX_LABELS)
    return [
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        site.alias("site"),
    ]


def _compute_suffix_statistics(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Return `labels, suffix, urls, odds` per host suffix: its corpus URL count and its log odds of being blocked.

    `odds` holds three values: excluding fold 0, excluding fold 1, and over all examples. Training uses the
    out-of-fold odds, so that an example's own label does not leak into its features.
    """
    df = pages.select(*_parse_url(to_valid_text("url"))).unionByName(
        examples, allowMissingColumns=True
    )
    suffixes = df.selectExpr(
        "site", "fold", "blocked", f"explode(sequence(1, {SUFFIX_LABELS})) AS labels"
    )
    log_odds_sql = ", ".join(
        f"ln((count_if(fold <> {fold} AND blocked) + 1) / (count_if(fold <> {fold} AND NOT blocked) + 1))"
        for fold in range(3)
    )
    grouped = suffixes.groupBy("labels", expr(_SUFFIX_SQL))
    return grouped.agg(
        expr("count_if(fold IS NULL) AS urls"), expr(f"array({log_odds_sql}) AS odds")
    )


def _with_features(df: DataFrame, suffix_stats: DataFrame, fold: Column) -> DataFrame:
    """Add the `features` vector. Suffixes are joined per site rather than per URL, as some (`com`) are hot keys."""
    sites = (
        df.select("site")
        .distinct()
        .selectExpr("site", f"explode(sequence(1, {SUFFIX_LABELS})) AS labels")
    )
    sites = lookup_join(
        sites.selectExpr("*", _SUFFIX_SQL), suffix_stats, ["labels", "suffix"]
    )
    sites = sites.groupBy("site").agg(
        sort_array(collect_list(struct("labels", "urls", "odds"))).alias("known")
    )
    features = list(lexical_features(col("url"), col("host"), col("path")).values())
    for stats in (col("known")[index] for index in range(SUFFIX_LABELS)):
        features += [
            log1p(coalesce(stats["urls"], lit(0))),
            coalesce(stats["odds"][fold], lit(0)),
        ]
    vector = array_to_vector(array(*features).cast("array<double>"))
    return lookup_join(df, materialize(sites), ["site"], "inner").withColumn(
        "features", vector
    )


@dataclass(frozen=True)
class UrlModel:
    """The fitted GBT model (None if there was no training data) and the suffix statistics used in its features."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame


def train_url_model(
    pages: DataFrame,
    labelled: DataFrame,
    sample_urls: int = 100_000,
    trees: int = 16,
    depth: int = 3,
) -> UrlModel:
    """Train a GBT classifier on up to `sample_urls` of the `url, blocked` labels.

    Suffix statistics cover all `pages` and labels. Labelled rows are deduplicated, and dropped if either value is null.
    """
    labelled = labelled.select("url", col("blocked").cast("boolean")).dropna()

    def build_examples(df: DataFrame) -> DataFrame:
        return df.select(
            *_parse_url(to_valid_text("url")),
            "blocked",
            pmod(F.hash("url"), lit(2)).alias("fold"),
        )

    suffix_stats = materialize(
        _compute_suffix_statistics(pages, build_examples(labelled.distinct()))
    )
    with temporary_table(
        pages.sparkSession, build_examples(sample_distinct(labelled, sample_urls))
    ) as sample:
        if not (sample_size := sample.count()):
            return UrlModel(None, suffix_stats)
        training = _with_features(sample, suffix_stats, col("fold"))
        training = training.selectExpr("url", "double(blocked) AS label", "features")
        num_partitions = -(-sample_size // _ROWS_PER_TRAINING_TASK)
        gbt = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, seed=0
        )
        return UrlModel(
            gbt.fit(
                training.repartition(num_partitions).sortWithinPartitions(
                    "url", "label"
                )
            ),
            suffix_stats,
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule` (the name of the longest matching rule), `block_probability` and `verdict`.

    A matching rule sets the verdict; otherwise it is `block` if the probability exceeds the threshold. Ties in rule
    length go to the first rule. A URL that is null or has no `://` gets an empty host and path and is classified by
    the model; without fitted trees, the probability is 0. All rows are kept, including duplicates. Input columns are
    preserved unless one of the five output columns replaces them. Empty input gives an empty result.
    """
    output_columns = ["host", "path", "rule", "block_probability", "verdict"]
    df = pages.drop(*output_columns).select(
        struct("*").alias("page"), *_parse_url(to_valid_text("url"))
    )
    if model.trees is None:
        df = df.withColumn("block_probability", lit(0.0))
    else:
        df = model.trees.transform(_with_features(df, model.suffixes, lit(2)))
        df = df.withColumn("block_probability", vector_to_array("probability")[1])

    conditions = [
        (
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            rule,
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    rule_name = coalesce(
        *(when(matches, rule.name) for matches, rule in conditions),
        lit(None).cast("string"),
    )
    verdict = coalesce(
        *(when(matches, rule.verdict) for matches, rule in conditions), model_verdict
    )
    return df.withColumns({"rule": rule_name, "verdict": verdict}).select(
        "page.*", *output_columns
    )
