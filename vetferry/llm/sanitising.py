"""Information-theoretic sanitisation (Sánchez and Batet, JASIST 2016), with native expressions only.

Masking an address is of little use if the name beside it stays. A protected entity c carries the information
IC(c) = -log p(c), and a term t reveals PMI(c; t) = log p(c | t) / p(c) of it. The term's *disclosure* is the ratio of
the two: 0 if it tells nothing, and 1 if it never occurs without the entity. The probabilities are shares of all
documents of the corpus. Entities are masked, and terms that disclose too much are generalised or removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from vetferry.llm.corpus import apply_bloom_filter
from vetferry.llm.expressions import let, prefix_scan, to_valid_text
from vetferry.llm.personal_data import (
    CONTACT_DETECTORS,
    TERM_CHARACTERS,
    Detector,
    running_max_end,
    find_mentions,
    replace_spans,
    with_slicer,
)
from vetferry.operators.joins import skew_join, lookup_join
from vetferry.runtime.workspace import materialize, scratch_tables

GENERALISED, REMOVED = "generalised", "removed"

_TERM_SEPARATOR = f"[^{TERM_CHARACTERS}]"


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how much of it a term may disclose.

    A term co-occurs with an entity in every document that holds both, however far apart. It must do so in
    `min_documents` documents, since any word that occurs only once would disclose its document's entities in full.
    A context is a document together with its copies. As copies are no independent evidence, the term is touched in
    documents without any mention only if the two met in `min_contexts` different contexts, and if any two of the
    entity's contexts share on average at most `max_overlap` of their unmasked terms, which rules out near copies.
    """

    detectors: Sequence[Detector] = CONTACT_DETECTORS
    generalise_from: float = 0.9
    remove_from: float = 0.99
    min_documents: int = 2
    min_contexts: int = 3
    max_overlap: float = 0.5


def _extract_terms(text: Column) -> Column:
    return array_remove(array_distinct(split(lower(text), _TERM_SEPARATOR)), "")


def _build_contexts(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Each `context` with mentions: its `entities`, all its `terms`, the `masked` ones, and how many `documents`."""
    text = col("text")

    def describe(found: Column) -> Column:
        entities = transform(
            found, lambda mention: xxhash64(mention["kind"], mention["entity"])
        )
        matches = with_slicer(
            text,
            lambda part: transform(
                found, lambda span: part(span["start"], span["end"])
            ),
        )
        context = struct(
            sort_array(array_distinct(entities)).alias("entities"),
            sort_array(_extract_terms(text)).alias("terms"),
            sort_array(_extract_terms(array_join(matches, " "))).alias("masked"),
        )
        return when(size(found) > 0, array(context))

    described = texts.select(
        inline(let(find_mentions(text, policy.detectors), describe))
    )
    counted = described.groupBy(*described.columns).agg(count("*").alias("documents"))
    return counted.withColumn("context", xxhash64(*described.columns))


def _count_entities(mentioned: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """`entity, with_entity, in_contexts`: how many documents and contexts mention each entity that has enough.

    Entities with the very same contexts are disclosed by the same terms, so one stands for a whole address list.
    """
    counts = [F.sum("documents").alias("with_entity"), count("*").alias("in_contexts")]
    counted = mentioned.groupBy("entity").agg(
        *counts, bit_xor("context").alias("digest")
    )
    supported = counted.filter(col("with_entity") >= policy.min_documents)
    return (
        supported.groupBy("digest", "with_entity", "in_contexts")
        .agg(F.min("entity").alias("entity"))
        .drop("digest")
    )


def _compute_context_overlaps(mentioned: DataFrame, contexts: DataFrame) -> DataFrame:
    """`entity, overlap`: the mean share of unmasked terms that is common to two of the entity's contexts."""
    unmasked = contexts.select(
        "context", array_except("terms", "masked").alias("terms")
    )
    terms = lookup_join(mentioned, unmasked, ["context"], "inner").withColumn(
        "term", explode("terms")
    )
    spread = terms.groupBy("entity", "in_contexts", "term").count()
    overlap = "try_divide(sum(count * (count - 1D)), sum(count * (in_contexts - 1D))) AS overlap"
    return spread.groupBy("entity").agg(expr(overlap))


def find_disclosing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """`term, disclosure, anywhere`: the lower-cased terms that disclose at least `generalise_from` of some entity.

    `anywhere` says that this still holds when copies of a context count once, and that there are enough contexts.
    """
    texts = documents.select(to_valid_text().alias("text"))
    # One imagined document without the entity keeps its information above zero.
    prior = col("with_entity") / (texts.count() + 1)
    apart = col("with_term") - col("together")

    def disclosure(together: Column) -> Column:
        return log(together / (together + apart) / prior) / -log(prior)

    # A term in more documents than this falls short even if it is in all of the entity's, so it need not be paired.
    commonest = ceil(col("with_entity") * F.pow(prior, policy.generalise_from - 1))

    with scratch_tables(documents.sparkSession) as scratch:
        contexts = scratch(_build_contexts(texts, policy))
        mentioned = contexts.select(
            "context", "documents", explode("entities").alias("entity")
        )
        mentioned = scratch(
            lookup_join(
                mentioned, _count_entities(mentioned, policy), ["entity"], "inner"
            )
        )
        bounds = mentioned.groupBy("context").agg(F.max(commonest).alias("bound"))
        held = scratch(
            contexts.join(bounds, "context").select(
                "context", "bound", explode("terms").alias("term")
            )
        )

        occurrences = apply_bloom_filter(
            texts.select(explode(_extract_terms(col("text"))).alias("term")),
            held,
            "term",
        )
        terms = occurrences.groupBy("term").agg(count("*").alias("with_term"))
        terms = scratch(terms.filter(col("with_term") >= policy.min_documents))
        rare = scratch(
            lookup_join(held, terms, ["term"], "inner")
            .filter("with_term <= bound")
            .drop("bound")
        )

        is_spread = col("contexts") >= policy.min_contexts
        pairs = scratch(
            skew_join(mentioned, rare, ["context"])
            .filter(col("with_term") <= commonest)
            .groupBy("entity", "with_entity", "term", "with_term")
            .agg(F.sum("documents").alias("together"), count("*").alias("contexts"))
            .withColumn("disclosure", disclosure(col("together")))
            .filter(
                (col("together") >= policy.min_documents)
                & (col("disclosure") >= policy.generalise_from)
            )
            .withColumn(
                "without_copies",
                is_spread & (disclosure(col("contexts")) >= policy.generalise_from),
            )
        )
        exposed = lookup_join(
            mentioned,
            pairs.filter("without_copies").select("entity"),
            ["entity"],
            "left_semi",
        )
        judged = lookup_join(
            pairs, scratch(_compute_context_overlaps(exposed, contexts)), ["entity"]
        )
        anywhere = col("without_copies") & (
            coalesce("overlap", lit(0)) <= policy.max_overlap
        )
        return materialize(
            judged.groupBy("term").agg(
                F.max("disclosure").alias("disclosure"),
                bool_or(anywhere).alias("anywhere"),
            )
        )


def _make_span(
    start: Column, end: Column, kind: Column, replacement: Column, is_term: bool
) -> Column:
    """Sorts by start, then longest first, then mentions before terms."""
    order = [
        start.alias("start"),
        (-end).alias("longest"),
        lit(is_term).alias("is_term"),
    ]
    return struct(
        *order, end.alias("end"), kind.alias("kind"), replacement.alias("replacement")
    )


def _find_term_spans(
    text: Column, disclosures: Column, policy: RedactionPolicy
) -> Column:
    """The spans of all occurrences of the terms in a map from term to disclosure."""

    def span(piece: Column, after: Column) -> Column:
        category = (
            when(piece.rlike(r"\p{N}"), "[NUMBER]")
            .when(piece.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )

        def treat(disclosure: Column) -> Column:
            start = after - 1 - length(piece)
            end = after - 1
            removed = when(
                disclosure >= policy.remove_from,
                _make_span(start, end, lit(REMOVED), lit(""), True),
            )
            return removed.when(
                disclosure.isNotNull(),
                _make_span(start, end, lit(GENERALISED), category, True),
            )

        return let(try_element_at(disclosures, lower(piece)), treat)

    def spans(pieces: Column) -> Column:
        located = zip_with(
            pieces,
            prefix_scan(transform(pieces, lambda piece: length(piece) + 1), add),
            span,
        )
        return F.filter(located, lambda found: found.isNotNull())

    return when(
        size(disclosures) > 0, let(split(text, _TERM_SEPARATOR), spans)
    ).otherwise(array())


def _find_all_spans(text: Column, terms: Column, policy: RedactionPolicy) -> Column:
    """A text's mentions, and the occurrences of its disclosing `terms` outside them, in order of start."""

    def masked(mention: Column) -> Column:
        label = concat(lit("["), upper(mention["kind"]), lit("]"))
        return _make_span(
            mention["start"], mention["end"], mention["kind"], label, False
        )

    def gather(found: Column) -> Column:
        applying = F.filter(terms, lambda term: term["anywhere"] | (size(found) > 0))
        disclosures = map_from_arrays(applying["term"], applying["disclosure"])
        revealing = let(
            disclosures, lambda bound: _find_term_spans(text, bound, policy)
        )
        return sort_array(concat(transform(found, masked), revealing))

    def uncovered(spans: Column) -> Column:
        def beyond(covered: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: ~span["is_term"] | (span["end"] > covered[index]),
            )

        return let(running_max_end(spans), beyond)

    spans = let(let(find_mentions(text, policy.detectors), gather), uncovered)
    fields = ("kind", "start", "end", "replacement")
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Rewrite every `text`, and add `spans`: an array of `kind, start, end, replacement` in the original text.

    A mention becomes its kind, such as `[EMAIL]`. A disclosing term becomes `[NAME]`, `[NUMBER]` or `[WORD]`, or from
    `remove_from` on is cut out. `terms` defaults to the `disclosing_terms` of the documents themselves.

    A text without spans, null or empty ones included, is returned as it is. Every row stays, repeated or not, and
    counts as a document. Other columns pass through, except one named `spans`. An empty table stays empty.
    """
    terms = find_disclosing_terms(documents, policy) if terms is None else terms
    # Should two rows share a key, each is merely searched for the other's terms as well.
    key = xxhash64("doc_id", "text").alias("key")
    keyed = documents.select(key, to_valid_text().alias("text")).select(
        "key", explode(_extract_terms(col("text"))).alias("term")
    )
    with scratch_tables(documents.sparkSession) as scratch:
        occurrences = scratch(apply_bloom_filter(keyed, terms, "term"))
        own_terms = collect_set(struct("term", "disclosure", "anywhere")).alias("terms")
        affected = materialize(
            lookup_join(occurrences, terms, ["term"], "inner")
            .groupBy("key")
            .agg(own_terms)
        )

    rows = documents.drop("spans").select(key, struct("*").alias("document"))
    rows = rows.join(affected.hint("shuffle_hash"), "key", "left")
    spans = let(
        to_valid_text("document.text"),
        lambda text: _find_all_spans(text, col("terms"), policy),
    )
    marked = rows.withColumn("spans", spans).select("document.*", "spans")
    return marked.withColumn(
        "text", replace_spans(make_valid_utf8("text"), col("spans"))
    )
