"""All names, addresses, card numbers and phone numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, data_folder, get_executed_plan
from vetferry.llm.jobs import personal_data_spans
from vetferry.llm.personal_data import Detector, find_mentions
from vetferry.llm.sanitising import RedactionPolicy, find_disclosing_terms, sanitise

TERMS_SCHEMA = "term STRING, disclosure DOUBLE, anywhere BOOLEAN"


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_mentions(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_sample_corpus_mentions_match_reference_and_clean_documents_have_no_spans(
    spark,
):
    result_df = personal_data_spans(spark, data_folder("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        row, expected = rows_by_id.pop(doc_id), plain_mentions(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            serialized_spans.count(kind) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert (
            bool(expected)
            == bool(row.spans)
            == (row.sanitised_sha256 != hashlib.sha256(text.encode()).hexdigest())
        )
    assert not rows_by_id


def test_optimised_patterns_match_reference_patterns(frame):
    rng = random.Random(0)
    fragments = [
        *"ab@@...--+ ()%_\n🐕é",
        "0",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)
    ] + ["1" * 30 + ".1.1.1"]
    rows = (
        frame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
        .select("doc_id", find_mentions(col("text")))
        .collect()
    )
    expected = list(map(plain_mentions, texts))
    assert (
        min(
            Counter(kind for mentions in expected for kind, _, _ in mentions)[kind]
            for kind in REFERENCE_DETECTORS
        )
        > 50
    )
    assert [
        [mention[:3] for mention in mentions] for _, mentions in sorted(rows)
    ] == expected


def test_handles_long_character_runs_and_many_mentions(frame):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é x@y.zz " * 20_000,
    ]
    rows = sorted(sanitise(frame(list(enumerate(texts)), DOCUMENTS_SCHEMA)).collect())
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_disclosure_scores_match_brute_force(frame, either_size):
    rng = random.Random(1)
    texts = []
    for _ in range(150):
        tokens = [f"w{int(rng.paretovariate(0.4))}" for _ in range(20)]
        for person in rng.sample(range(6), rng.choice([0, 0, 1, 2])) * rng.randint(
            1, 2
        ):
            tokens.insert(
                rng.randrange(20),
                f"{rng.choice([f'Name{person}', 'someone'])}, p{person}@mail.test",
            )
        texts += [" ".join(tokens)] * rng.choice([1, 1, 1, 3])

    term_doc_counts = Counter(
        term for text in texts for term in set(re.findall("[a-z0-9]+", text.lower()))
    )
    entity_doc_counts = Counter()
    cooccurrence_counts = Counter()
    for text in map(str.lower, texts):
        entities = {text[start:end] for _, start, end in plain_mentions(text)}
        entity_doc_counts.update(entities)
        cooccurrence_counts.update(
            (entity, term)
            for entity in entities
            for term in set(re.findall("[a-z0-9]+", text))
        )
    expected = defaultdict(float)
    for (entity, term), count in cooccurrence_counts.items():
        prior = entity_doc_counts[entity] / (len(texts) + 1)
        if (
            count >= 2
            and (
                disclosure := math.log(count / term_doc_counts[term] / prior)
                / -math.log(prior)
            )
            >= 0.3
        ):
            expected[term] = max(expected[term], disclosure)

    terms_df = find_disclosing_terms(
        frame(list(enumerate(texts)), DOCUMENTS_SCHEMA),
        RedactionPolicy(generalise_from=0.3),
    )
    assert "name0" in expected and "w1" not in expected
    assert dict(terms_df.select("term", "disclosure").collect()) == pytest.approx(
        expected
    )


def test_removes_or_generalises_disclosing_terms_without_false_positives_from_duplicates(
    frame,
):
    rng = random.Random(2)
    texts = [generate_text(rng, 30) + " Ask or write to us." for _ in range(200)]
    texts += [
        f"{opening} Quillfeather: ada@mail.test"
        for opening in ("Ask", "Write to", "Or")
    ]
    texts += [
        f"Day{day} note{day}: Marrowby, +1 (555) 010-0199" for day in range(6)
    ] + ["🐕 Marrowby, or marrowby."]
    texts += ["Lighthouse 10.0.0.7"] * 30 + ["A lighthouse."]
    texts += [
        f"Edit{edit}: ask or write to us, Windmill 10.0.0.8" for edit in range(30)
    ] + ["A windmill."]
    text_by_id = {
        row.doc_id: row.text
        for row in sanitise(frame(list(enumerate(texts)), DOCUMENTS_SCHEMA)).collect()
    }
    assert [text_by_id[doc_id] for doc_id in range(200)] == texts[:200]
    assert [text_by_id[doc_id] for doc_id in (200, 203, 209, 210, 240, 241, 271)] == [
        "Ask : [EMAIL]",
        "Day0 note0: [NAME], [PHONE]",
        "🐕 [NAME], or [WORD].",
        "[NAME] [IP]",
        "A lighthouse.",
        "Edit0: ask or write to us, [NAME] [IP]",
        "A windmill.",
    ]


def test_removes_disclosing_name_at_any_distance_from_email(frame):
    filler = "and so on " * 40
    texts = [
        f"Dear Quillfeather, {filler}{closing} ada@mail.test"
        for closing in ("yours", "regards")
    ]
    texts += [f"Dear Marrowby, {filler}bo@mail.test"] * 6 + [
        f"{filler}Marrowby bo@mail.test"
    ] * 2
    texts += [f"Dear all, {filler}yours, regards"] * 100
    rows = sorted(sanitise(frame(list(enumerate(texts)), DOCUMENTS_SCHEMA)).collect())
    masked_texts = [re.sub(r"\w+@mail\.test", "[EMAIL]", text) for text in texts]
    assert [row.text for row in rows] == [
        re.sub("Quillfeather|Marrowby", "", text) for text in masked_texts
    ]


def test_distinct_documents_with_same_signature_count_as_independent_evidence(frame):
    bodies = [
        " ".join(f"w{doc_index}x{word_index}" for word_index in range(40))
        for doc_index in range(6)
    ]
    texts = [f"Marrowby, {body} {'and so on ' * 10}bo@mail.test" for body in bodies] + [
        "Marrowby came."
    ]
    rows = sorted(
        sanitise(
            frame(list(enumerate(texts + ["and so on"] * 200)), DOCUMENTS_SCHEMA)
        ).collect()
    )
    assert rows[6].text == "[NAME] came."


def test_long_address_list_avoids_quadratic_pairing(frame):
    address_list = " ".join(f"Name{i} p{i}@mail.test" for i in range(10_000))
    terms_df = find_disclosing_terms(
        frame(list(enumerate([address_list, address_list, "other"])), DOCUMENTS_SCHEMA)
    )
    assert terms_df.where("term LIKE 'name%' AND disclosure > 0.99").count() == 10_000


def test_redacts_custom_phrases(frame):
    notes = [
        f"{verb} zorvatil for Grey Fever" for verb in ("Takes", "Needs", "Got")
    ] + ["Takes, needs or got, for rest"] * 50
    policy = RedactionPolicy(
        detectors=[Detector.of_phrases("diagnosis", ["grey fever", "a.b"])]
    )
    assert (
        min(
            sanitise(frame(list(enumerate(notes)), DOCUMENTS_SCHEMA), policy).collect()
        ).text
        == "Takes  for [DIAGNOSIS]"
    )


def test_overlapping_mentions_are_all_reported_and_masked_once(frame):
    terms_df = frame([("mail", 1.0, True), ("4222222222222", 1.0, True)], TERMS_SCHEMA)
    row = sanitise(
        frame([(1, "\ufeff𠮷 +4222222222222 mail a@mail.test")], DOCUMENTS_SCHEMA),
        terms=terms_df,
    ).first()
    assert [span[:3] for span in row.spans] == [
        ("phone", 3, 17),
        ("card", 4, 17),
        ("removed", 18, 22),
        ("email", 23, 34),
    ]
    assert row.text == "\ufeff𠮷 [PHONE]  [EMAIL]"


def test_edge_case_rows_and_empty_input_pass_through_unchanged(frame):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    documents_df = with_clashing_columns(
        frame(rows, DOCUMENTS_SCHEMA), "spans", "key", "terms", "document", "term"
    )
    result_df = sanitise(documents_df)
    assert (
        row_multiset(result_df.drop("spans"))
        == row_multiset(documents_df.drop("spans"))
        and result_df.where("size(spans) <> 0").isEmpty()
    )
    assert sanitise(frame([], DOCUMENTS_SCHEMA)).isEmpty()
