"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import itertools
import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbtime.llm.personal_spans import find_entity_spans
from kerbtime.llm.sanitise import BROADCAST_TERMS, RedactionPolicy, sanitise
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    CARD_NUMBER,
    "a@b.c",
    "1.2.3.4",
    "+1 (555) 555-0100",
    "255",
    "256",
    "007",
    *"😀é_@.-+ 9\n",
]


def plain_spans(text: str) -> list[dict]:
    def is_valid(kind: str, match: str) -> bool:
        digits = list(map(int, re.sub("[^0-9]", "", match)))
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def reference_term_spans(texts: list[str]) -> list[list[tuple[int, int]]]:
    """Return each text's spans of terms with disclosure >= 0.9, excluding those inside entities."""

    def tokenize(text: str) -> list[tuple[str, int, int]]:
        categories = "".join(unicodedata.category(character)[0] for character in text)
        offsets = (match.span() for match in re.finditer("[LMN]+", categories))
        return [(text[start:end].lower(), start, end) for start, end in offsets]

    def normalise_entity(text: str, span: dict) -> tuple[str, str]:
        kind = span["kind"]
        value = text[span["start"] : span["end"]].lower()
        return kind, re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value

    tokens_by_doc = list(map(tokenize, texts))
    spans_by_doc = list(map(plain_spans, texts))
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text, tokens, spans in zip(texts, tokens_by_doc, spans_by_doc):
        terms = {token[0] for token in tokens}
        entities = {normalise_entity(text, span) for span in spans}
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update(itertools.product(entities, terms))
    sensitive_terms = set()
    for (entity, term), pair_count in pair_counts.items():
        prior = entity_counts[entity] / len(texts)
        posterior = (
            (1 + prior) / (term_counts[term] + 1)
            if pair_count == 1
            else pair_count / term_counts[term]
        )
        if prior < 1 and math.log(posterior / prior) / -math.log(prior) >= 0.9:
            sensitive_terms.add(term)
    return [
        [
            (start, end)
            for term, start, end in tokens
            if term in sensitive_terms
            and not any(s["start"] <= start and end <= s["end"] for s in spans)
        ]
        for tokens, spans in zip(tokens_by_doc, spans_by_doc)
    ]


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [12] * 600 + [20_000]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 0000255.1.1.1",
        "+" + CARD_NUMBER[:-2],
        *fuzz_texts,
    ]
    spans_df = documents(spark, texts).withColumn(
        "spans", find_entity_spans(col("text"))
    )
    assert column(spans_df, "spans") == [plain_spans(text or "") for text in texts]


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    prefixes = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000,
        "a@" + "b." * 250_000,
        "a@b.c " * 40_000,
    ]
    result = sanitise(documents(spark, [f"{prefix} x@y.org" for prefix in prefixes]))
    span_counts = result.select("doc_id", F.size("spans").alias("spans"))
    assert column(span_counts, "spans") == [1, 1, 1, 2, 40_001]


def test_masks_entities_and_preserves_other_content(spark):
    expected_by_input = {
        f"\ufeff😀 ann@example.org paid {CARD_NUMBER} from 10.0.0.1.": (
            "\ufeff😀 <EMAIL> paid <CARD> from <IP>."
        ),
        "overlap +1 192.168.10.10 here": "overlap <PHONE> here",
        "4111 1111 1111 1112 or 256.1.1.1": "4111 1111 1111 1112 or 256.1.1.1",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    result = sanitise(corpus.with_clashing_columns(documents(spark, expected_by_input)))
    assert column(result, "sanitised") == list(expected_by_input.values())
    assert set(column(result, "entities")) == {"mine"}
    assert not corpus.uses_python_udf(result)


def make_disclosure_corpus() -> list[str]:
    """Build a corpus where ten texts share an email and two names; one name is in one more text."""
    pii_texts = [
        f"{generate_text(n, 8)} Zorblat of Quillby, zq@example.org, writes often"
        for n in range(10)
    ]
    clean_texts = [f"{generate_text(n, 400)} of writes often" for n in range(100, 290)]
    return [*pii_texts, "Quillby is a village.", *clean_texts]


def test_removes_or_generalises_terms_that_disclose_an_entity(spark):
    texts = make_disclosure_corpus()
    result = column(sanitise(documents(spark, texts)), "sanitised")
    assert result[0] == f"{generate_text(0, 8)}  of <NAME>, <EMAIL>, writes often"
    assert result[10:] == ["<NAME> is a village.", *texts[11:]]


def test_thresholds_apply_to_disclosure_ratio(spark):
    # With 201 documents, the disclosure of 'Quillby' is 1 + ln(10 / 11) / ln(201 / 10) = 0.968.
    docs = documents(spark, make_disclosure_corpus())
    for threshold, expected in [
        (0.96, "<NAME> is a village."),
        (0.97, "Quillby is a village."),
    ]:
        result = sanitise(docs, RedactionPolicy(generalise_at=threshold))
        assert column(result, "sanitised")[10] == expected


def test_redacts_name_far_from_email(spark):
    pii_texts = [f"Zorblat {'and so on ' * (50 + n)}zq@example.org" for n in range(4)]
    result = column(
        sanitise(documents(spark, pii_texts + ["and so on"] * 40)), "sanitised"
    )
    assert result[:4] == [f" {'and so on ' * (50 + n)}<EMAIL>" for n in range(4)]


def test_redacts_name_cooccurring_with_email_in_two_documents_or_duplicates(spark):
    text_pair = ["Quillby or qb@example.org", "qb@example.org and Quillby"]
    texts = (
        ["Zorblat zq@example.org"] * 30
        + text_pair
        + [generate_text(n) for n in range(60)]
    )
    result = column(sanitise(documents(spark, texts)), "sanitised")
    assert result == [" <EMAIL>"] * 30 + [" or <EMAIL>", "<EMAIL> and ", *texts[32:]]


def test_scores_entity_found_in_single_document(spark):
    # With 2,000 documents, the disclosure of 'Zorblat' is 1 + ln(1.0005 / 2) / ln(2000) = 0.909.
    texts = ["Zorblat is at zq@example.org"] + ["it is at home"] * 1_999
    result = column(sanitise(documents(spark, texts)), "sanitised")
    assert result == ["<NAME> is at <EMAIL>", *texts[1:]]


@pytest.mark.parametrize("limit", [BROADCAST_TERMS, 0])
def test_masks_sensitive_name_in_texts_without_entities(spark, monkeypatch, limit):
    monkeypatch.setattr("kerbtime.llm.sanitise.BROADCAST_TERMS", limit)
    clean_texts = ["ask them"] * 200 + EDGE_CASE_TEXTS
    texts = ["Quillby qb@example.org"] * 10 + ["ask Quillby"] * 2 + clean_texts
    result = column(sanitise(documents(spark, texts)), "sanitised")
    assert result == ["<NAME> <EMAIL>"] * 10 + ["ask <NAME>"] * 2 + clean_texts
