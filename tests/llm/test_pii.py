"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.pii import (
    fit_and_detect_pii,
    estimate_accuracies,
    detect_pii,
    fit_pii_model,
    redact_pii,
)
from milepost.llm.pii_candidates import BASE_KINDS
from milepost.llm.pii_labelers import GIVEN_NAMES, SURNAMES
from milepost.llm.queries import personal_data
from tests.llm.corpus import make_documents, generate_text, collect_sorted

PII_CASES = [
    ("name", "please thank ", "Maria Schneider"),
    ("name", "a letter to Dr. ", "Laura Okonkwo"),
    ("name", "ask Mrs. ", "Robinson"),
    ("address", "the family lives at ", "12 Maple Street"),
    ("local_phone", "call ", "(415) 555-0134"),
    ("bare_card", "in 2025 ", "4111111111111111"),
    ("national_id", "with SSN ", "219-09-9999"),
    ("iban", "pay to ", "GB82 WEST 1234 5698 7654 32"),
    ("ipv6", "login from ", "2001:db8::8a2e:370:7334"),
    ("spelled_email", "write to ", "j.doe [at] example [dot] org"),
    ("birth_date", "was born on ", "14.02.1985"),
]
NON_PII_TEXTS = [
    "under the General Public License",
    "near Lake Thomas",
    "Anna Anna Anna Anna",
    "our order 415-555-0134",
    "part X-219-09-9999-B",
    "published on 2021-03-04",
    "number 000-12-3456",
    "pay to GB00 WEST 1234 5698 7654 32",
    "card 4111 1111 1111 1112",
    "at 300.1.2.3",
    "invoice 2024 0001 0002 0004",
    "version 10.0.19041.1",
    "ISBN 978-0-00-000000-2",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(c) for c in value if c.isdigit()]

    def is_valid_card(digits: list[int]) -> bool:
        luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(
            luhn_doubled[d] if i % 2 else d for i, d in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: is_valid_card(extract_digits(v))),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    matches = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(matches, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    phrases = [prefix + value for _, prefix, value in PII_CASES] + NON_PII_TEXTS
    texts = [
        f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}"
        for phrase in phrases * 20
    ]
    return fit_pii_model(make_documents(spark, enumerate(texts)))


def spans(model, text: str) -> list:
    return dict(model.find(pa.array([text]))).get(0, [])


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_accuracies(vote_patterns, counts)
    assert estimated == pytest.approx(accuracies.clip(min=0.5), abs=0.02)


@pytest.mark.parametrize("kind, lead, value", PII_CASES)
def test_classifier_detects_additional_spans(model, kind, lead, value):
    text = f"😀 {lead}{value}, they said"
    assert [(s.kind, text[s.start : s.end]) for s in spans(model, text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_hard_negatives_are_not_flagged(model, text):
    assert spans(model, f"so {text} today") == []


def test_classifier_learns_context_not_covered_by_labelers(spark):
    names = [
        "Maria Schneider",
        "Peter Wilson",
        "Emma Dubois",
        "Carlos Taylor",
        "Julia Weber",
    ]
    non_names = ["Solar Wind", "Quick Start", "Red Dwarf", "Deep Field", "Main Menu"]
    texts = [
        *(f"nurse {name} smiled" for name in names),
        *(f"see {t} below" for t in non_names),
    ] * 40
    unseen = "nurse Chidi Okonkwo smiled"
    assert spans(fit_pii_model(make_documents(spark, [])), unseen) == []
    fitted_model = fit_pii_model(make_documents(spark, enumerate(texts)))
    assert spans(fitted_model, unseen) == [("name", 6, 19)]
    assert spans(fitted_model, "see Blue Giant below") == []


FRAGMENTS = [*"a@._+1 -(é٣", "b.c", "255", "256", "4111", "1111"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_base_spans_match_reference_regexes(model, text):
    assert [
        span for span in spans(model, text) if span.kind in BASE_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0001.2.3.4",
        "+4111111111111111",
        "0" * 14,
    ],
)
def test_matches_are_leftmost_and_never_retried(model, text):
    assert spans(model, text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "7.", "+1 ", "a@", "Ab "])
def test_long_repetitive_texts_are_fully_scanned(model, unit):
    text = unit * (100_000 // len(unit)) + " x@example.org"
    assert spans(model, text)[-1] == ("email", len(text) - 13, len(text))


def test_detects_and_redacts_pii_in_every_row(spark, model):
    text = "é +1 (415) 555-0134 or 192.0.2.7"
    docs = make_documents(
        spark, [(1, text), (1, text), (2, None), (3, ""), (None, "clean")]
    )
    assert [
        len(detected) for _, detected in collect_sorted(detect_pii(docs, model))
    ] == [2, 2, 0, 0, 0]
    redacted = redact_pii(docs, model)
    assert redacted.dtypes == docs.dtypes
    assert [row[1] for row in collect_sorted(redacted)] == [
        *["é [PII] or [PII]"] * 2,
        None,
        "",
        "clean",
    ]
    assert collect_sorted(detect_pii(make_documents(spark, []), model)) == []


def generate_labeled_corpus(
    rng: random.Random, n_docs: int
) -> tuple[list[str], set[tuple]]:
    """Return texts with names, addresses and hard negatives, plus the ground-truth spans.

    Many of the generated values do not appear in any gazetteer.
    """

    def make_word() -> str:
        return "".join(rng.choices("ba do ki lu me no ra zu".split(), k=3)).title()

    def sample_name(gazetteer: frozenset[str]) -> str:
        return rng.choice([rng.choice(sorted(gazetteer)).title(), make_word()])

    texts, true_spans = [], set()
    for doc_id in range(n_docs):
        street = rng.choice(["Street", "Road", "Avenue", "Crescent"])
        noun = rng.choice(["Hotel", "License", "Engine", make_word()])
        name = f"{sample_name(GIVEN_NAMES)} {sample_name(SURNAMES)}"
        phrases = [
            ("name", "dear|signed|nurse|with", name),
            (
                "address",
                "lives at|deliver to",
                f"{rng.randint(1, 999)} {make_word()} {street}",
            ),
            (None, "see|in|with", f"{make_word()} {noun}"),
            (None, "chapter|order", f"{rng.randint(1, 99)} {make_word()} {noun}"),
        ]
        text = ""
        for kind, prefixes, value in rng.sample(phrases, 3):
            text += (
                f"{generate_text(rng, 8)} {rng.choice(prefixes.split('|'))} {value} "
            )
            if kind:
                true_spans.add(
                    (doc_id, kind, len(text) - len(value) - 1, len(text) - 1)
                )
        texts.append(text)
    return texts, true_spans


@pytest.fixture(scope="module")
def planted_and_found(spark) -> tuple[set, set]:
    texts, true_spans = generate_labeled_corpus(random.Random(4), 1_500)
    rows = fit_and_detect_pii(make_documents(spark, enumerate(texts))).collect()
    return true_spans, {(row.doc_id, *span) for row in rows for span in row.spans}


@pytest.mark.parametrize("kind", ["name", "address"])
def test_precision_and_recall_on_labeled_corpus(planted_and_found, kind):
    expected, actual = (
        {span for span in span_set if span[1] == kind} for span_set in planted_and_found
    )
    precision = len(expected & actual) / len(actual)
    recall = len(expected & actual) / len(expected)
    print(f"{kind}: precision {precision:.3f}, recall {recall:.3f} of {len(expected)}")
    assert precision >= 0.9 and recall >= 0.9


def test_fit_and_detect_reads_input_once_and_matches_fitted_model(spark):
    texts = [
        *generate_labeled_corpus(random.Random(5), 60)[0],
        *NON_PII_TEXTS,
        None,
        "",
        "a@b.org " * 9_000,
    ]
    docs = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "at 192.0.2.7")]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual = collect_sorted(
        fit_and_detect_pii(docs.mapInArrow(count_rows, docs.schema))
    )
    assert rows_read.value == len(texts) + 2
    assert actual == collect_sorted(detect_pii(docs, fit_pii_model(docs)))
    assert collect_sorted(fit_and_detect_pii(make_documents(spark, []))) == []


def test_query_on_sample_corpus(spark, fleet):
    """On this corpus, the classifier only adds card and phone numbers next to another number."""
    docs = pq.read_table(f"{fleet}/documents.parquet").sort_by("doc_id").to_pylist()
    for doc, row in zip(docs, collect_sorted(personal_data(spark, fleet)), strict=True):
        expected = reference_spans(doc["text"])
        base_spans = [":".join(map(str, span)) for span in expected]
        counts = [sum(span[0] == kind for span in expected) for kind in BASE_KINDS]
        digest = hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert row[:-1] == (doc["doc_id"], *counts, digest)
        actual_spans = re.findall("[^,]+", row[-1])
        assert [span for span in actual_spans if span in base_spans] == base_spans
        for _, start, end in (
            span.split(":") for span in actual_spans if span not in base_spans
        ):
            assert re.fullmatch(
                r"4\d{15}|\(\d{3}\) 555-\d{4}", doc["text"][int(start) : int(end)]
            )
