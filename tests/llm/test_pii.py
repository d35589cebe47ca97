"""All addresses, numbers and names in these tests are synthetic."""

import pytest

from tests.llm import plain
from tests.llm.samples import column, make_documents, make_fuzz_texts
from worthline.llm import queries
from worthline.llm.pii import BASE_KINDS, personal_spans, redact_personal_data

FUZZ_FRAGMENTS = [
    *"@@..--+  ()0125aZ_%:é😀٣",
    "255",
    "256",
    "4111 1111 1111 1111",
    "1.2",
    "+1 555",
    "a.b",
]


def test_base_spans_match_reference_patterns():
    seen_kinds = set()
    for text in make_fuzz_texts(FUZZ_FRAGMENTS, 30_000, 30):
        base_spans = [span for span in personal_spans(text) if span[0] in BASE_KINDS]
        assert base_spans == plain.find_pii_spans(text), text
        seen_kinds.update(kind for kind, *_ in base_spans)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("see ftp://sam:pw@localhost/x", "url_login", "sam:pw"),
        ("ask @sam_lee, please", "handle", "@sam_lee"),
        ("from 2001:db8::8a2e:370 today", "ipv6", "2001:db8::8a2e:370"),
        ("Tel.: (030) 555-0100.", "local_phone", "(030) 555-0100"),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("my account number is 00123456", "account", "00123456"),
        ("SSN 078-05-1120", "social_security", "078-05-1120"),
        ("at 12B Made Up Street, flat 2", "street_address", "12B Made Up Street"),
    ],
)
def test_detects_additional_pii_from_context_and_format(text, kind, value):
    assert [(k, text[start:end]) for k, start, end in personal_spans(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "SSN 000-12-3456",
        "the hotel 1234567 has 12 Wide Streets",
        "at 12:30:45 on 1.2.3 in std::vector via https://example.com/a@b",
        "999.1.1.1 and 4111 1111 1111 1112",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert personal_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", "+1 ", "a:", "://", "tel 1", "a.1"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert all(start < end for _, start, end in personal_spans(unit * 100_000))


def test_redaction_replaces_overlapping_spans_once(spark):
    docs = make_documents(spark, ["é sam@10.0.0.1 or +1 (202) 555-0100!", "", None])
    assert column(redact_personal_data(docs), "text") == ["é <PII> or <PII>!", "", None]


def test_report_counts_and_hashes_base_spans(spark, small_data, corpus):
    rows = queries.personal_data(spark, small_data).orderBy("doc_id").collect()
    for text, row in zip(corpus, rows, strict=True):
        spans = plain.find_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert row[1:] == (
            *counts,
            plain.sha256(plain.format_spans(spans)),
            plain.format_spans(spans),
        )
