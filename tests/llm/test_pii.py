"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from airside.llm import queries
from airside.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from airside.llm.pii import default_detector
from airside.llm.pii_examples import generate_synthetic_examples
from airside.llm.pii_spans import find_base_spans
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "Write to ann.lee@mail.example.org.": "Write to [EMAIL].",
    "¿josé.ruiz@example.com or bob [at] example [dot] org": "¿[EMAIL] or [EMAIL]",
    "from 192.0.2.17 and 2001:db8::8a2e:7334 today": "from [IP] and [IP] today",
    "card 4111 1111 1111 1111, mistyped as 4111111111111112": "card [CARD], mistyped as [CARD]",
    "Ring (202) 555-0143 or +1 (202) 555-0199 192.0.2.170 now": "Ring [PHONE] or [PHONE] [IP] now",
    "ssn 078-05-1120, pay to DE89 3704 0044 0532 0130 00": "ssn [NATIONAL_ID], pay to [IBAN]",
    'token = "3f9a1c0b7d2e4f6a8b9c0d1e2f3a4b5c6d7e8f90"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = (
    "On 2024-03-17 12:30:45 we sold 1 250 000 units for $4999999.",
    "See commit 3f9a1c0b7d2e4f6a8b9c0d1e2f3a4b5c6d7e8f90 and order 4111111111111112.",
    "ISBN 978-3-161-48410-0 covers 1914-1918, and pi is 3.14159265.",
    "Licensed under the Apache License, Version 2.0.",
)


def reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, value.split("."))) <= 255)
            or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_linear_time_patterns_match_reference_patterns():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"a_@@+ -().é٣",
        "a.b",
        "@a.b",
        "0",
        "1.",
        ".25",
        ".0256",
        "4242",
        "+1 ",
        "0000000",
    ]

    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert (actual := find_base_spans(text)) == reference_base_spans(text)
        seen_kinds.update(span.kind for span in actual)

    assert seen_kinds == REFERENCE_PATTERNS.keys()


def test_boosted_trees_learn_feature_interaction_and_platt_scaling_calibrates_scores():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 2) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = rng.random(9000) < true_probs

    margins = BoostedTrees.fit(features[:6000], labels[:6000], 30, depth=3).margins(
        features[6000:]
    )
    slope, intercept = platt_scaling(5 * margins + 2, labels[6000:])

    assert (
        np.abs(
            sigmoid(slope * (5 * margins + 2) + intercept) - true_probs[6000:]
        ).mean()
        < 0.04
    )


def test_detector_has_high_recall_and_precision_on_unseen_examples():
    texts, true_spans = zip(*generate_synthetic_examples(2000, seed=1))

    detections = default_detector().find(pa.array(texts))

    expected = {(row, span) for row, spans in enumerate(true_spans) for span in spans}
    predicted = {
        (row, span): is_base
        for row, spans in enumerate(detections)
        for span, is_base in spans
    }
    non_base = {detection for detection, is_base in predicted.items() if not is_base}
    assert len(expected & predicted.keys()) > 0.97 * len(expected)
    assert len(expected & non_base) > 0.97 * len(non_base) > 0.5 * len(expected)


def test_redacts_pii_and_preserves_other_text(spark):
    pathological_texts = [
        "7" * 200_000,
        "a." * 100_000 + "@",
        "+1" + " " * 100_000,
        "0" * 9000 + ".1.1.999",
    ]
    expected = REDACTIONS | {
        text: text for text in (*NON_PII_TEXTS, *EDGE_CASE_TEXTS, *pathological_texts)
    }
    docs_df = make_documents(spark, enumerate(expected))

    redacted_df = default_detector().redact(docs_df)

    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected.values()))


def test_base_spans_may_overlap_and_use_code_point_offsets(spark):
    docs_df = make_documents(
        spark, [(None, "\U0001f6eb 10.0.0.1@example.com")] * 2 + [(1, None)]
    )

    actual = default_detector().add_spans(docs_df).orderBy("doc_id").collect()

    expected_spans = [("email", 2, 22, True), ("ip", 2, 10, True)]
    assert [list(map(tuple, row.spans)) for row in actual] == [
        expected_spans,
        expected_spans,
        [],
    ]


def test_sample_document_base_spans_match_reference_patterns(spark, medium_data):
    documents = read_sample_rows(medium_data, "documents", "doc_id", "text")

    actual = values(queries.detect_pii(spark, medium_data))

    for (doc_id, text), (*row, detected_labels) in zip(documents, actual, strict=True):
        labels = [":".join(map(str, span)) for span in reference_base_spans(text)]
        counts = [
            sum(label.startswith(kind) for label in labels)
            for kind in REFERENCE_PATTERNS
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        ]
        assert [
            label for label in detected_labels.split(",") if label in labels
        ] == labels
