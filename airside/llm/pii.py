"""Detection and redaction of personally identifiable information (PII).

Base spans, which are identified by format alone, are always reported. In addition, high-recall
patterns generate overlapping candidates, boosted trees score them on format and context, and a
calibrated threshold per PII kind filters them. Rows are processed independently, so there is no
shuffle, ids are ignored and duplicate rows are preserved.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from airside.llm.pii_examples import Example, generate_synthetic_examples
from airside.llm.pii_spans import (
    KINDS,
    TRIGGER,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from airside.llm.tasks import make_text_udf, sanitize_text

MAX_EXAMPLES = 8_000

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, is_base boolean>>"
_CANDIDATES_PER_BATCH = 10_000
_CALIBRATION_SHARE = 0.25
_THRESHOLDS = sorted(
    np.linspace(0.1, 0.9, 17), key=lambda threshold: abs(threshold - 0.5)
)

Finding = tuple[Span, bool]


@dataclass(frozen=True)
class Detector:
    """PII detector with boosted trees, Platt scaling parameters and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[Example],
        max_examples: int = MAX_EXAMPLES,
        miss_cost: float = 3,
    ) -> "Detector":
        """Train a detector on the first ``max_examples`` labelled texts.

        A quarter of them are held out to calibrate the margins and select the lowest-cost
        threshold per kind. A false negative costs ``miss_cost`` times as much as a false positive.
        """
        examples = list(islice(examples, max_examples))
        n_held_out = int(len(examples) * _CALIBRATION_SHARE)
        trees = BoostedTrees.fit(*_label_candidates(examples[n_held_out:])[:2])
        feature_matrix, labels, kinds = _label_candidates(examples[:n_held_out])
        margins = trees.margins(feature_matrix)
        slope, intercept = platt_scaling(margins, labels)
        probabilities = sigmoid(slope * margins + intercept)

        def select_threshold(kind: str) -> float:
            costs = np.where(labels, miss_cost, 1) * (kinds == kind)
            return min(
                _THRESHOLDS,
                key=lambda threshold: costs @ ((probabilities >= threshold) != labels),
            )

        return cls(
            trees, (slope, intercept), {kind: select_threshold(kind) for kind in KINDS}
        )

    def add_spans(self, documents: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add the PII spans of each full text as ``output_col``, replacing it if it exists.

        Spans are structs of ``kind``, ``start``, ``end`` and ``is_base``, sorted by start and then
        kind. Null text has no spans. Base spans may overlap; a model-detected span is never
        contained in another span.
        """

        def detect_spans(texts: pa.Array) -> list[list[tuple]]:
            return [
                [(*span, is_base) for span, is_base in findings]
                for findings in self.find(texts)
            ]

        spans_udf = make_text_udf(documents.sparkSession, detect_spans, _SPANS_SCHEMA)
        return documents.withColumn(output_col, spans_udf(sanitize_text()))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and labelled with the first span's kind. Nulls are preserved.
        """

        def redact_batch(texts: pa.Array) -> list[str]:
            return list(map(_redact_text, texts.to_pylist(), self.find(texts)))

        redacted_col = make_text_udf(documents.sparkSession, redact_batch, "string")(
            sanitize_text()
        )
        return documents.withColumn(
            "text", F.when(F.col("text").isNotNull(), redacted_col)
        )

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return a sorted list of ``(span, is_base)`` pairs for each text."""
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
        texts_by_row = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        candidates = (
            (row, span)
            for row, text in texts_by_row.items()
            for span in find_candidate_spans(text)
        )
        accepted = {row: [] for row in texts_by_row}
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            feature_matrix = np.array(
                [features(texts_by_row[row], span) for row, span in batch]
            )
            for (row, span), probability in zip(
                batch, self._probabilities(feature_matrix)
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append((probability, span))
        findings = [[] for _ in range(len(texts))]
        for row, text in texts_by_row.items():
            findings[row] = sorted(
                _select_findings(text, accepted[row]),
                key=lambda finding: finding[0].order(),
            )
        return findings

    def _probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(feature_matrix) + intercept)


@cache
def default_detector() -> Detector:
    """Return a detector trained on synthetic examples. Training is deterministic across runs."""
    return Detector.fit(generate_synthetic_examples(MAX_EXAMPLES))


def _label_candidates(examples: Sequence[Example]) -> tuple[np.ndarray, ...]:
    """Return each candidate's features, label and kind. Only exact span matches are positive."""
    samples = [
        (features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not samples:
        raise ValueError("too few of the examples hold anything like personal data")
    feature_rows, labels, kinds = zip(*samples)
    return np.array(feature_rows, float), np.array(labels), np.array(kinds)


def _select_findings(
    text: str, scored_spans: list[tuple[float, Span]]
) -> Iterator[Finding]:
    """Yield all base spans, then greedily select candidates by descending probability.

    Candidates that are fully covered by base spans or overlap a selected candidate are skipped.
    """
    base_mask, selected_mask = np.zeros((2, len(text)), bool)
    for span in find_base_spans(text):
        base_mask[span.start : span.end] = True
        yield span, True
    for _, span in sorted(
        scored_spans, key=lambda pair: (-pair[0], pair[1].start - pair[1].end)
    ):
        span_slice = slice(span.start, span.end)
        if not base_mask[span_slice].all() and not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            yield span, False


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for span, _ in findings:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
