"""PII detection using candidate generation and gradient boosting.

Generators find candidate spans, boosted trees score them on format and context, and a calibrated threshold per kind
filters them. Inference is a single per-row SQL expression, so there is no shuffle, key skew or Python on executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from curbline.functions.names import literal, quoted
from curbline.llm.kernels.logistic import fit_logistic, sigmoid
from curbline.llm.pii.boosting import ObliviousTree, fit_boosted_trees
from curbline.llm.pii.candidates import (
    FEATURE_EXPRESSIONS,
    CANDIDATE_GENERATORS,
    PII_KINDS,
    candidate_spans_sql,
)
from curbline.llm.pii.examples import generate_synthetic_examples
from curbline.llm.pii.expressions import let_sql, prefix_scan_sql
from curbline.llm.sampling import bounded_sample

_KIND_NAMES_SQL = f"array({', '.join(map(literal, PII_KINDS))})"
_FEATURE_ARRAY_SQL = f"array({', '.join(FEATURE_EXPRESSIONS)})"
_BASE_RULES = {
    index: generator.rule
    for index, generator in enumerate(CANDIDATE_GENERATORS)
    if generator.rule
}
_IS_BASE_SQL = f"span.generator IN ({', '.join(map(str, _BASE_RULES))})"


@dataclass(frozen=True)
class PiiDetector:
    """A trained model: boosted trees, a calibration intercept and slope, and a threshold for each of ``PII_KINDS``."""

    trees: tuple[ObliviousTree, ...]
    calibration: tuple[float, float]
    thresholds: tuple[float, ...]

    def spans(self, text_col: str = "text") -> Column:
        """Return all PII spans in ``text_col``, ordered by start and kind. A null text has no spans.

        Each span has ``kind``, ``start`` and exclusive ``end`` in code points, ``probability``, and a ``base`` flag for
        rule-based matches. Those are always kept and may overlap. Model spans are dropped if another span covers them.
        """
        return expr(self._spans_sql(quoted(text_col)))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans are merged and labeled with the first one's kind. Nulls and texts without PII are unchanged.
        """
        return docs.withColumn(
            "text", expr(let_sql("spans", self._spans_sql("text"), _redacted_sql()))
        )

    def _spans_sql(self, text_expr: str) -> str:
        # The struct field order makes each span sort after every span that covers it.
        scored_spans = f"""transform({candidate_spans_sql(text_expr)}, span -> named_struct(
            'start', span.start, 'shortness', -span.end, 'added', NOT {_IS_BASE_SQL},
            'doubt', 1 - {self._probability_sql()}, 'kind', span.kind, 'end', span.end))"""
        thresholds = (
            f"array({', '.join(f'{threshold}D' for threshold in self.thresholds)})"
        )
        selected_spans = f"sort_array(filter({scored_spans}, span -> 1 - span.doubt >= if(span.added, {thresholds}[span.kind], 1)))"
        return _format_spans_sql(_drop_covered_spans_sql(selected_spans))

    def _probability_sql(self) -> str:
        """Return SQL for the probability that ``span`` is PII: 0 or 1 if rule-based, else the calibrated model score."""
        intercept, slope = self.calibration
        tree_scores = ", ".join(tree.sql("features") for tree in self.trees)
        log_odds = let_sql(
            "features",
            _FEATURE_ARRAY_SQL,
            f"aggregate(array({tree_scores}), 0D, (total, vote) -> total + vote)",
        )
        rule_cases = " ".join(
            f"WHEN {index} THEN if({rule}, 1D, 0D)"
            for index, rule in _BASE_RULES.items()
        )
        return f"CASE span.generator {rule_cases} ELSE 1 / (1 + exp(-({intercept}D + {slope}D * {log_odds}))) END"


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, recall_weight: float = 2.0
) -> PiiDetector:
    """Train on ``text`` and its labeled ``spans`` (``start``, ``end``), hash-sampling at most ``max_candidates``.

    A candidate is positive if at least 80% of it lies within a labeled span. The trees are fitted on 75% of the texts.
    The rest are held out for Platt scaling (Platt, 1999) and threshold selection, where a false negative costs
    ``recall_weight`` times as much as a false positive.
    """
    overlap_condition = "5 * (least(truth.end, span.end) - greatest(truth.start, span.start)) >= 4 * (span.end - span.start)"
    candidates = (
        examples.selectExpr(
            "xxhash64(text) AS draw",
            "spans",
            f"explode_outer({candidate_spans_sql('text')}) AS span",
        )
        .filter(f"coalesce(NOT {_IS_BASE_SQL}, false)")
        .selectExpr(
            "draw",
            "span.kind",
            f"coalesce(exists(spans, truth -> {overlap_condition}), false)",
            _FEATURE_ARRAY_SQL,
        )
        .toDF("draw", "kind", "right", "features")
    )
    sample = bounded_sample(candidates, max_candidates, "draw", "features").collect()
    if len({(row.draw % 4 == 0, row.right) for row in sample}) < 4:
        raise ValueError(
            "The examples must give enough right and wrong candidates both to fit and to calibrate."
        )
    text_hashes, kinds, labels, features = map(np.array, zip(*sample))
    is_holdout = text_hashes % 4 == 0
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    log_odds, kinds, labels = (
        sum(tree.predict(features[is_holdout]) for tree in trees),
        kinds[is_holdout],
        labels[is_holdout],
    )
    intercept, slope = fit_logistic(log_odds, labels, ridge=1.0).round(4).tolist()
    probs = sigmoid(intercept + slope * log_odds)
    thresholds = [
        _select_threshold(probs[kinds == kind], labels[kinds == kind], recall_weight)
        for kind in range(len(PII_KINDS))
    ]
    return PiiDetector(tuple(trees), (intercept, slope), tuple(thresholds))


def train_default_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on synthetic sentences. The result is deterministic and independent of any corpus."""
    return train_detector(generate_synthetic_examples(spark))


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the break-even probability for redaction."""
    thresholds = np.arange(1, 20) / 20
    predictions = probs >= thresholds[:, None]
    cost = recall_weight * (labels & ~predictions).sum(axis=1) + (
        ~labels & predictions
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort((np.abs(thresholds - 1 / (1 + recall_weight)), cost))[0]]
    )


def _drop_covered_spans_sql(sorted_spans: str) -> str:
    """Return SQL that drops model-detected spans covered by an earlier span in ``sorted_spans``."""
    running_max_end = prefix_scan_sql(
        "transform(chosen, span -> span.end)", "greatest({}, {})"
    )
    uncovered_spans = "filter(chosen, (span, nth) -> NOT span.added OR span.end > coalesce(get(reach, nth - 1), 0))"
    return let_sql(
        "chosen", sorted_spans, let_sql("reach", running_max_end, uncovered_spans)
    )


def _format_spans_sql(spans: str) -> str:
    """Return SQL that converts spans to the order and schema described in :meth:`PiiDetector.spans`."""
    sorted_spans = f"sort_array(transform({spans}, span -> struct(span.start, span.kind, span.end, span.added, span.doubt)))"
    return f"""transform({sorted_spans}, span -> named_struct(
        'kind', {_KIND_NAMES_SQL}[span.kind], 'start', span.start, 'end', span.end,
        'probability', 1 - span.doubt, 'base', NOT span.added))"""


def _redacted_sql() -> str:
    """Return SQL that redacts ``spans`` from ``text``.

    Slicing UTF-8 by code point rescans from the start for every span, so the text is sliced as UTF-32. Each slice is
    prefixed with a byte order mark (BOM) so that the decoder does not mistake a character in the text for one.
    """

    def slice_sql(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    prev_end = "coalesce(get(reach, nth - 1), 0)"
    redacted_segment = f"if(span.start < {prev_end}, '', {slice_sql(prev_end, 'span.start')} || '[' || upper(span.kind) || ']')"
    trailing_text = slice_sql("element_at(reach, -1)", "int(length(wide) / 4)")
    redacted_text = f"array_join(transform(spans, (span, nth) -> {redacted_segment}), '') || {trailing_text}"
    running_max_end = prefix_scan_sql(
        "transform(spans, span -> span.end)", "greatest({}, {})"
    )
    utf32_text = "encode(make_valid_utf8(text), 'UTF-32')"
    return f"if(size(spans) = 0, text, {let_sql('wide', utf32_text, let_sql('reach', running_max_end, redacted_text))})"
