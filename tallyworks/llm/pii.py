"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Generators produce overlapping candidate spans, boosted trees score each on its format and context, and a
calibrated threshold per PII kind selects the spans to redact. The trees are compiled to SQL, so the corpus is
processed by a single projection in the JVM, with no shuffle or Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyworks.llm.calibration import best_threshold, platt_scaling, sigmoid
from tallyworks.llm.corpus import text_or_empty
from tallyworks.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    prefix_scan_sql,
    with_candidates,
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a redaction probability threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        log_odds = self.trees.log_odds_sql(
            [f"{features}[{i}]" for i in range(len(FEATURES))]
        )
        return f"1 / (1 + exp(-({self.slope}D * {log_odds} + {self.intercept}D)))"


def fit_pii_model(
    examples: DataFrame, max_candidates: int = 50_000, recall_weight: float = 1.0
) -> PiiModel:
    """Train a model on texts with fully annotated PII ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches a span. Up to ``max_candidates`` are sampled by hash, and those from
    75% of the texts train the trees. The rest are held out for calibration and to choose each kind's threshold by
    maximising the F-score. A ``recall_weight`` above 1 penalises false negatives more than false positives.
    """
    examples_with_candidates = with_candidates(
        examples.select(text_or_empty().alias("text"), "spans")
    )
    candidates = examples_with_candidates.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.explode_outer("candidates").alias("c"),
    )
    label_sql = "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end) IS TRUE AS label"
    labelled = candidates.filter("c IS NOT NULL").selectExpr(
        "draw", "c.kind", "c.features", label_sql
    )
    rows = labelled.orderBy("draw", "features", "label").limit(max_candidates).collect()

    features = np.array([row.features for row in rows], float).reshape(
        len(rows), len(FEATURES)
    )
    labels, kinds = np.array([row.label for row in rows], int), np.array(
        [row.kind for row in rows], str
    )
    held_out = np.array([row.draw % 4 == 0 for row in rows], bool)
    trees = fit_boosted_trees(
        features[~held_out], labels[~held_out], trees=40, depth=5, learning_rate=0.4
    )
    log_odds, labels, kinds = (
        trees.log_odds(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = platt_scaling(log_odds, labels)
    probabilities = sigmoid(slope * log_odds + intercept)
    thresholds = {
        kind: best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``redacted`` text, with spans replaced by tags like ``<EMAIL>``.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the model's ``probability``.
    Well-formed email and IPv4 addresses, card numbers that pass the Luhn check and international phone numbers
    are marked ``certain`` and always included. The model adds other spans unless they are contained in another.
    Spans are sorted by start, then in ``PII_KINDS`` order. Where spans overlap, their union is redacted.

    Rows are processed independently, so null and duplicate ids pass through. A null text has no spans and becomes
    an empty string. Texts are searched without truncation. Other columns are ignored regardless of name, and empty
    input produces empty output.
    """
    kinds_sql = ", ".join(f"'{kind}'" for kind in PII_KINDS)
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {value}D" for kind, value in model.thresholds.items()
    )
    # Structs sort field by field, so spans with the same start are ordered longest first, then most confident first.
    scored_sql = f"""transform(candidates, c -> named_struct(
        'start', c.start, 'minus_end', -c.end, 'learned', NOT c.certain,
        'doubt', 1 - {model.probability_sql("c.features")}, 'kind', c.kind))"""
    selected_sql = f"sort_array(filter({scored_sql}, s -> NOT s.learned OR 1 - s.doubt > CASE s.kind {threshold_cases} END))"
    running_max_end_sql = prefix_scan_sql(
        "transform(selected, s -> -s.minus_end)", "greatest({}, {})"
    )
    resolved_sql = f"""filter(
        zip_with(selected, array_prepend({running_max_end_sql}, 0), (s, covered) -> named_struct(
            'start', s.start, 'rank', array_position(array({kinds_sql}), s.kind), 'end', -s.minus_end, 'kind', s.kind,
            'certain', NOT s.learned, 'probability', 1 - s.doubt, 'covered', covered)),
        s -> s.certain OR s.end > s.covered)"""
    spans_sql = "transform(sort_array(placed), s -> struct(s.kind, s.start, s.end, s.certain, s.probability))"
    return (
        with_candidates(docs.select("doc_id", text_or_empty().alias("text")))
        .selectExpr("doc_id", "text", f"{selected_sql} AS selected")
        .selectExpr("doc_id", "text", f"{resolved_sql} AS placed")
        .selectExpr(
            "doc_id",
            f"{spans_sql} AS spans",
            f"if(size(placed) = 0, text, {_REDACTION_SQL}) AS redacted",
        )
    )


# UTF-32 is fixed-width, so slicing does not rescan the text from the start. Prepending a byte-order mark (BOM)
# prevents decoding from stripping a BOM at the start of a slice.
_REDACTION_SQL = """transform(array(encode(text, 'UTF-32')), wide -> concat(
    array_join(transform(filter(placed, s -> s.end > s.covered), s -> concat(
        decode(concat(X'0000FEFF', substr(wide, 4 * s.covered + 1, 4 * greatest(s.start - s.covered, 0))), 'UTF-32'),
        '<', upper(s.kind), '>')), ''),
    substr(text, array_max(placed.end) + 1)))[0]"""
