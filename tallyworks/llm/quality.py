"""Document quality classifier using histogram gradient-boosted trees over full-text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import RaggedArray
from tallyworks.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyworks.llm.calibration import sigmoid
from tallyworks.llm.corpus import sample_labelled_documents
from tallyworks.llm.tasks import map_texts
from tallyworks.llm.words import Words, ngrams

MIN_QUALITY = 0.3

_BYTE_CLASSES = {
    "symbol": bytes(range(128)),
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "space": b" \t\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
}
# A byte listed in several classes is assigned to the last one.
_CLASS_OF_BYTE = np.array(
    [
        max(i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
) -> BoostedTrees:
    """Train on at most ``max_examples`` labelled documents, collecting their statistics to the driver, not their text.

    Examples are deduplicated by id. With no labelled documents, the model scores every text 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, label_col, max_examples)
    features_df = sample_df.select(
        "doc_id",
        "label",
        map_texts(_statistics_lists, "array<double>").alias("statistics"),
    )
    examples_df = features_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    table = examples_df.toArrow().sort_by("doc_id")
    features = RaggedArray.from_arrow(table["statistics"]).values.reshape(
        len(table), -1 if len(table) else 0
    )
    return fit_boosted_trees(features, table["label"].to_numpy())


def quality_score(model: BoostedTrees) -> Column:
    """Return the probability that ``text`` is of good quality. No other column is used; null is scored as empty."""
    return map_texts(
        lambda texts: pa.array(sigmoid(model.log_odds(_statistics_matrix(texts)))),
        "double",
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns regardless of their names.

    Each row is scored independently on its untruncated text, so there is no shuffle, and duplicate rows and null ids
    need no special handling. Null text is treated as empty, and empty input produces an empty result.
    """
    return docs.filter(quality_score(model) >= min_score)


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic length, composition and repetition features for each text.

    Ratios with a zero denominator are 0.
    """
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    vocabulary, word_counts = hashes.distinct()
    byte_class = _CLASS_OF_BYTE[words.texts.values]
    n_classes = len(_BYTE_CLASSES)
    n_bytes = words.texts.lengths
    bytes_by_class = np.bincount(
        words.texts.rows() * n_classes + byte_class, minlength=len(texts) * n_classes
    )

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(hashes.lengths, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return divide_by_word_count(words.per_text(values).reduce(dtype=np.int64))

    def compute_duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngram_hashes = ngrams(hashes, n)
        return (ngram_hashes.lengths - ngram_hashes.distinct()[0].lengths) / np.maximum(
            ngram_hashes.lengths, 1
        )

    return {
        "words": hashes.lengths,
        "mean_word_bytes": average_over_words(words.lengths),
        "short_words": average_over_words((words.lengths > 1) & (words.lengths <= 3)),
        "one_byte_words": average_over_words(words.lengths == 1),
        "long_words": average_over_words(words.lengths > 15),
        "words_ending_in_symbol": average_over_words(
            byte_class[words.starts + words.lengths - 1] == 0
        ),
        "distinct_words": divide_by_word_count(vocabulary.lengths),
        "words_used_once": divide_by_word_count(
            vocabulary.keep(word_counts == 1).lengths
        ),
        "commonest_word": divide_by_word_count(
            vocabulary.with_values(word_counts).reduce(np.maximum)
        ),
        "repeated_bigrams": compute_duplicate_ngram_ratio(2),
        "repeated_five_grams": compute_duplicate_ngram_ratio(5),
        **{
            f"{name}_bytes": bytes_by_class[i::n_classes] / n_bytes
            for i, name in enumerate(_BYTE_CLASSES)
        },
    }


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _statistics_lists(texts: pa.Array) -> pa.Array:
    matrix = _statistics_matrix(texts)
    return RaggedArray.of_lengths(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).to_arrow()
