"""Text quality filtering with two heuristic rules and a calibrated classifier over hashed n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from docmart.llm.support.arrays import (
    sizes_to_bounds,
    combine,
    range_coverage_mask,
    factorize,
    is_repeated,
    bounds_to_row_indices,
    row_sums,
    sliding_window_columns,
)
from docmart.llm.support.batches import (
    MAX_SLICE_BYTES,
    Columns,
    make_list_array,
    map_rows,
    slice_by_size,
)
from docmart.llm.support.frames import sanitize_text, with_struct_fields
from docmart.llm.support.learning import (
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from docmart.llm.support.scratch import ScratchStorage
from docmart.llm.support.words import TokenizedBatch, is_utf8_char_start, to_code_points

# A text fails the rules if it has too few words, or too high a percentage of them in repeated five-word windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

WORD_GRAMS, CHARACTER_GRAMS = (1, 2), (2, 3)
FEATURE_BITS = 17

_SYMBOL_PATTERN = "[#*$%&|<>]"
_RULE_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
# Sentinel feature index for an n-gram that runs past the end of its text. Its weight is always 0.
_NO_NGRAM_INDEX = 1 << FEATURE_BITS


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-grams, with ``weights`` and ``bias`` scaled to produce calibrated log-odds."""

    weights: np.ndarray
    bias: float

    def judge(
        self, documents: DataFrame, min_probability: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add the ``add_text_metrics`` columns, a ``quality`` probability and a ``kept`` flag.

        A text is kept if it passes the rules and its quality is at least ``min_probability``. Null and empty
        texts have no words and fail the rules. Does not shuffle.
        """
        score_batch = partial(
            _score_texts,
            documents.sparkSession.sparkContext.broadcast(self),
            min_probability,
        )
        return with_struct_fields(
            documents,
            map_rows(
                score_batch,
                f"{_RULE_METRICS_SCHEMA}, quality double, kept boolean",
                sanitize_text(text),
            ),
        )

    def margins(self, texts: pa.Array, words: TokenizedBatch) -> np.ndarray:
        mean_weights = [
            row_sums(self.weights[indices], bounds) / np.diff(bounds).clip(1)
            for indices, bounds in _iter_ngram_features(texts, words)
        ]
        return self.bias + sum(mean_weights)


def add_text_metrics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add text metrics and a ``base_failed`` flag for texts that fail the heuristic rules.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` their code points. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by five-word
    windows that occur more than once in the text.
    """
    return with_struct_fields(
        documents,
        map_rows(
            lambda texts: _compute_text_metrics(texts, TokenizedBatch(texts)),
            _RULE_METRICS_SCHEMA,
            sanitize_text(text),
        ),
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 64 << 20,
    penalty: float = 0.01,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a logistic regression on a sample of labelled documents, capped at ``max_examples`` and ``max_bytes``.

    Only texts that pass the rules are used for training, since the rest are rejected regardless of their score.
    One fold is held out for probability calibration (Platt, 1999). If either class is missing from the training
    set, the model predicts the smoothed positive rate for every text.
    """
    sample = sample_labelled_documents(
        documents, labels, label, max_examples, max_bytes, doc_id, text
    )
    sample = (
        add_text_metrics(sample)
        .filter(~F.col("base_failed"))
        .select("text", "label", "fold")
    )
    sample = ScratchStorage(documents.sparkSession).write(sample)
    train_df = sample.filter(F.col("fold") > 0)
    calibration_df = sample.filter(F.col("fold") == 0)
    num_positive, num_negative = train_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not num_positive or not num_negative:
        return QualityModel(
            np.zeros(_NO_NGRAM_INDEX + 1, np.float32),
            math.log((num_positive + 1) / (num_negative + 1)),
        )
    return _calibrate_model(
        _train_logistic_regression(train_df, penalty), calibration_df
    )


def _train_logistic_regression(examples: DataFrame, penalty: float) -> QualityModel:
    # Import lazily so that workers, which import this module for scoring, avoid the cost of loading MLlib.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import VectorUDT

    schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
    estimator = LogisticRegression(regParam=penalty, elasticNetParam=0.5, maxIter=30)
    lr_model = estimator.fit(examples.mapInArrow(_to_sparse_vectors, schema))
    return QualityModel(
        np.append(lr_model.coefficients.toArray(), 0).astype(np.float32),
        lr_model.intercept,
    )


def _calibrate_model(model: QualityModel, examples: DataFrame) -> QualityModel:
    margin = map_rows(
        lambda texts: {"value": model.margins(texts, TokenizedBatch(texts))},
        "value double",
        F.col("text"),
    )
    scored = examples.select("label", margin["value"].alias("margin")).toArrow()
    is_positive = scored["label"].to_numpy() == 1
    margins = scored["margin"].to_numpy()
    if is_positive.all() or not is_positive.any():
        return model
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    slope, intercept = fit_logistic(
        np.column_stack([margins, np.ones(len(margins))]),
        targets,
        np.array([1, 0]),
        pull=0.1,
    )
    return replace(
        model,
        weights=(slope * model.weights).astype(np.float32),
        bias=slope * model.bias + intercept,
    )


def _iter_ngram_features(
    texts: pa.Array, words: TokenizedBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index at every word or character position, and the row bounds."""
    # Map consecutive duplicate words to one shared token, so that weights learned for repetition apply to any word.
    repeats_previous = np.append(
        False, (np.diff(words.codes) == 0) & (np.diff(words.text_numbers) == 0)
    )[: len(words)]
    word_tokens = np.where(repeats_previous, 0, words.hashes).astype(np.uint32)
    for length in WORD_GRAMS:
        yield _hash_ngrams(word_tokens, words.bounds, length), words.bounds
    code_points, bounds = to_code_points(texts)
    for length in CHARACTER_GRAMS:
        yield _hash_ngrams(code_points, bounds, length), bounds


def _hash_ngrams(tokens: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(tokens), length, np.uint32)
    for column in sliding_window_columns(
        np.append(tokens, np.zeros(length - 1, np.uint32)), length
    ):
        hashes ^= hashes >> np.uint32(15)
        hashes += column
        hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - FEATURE_BITS)
    for offset_from_end in range(1, length):
        hashes[(bounds[1:] - offset_from_end)[np.diff(bounds) >= offset_from_end]] = (
            _NO_NGRAM_INDEX
        )
    return hashes


def _to_sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each text to relative n-gram frequencies in MLlib's sparse vector layout."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), MAX_SLICE_BYTES // 4
        ):
            texts = batch["text"][row_slice]
            flat_indices = []
            frequencies = []
            for indices, bounds in _iter_ngram_features(texts, TokenizedBatch(texts)):
                unique_indices, counts = np.unique(
                    (bounds_to_row_indices(bounds) * _NO_NGRAM_INDEX + indices)[
                        indices < _NO_NGRAM_INDEX
                    ],
                    return_counts=True,
                )
                flat_indices.append(unique_indices)
                frequencies.append(
                    counts / np.diff(bounds)[unique_indices // _NO_NGRAM_INDEX]
                )
            flat_indices, inverse = np.unique(
                np.concatenate(flat_indices), return_inverse=True
            )
            bounds = np.searchsorted(
                flat_indices, np.arange(len(texts) + 1) * _NO_NGRAM_INDEX
            )
            vectors = {
                "type": np.zeros(len(texts), np.int8),
                "size": np.full(len(texts), _NO_NGRAM_INDEX, np.int32),
                "indices": make_list_array(
                    bounds, (flat_indices % _NO_NGRAM_INDEX).astype(np.int32)
                ),
                "values": make_list_array(
                    bounds, np.bincount(inverse, np.concatenate(frequencies))
                ),
            }
            features = pa.record_batch(vectors).to_struct_array()
            yield pa.record_batch(
                {"label": batch["label"][row_slice], "features": features}
            )


def _compute_text_metrics(
    texts: pa.Array, words: TokenizedBatch
) -> dict[str, np.ndarray]:
    starts, hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = starts[is_repeated(combine(words.text_numbers[starts], hashes))]
    repeat_word_counts = row_sums(
        range_coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW),
        words.bounds,
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.match_substring_regex(
        lines.flatten(), r"[^\x20\x09-\x0D]"
    ).to_numpy(zero_copy_only=False)
    line_text_indices = bounds_to_row_indices(
        sizes_to_bounds(pc.list_value_length(lines).to_numpy())
    )[is_nonblank]
    distinct_line_keys = factorize(
        (line_text_indices << 32)
        + lines.flatten().dictionary_encode().indices.to_numpy()[is_nonblank]
    )[0]
    line_counts, distinct_line_counts = (
        np.bincount(indices, minlength=len(texts))
        for indices in (line_text_indices, distinct_line_keys >> 32)
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            words.in_word & is_utf8_char_start(words.data), words.text_bounds
        ),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy(),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": repeat_word_counts,
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * repeat_word_counts > MAX_REPEAT_PERCENT * words.counts),
    }


def _score_texts(model: Broadcast, min_probability: float, texts: pa.Array) -> Columns:
    words = TokenizedBatch(texts)
    metrics = _compute_text_metrics(texts, words)
    quality = sigmoid(model.value.margins(texts, words))
    return metrics | {
        "quality": quality,
        "kept": ~metrics["base_failed"] & (quality >= min_probability),
    }
