"""Toxicity scoring with a learned lexicon, fuzzy matching and context-dependent hit weights."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.levenshtein import TermTrie
from docmart.llm.support.arrays import (
    sizes_to_bounds,
    combine,
    pad_rows,
    row_sums,
    sliding_window_columns,
    window_starts,
)
from docmart.llm.support.batches import Columns, make_list_array, map_rows, map_slices
from docmart.llm.support.frames import sanitize_text, with_struct_fields
from docmart.llm.support.learning import (
    NUM_FOLDS,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from docmart.llm.support.words import (
    TokenizedBatch,
    make_byte_class,
    flatten_bytes,
    from_bytes,
    hash_words,
)

# Minimum ratio of a learned term's frequency in toxic texts to its frequency in clean texts.
MIN_RATE_RATIO = 10
# Multipliers on a hit's weight: per edit, inside quotation marks, after a reporting word, and near a
# second-person word (only if the hit is neither quoted nor reported).
PER_EDIT = 0.8
QUOTED = 0.2
REPORTED = 0.5
ADDRESSED = 2.0
# Window sizes in words: one for context cues, and a wider one for summing hit weights into a burst score.
CONTEXT_WORDS, BURST_WORDS = 4, 100

# Cue words for reported speech and for addressing the reader, in English, German, French and Spanish.
REPORTING_WORDS = """said says wrote writes called calls calling quoted quote word words term terms slur insult
    sagte schrieb nannte wort begriff disait écrit traité mot terme dijo escribió llamó palabra término""".split()
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dein deine euch toi vous tú eres usted".split()
)

# Prior coefficients for (intercept, total hit weight, maximum burst score, text length).
PRIOR_WEIGHTS = np.array([-3.0, 3.0, 1.0, 0.0])

_MASKING_SYMBOLS = "@$*!"
_WORD_BYTE_CLASS = make_byte_class(rb"[a-z0-9@$*!\x80-\xff]")
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_HITS_SCHEMA = "array<struct<start: long, end: long, term: string, edits: int, quoted: boolean, weight: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms with their exact and fuzzy match weights. ``ordinary`` holds the sorted hashes of benign words.

    A benign word is never treated as a misspelling. The more benign words there are within a term's edit
    distance limit, the lower the weight of fuzzy matches to that term.
    """

    terms: list[str]
    weights: np.ndarray
    misspelt_weights: np.ndarray
    ordinary: np.ndarray
    trie: TermTrie

    @classmethod
    def of(cls, weights: dict[str, float], benign_words: pa.Array) -> Lexicon:
        terms = sorted(weights)
        trie = TermTrie(terms)
        exact_weights = np.array([weights[term] for term in terms])
        benign_words = benign_words.filter(
            pc.invert(pc.is_in(benign_words, pa.array(terms, benign_words.type)))
        )
        neighbour_counts = np.bincount(
            trie.matches(benign_words)[1], minlength=len(terms)
        )
        benign_hashes = np.union1d(hash_words(benign_words), hash_words(pa.array([""])))
        return cls(
            terms,
            exact_weights,
            exact_weights / (1 + neighbour_counts) ** 2,
            benign_hashes,
            trie,
        )

    def best_matches(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest term's index, edit distance and weight for each word. Unmatched words have weight 0."""
        hashes = hash_words(words)
        candidate_indices = np.flatnonzero(
            self.ordinary.take(np.searchsorted(self.ordinary, hashes), mode="clip")
            != hashes
        )
        matched_indices, term_indices, edits = self.trie.matches(
            words.take(candidate_indices)
        )
        weights = np.where(
            edits == 0,
            self.weights[term_indices],
            self.misspelt_weights[term_indices] * PER_EDIT**edits,
        )
        rank_order = np.lexsort((term_indices, -weights, edits))
        best_indices = rank_order[
            np.unique(matched_indices[rank_order], return_index=True)[1]
        ]
        columns = tuple(
            np.zeros(len(words), values.dtype)
            for values in (term_indices, edits, weights)
        )
        for column, values in zip(columns, (term_indices, edits, weights), strict=True):
            column[candidate_indices[matched_indices[best_indices]]] = values[
                best_indices
            ]
        return columns


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``toxicity`` probability and the contributing ``hits``, as end-exclusive code point spans.

        Only the text column is read, and no shuffle is needed. Null or empty text gets no hits and the baseline score.
        """
        score_fn = partial(_score, documents.sparkSession.sparkContext.broadcast(self))
        return with_struct_fields(
            documents,
            map_rows(
                score_fn,
                f"toxicity double, hits {_HITS_SCHEMA}",
                sanitize_text(text_col),
            ),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    terms: Iterable[str] = (),
    max_examples: int = 20_000,
    max_bytes: int = 128 << 20,
    label_col: str = "toxic",
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn a lexicon that extends the single-word seed ``terms``, and fit a logistic regression on its hits.

    Training samples at most ``max_examples`` labelled documents and ``max_bytes``, which also bounds the model
    size. Each fold's features are computed with an out-of-fold lexicon, so the probabilities are calibrated
    for unseen texts. Without labels, the model falls back to the seed terms and ``PRIOR_WEIGHTS``.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label_col, max_examples, max_bytes, doc_id_col, text_col
    )
    seed_weights = dict.fromkeys(
        _normalize_spellings(_tokenize(pa.array(list(terms), pa.string()))).to_pylist(),
        1.0,
    )
    words, counts = _count_word_occurrences(sample_df)
    out_of_fold_lexicons = [
        _learn_lexicon(words, np.delete(counts, fold, axis=2), seed_weights)
        for fold in range(NUM_FOLDS)
    ]
    feature_fn = partial(
        _compute_fold_features,
        documents.sparkSession.sparkContext.broadcast(out_of_fold_lexicons),
    )
    examples = map_slices(
        sample_df, feature_fn, "label int, features array<double>"
    ).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    weights = fit_logistic(
        features, examples["label"].to_numpy(), PRIOR_WEIGHTS, pull=0.2
    )
    return ToxicityModel(_learn_lexicon(words, counts, seed_weights), weights)


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    """Lowercase and tokenize texts, replacing non-ASCII punctuation and symbols. Character offsets are preserved."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    return TokenizedBatch(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "),
        _WORD_BYTE_CLASS,
    )


def _normalize_spellings(words: TokenizedBatch) -> pa.Array:
    """Return the vocabulary with leading and trailing masking symbols trimmed and leetspeak decoded."""
    trimmed = pc.ascii_trim(words.vocabulary, _MASKING_SYMBOLS)
    data, bounds = flatten_bytes(trimmed)
    decoded = from_bytes(
        np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8), bounds
    )
    return pc.if_else(pc.ascii_is_decimal(trimmed), trimmed, decoded)


def _extract_word_contexts(batch: pa.RecordBatch) -> Columns:
    words = _tokenize(batch["text"])
    hashes, bounds = pad_rows(words.hashes, words.bounds, 1, 1)
    label_fold_ids = batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy()
    return {
        "word": _normalize_spellings(words).take(words.codes),
        "context": combine(*sliding_window_columns(hashes, 3))[
            window_starts(bounds, 3)
        ].astype(np.int32),
        "cell": label_fold_ids[words.text_numbers],
    }


def _count_word_occurrences(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the words that occur more than once, and their counts indexed by word, label and fold.

    Occurrences are deduplicated by trigram context, so duplicate texts and boilerplate do not inflate the counts.
    """
    contexts_df = map_slices(
        sample_df, _extract_word_contexts, "word string, context int, cell int"
    ).filter(F.col("word") != "")
    deduplicated_df = contexts_df.groupBy("word", "context").agg(
        F.min("cell").alias("cell")
    )
    label_fold_counts = F.array(
        [
            F.count_if(F.col("cell") == label_fold_id).cast("int")
            for label_fold_id in range(2 * NUM_FOLDS)
        ]
    )
    counts_df = deduplicated_df.groupBy("word").agg(
        label_fold_counts.alias("uses"), F.count("*").alias("total")
    )
    table = counts_df.filter(F.col("total") > 1).drop("total").toArrow()
    return table["word"].combine_chunks(), table[
        "uses"
    ].combine_chunks().flatten().to_numpy().reshape(-1, 2, NUM_FOLDS)


def _learn_lexicon(
    words: pa.Array, counts: np.ndarray, seed_weights: dict[str, float]
) -> Lexicon:
    """Build a lexicon from the seed terms and the words overrepresented in toxic texts.

    A learned term's weight is one minus the estimated false discovery rate among words with the same toxic and
    clean counts. Candidates with a weight below 0.5 are dropped.
    """
    clean_counts, toxic_counts = counts.sum(axis=2).T
    toxic_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    in_multiple_folds = (counts[:, 1] > 0).sum(axis=1) > 1
    candidate_indices = np.flatnonzero(
        in_multiple_folds
        & (
            toxic_counts * (1 - toxic_rate)
            >= MIN_RATE_RATIO * clean_counts * toxic_rate
        )
    )
    count_pairs = np.column_stack([toxic_counts, clean_counts])[candidate_indices]
    unique_pairs, pair_indices, observed = np.unique(
        count_pairs, axis=0, return_inverse=True, return_counts=True
    )
    frequency_histogram = np.bincount(toxic_counts + clean_counts)
    expected = np.array(
        [
            frequency_histogram[toxic + clean] * _binomial_pmf(toxic, clean, toxic_rate)
            for toxic, clean in unique_pairs.tolist()
        ]
    )
    weights = (1 - expected / observed)[pair_indices]
    learned_weights = dict(
        zip(
            words.take(candidate_indices[weights >= 0.5]).to_pylist(),
            weights[weights >= 0.5],
            strict=True,
        )
    )
    return Lexicon.of(
        learned_weights | seed_weights,
        words.filter(clean_counts >= toxic_counts.clip(1)),
    )


def _binomial_pmf(successes: int, failures: int, probability: float) -> float:
    log_coefficient = (
        math.lgamma(successes + failures + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(failures + 1)
    )
    return math.exp(
        log_coefficient
        + successes * math.log(probability)
        + failures * math.log1p(-probability)
    )


def _read(lexicon: Lexicon, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each text's feature vector, in the order of ``PRIOR_WEIGHTS``, and its lexicon hits."""
    words = _tokenize(texts)
    normalized_vocabulary = _normalize_spellings(words)
    term_indices, edits, weights = lexicon.best_matches(normalized_vocabulary)
    hit_indices = np.flatnonzero((weights > 0)[words.codes])
    codes = words.codes[hit_indices]
    text_indices = words.text_numbers[hit_indices]

    def find_window_bounds(
        positions: np.ndarray, before: int, after: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of the sorted ``positions`` within each hit's window, clipped to its text."""
        start = np.maximum(hit_indices - before, words.bounds[text_indices])
        end = np.minimum(hit_indices + after, words.bounds[text_indices + 1])
        return np.searchsorted(positions, start), np.searchsorted(positions, end)

    def has_cue(cues: list[str], after: int) -> np.ndarray:
        is_cue = pc.is_in(
            normalized_vocabulary, pa.array(cues, normalized_vocabulary.type)
        ).to_numpy(zero_copy_only=False)
        return np.less(
            *find_window_bounds(
                np.flatnonzero(is_cue[words.codes]), CONTEXT_WORDS, after
            )
        )

    is_quoted = _is_quoted(words, words.starts[hit_indices])
    is_reported = has_cue(REPORTING_WORDS, 0)
    is_addressed = (
        has_cue(SECOND_PERSON_WORDS, CONTEXT_WORDS + 1) & ~is_quoted & ~is_reported
    )
    scores = (
        weights[codes]
        * QUOTED**is_quoted
        * REPORTED**is_reported
        * ADDRESSED**is_addressed
    )

    burst_scores = np.zeros(len(hit_indices))
    max_burst_scores = np.zeros(len(texts))
    start, end = find_window_bounds(hit_indices, 0, BURST_WORDS)
    for offset in range((end - start).max(initial=0)):
        burst_scores += np.where(
            start + offset < end, scores.take(start + offset, mode="clip"), 0
        )
    np.maximum.at(max_burst_scores, text_indices, burst_scores)
    raw_features = [
        row_sums(scores, np.searchsorted(hit_indices, words.bounds)),
        max_burst_scores,
        words.counts / BURST_WORDS,
    ]
    matched_terms = pa.array(lexicon.terms, pa.string()).take(term_indices[codes])
    spans = words.spans(
        hit_indices,
        hit_indices,
        term=matched_terms,
        edits=edits[codes],
        quoted=is_quoted,
        weight=scores,
    )
    return np.column_stack([np.ones(len(texts)), *np.log1p(raw_features)]), spans


def _is_quoted(words: TokenizedBatch, byte_offsets: np.ndarray) -> np.ndarray:
    """Return whether each byte offset is between a pair of quotation marks on the same line."""
    quote_offsets = np.flatnonzero(words.data == ord('"'))
    line_bounds = np.union1d(np.flatnonzero(words.data == ord("\n")), words.text_bounds)
    line_indices = np.searchsorted(line_bounds, byte_offsets, "right")
    quotes_before_line, quotes_before_offset, quotes_before_line_end = np.searchsorted(
        quote_offsets,
        [line_bounds[line_indices - 1], byte_offsets, line_bounds[line_indices]],
    )
    return ((quotes_before_offset - quotes_before_line) % 2 == 1) & (
        quotes_before_line_end > quotes_before_offset
    )


def _compute_fold_features(lexicons: Broadcast, batch: pa.RecordBatch) -> Columns:
    folds = [batch.filter(pc.equal(batch["fold"], fold)) for fold in range(NUM_FOLDS)]
    features = np.concatenate(
        [
            _read(lexicon, fold["text"])[0]
            for lexicon, fold in zip(lexicons.value, folds)
        ]
    )
    bounds = sizes_to_bounds(np.full(len(features), len(PRIOR_WEIGHTS)))
    return {
        "label": pa.concat_arrays([fold["label"] for fold in folds]),
        "features": make_list_array(bounds, features.ravel()),
    }


def _score(model: Broadcast, texts: pa.Array) -> Columns:
    features, hits = _read(model.value.lexicon, texts)
    return {
        "toxicity": sigmoid((features * model.value.weights).sum(axis=1)),
        "hits": hits,
    }
