"""Multinomial logistic regression that predicts a paragraph's license family from word n-grams.

The model is trained on templates augmented with random context. The unknown class consists of
corpus paragraphs, hard negatives and grants of unrecognized licenses. A quarter of the examples is
held out for probability calibration.
"""

import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from saleclock.llm.arrays import (
    lookup_sorted,
    lengths_to_run_ids,
    find_equal_runs,
    concat_ranges,
)
from saleclock.llm.license_templates import GRANT_TEMPLATES, HARD_NEGATIVES
from saleclock.llm.words import find_words, ngram_hashes

UNKNOWN = "unknown"
# Words are runs of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
NGRAM_WIDTHS = (1, 2, 3)
EXAMPLES_PER_FAMILY = 320

_EPOCHS = 8
_BATCH = 128
_LEARNING_RATE = 0.5
_DECAY = 1e-4
# Corpus paragraphs this similar to a template may be notices, so they are not used as negatives.
_SUSPECTED_LICENSE_SIMILARITY = 0.4


class Features(NamedTuple):
    """A binary CSR matrix: row r has ones at columns[offsets[r] : offsets[r + 1]]."""

    columns: np.ndarray
    offsets: np.ndarray

    def dense(self, rows: np.ndarray, n_features: int) -> np.ndarray:
        starts = self.offsets[rows]
        counts = self.offsets[rows + 1] - starts
        matrix = np.zeros((len(rows), n_features), np.float32)
        matrix[
            lengths_to_run_ids(counts), self.columns[concat_ranges(starts, counts)]
        ] = 1
        return matrix

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.offsets) - 1, weights.shape[1]), np.float32)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            weights[self.columns], self.offsets[nonempty_rows]
        )
        return sums


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier in which class 0 is the unknown class.

    `templates` holds the normalized weight of each n-gram in each template.
    """

    classes: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: np.ndarray
    template_classes: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        return _softmax(features.times(self.weights) + self.bias)

    def similarity(self, features: Features, row: int, predicted_class: int) -> float:
        """Return the paragraph's highest weighted n-gram coverage of any template in the class."""
        ngram_indices = features.columns[
            features.offsets[row] : features.offsets[row + 1]
        ]
        coverage = self.templates[ngram_indices].sum(axis=0)
        return min(1.0, float(coverage[self.template_classes == predicted_class].max()))


def extract_paragraph_features(
    ngrams: np.ndarray, hashes: np.ndarray, paragraph_starts: np.ndarray
) -> Features:
    """Build binary features marking which of the sorted `ngrams` each paragraph contains.

    Paragraph p starts at word index `paragraph_starts[p]`.
    """
    paragraph_ids = lengths_to_run_ids(np.diff(paragraph_starts))
    cells = []
    for width in NGRAM_WIDTHS:
        positions, columns = lookup_sorted(ngrams, ngram_hashes(hashes, width))
        within_paragraph = (
            paragraph_ids[positions] == paragraph_ids[positions + width - 1]
        )
        cells.append(
            paragraph_ids[positions[within_paragraph]] << 32 | columns[within_paragraph]
        )
    cells = np.sort(np.concatenate(cells))
    cells = cells[find_equal_runs(cells)[0]]
    return Features(
        cells & 0xFFFFFFFF,
        np.searchsorted(cells >> 32, np.arange(len(paragraph_starts))),
    )


def fit_model(
    templates: Sequence[tuple[str, str]], background: Sequence[str], seed: int
) -> LicenseModel:
    """Fit the classifier on (family, text) templates, with `background` paragraphs as negatives."""
    classes = (UNKNOWN, *sorted({family for family, _ in templates}))
    template_classes = np.array([classes.index(family) for family, _ in templates])
    template_texts = [text for _, text in templates]
    ngrams = _build_ngram_vocabulary([*template_texts, *HARD_NEGATIVES])
    template_weights = _compute_template_weights(
        _extract_text_features(ngrams, template_texts), template_classes, len(ngrams)
    )

    similarities = (
        _extract_text_features(ngrams, background).times(template_weights).max(axis=1)
    )
    negatives = [
        text
        for text, score in zip(background, similarities)
        if score < _SUSPECTED_LICENSE_SIMILARITY
    ]
    families, texts = zip(
        *_generate_training_examples(templates, negatives, random.Random(seed))
    )
    labels = np.array([classes.index(family) for family in families])
    features = _extract_text_features(ngrams, texts)
    rows = np.arange(len(texts))
    held_out = rows % 4 == 0

    weights, bias = _fit_adagrad(
        features, labels, rows[~held_out], (len(ngrams), len(classes))
    )
    scale, shift = _calibrate(
        (features.times(weights) + bias)[held_out], labels[held_out]
    )
    calibrated = scale * weights, scale * bias + shift
    return LicenseModel(
        classes, ngrams, *calibrated, template_weights, template_classes
    )


def _build_ngram_vocabulary(texts: Sequence[str]) -> np.ndarray:
    words = find_words(pa.array(texts, pa.string()), SEPARATORS)
    hashes_per_text = np.split(words.hashes, words.first[1:-1])
    return np.unique(
        np.concatenate(
            [ngram_hashes(*args) for args in product(hashes_per_text, NGRAM_WIDTHS)]
        )
    )


def _extract_text_features(ngrams: np.ndarray, texts: Sequence[str]) -> Features:
    words = find_words(pa.array(texts, pa.string()), SEPARATORS)
    return extract_paragraph_features(ngrams, words.hashes, words.first)


def _compute_template_weights(
    features: Features, classes: np.ndarray, n_features: int
) -> np.ndarray:
    """Weight n-grams by inverse family frequency, so boilerplate alone cannot confirm a family."""
    has_ngram = features.dense(np.arange(len(classes)), n_features)
    family_counts = sum(
        has_ngram[classes == label].max(axis=0) for label in np.unique(classes)
    )
    weighted = has_ngram / np.maximum(family_counts, 1)
    return np.ascontiguousarray(
        (weighted / np.maximum(weighted.sum(axis=1)[:, None], 1e-9)).T
    )


def _generate_training_examples(
    templates: Sequence[tuple[str, str]], negatives: Sequence[str], rng: random.Random
) -> list[tuple[str, str]]:
    context_words = " ".join([*negatives, *HARD_NEGATIVES]).split()

    def sample_context(max_words: int) -> list[str]:
        start = rng.randrange(len(context_words))
        return context_words[start : start + rng.randint(1, max_words)]

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12:
            words = [word for word in words if word[0].isupper() or rng.random() > 0.1]
        prefix, suffix = (
            sample_context(30) if rng.random() < 0.4 else [] for _ in range(2)
        )
        return " ".join([*prefix, *words, *suffix])

    texts_by_family = defaultdict(list)
    for family, text in templates:
        texts_by_family[family].append(text)
    unknown_grants = [
        grant.format(name)
        for grant in GRANT_TEMPLATES
        for name in ("the X License", "X", "a X")
    ]
    examples = [(UNKNOWN, text) for text in negatives]
    for family, texts in [
        *texts_by_family.items(),
        (UNKNOWN, HARD_NEGATIVES),
        (UNKNOWN, [*unknown_grants, "X"]),
    ]:
        examples += [
            (family, augment(texts[i % len(texts)])) for i in range(EXAMPLES_PER_FAMILY)
        ]
    rng.shuffle(examples)
    return examples


def _fit_adagrad(
    features: Features, labels: np.ndarray, rows: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the L2-regularized cross-entropy with AdaGrad."""
    weights = np.zeros(shape, np.float32)
    bias = np.zeros(shape[1], np.float32)
    accumulators = np.full_like(weights, 1e-3), np.full_like(bias, 1e-3)
    for batch in np.array_split(np.tile(rows, _EPOCHS), _EPOCHS * len(rows) // _BATCH):
        inputs = features.dense(batch, shape[0])
        errors = _softmax(inputs @ weights + bias)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        gradients = inputs.T @ errors / len(batch) + _DECAY * weights, errors.mean(
            axis=0
        )
        for params, gradient, accumulator in zip(
            (weights, bias), gradients, accumulators
        ):
            accumulator += gradient**2
            params -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class shift that minimize held-out log loss."""
    unknown_one_hot = np.eye(logits.shape[1], dtype=np.float32)[0]

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * unknown_one_hot)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    scale, shift = min(product((0.5, 0.7, 1.0, 1.4, 2.0), range(-3, 4)), key=log_loss)
    return scale, shift * unknown_one_hot


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
