"""Sparse logistic regression on unigrams and bigrams to predict a paragraph's license family."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    HashedTexts,
    build_translation_table,
    flatten_to_bytes,
    hash_ngrams,
    hash_words,
    find_run_bounds,
    mark_run_starts,
)
from skyledger.llm.learning import Adam, softmax
from skyledger.llm.license_texts import (
    GRANTS,
    ORDINARY_SENTENCES,
    OTHER_NAMES,
    LicenseFamily,
)

NO_LICENSE, UNKNOWN = "none", "unknown"
WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_EXAMPLES_PER_FAMILY = 200
_STEPS = 150
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 2e-5
_PREFILTER_SIZE = 1 << 18
_QUOTED_PAIRS = 10
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class Features(NamedTuple):
    """Sparse binary paragraph-by-n-gram matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        totals = np.zeros((self.height, weights.shape[1]), np.float32)
        row_starts = find_run_bounds(self.rows)[:-1]
        weights_by_class = np.ascontiguousarray(weights.T).take(self.columns, axis=1)
        totals[self.rows[row_starts]] = np.add.reduceat(
            weights_by_class, row_starts, axis=1
        ).T
        return totals

    def transposed(self, n_columns: int) -> "Features":
        order = np.argsort(self.columns, kind="stable")
        return Features(self.columns[order], self.rows[order], n_columns)


@dataclass(frozen=True)
class LicenseModel:
    """Classifier weights for the template n-grams, plus each template's bigrams for matching."""

    classes: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: Mapping[str, Sequence[frozenset[int]]]

    def probabilities(self, paragraphs: HashedTexts) -> np.ndarray:
        return softmax(
            _extract_features(paragraphs, self.ngrams).times(self.weights) + self.bias
        )

    def similarity(self, family: str, word_hashes: np.ndarray) -> float:
        """Return the highest fraction of any family template's bigrams found in a paragraph.

        For long notices, a verbatim sequence of eleven words counts as a full match.
        """
        bigrams = hash_ngrams(
            HashedTexts(word_hashes, np.array([0, len(word_hashes)])), 2
        ).hashes.tolist()
        paragraph_ngrams = {*bigrams, *word_hashes.tolist()}

        def score_template(template: frozenset[int]) -> float:
            runs = groupby(bigram in template for bigram in bigrams)
            match_lengths = (sum(run) for _, run in runs)
            verbatim_score = min(max(match_lengths, default=0) / _QUOTED_PAIRS, 1.0)
            return max(len(paragraph_ngrams & template) / len(template), verbatim_score)

        return max(map(score_template, self.templates.get(family, ())), default=0.0)


def fit_license_model(
    families: Mapping[str, LicenseFamily], prose: Sequence[str]
) -> LicenseModel:
    """Train on augmented templates mixed with ``prose``, then calibrate on held-out examples.

    Weights are constrained to be non-negative evidence for a license, so no amount of surrounding
    text can mask a notice. Calibration sets the temperature and the prior of the unknown class.
    """
    classes = (NO_LICENSE, UNKNOWN, *families)
    names = [name for family in families.values() for name in family.names] + [
        *OTHER_NAMES
    ]
    notices = [notice for family in families.values() for notice in family.notices]
    hashed_templates = _hash_texts(
        notices + [grant.format(name) for grant, name in product(GRANTS, names)]
    )
    ngrams = np.unique(
        np.concatenate(
            [hashed_templates.hashes, hash_ngrams(hashed_templates, 2).hashes]
        )
    )

    def build_dataset(
        seed: int, prose_split: Sequence[str]
    ) -> tuple[Features, np.ndarray]:
        texts, labels = zip(*_make_examples(families, prose_split, random.Random(seed)))
        return _extract_features(_hash_texts(texts), ngrams), np.array(
            [*map(classes.index, labels)]
        )

    weights, bias = _fit_regression(
        *build_dataset(0, prose[::2]), len(ngrams), len(classes)
    )
    holdout_features, labels = build_dataset(1, prose[1::2])
    logits = holdout_features.times(weights) + bias
    is_unknown = np.array(classes) == UNKNOWN

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax(logits / params[0] + params[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    temperature, shift = min(product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=log_loss)
    templates = {
        label: [_hash_bigrams(text) for text in family.names + family.notices]
        for label, family in families.items()
    }
    bias = bias / temperature + shift * is_unknown
    return LicenseModel(classes, ngrams, weights / temperature, bias, templates)


def _hash_texts(texts: Sequence[str]) -> HashedTexts:
    return hash_words(
        *flatten_to_bytes(pa.array(texts, pa.string())), WORD_TRANSLATION_TABLE
    )


def _hash_bigrams(text: str) -> frozenset[int]:
    return frozenset(hash_ngrams(_hash_texts([text]), 2).hashes.tolist())


def _extract_features(paragraphs: HashedTexts, ngrams: np.ndarray) -> Features:
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[ngrams & (_PREFILTER_SIZE - 1)] = True
    flat_indices = []
    for hashes, bounds in (paragraphs, hash_ngrams(paragraphs, 2)):
        candidates = np.flatnonzero(
            prefilter[hashes.view(np.int64) & (_PREFILTER_SIZE - 1)]
        )
        columns = np.searchsorted(ngrams, hashes[candidates]) % len(ngrams)
        in_vocabulary = ngrams[columns] == hashes[candidates]
        rows = np.searchsorted(bounds, candidates[in_vocabulary], "right") - 1
        flat_indices.append(rows * len(ngrams) + columns[in_vocabulary])
    flat_indices = np.sort(np.concatenate(flat_indices))
    return Features(
        *np.divmod(flat_indices[mark_run_starts(flat_indices)], len(ngrams)),
        len(paragraphs.bounds) - 1,
    )


def _fit_regression(
    features: Features, labels: np.ndarray, n_features: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((n_features, n_classes), np.float32)
    bias = np.zeros(n_classes, np.float32)
    optimizer = Adam({"weights": weights, "bias": bias})
    features_t = features.transposed(n_features)
    for _ in range(_STEPS):
        errors = softmax(features.times(weights) + bias)
        errors[np.arange(len(labels)), labels] -= 1
        errors /= len(labels)
        weight_gradients = features_t.times(errors) + _WEIGHT_DECAY * weights
        optimizer.step(
            {"weights": weight_gradients, "bias": errors.sum(axis=0)}, _LEARNING_RATE
        )
        np.maximum(weights, 0, out=weights)
        weights[:, 0] = 0
    return weights, bias


def _make_examples(
    families: Mapping[str, LicenseFamily], prose: Sequence[str], rng: random.Random
) -> list[tuple[str, str]]:
    prose = [*prose, *ORDINARY_SENTENCES]
    filler_words = [
        word for paragraph in prose for word in paragraph.split()[:8] if len(word) > 3
    ]

    def sample_prose() -> str:
        return rng.choice(prose if rng.random() < 0.6 else ORDINARY_SENTENCES)

    def maybe_add_context(text: str) -> str:
        return (
            text if rng.random() < 0.6 else f"{sample_prose()} {text} {sample_prose()}"
        )

    def sample_notice(family: LicenseFamily) -> str:
        if not family.names or rng.random() < min(len(family.notices) / 4, 0.8):
            words = rng.choice(family.notices).split()
            return " ".join(
                word for word in words if len(words) < 12 or rng.random() > 0.15
            )
        return rng.choice(GRANTS).format(rng.choice(family.names))

    def sample_unknown_notice() -> str:
        name = rng.choice(OTHER_NAMES).format(rng.choice(filler_words)[::-1])
        return rng.choice(GRANTS).format(name)

    examples = []
    for _ in range(_EXAMPLES_PER_FAMILY):
        examples += [
            (sample_notice(family), label) for label, family in families.items()
        ]
        examples += [(sample_unknown_notice(), UNKNOWN) for _ in range(2)]
        examples += [(sample_prose(), NO_LICENSE) for _ in range(8)]
    return [(maybe_add_context(text), label) for text, label in examples]
