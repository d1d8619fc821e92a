"""A linear softmax classifier over the mean embedding of a text's words and their character n-grams."""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

from afterbill.llm.words import mix_hashes, segment_sums, split_words, to_utf8_buffer

_NGRAM_SIZES = range(3, 7)
# A two-class softmax depends only on the difference between the logits.
_SIGNS = np.array([-1.0, 1.0])
_HISTORY_SIZE = 50
_GRADIENT_TOLERANCE = 1e-6


class SubwordBags:
    """Sparse matrix for mean-pooling embeddings, with one row per text and one column per subword hash bucket.

    It is factored into text-by-word and word-by-subword matrices, so each distinct word is hashed only once.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        words = split_words(texts)
        self._buckets = buckets
        self._ids = words.ids
        self._offsets = words.offsets

        # Pad each word with spaces as boundary markers, so n-grams can distinguish prefixes and suffixes.
        data, offsets = to_utf8_buffer(words.vocabulary)
        padded = np.insert(
            np.frombuffer(data, np.uint8), np.repeat(offsets, 2)[1:-1], ord(" ")
        ).tobytes()
        code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        char_to_word = (np.cumsum(code_points == ord(" ")) - 1) // 2
        hashes = [words.hashes()]
        word_indices = [np.arange(len(words.vocabulary))]
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, min(_NGRAM_SIZES.stop, len(code_points) + 1)):
            ngram_hashes = mix_hashes(
                ngram_hashes[: len(code_points) - size + 1] + code_points[size - 1 :]
            )
            if size in _NGRAM_SIZES:
                valid_starts = np.flatnonzero(
                    char_to_word[: len(ngram_hashes)] == char_to_word[size - 1 :]
                )
                hashes.append(ngram_hashes[valid_starts])
                word_indices.append(char_to_word[valid_starts])
        self._subwords = (np.concatenate(hashes) % np.uint64(buckets)).view(np.int64)
        self._owners = np.concatenate(word_indices)
        self._sizes = np.maximum(
            segment_sums(np.bincount(self._owners)[self._ids], self._offsets), 1
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket ``values`` over each text's subwords, returning 0 for texts with none."""
        per_word = np.bincount(self._owners, values[self._subwords])
        return segment_sums(per_word[self._ids], self._offsets) / self._sizes

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets. This is the transpose of ``average``."""
        per_word = np.bincount(
            self._ids, np.repeat(values / self._sizes, np.diff(self._offsets))
        )
        return np.bincount(self._subwords, per_word[self._owners], self._buckets)

    def holders(self) -> np.ndarray:
        """Return each bucket's document frequency. Supports at most 64 texts, one per bit of a uint64 mask."""
        text_masks = np.uint64(1) << np.arange(len(self._sizes), dtype=np.uint64)
        word_masks = np.zeros(len(self._ids), np.uint64)
        bucket_masks = np.zeros(self._buckets, np.uint64)
        np.bitwise_or.at(
            word_masks, self._ids, np.repeat(text_masks, np.diff(self._offsets))
        )
        np.bitwise_or.at(bucket_masks, self._subwords, word_masks[self._owners])
        return np.bitwise_count(bucket_masks)


@dataclass(frozen=True)
class SubwordModel:
    """Binary softmax classifier with an embedding for each bucket in ``subwords``; other buckets map to zero."""

    buckets: int
    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def chances(self, bags: SubwordBags) -> np.ndarray:
        """Predict the probability of class 1 for each text.

        The weights are applied to the embeddings before averaging, which is equivalent but cheaper.
        """
        margins = np.zeros(self.buckets, np.float32)
        margins[self.subwords] = self.embeddings @ self.weights @ _SIGNS
        return np.exp(-np.logaddexp(0, -bags.average(margins) - self.biases @ _SIGNS))


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    buckets: int = 1 << 21
    dimensions: int = 16
    # A bucket gets an embedding if its G-test statistic against the label reaches this threshold or ranks
    # in the top ``min_subwords``. Including the many remaining buckets would only cause overfitting.
    min_evidence: float = 20.0
    min_subwords: int = 64
    steps: int = 300
    batch_texts: int = 64
    learning_rate: float = 1.0
    seed: int = 0


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly fit the embeddings and softmax to 0/1 labels, using minibatch RMSProp on the cross-entropy loss."""
    rng = np.random.default_rng(config.seed)
    subwords = _select_informative_subwords(texts, labels, config)
    model = SubwordModel(
        config.buckets,
        subwords,
        embeddings=np.zeros((len(subwords), config.dimensions)),
        weights=rng.standard_normal((config.dimensions, 2)),
        biases=np.log(np.bincount(labels, minlength=2) + 1.0),
    )
    parameters = (model.embeddings, model.weights, model.biases)
    mean_squares = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(config.steps if len(subwords) else 0):
        batch = rng.choice(
            len(labels), min(config.batch_texts, len(labels)), replace=False
        )
        bags = SubwordBags(texts.take(batch), config.buckets)
        errors = (model.chances(bags) - labels[batch]) / len(batch)
        subword_gradients = bags.spread(errors)[subwords]
        gradients = (
            np.outer(subword_gradients, model.weights @ _SIGNS),
            np.outer(subword_gradients @ model.embeddings, _SIGNS),
            errors.sum() * _SIGNS,
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for parameter, mean_square, gradient in zip(
            parameters, mean_squares, gradients
        ):
            mean_square += (gradient**2 - mean_square) / min(step + 1, _HISTORY_SIZE)
            parameter -= (
                learning_rate * gradient / (np.sqrt(mean_square) + _GRADIENT_TOLERANCE)
            )
    return model


def _select_informative_subwords(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets whose presence in a text is associated with its label, using a G-test."""
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    if not class_sizes.all():
        return np.zeros(0, np.int64)
    doc_frequencies = np.zeros((2, config.buckets), np.int32)
    for label in (0, 1):
        for batch in batched(np.flatnonzero(labels == label), 64):
            doc_frequencies[label] += SubwordBags(
                texts.take(list(batch)), config.buckets
            ).holders()

    def compute_g_term(counts: np.ndarray) -> np.ndarray:
        expected = np.maximum(counts.sum(axis=0), 1) * class_sizes / class_sizes.sum()
        return 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)

    g_statistics = np.concatenate(
        [
            compute_g_term(chunk) + compute_g_term(class_sizes - chunk)
            for chunk in np.array_split(doc_frequencies, 32, axis=1)
        ]
    )
    threshold = min(
        config.min_evidence, np.sort(g_statistics)[-config.min_subwords :][0]
    )
    return np.flatnonzero((g_statistics >= threshold) & (g_statistics > 0))
