"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse *index vector* of a few +1 and -1.  A word's
vector is its own index vector plus the sum of its neighbours' index vectors, so
words used alike come out alike.  A document is the mean of its words' vectors,
which a two-layer network turns into a probability; the network's temperature is
fitted on rows kept aside, so that probabilities match observed shares.

Word vectors and network are fitted on a bounded sample of labelled documents
(``max_rows``); scoring covers every text in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common import groups, hashed_sample, stored
from halfstar.session import send_code

WORDS = 1 << 14      # hashed vocabulary
SIZE = 48            # length of a word vector
NONZERO = 4          # entries of an index vector
REACH = 2            # neighbours on either side that shape a word's vector
CAPITALS = 0         # the "word" that stands for any word in capitals
REPEATED = 1         # the "word" that stands for any word right after itself
_PRIME = 0x9E3779B97F4A7C15 | 1


def _kinds() -> np.ndarray:
    """By byte: 0 white space and control, 1 letter or beyond ASCII, 2 digit, 3 sign."""
    kinds = np.full(256, 3, np.uint8)
    kinds[:33] = 0
    kinds[127:] = 1
    for c in range(128):
        if chr(c).isalpha():
            kinds[c] = 1
        elif chr(c).isdigit():
            kinds[c] = 2
    return kinds


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Hasher:
    """Numbers every run of letters, of digits or of signs in a list of texts."""

    def __init__(self):
        self.kinds = _kinds()
        self.folded = np.arange(1, 257, dtype=np.uint64)
        self.folded[65:91] += np.uint64(32)
        self.folded[48:58] = 49
        self.up = self.down = np.empty(0, np.uint64)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts end to end, and where each text's begin."""
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
        if len(self.up) <= len(data):
            self.up = _powers(_PRIME, len(data))
            self.down = _powers(pow(_PRIME, -1, 1 << 64), len(data))
        kinds = self.kinds[data]
        edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
        starts, ends = edges[:-1], edges[1:]
        inside = kinds[starts] > 0 if len(starts) else np.empty(0, bool)
        starts, ends = starts[inside], ends[inside]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.folded[data] * self.up[:len(data)], dtype=np.uint64)])
        numbers = (sums[ends] - sums[starts]) * self.down[starts]
        numbers ^= numbers >> np.uint64(29)
        numbers = 2 + (numbers * np.uint64(_PRIME) >> np.uint64(33)).astype(np.int64) % (WORDS - 2)
        again = np.flatnonzero(numbers[1:] == numbers[:-1]) + 1
        capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90), dtype=np.int64)])
        numbers[(capitals[ends] - capitals[starts] == ends - starts) & (ends - starts > 1)] = CAPITALS
        numbers[again] = REPEATED
        first = np.cumsum([0, *(len(r) + 1 for r in raw)])
        return numbers, np.searchsorted(starts, first)


_HASHER = _Hasher()


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    return draw.integers(0, SIZE, (WORDS, NONZERO)), draw.choice([-1.0, 1.0], (WORDS, NONZERO))


def neighbour_sums(texts: list[str]) -> np.ndarray:
    """For each word the sum of the index vectors of the words around it."""
    places, signs = _index_vectors()
    total = np.zeros(WORDS * SIZE)
    for group in groups(texts):
        words, bounds = _HASHER.words(group)
        text = np.repeat(np.arange(len(group)), np.diff(bounds))
        for step in range(1, REACH + 1):
            together = text[step:] == text[:-step]
            left, right = words[:-step][together], words[step:][together]
            for word, near in ((left, right), (right, left)):
                for k in range(NONZERO):
                    total += np.bincount(word * SIZE + places[near, k], signs[near, k], WORDS * SIZE)
    return total.reshape(WORDS, SIZE)


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Own index vector plus the centred, scaled sum of the neighbours'."""
    places, signs = _index_vectors()
    own = np.zeros((WORDS, SIZE))
    np.add.at(own, (np.arange(WORDS)[:, None], places), signs)
    seen = np.abs(sums).sum(1) > 0
    size = np.linalg.norm(sums, axis=1, keepdims=True)
    context = np.divide(sums, size, out=np.zeros_like(sums), where=size > 0)
    if seen.any():
        context[seen] -= context[seen].mean(0)
    return (own / np.sqrt(NONZERO) + context).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, that mean's length (long when few words
    repeat) and the logarithm of the word count; zeros for a text without words."""
    parts = [np.empty((0, SIZE + 2), np.float32)]
    for group in groups(texts):
        words, bounds = _HASHER.words(group)
        counts = np.diff(bounds)
        means = np.zeros((len(group), SIZE), np.float32)
        if len(words):
            means[counts > 0] = np.add.reduceat(vectors[words], bounds[:-1][counts > 0]) / counts[counts > 0, None]
        parts.append(np.column_stack([means, np.linalg.norm(means, axis=1), np.log1p(counts)]).astype(np.float32))
    return np.concatenate(parts)


class Network:
    """One hidden layer and a sigmoid, trained by Adam on standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60):
        x = x.astype(np.float64)
        draw = np.random.default_rng(11)
        self.share = float(y.mean()) if len(y) else 0.5
        self.fitted = len(y) >= 20 and 0 < y.sum() < len(y)
        if not self.fitted:
            return
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        x = (x - self.mean) / self.scale
        aside = draw.random(len(y)) < 0.2
        aside[:2] = [True, False]
        self.weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        fit_x, fit_y, step = x[~aside], y[~aside], 0
        for _ in range(epochs):
            order = draw.permutation(len(fit_y))
            for batch in np.array_split(order, max(1, len(order) // 128)):
                step += 1
                self._learn(fit_x[batch], fit_y[batch], moments, step)
        # The temperature that makes the rows kept aside most likely.
        logits, kept = self._logits(x[aside]), y[aside]
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.mean(np.logaddexp(0, logits / t) - kept * logits / t) for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2[0]

    def _learn(self, x: np.ndarray, y: np.ndarray, moments: list, step: int) -> None:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum(x @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (hidden > 0)
        slopes = [x.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
        for w, slope, (m, v) in zip(self.weights, slopes, moments):
            slope = slope + 1e-4 * w
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def probability(self, x: np.ndarray) -> np.ndarray:
        if not self.fitted:
            return np.full(len(x), self.share)
        logits = self._logits((x - self.mean) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class QualityModel:
    """Probability that a text carries label 1.

    ``labelled`` has the columns ``doc_id``, ``text`` and ``label`` (0 or 1);
    rows with a null label are left out and rows that repeat an id count once.
    At most ``max_rows`` rows, the first by a hash of their id, are fitted on.  With fewer than twenty rows or with
    one label only, every text scores the share of label 1 (0.5 without rows).
    """

    def __init__(self, labelled: DataFrame, max_rows: int = 10_000):
        send_code(labelled.sparkSession)
        rows = labelled.where(F.col("label").isNotNull())
        chosen = hashed_sample(rows.select("doc_id"), max_rows)
        sample = stored(rows.join(chosen, "doc_id", "left_semi")
                        .groupBy("doc_id").agg(F.min(F.struct("text", F.col("label").cast("double").alias("label"))).alias("row"))
                        .select("doc_id", "row.text", "row.label"), "quality-sample")

        def sums(batches):
            total = np.zeros((WORDS, SIZE))
            for batch in batches:
                total += neighbour_sums(texts(batch["text"]))
            yield pa.record_batch({"sums": [total.astype(np.float32).tobytes()]})

        parts = sample.select("text").coalesce(8).mapInArrow(sums, "sums binary").toLocalIterator()
        total = np.zeros((WORDS, SIZE))
        for part in parts:
            total += np.frombuffer(part.sums, np.float32).reshape(WORDS, SIZE)
        vectors = word_vectors(total)

        def vector_rows(batches):
            for batch in batches:
                rows = pooled(texts(batch["text"]), vectors)
                yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "label": batch["label"],
                                       "vector": [row.tobytes() for row in rows]})

        known = sorted(sample.mapInArrow(vector_rows, "doc_id long, label double, vector binary").collect())
        x = np.array([np.frombuffer(r.vector, np.float32) for r in known]).reshape(-1, SIZE + 2)
        self.network = Network(x, np.array([r.label for r in known]))
        self._shared = labelled.sparkSession.sparkContext.broadcast((vectors, self.network))

    def score(self, text: Column) -> Column:
        """The probability (0 to 1) for ``text``; a null text counts as empty."""
        shared = self._shared

        @F.arrow_udf("double")
        def scored(column: pa.Array) -> pa.Array:
            vectors, network = shared.value
            return pa.array(network.probability(pooled(texts(column), vectors)), pa.float64())

        return scored(text)


def texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]
