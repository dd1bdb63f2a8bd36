"""Quality scores from random-indexing word vectors and a small neural network.

Each word has a sparse random index vector, given by its hash. A word's vector is the
sum of the index vectors of its neighbours in the whole corpus, so words in like
surroundings have like vectors. Words share a fixed number of rows by hash, which
bounds the table of vectors whatever the vocabulary. The mean and the spread of a
document's word vectors feed a two-layer network, whose outputs are divided by a
temperature fitted on labels that the network did not see.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.labels import fold, read_labels, sampled, scored_by_fold, text_score, with_labels
from paneljet.llm.tables import documents, texts
from paneljet.llm.words import WORDS_AND_MARKS, Words, text_parts, words

ROWS, SIZE = 1 << 14, 32
NEIGHBOURS = 2
# Most labelled documents that the network is fitted on.
SAMPLE = 20_000
HIDDEN = 32
_PARTS = 16


def _rows(found: Words) -> np.ndarray:
    return (found.hashes >> np.uint64(50)).astype(np.int64)


def _neighbour_sums(batches):
    """A task's part of the word vectors, in pieces that are summed apart from each other."""
    sums = np.zeros(ROWS * SIZE)
    for batch in text_parts(batches):
        found = words(batch.column("text"), WORDS_AND_MARKS, lower=False)
        rows, doc = _rows(found) * SIZE, np.repeat(np.arange(batch.num_rows), found.counts)
        for bits in (0, 6):  # two elements of each index vector are not zero
            index = (found.hashes >> np.uint64(bits)).astype(np.int64)
            at, sign = index & SIZE - 1, (index >> 5 & 1) * 2.0 - 1
            for apart in range(1, NEIGHBOURS + 1):
                near = doc[apart:] == doc[:-apart]
                for word, other in ((slice(apart, None), slice(None, -apart)), (slice(None, -apart), slice(apart, None))):
                    sums += np.bincount((rows[word] + at[other])[near], sign[other][near], len(sums))
    parts = [p.astype(np.float32).tobytes() for p in np.split(sums, _PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])


def _added(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, more in zip(batch.column("part").to_pylist(), batch.column("sums")):
            sums[part] = sums.get(part, 0.0) + np.frombuffer(more.as_buffer(), np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                     ["part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of unit length over all texts, one for each hash row."""
    schema = "part INT, sums BINARY"
    parts = texts(docs).mapInArrow(_neighbour_sums, schema) \
        .repartition(_PARTS, "part").mapInArrow(_added, schema).collect()
    vectors = np.zeros((_PARTS, ROWS * SIZE // _PARTS))
    for part, sums in parts:
        vectors[part] = np.frombuffer(sums, float)
    vectors = vectors.reshape(ROWS, SIZE)
    return (vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and the logarithm of its length; zeros without words."""
    found = words(column, WORDS_AND_MARKS, lower=False)
    out = np.zeros((len(column), 2 * SIZE + 1), np.float32)
    full, n = found.counts > 0, found.counts[found.counts > 0, None]
    if len(n):
        own = vectors[_rows(found)]
        starts = found.bounds[:-1][full]
        mean = np.add.reduceat(own, starts) / n
        np.multiply(own, own, out=own)
        spread = np.sqrt(np.maximum(0, np.add.reduceat(own, starts) / n - mean ** 2))
        out[full] = np.hstack((mean, spread, np.log(n)))
    return out


class QualityModel:
    """Two-layer network over pooled word vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.temperature = vectors, 1.0
        self.center, self.scale = np.zeros(2 * SIZE + 1), np.ones(2 * SIZE + 1)
        rng = np.random.default_rng(3)
        self.layers = [rng.normal(0, (2 * SIZE + 1) ** -0.5, (2 * SIZE + 1, HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.layers
        hidden = np.tanh(inputs @ a + b)
        return hidden, hidden @ c + d

    def fit(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3, decay: float = 1e-4) -> QualityModel:
        """Fit the layers on four fifths of the rows and the temperature on the rest."""
        self.center, self.scale = inputs.mean(0), inputs.std(0) + 1e-6
        inputs = (inputs - self.center) / self.scale
        rng = np.random.default_rng(4)
        order = rng.permutation(len(inputs))
        rest, order = order[:len(order) // 5], order[len(order) // 5:]
        means, squares = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(order)
            for rows in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                x = inputs[rows]
                hidden, out = self._forward(x)
                slope = (1 / (1 + np.exp(-out)) - labels[rows]) / len(rows)
                inner = np.outer(slope, self.layers[2]) * (1 - hidden ** 2)
                for i, gradient in enumerate((x.T @ inner, inner.sum(0), hidden.T @ slope, slope.sum(keepdims=True))):
                    gradient = gradient + decay * self.layers[i]
                    means[i] = 0.9 * means[i] + 0.1 * gradient
                    squares[i] = 0.999 * squares[i] + 0.001 * gradient ** 2
                    self.layers[i] = self.layers[i] - rate * (1 - epoch / epochs) * (means[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
        if len(rest):
            out, own = self._forward(inputs[rest])[1], labels[rest]
            temperatures = np.geomspace(0.25, 10, 100)
            losses = [np.mean(np.logaddexp(0, out / t) - own * out / t) for t in temperatures]
            self.temperature = float(temperatures[int(np.argmin(losses))])
        return self

    def scores(self, column: pa.Array) -> np.ndarray:
        out = self._forward((pooled(column, self.vectors) - self.center) / self.scale)[1]
        return 1 / (1 + np.exp(-out / self.temperature))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Word vectors from all texts of ``docs``, and a network fitted on at most about ``sample`` of the labelled ones.

    ``labels`` holds ``doc_id`` and ``label``, 1 for good text. Without labels the
    scores are those of an unfitted network.
    """
    model = QualityModel(word_vectors(docs))
    n = labels.count()
    rows = with_labels(docs, sampled(labels, sample / max(1, n)), min(n, sample))

    def run(batches):
        for batch in text_parts(batches):
            inputs = pooled(batch.column("text"), model.vectors)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in inputs], pa.binary())], ["label", "inputs"])

    held = rows.mapInArrow(run, "label INT, inputs BINARY").toArrow()
    if not held.num_rows:
        return model
    inputs = np.frombuffer(b"".join(held["inputs"].to_pylist()), np.float32).reshape(held.num_rows, -1).astype(float)
    order = np.lexsort(inputs.T)  # the order of arrival must not matter
    return model.fit(inputs[order], held["label"].to_numpy().astype(float)[order])


def quality_score(model: QualityModel) -> Column:
    """Probability that a document's ``text`` is good. Null and empty texts score as texts without words."""
    return text_score(model.scores)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the table ``documents``; a quarter of the documents is held out of training."""
    docs, held_out = documents(spark, folder), fold("doc_id", 4) == 2
    model = train_quality(docs, read_labels(spark, folder, "quality").where(~held_out))
    return scored_by_fold(docs, quality_score(model), held_out, 0.7)


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that score at least ``least`` under a model learnt from those that have a label."""
    return docs.where(quality_score(train_quality(docs, labels)) >= least)
