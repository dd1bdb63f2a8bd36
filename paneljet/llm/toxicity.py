"""Toxicity scores from confirmed toxic documents and unlabelled text.

Most toxic text carries no label, so unlabelled documents cannot count as clean. The
classifier is trained on the non-negative positive-unlabelled risk: the loss of calling
unlabelled text clean, less the part of it that the share of toxic documents (the
class prior) accounts for, and never below zero.

Features are the five-byte grams that toxic documents hold more often than text at
large, found by counting every training document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.labels import fold, read_labels, sampled, scored_by_fold, text_score, with_labels
from paneljet.llm.language_model import byte_grams
from paneljet.llm.tables import documents
from paneljet.llm.words import text_parts

GRAM_BYTES = 5
# Most grams that the classifier looks at, and how far their share must lie above chance, in standard deviations.
MOST_FEATURES, LEAST_Z = 4096, 6.0
# Most toxic and most unlabelled documents that the weights are fitted on.
SAMPLE = 20_000


def _document_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of each text, as (text number, gram) in order."""
    grams, bounds = byte_grams(texts, GRAM_BYTES - 1)
    keys = np.sort(grams | np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(8 * GRAM_BYTES), np.diff(bounds)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return (keys >> np.uint64(8 * GRAM_BYTES)).astype(np.int64), keys & np.uint64((1 << 8 * GRAM_BYTES) - 1)


def _gram_counts(batches):
    """Documents and toxic documents with each gram, summed over a task's text in parts of bounded size."""
    held: list[np.ndarray] = []

    def tally():
        keys = np.sort(np.concatenate(held))
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1))))
        return pa.RecordBatch.from_arrays([
            pa.array((keys[starts] >> np.uint64(1)).view(np.int64)), pa.array(np.diff(np.append(starts, len(keys)))),
            pa.array(np.add.reduceat((keys & np.uint64(1)).astype(np.int64), starts))], ["gram", "n", "n_toxic"])

    for batch in text_parts(batches):
        doc, grams = _document_grams(batch.column("text"))
        toxic = batch.column("label").to_numpy(zero_copy_only=False) == 1
        held.append(grams << np.uint64(1) | toxic[doc].astype(np.uint64))
        if sum(map(len, held)) > 1 << 23:
            yield tally()
            held.clear()
    if held:
        yield tally()


def telling_grams(docs: DataFrame, n: int, n_toxic: int) -> np.ndarray:
    """Grams that stand in more toxic documents than their share of all documents explains."""
    counts = docs.mapInArrow(_gram_counts, "gram BIGINT, n BIGINT, n_toxic BIGINT").groupBy("gram") \
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    share = F.col("n") / n
    z = F.try_divide(F.col("n_toxic") - n_toxic * share, F.sqrt(n_toxic * share * (1 - share)))  # null for a gram of every document
    best = counts.where("n_toxic > 2").withColumn("z", z).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "gram").limit(MOST_FEATURES)
    return np.sort(np.array([r["gram"] for r in best.select("gram").collect()], np.uint64))


def _active(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of each feature that a text holds."""
    doc, grams = _document_grams(texts)
    at = np.searchsorted(features, grams)
    hit = np.flatnonzero(features[np.minimum(at, len(features) - 1)] == grams) if len(features) else np.zeros(0, np.int64)
    return doc[hit], at[hit]


def _extract(features: np.ndarray):
    def run(batches):
        for batch in text_parts(batches):
            doc, feature = _active(batch.column("text"), features)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int16)))], ["label", "features"])

    return run


class ToxicityModel:
    """Weights of a logistic classifier over gram presence."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self.weights, self.bias = np.zeros(len(features)), 0.0

    def margins(self, doc: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(doc, self.weights[feature], n) + self.bias

    def fit(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05,
            decay: float = 1e-4) -> ToxicityModel:
        """Minimise the non-negative risk with Adam over all sampled documents."""
        sets = [(np.repeat(np.arange(len(x)), [len(f) for f in x]), np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64), len(x))
                for x in (toxic, unlabelled)]
        self.bias = float(np.log(prior / (1 - prior)))
        mean, square = np.zeros(len(self.weights) + 1), np.zeros(len(self.weights) + 1)
        for step in range(1, steps + 1):
            on_toxic, on_unlabelled = (self.margins(*s) for s in sets)
            clean_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_toxic).mean()
            # Slopes of the loss of "toxic" and of "clean" with respect to the margins.
            as_toxic, as_clean = -1 / (1 + np.exp(on_toxic)), 1 / (1 + np.exp(-on_toxic))
            unlabelled_slope = 1 / (1 + np.exp(-on_unlabelled)) / sets[1][2]
            if clean_risk >= 0:
                slopes = prior * (as_toxic - as_clean) / sets[0][2], unlabelled_slope
            else:  # overfitted: undo it
                slopes = prior * as_clean / sets[0][2], -unlabelled_slope
            gradient = np.append(decay * self.weights, 0.0)
            for slope, (doc, feature, _) in zip(slopes, sets):
                gradient[:-1] += np.bincount(feature, slope[doc], len(self.weights))
                gradient[-1] += slope.sum()
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
            change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            self.weights -= change[:-1]
            self.bias -= float(change[-1])
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(*_active(texts, self.features), len(texts))))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``docs`` and the labels (``doc_id``, ``label``) of some of them.

    Label 1 confirms a toxic document; the class prior is its share among the
    labels; every document counts as unlabelled text. Grams are counted over all
    documents; the weights are fitted on at most about ``sample`` documents of each
    kind, chosen by hash. Without labels of both kinds every score is 0.5 or the prior.
    """
    n_labels = labels.count()
    held = with_labels(docs, labels, n_labels, "left")
    n, known, toxic = held.agg(F.count("*"), F.count("label"), F.count_if(F.col("label") == 1)).first()
    if not toxic or toxic == known:
        model = ToxicityModel(np.zeros(0, np.uint64))
        model.bias = -20.0 if known and not toxic else 0.0
        return model
    model = ToxicityModel(telling_grams(held, n, toxic))
    rows = sampled(held.where("label = 1"), sample / toxic).unionByName(sampled(held.withColumn("label", F.lit(0)), sample / n))
    active = rows.mapInArrow(_extract(model.features), "label INT, features ARRAY<SMALLINT>").toArrow()
    is_toxic = active["label"].to_numpy() == 1
    features = np.array([*(np.asarray(f, np.int64) for f in active["features"].to_pylist()), None], object)[:-1]
    return model.fit(list(features[is_toxic]), list(features[~is_toxic]), toxic / known)


def toxicity_score(model: ToxicityModel) -> Column:
    """Probability that a document's ``text`` is toxic. Null and empty texts score like any text without toxic grams."""
    return text_score(model.scores)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the table ``documents``; a fifth of the documents is held out of training."""
    docs, held_out = documents(spark, folder), fold("doc_id", 5) == 0
    model = train_toxicity(docs.where(~held_out), read_labels(spark, folder, "toxic").where(~held_out))
    return scored_by_fold(docs, toxicity_score(model), held_out, 0.5)
