"""Toxicity by a small convolutional text classifier, trained in numpy.

Words hash into embeddings, each the sum of a row for the word and one for its
beginning, so that rare forms of a known stem are recognised. Filters over one, two and three neighbouring
words slide along the whole text, each filter keeps its highest response,
and a logistic layer weighs them. Rejection thresholds are set per language.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, held_out, labelled_sample, map_texts

BUCKETS = 1 << 16
#: Bytes of a longer word that make up its beginning.
STEM = 6
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Most labelled documents the classifier is fitted on.
TRAINING_DOCUMENTS = 4000
EPOCHS = 5
#: Words in fewer sample documents than this say nothing: they keep a zero embedding.
LEAST_DOCUMENTS = 4
#: Documents' worth of prior belief that a word is neutral.
PRIOR = 10
DECISION = 0.3
#: Fewest toxic sample documents of a language for a threshold of its own.
LANGUAGE_DOCUMENTS = 15

# white space for ASCII signs, so that "word," and "word" hash alike
_SIGNS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_buckets(text: str) -> np.ndarray:
    """Two embedding rows for each lower-cased word: its own and its beginning's.

    The row after the last bucket stands for padding and for no beginning.
    """
    words = text.lower().encode().translate(_SIGNS).split()
    own = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS
    stem = np.fromiter((zlib.crc32(w[:STEM], 1) % BUCKETS if len(w) > STEM else BUCKETS for w in words),
                       np.uint32, len(words))
    return np.stack([own, stem], axis=1).astype(np.int32)


@dataclass
class Classifier:
    """Embeddings, one filter bank per width, and the logistic layer."""

    embeddings: np.ndarray
    banks: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = DECISION

    def responses(self, rows: np.ndarray, starts: np.ndarray, tables=None) -> np.ndarray:
        """Highest response of each filter in each text of a batch laid end to end."""
        tables = tables or self.tables()
        out = []
        for bank in tables:
            total = bank[0][rows[:, 0]] + bank[0][rows[:, 1]]
            for k in range(1, len(bank)):
                total[:-k] += bank[k][rows[k:, 0]] + bank[k][rows[k:, 1]]
            out.append(np.maximum.reduceat(_within(total, starts, len(bank)), starts, axis=0))
        return np.concatenate(out, axis=1)

    def tables(self) -> list[list[np.ndarray]]:
        """What each embedding row adds to each filter, by place under the filter."""
        return [[(self.embeddings @ place).astype(np.float32) for place in bank] for bank in self.banks]

    def score(self, texts: list[np.ndarray], tables=None) -> np.ndarray:
        if not texts:
            return np.empty(0)
        rows, starts = _laid_out(texts)
        active = np.maximum(self.responses(rows, starts, tables) + self.biases, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.weights + self.intercept, -30, 30)))


def _laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end, each followed by padding as wide as the widest filter."""
    pad = np.full((max(WIDTHS), 2), BUCKETS, np.int32)
    lengths = np.array([len(t) + len(pad) for t in texts])
    return np.concatenate([x for t in texts for x in (t, pad)]), np.concatenate([[0], np.cumsum(lengths)[:-1]])


def _within(total: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """``total`` without the places where a filter of this width would reach into the next text."""
    ends = np.append(starts[1:], len(total))
    for k in range(1, width):
        total[ends - k] = -np.inf
    return total


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Classifier:
    """Fit by Adagrad on the logistic loss; gradients flow through each filter's highest place.

    The first dimension of an embedding starts as the word's log-odds of
    standing in a toxic document, shrunk for rare words, and the first filter
    of each bank starts by reading it; the rest starts at random. Without both
    classes every text scores the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    size = len(WIDTHS) * FILTERS
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS))
    banks = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    model = Classifier(embeddings, banks, np.zeros(size), np.zeros(size), float(np.log(share / (1 - share))))
    embeddings[BUCKETS] = 0
    if not 0 < toxic.sum() < len(toxic):
        return model

    seen = [np.unique(t) for t in texts]
    inside = np.zeros((2, BUCKETS + 1))
    for rows, label in zip(seen, toxic, strict=True):
        inside[int(label), rows] += 1
    count = inside.sum(0)
    expected = share * count
    embeddings[:, 0] = np.log((inside[1] + PRIOR * share) / (expected + PRIOR * share))
    silent = np.append(count[:BUCKETS] < LEAST_DOCUMENTS, True)
    embeddings[silent] = 0
    for bank in banks:
        bank[:, 0, 0] = 1 / len(bank)
    model.weights[::FILTERS] = 1.0

    speed = {"e": np.full(BUCKETS + 1, 1e-2), "b": [np.full(b.shape, 1e-2) for b in banks],
             "w": np.full(size, 1e-2), "o": np.full(size, 1e-2), "i": 1e-2}
    rate, batch = 0.05, 32
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            rows, starts = _laid_out([texts[i] for i in chosen])
            ends, words = np.append(starts[1:], len(rows)), embeddings[rows].sum(1)
            reach = []
            for bank in banks:
                total = words @ bank[0]
                for k in range(1, len(bank)):
                    total[:-k] += words[k:] @ bank[k]
                _within(total, starts, len(bank))
                reach.append(np.stack([a + total[a:b].argmax(0) for a, b in zip(starts, ends, strict=True)]))
            high = np.concatenate([
                sum(np.einsum("nfd,df->nf", words[np.minimum(at + k, len(rows) - 1)], bank[k]) for k in range(len(bank)))
                for at, bank in zip(reach, banks, strict=True)], axis=1)
            active = np.maximum(high + model.biases, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.intercept, -30, 30)))
            off = (p - toxic[chosen]) / len(chosen)
            back = off[:, None] * model.weights * (active > 0)

            def step(name, gradient):
                speed[name] = speed[name] + gradient ** 2
                return rate * gradient / np.sqrt(speed[name])

            # a response speaks for toxicity or not at all; else filters learn clean documents by heart
            model.weights = np.maximum(model.weights - step("w", active.T @ off), 0)
            model.intercept -= float(step("i", off.sum()))
            model.biases -= step("o", back.sum(0))
            for b, (at, bank) in enumerate(zip(reach, banks, strict=True)):
                down = back[:, b * FILTERS:(b + 1) * FILTERS]
                for k in range(len(bank)):
                    place = np.minimum(at + k, len(rows) - 1)
                    under, vectors = rows[place], words[place]
                    to_bank = np.einsum("nfd,nf->df", vectors, down)
                    to_rows = down[..., None] * bank[k].T[None]
                    speed["b"][b][k] += to_bank ** 2
                    bank[k] -= rate * to_bank / np.sqrt(speed["b"][b][k])
                    flat, moves = under.ravel(), np.repeat(to_rows.reshape(-1, DIMENSIONS), 2, axis=0)
                    np.add.at(speed["e"], flat, (moves ** 2).mean(1))
                    np.subtract.at(embeddings, flat, rate * moves / np.sqrt(speed["e"][flat])[:, None])
            embeddings[silent] = 0
    return model


def calibrate(model: Classifier, scores: np.ndarray, toxic: np.ndarray, languages: list) -> Classifier:
    """Set the rejection threshold of each language where precision and recall balance best.

    ``scores`` must come from models that did not see those texts. Languages
    with few toxic documents share one threshold.
    """
    def best(s, y):
        levels = np.unique(np.clip(np.round(s, 2), 0.05, 0.95))
        f = [2 * (y * (s >= t)).sum() / max(1, (s >= t).sum() + y.sum()) for t in levels]
        return float(np.median(levels[np.isclose(f, max(f))]))

    toxic = np.asarray(toxic, float)
    if toxic.sum() >= 1:
        model.threshold = best(scores, toxic)
    for language in {x for x in languages if x is not None}:
        own = np.array([x == language for x in languages])
        if toxic[own].sum() >= LANGUAGE_DOCUMENTS:
            model.thresholds[language] = best(scores[own], toxic[own])
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Classifier:
    """Classifier and thresholds from at most ``most`` labelled documents.

    Thresholds come from scores each half of the sample gets from a model of
    the other half. Held-out documents and their labels are never read.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    sample = labelled_sample(docs.select("doc_id", "text", lang.alias("lang")), labels, "toxic", most)
    rows = map_texts(sample, [F.col("doc_id"), F.col("label"), F.col("lang")], "words array<int>",
                     lambda: lambda texts: [[word_buckets(t).ravel() for t in texts]]).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    texts, toxic = [np.asarray(w, np.int32).reshape(-1, 2) for w in rows["words"]], rows["label"].to_numpy(float)
    model = train(texts, toxic)
    scores, part = np.zeros(len(texts)), np.arange(len(texts)) % 2
    for half in (0, 1):
        rest = [i for i in range(len(texts)) if part[i] != half]
        scores[part == half] = train([texts[i] for i in rest], toxic[rest], EPOCHS).score(
            [t for t, p in zip(texts, part, strict=True) if p == half])
    return calibrate(model, scores, toxic, list(rows["lang"]))


def toxicity_scores(docs: DataFrame, model: Classifier, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` of each document and its ``score`` from 0 to 1.

    The whole text is read. NULL and empty texts score what the classifier
    gives for no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        loaded = shared.value
        tables = loaded.tables()
        return lambda texts: [loaded.score([word_buckets(t) for t in texts], tables)]

    return map_texts(docs, keep, "score double", start)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score reaches their language's threshold.

    Rows without an id stay; repeated rows share one fate.
    """
    model = fit(docs, labels)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    scored = toxicity_scores(docs, model, [F.col("doc_id"), lang.alias("lang")])
    threshold = F.lit(model.threshold)
    for language, own in sorted(model.thresholds.items()):
        threshold = F.when(F.col("lang") == language, own).otherwise(threshold)
    return docs.join(scored.where(F.col("score") >= threshold).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    docs = corpus_table(spark, folder, "documents")
    model = fit(docs, corpus_table(spark, folder, "labels"))
    scored = toxicity_scores(docs, model, [F.col("doc_id"), held_out().alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
