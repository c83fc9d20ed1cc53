"""Text quality by a sparse ensemble of rules.

Shallow boosted trees over text statistics propose rules, one for each path
from a root. A logistic model with an L1 penalty keeps few of them, and the
kept rules become one Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, held_out, map_texts
from tideway.operators.scan import cut_lineage

STATISTICS = ("characters", "words", "word_length", "longest_word", "upper_share", "digit_share", "sign_share",
              "doubled_sign_share", "bar_share", "beyond_ascii_share", "distinct_word_share", "distinct_line_share",
              "line_words", "short_word_share", "repeated_word_share")
#: Most labelled documents the rules are fitted on.
TRAINING_DOCUMENTS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.002
DECISION = 0.7

_SIGNS = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text; all 0 for an empty one."""
    raw = text.encode()
    size, words = max(1, len(raw)), raw.split()
    n = max(1, len(words))
    codes = np.frombuffer(raw, np.uint8)
    count = np.bincount(codes, minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    signs = _SIGNS[codes]
    doubled = (signs[1:] & (codes[1:] == codes[:-1])).sum()
    lines = [line for line in raw.split(b"\n") if line]
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [float(x) for x in (
        len(text), len(words), lengths.sum() / n, lengths.max(initial=0), count[65:91].sum() / size,
        count[48:58].sum() / size, signs.sum() / size, doubled / size, count[124] / size, count[128:].sum() / size,
        len(set(words)) / n, len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines)),
        (lengths <= 3).sum() / n, repeated / n)]


#: A rule: (statistic, above, limit) for each condition; ``above`` False means at most the limit.
Rule = tuple[tuple[int, bool, float], ...]


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, over columns named as ``STATISTICS``."""
        total = F.lit(float(self.intercept))
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = F.lit(True)
            for statistic, above, limit in rule:
                value = F.col(STATISTICS[statistic])
                holds = holds & (value > limit if above else value <= limit)
            total = total + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def matches(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Rows of the statistics ``x`` that meet every condition."""
    return np.all([x[:, s] > limit if above else x[:, s] <= limit for s, above, limit in rule], axis=0)


def propose_rules(x: np.ndarray, good: np.ndarray, seed: int = 7) -> list[Rule]:
    """Paths of boosted trees, each grown on a random half of the rows."""
    rng = np.random.default_rng(seed)
    limits = [np.unique(np.quantile(x[:, s], np.linspace(0.01, 0.99, 33))) for s in range(x.shape[1])]
    margin, found = np.zeros(len(good)), {}

    def grow(rows: np.ndarray, rest: np.ndarray, path: Rule) -> None:
        if path:
            found.setdefault(tuple(sorted(path)))
        best = None
        if len(path) < DEPTH and len(rows) >= 10:
            for s, cuts in enumerate(limits):
                # residual sums on the low side of every cut at once
                side = np.searchsorted(cuts, x[rows, s])
                n = np.cumsum(np.bincount(side, minlength=len(cuts) + 1))[:-1]
                low = np.cumsum(np.bincount(side, rest[rows], len(cuts) + 1))[:-1]
                high, m = rest[rows].sum() - low, len(rows) - n
                gain = np.where((n >= 5) & (m >= 5), low ** 2 / np.maximum(n, 1) + high ** 2 / np.maximum(m, 1), -1)
                if gain.max(initial=-1) > (best[0] if best else rest[rows].sum() ** 2 / len(rows) + 1e-6):
                    best = (gain.max(), s, float(cuts[gain.argmax()]))
        if best:
            _, s, limit = best
            above = x[rows, s] > limit
            grow(rows[~above], rest, (*path, (s, False, limit)))
            grow(rows[above], rest, (*path, (s, True, limit)))
        else:
            value = rest[rows].mean() if len(rows) else 0
            inside = matches(path, x) if path else np.ones(len(x), bool)
            margin[inside] += 2 * value

    for _ in range(TREES):
        rest = good - 1 / (1 + np.exp(-margin))
        grow(rng.permutation(len(good))[:max(10, len(good) // 2)], rest, ())
    return list(found)


def fit_rules(x: np.ndarray, good: np.ndarray, penalty: float = PENALTY) -> RuleModel:
    """Weigh proposed rules by L1-penalised logistic regression and drop those of weight 0.

    Without both classes the score is the share of good texts.
    """
    good = np.asarray(good, float)
    share = (good.sum() + 0.5) / (len(good) + 1)
    start = float(np.log(share / (1 - share)))
    if not 0 < good.sum() < len(good):
        return RuleModel([], [], start)
    rules = propose_rules(x, good)
    holds = np.stack([matches(r, x) for r in rules], axis=1).astype(float)
    mean = holds.mean(0)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-4))
    z = (holds - mean) / spread
    step = 4 / max(1e-9, np.linalg.norm(z, 2) ** 2 / len(good))
    w, ahead, pace, b = np.zeros(len(rules)), np.zeros(len(rules)), 1.0, start
    for _ in range(400):
        off = 1 / (1 + np.exp(-(z @ ahead + b))) - good
        b -= off.mean() * 2
        moved = ahead - step * (z.T @ off) / len(good)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead, w, pace = new + (pace - 1) / following * (new - w), new, following
    kept = np.flatnonzero(w)
    return RuleModel([rules[i] for i in kept], list(w[kept] / spread[kept]), float(b - (w * mean / spread).sum()))


def quality_scores(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``(doc_id, held_out, score)`` of every document.

    Rules are fitted on at most ``most`` labelled documents outside the
    held-out quarter. The whole text counts; NULL and empty texts have
    statistics of 0 and are scored by them. Repeated rows score alike.
    """
    measured = cut_lineage(map_texts(docs, [F.col("doc_id")], "measured array<double>",
                                     lambda: lambda texts: [[text_statistics(t) for t in texts]]))
    known = (labels.where(F.col("quality").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("label")))
    sample = (measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select("measured", "label").toPandas())
    x = np.array(sample["measured"].tolist(), float).reshape(-1, len(STATISTICS))
    model = fit_rules(x, sample["label"].to_numpy(float))
    columns = [F.get("measured", F.lit(i)).alias(name) for i, name in enumerate(STATISTICS)]
    return (measured.select("doc_id", *columns)
            .select("doc_id", held_out().alias("held_out"), model.score().alias("score")))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    scored = quality_scores(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
