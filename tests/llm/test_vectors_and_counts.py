"""Hard negatives, whitening and token counts against brute-force versions and the
SentencePiece library, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideway.llm import hard_negatives, subwords, token_counts, whitening

LABELLED = "vec_id bigint, label int, embedding array<double>, score string, rank int"


def labelled(spark, rows):
    """Labelled vectors with extra columns named like results, odd rows and a repeated one."""
    odd = [(9000, None, [1.0] * 6), (9001, 1, None), (9002, 1, [None, *[1.0] * 5]), (9003, 1, [float("nan")] * 6),
           (9004, 2, [float("inf")] * 6), (9005, 1, []), (None, 1, [1.0] * 6), (9006, 1, [5.0, 5.0])]
    return spark.createDataFrame([(*r, "x", 1) for r in [*rows, *odd, rows[0]]], LABELLED)


def mined(rows, anchors):
    """Every anchor's positives and the negatives in each one's window, comparing all rows."""
    out = []
    for a, own, x in rows:
        if a not in anchors:
            continue
        score = {i: sum(int(np.floor(256 * p)) * int(np.floor(256 * q)) for p, q in zip(x, y)) for i, _, y in rows}
        ranked = sorted((i for i, *_ in rows if i != a), key=lambda i: (-score[i], i))
        label = {i: n for i, n, _ in rows}
        for p in [i for i in ranked if label[i] == own][:5]:
            inside = [i for i in ranked if label[i] != own and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(inside[:10])]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 20, 240])
@pytest.mark.parametrize("spread", [2, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, cells, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", cells)
    rng = np.random.default_rng(spread)
    # few different values give many ties; ids below zero are ids like others
    rows = [(i - 20, int(rng.integers(0, 3)), (rng.integers(-1, spread, 6) / 8).tolist()) for i in range(150)]
    table = labelled(spark, rows)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = mined(rows, {i for i, *_ in rows if i % 10 == 0})
    assert sorted(map(tuple, found)) == expected and len(expected) > 100


def test_hard_negatives_of_huge_components_are_exact(spark):
    rows = [(i, i % 2, [2.0 ** 22 + i, 1.0 + i / 256, 3.0 * i]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") < 3, highest=100, lowest=50).collect()
    score = lambda a, b: sum(int(p * 256) * int(q * 256) for p, q in zip(rows[a][2], rows[b][2]))
    assert found
    assert all((r.positive_score, r.negative_score) == (score(r.anchor_id, r.positive_id), score(r.anchor_id, r.negative_id))
               for r in found)


def test_hard_negatives_without_rows_or_negatives(spark):
    table = labelled(spark, [(i, 1, [float(i)] * 6) for i in range(5)])
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, x, "x") for i, x in rows], "vec_id bigint, vector array<bigint>, component string")


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    # far from zero, and with spreads from 1 to 1000 along hidden directions
    turn = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    x = np.floor(rng.normal(size=(400, 7)) * np.geomspace(1000, 3, 7) @ turn).astype(np.int64) + 1_000_000
    rows = [*enumerate(x.tolist()), (0, x[0].tolist())]
    out = whitening.whitened_components(
        vectors(spark, [*rows, (800, None), (801, []), (802, [1, 2]), (803, [None] * 7)]), 5).toPandas()
    fit = np.array([v for _, v in rows])
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (fit - fit.mean(0)) @ directions[:, :5] / np.sqrt(values[:5])
    assert len(out) == 401 * 5 and set(out["n"]) == {401} and out["identity_error"].max() < 1e-9
    for c in range(1, 6):
        part = out[out["component"] == c].sort_values("vec_id")
        wanted = expected[np.argsort([i for i, _ in rows], kind="stable"), c - 1]
        sign = np.sign(part["whitened"].to_numpy() @ wanted)
        assert part["whitened"].to_numpy() * sign == pytest.approx(wanted, abs=1e-7)
        assert part["explained"].to_numpy() == pytest.approx(values[c - 1] / values.sum())
    total = fit.sum(0)
    exact = {i: int(((401 * np.array(v) - total) ** 2).sum()) for i, v in rows}
    assert all(exact[i] == d for i, d in zip(out["vec_id"], out["deviation"]))


def test_whitening_of_few_directions(spark):
    line = whitening.whitened_components(vectors(spark, [(i, [i, 2 * i, 7]) for i in range(9)])).toPandas()
    assert set(line["component"]) == {1} and line["explained"].to_numpy() == pytest.approx(1.0)
    assert line["whitened"].std(ddof=0) == pytest.approx(1.0)
    for rows in ([(1, [4, 4]), (2, [4, 4])], [(1, None)], []):
        assert whitening.whitened_components(vectors(spark, rows)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, subwords.VOCABULARY)


def odd_texts():
    rng = random.Random(7)
    signs = "ab  .\n-ething▁é漢🙂\t\0\r0123"
    return [None, "", " ", "   ", "\n \n", "word", "x" * 9000, "漢字かな" * 800, "<s> </s> <unk> <0x41>", "long words " * 3000, " " * 5000,
            *["".join(rng.choices(signs, k=rng.randrange(1, 90))) for _ in range(150)]]


def test_token_counts_equal_the_library(spark, vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    texts = odd_texts()
    table = spark.createDataFrame([*enumerate(texts), (5, "word")], "doc_id bigint, text string").withColumn("n_tokens", F.lit("x"))
    rows = token_counts.count_tokens(table, 60, vocabulary).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] or ""
        count = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count, count > 60), repr(text[:80])
    assert token_counts.count_tokens(table.where("false"), 60, vocabulary).count() == 0


def test_longest_prefix_within_a_budget(vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    counter = token_counts.prefix_counter(vocabulary)
    texts = [t for t in odd_texts() if t and len(t) < 100]
    for limit in (0, 1, 7, 20):
        _, fitting = counter.measure(texts, limit)
        for text, size in zip(texts, fitting.tolist(), strict=True):
            fits = [n for n in range(len(text) + 1) if len(library.encode(text[:n])) <= limit]
            assert size == max(fits), (limit, text)
