"""Documents scored by the difference of two language models.

A target model is counted from text known to be good, a background model from
the whole corpus. Both are interpolated bigram models over every word of the
corpus, so the difference of their losses per word tells how much more a
document resembles the target than the corpus.

Documents are dealt into blocks, and blocks into two halves; each is scored by the
counts of the other half, so no model has seen it. A block sends a count for each
of its different words and pairs, in ranges of their hashes, and gets back how
often the other half holds them, in the same order. Counts grow with the corpus
and are never held in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, whole_text

#: Stands before the first word of a text and after the last.
EDGE = 0
#: Words' worth of belief in the word alone when its neighbour is rare.
BACKOFF = 50.0
#: Times that every word counts as seen besides.
UNSEEN = 0.5
#: Bytes of text in a block.
BLOCK_BYTES = 1 << 22
#: Documents read together.
BLOCK_ROWS = 512
_SUMS = ("words", "n0", "n1", "t0", "t1")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def neighbours(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, hash of the word and of the one before it, for all words of
    ``texts`` and the edges that close them. Word hashes are odd; edges are 0."""
    import xxhash

    split = [t.encode().split() for t in texts]
    row = np.repeat(np.arange(len(split)), [len(words) + 1 if words else 0 for words in split])
    # the edge that closes a text also opens the next
    word = np.fromiter((h for words in split if words for h in (*(xxhash.xxh3_64_intdigest(w) | 1 for w in words), EDGE)),
                       np.uint64, len(row))
    return row, word, np.append(np.uint64(EDGE), word[:-1])[:len(word)]


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One even hash for each pair of neighbours."""
    mixed = (before ^ before >> np.uint64(29)) * _MIX + word
    return (mixed ^ mixed >> np.uint64(32)) * _MIX << np.uint64(1)


def count_block(texts: list[str], target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and pairs, each once, and how often all texts and the target ones hold them."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first in range(0, len(texts), BLOCK_ROWS):
        row, word, before = neighbours(texts[first:first + BLOCK_ROWS])
        wanted = target[first:first + BLOCK_ROWS][row].astype(np.int64)
        parts += [(word, wanted), (pair_keys(before, word), wanted)]
    keys, wanted = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    every = np.diff(np.append(begins, len(keys)))
    return keys[begins], np.stack([every, np.add.reduceat(wanted[order], begins) if len(keys) else every], axis=1)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal rank side by side: sorted hashes and small counts shrink well."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def other_half(keys: np.ndarray, counts: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """How often the half that each key is not in holds it, in the order given. Then the
    different words among the keys, and all words of each half in each model."""
    different, place = np.unique(keys, return_inverse=True)
    sums = np.stack([np.bincount(place, c * (half == h), len(different)).astype(np.int64) for c in counts.T for h in (0, 1)])
    is_word = (different % 2 == 1) | (different == EDGE)
    away = 1 - half
    return (np.stack([np.where(away, sums[2 * c + 1][place], sums[2 * c][place]) for c in (0, 1)], axis=1),
            [int(is_word.sum()), *sums[:, is_word].sum(1).tolist()])


def losses(pair: np.ndarray, word: np.ndarray, before: np.ndarray, total: float, words: int, size: float) -> np.ndarray:
    """Loss of each word after its neighbour, from how often a text of ``total`` words holds the
    pair, the word and the neighbour. Counts are scaled to a text of ``size`` words."""
    scale = size / max(1, total)
    # a model without any text knows all words equally
    alone = (word * scale + UNSEEN) / ((size if total else 0.0) + UNSEEN * words)
    return -np.log((pair * scale + BACKOFF * alone) / (before * scale + BACKOFF))


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``(doc_id, tokens, target_loss, background_loss, score)`` of every document.

    ``target_ids(doc_id)`` names the documents the target model is counted
    from. Models are matched: each document is scored by two models counted
    from the other half of the corpus and scaled to equal totals, so none has
    seen it. ``score`` is the background loss less the target loss per word,
    higher for text like the target; texts without words have losses and score 0.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 2 * (int(total) // (2 * BLOCK_BYTES) + 1)
    dealt = lambda what: F.pmod(F.xxhash64(what), F.lit(blocks)).cast("int").alias("block")
    source = docs.select("doc_id", whole_text().alias("text"), dealt(F.coalesce(F.col("doc_id").cast("string"), "text")))
    wanted = target_ids.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    wanted = wanted.select("doc_id", dealt(F.col("doc_id").cast("string")))

    # as many ranges of hashes as blocks, so that both take about as much memory
    bits = max(1, (blocks - 1).bit_length())
    cut = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))

    def count(held: pa.Table, marked: pa.Table) -> pa.Table:
        made = {"range": [], "block": [], "size": [], "keys": [], "n": [], "t": []}
        if len(held):
            target = pc.is_in(held["doc_id"], marked["doc_id"].combine_chunks())
            keys, counts = count_block(held["text"].to_pylist(), target.to_numpy())
            ends = [0, *np.searchsorted(keys, cut).tolist(), len(keys)]
            for part, (first, last) in enumerate(zip(ends, ends[1:])):
                if first < last:
                    row = part, held["block"][0].as_py(), last - first, packed(keys[first:last]), *(packed(c[first:last].copy()) for c in counts.T)
                    for column, value in zip(made.values(), row, strict=True):
                        column.append(value)
        return pa.table(list(made.values()), pa.schema(list(zip(made, [pa.int32()] * 3 + [pa.binary()] * 3, strict=True))))

    def meet(held: pa.Table) -> pa.Table:
        sizes = held["size"].to_numpy()
        keys, n, t = (np.concatenate([unpacked(d, z, kind) for d, z in zip(held[c].to_pylist(), sizes, strict=True)])
                      for c, kind in (("keys", np.uint64), ("n", np.int64), ("t", np.int64)))
        away, sums = other_half(keys, np.stack([n, t], axis=1), np.repeat(held["block"].to_numpy() % 2, sizes))
        parts = [np.split(c, np.cumsum(sizes)[:-1]) for c in away.T]
        # the range's own sums go with one of its rows
        return pa.table({"range": held["range"], "block": held["block"], "size": held["size"],
                         "n": [packed(c.copy()) for c in parts[0]], "t": [packed(c.copy()) for c in parts[1]],
                         **{name: [value, *[0] * (len(held) - 1)] for name, value in zip(_SUMS, sums, strict=True)}})

    counts = source.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        count, "range int, block int, size int, keys binary, n binary, t binary")
    met = counts.groupBy("range").applyInArrow(
        meet, f"range int, block int, size int, n binary, t binary, {', '.join(f'{c} bigint' for c in _SUMS)}")
    totals = met.agg(F.struct(*[F.sum(c).alias(c) for c in _SUMS])).scalar()
    known = met.select("range", "block", "size", "n", "t").withColumn("totals", totals)

    def score(held: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("range")
        texts = held["text"].to_pylist()
        keys, _ = count_block(texts, np.zeros(len(texts), bool))
        counts_of = {c: np.concatenate([np.zeros(0, np.int64), *(unpacked(d, z, np.int64) for d, z in zip(
            known[c].to_pylist(), known["size"].to_pylist(), strict=True))]) for c in "nt"}
        whole = known["totals"][0].as_py() if len(known) else dict.fromkeys(_SUMS, 0)
        away = 1 - held["block"][0].as_py() % 2
        size = float(max(1, min(whole["t0"], whole["t1"])))
        made = []
        for first in range(0, len(texts), BLOCK_ROWS):
            row, word, before = neighbours(texts[first:first + BLOCK_ROWS])
            rows = min(BLOCK_ROWS, len(texts) - first)
            places = np.bincount(row, minlength=rows)
            at_word, at_pair = np.searchsorted(keys, word), np.searchsorted(keys, pair_keys(before, word))

            def mean_loss(column: str) -> np.ndarray:
                single = counts_of[column][at_word]
                # every text opens after an edge, whose own place is that of the last word
                found = losses(counts_of[column][at_pair], single, np.append(single[-1:], single[:-1]),
                               whole[f"{column}{away}"], whole["words"], size)
                return np.bincount(row, found, rows) / np.maximum(places, 1)

            made.append([np.maximum(places - 1, 0), mean_loss("t"), mean_loss("n")])
        tokens, target, background = map(np.concatenate, zip(*made))
        return pa.table({"doc_id": held["doc_id"], "tokens": tokens, "target_loss": target, "background_loss": background,
                         "score": background - target})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, tokens bigint, target_loss double, background_loss double, score double")


def corpus_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table against documents that ``labels`` marks as good."""
    good = corpus_table(spark, folder, "labels").where("quality = 1")
    return cross_entropy_difference(corpus_table(spark, folder, "documents"), good)
