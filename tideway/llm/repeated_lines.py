"""Removal of passages that repeat across a corpus, by windows of lines and of words.

Every three consecutive lines of a document form a window, and so do runs of
words chosen by their content, wherever lines begin and end. Any passage of
``PASSAGE_WORDS`` words therefore holds a window that each of its copies holds
too. Equal windows are found over the whole corpus; the first in document order
stays and the words under every later one go. Blocks of documents settle their own
repeats first, so even a window that most documents hold leaves each block once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, whole_text

WINDOW_LINES = 3
#: Repeated passages of this many words are found wherever they lie.
PASSAGE_WORDS = 50
#: Words in a window inside a passage. One of the windows that start at any
#: ``PASSAGE_WORDS - RUN_WORDS + 1`` neighbouring words is chosen.
RUN_WORDS = 25
#: Documents whose windows are compared before any leaves its task.
BLOCK_ROWS = 4096
_POWERS = np.cumprod(np.full(RUN_WORDS, 0x9E3779B97F4A7C15, np.uint64))


def chosen_runs(words: list[str]) -> list[int]:
    """First words of the runs whose hash is the least among their neighbours'."""
    import xxhash

    if len(words) < PASSAGE_WORDS:
        return []
    runs = np.convolve(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), _POWERS, "valid")
    near = np.lib.stride_tricks.sliding_window_view(runs, PASSAGE_WORDS - RUN_WORDS + 1)
    return np.unique(near.argmin(1) + np.arange(len(near))).tolist()


def passage_windows(text: str, size: int = WINDOW_LINES) -> list[tuple[bytes, int, int]]:
    """Windows of ``size`` consecutive lines and of chosen runs of words: a
    128-bit hash, numbers of the first and last word.

    Lines count without surrounding white space; blank lines are passed over.
    A text of fewer lines forms one window of what it has.
    """
    import xxhash

    lines, words = [], []
    for raw in text.split("\n"):
        if own := raw.split():
            lines.append((raw.strip(), len(words), len(words) + len(own) - 1))
            words += own
    size = min(size, len(lines))
    found = [("\n".join(line for line, _, _ in lines[k:k + size]), lines[k][1], lines[k + size - 1][2])
             for k in range(len(lines) - size + 1 if lines else 0)]
    found += [(" ".join(words[i:i + RUN_WORDS]), i, i + RUN_WORDS - 1) for i in chosen_runs(words)]
    return [(xxhash.xxh3_128_digest(part.encode()), first, last) for part, first, last in found]


def _document_ranks(ids: pa.Array, text_hash: np.ndarray) -> np.ndarray:
    """Each document's place in the order of ids, then of text hashes; repeated rows share one."""
    order = pc.sort_indices(pa.table([ids, text_hash], ["id", "text"]),
                            sort_keys=[("id", "ascending"), ("text", "ascending")], null_placement="at_start").to_numpy()
    codes = pc.fill_null(ids.dictionary_encode().indices, -1).to_numpy()[order]
    new = np.ones(len(order), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text_hash[order][1:] != text_hash[order][:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def block_windows(block: pa.RecordBatch, size: int) -> list:
    """Columns of the windows of a block of documents ``(id, text_hash, text)``: row of
    the document, two numbers of the hash, first and last word, and whether an
    earlier place in the block holds the same window."""
    found = [passage_windows(t, size) for t in block.column(2).to_pylist()]
    row = np.repeat(np.arange(len(found)), list(map(len, found)))
    every = [w for windows in found for w in windows]
    hashes = np.frombuffer(b"".join(h for h, _, _ in every), "<i8").reshape(-1, 2)
    long, short = hashes[:, 0].copy(), hashes[:, 1].astype(np.int32)
    first, last = (np.fromiter((w[i] for w in every), np.int32, len(every)) for i in (1, 2))
    place = _document_ranks(block.column(0), block.column(1).to_numpy())[row] << 32 | first
    order = np.lexsort((place, short, long))
    begins = np.ones(len(order), bool)
    begins[1:] = (long[order][1:] != long[order][:-1]) | (short[order][1:] != short[order][:-1])
    least = place[order][np.flatnonzero(begins)][np.cumsum(begins) - 1]
    later = np.empty(len(order), bool)
    later[order] = place[order] != least
    # what is known to be later needs no comparison, so it is dealt out by its own place
    long[later] = place[later] * 0x1E3779B97F4A7C15 ^ block.column(1).to_numpy()[row][later]
    return [row, long, short, first, last, later]


def without_words(text: str, passages: list) -> tuple[str, int]:
    """``text`` without the words ``[first, last]`` of each passage, and how many lines went whole.

    Blank lines inside a passage go with it.
    """
    end = max(last for _, last in passages) + 2
    gone, inside = np.zeros(end, bool), np.zeros(end, bool)
    for first, last in passages:
        gone[first:last + 1] = True
        inside[first + 1:last + 1] = True
    kept, removed, at = [], 0, 0
    for line in text.split("\n"):
        n = len(line.split())
        under = gone[at:at + n]
        if under.sum() == n if n else inside[at:at + 1].any():
            removed += 1
        elif under.any():
            words = re.findall(r"\S+\s*", line)
            left = [w for i, w in enumerate(words) if i >= len(under) or not under[i]]
            kept.append(line[:len(line) - len(line.lstrip())] + "".join(left))
        else:
            kept.append(line)
        at += n
    return "\n".join(kept), removed


def repeated_passages(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``(id, text_hash, passages)``: word ranges ``[first, last]`` of each
    document that lie under later occurrences of a window. Documents without
    any are not listed."""
    source = docs.select(F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("text_hash"), whole_text().alias("text"))
    names = ["id", "text_hash", "long", "short", "first", "last", "later"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                row, *columns = block_windows(block, size)
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(i).take(pa.array(row)) for i in (0, 1)), *map(pa.array, columns)], names)

    kind = source.schema["id"].dataType.simpleString()
    windows = source.mapInArrow(run, f"id {kind}, text_hash bigint, long bigint, short int, first int, last int, later boolean")
    # a block sends one place of each window at most, so no hash is frequent here
    place = F.struct("id", "text_hash", "first")
    least = F.min(place).over(Window.partitionBy("long", "short", "later"))
    later = windows.withColumn("least", least).where(F.col("later") | (place != F.col("least")))
    return later.groupBy("id", "text_hash").agg(F.collect_set(F.array("first", "last")).alias("passages"))


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut from ``text``.

    No document is dropped: one that repeats earlier ones throughout keeps an
    empty text. NULL texts stay as they are. Rows that repeat both id and text are one
    document and get equal texts. ``n_chars``, where present, follows the text.
    """
    return _without_passages(docs, size, [])


def _cut(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(None, 0) if p is None else without_words(t, p) for t, p in zip(texts, passages, strict=True)],
                        columns=["text", "removed"])


def _without_passages(docs: DataFrame, size: int, more: list[Column]) -> DataFrame:
    found = repeated_passages(docs, size)
    d, p = docs.alias("d"), found.alias("p")
    joined = d.join(p, F.col("d.doc_id").eqNullSafe(F.col("p.id"))
                    & (F.xxhash64(whole_text("d.text")) == F.col("p.text_hash")), "left")
    changed = F.col("p.passages").isNotNull()
    cut = F.pandas_udf(_cut, "text string, removed int")
    joined = joined.withColumn("cut", cut(F.when(changed, F.col("d.text")), F.col("p.passages")))
    text = F.when(changed, F.col("cut.text")).otherwise(F.col("d.text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("p.passages").isNull(), F.col("d.n_chars")).otherwise(
            F.char_length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new[c].alias(c) if c in new else F.col(f"d.`{c}`") for c in docs.columns], *more)


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages: id, text that
    is left, and the number of lines removed whole."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return _without_passages(docs, WINDOW_LINES, [F.col("cut.removed").alias("removed_lines")])
