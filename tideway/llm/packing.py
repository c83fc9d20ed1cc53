"""Packing tokenized documents into sequences of fixed length.

Documents are cut into full windows and one shorter rest. Rests are packed by
length alone: non-negative least squares finds how often each way to fill a
window from a few lengths should be repeated to use up the histogram of
lengths, and what rounding leaves over is packed greedily. The plan depends
on the histogram, never on single documents, so its size is fixed while the
corpus grows; each piece then finds its place from its rank among pieces of
its length.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, map_texts
from tideway.operators.scan import cut_lineage

WINDOW = 1024
SEPARATOR = 0
VOCABULARY = "byte_bpe_50k.json"
#: Width of the length classes that least squares works on.
GRAIN = 16
#: Most lengths in one of its combinations.
DEPTH = 3
#: Pieces of a length are ranked within at least this many groups, so that no length meets in one task.
RANK_GROUPS = 64
#: Pieces of a length for each further group.
GROUP_ROWS = 1 << 18

# words, numbers and signs with the space before them, as byte-level vocabularies of this kind split text
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str):
    """Encoder of a byte-level BPE vocabulary file, as text -> numpy ids.

    The file's own library would return the same ids several times slower.
    Tokens that the file adds to its vocabulary, such as the end of a text,
    keep their own id wherever they occur.
    """
    import json

    import tiktoken

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    vocabulary = file["model"]["vocab"]
    added = {token["content"]: token["id"] for token in file.get("added_tokens") or []}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()
             if token not in added and all(c in byte for c in token)}
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        try:
            return np.asarray(encoding.encode_to_numpy(text, allowed_special="all"), "<u4")
        except ValueError:  # white space too long for the encoder's splitting
            return np.array(_file_library(path).encode(text, add_special_tokens=False).ids, "<u4")

    return encode


@functools.lru_cache(maxsize=1)
def _file_library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: each document's ids and
    a closing separator, cut into full windows and one rest."""
    def start():
        encode = load_encoder(vocabulary)

        def cut(text: str) -> list[dict]:
            ids = np.append(encode(text), np.uint32(SEPARATOR)).astype("<u4")
            return [{"start": i, "length": len(part := ids[i:i + window]), "ids_crc32": zlib.crc32(part.tobytes()),
                     "doc_tokens": len(ids)} for i in range(0, len(ids), window)]

        return lambda texts: [[cut(t) for t in texts]]

    made = map_texts(docs, [F.col("doc_id")],
                     "pieces array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>", start)
    return made.select("doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.*")


def window_combinations(classes: int, depth: int = DEPTH) -> np.ndarray:
    """Every way to fill ``classes`` units with 1 to ``depth`` classes, as counts per class."""
    ways = []

    def extend(chosen: list[int], left: int) -> None:
        if left == 0:
            ways.append(chosen)
        elif len(chosen) < depth:
            last = len(chosen) == depth - 1
            for c in range(left if last else 1, min(left, chosen[-1] if chosen else classes) + 1):
                extend([*chosen, c], left - c)

    extend([], classes)
    out = np.zeros((classes + 1, len(ways)))
    for j, way in enumerate(ways):
        np.add.at(out[:, j], way, 1)
    return out


def least_squares_repeats(ways: np.ndarray, histogram: np.ndarray, passes: int = 600) -> np.ndarray:
    """Non-negative repeats of each way whose use of lengths comes closest to ``histogram``."""
    gram, target = ways.T @ ways, ways.T @ histogram
    repeats = np.full(ways.shape[1], histogram.sum() / max(1.0, ways.sum()))
    for _ in range(passes):
        # a multiplicative step keeps repeats non-negative and never raises the error
        repeats *= target / np.maximum(gram @ repeats, 1e-12)
    return repeats


def packing_plan(lengths: dict[int, int], window: int = WINDOW, grain: int = GRAIN) -> pd.DataFrame:
    """Sequence patterns for a histogram of piece lengths.

    One row per length and run of equal slots: the ranks ``[rank, rank_end)``
    among pieces of ``length`` go to sequences from ``sequence`` on, ``each``
    of them to a sequence, the first at ``offset``.
    """
    left = np.zeros(window + 1, np.int64)
    for length, count in lengths.items():
        left[length] += count
    used = np.zeros(window + 1, np.int64)
    rows, sequence = [], 0

    def emit(pattern: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            each = pattern.count(length)
            rows.append((length, used[length], used[length] + each * times, sequence, each, offset))
            used[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequence += times

    def fill(pattern: list[int], space: int) -> None:
        """Add the longest pieces that fit, one after another, and repeat while all last."""
        spare = left - np.bincount(pattern, minlength=window + 1)
        while space and len(fitting := np.flatnonzero(spare[1:space + 1] > 0)):
            length = int(fitting[-1]) + 1
            pattern.append(length)
            spare[length] -= 1
            space -= length
        emit(pattern, int(min(left[n] // pattern.count(n) for n in set(pattern))))

    if left[window]:
        emit([window], int(left[window]))
    classes = window // grain
    klass = -(-np.arange(window + 1) // grain)
    ways = window_combinations(classes)
    repeats = least_squares_repeats(ways, np.bincount(klass, left, classes + 1)).round().astype(int)
    for j in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[j])
        classes_of_way = np.repeat(np.arange(classes + 1), ways[:, j].astype(int))[::-1]
        while wanted > 0:
            pattern: list[int] = []
            for c in classes_of_way:
                # the fullest length of the class makes the longest run of equal sequences
                low, high = (c - 1) * grain + 1, c * grain + 1
                spare = left[low:high] - [pattern.count(n) for n in range(low, high)]
                if spare.max(initial=0) > 0:
                    pattern.append(low + int(spare.argmax()))
            if len(pattern) < len(classes_of_way):
                break
            times = min(wanted, *(int(left[n]) // pattern.count(n) for n in set(pattern)))
            emit(pattern, times)
            wanted -= times
    while len(rest := np.flatnonzero(left)):
        fill([int(rest[-1])], window - int(rest[-1]))
    return pd.DataFrame(rows, columns=["length", "rank", "rank_end", "sequence", "each", "offset"]).astype("int64")


def pack(cut: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``: no sequence is longer than
    ``window``, has gaps or shares a place, and every piece is placed once."""
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    cut = cut_lineage(cut)
    groups = np.full(window + 1, RANK_GROUPS)
    for length, n in cut.groupBy("length").count().collect():
        groups[length] = max(RANK_GROUPS, n // GROUP_ROWS)
    code = F.xxhash64(*order, F.monotonically_increasing_id())  # copies of a piece part as well
    grouped = cut.withColumn("rank_group", F.pmod(code, F.get(F.lit(groups.tolist()), F.col("length").cast("int"))))
    counts = grouped.groupBy("length", "rank_group").agg(F.count("*").alias("n")).toPandas()
    counts = counts.sort_values(["length", "rank_group"])
    counts["before"] = counts.groupby("length")["n"].cumsum() - counts["n"]
    plan = packing_plan(counts.groupby("length")["n"].sum().to_dict(), window)
    before = {(int(n), int(g)): int(b) for n, g, b in counts[["length", "rank_group", "before"]].to_numpy()}
    slots = {int(n): rows.sort_values("rank").to_numpy() for n, rows in plan.groupby("length")}
    tables = cut.sparkSession.sparkContext.broadcast((before, slots))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        first, runs = tables.value
        out = np.zeros((len(length), 2), np.int64)
        overall = rank.to_numpy() + np.array([first[k] for k in zip(length, group, strict=True)], np.int64)
        for n in length.unique():
            own, run = (length == n).to_numpy(), runs[n]
            at = run[np.searchsorted(run[:, 1], overall[own], side="right") - 1]
            step = overall[own] - at[:, 1]
            out[own, 0] = at[:, 3] + step // at[:, 4]
            out[own, 1] = at[:, 5] + step % at[:, 4] * n
        return pd.DataFrame({"sequence_id": out[:, 0], "offset": out[:, 1]})

    rank = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(*order)) - 1
    placed = grouped.withColumn("rank", rank).withColumn("place", place("length", "rank_group", "rank"))
    return placed.select(*cut.columns, "place.*")


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into windows of ``WINDOW`` ids.

    ``vocabulary`` is the path of a byte-level BPE file, by default the one in
    the folder that ``TOKENIZER_DIR`` names. NULL and empty texts are a single
    separator. Pieces of repeated rows are placed one by one like any others.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(pieces(docs, path))


def corpus_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed."""
    return packed_documents(corpus_table(spark, folder, "documents"))
