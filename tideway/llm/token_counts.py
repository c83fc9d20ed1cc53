"""Exact token counts at every prefix of a text.

A tokenizer that merges pairs leaves one piece at the end of each prefix: the
one whose border with the piece before it no merge crosses. So a single pass
from left to right gives the number of tokens of every prefix, each from a
shorter one. With the counts at hand, how long a text is, whether it fits a
budget, and where to cut it need no further encoding.

No piece spans two words, so counts are kept for each different word and added
up along a text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.subwords import SPACE, VOCABULARY, Pieces
from tideway.llm.texts import corpus_table, map_texts, whole_text

LIMIT = 4096
#: Texts whose new words are counted together.
BLOCK_ROWS = 1024
#: Characters of new words looked up together.
STRIP = 1 << 16
#: Characters of different words a task remembers; then it starts over.
REMEMBERED_CHARACTERS = 1 << 23

_BASE = np.uint64(0xD1342543DE82EF95)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Hashes are first looked up by these leading bits, which rule out nearly all that are no piece.
_FILTER_BITS = 22


class PrefixCounter:
    """Token counts of texts and of all their prefixes under one vocabulary."""

    def __init__(self, model: bytes):
        self.pieces = pieces = Pieces(model)
        if not (pieces.merging and pieces.bytes):
            raise ValueError("only vocabularies that merge pairs and spell unknown characters in bytes are supported")
        self.longest = pieces.longest
        plain = pieces.sorted_id
        names = [pieces.raw[i].decode().replace(" ", SPACE) for i in plain]
        hashes = np.array([_hash(name) for name in names], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], plain[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.lengths = {}
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.first = np.zeros(1, np.int64)   # where the counts of each word begin
        self.counts = np.zeros(0, np.int32)  # counts at the prefixes of all words, word after word

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Row ``n - 1``: the piece of ``n`` characters that starts at each place, -1 where there is none."""
        found = np.full((self.longest, len(codes)), -1, np.int64)
        spread = (codes + np.uint64(1)) * _SPREAD
        total = np.zeros(len(codes), np.uint64)
        for n in range(min(self.longest, len(codes))):
            total = total[:len(codes) - n] * _BASE + spread[n:]
            there = np.flatnonzero(self.maybe[total >> np.uint64(64 - _FILTER_BITS)])
            at = np.minimum(np.searchsorted(self.hashes, total[there]), len(self.hashes) - 1)
            same = self.hashes[at] == total[there]
            found[n, there[same]] = self.ids[at[same]]
        return found

    def _next(self, codes: np.ndarray, first: int, last: int) -> np.ndarray:
        """For the places from ``first`` to ``last`` and the length of the piece that
        ends there (0: none), the lengths of the pieces that may follow, as bits."""
        before = max(0, first - self.longest)
        found = self._find(codes[before:last + self.longest])
        here = slice(first - before, last - before)
        bit = np.uint32(2) << np.arange(self.longest, dtype=np.uint32)
        follow = np.zeros((last - first, self.longest + 1), np.uint32)
        follow[:, 0] = bit @ (found[:, here] >= 0)
        for n in range(1, self.longest + 1):
            places = np.arange(max(first, n), last)
            ending = found[n - 1, places - n - before]
            places, ending = places[ending >= 0], ending[ending >= 0]
            starting = found[:, places - before]
            size, at = np.nonzero(starting >= 0)
            kept = np.zeros(starting.shape, bool)
            kept[size, at] = self.pieces._borders(ending[at], starting[size, at])
            follow[places - first, n] = bit @ kept
        return follow

    def _count(self, codes: np.ndarray) -> np.ndarray:
        """Tokens before each place of a text without breaks between words."""
        size = len(codes)
        count, ends = [0] * (size + self.longest + 1), [0] * (size + self.longest + 1)
        spelled = (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)).tolist()
        lengths, width = self.lengths, self.longest + 1
        for first in range(0, size, STRIP):
            last = min(first + STRIP, size)
            follow = memoryview(self._next(codes, first, last).reshape(-1))
            for place in range(first, last):
                bits = follow[(place - first) * width + ends[place]]
                if bits not in lengths:
                    lengths[bits] = [n for n in range(width) if bits >> n & 1]
                so_far = count[place] + 1
                for n in lengths[bits]:
                    count[place + n], ends[place + n] = so_far, n
                if not follow[(place - first) * width] & 2:  # no piece for this character
                    count[place + 1], ends[place + 1] = so_far - 1 + spelled[place], 0
        return np.array(count[:size + 1], np.int32)

    def learn(self, words: list[str]) -> None:
        """Count the tokens at every prefix of new words."""
        if not words:
            return
        # a NUL after each word keeps it apart from the next
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4").astype(np.uint64)
        total = self._count(codes)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()) + 1
        for word in words:
            self.slot[word] = len(self.slot)
        self.counts = np.concatenate([self.counts, total[inside] - np.repeat(total[starts], sizes)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def measure(self, texts: list[str], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text its tokens, and the characters of its longest prefix of at most ``limit`` tokens."""
        if len(self.counts) > REMEMBERED_CHARACTERS:
            self._forget()
        split = [self.pieces.word.findall((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(sorted({w for words in split for w in words}.difference(self.slot)))
        tokens, fitting = np.zeros((2, len(texts)), np.int64)
        for i, (text, words) in enumerate(zip(texts, split, strict=True)):
            slots = np.fromiter(map(self.slot.__getitem__, words), np.int64, len(words))
            upto = np.cumsum(self.counts[self.first[slots + 1] - 1], dtype=np.int64)
            tokens[i] = upto[-1] if len(words) else 0
            fitting[i] = len(text) if tokens[i] <= limit else self._cut(slots, upto, limit)
        return tokens, fitting

    def _cut(self, slots: np.ndarray, upto: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix of at most ``limit`` tokens, in a text of more."""
        word = int(np.searchsorted(upto, limit))  # all words before it take fewer tokens
        if upto[word] == limit:
            word += 1  # of the next word, no character fits
        before = upto[word - 1] if word else 0
        sizes = self.first[slots[:word + 1] + 1] - self.first[slots[:word + 1]]
        inside = self.counts[self.first[slots[word]]:self.first[slots[word] + 1]]
        fits = np.flatnonzero(inside <= limit - before)
        # the space put before every text is no character of its own
        return max(0, int(sizes[:-1].sum()) + (int(fits[-1]) + 1 if len(fits) else 0) - 1)


def _hash(piece: str) -> int:
    total = 0
    for c in piece:
        total = (total * int(_BASE) + (ord(c) + 1) * int(_SPREAD)) % (1 << 64)
    return total


@functools.lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, shared by the tasks that one process runs in turn."""
    with open(path, "rb") as f:
        return PrefixCounter(f.read())


def count_tokens(docs: DataFrame, limit: int = LIMIT, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit, fitting_chars)`` of whole texts.

    ``fitting_chars`` is the length, in characters, of the longest prefix that
    takes at most ``limit`` tokens. ``vocabulary`` is the path of a SentencePiece
    model, by default the one in the folder that ``TOKENIZER_DIR`` names. NULL
    and empty texts have no tokens; every input row gives one row.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def start():
        counter = prefix_counter(path)

        def measure(texts: list[str]) -> list:
            tokens, fitting = counter.measure(texts, limit)
            return [tokens, tokens > limit, fitting]

        return measure

    return map_texts(docs, [F.col("doc_id"), F.octet_length(whole_text()).cast("bigint").alias("n_bytes")],
                     "n_tokens bigint, over_limit boolean, fitting_chars bigint", start, BLOCK_ROWS)


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(corpus_table(spark, folder, "documents"))
