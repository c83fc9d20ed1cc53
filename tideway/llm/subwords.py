"""SentencePiece encoding and decoding in batches with numpy.

Texts fall apart into words, as no piece of a vocabulary spans two of them.
Words new to a task are encoded together: those of equal length advance
through a Viterbi search side by side. Every substring up to the longest
piece is looked up by its hash among the sorted piece hashes, and the best
piece to end at each place is kept as a backpointer.

In a unigram vocabulary the best piece has the highest total score. In a BPE
vocabulary it is the one piece that merging would leave there: the one whose
border with the piece before it no merge crosses. Results equal those of the
SentencePiece library for both kinds.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table, map_texts

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Texts encoded together: enough for many new words of each length.
BLOCK_ROWS = 4096
#: Words a task remembers; then it starts over, so memory stays bounded.
REMEMBERED_WORDS = 1 << 19
REMEMBERED_BORDERS = 1 << 21
#: Longer words are searched one at a time.
LONG_WORD = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A vocabulary with its batch encoder and decoder."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.GetPieceSize()
        text = [library.IdToPiece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.IsByte(i) or library.IsControl(i) or library.IsUnknown(i))]
        self.unknown = library.unk_id()
        self.bytes = {int(text[i][1:-1], 16): i for i in range(size) if library.IsByte(i)}
        self.score = np.array([library.GetScore(i) for i in range(size)])
        # the library's penalty for a character without a piece
        self.missing = self.score[plain].min() - 10
        self.merging = bool(np.all(self.score[plain] == np.round(self.score[plain])))
        self.longest = max(len(text[i]) for i in plain)
        self.length = np.array([len(t) for t in text])
        self.runs = {len(text[i]): i for i in plain if set(text[i]) == {SPACE}}
        if any(SPACE in text[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that span words are not supported")
        # control characters of no piece, such as line ends, part words as well
        apart = "".join(f"\\x{c:02x}" for c in range(32) if not any(chr(c) in text[i] for i in plain))
        self.word = re.compile(f"[{apart}]|{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        hashes = np.zeros(size, np.uint64)
        for i in plain:
            hashes[i] = _hashes(np.array([[ord(c) for c in text[i]]], np.uint64))[0, -1]
        order = np.array(plain)[np.argsort(hashes[plain])]
        self.hash, self.sorted_hash, self.sorted_id = hashes, hashes[order], order
        self.power = _BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        self.raw = [t.replace(SPACE, " ").encode() for t in text]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        for i in range(size):
            if library.IsControl(i):
                self.raw[i] = b""
        self.words: dict[str, bytes] = {}
        self.border_pair, self.border_kept = np.full(REMEMBERED_BORDERS, -1), np.zeros(REMEMBERED_BORDERS, bool)
        if self.merging:
            self.left, self.right = self._halves(text, plain)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each substring hash, -1 where there is none."""
        at = np.minimum(np.searchsorted(self.sorted_hash, hashes), len(self.sorted_hash) - 1)
        return np.where(self.sorted_hash[at] == hashes, self.sorted_id[at], -1)

    def _halves(self, text: list[str], plain: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The two pieces whose merge makes each piece, -1 for single characters.

        Merging a piece's own characters ends in two parts; they are the
        encoding of the piece without its own merge, found from short to long.
        """
        number = {text[i]: i for i in plain}
        left, right = np.full((2, len(text)), -1)
        for i in plain:
            parts = list(text[i])
            while len(parts) > 2:
                ranked = [(-self.score[n], k) for k in range(len(parts) - 1)
                          if (n := number.get(parts[k] + parts[k + 1])) is not None]
                if not ranked:
                    break
                k = min(ranked)[1]
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2:
                left[i], right[i] = (number.get(p, -1) for p in parts)
        return left, right

    def _meet(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between two pieces.

        Merges are undone from the last on, always in the piece made later, so
        the parts at the border are those that once stood there together. A merge
        across the border would have come first if it ranks before the merges
        that took those parts away; of equals the one further left comes first.
        """
        a, b = before.copy(), after.copy()
        a_end = np.full(len(a), np.inf)
        b_end = a_end.copy()
        open_, kept = np.arange(len(a)), np.ones(len(a), bool)
        while len(open_):
            x, y = a[open_], b[open_]
            size = self.length[y]
            joined = self.find(self.hash[x] * self.power[np.minimum(size, self.longest)] + self.hash[y])
            rank = np.where((joined >= 0) & (self.length[x] + size <= self.longest), -self.score[joined], np.inf)
            crossed = (rank < a_end[open_]) & (rank <= b_end[open_]) & (rank < np.inf)
            kept[open_[crossed]] = False
            made_x = np.where(self.left[x] >= 0, -self.score[x], -np.inf)
            made_y = np.where(self.left[y] >= 0, -self.score[y], -np.inf)
            go_on = ~crossed & (np.maximum(made_x, made_y) > -np.inf)
            undo_x = go_on & (made_x > made_y)
            undo_y = go_on & ~undo_x
            a_end[open_[undo_x]], a[open_[undo_x]] = made_x[undo_x], self.right[x[undo_x]]
            b_end[open_[undo_y]], b[open_[undo_y]] = made_y[undo_y], self.left[y[undo_y]]
            open_ = open_[go_on]
        return kept

    def _borders(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """``_meet`` with answers remembered in a table of fixed size, where a newer pair may take an older one's place."""
        pairs = before * len(self.score) + after
        slots = pairs * 0x9E3779B1 % REMEMBERED_BORDERS
        answers = self.border_kept[slots]
        new = np.flatnonzero(self.border_pair[slots] != pairs)
        if len(new):
            answers[new] = self._meet(before[new], after[new])
            # of pairs that share a slot, numpy keeps the last in both tables
            self.border_pair[slots[new]], self.border_kept[slots[new]] = pairs[new], answers[new]
        return answers

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of equal length, given as rows of code points: flush
        right in as many columns, and how many. A code without a piece comes back
        as ``-1 - code``."""
        rows, size = codes.shape
        prefix = np.concatenate([np.zeros((rows, 1), np.uint64), _hashes(codes)], axis=1)
        best = np.full((rows, size + 1), -np.inf)
        best[:, 0] = 0
        ending = np.full((rows, size + 1), -1)
        came = np.zeros((rows, size + 1), np.int64)
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.find(prefix[:, end] - prefix[:, start] * self.power[end - start])
                there = np.flatnonzero((piece >= 0) & (best[:, start] > -np.inf))
                if self.merging and start:
                    inner = ending[there, start] >= 0
                    there = np.concatenate([there[~inner], (both := there[inner])[
                        self._borders(ending[both, start], piece[both])]])
                gain = best[there, start] + (0 if self.merging else self.score[piece[there]])
                better = gain > best[there, end]
                there, gain = there[better], gain[better]
                best[there, end], ending[there, end], came[there, end] = gain, piece[there], start
            # a character of no piece stands for itself
            alone = self.find(prefix[:, end] - prefix[:, end - 1] * self.power[1]) < 0
            gain = best[:, end - 1] + (0 if self.merging else self.missing)
            alone &= gain > best[:, end]
            best[alone, end], ending[alone, end], came[alone, end] = gain[alone], -1, end - 1
        # walk back from the ends of all words at once, filling their rows from the right
        found = np.zeros((rows, size), "<i4")
        count, at, going = np.zeros(rows, np.int64), np.full(rows, size), np.arange(rows)
        while len(going):
            piece, start = ending[going, at[going]], came[going, at[going]]
            count[going] += 1
            found[going, size - count[going]] = np.where(piece < 0, -1 - codes[going, start].astype(np.int64), piece)
            at[going] = start
            going = going[start > 0]
        return found, count

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of equal length together."""
        by_size: dict[int, list[tuple[str, str]]] = {}
        for word in words:
            # merging joins spaces before the last one on their own
            core = SPACE + word.lstrip(SPACE) if self.merging and word.startswith(SPACE * 2) else word
            by_size.setdefault(len(core), []).append((word, core))
        for size, group in by_size.items():
            step = max(1, (1 << 18) // size) if size <= LONG_WORD else 1
            for first in range(0, len(group), step):
                part = group[first:first + step]
                codes = np.frombuffer("".join([core for _, core in part]).encode("utf-32-le"), "<u4")
                found, count = self.search(codes.reshape(-1, size).astype(np.uint64))
                plain = (found >= 0).all(1).tolist()
                for (word, core), row, begin, simple in zip(part, found, (size - count).tolist(), plain, strict=True):
                    row = row[begin:]
                    if not simple or word is not core:
                        row = self._completed(row.tolist(), len(word) - len(core))
                    self.words[word] = row.tobytes()

    def _completed(self, pieces: list[int], spaces: int) -> np.ndarray:
        """Pieces with further spaces before them and bytes for characters without a piece."""
        if spaces:
            alone = pieces[0] == self.runs.get(1)
            pieces = self._run(spaces + alone) + pieces[alone:]
        return np.array([x for p in pieces for x in self._spelled(p)], "<i4")

    def _run(self, spaces: int) -> list[int]:
        longest = max(self.runs)
        return [self.runs[longest]] * (spaces // longest) + [self.runs[n] for n in [spaces % longest] if n]

    def _spelled(self, piece: int) -> list[int]:
        if piece >= 0:
            return [piece]
        return [self.bytes[b] for b in chr(-1 - piece).encode()] if self.bytes else [self.unknown]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.word.findall((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = {w for words in split for w in words}.difference(self.words)
        self._learn(sorted(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix of each row of code points."""
    out, total = np.empty_like(codes), np.zeros(len(codes), np.uint64)
    for i in range(codes.shape[1]):
        total = total * _BASE + (codes[:, i] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        out[:, i] = total
    return out


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, ids, pieces, restored)``: each whole text's ids, their number, and
    whether decoding gives the text back.

    ``vocabulary`` is the path of a SentencePiece model, by default the one in
    the folder that ``TOKENIZER_DIR`` names. NULL and empty texts have no ids. A
    text holding the space mark itself decodes with spaces there.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def start():
        with open(path, "rb") as f:
            pieces = Pieces(f.read())

        def encode(texts: list[str]) -> list:
            ids = pieces.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate(ids) if ids else np.empty(0, np.int32)
            restored = [pieces.decode(x) == t for x, t in zip(ids, texts, strict=True)]
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32())), np.diff(ends), restored]

        return encode

    return map_texts(docs, [F.col("doc_id")], "ids array<int>, pieces int, restored boolean", start, BLOCK_ROWS)


def corpus_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table encoded and decoded."""
    return encode_documents(corpus_table(spark, folder, "documents"))
