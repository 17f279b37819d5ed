"""Byte-level BPE encoding and decoding of text columns.

A text is split into words by the tokenizer's pattern, and each distinct word
is merged once per task and then looked up. A short word is an array of part
boundaries beside an array with the rank of each pair of neighbouring parts:
the lowest rank is found by scanning, its boundary is deleted and the ranks on
either side are looked up again. Long words, for which scanning is quadratic,
keep their pairs in a heap and give the same parts.

Token ids are held as packed little-endian unsigned integers, of 32 bits unless
asked otherwise, the layout of flat training files.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: The split pattern of byte-level BPE tokenizers, and how it splits off words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 60
SCANNED_BYTES = 64
MERGED_TOGETHER = 4096
#: Texts are split into words this many characters at a time.
SPLIT_CHARS = 1 << 20
#: Distinct words that a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a tokenizer file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Ids by token bytes, mergeable pairs of ids by rank, ranks by merged bytes, special tokens by text."""

    ids: dict[bytes, int]
    pairs: list[tuple[int, int]]
    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_json(cls, content: str) -> Vocabulary:
        """Read the JSON form of a byte-level BPE tokenizer."""
        data, letters = json.loads(content), _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        ids = {raw(t): i for t, i in data["model"]["vocab"].items() if t not in special}
        pairs = [(ids[raw(a)], ids[raw(b)]) for a, b in merges]
        return cls(ids, pairs, {raw(a) + raw(b): rank for rank, (a, b) in enumerate(merges)}, special)

    def token_bytes(self) -> list[bytes]:
        """Bytes of each id; ids without a token have none."""
        found = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        return [found.get(i, b"") for i in range(max(found, default=-1) + 1)]


class Merges:
    """Ranks of mergeable pairs of ids, looked up for whole arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = np.array([vocabulary.ids[bytes([b])] for b in range(256)], np.int64)
        keys = np.array([(a << 32) | b for a, b in vocabulary.pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], NEVER)
        self.order = np.append(self.order, NEVER)
        self.merged = np.array([vocabulary.ids[m] for m in vocabulary.ranks], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NEVER for pairs that do not merge and for the padding, -1."""
        key = (left << 32) | right
        at = np.searchsorted(self.keys[:-1], key)
        return np.where((self.keys[at] == key) & (right >= 0), self.order[at], NEVER)

    def merge(self, words: list[bytes], dtype: str = "<u4") -> list[bytes]:
        """Packed ids of short words of similar lengths, all merged side by side.

        Each row holds the parts of one word and the ranks of neighbouring
        parts. A step merges the lowest-ranked pair of every row that has one,
        which deletes one boundary, and looks up the two ranks beside it.
        """
        width = max(map(len, words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        lengths = np.array([len(w) for w in words])
        parts = np.where(np.arange(width) < lengths[:, None], self.byte_ids[raw], -1)
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        out: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            here = np.arange(len(rows))
            low = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[here, low] if ranks.shape[1] else np.full(len(rows), NEVER)
            done = best == NEVER
            if done.any():
                size = np.dtype(dtype).itemsize
                packed = parts[done].astype(dtype).tobytes()
                step, ends = size * parts.shape[1], size * (parts[done] >= 0).sum(axis=1)
                for i, (row, end) in enumerate(zip(rows[done].tolist(), ends.tolist())):
                    out[row] = packed[i * step: i * step + end]
                rows, parts, ranks, low, best = (x[~done] for x in (rows, parts, ranks, low, best))
                if not len(rows):
                    break
                here = np.arange(len(rows))
            parts[here, low] = self.merged[best]
            columns = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > low[:, None]), axis=1)
            if not ranks.shape[1] - 1:
                ranks = ranks[:, 1:]
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= low[:, None]), axis=1)
            for at in (low, low - 1):
                some = np.flatnonzero((at >= 0) & (at < ranks.shape[1]))
                of = at[some]
                ranks[some, of] = self.ranks(parts[some, of], parts[some, of + 1])
        return out


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Parts of a word after all merges, with the mergeable pairs in a heap."""
    n = len(word)
    after, before = list(range(1, n + 2)), list(range(-1, n))  # neighbouring boundaries
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i: i + 2])) is not None]
    heapq.heapify(heap)
    gone = bytearray(n + 1)
    while heap:
        _, start, end = heapq.heappop(heap)
        if gone[start] or gone[end] or after[start] >= n or after[after[start]] != end:
            continue
        middle = after[start]
        gone[middle], after[start], before[end] = 1, end, start
        for a, b in ((start, after[end]), (before[start], end)):
            if a >= 0 and b <= n and (r := ranks.get(word[a:b])) is not None:
                heapq.heappush(heap, (r, a, b))
    edges = [i for i in range(n + 1) if not gone[i]]
    return [word[a:b] for a, b in zip(edges, edges[1:])]


class Encoder:
    """Encodes texts, remembering the packed ids of the words it has met."""

    def __init__(self, vocabulary: Vocabulary, special: bool = True, dtype: str = "<u4"):
        self.vocabulary, self.merges, self.dtype = vocabulary, Merges(vocabulary), dtype
        self.words = regex.compile(PATTERN)
        marks = sorted(vocabulary.special, key=len, reverse=True) if special else []
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.special = {m: np.array([vocabulary.special[m]], dtype).tobytes() for m in marks}
        self.known = dict(self.special)

    def _learn(self, words: set[str]) -> None:
        """Merge new words, those of similar lengths together."""
        pairs = sorted(((w.encode(), w) for w in words), key=lambda p: len(p[0]))
        short = [p for p in pairs if len(p[0]) <= SCANNED_BYTES]
        for raw, word in pairs[len(short):]:
            ids = [self.vocabulary.ids[t] for t in merge_long(raw, self.vocabulary.ranks)]
            self.known[word] = np.array(ids, self.dtype).tobytes()
        for at in range(0, len(short), MERGED_TOGETHER):
            some = short[at: at + MERGED_TOGETHER]
            self.known.update(zip((w for _, w in some), self.merges.merge([r for r, _ in some], self.dtype)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; none for an empty one."""
        split = []
        for text in texts:
            if self.marks is not None and self.marks.search(text):
                pieces = self.marks.split(text)
                split.append([w for i, p in enumerate(pieces) for w in ([p] if i % 2 else self.words.findall(p))])
            else:
                split.append(self.words.findall(text))
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.special)
        if new := set().union(*split).difference(self.known):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary.from_json(content)


def encode_texts(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids",
                 special: bool = True, dtype: str = "<u4") -> DataFrame:
    """``df`` with the packed ids of each whole text in the binary column ``ids``.

    ``tokenizer_json`` is the content of the tokenizer's file, which is sent
    to the executors once. ``dtype`` is the numpy type of an id. ``special`` says whether the texts of special
    tokens become those tokens. Null and empty texts have no ids. An input
    column called ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(_vocabulary(shared.value), special, dtype)
        for column in columns:
            packed, some, size = [], [], 0
            for value in column:
                some.append(value.as_py() or "")
                size += len(some[-1])
                if size > SPLIT_CHARS:
                    packed += encoder.encode(some)
                    some, size = [], 0
            yield pa.array(packed + encoder.encode(some), pa.binary())

    return df.withColumn(ids, F.arrow_udf(encode, "binary")(F.col(text)))


def decode_ids(df: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that each row's packed ids stand for in the column ``text``.

    Special tokens are written out. Bytes that are not valid UTF-8 become
    U+FFFD, ids outside the vocabulary nothing, and null ids an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = np.array([*_vocabulary(shared.value).token_bytes(), b""], object)
        for column in columns:
            out = []
            for value in column:
                numbers = np.frombuffer(value.as_py() or b"", "<u4")
                known = np.minimum(numbers, len(tokens) - 1)
                out.append(b"".join(tokens[known].tolist()).decode("utf-8", "replace"))
            yield pa.array(out, pa.string())

    return df.withColumn(text, F.arrow_udf(decode, "string")(F.col(ids)))
