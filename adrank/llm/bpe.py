"""Byte-level BPE encoding and decoding with a public rank file.

Texts are split by the vocabulary's pattern; the pieces of words that a task has
not met yet are encoded together.  Pieces of similar length form a padded matrix
of token ids in which every row merges its leftmost pair of minimum rank each
round, until no row has a pair left.  Pair ranks come from a hashed table.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from adrank.llm.batches import with_text_columns

# The split pattern that belongs to the byte_bpe rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max
EMPTY = np.uint64(2**64 - 1)
# Widest matrix; a longer piece takes one merge a round over its whole width,
# so such pieces are merged one by one with a heap instead.
WIDEST = 128
CELLS = 1 << 18
KNOWN_UNITS = 300_000
# Text encoded at once.  Its words, pieces and ids take many times its size in memory.
ENCODED_BYTES = 1 << 20


def rank_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str | None = None) -> list[bytes]:
    """The vocabulary's tokens, in rank order."""
    with open(rank_file(path), "rb") as file:
        rows = [line.split() for line in file if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in rows))
    for token, rank in rows:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Ranks of token pairs in a hashed array with linear probing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, EMPTY)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        left, right = np.array(list(pairs), np.uint64).reshape(-1, 2).T
        keys, ranks = left << np.uint64(32) | right, np.array(list(pairs.values()), np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == EMPTY)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slot[placed]], self.ranks[slot[placed]] = keys[placed], ranks[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, ranks, slot = keys[rest], ranks[rest], self._next(slot[rest])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return slot + 1 & (1 << self.bits) - 1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE; a negative id is padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slot = self._slot(keys)
        met = self.keys[slot]
        out = np.where(met == keys, self.ranks[slot], NONE)
        open_ = np.flatnonzero((met != keys) & (met != EMPTY))
        slot = slot[open_]
        while len(open_):
            slot = self._next(slot)
            met = self.keys[slot]
            hit = met == keys[open_]
            out[open_[hit]] = self.ranks[slot[hit]]
            more = ~hit & (met != EMPTY)
            open_, slot = open_[more], slot[more]
        out[(left < 0) | (right < 0)] = NONE
        return out


class ByteBpe:
    """Encodes texts to token ids and back, like the public library for these files."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens) if token}
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        # Any split of a token into two tokens can be the pair that makes it.
        self.pairs = PairTable({
            (self.rank[token[:k]], self.rank[token[k:]]): i
            for token, i in self.rank.items() for k in range(1, len(token))
            if token[:k] in self.rank and token[k:] in self.rank})
        sizes = np.array([len(t) for t in tokens])
        self.token_sizes, self.token_starts = sizes, np.cumsum(sizes) - sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, units: list[str]) -> None:
        """Encode the pieces of new units and remember each unit's ids in one flat array."""
        first = len(self.known)
        self.known.update(zip(units, range(first, first + len(units))))
        split = [self.split(unit[1:] if unit[:1] == " " else " " + unit) for unit in units]
        found = self.encode_pieces([p.encode("utf-8", "replace") for pieces in split for p in pieces])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        offsets = ends[np.concatenate([[0], np.cumsum(counts)])]
        while len(self.ids) < self.used + ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.sizes) < len(self.known):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        if found:
            self.ids[self.used:self.used + ends[-1]] = np.concatenate(found)
        self.sizes[first:len(self.known)] = np.diff(offsets)
        self.starts[first:len(self.known)] = self.used + offsets[:-1]
        self.used += int(ends[-1])

    def _units(self, text: str) -> list[str]:
        """Cut a text where pieces surely end: before a space that follows no other
        white space.  A unit stands for a space and itself, or, if it begins with a
        space, for what follows that space.  Other texts are cut into their pieces."""
        units = text.split(" ")
        if any(not u or u[-1].isspace() for u in set(units)):
            return [" " + piece for piece in self.split(text)]
        units[0] = " " + units[0]
        return units

    def _codes(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every known unit, and how many units each text has."""
        if len(self.known) > KNOWN_UNITS:
            self._forget()
        split = [self._units(text) if text else [] for text in texts]
        fresh = set().union(*split).difference(self.known)
        if fresh:
            self._learn(list(fresh))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        codes = map(self.known.__getitem__, itertools.chain.from_iterable(split))
        return np.fromiter(codes, np.int64, counts.sum()), counts

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text."""
        codes, pieces = self._codes(texts)
        total = np.concatenate([[0], np.cumsum(self.sizes[codes])])
        ends = np.cumsum(pieces)
        return total[ends] - total[ends - pieces]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the offsets at which each text begins."""
        codes, pieces = self._codes(texts)
        sizes = self.sizes[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[codes] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.concatenate([[0], np.cumsum(pieces)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes that each run of ids stands for."""
        out = []
        for start, end in zip(offsets, offsets[1:]):
            own = ids[start:end]
            sizes = self.token_sizes[own]
            shift = self.token_starts[own] - (np.cumsum(sizes) - sizes)
            out.append(self.token_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return out

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of separate pieces; a piece that is a token is that token."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = np.fromiter((self.rank.get(p, -1) for p in pieces), np.int32, len(pieces))
        for i in np.flatnonzero(whole >= 0):
            out[i] = whole[i:i + 1]
        left = np.flatnonzero((whole < 0) & (sizes > 0))
        left = left[np.argsort(sizes[left], kind="stable")]
        for i in left[sizes[left] > WIDEST]:
            out[i] = self._merge_long(pieces[i])
        left, at = left[sizes[left] <= WIDEST], 0
        while at < len(left):
            width = int(sizes[left[at]]) + 2
            rows = left[at:at + CELLS // width]
            rows = rows[sizes[rows] <= width]
            at += len(rows)
            matrix = np.full((len(rows), width), -1, np.int32)
            own = sizes[rows]
            matrix[np.arange(width) < own[:, None]] = self.bytes[
                np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
            self._merge_matrix(matrix, rows, out)
        return out

    def _merge_matrix(self, tokens: np.ndarray, rows: np.ndarray, out: list[np.ndarray]) -> None:
        width = tokens.shape[1]
        ranks = np.full(tokens.shape, NONE, np.int32)
        ranks[:, :-1] = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(-1, width - 1)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            if done.any():
                ended = tokens[done]
                for i, ids, n in zip(rows[done], ended, (ended >= 0).sum(axis=1)):
                    out[i] = ids[:n].copy()
                live = ~done
                tokens, ranks, rows, at, best = tokens[live], ranks[live], rows[live], at[live], best[live]
                if not len(rows):
                    return
            # Compaction: the merged pair's second cell goes, all after it move up.
            row = np.arange(len(rows))
            tokens[row, at] = best
            stay = np.ones(tokens.shape, bool)
            stay[row, at + 1] = False
            width = tokens.shape[1] - 1
            tokens, ranks = tokens[stay].reshape(-1, width), ranks[stay].reshape(-1, width)
            after = np.minimum(at + 1, width - 1)
            ranks[row, at] = np.where(at + 1 < width, self.pairs.find(best, tokens[row, after]), NONE)
            prior = np.flatnonzero(at > 0)
            ranks[prior, at[prior] - 1] = self.pairs.find(tokens[prior, at[prior] - 1], best[prior])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, its pairs in a heap by rank and place."""
        part = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap = [(r, i, part[i], part[i + 1]) for i in range(len(part) - 1)
                if (r := self.rank.get(part[i] + part[i + 1])) is not None]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else len(part)
            if j < len(part) and (r := self.rank.get(part[i] + part[j])) is not None:
                heapq.heappush(heap, (r, i, part[i], part[j]))

        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if part[i] != left or j >= len(part) or part[j] != right:
                continue
            part[i], part[j], after[i] = left + right, b"", after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([self.rank[p] for p in part if p], np.int32)


def encode_texts(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (the text's ids) and ``decoded`` (their bytes).

    Whole texts are encoded without special tokens; a null text counts as empty
    and has no ids.  Repeated rows are each encoded; an empty table stays empty.
    Existing columns named ``token_ids`` or ``decoded`` are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def prepare():
        bpe = ByteBpe(vocabulary.value)

        def encode(texts: list) -> list:
            ids, offsets = bpe.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                    pa.array(bpe.decode(ids, offsets), pa.binary())]

        return encode

    return with_text_columns(docs, text, "token_ids array<int>, decoded binary", prepare, ENCODED_BYTES)


def count_tokens(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, each whole text's number of tokens (null: 0)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def prepare():
        bpe = ByteBpe(vocabulary.value)
        return lambda texts: [pa.array(bpe.count(texts), pa.int64())]

    return with_text_columns(docs, text, "n_tokens long", prepare, ENCODED_BYTES)
