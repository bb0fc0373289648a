"""Benchmark passages in documents, exact or edited.

By the q-gram lemma an item of m characters and a passage within k edits of it share at least
m - q + 1 - k*q q-grams, and they lie on diagonals at most k apart. Documents are scanned for
stretches with enough benchmark q-grams, the shared q-grams are counted per item in overlapping
diagonal bands, and what reaches the bound is verified by banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.texts import map_texts, quoted

Q = 9
EDIT_SHARE = 0.08
STRETCH = 64
TABLE_BITS = 22
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normalized(text: str | None) -> np.ndarray:
    """Code points of the text in lower case with single spaces."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "replace"), np.uint32)


def grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of Q characters."""
    n = len(codes) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    h = np.zeros(n, np.uint32)
    for i in range(Q):
        h = h * np.uint32(0x01000193) + codes[i:i + n]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return h ^ (h >> np.uint32(13))


def edit_distance(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits between the item and any part of the region, and where that part ends.

    Only the diagonals within ``most`` of a full placement are computed, one vectorised row per
    character of the item; gives up above ``most``."""
    # Added characters equal nothing and are never worth using; they keep the band rectangular.
    padded = np.concatenate([np.full(most, -1), region.astype(np.int64), np.full(most, -1)])
    width = len(padded) - len(item) + 1
    if width <= 0:
        return most + 1, 0
    row, steps = np.zeros(width, np.int64), np.arange(width)
    for i, c in enumerate(item.astype(np.int64)):
        new = row + (padded[i:i + width] != c)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return most + 1, 0
    best = int(row.argmin())
    return int(row[best]), min(max(best + len(item) - most, 0), len(region))


class Benchmark:
    """The q-gram index of a block of benchmark items.

    Items shorter than 3 * Q characters cannot be told from chance when edited, so they match
    exactly and as whole words. Items without a letter or digit match nothing."""

    def __init__(self, items: list[tuple]):
        self.short: dict[str, list] = {}
        self._finder = None  # made on first use, in the task
        for key, text in items:
            plain = " ".join((text or "").lower().split())
            if len(plain) < 3 * Q and any(c.isalnum() for c in plain):
                self.short.setdefault(plain, []).append(key)
        kept = [(key, codes) for key, text in items if len(codes := normalized(text)) >= 3 * Q]
        self.keys, self.codes = [k for k, _ in kept], [c for _, c in kept]
        size = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.minimum(EDIT_SHARE * size, (size - Q) // Q - 1).astype(np.int64)
        self.bound = size - Q + 1 - self.edits * Q
        hashes = [grams(c) for c in self.codes]
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint32)
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(kept)), [len(h) for h in hashes])[order] if kept else order
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order] if kept else order
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[flat >> np.uint32(32 - TABLE_BITS)] = True
        # A region of size + edits characters is covered by so many stretches; one of them holds
        # at least the mean number of shared q-grams.
        self.least = int(np.ceil(self.bound / -(-(size + self.edits) // STRETCH)).min()) if kept else 0

    def _short_matches(self, text: str) -> Iterator[tuple]:
        """The first place of every short item that stands in the text as whole words."""
        if self._finder is None:
            self._finder = _finder(self.short)
        seen = set()
        for last, plain in self._finder.iter(text):
            start, end = last - len(plain) + 1, last + 1
            joined = start and text[start - 1:start + 1].isalnum() or end < len(text) and text[last:end + 1].isalnum()
            if plain not in seen and not joined:
                seen.add(plain)
                yield from ((key, 0, start, end) for key in self.short[plain])

    def matches(self, text: str | None) -> Iterator[tuple]:
        """(item, edits, start, end) of every item found, at its best place; positions count
        characters of the normalised text."""
        if text and self.short:
            yield from self._short_matches(" ".join(text.lower().split()))
        if not text or not self.keys:
            return
        codes = normalized(text)
        found = grams(codes)
        hit = self.known[found >> np.uint32(32 - TABLE_BITS)]
        sums = np.concatenate([[0], np.cumsum(hit)])
        width = min(STRETCH, len(hit))
        dense = np.flatnonzero(sums[width:] - sums[:len(sums) - width] >= self.least) if width else []
        if not len(dense):
            return
        # Positions within reach of a dense stretch.
        reach = int(max(len(c) for c in self.codes) * (1 + EDIT_SHARE)) + STRETCH
        edge = np.zeros(len(hit) + 1, np.int64)
        np.add.at(edge, np.maximum(dense - reach, 0), 1)
        np.add.at(edge, np.minimum(dense + reach, len(hit)), -1)
        at = np.flatnonzero(hit & (np.cumsum(edge[:-1]) > 0))
        first, last = (np.searchsorted(self.grams, found[at], side) for side in ("left", "right"))
        n = last - first
        rows = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item, diagonal = self.item[rows], np.repeat(at, n) - self.place[rows]
        # Bands of twice the edit budget, each half overlapping the next.
        step = np.maximum(self.edits[item], 1)
        band = diagonal // step
        item, band = np.concatenate([item, item]), np.concatenate([band, band - 1])
        pairs, count = np.unique(item * (1 << 40) + band + (1 << 39), return_counts=True)
        best: dict[int, tuple] = {}
        for pair in pairs[count >= self.bound[pairs >> 40]]:
            i = int(pair >> 40)
            most, start = int(self.edits[i]), int((pair & ((1 << 40) - 1)) - (1 << 39)) * max(int(self.edits[i]), 1)
            begin = max(start - most, 0)
            region = codes[begin:max(start, 0) + len(self.codes[i]) + 3 * most + 2]
            edits, end = edit_distance(self.codes[i], region, most)
            if edits <= most and (i not in best or edits < best[i][0]):
                best[i] = (edits, max(begin + end - len(self.codes[i]), 0), begin + end)
        for i, (edits, start, end) in sorted(best.items()):
            yield self.keys[i], edits, start, end


def _finder(words: dict[str, list]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(word, word)
    found.make_automaton()
    return found


def _blocks(benchmark: DataFrame, item_col: str, text: str) -> Iterator[Benchmark]:
    held, size = [], 0
    for row in benchmark.select(F.col(quoted(item_col)), F.col(quoted(text))).toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield Benchmark(held)
            held, size = [], 0
    yield Benchmark(held)


MATCH = "array<struct<item:{kind},edits:int,start:int,end:int>>"


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                   item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item, edits, start, end) for every pair of a row and a benchmark item found in it.

    The benchmark is read in blocks of bounded size, with one pass over the documents for each.
    NULL and empty texts, in either table, match nothing."""
    kind = benchmark.schema[item_col].dataType.simpleString()
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    out = None
    for block in _blocks(benchmark, item_col, item_text):
        def compute(texts, block=block):
            return [[[dict(zip(("item", "edits", "start", "end"), m)) for m in block.matches(t)] for t in texts]]

        found = map_texts(rows, compute, [("found", MATCH.format(kind=kind))], ["id"]).select("id", F.inline("found"))
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_col: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    flag = "__holds_item"
    for block in _blocks(benchmark, item_col, item_text):
        def compute(texts, block=block):
            return texts, [next(block.matches(t), None) is not None for t in texts]

        rest = [c for c in docs.columns if c != text]
        judged = map_texts(docs, compute, [("__text", "string"), (flag, "boolean")], rest, text).where(~F.col(flag))
        docs = judged.select(*[F.col("__text").alias(c) if c == text else F.col(quoted(c)) for c in docs.columns])
    return docs
