"""Toxicity by compression distance: how much shorter a window gets with a dictionary trained on
toxic text than with one trained on ordinary text.

Windows are the beginnings of words, where inflected abuse keeps its stem. The characters of a
window are widened to three bytes each, so that a match of a few letters pays for the bytes that
encode it. Thresholds are calibrated on labelled documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.texts import map_texts, quoted

WINDOW = 6
ORDINARY_BYTES = 4000
MARKS = " .,!?#*$%&|;:\"'()[]«»“”"
_rng = np.random.default_rng(5)
_WIDE = np.stack([np.arange(256), _rng.permutation(256), _rng.permutation(256)], 1).astype(np.uint8)


def _widened(text: str) -> bytes:
    return _WIDE[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)].tobytes()


def _words(text: str | None) -> list[str]:
    return [w for w in (x.strip(MARKS) for x in (text or "").lower().split()) if w]


def toxic_entries(texts: list[str], toxic: list[int]) -> list[str]:
    """Words and stems that mark toxic texts, the strongest last.

    A word counts once for each word it follows, so copies of one text add nothing. Entries need a
    log-likelihood ratio above what chance gives the best of all candidates, and a share in toxic
    text 20 times that in ordinary text. Of entries that begin alike the strongest stays."""
    counts, totals, seen = (Counter(), Counter()), [0, 0], set()
    for text, label in zip(texts, toxic):
        found = _words(text)
        for before, word in zip(["", *found], found):
            if len(word) > 3 and (before, word, label) not in seen:
                seen.add((before, word, label))
                totals[label] += 1
                full = f" {word} "
                counts[label].update([full[:k] for k in range(5, min(len(full), 11))] + [full])
    bar = math.log(len(counts[1]) + 1) + 4
    scores = {}
    for entry, n in counts[1].items():
        other = counts[0][entry]
        expected = (n + other) * totals[1] / sum(totals)
        if n > 3 and n / totals[1] > 20 * other / max(totals[0], 1) and n > expected:
            ratio = n * math.log(n / expected)
            if other:
                ratio += other * math.log(other / (n + other - expected))
            if ratio > bar:
                scores[entry] = ratio
    chosen: list[str] = []
    for entry in sorted(scores, key=lambda e: (-scores[e] * (1 + 0.03 * len(e)), e)):
        if not any(c.startswith(entry) or entry.startswith(c) for c in chosen):
            chosen.append(entry)
    return chosen[::-1]


class ToxicityModel(dict):
    """Two dictionaries and a calibration table. As a mapping it holds window -> bytes saved."""

    def __init__(self, ordinary: bytes, toxic: bytes, chances: list[float]):
        super().__init__()
        self.ordinary, self.toxic, self.chances, self._pair = ordinary, toxic, chances, None

    def __reduce__(self):
        return ToxicityModel, (self.ordinary, self.toxic, self.chances)

    def __missing__(self, window: str) -> int:
        if self._pair is None:
            self._pair = [zstandard.ZstdCompressor(
                level=9, write_content_size=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                for d in (self.ordinary, self.ordinary + self.toxic)]
        data = _widened(window)
        plain, marked = (len(c.compress(data)) for c in self._pair)
        if len(self) > 500_000:
            self.clear()
        self[window] = max(plain - marked, 0)
        return self[window]

    def saved(self, text: str | None) -> int:
        """The most bytes that the toxic dictionary saves in any window of the whole text."""
        return max((self[w] for w in {f" {w} "[:WINDOW] for w in _words(text)}), default=0)

    def score(self, text: str | None) -> float:
        return self.chances[min(self.saved(text), len(self.chances) - 1)]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit both dictionaries and the share of toxic documents for every number of bytes saved.

    The shares are pooled until they rise with the saving. Without toxic examples every text gets
    the same low score."""
    samples = [(" " + " ".join(_words(t)))[:4000].encode() for t, y in zip(texts, toxic) if not y]
    try:
        ordinary = zstandard.train_dictionary(2 * ORDINARY_BYTES, samples[:2000], k=64, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: use it as it is
        ordinary = b"".join(samples)
    ordinary = _widened(ordinary[-ORDINARY_BYTES:].decode("utf-8", "ignore"))
    entries = toxic_entries(texts, toxic)
    model = ToxicityModel(ordinary, _widened("".join(e[:WINDOW] for e in entries)), [0.0])
    saved = np.array([model.saved(t) for t in texts], int)
    label = np.array(toxic, int)
    blocks: list[list[float]] = []  # toxic, all, width
    for value in range(int(saved.max(initial=0)) + 1):
        here = saved == value
        blocks.append([label[here].sum() + 0.02, here.sum() + 0.2, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    model.chances = [float(t / n) for t, n, width in blocks for _ in range(int(width))]
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    pairs = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
             .select("text", "toxic").limit(2 * rows).toPandas())
    return pairs["text"].fillna("").tolist(), pairs["toxic"].astype(int).tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score, predicted) for every row; NULL and empty texts save nothing and score lowest."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))

    def compute(texts):
        scores = [model.score(t) for t in texts]
        return scores, [int(s >= 0.5) for s in scores]

    return map_texts(rows, compute, [("score", "double"), ("predicted", "int")], ["id"])
