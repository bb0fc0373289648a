"""Phrases whose words belong together, from exact counts of all phrases of a corpus.

The counts come from suffix trees that are cut off at the depth of the longest phrase and built
in groups. A first pass counts the words, by which suffixes begin. Prefixes are dealt into groups
whose suffixes fit a memory budget; a word that alone exceeds it is extended by its next word. A
second pass sends the suffixes, added up per task, to their groups. Each group builds its subtree
by itself, and the totals of its leaves give the counts of all phrases that end on the way."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.texts import hashes, mix, quoted
from tamiz.session import cut_lineage

#: Suffixes of a group, before equal ones of a task are added up.
GROUP_SUFFIXES = 4_000_000
#: Words of text that a task holds before it adds up its suffixes and sends them on.
CHUNK_WORDS = 4_000_000
#: Cells of the table that tells rare, frequent and extended words apart; one byte each.
CELLS = 1 << 24
RARE, FREQUENT, EXTENDED = 0, 1, 2

# The byte 0xFF, which UTF-8 never uses, stands for every mark that ends a piece of text.
_END = b"\xff"
_MARKS = bytearray(range(256))
_MARKS[65:91] = range(97, 123)
for _mark in b".,;:!?\n\x0b\x0c\r":
    _MARKS[_mark] = 255
_MARKS = bytes(_MARKS)


def piece_words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with ``_END`` between its pieces."""
    return (text or "").encode("utf-8", "replace").translate(_MARKS).replace(_END, b" \xff ").split()


def _cells(languages: list[str], words: list[bytes]) -> np.ndarray:
    """A hash of every word in its language."""
    return mix(hashes([x.encode() for x in languages]), hashes(words))


def _sums(table: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``table``, whose values lie below ``size``, in order, and the sums
    of their counts."""
    key, bound = table[0].astype(np.int64), size
    for row in table[1:]:
        if bound * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            bound = len(key)
        key, bound = key * size + row, bound * size
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.diff(key[order], prepend=-1))
    return table[:, order[heads]], np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, words, ids) for stretches of text of one language: ``ids`` number the words in
    the order of the text, 0 ends a piece."""
    def fresh() -> dict[bytes, int]:
        known = defaultdict(count().__next__)
        known[_END]
        return known

    known, held, sizes = defaultdict(fresh), defaultdict(list), defaultdict(int)
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = piece_words(text)
            held[language].append(np.fromiter(map(known[language].__getitem__, words), np.int32, len(words)))
            held[language].append(np.zeros(1, np.int32))
            sizes[language] += len(words)
            if sizes[language] >= CHUNK_WORDS:
                yield language, list(known.pop(language)), np.concatenate(held.pop(language))
                sizes[language] = 0
    for language, ids in held.items():
        yield language, list(known[language]), np.concatenate(ids)


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, cell, n): how often each word occurs. ``texts`` holds (lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, ids in _chunks(batches):
            n = np.bincount(ids, minlength=len(words))[1:]
            for at in range(1, len(words), 100_000):
                part = words[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(part), pa.string()), pa.array([w.decode() for w in part], pa.string()),
                     pa.array((_cells([language], part) % np.uint64(CELLS)).astype(np.int32)), pa.array(n[at - 1:at - 1 + len(part)])],
                    names=["lang", "word", "cell", "n"])

    found = texts.mapInArrow(run, "lang string, word string, cell int, n long")
    return found.groupBy("lang", "word", "cell").agg(F.sum("n").alias("n"))


def _levels(words: DataFrame, least: int) -> np.ndarray:
    """For every cell whether its words are rare, frequent or so frequent that they are extended.

    A table of fixed size. Words that share a cell count as the most frequent of them, which costs
    some work and changes no count."""
    level = F.when(F.col("n") > GROUP_SUFFIXES, EXTENDED).otherwise(FREQUENT)
    cells = words.where(F.col("n") >= least).groupBy("cell").agg(F.max(level).alias("level"))
    slices = cells.groupBy((F.col("cell") / 65536).cast("int").alias("slice")).agg(
        F.collect_list(F.struct("cell", "level")).alias("cells"))
    out = np.zeros(CELLS, np.uint8)
    for row in slices.select("cells.cell", "cells.level").toLocalIterator():
        out[row[0]] = row[1]
    return out


def count_phrases(texts: DataFrame, words: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, size, phrase, n) for all phrases of 2 to ``longest`` words that occur ``least`` times.

    ``words`` comes from ``count_words``. Phrases lie within pieces of text; all occurrences count,
    also overlapping ones."""
    levels = texts.sparkSession.sparkContext.broadcast(_levels(words, least))
    total = words.where(F.col("n") >= least).agg(F.sum("n")).first()[0] or 0
    groups = -(-2 * total // GROUP_SUFFIXES) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, found, ids in _chunks(batches):
            cell = _cells([language], found)
            level = levels.value[(cell % np.uint64(CELLS)).astype(np.int64)]
            level[0] = RARE
            ids = np.where(level[ids] == RARE, 0, ids)  # no frequent phrase goes over a rare word
            table = np.zeros((longest, len(ids)), np.int32)
            for depth in range(longest):
                table[depth, :len(ids) - depth] = ids[depth:]
                if depth:
                    table[depth][table[depth - 1] == 0] = 0
            table = table[:, table[1] > 0]
            table, n = _sums(table, np.ones(table.shape[1], np.int64), len(found))
            prefix = np.where(level[table[0]] == EXTENDED, mix(cell[table[0]], cell[table[1]]), cell[table[0]])
            group = (prefix % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            edges = np.flatnonzero(np.diff(group[order], prepend=-1))
            rows = []
            for a, b in zip(edges, [*edges[1:], len(order)]):
                used, own = np.unique(table[:, order[a:b]], return_inverse=True)
                rows.append((language, int(group[order[a]]), b" ".join([found[i] for i in used]),
                             own.reshape(longest, -1).astype("<i4").tobytes(), n[order[a:b]].astype("<i8").tobytes()))
                if len(rows) == 64 or b == len(order):
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.string(), pa.int64(), *[pa.binary()] * 3])]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "group", "words", "suffixes", "counts"])
                    rows = []

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The subtree of one group: sorted suffixes, added up whenever they double."""
        known, held, size, limit, language = defaultdict(count().__next__), [], 0, 1 << 20, None
        known[_END]
        for batch in batches:
            language = batch.column("lang")[0]
            for row in range(batch.num_rows):
                words, suffixes, counts = (batch.column(c)[row].as_py() for c in ("words", "suffixes", "counts"))
                place = np.fromiter(map(known.__getitem__, words.split(b" ")), np.int32)
                held.append((place[np.frombuffer(suffixes, "<i4")].reshape(longest, -1), np.frombuffer(counts, "<i8")))
                size += held[-1][0].shape[1]
                if size > limit:
                    held = [_sums(np.concatenate([t for t, _ in held], axis=1), np.concatenate([n for _, n in held]), len(known))]
                    size = held[0][0].shape[1]
                    limit = max(limit, 2 * size)
        table, n = _sums(np.concatenate([t for t, _ in held], axis=1), np.concatenate([n for _, n in held]), len(known))
        names = np.array([w.decode("utf-8", "replace") for w in known], object)
        for depth in range(2, longest + 1):
            # Every path of this depth is a phrase; its count is the total of the leaves below.
            path, total = _sums(table[:depth], n, len(known))
            frequent = (total >= least) & (path[-1] > 0)
            phrases, total = [" ".join(p) for p in names[path[:, frequent].T]], total[frequent]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language.as_py()] * len(phrases), pa.string()), pa.array(np.full(len(phrases), depth, np.int32)),
                 pa.array(phrases, pa.string()), pa.array(total)], names=["lang", "size", "phrase", "n"])

    sent = texts.mapInArrow(send, "lang string, group long, words binary, suffixes binary, counts binary")
    return sent.groupBy("lang", "group").applyInArrow(read, "lang string, size int, phrase string, n long")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language whose words
    occur together most often for how often they occur at all.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times scores
    ``floor(1000000 * a * a / (l * r))``, where ``l`` and ``r`` count its two parts at the cut that
    scores lowest; of equal cuts the first one counts. A phrase goes when a longer one holds it and
    has at least ``cover`` percent of its occurrences. Ties rank by ``a``, then by the phrase.
    ``n`` is the number of words of the language; rows without a language are ``und``. NULL and
    empty texts have no words, and repeated rows count as often as they stand there."""
    texts = docs.select(F.coalesce(F.col(quoted(lang)), F.lit("und")).alias("lang"), F.col(quoted(text)).alias("text"))
    words = cut_lineage(count_words(texts))
    phrases = cut_lineage(count_phrases(texts, words, longest, least))
    known = phrases.select("lang", "phrase", "n").unionByName(
        words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n"))
    # One row for each place where a phrase can be cut.
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                             "right": F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)")})
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = "cast({} as decimal(19,0))".format
    score = F.expr(f"1000000 * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    inner = phrases.where("size > 2").select("lang", F.col("n").alias("around"), F.split("phrase", " ").alias("words"), "size")
    inner = inner.select("lang", "around", "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), i -> array_join(slice(words, i, w), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < cover * F.col("a"), F.lit(True))))
    ranked = kept.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
