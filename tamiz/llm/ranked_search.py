"""The best matching documents for each of many query texts, ranked by exact integer scores.

Documents are reduced to the terms that occur in queries. Each task keeps its documents in
trees: their terms, the most frequent first, form a path, and documents whose paths begin alike
share a branch. A branch knows the most occurrences of every term and the least length measure
``m`` below it, which bounds the score of all its documents. So a query goes down the tree depth
first, the better branch first, and leaves out what cannot reach its best documents so far."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tamiz.llm.texts import quoted
from tamiz.session import cut_lineage

#: Documents of a tree, and below which number a branch is not divided any more.
TREE_DOCS = 2048
LEAF_DOCS = 32
#: Query terms that one tree covers; more of them are searched in several trees.
TREE_TERMS = 4096
#: Characters of queries for which the documents are read once.
BLOCK_CHARS = 4_000_000
#: One of so many documents takes part in the first search, which finds scores to beat.
SAMPLE = 64

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def gain(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a term that occurs ``tf`` times adds to a score, for a weight of one."""
    return 1_000_000_000 * tf // np.maximum(1000 * tf + 20 * m, 1)


class Queries:
    """A block of queries: the terms of all of them, their weights, and the terms of each query."""

    def __init__(self, items: Sequence[tuple]):
        self.keys = [key for key, _ in items]
        found = [sorted(set(terms(text))) for _, text in items]
        self.number = {t: i for i, t in enumerate(sorted(set().union(*found)))}
        self.terms = [np.array([self.number[t] for t in f], np.int64) for f in found]
        self.weights = np.zeros(len(self.number), np.int64)
        self.frequency = np.zeros(len(self.number), np.int64)
        self.docs, self.length = 0, 1

    def measure(self, docs: int, length: int, frequency: dict[int, int]) -> None:
        """Take over the number of documents, that of their terms, and that of documents per term."""
        self.docs, self.length = docs, max(length, 1)
        self.frequency[list(frequency)] = list(frequency.values())
        self.weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(f) + 1))) for f in self.frequency], np.int64)

    def groups(self) -> Iterator[list[int]]:
        """Numbers of queries that have ``TREE_TERMS`` terms together, or of one longer query."""
        held, seen = [], set()
        for i, own in enumerate(self.terms):
            if held and len(seen.union(own.tolist())) > TREE_TERMS:
                yield held
                held, seen = [], set()
            held.append(i)
            seen.update(own.tolist())
        if held:
            yield held


def _vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """(id, n, terms, tfs) of all documents with a term: the number of their terms, and which
    query terms occur how often."""
    number = docs.sparkSession.sparkContext.broadcast(queries.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, found, counts, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = terms(text)
                if words:
                    places = np.fromiter(map(number.value.get, words, repeat(-1)), np.int64, len(words))
                    own, n = np.unique(places[places >= 0], return_counts=True)
                    rows.append(row)
                    sizes.append(len(words))
                    found.append(own)
                    counts.append(n)
                    ends.append(ends[-1] + len(own))
            lists = [pa.ListArray.from_arrays(np.array(ends, np.int32), pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int32)))
                     for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists],
                                             names=["id", "n", "terms", "tfs"])

    numbers = T.ArrayType(T.IntegerType())
    return docs.mapInArrow(run, T.StructType([docs.schema["id"], T.StructField("n", T.LongType()),
                                              T.StructField("terms", numbers), T.StructField("tfs", numbers)]))


class DocumentTree:
    """Documents in the order of their paths, and the branches that divide them.

    ``tf`` has a row per document and a column per query term, the most frequent terms first."""

    def __init__(self, tf: np.ndarray, m: np.ndarray):
        paths = np.packbits(tf > 0, axis=1)
        self.order = np.argsort(paths.view(f"S{paths.shape[1]}").ravel(), kind="stable")[::-1]
        self.tf, self.m, paths = tf[self.order], m[self.order], paths[self.order]
        self.ranges, self.children, self.most, self.least = [], [], [], []
        self._grow(paths, 0, len(m))
        self.most, self.least = np.array(self.most), np.array(self.least)

    def _grow(self, paths: np.ndarray, begin: int, end: int) -> int:
        """Add the branch of the documents from ``begin`` to ``end``; returns its number."""
        node = len(self.ranges)
        self.ranges.append((begin, end))
        self.children.append(())
        self.most.append(None)
        self.least.append(None)
        # All documents of a branch share their path up to the first term in which its ends differ.
        differ = np.flatnonzero(paths[begin] != paths[end - 1])
        if end - begin > LEAF_DOCS and len(differ):
            byte = differ[0]
            bit = int(paths[begin, byte] ^ paths[end - 1, byte]).bit_length() - 1
            cut = begin + int((paths[begin:end, byte] >> bit & 1).sum())
            self.children[node] = one, two = self._grow(paths, begin, cut), self._grow(paths, cut, end)
            self.most[node] = np.maximum(self.most[one], self.most[two])
            self.least[node] = min(self.least[one], self.least[two])
        else:
            self.most[node], self.least[node] = self.tf[begin:end].max(axis=0), self.m[begin:end].min()
        return node

    def search(self, columns: np.ndarray, weights: np.ndarray, bars: np.ndarray, query: int) -> Iterator[tuple]:
        """(documents, scores) of each leaf that may reach ``bars[query]``, which the caller may
        raise on the way."""
        bounds = gain(self.most[:, columns].astype(np.int64), self.least[:, None]) @ weights
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] < bars[query]:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
            else:
                begin, end = self.ranges[node]
                scores = gain(self.tf[begin:end][:, columns].astype(np.int64), self.m[begin:end, None]) @ weights
                good = np.flatnonzero(scores >= bars[query])
                yield self.order[begin + good].tolist(), scores[good].tolist()


def _best(vectors: DataFrame, queries: Queries, top: int, bars: np.ndarray) -> DataFrame:
    """(query, id, score): per task the ``top`` documents of every query that reach its bar."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, bars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, bars = shared.value
        bars, best = bars.copy(), [[] for _ in queries.keys]
        groups = []
        for group in queries.groups():
            used = np.unique(np.concatenate([queries.terms[i] for i in group]))
            used = used[np.argsort(-queries.frequency[used], kind="stable")]
            column = np.full(len(queries.number), -1)
            column[used] = np.arange(len(used))
            groups.append((group, column, len(used)))
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(at, TREE_DOCS)
                ids, sizes = part.column(0).to_pylist(), part.column(1).to_numpy()
                m = 50 + 50 * sizes * queries.docs // queries.length
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                term, tf = (part.column(i).flatten().to_numpy() for i in (2, 3))
                for group, column, width in groups:
                    if not width:
                        continue
                    table, own = np.zeros((len(ids), width), np.int32), column[term] >= 0
                    table[row[own], column[term[own]]] = tf[own]
                    tree = DocumentTree(table, m)
                    for query in group:
                        own, held = queries.terms[query], best[query]
                        for docs, scores in tree.search(column[own], queries.weights[own], bars, query):
                            # Equal scores go by ascending id, without an id last.
                            held += [(-score, ids[doc] is None, ids[doc]) for doc, score in zip(docs, scores)]
                            if len(held) >= top:
                                held.sort()
                                del held[top:]
                                bars[query] = max(bars[query], -held[-1][0])
        rows = [(i, key[-1], -key[0]) for i, held in enumerate(best) for key in held]
        query, found, scores = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(found, kind), pa.array(scores, pa.int64())],
                                         names=["query", "id", "score"])

    schema = T.StructType([T.StructField("query", T.IntegerType()), vectors.schema["id"], T.StructField("score", T.LongType())])
    kind = to_arrow_schema(schema).field("id").type
    return vectors.mapInArrow(run, schema)




def _ranked(found: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text: str = "text",
           item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``top`` documents for every query text, the best first.

    With N documents that have a term, L terms in them, n terms in a document and df documents
    with a term, a document's ``m`` is ``50 + 50 * n * N div L`` and a term weighs
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A score sums ``weight * (10**9 * tf div
    (1000 * tf + 20 * m))`` over the distinct terms of the query. Only scores above 0 count; equal
    ones rank by ascending id. NULL and empty texts have no terms, in either table; repeated rows
    rank each. Queries are read in blocks of bounded size, with one pass over the documents each."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    items = queries.select(F.col(quoted(item_col)).alias("item"), F.col(quoted(item_text)).alias("text"))
    out = None
    for block in _blocks(items):
        vectors = cut_lineage(_vectors(rows, block))
        total = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
        frequency = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
        block.measure(total[0], total[1] or 0, {r["term"]: r["count"] for r in frequency.toLocalIterator()})
        # The best of a part of the documents show which scores the best of all reach at least.
        part = vectors.where(F.pmod(F.xxhash64("id", "n", "terms"), F.lit(SAMPLE)) == 0)
        bars = np.ones(len(block.keys), np.int64)
        for r in _ranked(_best(part, block, top, bars), top, "query").where(F.col("rank") == top).toLocalIterator():
            bars[r["query"]] = r["score"]
        found = _ranked(_best(vectors, block, top, bars), top, "query")
        names = docs.sparkSession.createDataFrame(list(enumerate(block.keys)), T.StructType(
            [T.StructField("query", T.IntegerType()), items.schema["item"]]))
        found = found.join(F.broadcast(names), "query").select("item", "rank", "id", "score")
        out = found if out is None else out.unionByName(found)
    return out


def _blocks(items: DataFrame) -> Iterator[Queries]:
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row["item"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield Queries(held)
            held, size = [], 0
    yield Queries(held)
