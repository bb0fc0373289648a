"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles. In each of several independent trees a document follows the
path of its minwise tokens: all documents whose next token agrees share a node. Nodes with few
members are compared exhaustively; larger ones branch again on further tokens. Sketches sort out
hopeless pairs, and every link is confirmed on the full shingle sets."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tamiz.llm.texts import hashes, map_texts, quoted, window_hashes
from tamiz.session import cut_lineage

TREES = 8
DEEPER_TOKENS = 12
BRANCHES = 2
DEPTH = 4
SMALL_NODE = 48
SKETCH = 128
#: Members of a large node with so many sketch bytes in common with its pivot branch no further.
CORE = 80
#: Links that one task joins to components by itself.
TASK_LINKS = 250_000
#: Shingles in a block of full sets; a set counts ``SET_WEIGHT`` more, which bounds their number.
BLOCK_WEIGHT = 1 << 16
SET_WEIGHT = 128
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, SKETCH, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, SKETCH, np.uint32)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, A-Z lower-cased. A text with fewer
    words is one shingle, a text without words none."""
    found = text.translate(_LOWER).encode("utf-8", "replace").split() if text else []
    return np.unique(window_hashes(hashes(found), min(width, len(found)))) if found else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> tuple[list[int], bytes]:
    """Minwise tokens (whole shingle hashes) and one byte of each of ``SKETCH`` minima."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least, which = np.full(SKETCH, 0xFFFFFFFF, np.uint32), np.zeros(SKETCH, np.int64)
    for at in range(0, len(small), 4096):  # bounds the memory of very long texts
        values = small[at:at + 4096, None] * _FACTORS + _SHIFTS
        arg = values.argmin(axis=0)
        value = values[arg, np.arange(SKETCH)]
        better = (value < least) | (at == 0)
        which = np.where(better, arg + at, which)
        least = np.where(better, value, least)
    tokens = shingles[which]
    return (tokens[:TREES + DEEPER_TOKENS].view(np.int64).tolist(),
            ((tokens * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8).tobytes())


def shingle_sketches(docs: DataFrame, width: int, id_col: str, text: str) -> DataFrame:
    """(id, n_shingles, set_key, tokens, card); equal sets have equal keys. The card of a set is
    its key, size and sketch in one binary value."""
    def compute(texts):
        rows = []
        for t in texts:
            s = shingle_set(t, width)
            if len(s):
                key, (tokens, marks) = xxh3_128_digest(s.tobytes()), sketch(s)
                rows.append((len(s), key, tokens, key + len(s).to_bytes(8, "little") + marks))
            else:
                rows.append((0, None, None, None))
        return [[r[i] for r in rows] for i in range(4)]

    return map_texts(docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text")), compute,
                     [("n_shingles", "long"), ("set_key", "binary"), ("tokens", "array<bigint>"),
                      ("card", "binary")], ["id"])


PAIR = "a binary, b binary, agree int"


def _least_agreement(similarity: float) -> int:
    """Sketch bytes in which two sets of that similarity agree at least: five standard deviations
    below what it leads to expect."""
    return math.floor(SKETCH * similarity - 5 * math.sqrt(SKETCH * similarity * (1 - similarity)))


def _compare(one: np.ndarray, two: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which card pairs may reach the similarity, and in how many sketch bytes each pair agrees.

    The sizes of two sets bound their similarity, too."""
    bar = _least_agreement(similarity)
    sizes = [np.ascontiguousarray(c[:, 16:24]).view(np.int64).ravel() for c in (one, two)]
    agree = (one[:, 24:] == two[:, 24:]).sum(axis=1).astype(np.int32)
    return np.flatnonzero((agree >= bar) & (np.minimum(*sizes) >= similarity * np.maximum(*sizes))), agree


def _cards(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(-1, 24 + SKETCH)


def _pair_batch(a: list[bytes], b: list[bytes], agree: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(agree, pa.int32())],
                                      names=["a", "b", "agree"])


def _pairs_within(nodes: DataFrame, similarity: float) -> DataFrame:
    """Exhaustive comparison of the ``cards`` of every small node."""
    def compare(batches):
        for batch in batches:
            a, b, agreed = [], [], []
            for cards in batch.column(0).to_pylist():
                cards = sorted(cards)
                table = _cards(cards)
                left, right = np.triu_indices(len(cards), 1)
                keep, agree = _compare(table[left], table[right], similarity)
                a += [cards[i][:16] for i in left[keep]]
                b += [cards[i][:16] for i in right[keep]]
                agreed += agree[keep].tolist()
            yield _pair_batch(a, b, agreed)

    return nodes.select("cards").mapInArrow(compare, PAIR)


def _agreement(pairs: DataFrame, similarity: float) -> DataFrame:
    """(node, a, b, agree, near) for the rows' ``one`` and ``two`` cards: the keys, the number of
    equal sketch bytes, and whether the pair may reach the similarity."""
    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                one, two = batch.column(1).to_pylist(), batch.column(2).to_pylist()
                keep, agree = _compare(_cards(one), _cards(two), similarity)
                near = np.zeros(len(one), bool)
                near[keep] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([c[:16] for c in one], pa.binary()), pa.array([c[:16] for c in two], pa.binary()),
                     pa.array(agree, pa.int32()), pa.array(near)], names=["node", "a", "b", "agree", "near"])

    return pairs.select("node", "one", "two").mapInArrow(compare, "node long, a binary, b binary, agree int, near boolean")


def candidate_pairs(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b, agree) from all trees, and ties (a, b) from the pivot of a large node to
    its family, the pivot included.

    In a large node every member meets the pivot. Members whose sketch agrees with the pivot's in
    ``CORE`` bytes or more stay behind as its family, the others branch. Two sets that may reach
    the similarity differ in so few bytes that the partner of such a member agrees with the pivot
    almost as much; it joins the family, too, whether it branches or not. ``_stragglers`` compares
    what this leaves apart in a family. Ties say nothing about similarity. After ``DEPTH`` levels
    all members of a node that is still large are one family."""
    nodes = sets.select("set_key", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"))
    nodes = nodes.select(F.xxhash64("tree", "token").alias("node"), "set_key")
    found, ties = [], []
    outer = CORE - (SKETCH - _least_agreement(similarity))
    for level in range(1, DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
        nodes = cut_lineage(nodes.join(sizes, "node").join(sets.select("set_key", "card"), "set_key"))
        small = nodes.where(F.col("members") <= SMALL_NODE)
        found.append(_pairs_within(small.groupBy("node").agg(F.collect_list("card").alias("cards")), similarity))
        large = nodes.where(F.col("members") > SMALL_NODE)
        if large.isEmpty():
            break
        pivots = large.groupBy("node").agg(F.min_by("card", F.xxhash64("node", "set_key")).alias("one"))
        met = cut_lineage(_agreement(large.join(pivots, "node").withColumnRenamed("card", "two"), similarity))
        found.append(met.where(F.col("near") & (F.col("a") != F.col("b"))).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "agree"))
        ties.append(met.where(F.col("agree") >= (outer if level < DEPTH else 0)).select("a", "b"))
        # The node itself chooses the positions of the tokens by which its members branch.
        branches = met.where(F.col("agree") < CORE).select("node", F.col("b").alias("set_key")).join(
            sets.select("set_key", "tokens"), "set_key").withColumn("branch", F.explode(F.array(*[F.lit(b) for b in range(BRANCHES)])))
        position = F.pmod(F.xxhash64("node", "branch"), F.lit(DEEPER_TOKENS)).cast("int") + TREES + 1
        nodes = branches.select(F.xxhash64("node", "branch", F.element_at("tokens", position)).alias("node"), "set_key")
    pairs = reduce(DataFrame.unionByName, found)
    none = sets.select(F.col("set_key").alias("a"), F.col("set_key").alias("b")).limit(0)
    return cut_lineage(pairs.distinct()), cut_lineage(reduce(DataFrame.unionByName, ties, none).distinct())


def _links_across(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``one`` and ``two`` reach the similarity, as a table of booleans.

    Shared shingles are counted by products of 0/1 matrices, some thousand shingles at a time."""
    flat = [np.concatenate(sets) for sets in (one, two)]
    sizes = [np.array([len(s) for s in sets]) for sets in (one, two)]
    shared, both = np.intersect1d(*flat), np.zeros((len(one), len(two)), np.int64)
    cells = []
    for values, size in zip(flat, sizes):
        owner, known = np.repeat(np.arange(len(size)), size), np.isin(values, shared)
        place = np.searchsorted(shared, values[known])
        order = np.argsort(place, kind="stable")
        cells.append((owner[known][order], place[order]))
    for at in range(0, len(shared), 4096):
        tables = []
        for (owner, place), size in zip(cells, sizes):
            low, high = np.searchsorted(place, [at, at + 4096])
            table = np.zeros((len(size), 4096), np.float32)
            table[owner[low:high], place[low:high] - at] = 1
            tables.append(table)
        both += (tables[0] @ tables[1].T).astype(np.int64)
    return 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)


def _stragglers(ties: DataFrame, pairs: DataFrame, labels: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) among the members of large nodes that join components.

    Ties and candidate pairs hold the members of all nodes of a family together; within each
    family, every member outside its largest component meets all members outside its own. Both
    sides are dealt into blocks of bounded size, and a task compares two blocks on their full
    sets, so no pair is ever shuffled. One link for each two components of a block pair is kept."""
    percent = round(100 * similarity)
    family = components(ties.union(pairs.select("a", "b"))).withColumnRenamed("root", "family")
    members = (ties.select(F.col("b").alias("set_key")).distinct().join(family, "set_key").join(labels, "set_key", "left")
               .join(full, "set_key").withColumn("root", F.coalesce("root", "set_key")))
    members = cut_lineage(members.select("family", "root", "set_key", "shingles"))
    weight = F.octet_length("shingles") / 8 + SET_WEIGHT
    sizes = members.groupBy("family", "root").agg(F.sum(weight).alias("weight"))
    sizes = sizes.groupBy("family").agg(F.max_by("root", F.struct("weight", "root")).alias("main"),
                                        F.sum("weight").alias("all"), F.max("weight").alias("most"))
    sizes = sizes.where(F.col("all") > F.col("most")).select(
        "family", "main", F.ceil(F.col("all") / BLOCK_WEIGHT).alias("columns"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK_WEIGHT).alias("rows"))
    placed = members.join(sizes, "family")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Every set once for each block of the other side."""
        one = side.withColumn(f"{own}_block", F.pmod(F.xxhash64("set_key"), own))
        return one.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).select(
            "family", "rows_block", "columns_block", F.lit(own == "rows").alias("apart"), "root", "set_key", "shingles")

    def link(group: pa.Table) -> pa.Table:
        sides = []
        for apart in (True, False):
            side = group.filter(pa.array([x == apart for x in group["apart"].to_pylist()]))
            sides.append([side[c].to_pylist() for c in ("root", "set_key", "shingles")])
        found = {}
        if sides[0][0] and sides[1][0]:
            near = _links_across(*[[np.frombuffer(s, np.uint64) for s in side[2]] for side in sides], percent)
            for i, j in zip(*np.nonzero(near)):
                roots = sides[0][0][i], sides[1][0][j]
                if roots[0] != roots[1]:
                    found.setdefault(roots, sorted((sides[0][1][i], sides[1][1][j])))
        return pa.table({"a": pa.array([x[0] for x in found.values()], pa.binary()),
                         "b": pa.array([x[1] for x in found.values()], pa.binary())})

    blocks = dealt(placed.where(F.col("root") != F.col("main")), "rows", "columns").unionByName(
        dealt(placed, "columns", "rows"))
    return cut_lineage(blocks.groupBy("family", "rows_block", "columns_block").applyInArrow(link, "a binary, b binary"))


def _joined(edges: DataFrame) -> DataFrame:
    """Links (v, m) from every vertex to the smallest one that the links of its own task reach."""
    def join(batches):
        parent: dict[bytes, bytes] = {}

        def root(x: bytes) -> bytes:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for one, two in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                low, high = sorted((root(one), root(two)))
                parent[high] = low
        found = [(v, root(v)) for v in list(parent)]
        found = [(v, m) for v, m in found if v != m]
        for at in range(0, len(found), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found[at:at + 10_000])], names=["v", "m"])

    return edges.select("v", "m").mapInArrow(join, "v binary, m binary")


def components(links: DataFrame) -> DataFrame:
    """(set_key, root) for every end of a link (a, b): connected components.

    Every task first joins what its own links connect. When they are few enough for one task, that
    is all. Else alternating large-star and small-star steps follow, whose number grows with the
    logarithm of the longest path."""
    edges = cut_lineage(links.toDF("v", "m").where("v != m"))
    tasks = -(-edges.count() // TASK_LINKS)
    edges = cut_lineage(_joined(edges.coalesce(max(tasks, 1))))
    state = None
    while tasks > 1:
        print_of = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if print_of == state:
            break
        state = print_of
        # Large star: every vertex hands its larger neighbours to the smallest vertex around it.
        both = edges.union(edges.select("m", "v")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        star = both.where(F.col("v") > F.col("u")).join(least, "u").select("v", "m")
        # Small star: every vertex hands its smaller neighbours, and itself, to the smallest.
        least = star.groupBy("v").agg(F.min("m").alias("least"))
        star = star.join(least, "v")
        edges = cut_lineage(star.select("v", "least").union(
            star.where(F.col("m") != F.col("least")).select("m", "least")).toDF("v", "m").distinct())
    return edges.select(F.col("v").alias("set_key"), F.col("m").alias("root")).union(edges.select("m", "m").distinct())


def _confirmed(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    percent = round(100 * similarity)

    def confirm(batches):
        for batch in batches:
            good = []
            for i, (x, y) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                if 100 * both >= percent * (len(one) + len(two) - both):
                    good.append(i)
            yield batch.select([0, 1]).take(pa.array(good, pa.int64()))

    joined = (pairs.select("a", "b").join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b"))
    return cut_lineage(joined.select("a", "b", "x", "y").mapInArrow(confirm, "a binary, b binary"))


def _full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, width: int, id_col: str, text: str) -> DataFrame:
    """(set_key, shingles) of the sets that occur in candidate pairs, from one document each."""
    source = sets.join(wanted, "set_key", "left_semi").select(F.col("id").alias("__id")).distinct()
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    rows = rows.join(source, F.col("id").eqNullSafe(F.col("__id")), "left_semi")

    def compute(texts):
        found = [shingle_set(t, width).tobytes() for t in texts]
        return [xxh3_128_digest(s) for s in found], found

    found = map_texts(rows, compute, [("set_key", "binary"), ("shingles", "binary")], [])
    return cut_lineage(found.dropDuplicates(["set_key"]))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row.

    Documents are linked when 100 * shared shingles >= percent * all shingles of the two, with the
    similarity taken in whole percent. ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the document with that id. Equal shingle sets count as one vertex, so copies,
    however many, cost one row. Texts without words are linked with nothing and kept. A pair right
    at the threshold is missed by all trees with a probability of about ``0.15 ** TREES`` at 0.85.
    Rows with a NULL id take part in links; a component of such rows only has a NULL id and its
    rows are kept, as are all repeated rows that carry the component's id."""
    sketches = cut_lineage(shingle_sketches(docs, width, id_col, text))
    sets = cut_lineage(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("tokens").alias("tokens"), F.first("card").alias("card")))
    pairs, ties = candidate_pairs(sets, similarity)
    ends = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).union(ties.select("b")).distinct()
    full = _full_sets(docs, sets, ends, width, id_col, text)
    # First one link per set, to its most similar partner: this joins most of every component.
    # Pairs that still lie in different components are then confirmed one by one, and what large
    # nodes left uncompared block by block.
    forest = pairs.groupBy("b").agg(F.max_by("a", F.struct("agree", "a")).alias("a")).select("a", "b")
    labels = components(_confirmed(forest, full, similarity))
    open_pairs = pairs.select("a", "b").join(forest, ["a", "b"], "left_anti")
    for side in "ab":
        open_pairs = open_pairs.join(labels.toDF(side, f"root_{side}"), side, "left")
    open_pairs = open_pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    # Each step goes on from the components of the one before, which take fewer rounds than links.
    labels = components(labels.union(_confirmed(cut_lineage(open_pairs), full, similarity)))
    labels = components(labels.union(_stragglers(ties, pairs, labels, full, similarity)))
    roots = sets.select("set_key", "id").join(labels, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    named = roots.join(least, "root").select("set_key", "component_id")
    out = sketches.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
