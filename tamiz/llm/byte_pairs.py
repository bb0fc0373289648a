"""Byte-pair encoding and decoding of whole texts by recursive queries.

Texts are split into pieces by a pattern. The bytes of every distinct piece are rows (word, pos,
token) that a recursive DuckDB query joins with the table of merges: each step contracts a word's
leftmost pair of the smallest rank, until no pair of the word is in the table. Ordered aggregation
turns the rows of a word into its ids, and ids back into bytes. Spark deals the texts to tasks,
and each task has its own in-memory database."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamiz.llm.texts import quoted

#: How texts are split into the pieces that are encoded one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The pattern starts a new piece at every space before a character that is no white space.
_PART = re.compile(r" (?=\S)")
#: Characters of text that a task splits at a time.
STRETCH = 1 << 20
#: Bytes of words that one query works on, and rows that its steps may add up to.
WORD_BYTES = 1 << 18
STEP_ROWS = 1 << 22
#: Words that a task remembers before it starts anew; some 60 MB.
KNOWN_WORDS = 250_000
#: Bytes of a short word. Longer pieces are first cut where no token of the vocabulary lies across.
SHORT_WORD = 63

# Short words, up to ``SHORT_WORD`` bytes: ``place`` is the word's number times 64 plus the position,
# and places stay without gaps, so that a token finds its neighbour by sorting integers.
SHORT_SQL = """
WITH RECURSIVE parts AS (
    SELECT 0 AS step, place, token, IF(lead(place) OVER w >> 6 = place >> 6, lead(token) OVER w, -1) AS after
    FROM start WINDOW w AS (ORDER BY place)
    UNION ALL
    (WITH best AS (
        SELECT place >> 6 AS word, min((merged::BIGINT << 32) | place) AS pair
        FROM parts JOIN merges ON one = token AND two = after GROUP BY 1
    ), contracted AS (
        SELECT step + 1 AS step, (place - (place > (pair & 4294967295))::INT)::INT AS place,
            IF(place = (pair & 4294967295), (pair >> 32)::INT, token) AS token
        FROM parts JOIN best ON word = place >> 6 WHERE place <> (pair & 4294967295) + 1
    )
    SELECT step, place, token, IF(lead(place) OVER w >> 6 = place >> 6, lead(token) OVER w, -1)
    FROM contracted WINDOW w AS (ORDER BY place))
), ended AS (SELECT place >> 6 AS word, max(step) AS step FROM parts GROUP BY 1)
SELECT word, token FROM parts JOIN ended ON word = place >> 6 AND parts.step = ended.step ORDER BY place
"""

# Longer words. ``nxt`` is the position of the token after this one. ``pairs`` holds the neighbours that can
# merge, ``best`` the leftmost one of the smallest rank in each word, which merges. Other pairs of
# that rank (``alike``) would follow one after the other, and merge in the same step, unless a
# merge could bring up a pair of smaller rank first (``upset``). Where such pairs overlap, as in
# a run of equal tokens, every other one merges, from the left.
MERGE_SQL = """
WITH RECURSIVE parts AS (
    SELECT 0 AS step, word, pos, nxt, token FROM start
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.word, a.pos, b.pos AS absorbed, b.nxt, m.merged
        FROM parts a JOIN parts b ON b.pos = a.nxt JOIN merges m ON m.one = a.token AND m.two = b.token
        WHERE a.step < $steps
    ), best AS MATERIALIZED (
        SELECT word, min((merged, pos, absorbed, nxt)) AS pair FROM pairs GROUP BY word
    ), alike AS MATERIALIZED (
        SELECT p.* FROM pairs p JOIN best b ON b.word = p.word AND b.pair[1] = p.merged AND b.pair[2] <> p.pos
    ), ranked AS MATERIALIZED (
        SELECT p.* FROM pairs p JOIN best b ON b.word = p.word AND b.pair[1] = p.merged
        WHERE p.word IN (SELECT word FROM alike)
    ), upset AS MATERIALIZED (
        SELECT r.word FROM ranked r JOIN restless t ON t.token = r.merged JOIN parts n ON n.pos = r.nxt AND n.token = t.after
        UNION
        SELECT r.word FROM ranked r JOIN restless t ON t.token = r.merged JOIN parts n ON n.nxt = r.pos AND n.token = t.before
        UNION
        SELECT r.word FROM ranked r JOIN restless t ON t.token = r.merged AND t.after = r.merged
    ), runs AS (
        SELECT *, count(*) FILTER (apart) OVER (PARTITION BY word ORDER BY pos) AS run
        FROM (SELECT *, lag(absorbed) OVER (PARTITION BY word ORDER BY pos) IS DISTINCT FROM pos AS apart FROM ranked)
        WHERE word NOT IN (SELECT word FROM upset)
    ), taken AS MATERIALIZED (
        SELECT pair[2] AS pos, pair[3] AS absorbed, pair[4] AS nxt, pair[1] AS merged
        FROM best WHERE word NOT IN (SELECT word FROM runs)
        UNION ALL
        SELECT pos, absorbed, nxt, merged FROM runs
        QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY pos) % 2 = 1
    )
    SELECT p.step + 1, p.word, p.pos, coalesce(t.nxt, p.nxt), coalesce(t.merged, p.token)
    FROM parts p SEMI JOIN best USING (word) LEFT JOIN taken t ON t.pos = p.pos
    ANTI JOIN taken gone ON gone.absorbed = p.pos)
), ended AS (SELECT word, max(step) AS step FROM parts GROUP BY word)
SELECT word, step, token FROM parts JOIN ended USING (word, step) ORDER BY pos
"""

DECODE_SQL = """
SELECT word, string_agg(hex(piece), '' ORDER BY pos) AS bytes
FROM start JOIN vocabulary USING (token) GROUP BY word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file that has a base64 token and its rank on every line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def _blocks(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Slices of consecutive items whose sizes add up to ``most`` or less, or of one larger item."""
    begin, total = 0, 0
    for at, size in enumerate(sizes):
        if total + size > most and at > begin:
            yield slice(begin, at)
            begin, total = at, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))


def _stretches(text: str) -> Iterator[str]:
    """The text in stretches of about ``STRETCH`` characters, each beginning with a piece."""
    begin = 0
    while len(text) - begin > STRETCH and (cut := _PART.search(text, begin + STRETCH)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


class PairCoder:
    """Encodes and decodes texts with the tables of an in-memory database."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self._split = ranks, regex.compile(split)
        self._first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._load("vocabulary", token=np.array(list(ranks.values()), np.int32), piece=pa.array(list(ranks), pa.binary()))
        self.known: dict[str, bytes] = {}
        self._merges_loaded = False

    def _load_merges(self) -> None:
        """Load the tables that only encoding needs, so that a process which decodes does not hold them."""
        ranks = self.ranks
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        one, two, merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        # A token is restless when it joins a neighbour with a smaller rank than its own.
        right, left = merged < one, merged < two
        token = np.r_[one[right], two[left]]
        none = np.full(len(token), -1, np.int32)
        after, before = none.copy(), none.copy()
        after[:right.sum()], before[right.sum():] = two[right], one[left]
        self._load("restless", token=token, after=after, before=before)
        self._load("merges", one=one, two=two, merged=merged)
        self._merges_loaded = True

    @cached_property
    def _crossing(self) -> ahocorasick.Automaton:
        """Finds all tokens in a piece."""
        tokens = ahocorasick.Automaton()
        for token in self.ranks:
            tokens.add_word(token.decode("latin-1"), len(token))
        tokens.make_automaton()
        return tokens

    def _load(self, table: str, **columns) -> None:
        self._database.register("loaded", pa.table(columns))
        self._database.execute(f"CREATE TABLE {table} AS SELECT * FROM loaded")
        self._database.unregister("loaded")

    def _query(self, sql: str, start: dict[str, np.ndarray], **params) -> pa.Table:
        self._database.register("start", pa.table(start))
        found = self._database.sql(sql, params=params).to_arrow_table().combine_chunks()
        self._database.unregister("start")
        return found

    def _merged(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of every short word."""
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1]) + np.repeat(64 * np.arange(len(words)) - (ends - sizes), sizes)
        found = self._query(SHORT_SQL, {"place": place.astype(np.int32), "token": self._first[np.frombuffer(b"".join(words), np.uint8)]})
        ids = found["token"].to_numpy().tobytes()
        cuts = (4 * np.searchsorted(found["word"].to_numpy(), np.arange(len(words) + 1))).tolist()
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    def _merged_long(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of words of any length. A query takes only as many steps as keep its rows
        bounded; words that are not done by then go on from there in the next one."""
        tokens, rest = [self._first[np.frombuffer(w, np.uint8)] for w in words], list(range(len(words)))
        while rest:
            word = np.repeat(rest, [len(tokens[i]) for i in rest])
            pos, last = np.arange(len(word), dtype=np.int32), np.diff(word, append=-1) != 0
            steps = max(STEP_ROWS // len(word), 1)
            found = self._query(MERGE_SQL, {"word": word, "pos": pos, "nxt": np.where(last, -1, pos + 1).astype(np.int32),
                                            "token": np.concatenate([tokens[i] for i in rest])}, steps=steps)
            cuts = np.flatnonzero(np.diff(found["word"].to_numpy(), prepend=-1))
            for i, own in zip(rest, np.split(found["token"].to_numpy(), cuts[1:])):
                tokens[i] = own
            rest = [i for i, step in zip(rest, found["step"].to_numpy()[cuts]) if step == steps]
        return (t.tobytes() for t in tokens)

    def _cut(self, piece: bytes) -> list[bytes]:
        """The piece in parts that no token of the vocabulary connects, so that no merge does."""
        if piece in self.ranks:
            return [piece]
        edge = np.zeros(len(piece) + 1, np.int64)
        for last, size in self._crossing.iter(piece.decode("latin-1")):
            edge[last - size + 2] += 1
            edge[last + 1] -= 1
        cuts = [0, *(np.flatnonzero(np.cumsum(edge[:-1])[1:] == 0) + 1).tolist(), len(piece)]
        return [piece[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of parts of texts. A piece that is a token as a whole is that token."""
        if not self._merges_loaded:
            self._load_merges()
        pieces = [[p.encode("utf-8", "replace") for p in self._split.findall(part)] for part in parts]
        pieces = [[w for p in held for w in self._cut(p)] if max(map(len, held), default=0) > SHORT_WORD else held for held in pieces]
        words = set(chain.from_iterable(pieces))
        ids = {w: self.ranks[w].to_bytes(4, "little") for w in words if w in self.ranks}
        for merged, short in ((self._merged, True), (self._merged_long, False)):
            rest = [w for w in words if w not in ids and (len(w) <= SHORT_WORD) == short]
            for block in _blocks([len(w) for w in rest], WORD_BYTES):
                ids.update(zip(rest[block], merged(rest[block])))
        self.known.update((part, b"".join([ids[w] for w in held])) for part, held in zip(parts, pieces))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit integers; NULL and empty texts have none."""
        out = [b""] * len(texts)
        owner, held = zip((-1, ""), *((i, s) for i, text in enumerate(texts) if text for s in _stretches(text)))
        for block in _blocks([len(h) for h in held], STRETCH):
            parts = []
            for stretch in held[block]:
                first, *rest = _PART.split(stretch)
                parts.append([first, *[" " + r for r in rest]])
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            if new := list(set(chain.from_iterable(parts)).difference(self.known)):
                self._learn(new)
            for i, own in zip(owner[block], parts):
                out[i] += b"".join(map(self.known.__getitem__, own))
        return out

    def decode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The bytes that the ids of every text stand for."""
        out = [b""] * len(texts)
        for block in _blocks([len(t) for t in texts], 4 * STRETCH):
            token = np.frombuffer(b"".join(texts[block]), "<i4")
            word = np.repeat(np.arange(block.start, block.stop), [len(t) // 4 for t in texts[block]])
            found = self._query(DECODE_SQL, {"word": word, "pos": np.arange(len(token)), "token": token})
            for i, text in zip(found["word"].to_pylist(), found["bytes"].to_pylist()):
                out[i] = bytes.fromhex(text)
        return out


@lru_cache(maxsize=1)
def load_coder(path: str) -> PairCoder:
    """The coder of a vocabulary file, made once in a worker process."""
    return PairCoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids) for every row: the ids of its whole text by the vocabulary file ``ranks``.

    NULL and empty texts have no ids. Repeated rows are encoded each."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(ranks)
        for batch in batches:
            found = coder.encode(batch.column(1).to_pylist())
            ends = np.cumsum([0, *[len(f) // 4 for f in found]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])
        coder.known.clear()

    return rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(ranks)
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            decoded = coder.decode([flat[a:b].tobytes() for a, b in zip(ends, ends[1:])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
