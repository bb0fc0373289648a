"""Words, hashes and Arrow plumbing that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

_ODD1, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_S29, _S32 = np.uint64(29), np.uint64(32)


def quoted(name: str) -> str:
    """A column name as Spark expressions need it when it may hold dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space (space, tab, line ends, form feed)."""
    return text.encode("utf-8", "replace").split() if text else []


def hashes(items: Sequence[bytes]) -> np.ndarray:
    """One 64-bit hash per item, the same on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes; the order of the arguments matters."""
    x = a * _ODD1 + b
    x ^= x >> _S29
    x *= _ODD2
    x ^= x >> _S32
    return x


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """One hash per run of ``width`` consecutive word hashes, built from runs of 1, 2, 4, ...
    words, so the cost grows with the logarithm of the width."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, block, size, done = np.full(n, seed, np.uint64), words, 1, 0
    while width:
        if width & 1:
            out = mix(out, block[done:done + n])
            done += size
        width >>= 1
        if width:
            block = mix(block[:-size], block[size:])
            size *= 2
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(np.asarray(starts) + width, n), -1)
    return np.cumsum(edge[:n]) > 0


def map_texts(docs: DataFrame, compute: Callable[[list[str | None]], Iterable],
              fields: Sequence[tuple[str, str]], keep: Sequence[str] = ("doc_id",),
              text: str = "text") -> DataFrame:
    """Columns computed from whole texts, one Arrow batch at a time, beside the ``keep`` columns.

    ``compute`` gets the texts of a batch and returns one sequence per field; ``fields`` are
    (name, Spark type) pairs."""
    # Plain names inside: Arrow functions take no column whose name holds a dot.
    slim = docs.select(*[F.col(quoted(c)).alias(f"keep{i}") for i, c in enumerate(keep)], F.col(quoted(text)).alias("text"))
    schema = T.StructType([*slim.schema.fields[:-1],
                           *[T.StructField(n, T._parse_datatype_string(t)) for n, t in fields]])
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            made = compute(batch.column(kept).to_pylist())
            columns = [pa.array(c, f.type) for c, f in zip(made, list(arrow)[kept:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *columns], schema=arrow)

    return slim.mapInArrow(run, schema).toDF(*keep, *[n for n, _ in fields])
