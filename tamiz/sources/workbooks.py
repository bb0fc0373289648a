"""Bulk ingest of spreadsheet workbooks (.xlsx): the first sheet of every file, its first row
as the header, values typed by a given schema.

Files are read with the binaryFile source and their cells extracted on the executors, one
file per task, in Arrow batches; casting to the schema then happens in Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)")
# Whole tag names: looking these up needs no path search, which cells are too many for.
_ROW, _CELL, _VALUE, _INLINE, _PART = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is", "t"))


@lru_cache(maxsize=20_000)
def _letters_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_index(ref: str) -> int:
    return _letters_index(_REF.match(ref).group(1))


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_PART))


def first_sheet_cells(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text cells (booleans as 'true'/'false', numbers as written)."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    sheet_path = target if target.startswith("xl/") else f"xl/{target}"
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    rows = []
    for row in ET.fromstring(z.read(sheet_path)).iter(_ROW):
        cells: dict[int, str | None] = {}
        for c in row.findall(_CELL):
            kind = c.get("t")
            v = c.find(_VALUE)
            if kind == "inlineStr":
                value = _text(c.find(_INLINE))
            elif v is None:
                continue
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "true" if v.text == "1" else "false"
            else:
                value = v.text
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType,
                   glob: str = "*.xlsx") -> DataFrame:
    """One typed table from every workbook in ``folder``: first sheet, header row names the
    columns (matched to ``schema`` by name), text cells cast with ``try_cast``."""
    names = schema.names
    raw = T.StructType([T.StructField("path", T.StringType())]
                       + [T.StructField(n, T.StringType()) for n in names])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = first_sheet_cells(bytes(content))
                if not rows:
                    continue
                header = rows[0]
                pos = {h: i for i, h in enumerate(header) if h is not None}
                out = {"path": [path] * (len(rows) - 1)}
                for n in names:
                    i = pos.get(n)
                    out[n] = [(r[i] if i is not None and i < len(r) else None) for r in rows[1:]]
                yield pd.DataFrame(out, columns=raw.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    cells = files.select("path", "content").mapInPandas(extract, raw)
    return cells.select("path", *[F.col(n).try_cast(f.dataType).alias(n) for n, f in zip(names, schema.fields)])
