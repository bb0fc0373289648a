"""Whole-file documents: shredding JSON arrays and splitting CSV text held in a column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_text(spark: SparkSession, path_glob: str) -> DataFrame:
    """One row per file: (path, content), each file read as a single value."""
    return (spark.read.text(path_glob, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("content")))


def shred_json(docs: DataFrame, content_col: str, array_field: str,
               fields: Mapping[str, str], keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per element of the top-level JSON array ``array_field`` of each document.

    ``fields`` maps output names to dotted paths inside an element; every leaf is read as
    text (numbers keep their literal), so callers convert with ``try_cast``. A missing path
    gives NULL. Parsing runs per document on the executors.
    """
    tree: dict = {}
    for path in fields.values():
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = None

    def ddl(node: dict) -> str:
        return "struct<" + ", ".join(
            f"`{k}`: {'string' if v is None else ddl(v)}" for k, v in node.items()) + ">"

    schema = f"struct<`{array_field}`: array<{ddl(tree)}>>"
    parsed = docs.select(*keep, F.from_json(F.col(content_col), schema).alias("__doc"))
    items = parsed.select(*keep, F.posexplode_outer(f"__doc.{array_field}").alias("element_pos", "__el"))
    items = items.where(F.col("__el").isNotNull())
    out: list[Column] = [F.col(k) for k in keep] + [F.col("element_pos")]
    for name, path in fields.items():
        out.append(F.col("__el." + path).alias(name))
    return items.select(*out)


def unreadable_json(docs: DataFrame, content_col: str) -> DataFrame:
    """The documents whose text is missing or is not JSON, which ``shred_json`` gives no rows for."""
    return docs.where(F.try_parse_json(content_col).isNull())
