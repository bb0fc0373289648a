"""Credentials in text, told apart by who owns them: a value that many repositories and owners
carry is an example someone copied, a value of one owner looks live.

Everything runs as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.texts import quoted
from tamiz.session import cut_lineage

# Kind, Java pattern, group that holds the value (it ends the match), least length of the value.
# The first three are the general kinds, the others are formats of well-known services.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    ("forge", r"(?:gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]{20,}", 0, 24),
    ("chat", r"xox[abeoprs]-[A-Za-z0-9-]{16,}", 0, 20),
    ("payment", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", 0, 24),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]
GENERAL = 3
MASK = "[secret]"


def _spans_of(text: Column, order: int) -> Column:
    """The leftmost non-overlapping matches of one kind, NULL for a text without any.

    ``split`` and ``regexp_extract_all`` walk the same matches, so the lengths of the pieces
    between matches and of the matches themselves add up to positions in code points."""
    kind, pattern, group, least = KINDS[order]

    def every(g: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(g))

    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda x: F.length(x))

    def total(numbers: Column, n: Column) -> Column:
        return F.aggregate(F.slice(numbers, F.lit(1), n), F.lit(0), lambda a, x: a + x)

    # One-element array: binds the regex results once instead of once for each match.
    found = F.array(F.struct(lengths(F.split(text, pattern, -1)).alias("gaps"),
                             lengths(every(0)).alias("sizes"), every(group).alias("values")))

    def locate(m: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            start = total(m["gaps"], i + 1) + total(m["sizes"], i)
            return F.struct(start.alias("start"), F.lit(order).alias("rank"),
                            (start + F.element_at(m["sizes"], i + 1)).alias("end"),
                            F.lit(kind).alias("kind"), F.length(value).alias("value_length"),
                            F.xxhash64(value).alias("value_hash"))
        return F.transform(m["values"], span)

    spans = F.filter(F.element_at(F.transform(found, locate), 1), lambda s: s["value_length"] >= least)
    return F.when(text.rlike(pattern), spans)


def secret_spans(text: Column) -> Column:
    """Every credential-like span of a text in order of start, then kind: an array of
    (start, rank, end, kind, value_length, value_hash). NULL and empty texts have none."""
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,"
                  "value_length:int,value_hash:bigint>>)")
    return F.array_sort(F.flatten(F.array(*[F.coalesce(_spans_of(text, k), none)
                                            for k in range(len(KINDS))])))


def copied_values(found: DataFrame, min_repositories: int = 3, min_owners: int = 3) -> DataFrame:
    """Hashes of values that at least so many distinct repositories and owners carry.

    ``found`` holds (repository, spans). The owner is what stands before the first slash of a
    repository's name. Each (value, repository) pair counts once, so a repository that repeats
    a value in millions of rows adds one row after the map-side aggregation."""
    pairs = (found.select("repository", F.explode("spans.value_hash").alias("value_hash"))
             .where(F.col("repository").isNotNull()).distinct())
    return (pairs.groupBy("value_hash")
            .agg(F.count(F.lit(1)).alias("repositories"),
                 F.count_distinct(F.substring_index("repository", "/", 1)).alias("owners"))
            .where((F.col("repositories") >= min_repositories) & (F.col("owners") >= min_owners)))


def _copied_per_document(found: DataFrame, **limits: int) -> DataFrame:
    """(id, copied): per document id the hashes of its widely copied values; only ids with any."""
    values = found.select("id", F.explode("spans.value_hash").alias("value_hash")).distinct()
    return (values.join(copied_values(found, **limits).select("value_hash"), "value_hash")
            .groupBy("id").agg(F.collect_set("value_hash").alias("copied")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 repository: str = "source", **limits: int) -> DataFrame:
    """One row per input row: (id, spans), each span with ``copied``, true for values that many
    owners share. Rows with a NULL or repeated id are kept; a value's status is the same
    wherever it stands, so rows that share an id cannot mislead each other."""
    found = cut_lineage(docs.select(F.col(quoted(id_col)).alias("id"),
                                    F.col(quoted(repository)).cast("string").alias("repository"),
                                    secret_spans(F.col(quoted(text))).alias("spans")))
    # Most rows have no span; only the others take part in the join.
    bare, rich = found.where(F.size("spans") == 0), found.where(F.size("spans") > 0)
    status = _copied_per_document(found, **limits).withColumnRenamed("id", "copied_id")
    joined = rich.join(status, F.col("id").eqNullSafe(F.col("copied_id")), "left")
    copied = F.coalesce(F.col("copied"), F.expr("cast(array() as array<bigint>)"))

    def told(source: Column, values: Column) -> Column:
        return F.transform(source, lambda s: s.withField("copied", F.array_contains(values, s["value_hash"])))

    none = F.expr("cast(array() as array<bigint>)")
    return (joined.select("id", told(F.col("spans"), copied).alias("spans"))
            .unionByName(bare.select("id", told(F.col("spans"), none).alias("spans"))))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 repository: str = "source", **limits: int) -> DataFrame:
    """The documents with the value of every owner-specific credential replaced by ``[secret]``.

    Widely copied examples stay as they are. All columns and all rows are kept."""
    body = F.col(quoted(text))
    suspicious = F.coalesce(F.greatest(*[body.rlike(p) for _, p, _, _ in KINDS]), F.lit(False))
    rich = docs.where(suspicious).withColumn("__spans", secret_spans(body))
    found = cut_lineage(rich.select(F.col(quoted(id_col)).alias("id"), F.col("__spans").alias("spans"),
                                    F.col(quoted(repository)).cast("string").alias("repository")))
    status = _copied_per_document(found, **limits).select(F.col("id").alias("__id"), F.col("copied").alias("__copied"))
    joined = rich.join(status, F.col(quoted(id_col)).eqNullSafe(F.col("__id")), "left")
    live = F.array_sort(F.transform(
        F.filter("__spans", lambda s: ~F.coalesce(F.array_contains("__copied", s["value_hash"]), F.lit(False))),
        lambda s: F.struct((s["end"] - s["value_length"]).alias("start"), s["end"].alias("end"))))
    # Walk the values from left to right; one that begins inside an earlier one only extends it.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        fresh = s["start"] >= a["at"]
        gap = body.substr(a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        return F.struct(F.when(fresh, F.concat(a["done"], gap, F.lit(MASK))).otherwise(a["done"]).alias("done"),
                        F.greatest(a["at"], s["end"]).alias("at"))

    masked = F.aggregate(live, start, step, lambda a: F.concat(a["done"], body.substr(a["at"] + 1, F.length(body))))
    return docs.where(~suspicious).unionByName(joined.select(
        *[masked.alias(c) if c == text else F.col(quoted(c)) for c in docs.columns]))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per general kind, the digest of the general spans and the list of all spans.

    Service formats are listed unless they are widely copied examples."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    general = F.filter("spans", lambda s: s["rank"] < GENERAL)

    def count(order: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == order)).cast("long").alias(f"n_{KINDS[order][0]}")

    return found.select("id", *map(count, range(GENERAL)), F.sha2(listed(general), 256).alias("base_sha256"),
                        listed(F.filter("spans", lambda s: (s["rank"] < GENERAL) | ~s["copied"])).alias("spans"),
                        F.size(F.filter("spans", lambda s: ~s["copied"])).cast("long").alias("n_owner_specific"),
                        F.size(F.filter("spans", lambda s: s["copied"])).cast("long").alias("n_copied"))
