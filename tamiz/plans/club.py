"""Sports-club jobs: member lookups and registration, guarded class deletion, the enrollment
audit log, key checks and guarded batch updates of enrollment states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.text import lower_strip
from tamiz.operators import tables
from tamiz.session import cut_lineage, run_dir, write_reports
from tamiz.sources.tables import load

MEMBER_KEY = "dni"
REQUIRED = ["dni", "nombre", "apellido", "email"]
MEMBER_FIELDS = ["dni", "nombre", "apellido", "fecha_nacimiento", "email", "calle", "numero",
                 "localidad"]
ENROLLMENT_KEY = ["dni_socio", "cod_clase", "nro_sesion"]
ENROLLMENT_COLUMNS = [*ENROLLMENT_KEY, "id_membresia", "fecha_inscripcion", "estado"]
CHANGED = ["id_membresia", "fecha_inscripcion", "estado"]
# The state an enrollment may not leave, compared exactly.
LOCKED = "Confirmada"
AUDIT_ACTOR = "loader"
AUDIT_ACTION = "Nueva Inscripción"
AUDIT_AT = dt.datetime(2026, 1, 2)
AGE_AS_OF = dt.date(2025, 1, 1)


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "members")


# ---------------------------------------------------------------- members

def members_by_locality(spark: SparkSession, data_dir: str, locality: str | None = None
                        ) -> DataFrame:
    """Members of one locality (exact text; the most frequent one by default). The rows and the
    report ``matches``, their number, are written to a new folder."""
    df = members(spark, data_dir)
    locality = tables.most_frequent(df, "localidad") if locality is None else locality
    out, observed = tables.lookup(df, "localidad", locality, ["dni", "nombre", "apellido", "email"])
    folder = run_dir(spark, "members_by_locality")
    out.write.parquet(f"{folder}/members")
    write_reports(folder, matches=spark.createDataFrame([(locality, observed.get["matches"])], "localidad string, matches long"))
    return spark.read.parquet(f"{folder}/members")


def member_age_report(spark: SparkSession, data_dir: str, locality: str | None = None,
                      as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """One formatted age line per member of a locality. Age counts calendar-year boundaries
    between birth and ``as_of``; any missing part leaves the line NULL."""
    df = members(spark, data_dir)
    locality = tables.most_frequent(df, "localidad") if locality is None else locality
    rows = df.where(F.col("localidad") == F.lit(locality))
    edad = (F.lit(as_of.year) - F.year("fecha_nacimiento")).cast("int")
    linea = F.concat(F.lit("Socio: "), F.col("nombre"), F.lit(" "), F.col("apellido"),
                     F.lit(" (DNI: "), F.col("dni").cast("string"), F.lit(") - Edad: "),
                     edad.cast("string"), F.lit(" años."))
    return rows.select("dni", "nombre", "apellido", edad.alias("edad"), linea.alias("linea"))


def register_members(signups: DataFrame, current: DataFrame, out_dir: str | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Judge signup requests in (requested_at, request_id) order and build the new members
    snapshot: every current row plus the inserted requests' member fields."""
    judged = tables.validated_insert(signups, current, MEMBER_KEY, REQUIRED,
                                     [F.col("requested_at"), F.col("request_id")], "request_id")
    inserted = judged.where(F.col("outcome") == "inserted").select(*MEMBER_FIELDS)
    snapshot = current.select(*MEMBER_FIELDS).unionByName(inserted)
    if out_dir is not None:
        judged.select("request_id", "dni", "outcome").write.parquet(f"{out_dir}/outcomes")
        snapshot.write.parquet(f"{out_dir}/members")
        judged = judged.sparkSession.read.parquet(f"{out_dir}/outcomes")
        snapshot = judged.sparkSession.read.parquet(f"{out_dir}/members")
    return judged.select("request_id", "dni", "outcome"), snapshot


def member_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the signup batch; the new snapshot and the number of requests per outcome
    (``outcome_counts``) are written to a new folder."""
    folder = run_dir(spark, "members_snapshot")
    outcomes, _ = register_members(load(spark, data_dir, "member_signups"), members(spark, data_dir), folder)
    write_reports(folder, outcome_counts=outcome_counts(outcomes))
    return outcomes


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))


# ---------------------------------------------------------------- classes

def delete_classes(requests: DataFrame, classes: DataFrame, sessions: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Delete requested classes that have no sessions; the new classes snapshot is written
    to ``out_dir`` and sessions are left as they are."""
    outcomes, remaining = tables.guarded_delete(requests, classes, sessions, "cod_clase")
    if out_dir is not None:
        outcomes.write.parquet(f"{out_dir}/outcomes")
        remaining.write.parquet(f"{out_dir}/classes")
        outcomes = outcomes.sparkSession.read.parquet(f"{out_dir}/outcomes")
    return outcomes


# ---------------------------------------------------------------- enrollments

def enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "enrollments")


def audit_order():
    return [F.col("fecha_inscripcion").asc(), F.col("dni_socio").asc(), F.col("cod_clase").asc(),
            F.col("nro_sesion").asc(), F.col("estado").asc_nulls_first(),
            F.col("id_membresia").asc_nulls_first()]


def enrollment_audit_log(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Audit rows for the whole enrollment table as one inserted batch, appended to a new
    audit log table."""
    log = tables.audit_rows(enrollments(spark, data_dir), audit_order(), ENROLLMENT_KEY,
                            AUDIT_ACTOR, AUDIT_AT, AUDIT_ACTION, start=start)
    path = run_dir(spark, "enrollment_audit_log")
    log.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def enrollment_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment keys that have a NULL part or occur more than once."""
    return tables.key_violations(enrollments(spark, data_dir), ENROLLMENT_KEY)


def forbidden(changes: DataFrame, current: DataFrame) -> DataFrame:
    """(change, current row) pairs where a locked row would move to another, non-null state."""
    locked = current.where(F.col("estado") == LOCKED).select(*ENROLLMENT_KEY,
                                                           F.col("estado").alias("old_estado"))
    moving = changes.where(F.col("estado").isNotNull() & (F.col("estado") != LOCKED))
    return moving.join(locked, ENROLLMENT_KEY, "inner").select(
        "change_id", *ENROLLMENT_KEY, "old_estado", F.col("estado").alias("new_estado"))


def enrollment_forbidden_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested changes that would move a confirmed enrollment to another state."""
    return forbidden(load(spark, data_dir, "enrollment_changes"), enrollments(spark, data_dir))


def apply_status_batches(current: DataFrame, changes: DataFrame
                         ) -> tuple[DataFrame, DataFrame]:
    """Apply change batches (one per calendar date of ``changed_at``, in date order) with the
    lock rule: a batch is rejected whole when any change would move a matched row out of
    the locked state; otherwise each matched key takes its batch winner (latest changed_at,
    then largest change_id), NULLs included.

    Whether a batch is applied depends on earlier decisions only through the keys it
    touches. The decisions are solved by fixed-point rounds over a table of at most one row
    per (key, date): each round recomputes every batch from the previous round's decisions,
    and a stable assignment is the unique sequential one. A round settles at least the first
    open date, so rounds end after as many as there are dates, mostly much sooner. Each round collects one row per
    rejected date. Returns (new state, per-date report).
    """
    spark = current.sparkSession
    ch = changes.distinct().withColumn("__d", F.to_date("changed_at"))
    moves_out = F.col("estado").isNotNull() & (F.col("estado") != LOCKED)
    per_kd = ch.groupBy(*ENROLLMENT_KEY, "__d").agg(
        F.max_by(F.struct(*CHANGED), F.struct("changed_at", "change_id")).alias("__win"),
        F.bool_or(moves_out).alias("__moves"))
    touched = current.join(per_kd.select(*ENROLLMENT_KEY).distinct(), ENROLLMENT_KEY, "left_semi")
    key_state = touched.groupBy(*ENROLLMENT_KEY).agg(
        F.bool_or(F.coalesce(F.col("estado") == LOCKED, F.lit(False))).alias("__orig_locked"))
    kd = cut_lineage(per_kd.join(key_state, ENROLLMENT_KEY, "inner"))
    dates = [r["__d"] for r in ch.select("__d").distinct().collect()]
    w = Window.partitionBy(*ENROLLMENT_KEY).orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)

    def evaluate(rejected: set) -> DataFrame:
        rej = spark.createDataFrame([(d,) for d in sorted(rejected)], "__d date") \
            .withColumn("__rejected", F.lit(True))
        # One row per rejected date: bounded by the calendar, not by the data.
        x = kd.join(F.broadcast(rej), "__d", "left").withColumn(
            "__applied", F.col("__rejected").isNull())
        prior = F.last(F.when(F.col("__applied"), F.struct(F.col("__win.estado").alias("e"))),
                       ignorenulls=True).over(w)
        x = x.withColumn("__prior", prior)
        locked = F.when(F.col("__prior").isNotNull(),
                        F.coalesce(F.col("__prior.e") == LOCKED, F.lit(False))
                        ).otherwise(F.col("__orig_locked"))
        return x.withColumn("__violates", locked & F.col("__moves"))

    rejected: set = set()
    while True:
        x = evaluate(rejected)
        new = {r["__d"] for r in x.where("__violates").select("__d").distinct().collect()}
        if new == rejected:
            break
        rejected = new
    x = cut_lineage(evaluate(rejected))
    final = x.where("__applied").groupBy(*ENROLLMENT_KEY).agg(
        F.max_by(F.col("__win"), F.col("__d")).alias("__final"))
    joined = current.join(final, ENROLLMENT_KEY, "left")
    state = joined.select(*ENROLLMENT_KEY, *[
        F.when(F.col("__final").isNotNull(), F.col(f"__final.{c}")).otherwise(F.col(c)).alias(c)
        for c in CHANGED])
    locked_kd = x.select(*ENROLLMENT_KEY, "__d", (F.col("__violates")).alias("__kv"))
    viol = ch.join(locked_kd, [*ENROLLMENT_KEY, "__d"], "inner").where(
        F.col("__kv") & moves_out).groupBy("__d").agg(F.count(F.lit(1)).alias("violations"))
    all_dates = spark.createDataFrame([(d,) for d in sorted(dates)], "__d date")
    report = all_dates.join(viol, "__d", "left").select(
        F.col("__d").alias("batch_date"),
        F.when(F.col("__d").isin(sorted(rejected)) if rejected else F.lit(False), "rejected")
        .otherwise("applied").alias("outcome"),
        F.coalesce("violations", F.lit(0)).alias("violations"))
    return state, report


def enrollment_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change batches applied in order under the lock rule; the new enrollments
    snapshot and the per-date report are written to a new folder."""
    state, report = apply_status_batches(enrollments(spark, data_dir),
                                         load(spark, data_dir, "enrollment_changes"))
    path = run_dir(spark, "enrollments_snapshot")
    report.write.parquet(f"{path}/batches")
    state.write.parquet(f"{path}/enrollments")
    return spark.read.parquet(f"{path}/enrollments")


# ---------------------------------------------------------------- sessions and links

def session_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed members of every session against the capacity of its class; NULL capacity where
    the class is unknown. Repeated enrollments of a member count once."""
    confirmed = enrollments(spark, data_dir).where(lower_strip("estado") == LOCKED.lower()).groupBy("cod_clase", "nro_sesion").agg(
        F.countDistinct("dni_socio").alias("confirmed"))
    sessions = load(spark, data_dir, "sessions").join(confirmed, ["cod_clase", "nro_sesion"], "left")
    sessions = sessions.join(load(spark, data_dir, "classes").select("cod_clase", "cupo"), "cod_clase", "left")
    taken = F.coalesce("confirmed", F.lit(0))
    return sessions.select("cod_clase", "nro_sesion", "fecha_hora", "sala", "cupo", taken.alias("confirmed"),
                           (F.col("cupo") - taken).alias("free_places"), (taken > F.col("cupo")).alias("overbooked"))


# Link -> child table and key, parent table and key.
LINKS = {
    "sessions_classes": ("sessions", ["cod_clase"], "classes", ["cod_clase"]),
    "enrollments_members": ("enrollments", ["dni_socio"], "members", ["dni"]),
    "enrollments_sessions": ("enrollments", ["cod_clase", "nro_sesion"], "sessions", ["cod_clase", "nro_sesion"]),
    "changes_enrollments": ("enrollment_changes", ENROLLMENT_KEY, "enrollments", ENROLLMENT_KEY),
}


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every link between the club's tables that point to nothing. They are written to a
    quarantine, one table per link, in a new folder."""
    folder, out = run_dir(spark, "club_quarantine"), None
    for link, (child, key, parent, parent_key) in LINKS.items():
        rows = load(spark, data_dir, child)
        known = load(spark, data_dir, parent).select(*[F.col(c).alias(k) for c, k in zip(parent_key, key)]).distinct()
        rows.join(known, key, "left_anti").write.parquet(f"{folder}/{link}")
        orphans = spark.read.parquet(f"{folder}/{link}").groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        orphans = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
        report = rows.agg(F.count(F.lit(1)).alias("child_rows")).join(orphans).select(  # one row on either side
            F.lit(link).alias("link"), "child_rows", "orphan_rows", "orphan_keys")
        out = report if out is None else out.union(report)
    return out
