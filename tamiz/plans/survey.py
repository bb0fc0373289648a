"""Passenger-survey jobs (``flight_survey``): cleaning, segmentation and the statistics that
rank what drives satisfaction."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.bands import ladder
from tamiz.functions.text import lower_strip
from tamiz.operators import profile, stats
from tamiz.operators.clean import drop_incomplete, duplicate_counts
from tamiz.session import run_dir, write_reports
from tamiz.sources.tables import load

TABLE = "flight_survey"
ROW_NUMBER = "export_row"
# The fourteen 0-5 service ratings of the survey.
RATINGS = ["inflight_wifi_service", "departure_arrival_time_convenient", "ease_of_online_booking",
           "gate_location", "food_and_drink", "online_boarding", "seat_comfort",
           "inflight_entertainment", "on_board_service", "leg_room_service", "baggage_handling",
           "checkin_service", "inflight_service", "cleanliness"]
DELAYS = ["departure_delay_in_minutes", "arrival_delay_in_minutes"]
NUMERIC = ["age", "flight_distance", *RATINGS, *DELAYS]
TEXT = ["gender", "customer_type", "type_of_travel", "travel_class", "satisfaction"]
SEGMENTS = ["gender", "customer_type", "type_of_travel", "travel_class"]
POSITIVE = "satisfied"
MIN_AGE = 18
# Band ladders (inclusive upper bounds) and their labels.
AGE_BOUNDS, AGE_LABELS = [35, 65], ["Jovenes", "Adultos", "Adultos mayores"]
DISTANCE_BOUNDS, DISTANCE_LABELS = [1500, 3000], ["Corto", "Medio", "Largo"]
DELAY_BOUNDS = [15, 60, 180]
DELAY_LABELS = ["Leve (1–15 min)", "Moderada (16–60)", "Significativa (61–180)", "Severa (>180)"]
DELAY_ZERO = "Sin demora"
RATING_BOUNDS, RATING_LABELS = [2, 4], ["Bajo", "Medio", "Alto"]
# Segment columns and service ratings crossed by the drivers report.
DRIVER_SEGMENTS = ["customer_type", "type_of_travel", "travel_class", "age_band", "distance_band"]
DRIVER_SERVICES = ["online_boarding", "inflight_entertainment"]
TRAVEL_TYPES = {"business_travel": "Business travel", "personal_travel": "Personal Travel"}


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TABLE)


def target(col: str = "satisfaction"):
    return (F.col(col) == POSITIVE).cast("int")


def age_band(c: str = "age"):
    return ladder(c, AGE_BOUNDS, AGE_LABELS)


def distance_band(c: str = "flight_distance"):
    return ladder(c, DISTANCE_BOUNDS, DISTANCE_LABELS)


def delay_band(c: str):
    return ladder(c, DELAY_BOUNDS, DELAY_LABELS, exact=[(0, DELAY_ZERO)])


def rating_level(c: str):
    return ladder(c, RATING_BOUNDS, RATING_LABELS)


# ---------------------------------------------------------------- cleaning

def clean(raw: DataFrame, observe: bool = False) -> tuple[DataFrame, dict[str, Observation]]:
    """Drop incomplete rows, the export row number, exact repeats and minors, then
    lower-case and strip the text values. Repeats are removed before lower-casing.

    With ``observe``, the row count after each step is recorded by observations that fill
    in when the result is computed, without extra jobs.
    """
    steps: dict[str, Observation] = {}

    def step(df: DataFrame, name: str) -> DataFrame:
        if not observe:
            return df
        steps[name] = Observation(name)
        return df.observe(steps[name], F.count(F.lit(1)).alias("rows"))

    df = step(raw, "raw")
    df = step(drop_incomplete(df), "complete")
    df = df.drop(ROW_NUMBER)
    df = step(df.distinct(), "distinct")
    df = step(df.where(F.col("age") >= MIN_AGE), "adults")
    df = df.withColumns({c: lower_strip(c) for c in TEXT})
    return df, steps


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned survey: complete, deduplicated adult rows with normalised text. The table and
    the row counts after each step (``step_counts``) are written to a new folder."""
    return written(*clean(survey(spark, data_dir), observe=True), run_dir(spark, "survey_cleaned"))


def written(table: DataFrame, steps: dict[str, Observation], folder: str) -> DataFrame:
    """Write a cleaned table and the row counts observed on the way; returns the stored table."""
    spark = table.sparkSession
    table.write.parquet(f"{folder}/table")
    counts = [(i, name, step.get["rows"]) for i, (name, step) in enumerate(steps.items())]
    write_reports(folder, step_counts=spark.createDataFrame(counts, "order int, step string, rows long"))
    return spark.read.parquet(f"{folder}/table")


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """Row counts after each cleaning step, in one job."""
    complete = drop_incomplete(raw)
    distinct = complete.drop(ROW_NUMBER).distinct()
    adults = distinct.where(F.col("age") >= MIN_AGE)
    parts = [("raw", raw), ("complete", complete), ("distinct", distinct), ("adults", adults)]
    out = None
    for i, (name, df) in enumerate(parts):
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("order"), F.lit(name).alias("step"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


# ---------------------------------------------------------------- profiling

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles and max of every numeric column."""
    return stats.describe_numeric(survey(spark, data_dir), NUMERIC)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row, over all columns and without the export row number."""
    out = duplicate_counts(survey(spark, data_dir), ignore=[ROW_NUMBER])
    return out.withColumnRenamed("duplicates_without", "duplicates_without_row_number")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant and near-constant columns by distinct count, top share and sd."""
    df = survey(spark, data_dir)
    numeric = set(profile.numeric_columns(df))
    counts = profile.value_counts(df, df.columns, keep_null=False)
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"),
                                                F.max("cases").alias("__top"))
    totals = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in df.columns
                      if c in numeric])
    rows = [(c, [F.col(f"sd_{c}") if c in numeric else F.lit(None).cast("double"),
                 F.col("__rows")]) for c in df.columns]
    sd = totals.select(profile.stack_rows(rows, ["column_name", "std", "__rows"]))
    out = sd.join(F.broadcast(per_col), "column_name", "left")
    out = out.select("column_name", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                     F.try_divide(F.coalesce("__top", F.lit(0)), "__rows").alias("top_share"), "std")
    return out.withColumns({
        "is_constant": (F.col("distinct_values") <= 1) | F.coalesce(F.col("std") == 0, F.lit(False)),
        "is_near_constant": F.coalesce(F.col("top_share") >= 0.95, F.lit(False))})


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1, 25, 50, 75, 99 of every numeric column in one pass, rank error 0.001."""
    return stats.approx_quantiles(survey(spark, data_dir), NUMERIC, [0.01, 0.25, 0.5, 0.75, 0.99])


def longest_delays(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the longest departure delays (a top-k report)."""
    df = survey(spark, data_dir)
    top = df.select(ROW_NUMBER, "id", *DELAYS).orderBy(
        F.desc("departure_delay_in_minutes"), F.asc(ROW_NUMBER)).limit(k)
    # ``top`` holds at most k rows, so ranking it without partitions is one tiny task.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("departure_delay_in_minutes"),
                                                     F.asc(ROW_NUMBER))).cast("int"))
    return ranked.select("rank", ROW_NUMBER, "id", *DELAYS)


# ---------------------------------------------------------------- segmentation

def bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled segments of age, distance, delays and two service ratings per row."""
    df = survey(spark, data_dir)
    df = df.dropDuplicates([ROW_NUMBER])
    return df.select(ROW_NUMBER, age_band().alias("age_band"), distance_band().alias("distance_band"),
                     delay_band("departure_delay_in_minutes").alias("departure_delay_band"),
                     delay_band("arrival_delay_in_minutes").alias("arrival_delay_band"),
                     rating_level("online_boarding").alias("boarding_level"),
                     rating_level("inflight_entertainment").alias("entertainment_level"))


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents by travel class and satisfaction outcome."""
    df = survey(spark, data_dir)
    return df.groupBy("travel_class", "satisfaction").agg(F.count(F.lit(1)).alias("respondents"))


def crosstab_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row percentages of satisfaction outcomes within each type of travel."""
    df = survey(spark, data_dir).where(F.col("type_of_travel").isNotNull()
                                       & F.col("satisfaction").isNotNull())
    return df.groupBy("type_of_travel").agg(
        (F.avg((F.col("satisfaction") == "neutral or dissatisfied").cast("double")) * 100)
        .alias("pct_neutral_or_dissatisfied"),
        (F.avg((F.col("satisfaction") == "satisfied").cast("double")) * 100).alias("pct_satisfied"))


def pair_rates(df: DataFrame, pairs: list[tuple[str, str]], value: str,
               names: tuple[str, str, str, str]) -> DataFrame:
    """Count and mean of ``value`` per observed value combination of every column pair, in
    one scan with grouping sets. A row with a NULL in a pair is left out of that pair.

    Each output row comes from one grouping set; its grouping id tells which pair, so the
    pair's names and values are picked by one projection rather than a union per pair.
    """
    seen: list[str] = []
    for p in pairs:
        for c in p:
            if c not in seen:
                seen.append(c)
    cols = seen
    grouped = df.groupingSets([list(p) for p in pairs], *cols).agg(
        F.count(F.lit(1)).alias("respondents"), F.avg(value).alias("satisfaction_rate"),
        F.grouping_id(*cols).alias("__gid"))
    gid = F.col("__gid")

    def pick(which: int, as_name: bool):
        expr = None
        for a, b in pairs:
            g = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in (a, b))
            c = (a, b)[which]
            v = F.lit(c) if as_name else F.col(c).cast("string")
            expr = F.when(gid == g, v) if expr is None else expr.when(gid == g, v)
        return expr

    out = grouped.select(pick(0, True).alias(names[0]), pick(0, False).alias(names[1]),
                         pick(1, True).alias(names[2]), pick(1, False).alias(names[3]),
                         "respondents", "satisfaction_rate")
    return out.where(F.col(names[1]).isNotNull() & F.col(names[3]).isNotNull())


def segment_rates_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction rate for every pair of segment columns and value combination."""
    df = survey(spark, data_dir).withColumn("__t", target())
    return pair_rates(df, list(combinations(SEGMENTS, 2)), "__t",
                      ("segment_a", "value_a", "segment_b", "value_b"))


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction by age band (rows) and type of travel (columns)."""
    df = survey(spark, data_dir).select(age_band().alias("age_band"), "type_of_travel",
                                        target().alias("__t"))
    wide = df.groupBy("age_band").pivot("type_of_travel", list(TRAVEL_TYPES.values())).avg("__t")
    return wide.select("age_band", *[F.col(f"`{v}`").alias(k) for k, v in TRAVEL_TYPES.items()])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of numeric columns and the satisfaction target."""
    df = survey(spark, data_dir)
    exprs = {c: F.col(c).cast("double") for c in NUMERIC}
    exprs["target"] = target().cast("double")
    return stats.correlation_pairs(df, exprs, missing="pairwise")


def density_histogram(spark: SparkSession, data_dir: str, width: int = 250) -> DataFrame:
    """Flight-distance histogram per outcome, as densities over the overall total."""
    df = survey(spark, data_dir).where(F.col("flight_distance").isNotNull()
                                       & F.col("satisfaction").isNotNull())
    binned = df.select("satisfaction", (F.floor(F.col("flight_distance") / width) * width)
                       .cast("long").alias("bin_start"))
    counts = binned.groupBy("satisfaction", "bin_start").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    # The counts table has one row per (outcome, bin): bounded by the bin range, not the data.
    return counts.withColumn("density", F.col("rows") / (total * width))


def with_bands(cleaned: DataFrame) -> DataFrame:
    """The cleaned table with its age, distance and delay bands."""
    return cleaned.withColumns({"age_band": age_band(), "distance_band": distance_band(),
                                **{f"{c.removesuffix('_in_minutes')}_band": delay_band(c) for c in DELAYS}})


def service_rates(banded: DataFrame, services: list[str]) -> DataFrame:
    """Satisfaction rate of every segment at each level of the services."""
    levels = banded.select(*DRIVER_SEGMENTS, *[rating_level(s).alias(s) for s in services], target().alias("target"))
    pairs = [(segment, service) for segment in DRIVER_SEGMENTS for service in services]
    return pair_rates(levels, pairs, "target", ("segment", "segment_value", "service", "service_level"))


def drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and segment the survey, then satisfaction rates for every segment by
    service-level pair. The cleaned, banded table and the row counts after each cleaning step
    (``step_counts``) are written first."""
    cleaned, steps = clean(survey(spark, data_dir), observe=True)
    return service_rates(written(with_bands(cleaned), steps, run_dir(spark, "survey_banded")), DRIVER_SERVICES)


def segment_rates_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction rate of every passenger segment at each level of all fourteen services.

    The cleaned rows are first counted by segment and satisfaction for each service level, so
    only that small table is grouped again by segment."""
    banded = with_bands(clean(survey(spark, data_dir))[0])
    levels = F.array(*[F.struct(F.lit(s).alias("service"), rating_level(s).alias("service_level")) for s in RATINGS])
    counts = banded.groupBy(*DRIVER_SEGMENTS, *RATINGS).agg(F.count(F.lit(1)).alias("n"), F.sum(target()).alias("satisfied"))
    counts = counts.select(*DRIVER_SEGMENTS, "n", "satisfied", F.inline(levels)).groupBy(
        *DRIVER_SEGMENTS, "service", "service_level").agg(F.sum("n").alias("n"), F.sum("satisfied").alias("satisfied"))
    segments = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("segment_value")) for s in DRIVER_SEGMENTS])
    return counts.select("n", "satisfied", "service", "service_level", F.inline(segments)).groupBy(
        "segment", "segment_value", "service", "service_level").agg(
        F.sum("n").alias("respondents"), (F.sum("satisfied") / F.sum("n")).alias("satisfaction_rate"))


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw survey as headed UTF-8 CSV and read it back with the source schema."""
    from tamiz.sources.files import read_csv, write_csv
    df = survey(spark, data_dir)
    path = run_dir(spark, "survey_csv")
    write_csv(df, path)
    return read_csv(spark, path, schema=df.schema)
