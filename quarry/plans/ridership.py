"""Subway ridership: turnstile readings, rain effects, station totals and regressions.

Every analysis reads the readings with exact repeated rows counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_seconds, fourier_terms, hour_label, slot_of
from quarry.functions.distributions import normal_sf
from quarry.operators.aggregate import (box_stats, correlation_matrix, describe, exact_quantiles,
                                        histogram, kernel_density)
from quarry.operators.ranking import global_row_number, prefix_sum
from quarry.operators.regression import grouped_ols, ols
from quarry.session import checkpoint, output_path
from quarry.sources import read_table, write_table

READINGS_SQL = "readings AS (SELECT DISTINCT * FROM turnstiles)"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turnstiles").distinct()


# ---------------------------------------------------------------- ingest

def turnstile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check readings against their timestamp, quarantine failures, drop repeats,
    add the date and write the table partitioned by date."""
    raw = read_table(spark, data_dir, "turnstiles")
    ts = F.col("datetime")
    bad = (
        (F.coalesce(F.col("daten"), F.lit("")) != F.date_format(ts, "MM-dd-yy"))
        | F.col("hour").isNull() | (F.col("hour") != F.hour(ts))
        | (F.col("entries_hourly") < 0) | (F.col("exits_hourly") < 0)
    )
    flagged = raw.withColumn("__bad", F.coalesce(bad, F.lit(True)))
    write_table(flagged.filter("__bad").drop("__bad"), output_path(spark, "turnstile_ingest", "quarantine", data_dir))
    clean = flagged.filter(~F.col("__bad")).drop("__bad").distinct().withColumn("date", F.to_date(ts))
    path = write_table(clean, output_path(spark, "turnstile_ingest", "turnstiles", data_dir), partition_by=["date"])
    return spark.read.parquet(path).select(*clean.columns)


TURNSTILE_INGEST_SQL = """
SELECT DISTINCT *, CAST(datetime AS DATE) AS date FROM turnstiles
WHERE daten = strftime(datetime, '%m-%d-%y') AND hour = hour(datetime)
  AND entries_hourly >= 0 AND exits_hourly >= 0"""


# ---------------------------------------------------------------- group summaries

def _entries_by(spark, data_dir, keys):
    return readings(spark, data_dir).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("entries_hourly").alias("total_entries")
    ).withColumn("mean_entries", F.col("total_entries") / F.col("readings"))


def ridership_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, total and mean entries for each weekday (Monday = 0) and hour."""
    return _entries_by(spark, data_dir, ["day_week", "hour"])


RIDERSHIP_BY_WEEKDAY_HOUR_SQL = "WITH " + READINGS_SQL + """
SELECT day_week, hour, count(*) AS readings, sum(entries_hourly) AS total_entries,
       sum(entries_hourly) / count(*) AS mean_entries
FROM readings GROUP BY day_week, hour"""


def ridership_by_rain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean entries by hour of day on rainy against dry days."""
    return _entries_by(spark, data_dir, ["hour", "rain"])


RIDERSHIP_BY_RAIN_HOUR_SQL = "WITH " + READINGS_SQL + """
SELECT hour, rain, count(*) AS readings, sum(entries_hourly) AS total_entries,
       sum(entries_hourly) / count(*) AS mean_entries
FROM readings GROUP BY hour, rain"""


def average_daily_entries_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average total daily entries per weekday, over the dates observed for that weekday."""
    daily = readings(spark, data_dir).groupBy(F.to_date("datetime").alias("d")).agg(
        F.sum("entries_hourly").alias("total")
    )
    return daily.groupBy(
        (F.weekday("d") + 1).cast("int").alias("weekday_num"),
        F.date_format("d", "EEEE").alias("weekday_name"),
    ).agg(F.count(F.lit(1)).alias("days"), (F.sum("total") / F.count(F.lit(1))).alias("mean_daily_entries"))


AVERAGE_DAILY_ENTRIES_BY_WEEKDAY_SQL = "WITH " + READINGS_SQL + """,
daily AS (SELECT CAST(datetime AS DATE) AS d, sum(entries_hourly) AS total FROM readings GROUP BY 1)
SELECT CAST(isodow(d) AS INTEGER) AS weekday_num, dayname(d) AS weekday_name, count(*) AS days,
       sum(total) / count(*) AS mean_daily_entries
FROM daily GROUP BY 1, 2"""


# ---------------------------------------------------------------- rain effect

def rain_ridership_mann_whitney(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mann–Whitney rank-sum test of hourly entries on rainy (1) against dry (0) days.

    Ranks come from a distributed prefix sum over counts per distinct value
    (ties share their mid-rank); the tie correction uses the same counts.
    """
    r = readings(spark, data_dir).select("rain", F.col("entries_hourly").alias("v"))
    counts = r.groupBy("v").agg(
        F.count(F.when(F.col("rain") == 1, 1)).alias("c1"), F.count(F.lit(1)).alias("c")
    )
    placed = prefix_sum(counts, ["v"], "c", "cum")
    mid = F.col("cum") - (F.col("c") - 1) / 2.0
    sums = placed.agg(
        F.sum(F.col("c1") * mid).alias("r1"),
        F.sum(F.pow(F.col("c").cast("double"), 3) - F.col("c")).alias("ties"),
    ).first()
    moments = r.groupBy("rain").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))
    med = exact_quantiles(r, ["rain"], "v", {"median": 0.5})
    m = {row["rain"]: row for row in moments.join(med.drop("n"), "rain").collect()}
    n1 = m[1]["n"] if 1 in m else 0
    n2 = m[0]["n"] if 0 in m else 0
    n = n1 + n2
    u = sums["r1"] - n1 * (n1 + 1) / 2.0
    sigma = ((n1 * n2 / 12.0) * ((n + 1) - sums["ties"] / (n * (n - 1)))) ** 0.5
    z = (abs(u - n1 * n2 / 2.0) - 0.5) / sigma
    p = 2 * normal_sf(z)
    row = (n1, n2, m[1]["mean"] if 1 in m else None, m[0]["mean"] if 0 in m else None,
           m[1]["median"] if 1 in m else None, m[0]["median"] if 0 in m else None,
           float(u), float(min(u, n1 * n2 - u)), float(z), float(p), bool(p < alpha))
    return spark.createDataFrame([row], (
        "n_rain long, n_dry long, mean_rain double, mean_dry double, median_rain double, "
        "median_dry double, u_rain double, u_min double, z double, p_value double, reject boolean"))


def ridership_describe_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of hourly entries per rain value."""
    d = describe(readings(spark, data_dir), ["entries_hourly"], by=["rain"])
    return d.drop("column_name")


RIDERSHIP_DESCRIBE_BY_RAIN_SQL = "WITH " + READINGS_SQL + """
SELECT rain, count(entries_hourly) AS count, avg(entries_hourly) AS mean, stddev_samp(entries_hourly) AS std,
       min(entries_hourly) AS min, quantile_cont(entries_hourly, 0.25) AS q25,
       quantile_cont(entries_hourly, 0.5) AS q50, quantile_cont(entries_hourly, 0.75) AS q75,
       max(entries_hourly) AS max
FROM readings GROUP BY rain"""


def ridership_histogram_by_rain(spark: SparkSession, data_dir: str, width: float = 200.0) -> DataFrame:
    """Equal-width histogram of hourly entries (bin width 200) per rain value."""
    return histogram(readings(spark, data_dir), "entries_hourly", width, ["rain"])


RIDERSHIP_HISTOGRAM_BY_RAIN_SQL = "WITH " + READINGS_SQL + """
SELECT rain, 200 * floor(entries_hourly / 200) AS bin_start, count(*) AS readings
FROM readings GROUP BY 1, 2"""


def ridership_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of hourly entries per rain value."""
    return box_stats(readings(spark, data_dir), "entries_hourly", ["rain"])


RIDERSHIP_BOX_STATS_SQL = "WITH " + READINGS_SQL + """,
q AS (
  SELECT rain, quantile_cont(entries_hourly, 0.25) AS q1, quantile_cont(entries_hourly, 0.5) AS median,
         quantile_cont(entries_hourly, 0.75) AS q3
  FROM readings GROUP BY rain
)
SELECT q.rain, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN entries_hourly >= q1 - 1.5 * (q3 - q1) THEN entries_hourly END) AS lower_whisker,
       max(CASE WHEN entries_hourly <= q3 + 1.5 * (q3 - q1) THEN entries_hourly END) AS upper_whisker,
       count(CASE WHEN entries_hourly < q1 - 1.5 * (q3 - q1) OR entries_hourly > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM readings r JOIN q ON q.rain = r.rain
GROUP BY q.rain, q1, median, q3"""

DENSITY_GRID = [60.0 * i for i in range(101)]


def ridership_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of hourly entries on the grid 0, 60, …, 6000 per rain value."""
    return kernel_density(readings(spark, data_dir), "entries_hourly", ["rain"], DENSITY_GRID)


RIDERSHIP_KERNEL_DENSITY_SQL = "WITH " + READINGS_SQL + """,
bw AS (SELECT rain, count(*) AS n, stddev_samp(entries_hourly) * pow(count(*), -0.2) AS h
       FROM readings GROUP BY rain),
grid AS (SELECT 60.0 * i AS g FROM range(101) t(i))
SELECT r.rain, grid.g, bw.h AS bandwidth,
       sum(exp(-pow((grid.g - r.entries_hourly) / bw.h, 2) / 2)) / (bw.n * bw.h * sqrt(2 * pi())) AS density
FROM readings r JOIN bw ON bw.rain = r.rain, grid
GROUP BY r.rain, grid.g, bw.h, bw.n"""


def weather_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between entries, exits and the weather columns."""
    cols = ["entries_hourly", "exits_hourly", "fog", "meanprecipi", "meanpressurei", "meantempi",
            "meanwspdi", "precipi", "pressurei", "rain", "tempi", "wspdi"]
    return correlation_matrix(readings(spark, data_dir), cols)


def correlation_sql(table_cte: str, table: str, cols: list[str]) -> str:
    names = sorted(cols)
    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) AS n, "
                f"CASE WHEN var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) = 0 OR var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) = 0 "
                f"THEN NULL ELSE corr({a}, {b}) END AS correlation FROM {table}"
            )
    return f"WITH {table_cte}\n" + "\nUNION ALL\n".join(parts)


WEATHER_CORRELATION_MATRIX_SQL = correlation_sql(READINGS_SQL, "readings", [
    "entries_hourly", "exits_hourly", "fog", "meanprecipi", "meanpressurei", "meantempi",
    "meanwspdi", "precipi", "pressurei", "rain", "tempi", "wspdi"])


# ---------------------------------------------------------------- calendar and stations

def turnstile_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, twelve-hour label, four-hour slot and date key of each distinct reading time."""
    t = read_table(spark, data_dir, "turnstiles").select("datetime").distinct()
    label = hour_label(F.col("datetime"))
    name = F.date_format("datetime", "EEEE")
    return t.select(
        "datetime", name.alias("weekday_name"), (F.weekday("datetime") + 1).cast("int").alias("weekday_num"),
        label.alias("hour_label"), slot_of(label).alias("slot"),
        F.concat(F.date_format("datetime", "MM-dd-yyyy"), F.lit(":"), name).alias("date_key"),
    )


TURNSTILE_CALENDAR_LABELS_SQL = """
WITH t AS (SELECT DISTINCT datetime FROM turnstiles),
l AS (SELECT datetime, dayname(datetime) AS weekday_name, CAST(isodow(datetime) AS INTEGER) AS weekday_num,
             strftime(datetime, '%I:00 %p') AS hour_label FROM t)
SELECT datetime, weekday_name, weekday_num, hour_label,
       CAST(nullif(list_position(['04:00 AM','08:00 AM','12:00 PM','04:00 PM','08:00 PM','12:00 AM'], hour_label), 0) AS INTEGER) AS slot,
       strftime(datetime, '%m-%d-%Y') || ':' || weekday_name AS date_key
FROM l"""


def _station_totals(spark, data_dir):
    return readings(spark, data_dir).groupBy("station", "latitude", "longitude").agg(
        F.sum("entries_hourly").alias("total")
    )


def station_entry_shares(spark: SparkSession, data_dir: str, classes: int = 8) -> DataFrame:
    """Total entries per station, share of all entries, eight-level quantile class and map label."""
    totals = _station_totals(spark, data_dir)
    probs = {f"e{i}": i / classes for i in range(1, classes)}
    edges = exact_quantiles(totals, [], "total", probs).withColumn("__k", F.lit(1))
    grand = totals.agg(F.sum("total").alias("__grand")).withColumn("__k", F.lit(1))
    joined = totals.withColumn("__k", F.lit(1)).join(F.broadcast(edges), "__k").join(F.broadcast(grand), "__k")
    cls = F.lit(1)
    for i in range(1, classes):
        cls = cls + F.when(F.col(f"e{i}") < F.col("total"), 1).otherwise(0)
    label = F.concat(F.col("station"), F.lit(": "), F.format_number(F.bround("total", 0), 0))
    return joined.select(
        "station", "latitude", "longitude", "total", (F.col("total") / F.col("__grand")).alias("share"),
        cls.cast("int").alias("class"), label.alias("label"),
    )


STATION_ENTRY_SHARES_SQL = "WITH " + READINGS_SQL + """,
totals AS (SELECT station, latitude, longitude, sum(entries_hourly) AS total FROM readings GROUP BY 1, 2, 3),
e AS (SELECT """ + ", ".join(f"quantile_cont(total, {i}/8) AS e{i}" for i in range(1, 8)) + """ FROM totals),
g AS (SELECT sum(total) AS grand FROM totals)
SELECT station, latitude, longitude, total, total / grand AS share,
       CAST(1 + """ + " + ".join(f"(CASE WHEN e{i} < total THEN 1 ELSE 0 END)" for i in range(1, 8)) + """ AS INTEGER) AS class,
       station || ': ' || format('{:,}', CAST(round_even(total, 0) AS BIGINT)) AS label
FROM totals, e, g"""


def station_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-based ids of distinct station coordinates ordered by |lat| + |lon|, lat, lon."""
    pts = read_table(spark, data_dir, "turnstiles").select("latitude", "longitude").distinct() \
        .withColumn("__d", F.abs("latitude") + F.abs("longitude"))
    return global_row_number(pts, ["__d", "latitude", "longitude"], "station_id").select(
        "latitude", "longitude", "station_id"
    )


STATION_DENSE_IDS_SQL = """
WITH p AS (SELECT DISTINCT latitude, longitude FROM turnstiles)
SELECT latitude, longitude,
       row_number() OVER (ORDER BY abs(latitude) + abs(longitude), latitude, longitude) AS station_id
FROM p"""


def top_stations_by_entries(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The fifty busiest stations by total entries."""
    top = _station_totals(spark, data_dir).orderBy(
        F.col("total").desc(), "station", "latitude", "longitude"
    ).limit(k)
    # The window runs over the k rows left after the top-k.
    w = Window.orderBy(F.col("total").desc(), "station", "latitude", "longitude")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station", "latitude", "longitude", "total")


TOP_STATIONS_BY_ENTRIES_SQL = "WITH " + READINGS_SQL + """,
totals AS (SELECT station, latitude, longitude, sum(entries_hourly) AS total FROM readings GROUP BY 1, 2, 3),
r AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, station, latitude, longitude) AS INTEGER) AS rank, *
      FROM totals)
SELECT rank, station, latitude, longitude, total FROM r WHERE rank <= 50"""


# ---------------------------------------------------------------- regressions

def daily_ridership_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total entries on daily weather means and two weekly Fourier pairs."""
    daily = readings(spark, data_dir).groupBy(F.to_date("datetime").alias("date")).agg(
        F.sum("entries_hourly").alias("total"), F.avg("meanwspdi").alias("meanwspdi"),
        F.avg("meantempi").alias("meantempi"), F.avg("meanprecipi").alias("meanprecipi"),
        F.avg("meanpressurei").alias("meanpressurei"),
    )
    daily = daily.withColumns(fourier_terms(epoch_seconds(F.col("date").cast("timestamp_ntz")), 2))
    features = ["meanwspdi", "meantempi", "meanprecipi", "meanpressurei", "sin1", "cos1", "sin2", "cos2"]
    daily = daily.cache()
    fit = ols(daily, features, "total")
    fitted = fit.predict(features)
    return daily.select(
        "date", "total", fitted.alias("fitted"), (F.col("total") - fitted).alias("residual"),
        F.lit(fit.r2).alias("r2"),
    )


def _model_readings(spark, data_dir):
    return readings(spark, data_dir).filter(F.col("tempi").isNotNull())


FORMULA_TERMS = [("hour",), ("unit",), ("day_week",), ("fog",), ("conds",)]
FORMULA_NUMERIC = ["precipi", "tempi", "pressurei"]


def _formula_fit(df: DataFrame, response: str):
    return grouped_ols(df, "unit", [], [t for t in FORMULA_TERMS if t != ("unit",)], FORMULA_NUMERIC, response)


def ridership_formula_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of hourly entries on weather, hour, unit, weekday, fog and conditions,
    raw ('linear') and with a quarter-power response, with fit statistics."""
    df = _model_readings(spark, data_dir).withColumns({
        "linear": F.col("entries_hourly"), "quarter_power": F.pow(F.col("entries_hourly") + 1, 0.25)})
    rows = []
    for model in ("linear", "quarter_power"):
        stats = _formula_fit(df, model).statistics()
        rows.append((model, stats["n"], stats["p"], stats["r2"], stats["adj_r2"], stats["mse"], stats["rmse"]))
    return spark.createDataFrame(rows, "model string, n long, p long, r2 double, adj_r2 double, mse double, rmse double")


def ridership_residual_diagnostics(spark: SparkSession, data_dir: str, width: float = 200.0) -> DataFrame:
    """Histogram (bin width 200) and skewness of the linear ridership model's residuals."""
    df = _model_readings(spark, data_dir)
    res = checkpoint(_formula_fit(df, "entries_hourly").residuals(df))
    skewness = res.agg(F.skewness("residual")).first()[0]
    return histogram(res, "residual", width).withColumn("skewness", F.lit(float(skewness)))


def ridership_nested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four nested least-squares models from unit only to unit, hour and weekday
    interactions with weather; r2 never decreases along the sequence.

    All four use the same readings: those with every weather number of the last one."""
    df = _model_readings(spark, data_dir).dropna(subset=["precipi", "pressurei", "tempi"]).withColumn(
        "hour_label", hour_label(F.col("datetime"))).cache()
    # Terms of each unit, terms that all units share, and numbers.
    specs = [
        ("m1", [], [], []),
        ("m2", [], [("hour_label",)], []),
        ("m3", [], [("hour_label",), ("day_week",)], []),
        ("m4", [("hour_label",), ("day_week",)], [("hour_label", "day_week")], ["precipi", "pressurei", "tempi"]),
    ]
    rows = []
    for name, own, shared, numeric in specs:
        stats = grouped_ols(df, "unit", own, shared, numeric, "entries_hourly").statistics()
        rows.append((name, stats["n"], stats["p"], stats["r2"], stats["adj_r2"], stats["rmse"]))
    return spark.createDataFrame(rows, "model string, n long, p long, r2 double, adj_r2 double, rmse double")


# ---------------------------------------------------------------- forecast

def ridership_week_forecast(spark: SparkSession, data_dir: str, days: int = 7, enough: int = 3) -> DataFrame:
    """Forecast each unit's entries in the last week from the weeks before, next to the unit's median.

    The forecast is the median of the unit's earlier readings at the same hour, on
    working days or weekends alike.  With fewer than ``enough`` of them, it is the
    median at that hour on any day, and for an hour not seen before the unit's
    median.  Units without earlier readings get the median of all.  The mean
    absolute errors of both are written as a table.
    """
    seen = checkpoint(readings(spark, data_dir).select(
        "unit", "datetime", "entries_hourly", F.to_date("datetime").alias("date"), F.hour("datetime").alias("at"),
        F.dayofweek("datetime").isin(1, 7).alias("weekend")))
    last = seen.agg(F.max("date")).first()[0]
    tested = F.col("date") > F.date_sub(F.lit(last), days)
    earlier = seen.where(~tested)
    overall = exact_quantiles(earlier, [], "entries_hourly", {"median": 0.5}).first()
    due = seen.where(tested if overall else F.lit(False)).groupBy("unit", "datetime", "at", "weekend").agg(
        F.avg("entries_hourly").alias("entries"))
    for name, keys in {"alike": ["unit", "at", "weekend"], "hourly": ["unit", "at"], "usual": ["unit"]}.items():
        known = exact_quantiles(earlier, keys, "entries_hourly", {name: 0.5})
        due = due.join(known.where(F.col("n") >= (enough if name == "alike" else 1)).drop("n"), keys, "left")
    baseline = F.coalesce("usual", F.lit(overall.median if overall else None).cast("double"))
    path = write_table(due.select("unit", "datetime", "entries", F.coalesce("alike", "hourly", baseline).alias("predicted"),
                                  baseline.alias("baseline")),
                       output_path(spark, "ridership_week_forecast", "forecast", data_dir))
    forecast = spark.read.parquet(path)
    write_table(forecast.agg(*(F.avg(F.abs(F.col("entries") - F.col(c))).alias(f"{c}_error") for c in ("predicted", "baseline"))),
                output_path(spark, "ridership_week_forecast", "mean_absolute_errors", data_dir))
    return forecast


RIDERSHIP_WEEK_FORECAST_SQL = "WITH " + READINGS_SQL + """,
seen AS (
  SELECT unit, datetime, entries_hourly, hour(datetime) AS h, isodow(datetime) > 5 AS weekend,
         CAST(datetime AS DATE) > max(CAST(datetime AS DATE)) OVER () - 7 AS tested
  FROM readings
),
earlier AS (SELECT * FROM seen WHERE NOT tested),
alike AS (SELECT unit, h, weekend, median(entries_hourly) AS m FROM earlier GROUP BY ALL HAVING count(*) >= 3),
hourly AS (SELECT unit, h, median(entries_hourly) AS m FROM earlier GROUP BY ALL),
usual AS (SELECT unit, median(entries_hourly) AS m FROM earlier GROUP BY ALL),
overall AS (SELECT median(entries_hourly) AS m FROM earlier HAVING count(*) > 0),
due AS (SELECT unit, datetime, h, weekend, avg(entries_hourly) AS entries FROM seen WHERE tested GROUP BY ALL)
SELECT unit, datetime, entries, coalesce(alike.m, hourly.m, usual.m, overall.m) AS predicted,
       coalesce(usual.m, overall.m) AS baseline
FROM due CROSS JOIN overall LEFT JOIN alike USING (unit, h, weekend) LEFT JOIN hourly USING (unit, h) LEFT JOIN usual USING (unit)"""
