"""Stock indicators for every symbol at once: moving averages, the weighted filter,
MACD, RSI and the combined indicator panel.

Bars are the price rows with exact repeats counted once; each symbol's bars
are ordered by date and t is the zero-based position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.timeseries import apply_filter, filter_weights, moving_average, positions, rsi
from quarry.session import checkpoint, output_path
from quarry.sources import read_table, write_table

KEY, TS = "symbol", "date"


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_table(spark, data_dir, "prices").distinct()
    b = positions(b, KEY, TS)
    return b.withColumn("__size", F.count(F.lit(1)).over(Window.partitionBy(KEY)))


def invalid_bar():
    o, h, lo, c = (F.col(k) for k in ("open", "high", "low", "close"))
    bad = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (h < F.greatest(o, c, lo)) | (lo > F.least(o, c))
    return F.coalesce(bad, F.lit(True))


def prices_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bars, quarantine invalid ones, drop repeats and write the table partitioned by symbol."""
    raw = read_table(spark, data_dir, "prices")
    write_table(raw.filter(invalid_bar()), output_path(spark, "prices_ingest", "quarantine", data_dir))
    clean = raw.filter(~invalid_bar()).distinct()
    path = write_table(clean, output_path(spark, "prices_ingest", "prices", data_dir), partition_by=[KEY])
    return spark.read.parquet(path).select(*raw.columns)


PRICES_INGEST_SQL = """
SELECT DISTINCT * FROM prices
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
  AND high >= greatest(open, close, low) AND low <= least(open, close)"""


def price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple moving averages of the close over the last 20 and 100 bars."""
    b = bars(spark, data_dir)
    return b.select(KEY, TS, "close", moving_average("close", KEY, TS, 20).alias("ma_20"),
                    moving_average("close", KEY, TS, 100).alias("ma_100"))


BARS_SQL = """bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS t,
         count(*) OVER (PARTITION BY symbol) AS size
  FROM (SELECT DISTINCT * FROM prices)
)"""

PRICE_MOVING_AVERAGES_SQL = "WITH " + BARS_SQL + """
SELECT symbol, date, close,
       CASE WHEN t >= 19 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
       CASE WHEN t >= 99 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS ma_100
FROM bars"""


def filter_sql(src: str, x: str, n: int, name: str) -> str:
    """SQL of the finite filter with its back-fill rule over ``src`` (needs t and size)."""
    terms = " + ".join(f"{w!r} * lag({x}, {j}) OVER (PARTITION BY symbol ORDER BY date)"
                       for j, w in enumerate(filter_weights(n)))
    return f"""(SELECT *, CASE WHEN size <= {n} THEN NULL WHEN t < {n} THEN max(CASE WHEN t = {n} THEN f_raw END) OVER (PARTITION BY symbol)
          ELSE f_raw END AS {name}
   FROM (SELECT *, CASE WHEN t >= {n - 1} THEN {terms} END AS f_raw FROM {src}))"""


def _ema(spark, data_dir):
    b = bars(spark, data_dir)
    b = apply_filter(b, "close", KEY, TS, 12, "ema_12")
    return apply_filter(b, "close", KEY, TS, 26, "ema_26")


def price_exp_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted finite filter of the close over 12 and 26 bars (oldest bar weighs most)."""
    return _ema(spark, data_dir).select(KEY, TS, "close", "ema_12", "ema_26")


PRICE_EXP_MOVING_AVERAGE_SQL = "WITH " + BARS_SQL + ",\ne12 AS " + filter_sql("bars", "close", 12, "ema_12").replace(
    "f_raw", "f12") + ",\ne26 AS " + filter_sql("e12", "close", 26, "ema_26").replace("f_raw", "f26") + """
SELECT symbol, date, close, ema_12, ema_26 FROM e26"""


def _macd(spark, data_dir):
    b = _ema(spark, data_dir).withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    b = apply_filter(b, "macd", KEY, TS, 9, "signal")
    # Any part null makes the dependent values null.
    b = b.withColumn("signal", F.when(F.col("macd").isNotNull(), F.col("signal")))
    return b.withColumn("hist", F.col("macd") - F.col("signal"))


def price_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line (fast 12 − slow 26), its 9-bar signal and the histogram."""
    return _macd(spark, data_dir).select(KEY, TS, "macd", "signal", "hist")


PRICE_MACD_SQL = "WITH " + BARS_SQL + ",\ne12 AS " + filter_sql("bars", "close", 12, "ema_12").replace(
    "f_raw", "f12") + ",\ne26 AS " + filter_sql("e12", "close", 26, "ema_26").replace("f_raw", "f26") + """,
m AS (SELECT *, ema_12 - ema_26 AS macd FROM e26),
s AS """ + filter_sql("m", "macd", 9, "signal_raw").replace("f_raw", "f9") + """
SELECT symbol, date, macd, CASE WHEN macd IS NOT NULL THEN signal_raw END AS signal,
       macd - CASE WHEN macd IS NOT NULL THEN signal_raw END AS hist FROM s"""


def price_rsi(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """Relative strength index (n = 14) per symbol with the seed rule described above."""
    b = read_table(spark, data_dir, "prices").distinct()
    return rsi(b, KEY, TS, "close", n)


def indicators(spark: SparkSession, data_dir: str, close_col: str = "close") -> DataFrame:
    """All bars with both moving averages, MACD, RSI and its zone."""
    b = _macd(spark, data_dir).withColumn("ma_20", moving_average(close_col, KEY, TS, 20)) \
        .withColumn("ma_100", moving_average(close_col, KEY, TS, 100))
    zone = F.when(F.col("rsi").isNull(), F.lit(None)).when(F.col("rsi") >= 70, "overbought") \
        .when(F.col("rsi") <= 30, "oversold").otherwise("neutral")
    return b.join(price_rsi(spark, data_dir), [KEY, TS], "left").withColumn("zone", zone)


def price_signal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trading signal: crossings of MACD over its signal line and of the short over
    the long moving average, and entries into the overbought and oversold zones.

    A bar is compared with the symbol's bar before it; a null on either gives no event,
    nor do the first 99 bars of a symbol.
    """
    before = Window.partitionBy(KEY).orderBy(TS)
    b = indicators(spark, data_dir).filter(F.col("t") >= 99).select(
        KEY, TS, "close", "zone", F.round(F.col("macd") - F.col("signal"), 6).alias("macd_gap"),
        F.round(F.col("ma_20") - F.col("ma_100"), 6).alias("ma_gap"))
    b = b.select("*", *[F.lag(c).over(before).alias(f"last_{c}") for c in ("zone", "macd_gap", "ma_gap")])
    events = []
    for line in ("macd", "ma"):
        now, last = F.col(f"{line}_gap") > 0, F.col(f"last_{line}_gap") > 0
        events += [F.when(now & ~last, f"{line}_up"), F.when(~now & last, f"{line}_down")]
    entered = F.col("zone").isin("overbought", "oversold") & (F.col("zone") != F.col("last_zone"))
    events.append(F.when(entered, F.col("zone")))
    return b.select(KEY, TS, F.explode(F.array_compact(F.array(*events))).alias("event"), "close")


def price_signal_returns(spark: SparkSession, data_dir: str, bars: int = 20) -> DataFrame:
    """Mean return over the 20 bars after each kind of trading signal, beside that of all bars."""
    later = F.lead("close", bars).over(Window.partitionBy(KEY).orderBy(TS))
    after = checkpoint(indicators(spark, data_dir).filter(F.col("t") >= 99).select(
        KEY, TS, F.when(F.col("close") > 0, later / F.col("close") - 1).alias("gain")).where("gain is not null"))
    overall = after.agg(F.avg("gain")).first()[0]
    return price_signal_events(spark, data_dir).join(after, [KEY, TS]).groupBy("event").agg(
        F.count(F.lit(1)).alias("signals"), F.avg("gain").alias("mean_return"),
        F.avg((F.col("gain") > 0).cast("double")).alias("rising"), F.lit(overall).cast("double").alias("all_bars_return"),
        (F.avg("gain") - F.lit(overall)).alias("excess"))


def price_indicator_panel(spark: SparkSession, data_dir: str, open_col: str = "open",
                          close_col: str = "close") -> DataFrame:
    """Candle direction, MA 20/100, MACD, RSI and its zone per bar, without the first 99
    bars of each symbol; written with one folder per symbol."""
    panel = indicators(spark, data_dir, close_col).filter(F.col("t") >= 99)
    out = panel.select(
        KEY, TS, F.col(open_col).alias("open"), "high", "low", F.col(close_col).alias("close"), "volume",
        F.when(F.col(close_col) >= F.col(open_col), "up").otherwise("down").alias("direction"),
        "ma_20", "ma_100", "macd", "signal", "hist", "rsi", "zone")
    path = write_table(out, output_path(spark, "price_indicator_panel", "panel", data_dir), partition_by=[KEY])
    return spark.read.parquet(path).select(*out.columns)
