"""Crime incidents: ingest, calendar/address/position features, category encodings,
splits, location clusters, neighbour features and category models.

Clean incidents drop the placeholder position (y = 90), normalise the
address (trimmed, single spaces, upper case) and count exact repeats once.
Labelled rows have a category; the others are to be classified.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import date_parts, shifted_cycles
from quarry.functions.geometry import LANDMARKS, distance, rotations
from quarry.functions.hashing import md5_key
from quarry.functions.text import address_features, normalise_address
from quarry.operators.frames import join_null_safe, melt
from quarry.operators.ranking import global_row_number, group_row_number
from quarry.operators.projection_neighbours import nearest
from quarry.session import checkpoint, is_written, output_path
from quarry.sources import read_table, write_table

PLACEHOLDER_Y = 90.0
# Categories too rare to count as common classes.
RARE_CATEGORIES = ["FAMILY OFFENSES", "BAD CHECKS", "BRIBERY", "EXTORTION", "SEX OFFENSES NON FORCIBLE",
                   "GAMBLING", "PORNOGRAPHY/OBSCENE MAT", "TREA"]


def clean_incidents(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("y") != PLACEHOLDER_Y).withColumn("address", normalise_address("address")).distinct()


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_incidents(read_table(spark, data_dir, "incidents"))


def labelled(spark, data_dir) -> DataFrame:
    return incidents(spark, data_dir).filter(F.col("category").isNotNull())


CLEAN_SQL = """clean AS (
  SELECT DISTINCT incident_id, dates, category, descript, day_of_week, pd_district, resolution,
         upper(trim(regexp_replace(address, '\\s+', ' ', 'g'))) AS address, x, y
  FROM incidents WHERE y <> 90
),
lab AS (SELECT * FROM clean WHERE category IS NOT NULL)"""


def incidents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine placeholder positions, normalise addresses, drop repeats, and write
    the labelled and unlabelled tables."""
    raw = read_table(spark, data_dir, "incidents")
    write_table(raw.filter(F.col("y") == PLACEHOLDER_Y), output_path(spark, "incidents_ingest", "quarantine", data_dir))
    clean = clean_incidents(raw).withColumn("labelled", F.col("category").isNotNull())
    path = write_table(clean, output_path(spark, "incidents_ingest", "incidents", data_dir), partition_by=["labelled"])
    return spark.read.parquet(path).select(*raw.columns, F.col("labelled").cast("boolean").alias("labelled"))


INCIDENTS_INGEST_SQL = "WITH " + CLEAN_SQL + "\nSELECT *, category IS NOT NULL AS labelled FROM clean"


def incident_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and shifted cycles of every incident row's timestamp."""
    raw = read_table(spark, data_dir, "incidents")
    parts = date_parts(F.col("dates"))
    cyc = shifted_cycles(parts)
    cols = [parts[k].cast("int").alias(k) for k in
            ["year", "month", "day", "week", "weekday", "day_of_year", "hour", "minute"]]
    return raw.select("incident_id", "dates", *cols, parts["epoch_s"].cast("long").alias("epoch_s"),
                      *[cyc[k].cast("int").alias(k) for k in ["minute_s", "hour_s", "week_s", "month_s"]])


INCIDENT_DATE_FEATURES_SQL = """
SELECT incident_id, dates, CAST(year(dates) AS INTEGER) AS year, CAST(month(dates) AS INTEGER) AS month,
       CAST(day(dates) AS INTEGER) AS day, CAST(weekofyear(dates) AS INTEGER) AS week,
       CAST(isodow(dates) - 1 AS INTEGER) AS weekday, CAST(dayofyear(dates) AS INTEGER) AS day_of_year,
       CAST(hour(dates) AS INTEGER) AS hour, CAST(minute(dates) AS INTEGER) AS minute,
       CAST(epoch(dates) AS BIGINT) AS epoch_s,
       CAST((minute(dates) - 30 + 60) % 60 AS INTEGER) AS minute_s, CAST((hour(dates) - 6 + 24) % 12 AS INTEGER) AS hour_s,
       CAST(((weekofyear(dates) - 26) % 52 + 52) % 52 AS INTEGER) AS week_s,
       CAST((month(dates) - 6 + 12) % 12 AS INTEGER) AS month_s
FROM incidents"""


def incident_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text features of each distinct normalised address, with its row count."""
    raw = read_table(spark, data_dir, "incidents").select(normalise_address("address").alias("address"))
    counts = raw.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
    feats = address_features(F.col("address"))
    return counts.select("address", *[v.alias(k) for k, v in feats.items()], "rows")


INCIDENT_ADDRESS_FEATURES_SQL = """
WITH a AS (SELECT upper(trim(regexp_replace(address, '\\s+', ' ', 'g'))) AS address FROM incidents)
SELECT address, contains(address, 'BLOCK') AS has_block, right(address, 2) AS suffix,
       regexp_matches(address, '[0-9]') AS has_digit, contains(address, '/') AS is_intersection, count(*) AS rows
FROM a WHERE address IS NOT NULL GROUP BY address"""


def _positions(spark, data_dir):
    return read_table(spark, data_dir, "incidents").filter(F.col("y") != PLACEHOLDER_Y).select("x", "y").distinct()


def incident_rotated_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotated coordinates at 30°, 45° and 60° and the radius of each distinct position."""
    rot = rotations(F.col("x"), F.col("y"))
    return _positions(spark, data_dir).select("x", "y", *[v.alias(k) for k, v in rot.items()])


INCIDENT_ROTATED_COORDINATES_SQL = """
SELECT x, y, 0.866 * x + 0.5 * y AS rot30_x, 0.866 * y - 0.5 * x AS rot30_y,
       0.707 * x + 0.707 * y AS rot45_x, 0.707 * y - 0.707 * x AS rot45_y,
       0.5 * x + 0.866 * y AS rot60_x, 0.5 * y - 0.866 * x AS rot60_y, sqrt(x * x + y * y) AS radius
FROM (SELECT DISTINCT x, y FROM incidents WHERE y <> 90)"""


def incident_landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each distinct position to the three reference points, and the nearest."""
    x, y = F.col("x"), F.col("y")
    d = {f"d_{n}": distance(x, y, px, py) for n, px, py in LANDMARKS}
    pos = _positions(spark, data_dir).select("x", "y", *[v.alias(k) for k, v in d.items()])
    names = [n for n, _, _ in LANDMARKS]
    nearest = F.lit(names[-1])
    # Earlier names win ties: test them last-to-first so the earliest overrides.
    best = F.least(*[F.col(f"d_{n}") for n in names])
    expr = None
    for n in names:
        expr = F.when(F.col(f"d_{n}") == best, F.lit(n)) if expr is None else expr.when(F.col(f"d_{n}") == best, F.lit(n))
    return pos.withColumn("nearest", expr.otherwise(nearest))


INCIDENT_LANDMARK_DISTANCES_SQL = """
WITH p AS (SELECT DISTINCT x, y FROM incidents WHERE y <> 90),
d AS (SELECT x, y, sqrt((x + 123.25) ** 2 + (y - 38.52) ** 2) AS d_north,
             sqrt((x + 123.25) ** 2 + (y - 38.475) ** 2) AS d_centre,
             sqrt((x + 123.33) ** 2 + (y - 38.42) ** 2) AS d_port FROM p)
SELECT *, CASE WHEN d_north <= d_centre AND d_north <= d_port THEN 'north'
               WHEN d_centre <= d_port THEN 'centre' ELSE 'port' END AS nearest FROM d"""


def _category_list(df: DataFrame) -> list[str]:
    """The distinct categories: a label set, small by nature."""
    return sorted(r[0] for r in df.select("category").distinct().collect())


def address_target_encoding(spark: SparkSession, data_dir: str, min_samples: float = 100,
                            smoothing: float = 10) -> DataFrame:
    """Sigmoid-smoothed category rate per address:
    ``prior·(1 − w) + mean·w`` with ``w = 1/(1 + exp(−(n − min_samples)/smoothing))``."""
    lab = labelled(spark, data_dir).select("address", "category").cache()
    cats = _category_list(lab)
    cells = lab.groupBy("address", "category").agg(F.count(F.lit(1)).alias("__c"))
    per_addr = lab.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    prior = lab.groupBy("category").agg(F.count(F.lit(1)).alias("__pc")).withColumn(
        "prior", F.col("__pc") / F.sum("__pc").over(Window.partitionBy(F.lit(1))))  # one row per category
    grid = per_addr.withColumn("category", F.explode(F.array(*[F.lit(c) for c in cats])))
    g = join_null_safe(grid, cells, ["address", "category"], "left").join(F.broadcast(prior.select("category", "prior")), "category")
    w = 1 / (1 + F.exp(-(F.col("n") - min_samples) / smoothing))
    mean = F.coalesce(F.col("__c"), F.lit(0)) / F.col("n")
    return g.select("address", "category", "n", (F.col("prior") * (1 - w) + mean * w).alias("value"))


ADDRESS_TARGET_ENCODING_SQL = "WITH " + CLEAN_SQL + """,
addr AS (SELECT address, count(*) AS n FROM lab GROUP BY address),
cats AS (SELECT category, count(*) / (SELECT count(*) FROM lab) AS prior FROM lab GROUP BY category),
cells AS (SELECT address, category, count(*) AS c FROM lab GROUP BY 1, 2)
SELECT a.address, k.category, a.n,
       k.prior * (1 - 1 / (1 + exp(-(a.n - 100) / 10))) + coalesce(c.c, 0) / a.n * (1 / (1 + exp(-(a.n - 100) / 10))) AS value
FROM addr a CROSS JOIN cats k LEFT JOIN cells c ON c.address IS NOT DISTINCT FROM a.address AND c.category = k.category"""


def address_log_ratio_encoding(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """``ln(count / max(5, total)) − ln(1/C)`` for address–category cells seen at least
    five times; C counts the common (non-rare) categories present."""
    lab = labelled(spark, data_dir).select("address", "category").cache()
    n_common = lab.filter(~F.col("category").isin(RARE_CATEGORIES)).select("category").distinct().count()
    cells = lab.groupBy("address", "category").agg(F.count(F.lit(1)).alias("count"))
    totals = lab.groupBy("address").agg(F.count(F.lit(1)).alias("total"))
    kept = cells.filter(F.col("count") >= min_count)
    out = join_null_safe(kept, totals, ["address"])
    value = F.log(F.col("count") / F.greatest(F.lit(min_count), F.col("total"))) - F.lit(math.log(1.0 / n_common))
    return out.select("address", "category", "count", "total", value.alias("value"))


ADDRESS_LOG_RATIO_ENCODING_SQL = "WITH " + CLEAN_SQL + """,
c AS (SELECT count(DISTINCT category) AS c FROM lab WHERE category NOT IN (""" + ", ".join(
    f"'{c}'" for c in RARE_CATEGORIES) + """)),
cells AS (SELECT address, category, count(*) AS count FROM lab GROUP BY 1, 2),
tot AS (SELECT address, count(*) AS total FROM lab GROUP BY 1)
SELECT cells.address, category, count, total, ln(count / greatest(5, total)) - ln(1.0 / c.c) AS value
FROM cells JOIN tot ON tot.address IS NOT DISTINCT FROM cells.address, c WHERE count >= 5"""

LEVEL_COLUMNS = ["category", "descript", "day_of_week", "pd_district", "resolution"]


def incident_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per level of each categorical column (null is a level), and distinct levels per column."""
    long = melt(read_table(spark, data_dir, "incidents"), [], LEVEL_COLUMNS, "column_name", "value", cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    distinct = counts.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    return counts.join(distinct, "column_name")


INCIDENT_LEVEL_COUNTS_SQL = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM incidents" for c in LEVEL_COLUMNS) + """),
c AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY 1, 2)
SELECT column_name, value, rows, count(value) OVER (PARTITION BY column_name) AS distinct_values FROM c"""

CODE_COLUMNS = ["category", "pd_district", "day_of_week", "resolution", "address"]


def incident_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based codes of the distinct non-null values of each categorical column, in
    byte order.  Ranked with range partitions, so the many-valued address column is
    not numbered in one task."""
    long = melt(incidents(spark, data_dir), [], CODE_COLUMNS, "column_name", "value", cast="string")
    levels = long.filter(F.col("value").isNotNull()).distinct()
    ranked = group_row_number(levels, ["column_name"], ["value"], "__k")
    return ranked.select("column_name", "value", (F.col("__k") - 1).cast("int").alias("code"))


INCIDENT_LABEL_CODES_SQL = "WITH " + CLEAN_SQL + ",\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM clean WHERE {c} IS NOT NULL" for c in CODE_COLUMNS) + """)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY encode(value)) - 1 AS INTEGER) AS code
FROM long"""


def split_pairs(lab: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """(incident_id, category, split): within each category, pairs in MD5 order; the first
    round(0.2·n) are 'test'.  Category ranks use range partitions, so a category
    holding most rows is still spread over many tasks."""
    pairs = lab.select("incident_id", "category").distinct().withColumn(
        "__h", md5_key(f"{seed}:", F.col("incident_id"), ":", F.col("category")))
    ranked = group_row_number(pairs, ["category"], ["__h", "incident_id"], "__r", size_name="__n")
    return ranked.select("incident_id", "category", F.when(
        F.col("__r") <= F.floor(F.col("__n") * test_share + 0.5), "test").otherwise("train").alias("split"))


def incident_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of labelled (incident_id, category) pairs within each category."""
    return split_pairs(labelled(spark, data_dir))


SPLIT_SQL = """pairs AS (
  SELECT DISTINCT incident_id, category FROM lab
),
split AS (
  SELECT incident_id, category,
         CASE WHEN row_number() OVER (PARTITION BY category ORDER BY md5('42:' || incident_id || ':' || category))
                   <= floor(count(*) OVER (PARTITION BY category) * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM pairs
)"""

INCIDENT_STRATIFIED_SPLIT_SQL = "WITH " + CLEAN_SQL + ",\n" + SPLIT_SQL + "\nSELECT * FROM split"


def incident_position_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 100) -> DataFrame:
    """Exactly n (incident_id, category) positions drawn without replacement by MD5 order."""
    cands = incidents(spark, data_dir).groupBy("incident_id", "category").agg(
        F.min(F.struct("x", "y")).alias("__p")).select("incident_id", "category", "__p.x", "__p.y")
    cands = cands.withColumn("__h", md5_key(f"{seed}:", F.col("incident_id"), ":", F.coalesce(F.col("category"), F.lit(""))))
    ranked = global_row_number(cands, ["__h", "incident_id", "category"], "__r")
    return ranked.filter(F.col("__r") <= n).select("incident_id", "category", "x", "y")


INCIDENT_POSITION_SAMPLE_SQL = "WITH " + CLEAN_SQL + """,
c AS (SELECT incident_id, category, arg_min(x, (x, y)) AS x, arg_min(y, (x, y)) AS y FROM clean GROUP BY 1, 2)
SELECT incident_id, category, x, y FROM c
ORDER BY md5('100:' || incident_id || ':' || coalesce(category, '')) LIMIT 10000"""


def district_prior_log_loss(spark: SparkSession, data_dir: str, eps: float = 1e-15) -> DataFrame:
    """Test log loss of p(category | district) from training shares (a district with no
    training rows uses the overall shares); the yardstick for incident classifiers."""
    lab = labelled(spark, data_dir)
    keyed = lab.select("pd_district", "category", md5_key("42:", F.col("incident_id"), ":", F.col("category")).alias("__h"))
    ranked = group_row_number(keyed, ["category"], ["__h", F.col("pd_district").asc_nulls_first()], "__r", size_name="__n")
    rows = ranked.select("pd_district", "category", F.when(
        F.col("__r") <= F.floor(F.col("__n") * 0.2 + 0.5), "test").otherwise("train").alias("split")).cache()
    train = rows.filter(F.col("split") == "train")
    cell = train.groupBy("pd_district", "category").agg(F.count(F.lit(1)).alias("__c"))
    dist = train.groupBy("pd_district").agg(F.count(F.lit(1)).alias("__d"))
    overall = train.groupBy("category").agg(F.count(F.lit(1)).alias("__o"))
    n_train = train.count()
    test = rows.filter(F.col("split") == "test")
    t = join_null_safe(test, cell, ["pd_district", "category"], "left")
    t = join_null_safe(t, dist, ["pd_district"], "left").join(overall, "category", "left")
    p = F.when(F.col("__d").isNull(), F.coalesce(F.col("__o"), F.lit(0)) / F.lit(n_train)).otherwise(
        F.coalesce(F.col("__c"), F.lit(0)) / F.col("__d"))
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return t.agg(F.lit(n_train).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
                 F.avg(-F.log(clipped)).alias("log_loss"))


DISTRICT_PRIOR_LOG_LOSS_SQL = "WITH " + CLEAN_SQL + """,
rows AS (
  SELECT pd_district, category,
         CASE WHEN row_number() OVER (PARTITION BY category ORDER BY md5('42:' || incident_id || ':' || category),
                                      pd_district NULLS FIRST)
                   <= floor(count(*) OVER (PARTITION BY category) * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM lab
),
tr AS (SELECT * FROM rows WHERE split = 'train'),
cell AS (SELECT pd_district, category, count(*) AS c FROM tr GROUP BY 1, 2),
dist AS (SELECT pd_district, count(*) AS d FROM tr GROUP BY 1),
ov AS (SELECT category, count(*) AS o FROM tr GROUP BY 1),
te AS (
  SELECT CASE WHEN dist.d IS NULL THEN coalesce(ov.o, 0) / (SELECT count(*) FROM tr)
              ELSE coalesce(cell.c, 0) / dist.d END AS p
  FROM rows r
  LEFT JOIN cell ON cell.pd_district IS NOT DISTINCT FROM r.pd_district AND cell.category = r.category
  LEFT JOIN dist ON dist.pd_district IS NOT DISTINCT FROM r.pd_district
  LEFT JOIN ov ON ov.category = r.category
  WHERE r.split = 'test'
)
SELECT (SELECT count(*) FROM tr) AS train_rows, count(*) AS test_rows,
       avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss FROM te"""


# ---------------------------------------------------------------- neighbours

def neighbours(spark, data_dir, k: int = 20):
    """(queries, neighbours): distinct unlabelled (incident_id, x, y), and per query
    position its k nearest labelled rows ordered by distance, incident_id, category."""
    from quarry.operators.neighbours import knn_positions
    clean = incidents(spark, data_dir)
    queries = clean.filter(F.col("category").isNull()).select("incident_id", "x", "y").distinct()
    # The neighbour table is written once per input and reused by both neighbour jobs.
    path = output_path(spark, "incident_neighbours", f"k{k}", data_dir)
    if not is_written(spark, path):
        lab = clean.filter(F.col("category").isNotNull()).select("incident_id", "category", "x", "y")
        write_table(knn_positions(queries, lab, k, ["incident_id", "category"]), path)
    return queries, spark.read.parquet(path)


def incident_neighbour_shares(spark: SparkSession, data_dir: str, ks=(5, 20)) -> DataFrame:
    """Category shares among the 5 and 20 nearest labelled incidents of each unlabelled
    incident, with the length of the leading run of the first neighbour's category."""
    queries, nb = neighbours(spark, data_dir, max(ks))
    pos = ["x", "y"]
    first = nb.filter(F.col("rank") == 1).select(*pos, F.col("category").alias("__first"))
    runs = nb.join(first, pos).groupBy(*pos).agg(
        F.min(F.when(F.col("category") != F.col("__first"), F.col("rank"))).alias("__break"),
        F.count(F.lit(1)).alias("__avail"))
    lead = runs.select(*pos, F.coalesce(F.col("__break") - 1, F.col("__avail")).cast("int").alias("lead_run"))
    per_k = nb.withColumn("k", F.explode(F.array(*[F.lit(v) for v in ks]))).filter(F.col("rank") <= F.col("k"))
    shares = per_k.groupBy(*pos, "k", "category").agg(F.count(F.lit(1)).alias("__c")).join(
        per_k.groupBy(*pos, "k").agg(F.count(F.lit(1)).alias("__m")), [*pos, "k"])
    shares = shares.select(*pos, F.col("k").cast("int").alias("k"), "category",
                           (F.col("__c") / F.col("__m")).alias("share")).join(lead, pos)
    return queries.join(shares, pos).select("incident_id", "x", "y", "k", "category", "share", "lead_run")


def incident_neighbour_distances(spark: SparkSession, data_dir: str, k: int = 20, eps: float = 1e-6,
                                 missing: float = 999.0) -> DataFrame:
    """Per unlabelled incident and category: nearest distance among the 20 nearest labelled
    incidents, that distance relative to the first, and the category's mean distance."""
    queries, nb = neighbours(spark, data_dir, k)
    cats = _category_list(labelled(spark, data_dir))
    pos = ["x", "y"]
    first = nb.filter(F.col("rank") == 1).select(*pos, F.col("distance").alias("__d1"))
    per = nb.groupBy(*pos, "category").agg(F.min("distance").alias("__near"), F.sum("distance").alias("__sum"),
                                          F.count(F.lit(1)).alias("__cnt"))
    grid = first.withColumn("category", F.explode(F.array(*[F.lit(c) for c in cats])))
    g = grid.join(per, [*pos, "category"], "left")
    has = F.col("__near").isNotNull()
    out = g.select(
        *pos, "category", F.when(has, F.col("__near")).otherwise(F.lit(missing)).alias("nearest"),
        F.when(has, F.col("__near") / (F.col("__d1") + eps)).otherwise(F.lit(missing)).alias("relative"),
        F.when(has, F.col("__sum") / (F.col("__cnt") + eps)).otherwise(F.lit(missing)).alias("mean_within"))
    return queries.join(out, pos).select("incident_id", "x", "y", "category", "nearest", "relative", "mean_within")


_NEIGHBOURS_SQL = """q AS (SELECT DISTINCT incident_id, x, y FROM clean WHERE category IS NULL),
qp AS (SELECT DISTINCT x, y FROM q),
nb AS (
  SELECT * FROM (
    SELECT qp.x, qp.y, l.incident_id, l.category, sqrt((l.x - qp.x) ** 2 + (l.y - qp.y) ** 2) AS d,
           row_number() OVER (PARTITION BY qp.x, qp.y ORDER BY sqrt((l.x - qp.x) ** 2 + (l.y - qp.y) ** 2), l.incident_id, l.category) AS rank
    FROM qp, lab l
  ) WHERE rank <= 20
)"""

INCIDENT_NEIGHBOUR_SHARES_SQL = "WITH " + CLEAN_SQL + ",\n" + _NEIGHBOURS_SQL + """,
ks AS (SELECT * FROM (VALUES (5), (20)) t(k)),
sh AS (SELECT nb.x, nb.y, ks.k, category, count(*) / least(ks.k, (SELECT count(*) FROM lab)) AS share
       FROM nb, ks WHERE rank <= ks.k GROUP BY 1, 2, 3, 4),
f AS (SELECT x, y, category AS c1 FROM nb WHERE rank = 1),
lr AS (SELECT nb.x, nb.y, coalesce(min(CASE WHEN category <> c1 THEN rank END) - 1, count(*)) AS lead_run
       FROM nb JOIN f USING (x, y) GROUP BY 1, 2)
SELECT q.incident_id, q.x, q.y, CAST(sh.k AS INTEGER) AS k, sh.category, sh.share, CAST(lr.lead_run AS INTEGER) AS lead_run
FROM q JOIN sh USING (x, y) JOIN lr USING (x, y)"""

INCIDENT_NEIGHBOUR_DISTANCES_SQL = "WITH " + CLEAN_SQL + ",\n" + _NEIGHBOURS_SQL + """,
cats AS (SELECT DISTINCT category FROM lab),
f AS (SELECT x, y, d AS d1 FROM nb WHERE rank = 1),
per AS (SELECT x, y, category, min(d) AS near, sum(d) AS s, count(*) AS c FROM nb GROUP BY 1, 2, 3)
SELECT q.incident_id, q.x, q.y, cats.category,
       coalesce(per.near, 999.0) AS nearest,
       CASE WHEN per.near IS NULL THEN 999.0 ELSE per.near / (f.d1 + 1e-6) END AS relative,
       CASE WHEN per.near IS NULL THEN 999.0 ELSE per.s / (per.c + 1e-6) END AS mean_within
FROM q JOIN f USING (x, y) CROSS JOIN cats
LEFT JOIN per ON per.x = q.x AND per.y = q.y AND per.category = cats.category"""

def district_arrest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences and arrests of every police district, beside the arrests that its mix of
    offences would bring at the rates of the whole city.  A null district is one of its own."""
    offences = incidents(spark, data_dir).where("category is not null").select(
        "pd_district", "category", F.coalesce(F.upper(F.ltrim("resolution", F.lit(" \t\r\n"))).startswith("ARREST"),
                                              F.lit(False)).cast("long").alias("arrest"))
    cells = offences.groupBy("pd_district", "category").agg(F.count(F.lit(1)).alias("n"), F.sum("arrest").alias("arrests"))
    rates = cells.groupBy("category").agg((F.sum("arrests") / F.sum("n")).alias("rate"))
    return cells.join(rates, "category").groupBy("pd_district").agg(
        F.sum("n").alias("offences"), F.sum("arrests").alias("arrests"), (F.sum("arrests") / F.sum("n")).alias("arrest_rate"),
        F.sum(F.col("n") * F.col("rate")).alias("expected")).withColumn(
        "ratio", F.when(F.col("expected") > 0, F.col("arrests") / F.col("expected")))


DISTRICT_ARREST_REPORT_SQL = "WITH " + CLEAN_SQL + """,
offences AS (
  SELECT pd_district, category, coalesce(upper(ltrim(resolution)) LIKE 'ARREST%', false)::INT AS arrest
  FROM clean WHERE category IS NOT NULL
),
rates AS (SELECT category, avg(arrest) AS rate FROM offences GROUP BY category)
SELECT pd_district, count(*) AS offences, CAST(sum(arrest) AS BIGINT) AS arrests, avg(arrest) AS arrest_rate,
       sum(rate) AS expected, CASE WHEN sum(rate) > 0 THEN sum(arrest) / sum(rate) END AS ratio
FROM offences JOIN rates USING (category) GROUP BY pd_district"""


SIMILAR_BY = ["x", "y", "year", "month", "hour", "minute", "weekday"]


def incident_feature_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For each unlabelled incident the 20 most similar labelled ones over place and time,
    by Euclidean and by cosine distance of the standardised features."""
    keys = ["incident_id", "dates", "x", "y"]
    rows = incidents(spark, data_dir).withColumns({
        "year": F.year("dates"), "month": F.month("dates"), "hour": F.hour("dates"), "minute": F.minute("dates"),
        "weekday": F.weekday("dates")})
    labelled = rows.where("category is not null").select(*keys, "category", *SIMILAR_BY[2:]).distinct()
    moments = labelled.agg(*[f(c).alias(f"{n}_{c}") for c in SIMILAR_BY for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    features = F.array(*[(F.col(c) - F.lit(moments[f"m_{c}"])) / F.lit(moments[f"s_{c}"]) if moments[f"s_{c}"] else F.lit(0.0)
                         for c in SIMILAR_BY])

    def numbered(side: DataFrame, columns: list[str]) -> DataFrame:
        return checkpoint(side.select(F.monotonically_increasing_id().alias("id"), *columns, features.alias("features")))

    asked = numbered(rows.where("category is null").select(*keys, *SIMILAR_BY[2:]).distinct(), keys)
    known = numbered(labelled, ["incident_id", "category"])
    sides = [side.select("id", F.col("features").alias("x")) for side in (asked, known)]
    found = nearest(*sides, k).withColumn("metric", F.lit("euclidean")).unionByName(
        nearest(*sides, k, cosine=True).withColumn("metric", F.lit("cosine")))
    return (found.join(asked.select(F.col("id").alias("query"), *keys), "query")
            .join(known.select(F.col("id").alias("candidate"), F.col("incident_id").alias("neighbour_id"), "category"), "candidate")
            .select(*keys, "metric", "rank", "neighbour_id", "category", "distance"))


# ---------------------------------------------------------------- clusters and components

def location_centres(spark, data_dir, k: int = 12):
    from quarry.operators.clustering import fit_kmeans, lloyd_polish, weighted_points
    pts = weighted_points(incidents(spark, data_dir).select("x", "y"), ["x", "y"]).cache()
    centres, _, _ = fit_kmeans(pts, ["x", "y"], k)
    return lloyd_polish(pts, ["x", "y"], centres), pts


def incident_location_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Twelve k-means centres of clean incident positions (numbered by cx, then cy) with
    their sizes; the centres are written for scoring new incidents."""
    from quarry.operators.clustering import nearest_centre
    centres, pts = location_centres(spark, data_dir, k)
    cid, _, _ = nearest_centre(["x", "y"], centres)
    sizes = {r["c"]: r["n"] for r in pts.groupBy(cid.alias("c")).agg(F.sum("weight").alias("n")).collect()}
    rows = [(i, cx, cy, int(sizes.get(i, 0))) for i, (cx, cy) in enumerate(centres)]
    out = spark.createDataFrame(rows, "cluster_id int, cx double, cy double, size long")
    write_table(out, output_path(spark, "incident_location_clusters", "centres", data_dir))
    return out


def incident_cluster_distances(spark: SparkSession, data_dir: str, centres: list[tuple] | None = None) -> DataFrame:
    """Distance from each distinct clean position to every centre and which is nearest
    (ties to the lower cluster id).  Centres default to those of the location clusters."""
    from quarry.operators.clustering import nearest_centre
    if centres is None:
        # The centres written by incident_location_clusters for this input, if any.
        path = output_path(spark, "incident_location_clusters", "centres", data_dir)
        if is_written(spark, path):
            centres = [(r.cx, r.cy) for r in spark.read.parquet(path).orderBy("cluster_id").collect()]
        else:
            centres, _ = location_centres(spark, data_dir)
    pos = incidents(spark, data_dir).select("x", "y").distinct()
    cid, _, dists = nearest_centre(["x", "y"], centres)
    arr = F.array(*[F.struct(F.lit(i).alias("cluster_id"), d.alias("distance")) for i, d in enumerate(dists)])
    return pos.select("x", "y", cid.alias("__n"), F.explode(arr).alias("__c")).select(
        "x", "y", F.col("__c.cluster_id").cast("int").alias("cluster_id"), F.col("__c.distance").alias("distance"),
        (F.col("__c.cluster_id") == F.col("__n")).alias("nearest"))


def incident_kmeans_sweep(spark: SparkSession, data_dir: str, ks=range(2, 14)) -> DataFrame:
    """k-means for k = 2…13 on clean incident positions: within-cluster sum of squares,
    silhouette (squared distances, weighted by repeats) and the k with the best silhouette."""
    from quarry.operators.clustering import fit_kmeans, silhouette, weighted_points
    pts = weighted_points(incidents(spark, data_dir).select("x", "y"), ["x", "y"]).cache()
    from quarry.operators.parallel import parallel_map

    def one(k):
        centres, cost, data = fit_kmeans(pts, ["x", "y"], k, seeds=(1,))
        return (k, float(cost), float(silhouette(data, centres, ["x", "y"])))

    rows = parallel_map(one, ks)
    best = max(rows, key=lambda r: (r[2], -r[0]))[0]
    return spark.createDataFrame([(k, w, s, k == best) for k, w, s in rows],
                                 "k int, wcss double, silhouette double, best boolean")


PCA_FEATURES = ["x", "y", "year", "month", "hour", "minute", "weekday"]


def incident_feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of position and calendar features (centred, unscaled),
    with sign-fixed loadings and explained variance."""
    from quarry.operators.clustering import pca_from_covariance
    df = incidents(spark, data_dir).select("x", "y", F.year("dates").alias("year"), F.month("dates").alias("month"),
                                           F.hour("dates").alias("hour"), F.minute("dates").alias("minute"),
                                           F.weekday("dates").alias("weekday"))
    vals, vecs, _ = pca_from_covariance(df, PCA_FEATURES)
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    rows = [(j + 1, f, float(vecs[i, j]), float(ratio[j]), float(cum[j]))
            for j in range(len(PCA_FEATURES)) for i, f in enumerate(PCA_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_ratio double, "
                                       "cumulative_ratio double")
