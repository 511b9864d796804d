"""Baseball: table ingest with checks, team and player event rates, a wins model,
player value against salary, a budgeted roster draft, and playoff models."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import year_of_text_date
from quarry.functions.hashing import md5_key
from quarry.operators.aggregate import exact_quantiles
from quarry.operators.evaluation import confusion_summary, roc_curve
from quarry.operators.ranking import group_row_number
from quarry.operators.regression import fit_table, ols
from quarry.session import output_path, ship_package
from quarry.sources import read_table, write_table

RATES = ["singles_rate", "doubles_rate", "triples_rate", "hr_rate", "bb_rate"]


def _z(c):
    return F.coalesce(F.col(c), F.lit(0))


def playoff_flag():
    return F.coalesce((F.col("div_win") == "Y") | (F.col("wc_win") == "Y"), F.lit(False))


# ---------------------------------------------------------------- ingest

def baseball_tables_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three tables with declared schemas, quarantine rows failing key,
    reference and consistency checks (each tagged with the checks it failed),
    write the checked tables, and report counts per table."""
    teams = read_table(spark, data_dir, "team_seasons")
    stints = read_table(spark, data_dir, "player_seasons")
    players = read_table(spark, data_dir, "players")

    def dup_flag(df, keys):
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
        return df.join(counts, keys, "left")

    def hits_ok():
        return (F.col("h") >= F.col("doubles") + F.col("triples") + F.col("hr")) & (F.col("ab") >= F.col("h"))

    def checks(df, named):
        fails = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(n)) for n, ok in named]))
        return df.withColumn("failed_checks", fails)

    t = checks(dup_flag(teams, ["team_id", "year_id"]), [
        ("duplicate key", F.col("__copies") == 1), ("hit totals", hits_ok()),
        ("games", F.col("w") + F.col("l") <= F.col("g")),
    ]).drop("__copies")
    team_keys = teams.select("team_id", "year_id").distinct().withColumn("__team", F.lit(True))
    player_keys = players.select("player_id").distinct().withColumn("__player", F.lit(True))
    s = dup_flag(stints, ["player_id", "year_id", "stint"]).join(team_keys, ["team_id", "year_id"], "left") \
        .join(player_keys, "player_id", "left")
    s = checks(s, [
        ("duplicate key", F.col("__copies") == 1), ("unknown team season", F.col("__team").isNotNull()),
        ("unknown player", F.col("__player").isNotNull()), ("hit totals", hits_ok()),
    ]).drop("__copies", "__team", "__player")
    p = checks(dup_flag(players, ["player_id"]), [("duplicate key", F.col("__copies") == 1)]).drop("__copies")
    summary = []
    for name, df, cols in (("team_seasons", t, teams.columns), ("player_seasons", s, stints.columns),
                           ("players", p, players.columns)):
        df = df.cache()
        bad = F.size("failed_checks") > 0
        write_table(df.filter(bad).select(*cols, "failed_checks"),
                    output_path(spark, "baseball_tables_ingest", f"{name}_quarantine", data_dir))
        write_table(df.filter(~bad).select(*cols), output_path(spark, "baseball_tables_ingest", name, data_dir))
        counts = df.agg(F.count(F.lit(1)).alias("read"), F.count(F.when(~bad, 1)).alias("kept")).first()
        summary.append((name, counts["read"], counts["kept"], counts["read"] - counts["kept"]))
    return spark.createDataFrame(
        summary, "table_name string, rows_read long, rows_kept long, rows_quarantined long")


BASEBALL_TABLES_INGEST_SQL = """
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY team_id, year_id) AS copies FROM team_seasons
), p AS (
  SELECT *, count(*) OVER (PARTITION BY player_id, year_id, stint) AS copies FROM player_seasons
), pl AS (
  SELECT *, count(*) OVER (PARTITION BY player_id) AS copies FROM players
)
SELECT 'team_seasons' AS table_name, count(*) AS rows_read,
       count(CASE WHEN copies = 1 AND h >= doubles + triples + hr AND ab >= h AND w + l <= g THEN 1 END) AS rows_kept,
       count(*) - count(CASE WHEN copies = 1 AND h >= doubles + triples + hr AND ab >= h AND w + l <= g THEN 1 END) AS rows_quarantined
FROM t
UNION ALL
SELECT 'player_seasons', count(*),
       count(CASE WHEN copies = 1 AND h >= doubles + triples + hr AND ab >= h
                   AND EXISTS (SELECT 1 FROM team_seasons ts WHERE ts.team_id = p.team_id AND ts.year_id = p.year_id)
                   AND EXISTS (SELECT 1 FROM players x WHERE x.player_id = p.player_id) THEN 1 END),
       count(*) - count(CASE WHEN copies = 1 AND h >= doubles + triples + hr AND ab >= h
                   AND EXISTS (SELECT 1 FROM team_seasons ts WHERE ts.team_id = p.team_id AND ts.year_id = p.year_id)
                   AND EXISTS (SELECT 1 FROM players x WHERE x.player_id = p.player_id) THEN 1 END)
FROM p
UNION ALL
SELECT 'players', count(*), count(CASE WHEN copies = 1 THEN 1 END), count(*) - count(CASE WHEN copies = 1 THEN 1 END)
FROM pl"""


# ---------------------------------------------------------------- team metrics

def batting_metrics() -> dict:
    """BA, OBP, SLG, OPS from counting columns; null HBP and SF count as 0."""
    obp_den = F.col("ab") + F.col("bb") + _z("hbp") + _z("sf")
    obp = F.try_divide(F.col("h") + F.col("bb") + _z("hbp"), obp_den)
    slg = F.try_divide(F.col("h") + F.col("doubles") + 2 * F.col("triples") + 3 * F.col("hr"), F.col("ab"))
    return {"ba": F.try_divide(F.col("h"), F.col("ab")).cast("double"), "obp": obp.cast("double"),
            "slg": slg.cast("double"), "ops": (obp + slg).cast("double")}


def team_batting_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting average, on-base, slugging, OPS, run differential and playoff flag per team season."""
    m = batting_metrics()
    return read_table(spark, data_dir, "team_seasons").select(
        "team_id", "year_id", *[v.alias(k) for k, v in m.items()],
        (F.col("r") - F.col("ra")).cast("int").alias("run_diff"), playoff_flag().alias("playoff"))


TEAM_BATTING_METRICS_SQL = """
SELECT team_id, year_id, h / nullif(ab, 0) AS ba,
       (h + bb + coalesce(hbp, 0)) / nullif(ab + bb + coalesce(hbp, 0) + coalesce(sf, 0), 0) AS obp,
       (h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0) AS slg,
       (h + bb + coalesce(hbp, 0)) / nullif(ab + bb + coalesce(hbp, 0) + coalesce(sf, 0), 0)
         + (h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0) AS ops,
       CAST(r - ra AS INTEGER) AS run_diff, coalesce(div_win = 'Y' OR wc_win = 'Y', false) AS playoff
FROM team_seasons"""


def event_rates(df: DataFrame) -> DataFrame:
    """Singles, doubles, triples, home runs and walks per appearance (H + BB + HBP)."""
    pa = F.col("h") + F.col("bb") + _z("hbp")
    singles = F.col("h") - F.col("doubles") - F.col("triples") - F.col("hr")
    return df.withColumns({
        "singles_rate": singles / pa, "doubles_rate": F.col("doubles") / pa,
        "triples_rate": F.col("triples") / pa, "hr_rate": F.col("hr") / pa, "bb_rate": F.col("bb") / pa,
    })


def center_by(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Subtract each group's mean: a grouped aggregate joined back (partial
    aggregation keeps a large group cheap)."""
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"__m_{c}") for c in cols])
    out = df.join(means, keys)
    return out.withColumns({c: F.col(c) - F.col(f"__m_{c}") for c in cols}).drop(*[f"__m_{c}" for c in cols])


def _modern_full_seasons(spark, data_dir):
    t = read_table(spark, data_dir, "team_seasons")
    return event_rates(t.filter((F.col("g") == 162) & (F.col("year_id") > 1947)))


def team_event_rates_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-appearance event rates of full modern seasons, centred on each year's mean."""
    return center_by(_modern_full_seasons(spark, data_dir), ["year_id"], RATES).select(
        "team_id", "year_id", "w", *RATES)


_RATES_SQL = """rates AS (
  SELECT team_id, year_id, w,
         (h - doubles - triples - hr) / (h + bb + coalesce(hbp, 0)) AS singles_rate,
         doubles / (h + bb + coalesce(hbp, 0)) AS doubles_rate, triples / (h + bb + coalesce(hbp, 0)) AS triples_rate,
         hr / (h + bb + coalesce(hbp, 0)) AS hr_rate, bb / (h + bb + coalesce(hbp, 0)) AS bb_rate
  FROM team_seasons WHERE g = 162 AND year_id > 1947
)"""

TEAM_EVENT_RATES_CENTERED_SQL = "WITH " + _RATES_SQL + "\nSELECT team_id, year_id, w, " + ", ".join(
    f"{r} - avg({r}) OVER (PARTITION BY year_id) AS {r}" for r in RATES) + " FROM rates"


def wins_model(spark, data_dir):
    return ols(team_event_rates_centered(spark, data_dir), RATES, "w")


def team_wins_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of wins on the five centred event rates, with standard errors."""
    fit = wins_model(spark, data_dir)
    return fit_table(spark, fit).withColumn("r2", F.lit(fit.r2)).withColumn("mse", F.lit(fit.mse))


def rate_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, intercept and correlation of each raw event rate against year."""
    seasons = _modern_full_seasons(spark, data_dir)
    aggs = []
    for r in RATES:
        aggs += [F.regr_slope(r, "year_id").alias(f"s_{r}"), F.regr_intercept(r, "year_id").alias(f"i_{r}"),
                 F.corr(r, F.col("year_id").cast("double")).alias(f"c_{r}")]
    row = seasons.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rate"), F.col(f"s_{r}").alias("slope"), F.col(f"i_{r}").alias("intercept"),
                 F.col(f"c_{r}").alias("correlation")) for r in RATES])).alias("t")).select("t.*")


RATE_TREND_LINES_SQL = "WITH " + _RATES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rate, regr_slope({r}, year_id) AS slope, regr_intercept({r}, year_id) AS intercept, "
    f"corr({r}, year_id) AS correlation FROM rates" for r in RATES)


def team_id_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every team id to its franchise, its years, and the franchise's current id."""
    t = read_table(spark, data_dir, "team_seasons")
    ids = t.groupBy("team_id", "franch_id").agg(F.min("year_id").alias("first_year"), F.max("year_id").alias("last_year"))
    current = t.groupBy("franch_id").agg(F.max(F.struct("year_id", "team_id")).alias("__c")).select(
        "franch_id", F.col("__c.team_id").alias("current_id"))
    return ids.join(current, "franch_id").select("team_id", "franch_id", "first_year", "last_year", "current_id")


TEAM_ID_RECODE_SQL = """
WITH cur AS (SELECT franch_id, arg_max(team_id, (year_id, team_id)) AS current_id FROM team_seasons GROUP BY franch_id)
SELECT t.team_id, t.franch_id, min(year_id) AS first_year, max(year_id) AS last_year, c.current_id
FROM team_seasons t JOIN cur c ON c.franch_id = t.franch_id
GROUP BY t.team_id, t.franch_id, c.current_id"""


def team_payroll(spark, data_dir) -> DataFrame:
    t = read_table(spark, data_dir, "team_seasons").filter(F.col("year_id") >= 1985)
    pay = read_table(spark, data_dir, "player_seasons").groupBy("team_id", "year_id").agg(
        F.sum("salary").alias("payroll"))
    return t.join(pay, ["team_id", "year_id"], "left").select(
        "franch_id", "year_id", "team_id", F.coalesce("payroll", F.lit(0)).cast("long").alias("payroll"),
        "w", playoff_flag().alias("playoff"))


def team_payroll_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll per franchise and season with wins and playoff result; franchise ids
    come from the team table, so a team that changed its id keeps its seasons."""
    return team_payroll(spark, data_dir)


TEAM_PAYROLL_BY_SEASON_SQL = """
SELECT t.franch_id, t.year_id, t.team_id, CAST(coalesce(sum(p.salary), 0) AS BIGINT) AS payroll, t.w,
       coalesce(t.div_win = 'Y' OR t.wc_win = 'Y', false) AS playoff
FROM team_seasons t LEFT JOIN player_seasons p ON p.team_id = t.team_id AND p.year_id = t.year_id
WHERE t.year_id >= 1985
GROUP BY t.franch_id, t.year_id, t.team_id, t.w, t.div_win, t.wc_win"""


def wins_histogram_by_playoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season wins in bins of five, for playoff and other teams since 1996."""
    t = read_table(spark, data_dir, "team_seasons").filter(F.col("year_id") >= 1996)
    return t.groupBy(playoff_flag().alias("playoff"), (F.floor(F.col("w") / 5) * 5).cast("int").alias("bin_start")) \
        .agg(F.count(F.lit(1)).alias("seasons"))


WINS_HISTOGRAM_BY_PLAYOFF_SQL = """
SELECT coalesce(div_win = 'Y' OR wc_win = 'Y', false) AS playoff, CAST(5 * floor(w / 5) AS INTEGER) AS bin_start,
       count(*) AS seasons
FROM team_seasons WHERE year_id >= 1996 GROUP BY 1, 2"""


# ---------------------------------------------------------------- players

def player_primary_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's most frequent position (ties to the smallest position)."""
    counts = read_table(spark, data_dir, "player_seasons").groupBy("player_id", "pos").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("player_id").agg(
        F.min_by("pos", F.struct(-F.col("rows"), F.col("pos"))).alias("pos"), F.max("rows").alias("rows"))


PLAYER_PRIMARY_POSITION_SQL = """
WITH c AS (SELECT player_id, pos, count(*) AS rows FROM player_seasons GROUP BY 1, 2)
SELECT player_id, arg_min(pos, (-rows, pos)) AS pos, max(rows) AS rows FROM c GROUP BY player_id"""


def player_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median known salary of each player."""
    s = read_table(spark, data_dir, "player_seasons").filter(F.col("salary").isNotNull()) \
        .select("player_id", F.col("salary").cast("double").alias("salary"))
    q = exact_quantiles(s, ["player_id"], "salary", {"median_salary": 0.5})
    return q.select("player_id", F.col("n").alias("salary_rows"), "median_salary")


PLAYER_MEDIAN_SALARY_SQL = """
SELECT player_id, count(*) AS salary_rows, median(CAST(salary AS DOUBLE)) AS median_salary
FROM player_seasons WHERE salary IS NOT NULL GROUP BY player_id"""

COUNTING = ["ab", "h", "doubles", "triples", "hr", "bb"]


def player_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime centred event rates of qualifying player seasons turned into predicted
    wins by the team model, with career years, primary position and median salary."""
    stints = read_table(spark, data_dir, "player_seasons")
    seasons = stints.groupBy("player_id", "year_id").agg(
        *[F.sum(c).alias(c) for c in COUNTING], F.sum(_z("hbp")).alias("hbp"))
    kept = seasons.filter((F.col("ab") + F.col("bb") >= 500) & (F.col("year_id") > 1947))
    centred = center_by(event_rates(kept), ["year_id"], RATES)
    life = centred.groupBy("player_id").agg(*[F.avg(r).alias(r) for r in RATES])
    fit = wins_model(spark, data_dir)
    players = read_table(spark, data_dir, "players").select(
        "player_id", year_of_text_date("debut").alias("debut_year"),
        year_of_text_date("final_game").alias("final_year"))
    return life.join(players, "player_id").join(player_primary_position(spark, data_dir).drop("rows"), "player_id", "left") \
        .join(player_median_salary(spark, data_dir).drop("salary_rows"), "player_id").select(
            "player_id", "debut_year", "final_year", "pos", "median_salary",
            fit.predict(RATES).alias("predicted_wins"), *RATES)


def _active(spark, data_dir):
    v = player_lifetime_value(spark, data_dir)
    fy = F.col("final_year")
    return v.filter(
        (F.col("median_salary") > 0) & (F.col("debut_year") <= 2010) & (fy.isNull() | (fy >= 2014))
        & (F.coalesce(fy, F.lit(2023)) - F.col("debut_year") >= 2))


def value_residuals(spark, data_dir) -> DataFrame:
    """All active players with wins centred on their position's median and the
    residual of those wins against log salary."""
    act = _active(spark, data_dir).cache()
    med = exact_quantiles(act, ["pos"], "predicted_wins", {"__med": 0.5}).drop("n")
    centred = act.join(med, "pos", "left").withColumn("centred_wins", F.col("predicted_wins") - F.col("__med")) \
        .withColumn("__ls", F.log(F.col("median_salary"))).cache()
    fit = ols(centred, ["__ls"], "centred_wins")
    return centred.withColumn("resid", F.col("centred_wins") - fit.predict(["__ls"]))


def player_value_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active players whose position-centred predicted wins beat what their salary predicts."""
    return value_residuals(spark, data_dir).filter(F.col("resid") > 0).select(
        "player_id", "pos", "median_salary", "predicted_wins", "centred_wins", "resid")


def _frontier(slots: dict[str, int]):
    """Candidates that some pick could still reach: fewer than ``slots[pos]`` others of
    the position have a larger residual (ties: smaller id) and a salary no larger."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        s = slots.get(pdf["pos"].iloc[0], 0)
        pdf = pdf.sort_values(["resid", "player_id"], ascending=[False, True])
        heap: list[float] = []  # the s smallest salaries seen so far (as negatives)
        keep = []
        for sal in pdf["salary"].to_numpy():
            dominated = len(heap) >= s and -heap[0] <= sal
            keep.append(not dominated)
            if s:
                if len(heap) < s:
                    heapq.heappush(heap, -sal)
                elif sal < -heap[0]:
                    heapq.heapreplace(heap, -sal)
        return pdf[np.array(keep, dtype=bool)] if len(pdf) else pdf
    return run


def draft(cands: pd.DataFrame, slots: dict[str, int], cheapest: dict[str, float], cap: float) -> list[tuple]:
    open_slots = dict(slots)
    picked: set[str] = set()
    spent = 0.0
    out = []
    order = cands.sort_values(["resid", "player_id"], ascending=[False, True])
    while True:
        choice = None
        for row in order.itertuples(index=False):
            if row.player_id in picked or open_slots.get(row.pos, 0) <= 0:
                continue
            reserve = sum(cheapest[p] * n for p, n in open_slots.items()) - cheapest[row.pos]
            if row.salary <= cap - spent - reserve:
                choice = row
                break
        if choice is None:
            return out
        picked.add(choice.player_id)
        open_slots[choice.pos] -= 1
        spent += choice.salary
        out.append((len(out) + 1, choice.player_id, choice.pos, float(choice.salary), float(choice.resid), spent))


def roster_budget_select(spark: SparkSession, data_dir: str, cap: float = 20_000_000.0) -> DataFrame:
    """Greedy draft of one player per position plus a second outfielder under a salary cap,
    keeping money for the cheapest candidate of every other open slot.

    Candidates are first pruned per position to those not dominated (on both
    residual and salary) by as many others as the position has slots; only
    that frontier reaches the sequential draft.
    """
    cands = value_residuals(spark, data_dir).select(
        "player_id", "pos", F.col("median_salary").alias("salary"), "resid").cache()
    levels = cands.groupBy("pos").agg(F.min("salary").alias("cheapest")).collect()
    cheapest = {r.pos: float(r.cheapest) for r in levels}
    slots = {p: 1 for p in cheapest}
    slots["OF"] = slots.get("OF", 0) + 1
    cheapest.setdefault("OF", 0.0)
    ship_package(spark)
    survivors = cands.groupBy("pos").applyInPandas(_frontier(slots), cands.schema).toPandas()
    picks = draft(survivors, slots, cheapest, cap)
    return spark.createDataFrame(
        picks, "pick int, player_id string, pos string, salary double, resid double, spent double")


# ---------------------------------------------------------------- playoffs

def playoff_seasons(spark, data_dir, seed: int = 101, test_share: float = 0.2) -> DataFrame:
    """Wild-card-era seasons with OPS, ERA, payroll (millions), playoff label and a
    reproducible stratified test flag (the first round(0.2·n) of each class in MD5 order)."""
    t = read_table(spark, data_dir, "team_seasons").filter(F.col("year_id") >= 1996)
    m = batting_metrics()
    t = t.withColumns(m).withColumn("playoff", playoff_flag().cast("int"))
    pay = team_payroll(spark, data_dir).select("team_id", "year_id", (F.col("payroll") / 1e6).alias("payroll"))
    t = t.join(pay, ["team_id", "year_id"], "left")
    t = t.withColumn("__h", md5_key(f"{seed}:", F.col("team_id"), ":", F.col("year_id")))
    ranked = group_row_number(t, ["playoff"], ["__h"], "__r", size_name="__n")
    return ranked.withColumn("is_test", F.col("__r") <= F.floor(F.col("__n") * test_share + 0.5)) \
        .drop("__h", "__r", "__n")


PLAYOFF_SPLIT_SQL = """seasons AS (
  SELECT *, CASE WHEN div_win = 'Y' OR wc_win = 'Y' THEN 1 ELSE 0 END AS playoff,
         (h + bb + coalesce(hbp, 0)) / (ab + bb + coalesce(hbp, 0) + coalesce(sf, 0))
           + (h + doubles + 2 * triples + 3 * hr) / ab AS ops
  FROM team_seasons WHERE year_id >= 1996
),
split AS (
  SELECT *, row_number() OVER (PARTITION BY playoff ORDER BY md5('101:' || team_id || ':' || year_id)) AS rn,
         count(*) OVER (PARTITION BY playoff) AS n
  FROM seasons
)"""


def lda_two_class(train: DataFrame, features: list[str], label: str):
    """Class means, pooled covariance (n − 2) and priors from one grouped aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(c).alias(f"s_{c}") for c in features]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for a in features for b in features]
    rows = {r[label]: r for r in train.groupBy(label).agg(*aggs).collect()}
    k = len(features)
    n_total = sum(r["n"] for r in rows.values())
    pooled = np.zeros((k, k))
    means, priors = {}, {}
    for cls, r in rows.items():
        mu = np.array([r[f"s_{c}"] for c in features]) / r["n"]
        cross = np.array([[r[f"p_{a}_{b}"] for b in features] for a in features])
        pooled += cross - r["n"] * np.outer(mu, mu)
        means[cls], priors[cls] = mu, r["n"] / n_total
    pooled /= (n_total - 2)
    return means, pooled, priors


def playoff_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant of playoff berth from OPS and ERA, applied to test seasons."""
    seasons = playoff_seasons(spark, data_dir).cache()
    feats = ["ops", "era"]
    means, cov, priors = lda_two_class(seasons.filter(~F.col("is_test")), feats, "playoff")
    inv = np.linalg.inv(cov)
    w = inv @ (means[1] - means[0])
    c = -0.5 * (means[1] @ inv @ means[1] - means[0] @ inv @ means[0]) + math.log(priors[1] / priors[0])
    score = F.lit(float(c)) + sum((F.lit(float(wi)) * F.col(f) for wi, f in zip(w, feats)), F.lit(0.0))
    posterior = 1 / (1 + F.exp(-score))
    return seasons.filter("is_test").select(
        "team_id", "year_id", "playoff", posterior.alias("posterior"),
        (posterior > 0.5).cast("int").alias("predicted"))


def playoff_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic model of playoff berth on OPS, ERA, errors and payroll;
    probabilities for test seasons, with coefficients, accuracy, baseline and AUC
    written as a report.  Separated classes have no maximum and raise an error."""
    seasons = playoff_seasons(spark, data_dir).cache()
    feats = ["ops", "era", "e", "payroll"]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(
        seasons.dropna(subset=feats)).withColumn("label", F.col("playoff").cast("double"))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=100, tol=1e-10)
    model = glm.fit(data.filter(~F.col("is_test")))
    coefs = [float(model.intercept), *model.coefficients.toArray().tolist()]
    misfits = model.transform(data.filter(~F.col("is_test"))).filter((F.col("prediction") > 0.5) != (F.col("label") == 1))
    if misfits.isEmpty():  # a plane divides the training seasons, so steeper always fits better
        raise ValueError("classes are separated: the logistic likelihood has no maximum")
    scored = model.transform(data.filter(F.col("is_test"))).select(
        "team_id", "year_id", "playoff", F.col("prediction").alias("probability"),
        (F.col("prediction") > 0.5).cast("int").alias("predicted")).cache()
    report = confusion_summary(scored, "playoff", "predicted")
    auc = roc_curve(scored, "playoff", "probability").first()["auc"]
    rows = [(t, b) for t, b in zip(["intercept", *feats], coefs)]
    rows += [("test_accuracy", report["accuracy"]), ("majority_baseline", report["baseline"]), ("test_auc", auc)]
    spark.createDataFrame(rows, "name string, value double").write.mode("overwrite").parquet(
        output_path(spark, "playoff_logistic_model", "report", data_dir))
    return scored


def playoff_roc_by_run_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and area of run differential per game as a playoff score since 1996."""
    t = read_table(spark, data_dir, "team_seasons").filter(F.col("year_id") >= 1996).select(
        playoff_flag().cast("int").alias("playoff"),
        ((F.col("r") - F.col("ra")) / F.col("g")).alias("score"))
    return roc_curve(t, "playoff", "score")


TREE_FEATURES = ["g", "w", "l", "r", "ab", "h", "doubles", "triples", "hr", "bb", "so", "sb", "ra", "er",
                 "cs", "hbp", "sf", "cg", "sho", "sv", "ha", "hra", "bba", "soa", "e", "dp", "ba", "obp", "slg", "ops", "era",
                 "payroll"]


def playoff_tree_comparison(spark: SparkSession, data_dir: str, boosted_trees: int = 5000,
                        depth: int = 4) -> DataFrame:
    """Which of two models of playoff berth predicts new seasons better: one pruned
    tree, or boosted depth-4 trees, as many (up to 5000) as a validation quarter of the
    training seasons gains from.  Both learn from all training seasons.  Test-season probabilities; accuracy and AUC per model are
    written as a report."""
    seasons = playoff_seasons(spark, data_dir)
    data = VectorAssembler(inputCols=TREE_FEATURES, outputCol="features", handleInvalid="keep").transform(
        seasons.fillna(0, subset=TREE_FEATURES)).withColumn("label", F.col("playoff").cast("double"))
    data = data.select("team_id", "year_id", "playoff", "label", "features", "is_test").cache()
    train, test = data.filter(~F.col("is_test")), data.filter(F.col("is_test"))
    tree = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=5, minInfoGain=0.005, seed=7).fit(train)
    # Up to ``boosted_trees`` rounds; boosting stops once a hashed quarter of the
    # training seasons stops improving, since every round is a sequence of Spark jobs.
    # As many trees are then fitted to all training seasons.
    train_v = train.withColumn(
        "is_validation", F.substring(md5_key("val:", F.col("team_id"), ":", F.col("year_id")), 1, 1) < "4")
    settings = {"maxDepth": depth, "stepSize": 0.1, "subsamplingRate": 0.8, "seed": 7}
    stopped = GBTClassifier(maxIter=boosted_trees, validationIndicatorCol="is_validation", validationTol=0.001,
                            **settings).fit(train_v)
    gbt = GBTClassifier(maxIter=stopped.getNumTrees, **settings).fit(train)
    from pyspark.ml.functions import vector_to_array
    out = None
    report = []
    for name, model in (("tree", tree), ("boosted", gbt)):
        scored = model.transform(test).select(
            F.lit(name).alias("model"), "team_id", "year_id", "playoff",
            vector_to_array("probability")[1].alias("probability"))
        scored = scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int")).cache()
        acc = confusion_summary(scored, "playoff", "predicted")["accuracy"]
        auc = roc_curve(scored, "playoff", "probability").first()["auc"]
        report.append((name, acc, auc))
        out = scored if out is None else out.unionByName(scored)
    spark.createDataFrame(report, "model string, accuracy double, auc double").write.mode("overwrite").parquet(
        output_path(spark, "playoff_tree_comparison", "report", data_dir))
    return out.select("model", "team_id", "year_id", "probability", "predicted")


PLAYOFF_ROC_BY_RUN_DIFFERENTIAL_SQL = """
WITH s AS (
  SELECT CASE WHEN div_win = 'Y' OR wc_win = 'Y' THEN 1 ELSE 0 END AS playoff, (r - ra) / g AS score
  FROM team_seasons WHERE year_id >= 1996
),
c AS (SELECT score, count(*) FILTER (WHERE playoff = 1) AS p, count(*) FILTER (WHERE playoff = 0) AS q
      FROM s GROUP BY score),
cum AS (SELECT score, p, q, sum(p) OVER (ORDER BY score DESC) AS cp, sum(q) OVER (ORDER BY score DESC) AS cq FROM c),
tot AS (SELECT sum(p) AS tp, sum(q) AS tq FROM c),
pts AS (SELECT score AS threshold, cq / tq AS fpr, cp / tp AS tpr, (q / tq) * (2 * cp - p) / (2 * tp) AS area
        FROM cum, tot)
SELECT threshold, fpr, tpr, (SELECT sum(area) FROM pts) AS auc FROM pts
UNION ALL
SELECT NULL, 0.0, 0.0, (SELECT sum(area) FROM pts)"""
