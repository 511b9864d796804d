"""Bank churn: customer cleaning, segment exit rates, A/B tests, chi-square scores,
a logistic model and its gains and ROC on held-out customers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import beta_mean_truncated, chi2_sf_1
from quarry.functions.hashing import md5_key
from quarry.operators.aggregate import correlation_matrix, describe
from quarry.operators.evaluation import confusion_summary, gains_table, roc_curve
from quarry.operators.frames import melt
from quarry.operators.parallel import parallel_map
from quarry.operators.ranking import global_row_number
from quarry.session import checkpoint, output_path
from quarry.sources import read_table, write_table

# Right-closed age bins (a, b].
AGE_EDGES = [17, 35, 42, 66, 75, 99]
CUSTOMER_COLUMNS = [
    "row_number", "customer_id", "surname", "credit_score", "geography", "gender_male", "age",
    "age_bin", "tenure", "balance", "log_balance", "num_of_products", "has_cr_card",
    "is_active_member", "estimated_salary", "exited",
]


def age_bin(col):
    expr = None
    for a, b in zip(AGE_EDGES, AGE_EDGES[1:]):
        cond = (col > a) & (col <= b)
        lab = F.lit(f"({a}, {b}]")
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    return expr


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer (smallest row_number), normalised geography and model columns.

    The first record per customer is a ``min(struct)`` hash aggregate, which
    combines map-side.
    """
    cols = [c for c in raw.columns if c != "row_number"]
    first = raw.groupBy("customer_id").agg(F.min(F.struct("row_number", *cols)).alias("__r")).select("__r.*")
    geo = F.trim(F.col("geography"))
    return first.select(
        "row_number", "customer_id", "surname", "credit_score",
        F.concat(F.upper(F.substring(geo, 1, 1)), F.lower(F.substring(geo, 2, 1 << 30))).alias("geography"),
        F.when(F.lower(F.trim(F.col("gender"))) == "male", 1).otherwise(0).cast("int").alias("gender_male"),
        "age", age_bin(F.col("age")).alias("age_bin"), "tenure", "balance",
        F.log10(F.col("balance") + 1).alias("log_balance"), "num_of_products", "has_cr_card",
        "is_active_member", "estimated_salary", "exited",
    )


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(read_table(spark, data_dir, "bank_customers"))


CLEAN_SQL = """customers AS (
  SELECT row_number, customer_id, surname, credit_score,
         upper(substr(trim(geography), 1, 1)) || lower(substr(trim(geography), 2)) AS geography,
         CAST(CASE WHEN lower(trim(gender)) = 'male' THEN 1 ELSE 0 END AS INTEGER) AS gender_male,
         age,
         CASE WHEN age > 17 AND age <= 35 THEN '(17, 35]' WHEN age > 35 AND age <= 42 THEN '(35, 42]'
              WHEN age > 42 AND age <= 66 THEN '(42, 66]' WHEN age > 66 AND age <= 75 THEN '(66, 75]'
              WHEN age > 75 AND age <= 99 THEN '(75, 99]' END AS age_bin,
         tenure, balance, log10(balance + 1) AS log_balance, num_of_products, has_cr_card,
         is_active_member, estimated_salary, exited
  FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_number) = 1
)"""


def churn_customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, normalise text levels, derive model columns; write the table."""
    path = write_table(customers(spark, data_dir), output_path(spark, "churn_customers_clean", "customers", data_dir))
    return spark.read.parquet(path).select(*CUSTOMER_COLUMNS)


CHURN_CUSTOMERS_CLEAN_SQL = "WITH " + CLEAN_SQL + "\nSELECT * FROM customers"

SEGMENTS = ["geography", "gender_male", "age_bin", "tenure", "num_of_products", "has_cr_card",
            "is_active_member"]


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, leavers and exit rate for every level of each segment."""
    long = melt(customers(spark, data_dir), ["exited"], SEGMENTS, "segment", "level", cast="string")
    return long.groupBy("segment", "level").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("exited") == 1, 1)).alias("exited")
    ).withColumn("exit_rate", F.col("exited") / F.col("customers"))


CHURN_RATE_BY_SEGMENT_SQL = "WITH " + CLEAN_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS segment, CAST({s} AS VARCHAR) AS level, count(*) AS customers, "
    f"count(CASE WHEN exited = 1 THEN 1 END) AS exited, "
    f"count(CASE WHEN exited = 1 THEN 1 END) / count(*) AS exit_rate FROM customers GROUP BY {s}"
    for s in SEGMENTS
)

FLAGS = ["gender_male", "is_active_member", "has_cr_card", "estria"]


def _flag_counts(spark, data_dir) -> DataFrame:
    c = customers(spark, data_dir).withColumn(
        "estria", F.when(F.col("geography") == "Estria", 1).otherwise(0)
    )
    long = melt(c, ["exited"], FLAGS, "flag", "value", cast="int")
    v, e = F.col("value"), F.col("exited")
    return long.groupBy("flag").agg(
        F.count(F.when((v == 1) & (e == 1), 1)).alias("flag1_exited"),
        F.count(F.when((v == 1) & (e == 0), 1)).alias("flag1_stayed"),
        F.count(F.when((v == 0) & (e == 1), 1)).alias("flag0_exited"),
        F.count(F.when((v == 0) & (e == 0), 1)).alias("flag0_stayed"),
    )


def yates_chi2(a: float, b: float, c: float, d: float) -> float:
    """Yates-corrected χ² of the 2 × 2 table [[a, b], [c, d]]."""
    n = a + b + c + d
    rows, cols = (a + b, c + d), (a + c, b + d)
    total = 0.0
    for i, obs_row in enumerate(((a, b), (c, d))):
        for j, o in enumerate(obs_row):
            e = rows[i] * cols[j] / n
            total += max(0.0, abs(o - e) - 0.5) ** 2 / e if e > 0 else 0.0
    return total


def churn_ab_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yates-corrected χ² test of exit against each binary attribute."""
    rows = []
    for r in _flag_counts(spark, data_dir).collect():
        chi2 = yates_chi2(r.flag1_exited, r.flag1_stayed, r.flag0_exited, r.flag0_stayed)
        rows.append((r.flag, r.flag1_exited, r.flag1_stayed, r.flag0_exited, r.flag0_stayed,
                     chi2, chi2_sf_1(chi2)))
    return spark.createDataFrame(rows, (
        "flag string, flag1_exited long, flag1_stayed long, flag0_exited long, flag0_stayed long, "
        "chi2 double, p_value double"))


def posterior_comparison(exits_a, stays_a, exits_b, stays_b, upper=0.99, grid=200001):
    """Means of two independent Beta posteriors truncated to [0, upper] and P(p_b > p_a)."""
    a1, b1, a2, b2 = 1 + exits_a, 1 + stays_a, 1 + exits_b, 1 + stays_b
    mean_a = beta_mean_truncated(a1, b1, upper)
    mean_b = beta_mean_truncated(a2, b2, upper)
    xs = np.linspace(0.0, upper, grid)

    def density(a, b):
        with np.errstate(divide="ignore"):
            lp = (a - 1) * np.log(np.clip(xs, 1e-300, None)) + (b - 1) * np.log(np.clip(1 - xs, 1e-300, None))
        w = np.exp(lp - lp.max())
        return w / np.trapezoid(w, xs)

    fa, fb = density(a1, b1), density(a2, b2)
    cdf_a = np.concatenate([[0.0], np.cumsum((fa[1:] + fa[:-1]) / 2 * np.diff(xs))])
    prob = float(np.trapezoid(fb * cdf_a, xs))
    return mean_a, mean_b, mean_b - mean_a, min(max(prob, 0.0), 1.0)


def churn_ab_bayesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior exit rates of the arms flag = 0 (a) and flag = 1 (b) under a
    Uniform(0, 0.99) prior, and the probability that arm b exits more."""
    rows = []
    for r in _flag_counts(spark, data_dir).collect():
        ma, mb, md, pb = posterior_comparison(r.flag0_exited, r.flag0_stayed, r.flag1_exited, r.flag1_stayed)
        rows.append((r.flag, r.flag0_exited, r.flag0_stayed, r.flag1_exited, r.flag1_stayed, ma, mb, md, pb))
    return spark.createDataFrame(rows, (
        "flag string, exits_a long, stays_a long, exits_b long, stays_b long, mean_a double, "
        "mean_b double, mean_delta double, prob_b_greater double"))


CHI2_FEATURES = ["credit_score", "gender_male", "age", "tenure", "balance", "log_balance",
                 "num_of_products", "has_cr_card", "is_active_member", "estimated_salary", "estria"]


def churn_chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """χ² of per-class feature sums against class shares, ranked (ties by name)."""
    c = customers(spark, data_dir).withColumn(
        "estria", F.when(F.col("geography") == "Estria", 1).otherwise(0)
    ).dropna(subset=CHI2_FEATURES)
    aggs = [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("exited") == 1, 1)).alias("n1")]
    for f in CHI2_FEATURES:
        aggs.append(F.sum(F.col(f).cast("double")).alias(f"t_{f}"))
        aggs.append(F.sum(F.when(F.col("exited") == 1, F.col(f).cast("double")).otherwise(0.0)).alias(f"o_{f}"))
    r = c.agg(*aggs).first()
    n, n1 = r["n"], r["n1"]
    rows = []
    for f in CHI2_FEATURES:
        total, o1 = r[f"t_{f}"], r[f"o_{f}"]
        o0 = total - o1
        e1, e0 = n1 / n * total, (n - n1) / n * total
        chi2 = (o1 - e1) ** 2 / e1 + (o0 - e0) ** 2 / e0 if e1 and e0 else float("nan")
        rows.append([f, chi2, chi2_sf_1(chi2)])
    rows.sort(key=lambda x: (-x[1] if not math.isnan(x[1]) else math.inf, x[0]))
    return spark.createDataFrame([(f, c2, p, i + 1) for i, (f, c2, p) in enumerate(rows)],
                                 "feature string, chi2 double, p_value double, rank int")


DESCRIBE_COLUMNS = ["credit_score", "age", "tenure", "balance", "num_of_products", "estimated_salary"]


def churn_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric customer column."""
    return describe(customers(spark, data_dir), DESCRIBE_COLUMNS)


CHURN_DESCRIBE_SQL = "WITH " + CLEAN_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM customers"
    for c in DESCRIBE_COLUMNS
)

CORRELATION_COLUMNS = ["age", "balance", "credit_score", "estimated_salary", "exited", "has_cr_card",
                       "is_active_member", "num_of_products", "tenure"]


def churn_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric customer columns."""
    return correlation_matrix(customers(spark, data_dir), CORRELATION_COLUMNS)


# ---------------------------------------------------------------- logistic model

MODEL_TERMS = ["credit_score", "gender_male", "age_bin_(17, 35]", "age_bin_(35, 42]", "age_bin_(42, 66]",
               "age_bin_(66, 75]", "tenure", "num_of_products", "is_active_member", "estria", "log_balance"]


def with_model_terms(clean: DataFrame) -> DataFrame:
    """Clean customers with the numeric columns that the logistic models use."""
    bins = {f"age_bin_{b}": F.when(F.col("age_bin") == b, 1).otherwise(0)
            for b in (f"({a}, {b}]" for a, b in zip(AGE_EDGES[:-2], AGE_EDGES[1:-1]))}
    return clean.withColumns({"estria": F.when(F.col("geography") == "Estria", 1).otherwise(0), **bins})


def _model_frame(spark, data_dir, test_share=0.2, seed=100):
    c = with_model_terms(customers(spark, data_dir).filter(F.col("credit_score").isNotNull()))
    c = c.withColumn("__h", md5_key(f"{seed}:", F.col("customer_id")))
    ranked = global_row_number(c, ["__h", "customer_id"], "__r", total_name="__n")
    return ranked.withColumn(
        "is_test", F.col("__r") <= F.floor(F.col("__n") * test_share + 0.5)
    ).drop("__h", "__r", "__n")


def fit_churn_model(spark, data_dir):
    frame = _model_frame(spark, data_dir).cache()
    assembler = VectorAssembler(inputCols=MODEL_TERMS, outputCol="features")
    data = assembler.transform(frame).withColumn("label", F.col("exited").cast("double"))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, tol=1e-10, regParam=0.0)
    model = glm.fit(data.filter(~F.col("is_test")))
    scored = model.transform(data.filter(F.col("is_test"))).withColumnRenamed("prediction", "probability")
    return model, scored


def churn_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of exit on customer attributes: coefficients and odds ratios.

    Fitted by iteratively reweighted least squares on the training customers
    (the 80% with the largest hash); the test report (accuracy, error rate,
    majority baseline) is attached to the saved model folder's metadata.
    """
    model, scored = fit_churn_model(spark, data_dir)
    report = confusion_summary(
        scored.withColumn("__pred", (F.col("probability") > 0.5).cast("int")), "exited", "__pred"
    )
    model.write().overwrite().save(output_path(spark, "churn_logistic_model", "model", data_dir))
    spark.createDataFrame([tuple(float(v) for v in report.values())],
                          ", ".join(f"{k} double" for k in report)).write.mode(
        "overwrite").parquet(output_path(spark, "churn_logistic_model", "test_report", data_dir))
    coefs = [("intercept", float(model.intercept))] + [
        (t, float(b)) for t, b in zip(MODEL_TERMS, model.coefficients.toArray())
    ]
    return spark.createDataFrame([(t, b, math.exp(b)) for t, b in coefs],
                                 "term string, coefficient double, odds_ratio double")


def churn_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains by decile of predicted exit probability on held-out customers;
    the ranked scores are written as CSV."""
    _, scored = fit_churn_model(spark, data_dir)
    test = scored.select("customer_id", "exited", "probability").cache()
    ranked = test.orderBy(F.col("probability").desc(), "customer_id")
    write_table(ranked, output_path(spark, "churn_gains_table", "ranked_scores", data_dir), fmt="csv")
    return gains_table(test, "exited", "probability", "customer_id")


def churn_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 on held-out customers when everyone at least as likely to
    leave as the last customer of each decile is targeted."""
    _, scored = fit_churn_model(spark, data_dir)
    test = scored.select("customer_id", "exited", "probability").cache()
    ranked = global_row_number(test, [F.col("probability").desc(), "customer_id"], "__r", total_name="__n")
    decile = F.ceil(10 * F.col("__r") / F.col("__n"))
    limits = ranked.groupBy(decile.cast("int").alias("decile")).agg(F.min("probability").alias("threshold"))
    leavers = F.sum("exited").alias("leavers")
    # Ten thresholds at most meet each customer.
    hits = test.join(F.broadcast(limits), F.col("probability") >= F.col("threshold")).groupBy("decile", "threshold").agg(
        F.count(F.lit(1)).alias("targeted"), leavers)
    total = test.agg(leavers).first()["leavers"]
    precision = F.col("leavers") / F.col("targeted")
    recall = F.col("leavers") / F.lit(total) if total else F.lit(None).cast("double")
    f1 = F.when(F.col("leavers") == 0, 0.0).otherwise(2 * precision * recall / (precision + recall))
    return hits.select("decile", "threshold", "targeted", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def churn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct held-out probability, and the area under the curve."""
    _, scored = fit_churn_model(spark, data_dir)
    return roc_curve(scored, "exited", "probability")


#: The attributes a retention campaign speaks of, with their model terms.
ATTRIBUTES = {
    "credit_score": ["credit_score"], "gender": ["gender_male"],
    "age": [t for t in MODEL_TERMS if t.startswith("age_bin")], "tenure": ["tenure"],
    "num_of_products": ["num_of_products"], "is_active_member": ["is_active_member"],
    "geography": ["estria"], "balance": ["log_balance"],
}


def risk_of_leaving(clean: DataFrame, folds: int = 5) -> DataFrame:
    """``customer_id``, ``exited``, ``probability`` of leaving and its main ``reason``, for every clean customer.

    Each customer is scored by a model of the other folds' customers.  The reason
    is the attribute that raises the log-odds most above their mean over all
    customers.  A missing value counts as the mean, so it raises nothing.
    """
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(folds)).cast("int")
    terms = checkpoint(with_model_terms(clean).select("customer_id", "exited", fold.alias("fold"), *(
        F.col(f"`{t}`").cast("double").alias(f"x{i}") for i, t in enumerate(MODEL_TERMS))))
    names = [f"x{i}" for i in range(len(MODEL_TERMS))]
    means = [m or 0.0 for m in terms.agg(*map(F.avg, names)).first()]
    known = VectorAssembler(inputCols=names, outputCol="features").transform(terms.dropna(subset=names)).withColumn(
        "label", F.col("exited").cast("double"))

    def fit(held: int) -> tuple[int, float, list[float]]:
        rest = known.where(F.col("fold") != held)
        if rest.isEmpty():
            return held, 0.0, [0.0] * len(names)
        # The slight penalty keeps coefficients finite where a term separates the classes.
        model = LogisticRegression(maxIter=200, tol=1e-9, regParam=1e-6).fit(rest)
        return held, float(model.intercept), [float(b) for b in model.coefficients]

    models = terms.sparkSession.createDataFrame(parallel_map(fit, range(folds)), "fold int, b0 double, b array<double>")
    scored = terms.join(F.broadcast(models), "fold")
    at = {t: i for i, t in enumerate(MODEL_TERMS)}
    raised = {a: sum((F.col("b")[at[t]] * (F.coalesce(f"x{at[t]}", F.lit(means[at[t]])) - means[at[t]]) for t in ts), F.lit(0.0))
              for a, ts in ATTRIBUTES.items()}
    usual = sum((F.col("b")[i] * m for i, m in enumerate(means)), F.col("b0"))
    chance = 1 / (1 + F.exp(-(usual + sum(raised.values(), F.lit(0.0)))))
    main = F.array_max(F.array(*(F.struct(v.alias("by"), F.lit(-i).alias("order"), F.lit(a).alias("name"))
                                 for i, (a, v) in enumerate(raised.items()))))
    return scored.select("customer_id", "exited", F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), chance)).alias(
        "probability"), main["name"].alias("reason"))


def churn_retention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers still with the bank, ranked by their risk of leaving, with its main reason; written as a table."""
    staying = risk_of_leaving(customers(spark, data_dir)).where("exited = 0")
    ranked = global_row_number(staying, [F.desc("probability"), "customer_id"], "rank")
    path = write_table(ranked.select(F.col("rank").cast("long").alias("rank"), "customer_id", "probability", "reason"),
                       output_path(spark, "churn_retention_list", "customers", data_dir))
    return spark.read.parquet(path)


def _correlation_sql():
    from quarry.plans.ridership import correlation_sql
    return correlation_sql(CLEAN_SQL, "customers", CORRELATION_COLUMNS)


CHURN_CORRELATION_MATRIX_SQL = _correlation_sql()
