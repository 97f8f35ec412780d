"""Click-through samples and the linear ranker.

Samples join each device-item's latest logged feature set to the strongest
action the device took on the item (click 1, like or comment 3, none -1).
The dense sample holds 13 numeric features.  Models are fitted on the cluster:
the logistic models (L2 and L1, with a regularised bias feature) by
distributed second-order steps that fit every cross-validation fold in the
same pass, the linear SVM with MLlib.
Nothing is copied to one machine.

The ranker's objective regularises its bias like any other weight:
0.5 |w|^2 + C sum log(1 + exp(-y w.x)) with x ending in a constant 1.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.operators.auc import exact_auc
from feedpulse.operators.newton import fit_linear_models
from feedpulse.plans.ingest import latest_sample_features
from feedpulse.sources.events import events_in_days
from feedpulse.sources.tables import Tables

# The 13 dense features, in model order (LIBSVM index = position + 1).
DENSE_FEATURES = [
    "HISTORY_DISPLAY_COUNT", "HISTORY_READ_COUNT", "HISTORY_LIKE_COUNT", "HISTORY_COMMENT_COUNT",
    "HISTORY_READ_DISPLAY_RATIO", "HISTORY_LIKE_DISPLAY_RATIO", "HISTORY_COMMENT_DISPLAY_RATIO",
    "PICTURE_COUNT", "VIDEO_COUNT", "TITLE_LENGTH", "CONTENT_LENGTH", "FETCH_TIMESTAMP_INTERVAL",
    "POST_TIMESTAMP_INTERTVAL",
]
RATIO_FEATURES = {"HISTORY_READ_DISPLAY_RATIO", "HISTORY_LIKE_DISPLAY_RATIO", "HISTORY_COMMENT_DISPLAY_RATIO"}
MISSING_VALUE = 0.001
# Action weights of the label: click 1, like 3, comment 3.
LABEL_WEIGHTS = {config.CLICK: 1, config.LIKE: 3, config.COMMENT: 3}
BIAS_INDEX = len(DENSE_FEATURES) + 1


def _days(days):
    return config.default_days(config.SAMPLE_DAYS) if days is None else days


def uniform(seed: int, *cols: str) -> Column:
    """A deterministic draw in [0, 1) from the row key and a seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)


# ---------------------------------------------------------------- labels and samples


def action_labels(actions: DataFrame, start, end) -> DataFrame:
    """Per (did, news_id): the strongest action weight taken in the range."""
    w = None
    for code, v in LABEL_WEIGHTS.items():
        w = F.when(F.col("event_id") == code, F.lit(v)) if w is None else w.when(F.col("event_id") == code, F.lit(v))
    return (
        events_in_days(actions, start, end)
        .where(F.col("event_id").isin(*LABEL_WEIGHTS) & F.col("session").isNotNull()
               & F.col("did").isNotNull() & F.col("news_id").isNotNull())
        .groupBy("did", "news_id").agg(F.max(w).alias("label"))
    )


def labelled_features(sample_features: DataFrame, actions: DataFrame, start, end) -> DataFrame:
    """Latest parsable feature map per (did, news_id) with its label."""
    latest = latest_sample_features(sample_features, start, end).withColumn(
        "m", F.from_json("features", "map<string,string>")).where(F.col("m").isNotNull())
    return latest.join(action_labels(actions, start, end), ["did", "news_id"], "left").withColumn(
        "label", F.coalesce("label", F.lit(-1)).cast("int"))


def _feature_value(m: Column, name: str) -> Column:
    v = F.coalesce(F.try_element_at(m, F.lit(name)).try_cast("double"), F.lit(MISSING_VALUE))
    if name in RATIO_FEATURES:
        v = F.least(v, F.lit(1.0))
    return F.round(v, 5)


def dense_values(m: Column) -> Column:
    """The dense features of a parsed feature map, in model order."""
    return F.array(*[_feature_value(m, n) for n in DENSE_FEATURES])


def dense_sample(sample_features: DataFrame, actions: DataFrame, start, end, pos_rate: float = 1.0,
                 neg_rate: float = 1.0, seed: int = 7) -> DataFrame:
    """One row per (did, news_id): label and the non-zero dense features as
    1-based LIBSVM indices and values.  Rates below 1 keep rows by a
    deterministic per-key draw, positives and negatives separately."""
    rows = labelled_features(sample_features, actions, start, end)
    rows = rows.select("did", "news_id", "label", dense_values(F.col("m")).alias("x"))
    if pos_rate < 1.0 or neg_rate < 1.0:
        rate = F.when(F.col("label") > 0, F.lit(pos_rate)).otherwise(F.lit(neg_rate))
        rows = rows.where(uniform(seed, "did", "news_id") < rate)
    idx = F.filter(F.transform("x", lambda v, i: F.when(v != 0, i + 1)), lambda i: i.isNotNull())
    return rows.select("did", "news_id", "label", idx.cast("array<int>").alias("indices"),
                       F.filter("x", lambda v: v != 0).alias("values"))


def ctr_sample_dense_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return dense_sample(t.sample_features, t.actions, s, e)


def libsvm_lines(sample: DataFrame) -> DataFrame:
    """'label idx:val ...' text lines of a sample with indices/values."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda z: F.concat(z["indices"].cast("string"), F.lit(":"), z["values"].cast("string")))
    return sample.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " ")).alias("value"))


def write_libsvm(sample: DataFrame, path: str) -> None:
    libsvm_lines(sample).write.mode("overwrite").text(path)


def label_distribution(sample: DataFrame) -> DataFrame:
    return sample.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def label_distribution_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    return label_distribution(ctr_sample_dense_job(spark, root, days))


def _window_ms():
    from feedpulse.functions.dates import epoch_ms
    s, e = config.default_days(config.SAMPLE_DAYS)
    return {"lo": epoch_ms(s), "hi": epoch_ms(e)}


_SAMPLE_CTE = """
lat as (
  select did, news_id, arg_max(features, (time, features, session)) as features from sample_features
  where did is not null and news_id is not null and session is not null and time is not null
    and features is not null and time >= {lo} and time < {hi}
  group by did, news_id
),
lab as (
  select did, news_id, max(case event_id when '020103' then 1 else 3 end) as label from actions
  where event_id in ('020103', '020204', '020207') and session is not null and did is not null
    and news_id is not null and time >= {lo} and time < {hi}
  group by did, news_id
),
smp as (
  select l.did, l.news_id, cast(coalesce(b.label, -1) as integer) as label
  from lat l left join lab b on b.did = l.did and b.news_id = l.news_id
  where try(json_type(l.features::json)) = 'OBJECT'
)
"""

LABEL_DISTRIBUTION_SQL = ("with " + _SAMPLE_CTE + " select label, count(*) as rows from smp group by label").format(
    **_window_ms())

# ---------------------------------------------------------------- dense training data


def training_rows(sample: DataFrame) -> DataFrame:
    """(did, news_id, label, x, y): x = the 13 values (absent indices 0)
    plus a constant 1, y = +1 for a positive label and -1 otherwise."""
    dense = F.transform(F.sequence(F.lit(1), F.lit(len(DENSE_FEATURES))),
                        lambda i: F.coalesce(F.element_at(F.map_from_arrays("indices", "values"), i), F.lit(0.0)))
    x = F.concat(dense, F.array(F.lit(1.0)))
    return sample.select("did", "news_id", "label", x.alias("x")).withColumn(
        "y", F.when(F.col("label") > 0, F.lit(1.0)).otherwise(F.lit(-1.0)))


def _sign_flipped(train: DataFrame, seed: int = 11) -> DataFrame:
    """Rows for MLlib fits without an intercept: each row with an odd key
    hash becomes (-x, -y).  The objective depends only on y (w.x), so its
    optimum is unchanged, while the constant bias column now varies and is
    fitted and penalised like the other weights."""
    flip = F.pmod(F.xxhash64(F.lit(seed), "did", "news_id"), F.lit(2)) == 1
    fx = F.when(flip, F.transform("x", lambda v: -v)).otherwise(F.col("x"))
    fy = F.when(flip, -F.col("y")).otherwise(F.col("y"))
    return train.select(array_to_vector(fx).alias("features"), (fy > 0).cast("double").alias("target"))


def fit_linear(train: DataFrame, c: float = 1.0, kind: str = "l2_logistic",
               class_weights: dict[int, float] | None = None) -> list[float]:
    """Weights (bias last) minimising the ranker objective on ``train``:
    l2_logistic 0.5|w|^2 + C sum log-loss and l1_logistic |w|_1 + C sum
    log-loss by distributed (proximal) Newton steps; l2_svm 0.5|w|^2 + C sum
    hinge with MLlib's LinearSVC in its mean-loss form (regParam = 1/(C N)).
    ``class_weights`` ({1: w_pos, -1: w_neg}) weights the logistic loss of
    each row by its class."""
    dim = len(DENSE_FEATURES) + 1
    if kind != "l2_svm":
        data = train.select(F.lit(0).alias("model"), "x", "y")
        return [float(v) for v in fit_linear_models(data, dim, {0: c}, kind, class_weights=class_weights)[0]]
    n = train.count()
    if n == 0:
        return [0.0] * dim
    est = LinearSVC(featuresCol="features", labelCol="target", regParam=1.0 / (c * n), fitIntercept=False,
                    standardization=False, maxIter=300, tol=1e-7)
    return [float(v) for v in est.fit(_sign_flipped(train).coalesce(config.FIT_TASKS)).coefficients.toArray()]


def weights_frame(spark: SparkSession, w: list[float]) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)], "idx int, weight double")


def save_weights(weights: DataFrame, path: str) -> None:
    """Save a fitted model as its (idx, weight) rows, replacing the previous one."""
    weights.write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str) -> list[float]:
    """Weights of a saved model, in index order (the model has 14 values)."""
    return [float(r["weight"]) for r in spark.read.parquet(path).orderBy("idx").collect()]


def decision(w: list[float], x: str = "x") -> Column:
    """w . x for the array column ``x``; entries beyond the model count 0."""
    wl = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(F.col(x), wl, lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0),
                       lambda s, v: s + v)


def _dense_rows(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The dense training rows, kept (memory, then disk) for the several
    passes of a fit and the scoring that follows it."""
    return training_rows(ctr_sample_dense_job(spark, root, days)).persist()


def ranker_train_job(spark: SparkSession, root: str, c: float = 1.0,
                     class_weights: dict[int, float] | None = None) -> DataFrame:
    return weights_frame(spark, fit_linear(_dense_rows(spark, root), c, "l2_logistic", class_weights))


def ranker_l1_train_job(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    return weights_frame(spark, fit_linear(_dense_rows(spark, root), c, "l1_logistic"))


def ranker_svm_train_job(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    return weights_frame(spark, fit_linear(_dense_rows(spark, root), c, "l2_svm"))


def ranker_predict(rows: DataFrame, w: list[float]) -> DataFrame:
    s = decision(w)
    return rows.select("did", "news_id", "label", (1.0 / (1.0 + F.exp(-s))).alias("probability"),
                       F.when(s > 0, F.lit(1)).otherwise(F.lit(-1)).alias("predicted"))


def ranker_predict_job(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    rows = _dense_rows(spark, root)
    return ranker_predict(rows, fit_linear(rows, c))


def classification_metrics(scored: DataFrame, score: str = "s", positive: str = "pos") -> DataFrame:
    """Accuracy, precision, recall, F1, balanced accuracy (decision >= 0 is
    a positive prediction) and exact AUC; a zero denominator gives 0."""
    pred = F.col(score) >= 0
    truth = F.col(positive)
    c = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & truth).alias("tp"), F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"), F.count_if(~pred & ~truth).alias("tn"),
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    out = c.select(
        "rows", ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        ((recall + tnr) / 2).alias("balanced_accuracy"),
    )
    return out.crossJoin(exact_auc(scored, score, positive))


def ranker_metrics_job(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    rows = _dense_rows(spark, root)
    w = fit_linear(rows, c)
    scored = rows.select(decision(w).alias("s"), (F.col("label") > 0).alias("pos"))
    return classification_metrics(scored)


def _folds(rows: DataFrame, k: int, seed: int) -> DataFrame:
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "did", "news_id"), F.lit(k)).cast("int"))


def _held_out(rows: DataFrame, weights: dict, k: int, seed: int) -> DataFrame:
    """Decision value of each row under the model that did not see its fold."""
    wdf = rows.sparkSession.createDataFrame([(int(m), [float(v) for v in w]) for m, w in weights.items() if m < k],
                                            "fold int, w array<double>")
    scored = _folds(rows, k, seed).join(F.broadcast(wdf), "fold")
    dot = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return scored.select("did", "news_id", "label", dot.alias("s"), (F.col("label") > 0).alias("pos"))


def cross_validated(rows: DataFrame, c: float, k: int = 5, seed: int = 13) -> DataFrame:
    """Held-out decision values: each fold scored by the model fitted on the
    other folds; all k models are fitted together, each pass reading every
    row once."""
    dim = len(DENSE_FEATURES) + 1
    data = _folds(rows, k, seed).select(F.col("fold").alias("model"), "x", "y")
    # Held-out signs and ranks need weights to ~1e-6, not to the last digit.
    weights = fit_linear_models(data, dim, {m: c for m in range(k)}, holdout={m: m for m in range(k)}, rel_gain=1e-13)
    return _held_out(rows, weights, k, seed)


def ranker_cv(rows: DataFrame, c: float = 1.0, k: int = 5, seed: int = 13) -> DataFrame:
    held = cross_validated(rows, c, k, seed)
    acc = held.agg(F.count(F.lit(1)).alias("rows"),
                   F.avg(((F.col("s") >= 0) == F.col("pos")).cast("double")).alias("accuracy"))
    return acc.crossJoin(exact_auc(held, "s", "pos")).select(
        F.lit(k).alias("folds"), "rows", F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"), "auc")


def ranker_cv_job(spark: SparkSession, root: str, c: float = 1.0, k: int = 5) -> DataFrame:
    return ranker_cv(_dense_rows(spark, root), c, k)


def ranker_cost_search(spark: SparkSession, rows: DataFrame, k: int = 5, seed: int = 13, max_c: float = 1024.0,
                       patience: int = 3, tol: float = 1e-4, chunk: int = 64) -> DataFrame:
    """Cross-validated accuracy for C = 2^j from the largest power of two
    not above 1 / (N * max squared row norm), doubling until ``patience``
    successive candidates leave the full-data weights unchanged (relative
    change below ``tol``), or past ``max_c``.  Candidates are fitted
    ``chunk`` at a time: every fold model and the full model of each
    candidate in the chunk share the same passes, warm-started from the
    previous chunk's last candidate.  Exactly one row is marked best
    (highest accuracy, then smallest C)."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.max(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)).alias("r2")).first()
    n, r2 = int(stats["n"]), float(stats["r2"] or 0.0)
    if n == 0 or r2 == 0:
        return spark.createDataFrame([], "c double, accuracy double, best boolean")
    dim = len(DENSE_FEATURES) + 1
    c0 = 2.0 ** math.floor(math.log2(1.0 / (n * r2)))
    cands = []
    while c0 * 2 ** len(cands) <= max_c:
        cands.append(c0 * 2 ** len(cands))
    per = k + 1  # k fold models and the full model (holding out no fold)
    folds = _folds(rows, k, seed).select(F.col("fold").alias("model"), "x", "y").cache()
    scored_rows = _folds(rows, k, seed).select("fold", "x", (F.col("label") > 0).alias("pos")).cache()
    results, prev, same, warm, stop = [], None, 0, None, False
    for start in range(0, len(cands), chunk):
        part = cands[start:start + chunk]
        costs = {ci * per + m: cv for ci, cv in enumerate(part) for m in range(per)}
        holdout = {ci * per + m: (m if m < k else -1) for ci in range(len(part)) for m in range(per)}
        begin = {ci * per + m: warm[m] for ci in range(len(part)) for m in range(per)} if warm else None
        weights = fit_linear_models(folds, dim, costs, "l2_logistic", start=begin, holdout=holdout, rel_gain=1e-12)
        wdf = spark.createDataFrame([(ci, m, [float(v) for v in weights[ci * per + m]])
                                     for ci in range(len(part)) for m in range(k)], "cand int, fold int, w array<double>")
        held = scored_rows.join(F.broadcast(wdf), "fold").select(
            "cand", ((decision_of("x", "w") >= 0) == F.col("pos")).cast("double").alias("hit"))
        acc = {r["cand"]: float(r["a"]) for r in held.groupBy("cand").agg(F.avg("hit").alias("a")).collect()}
        for ci, cv in enumerate(part):
            results.append((float(cv), acc.get(ci, 0.0)))
            w = weights[ci * per + k]
            if prev is not None and float(np.abs(w - prev).max()) <= tol * max(float(np.abs(prev).max()), 1e-300):
                same += 1
                if same >= patience:
                    stop = True
                    break
            else:
                same = 0
            prev = w
        warm = {m: weights[(len(part) - 1) * per + m] for m in range(per)}
        if stop:
            break
    folds.unpersist()
    scored_rows.unpersist()
    best = max(results, key=lambda t: (t[1], -t[0]))
    return spark.createDataFrame([(cv, a, cv == best[0]) for cv, a in results], "c double, accuracy double, best boolean")


def decision_of(x: str, w: str) -> Column:
    """w . x for two array columns."""
    return F.aggregate(F.zip_with(F.col(x), F.col(w), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def ranker_cost_search_job(spark: SparkSession, root: str) -> DataFrame:
    return ranker_cost_search(spark, _dense_rows(spark, root))


def ranker_regression_eval(rows: DataFrame, w: list[float]) -> DataFrame:
    """MSE and squared Pearson correlation of the decision value against
    the raw label (1, 3 or -1); r2 is 0 when either side is constant."""
    p = decision(w)
    scored = rows.select(F.col("label").cast("double").alias("y"), p.alias("p"))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        F.covar_pop("y", "p").alias("both"), (F.var_pop("y") * F.var_pop("p")).alias("spread"),
    ).select("rows", F.coalesce("mse", F.lit(0.0)).alias("mse"),
             F.coalesce(F.try_divide(F.col("both") ** 2, F.col("spread")), F.lit(0.0)).alias("r2"))


def ranker_regression_eval_job(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    rows = _dense_rows(spark, root)
    return ranker_regression_eval(rows, fit_linear(rows, c))


def ranker_multiclass(spark: SparkSession, sample: DataFrame, c: float = 1.0) -> DataFrame:
    """One-vs-rest: for each label value, the regularised-bias logistic
    model of 'this label' against the rest, all fitted in the same passes.
    Rows (label, idx, weight)."""
    # The label values of the sample: a handful of distinct values.
    labels = sorted(r["label"] for r in sample.select("label").distinct().collect())
    rows = training_rows(sample)
    which = F.array(*[F.lit(v) for v in labels])
    data = rows.select(F.posexplode(which).alias("model", "one"), "x", "label").select(
        "model", "x", F.when(F.col("label") == F.col("one"), F.lit(1.0)).otherwise(F.lit(-1.0)).alias("y"))
    dim = len(DENSE_FEATURES) + 1
    weights = fit_linear_models(data, dim, {m: c for m in range(len(labels))})
    out = [(int(lab), i + 1, float(v)) for m, lab in enumerate(labels) for i, v in enumerate(weights[m])]
    return spark.createDataFrame(out, "label int, idx int, weight double")


def ranker_multiclass_job(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    return ranker_multiclass(spark, ctr_sample_dense_job(spark, root), c)
