"""Heart-patient table: missing-value handling, profiling and a disease-risk score.

Missing means NULL or NaN in this table. The risk score is a logistic regression
fitted with Spark MLlib on the clinical columns, with missing values imputed and
flagged. Each labelled patient is scored by a model fitted without that
patient's label (k-fold cross-fitting on a hash of the patient id); unlabelled
patients are scored by a model fitted on every labelled patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.missing import drop_missing, fill_missing, impute_mean, nan_to_null
from tidepool.operators.profile import profile_columns

HEART_COLUMNS = [
    "patient_id", "age", "gender", "chest_pain", "resting_blood_pressure", "serum_cholestoral",
    "fasting_blood_sugar", "resting_electro", "max_heart_rate", "exer_angina", "oldpeak", "slope",
    "num_vessels_flour", "thal", "has_heart_disease",
]
LABEL, POSITIVE, NEGATIVE = "has_heart_disease", "yes", "no"
THAL_FILL = 999
CATEGORICAL = ["gender", "chest_pain", "resting_electro", "slope", "thal"]


def status(heart: DataFrame) -> DataFrame:
    return profile_columns(heart)


def complete_rows(heart: DataFrame) -> DataFrame:
    return drop_missing(heart)


def gaps_as_null(heart: DataFrame) -> DataFrame:
    return nan_to_null(heart)


def gap_fill(heart: DataFrame) -> DataFrame:
    """Missing thal becomes 999 and missing vessel counts their mean; every other
    value, NaN in other columns included, is unchanged."""
    filled = impute_mean(heart, "num_vessels_flour")
    return fill_missing(filled, {"thal": THAL_FILL}).select(*heart.columns)


def _features(heart: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric feature columns with missing values as NULL plus one indicator per
    column that can be missing; categorical codes become text for encoding."""
    from tidepool.sources.zones import shared_root
    shared_root(heart.sparkSession)
    df = nan_to_null(heart)
    numeric = [c for c in HEART_COLUMNS if c not in ("patient_id", LABEL, "gender")]
    cols = {f"__miss_{c}": F.col(c).isNull().cast("double") for c in numeric}
    cols.update({f"__num_{c}": F.col(c).cast("double") for c in numeric})
    cols.update({f"__cat_{c}": F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in CATEGORICAL})
    cols["__label"] = F.when(F.col(LABEL) == POSITIVE, 1.0).when(F.col(LABEL) == NEGATIVE, 0.0)
    return df.withColumns(cols), numeric


def _feature_pipeline(numeric: list[str]):
    """Imputation, encoding and scaling: statistics of the features only, never of
    the labels, so one fit serves every fold."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    num_in = [f"__num_{c}" for c in numeric]
    num_out = [f"__imp_{c}" for c in numeric]
    cats = [f"__cat_{c}" for c in CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=num_in, outputCols=num_out, strategy="median", relativeError=0.001),
        StringIndexer(inputCols=cats, outputCols=[c + "_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_idx" for c in cats], outputCols=[c + "_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=num_out + [f"__miss_{c}" for c in numeric] + [c + "_vec" for c in cats],
                        outputCol="__raw_features"),
        StandardScaler(inputCol="__raw_features", outputCol="__features", withMean=False, withStd=True),
    ])


def _classifier():
    from pyspark.ml.classification import LogisticRegression
    return LogisticRegression(featuresCol="__features", labelCol="__label", regParam=0.01,
                              elasticNetParam=0.0, maxIter=50, probabilityCol="__prob")


def _positive_probability(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return scored.select("patient_id", vector_to_array("__prob")[1].alias("p_disease"))


def disease_risk(heart: DataFrame, folds: int = 5, seed: int = 7, parallelism: int | None = None) -> DataFrame:
    """Probability of heart disease for every patient (``patient_id``,
    ``p_disease``). Labelled patients are scored out of fold; the featurised
    table is checkpointed once and shared by every fit. The fold models are
    independent, so up to ``parallelism`` of them (all by default) are fitted
    at the same time, each as its own Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    df, numeric = _features(heart)
    df = df.withColumn("__fold", F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(folds)))
    features = (_feature_pipeline(numeric).fit(df).transform(df)
                .select("patient_id", "__fold", "__label", "__features")
                .checkpoint(eager=True))
    labelled = features.where(F.col("__label").isNotNull())
    unlabelled = features.where(F.col("__label").isNull())
    # (training rows, rows to score) per model: one per fold, then all labelled for the unlabelled.
    tasks = [(labelled.where(F.col("__fold") != k), labelled.where(F.col("__fold") == k)) for k in range(folds)]
    tasks.append((labelled, unlabelled))

    def fit_and_score(task):
        train, score = task
        return _positive_probability(_classifier().fit(train).transform(score))

    with ThreadPoolExecutor(max_workers=parallelism or len(tasks)) as pool:
        parts = list(pool.map(fit_and_score, tasks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pairwise_auc(scores: DataFrame, heart: DataFrame) -> float:
    """Share of (positive, negative) labelled pairs in which the positive scores
    higher, ties counting half. Patients are counted per distinct score and the
    negatives below each score come from a distributed running sum, so no pairs
    are formed."""
    from tidepool.operators.order import running_sum
    labelled = (scores.join(heart.select("patient_id", LABEL), "patient_id")
                      .where(F.col(LABEL).isin(POSITIVE, NEGATIVE)))
    per_score = labelled.groupBy("p_disease").agg(
        F.count_if(F.col(LABEL) == POSITIVE).alias("pos"),
        F.count_if(F.col(LABEL) == NEGATIVE).alias("neg"))
    cumulative = running_sum(per_score, "neg", [F.col("p_disease").asc()], "neg_upto")
    stats = cumulative.agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") + F.col("neg") / 2)).alias("wins"),
        F.sum("pos").alias("npos"), F.sum("neg").alias("nneg")).first()
    if not stats.npos or not stats.nneg:
        return float("nan")
    return float(stats.wins) / (stats.npos * stats.nneg)


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw table registered under its own name.

_DOUBLES = ("oldpeak", "num_vessels_flour", "thal")


def _nan_sql(c: str) -> str:
    # Tested through the text form, which also catches NaNs with unusual bit patterns.
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan')"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {_nan_sql(c)})" if c in _DOUBLES else f"({c} IS NULL)"


HEART_COMPLETE_ROWS_SQL = "SELECT * FROM heart_patients WHERE NOT (" + " OR ".join(
    _missing_sql(c) for c in HEART_COLUMNS) + ")"
HEART_GAPS_AS_NULL_SQL = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN {_nan_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES) + ") FROM heart_patients"
HEART_GAP_FILL_SQL = f"""
SELECT * REPLACE (
  CASE WHEN {_missing_sql("num_vessels_flour")}
       THEN (SELECT avg(num_vessels_flour) FROM heart_patients WHERE NOT {_missing_sql("num_vessels_flour")})
       ELSE num_vessels_flour END AS num_vessels_flour,
  CASE WHEN {_missing_sql("thal")} THEN 999 ELSE thal END AS thal)
FROM heart_patients"""
_TYPES = {c: ("double" if c in _DOUBLES else "string" if c in ("gender", LABEL) else "bigint") for c in HEART_COLUMNS}
HEART_STATUS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS variable, '{_TYPES[c]}' AS dtype,
       COUNT(*) FILTER (WHERE {_missing_sql(c)}) AS n_missing,
       COUNT(*) FILTER (WHERE {_missing_sql(c)}) / COUNT(*) AS p_missing,
       {f'COUNT(*) FILTER (WHERE {c} = 0)' if _TYPES[c] != 'string' else 'CAST(0 AS BIGINT)'} AS n_zero,
       {f'COUNT(*) FILTER (WHERE {c} = 0)' if _TYPES[c] != 'string' else '0'} / COUNT(*) AS p_zero,
       COUNT(DISTINCT {f'CASE WHEN {_nan_sql(c)} THEN NULL ELSE {c} END' if c in _DOUBLES else c}) AS n_distinct
       FROM heart_patients""" for c in HEART_COLUMNS)


def correlations(heart: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of clinical values, and of each with the disease (yes is 1, no 0), over the
    patients who have both: variable_1, variable_2 (in table order), n_patients and correlation, NULL where
    a value is the same for all of them. Pairs are summed up in each task before they are shuffled."""
    names = [c for c in HEART_COLUMNS if c not in ("patient_id", "gender")]
    disease = F.when(F.col(LABEL) == POSITIVE, 1.0).when(F.col(LABEL) == NEGATIVE, 0.0)
    number = {c: disease if c == LABEL else F.col(c).cast("double") for c in names}
    present = {c: F.when(F.abs(v) < float("inf"), v) for c, v in number.items()}  # NaN counts as more than infinity
    pairs = [F.struct(F.lit(a).alias("variable_1"), F.lit(b).alias("variable_2"), present[a].alias("x"), present[b].alias("y"))
             for i, a in enumerate(names) for b in names[i + 1:]]
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return heart.select(F.inline(F.array(*pairs))).groupBy("variable_1", "variable_2").agg(
        F.count_if(both).alias("n_patients"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
