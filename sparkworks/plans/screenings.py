"""Labelled health screenings: typing, profiles, a stable split, scaled
features, correlations and a comparison of scalers and classifiers.

The measurements arrive as text from a CSV with header. Integer measurements
truncate toward zero; fractional ones (glucose, skin thickness, BMI, pedigree)
stay fractional. Usable rows have all eight measurements and an outcome of
``0`` or ``1``. The split hashes the screening id alone, so every candidate
model sees the same split on any run or partitioning.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.parsing import parse_decimal, parse_int_truncated
from sparkworks.operators import stats
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table

MEASUREMENTS = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]
INT_MEASUREMENTS = ["pregnancies", "blood_pressure", "insulin", "age"]
TYPED_COLUMNS = ["screening_id", *MEASUREMENTS, "outcome"]
TRAIN_SHARE = 80
SEED = 42


def read_screenings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A screenings CSV with header, every field as text."""
    return spark.read.option("header", "true").option("escape", '"').schema(
        ", ".join(["screening_id bigint"] + [f"{c} string" for c in MEASUREMENTS + ["outcome"]])).csv(path)


def type_screenings(raw: DataFrame) -> DataFrame:
    """One row per screening id with numeric measurements; junk becomes null."""
    cols = [F.col("screening_id")]
    for c in MEASUREMENTS:
        cols.append((parse_int_truncated(c) if c in INT_MEASUREMENTS else parse_decimal(c)).alias(c))
    # Rows sharing an id are copies: a whole-row distinct drops them with a hash
    # aggregate that also removes copies before the shuffle.
    return raw.select("screening_id", *MEASUREMENTS, "outcome").distinct().select(*cols, "outcome")


def split_bucket(key: str) -> Column:
    """0..99 from the first 32 bits of the MD5 of the key's text: a hash that
    other engines compute the same way."""
    h = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(100))


def usable(typed: DataFrame) -> DataFrame:
    """Rows with every measurement and a 0/1 outcome, with their split part."""
    filled = F.lit(True)
    for c in MEASUREMENTS:
        filled = filled & F.col(c).isNotNull()
    part = F.when(split_bucket("screening_id") < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test"))
    return typed.where(filled & F.col("outcome").isin("0", "1")).withColumn("part", part)


def centered_features(rows: DataFrame) -> DataFrame:
    """``(screening_id, features)``: measurements minus their means over ``rows``.

    The eight means come from one aggregate, used as a single scalar subquery;
    the subtraction is a projection.
    """
    means = rows.select(F.struct(*[F.avg(F.col(c).cast("double")).alias(c) for c in MEASUREMENTS])).scalar()
    return rows.select("screening_id", F.array(*[F.col(c).cast("double") - means.getField(c)
                                                 for c in MEASUREMENTS]).alias("features"))


def unit_norm_features(rows: DataFrame) -> DataFrame:
    """``(screening_id, features)``: each row divided by its Euclidean norm; zeros stay zeros."""
    xs = [F.col(c).cast("double") for c in MEASUREMENTS]
    norm = F.sqrt(sum((x * x for x in xs[1:]), xs[0] * xs[0]))
    return rows.select("screening_id", F.array(*[F.when(norm > 0, x / norm).otherwise(x) for x in xs])
                       .alias("features"))


SCALERS = {
    "center": lambda: StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=False),
    "unit_norm": lambda: Normalizer(inputCol="raw", outputCol="features", p=2.0),
}
CLASSIFIERS = {
    "logistic": lambda: LogisticRegression(maxIter=100, regParam=0.0),
    "random_forest": lambda: RandomForestClassifier(numTrees=10, maxDepth=5, impurity="gini", seed=SEED),
    "decision_tree": lambda: DecisionTreeClassifier(maxDepth=5, impurity="gini", seed=SEED),
}


def in_order(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows`` dealt to a set number of partitions by id and sorted. Forests draw their
    samples by partition and place, so a model then depends on the rows alone and
    not on how they arrived. Raise ``partitions`` with the size of the data."""
    return rows.repartition(partitions, "screening_id").sortWithinPartitions("screening_id")


def compare_classifiers(rows: DataFrame, parallelism: int = 6, partitions: int = 16) -> DataFrame:
    """``(scaler, classifier, accuracy)`` for every scaler and classifier, each
    fitted as one pipeline (assemble, scale, classify) on the training part and
    scored on the test part. The split is computed once and cached for the six
    fits. The order and partitioning of ``rows`` change nothing."""
    spark = rows.sparkSession
    data = in_order(rows, partitions).select(*[F.col(c).cast("double") for c in MEASUREMENTS],
                                             F.col("outcome").cast("double").alias("label"), "part").persist()
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")

    def evaluate(candidate: tuple[str, str]) -> tuple[str, str, float | None]:
        s_name, c_name = candidate
        model = Pipeline(stages=[VectorAssembler(inputCols=MEASUREMENTS, outputCol="raw"), SCALERS[s_name](),
                                 CLASSIFIERS[c_name]()]).fit(train)
        acc = model.transform(test).select(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        return s_name, c_name, float(acc) if acc is not None else None

    # The six fits are independent; like MLlib's tuning ``parallelism`` they
    # run as concurrent Spark jobs over the one cached split.
    candidates = [(s_name, c_name) for s_name in SCALERS for c_name in CLASSIFIERS]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, candidates))
    data.unpersist()
    return spark.createDataFrame(results, "scaler string, classifier string, accuracy double")


def outcome_profile(typed: DataFrame) -> DataFrame:
    """``(outcome, measurement, n, mean, stddev)``: per outcome label (null
    included) and measurement, the non-null count, mean and sample standard
    deviation, all in one aggregate pass."""
    aggs = []
    for c in MEASUREMENTS:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"), F.stddev_samp(x).alias(f"sd__{c}")]
    per = typed.groupBy("outcome").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("measurement"), F.col(f"n__{c}").alias("n"),
                              F.col(f"mean__{c}").alias("mean"), F.col(f"sd__{c}").alias("stddev"))
                     for c in MEASUREMENTS])
    return per.select("outcome", F.inline(rows))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_screenings(read_table(spark, data_dir, "screenings"))


def screening_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening measurements cast from text, one row per id."""
    return _typed(spark, data_dir)


def screening_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screenings per outcome text, null first."""
    return (_typed(spark, data_dir).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("outcome").asc_nulls_first()))


def screening_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per typed column."""
    return stats.null_profile(_typed(spark, data_dir), TYPED_COLUMNS)


def screening_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test part of every usable screening."""
    return usable(_typed(spark, data_dir)).select("screening_id", "part")


def screening_centered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centred measurement vectors of the usable screenings."""
    return centered_features(usable(_typed(spark, data_dir)))


def screening_unit_norm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length measurement vectors of the usable screenings."""
    return unit_norm_features(usable(_typed(spark, data_dir)))


def screening_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the measurements and the outcome."""
    rows = usable(_typed(spark, data_dir)).withColumn("outcome", F.col("outcome").cast("double"))
    return stats.pearson_matrix(rows, MEASUREMENTS + ["outcome"])


def screening_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and deviation of each measurement per outcome label."""
    return outcome_profile(_typed(spark, data_dir))


def compare_classifiers_on_file(spark: SparkSession, path: str) -> DataFrame:
    """Held-out accuracy of two scalers times three classifiers, on a screenings CSV file."""
    return compare_classifiers(usable(type_screenings(read_screenings_csv(spark, path))))


#: Measurements in which 0 stands for a missing value.
ZERO_IS_MISSING = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]


def risk_scores(typed: DataFrame, partitions: int = 16) -> DataFrame:
    """``(screening_id, outcome, risk)`` for every screening with all eight measurements:
    the probability of outcome ``1`` by a logistic regression on the training part.

    A measurement of 0 that stands for a missing one counts as such. Without training
    rows there is no model and the risk is null; where they all have one outcome, that is certain.
    """
    columns = [F.col(c).cast("double").alias(c) for c in MEASUREMENTS]
    missing = [(F.col(c) == 0).cast("double").alias(f"no_{c}") for c in ZERO_IS_MISSING]
    inputs = VectorAssembler(inputCols=MEASUREMENTS + [f"no_{c}" for c in ZERO_IS_MISSING], outputCol="features")
    rows = inputs.transform(typed.dropna(subset=MEASUREMENTS).select("screening_id", "outcome", *columns, *missing))
    train = in_order(usable(typed).where("part = 'train'").select("screening_id").join(rows, "screening_id"), partitions).select(
        "features", F.col("outcome").cast("double").alias("label"))
    outcomes = [r[0] for r in train.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return rows.select("screening_id", "outcome", F.lit(outcomes[0] if outcomes else None).cast("double").alias("risk"))
    model = LogisticRegression(maxIter=100).fit(train)
    # The last digits depend on the order in which partial sums arrive.
    risk = F.round(F.get(vector_to_array(F.col("probability")), 1), 9)
    return model.transform(rows).select("screening_id", "outcome", risk.alias("risk"))


#: Measurements in which 0 stands for "not measured".
ZERO_IS_MISSING = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]
#: A fit that has a maximum is found in far fewer steps; without one, weights grow with every step.
FIT_STEPS = 25


def rank_shares(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """``keep`` and ``columns``, each value replaced by its mean rank among all rows, divided by their number.

    Only the distinct values of a column are ordered. They are few for measurements of limited
    precision, so each lookup is a join with a small stored table.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "rank-shares")
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                             for c in columns])).alias("v")).groupBy("v.column", "v.value").count()
    column = Window.partitionBy("column")
    upto = F.sum("count").over(column.orderBy("value"))
    values.select("column", "value", ((upto - (F.col("count") - 1) / 2) / F.sum("count").over(column)).alias("share")).write.parquet(path)
    shares = spark.read.parquet(path)
    for c in columns:
        rows = rows.withColumn(c, F.col(c).cast("double")).join(
            shares.where(F.col("column") == c).select(F.col("value").alias(c), F.col("share").alias(f"_{c}")), c)
    return rows.select(*keep, *[F.col(f"_{c}").alias(c) for c in columns])


def risk_factors(typed: DataFrame) -> DataFrame:
    """``(measurement, n_rows, odds_ratio, ci_low, ci_high)``: by how much the odds of a positive outcome
    grow from the lowest to the highest value of a measurement, all others held equal, with 95% limits.

    Rows with a missing measurement are left out. Measurements enter a logistic model without penalty by the share of their
    rank, so their unit has no influence. Where no unique finite fit exists, the last three are null.
    """
    spark, path = typed.sparkSession, fresh_dir(typed.sparkSession, "risk-factors")
    measured = usable(typed)
    for c in ZERO_IS_MISSING:
        measured = measured.where(F.col(c) != 0)
    rank_shares(measured, MEASUREMENTS, ["outcome"]).write.parquet(path)
    rows = VectorAssembler(inputCols=MEASUREMENTS, outputCol="features").transform(
        spark.read.parquet(path).withColumn("outcome", F.col("outcome").cast("double")))
    n, varied = rows.count(), all(rows.agg(*[F.min(c) < F.max(c) for c in [*MEASUREMENTS, "outcome"]]).first())
    found = [(None, None, None)] * len(MEASUREMENTS)
    if varied:
        model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="outcome", maxIter=FIT_STEPS, tol=1e-10).fit(rows)
        if model.summary.numIterations < FIT_STEPS and (errors := _standard_errors(model)):
            found = [tuple(math.exp(w + z * e) for z in (0, -1.96, 1.96)) for w, e in zip(model.coefficients.tolist(), errors)]
    return spark.createDataFrame([(c, n, *f) for c, f in zip(MEASUREMENTS, found)],
                                 "measurement string, n_rows bigint, odds_ratio double, ci_low double, ci_high double")


def _standard_errors(model) -> list[float] | None:
    """Standard errors of the weights; none where measurements determine each other, so that many fits are equally good."""
    try:
        return model.summary.coefficientStandardErrors
    except UnsupportedOperationException:
        return None


def screening_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measurements go with a positive outcome when all others are held equal."""
    return risk_factors(_typed(spark, data_dir))


def risk_scores_of_file(spark: SparkSession, path: str) -> DataFrame:
    """The risk of a positive outcome for every complete screening of a CSV file."""
    return risk_scores(type_screenings(read_screenings_csv(spark, path)))


# DuckDB statements stating what the screening queries return, over the stored tables.

def _num(c: str) -> str:
    pat = r"'^[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$'"
    d = f"TRY_CAST(regexp_extract({c}, {pat}, 1) AS DOUBLE)"
    if c in INT_MEASUREMENTS:
        return (f"CASE WHEN regexp_matches({c}, {pat}) AND {d} > -2147483649.0 AND {d} < 2147483648.0 "
                f"THEN CAST(trunc({d}) AS INTEGER) END")
    return f"CASE WHEN regexp_matches({c}, {pat}) THEN {d} END"


_SCREENING_CTE = f"""
WITH typed AS (
  SELECT screening_id, {', '.join(f'{_num(c)} AS {c}' for c in MEASUREMENTS)}, outcome
  FROM (SELECT DISTINCT ON (screening_id) * FROM screenings)
), usable AS (
  SELECT *, CASE WHEN ('0x' || substr(md5(CAST(screening_id AS VARCHAR)), 1, 8))::BIGINT % 100 < {TRAIN_SHARE}
                 THEN 'train' ELSE 'test' END AS part
  FROM typed WHERE {' AND '.join(f'{c} IS NOT NULL' for c in MEASUREMENTS)} AND outcome IN ('0', '1')
)
"""

SCREENING_TYPED_SQL = _SCREENING_CTE + "SELECT * FROM typed"
SCREENING_CLASS_COUNTS_SQL = _SCREENING_CTE + "SELECT outcome, CAST(count(*) AS BIGINT) AS n FROM typed GROUP BY outcome"
SCREENING_NULL_PROFILE_SQL = _SCREENING_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM typed" for c in TYPED_COLUMNS)
SCREENING_SPLIT_SQL = _SCREENING_CTE + "SELECT screening_id, part FROM usable"
SCREENING_CENTERED_FEATURES_SQL = _SCREENING_CTE + "SELECT screening_id, [{}] AS features FROM usable".format(
    ", ".join(f"CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()" for c in MEASUREMENTS))
SCREENING_UNIT_NORM_FEATURES_SQL = _SCREENING_CTE + """
SELECT screening_id, [{}] AS features
FROM (SELECT *, sqrt({}) AS norm FROM usable)
""".format(", ".join(f"CASE WHEN norm > 0 THEN {c} / norm ELSE CAST({c} AS DOUBLE) END" for c in MEASUREMENTS),
           " + ".join(f"CAST({c} AS DOUBLE) * {c}" for c in MEASUREMENTS))
SCREENING_CORRELATION_MATRIX_SQL = _SCREENING_CTE + ", src AS (SELECT * REPLACE (CAST(outcome AS DOUBLE) AS outcome) FROM usable)" + \
    stats.pearson_sql([(a, b) for a in MEASUREMENTS + ["outcome"] for b in MEASUREMENTS + ["outcome"]], "src")
SCREENING_OUTCOME_PROFILE_SQL = _SCREENING_CTE + "\nUNION ALL\n".join(
    f"SELECT outcome, '{c}' AS measurement, CAST(count({c}) AS BIGINT) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM typed GROUP BY outcome" for c in MEASUREMENTS)
