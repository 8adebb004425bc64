"""Choosing the classifier that rates reviews, by cross-validation.

Each candidate is fitted once per fold on the other folds, and so is everything that
looks at many reviews at once: the preparation's fill values and the document frequencies
of terms. The one with the best weighted F1 is fitted again on all training reviews and saved.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.metrics import classification_metrics
from sparkworks.plans import reviews as rv
from sparkworks.plans.review_model import NUMERIC_FEATURES, split_part
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table

#: Terms are counted in this many hash buckets. A tree keeps statistics of each, so there are fewer than a single linear model could take.
TERM_BUCKETS = 1 << 12

#: Reviews that a task fits on. A tree holds a number for each feature of each of them, 16 KB a review.
TASK_REVIEWS = 8192

# All take the rating itself, a whole number from 0 to 5, as the label.
CANDIDATES = {
    "decision_tree": lambda: DecisionTreeClassifier(labelCol="rating", maxDepth=5, maxBins=16, seed=0),
    "logistic_regression": lambda: LogisticRegression(labelCol="rating", family="multinomial", maxIter=50, regParam=0.001),
    "naive_bayes": lambda: NaiveBayes(labelCol="rating", smoothing=1.0, modelType="multinomial"),
}


def fold_of(key: str = "_c0", folds: int = 3):
    """A fold from a hash of the key alone, independent of the one that sets held-out reviews apart."""
    return F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(folds)).cast("int")


def tfidf_features() -> Pipeline:
    """Weighted term counts of the review and the numeric columns, in one vector."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review", outputCol="words", pattern=rv.TOKEN_SEPARATOR, gaps=True, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="terms", stopWords=rv.STOP_WORDS, caseSensitive=True),
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=TERM_BUCKETS),
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", *NUMERIC_FEATURES], outputCol="features"),
    ])


def _featurised(fitted_on: DataFrame, typed: DataFrame, path: str) -> tuple[PipelineModel, DataFrame]:
    """The features of ``typed``, worked out with what ``fitted_on`` alone says, stored in ``path``.
    Rows are ordered by id within as many parts on every run, so that models come out the same."""
    rv.save_preparation(*rv.fit_preparation(fitted_on), f"{path}/preparation")
    state = rv.load_preparation(typed.sparkSession, f"{path}/preparation")
    prepare = lambda rows: rv.apply_preparation(rows, *state, keep=["_c0"]).distinct()
    features = tfidf_features().fit(prepare(fitted_on))
    (features.transform(prepare(typed)).select("_c0", "rating", "features").repartition("_c0").sortWithinPartitions("_c0")
     .write.mode("errorifexists").parquet(f"{path}/features"))
    features.write().save(f"{path}/feature-model")
    return features, typed.sparkSession.read.parquet(f"{path}/features")


def in_even_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in so many parts that each holds about ``TASK_REVIEWS`` at most. A stored table is
    read in parts of so many bytes, and sparse features take few."""
    parts = -(-rows.count() // TASK_REVIEWS)
    return rows if parts <= rows.rdd.getNumPartitions() else rows.repartition(parts, "_c0").sortWithinPartitions("_c0")


def _scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("rating", F.col("prediction").cast("int").alias("prediction"))


def select_classifier(typed: DataFrame, out_dir: str, folds: int = 3) -> DataFrame:
    """``(classifier, accuracy, weighted_f1, chosen)``: the mean of each measure over the folds; the
    highest weighted F1 is chosen, ties to the first name.

    ``typed`` are typed reviews. Below ``out_dir``, ``best`` holds the chosen classifier fitted on all training
    reviews, the preparation and feature model it needs, and its accuracy and weighted F1 on held-out
    reviews, which have no part in anything else. A fold that leaves nothing to fit or measure
    does not count; without any, measures are null and nothing is chosen or saved.
    """
    spark = typed.sparkSession
    train = typed.where(split_part() == "train")

    def measure(fold: int) -> list[tuple]:
        others = train.where(fold_of(folds=folds) != fold)
        if others.isEmpty() or train.where(fold_of(folds=folds) == fold).isEmpty():
            return []
        _, rows = _featurised(others, train, f"{out_dir}/fold-{fold}")
        fit, check = in_even_parts(rows.where(fold_of(folds=folds) != fold)), rows.where(fold_of(folds=folds) == fold)
        return [(name, m["accuracy"], m["weighted_f1"]) for name, candidate in CANDIDATES.items()
                for m in classification_metrics(_scored(candidate().fit(fit), check), "rating", "prediction").collect()]

    with ThreadPoolExecutor(folds) as pool:  # jobs of one fold fill the gaps of another's
        measured = [m for found in pool.map(measure, range(folds)) for m in found]
    means = {name: [sum(m[i] for m in measured if m[0] == name) / n if n else None for i in (1, 2)]
             for name in CANDIDATES for n in [sum(m[0] == name for m in measured)]}
    best = min(means, key=lambda name: (-means[name][1], name)) if measured else None
    if best:
        _, rows = _featurised(train, typed, f"{out_dir}/best")
        model = CANDIDATES[best]().fit(in_even_parts(rows.where(split_part() == "train")))
        model.write().save(f"{out_dir}/best/{best}")
        classification_metrics(_scored(model, rows.where(split_part() == "test")), "rating", "prediction").write.parquet(f"{out_dir}/best/held-out-metrics")
    return spark.createDataFrame([(name, *means[name], name == best) for name in sorted(means)],
                                 "classifier string, accuracy double, weighted_f1 double, chosen boolean")


def review_classifier_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well three classifiers rate reviews, and which of them was saved."""
    return select_classifier(rv.type_reviews(read_table(spark, data_dir, "reviews_raw")), out_dir or fresh_dir(spark, "review-classifiers"))
