"""Rating model for reviews: train, save, reload, and score in batch and from a stream.

Rows are prepared reviews with their id, one per review. A hash of the review id
splits them about 80/20, so the split is the same on every run and partitioning.
Features are the review's term counts plus the eight numeric prepared columns;
the classifier is multinomial naive Bayes with smoothing 1. Ratings are indexed
for training and mapped back, so predictions are rating values.

Three things are saved side by side: the preparation state (part-of-day index
and fill values), the feature pipeline and the classifier pipeline. Stream
scoring loads all three and never refits, so it prepares and scores a review
exactly as batch scoring does. Training itself is distributed by MLlib: one
aggregation pass over the training rows for the vocabulary and one for the
class-conditional counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer, StopWordsRemover,
                                StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.metrics import classification_metrics, metrics_from_confusion
from sparkworks.plans import reviews as rv
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table
from sparkworks.streaming import sinks, sources

NUMERIC_FEATURES = ["_c1", "_c3", "_c7", "year", "day_of_week", "is_weekend", "part_of_day", "month"]
TRAIN_SHARE = 80  # percent of the hash range that goes to training


def split_part(key: str = "_c0", train_share: int = TRAIN_SHARE):
    """``train`` or ``test`` from a hash of the key alone."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return F.when(bucket < train_share, F.lit("train")).otherwise(F.lit("test"))


def model_rows(typed: DataFrame, index: DataFrame, fills: DataFrame) -> DataFrame:
    """Prepared reviews with their id and split part, one row per review id."""
    prepared = rv.apply_preparation(typed, index, fills, keep=["_c0"]).distinct()  # copies share an id
    return prepared.withColumn("part", split_part())


#: Terms are counted in this many hash buckets. Terms that meet in one are counted
#: together; none is dropped, and no vocabulary is held on the driver.
TERM_BUCKETS = 1 << 17


def feature_pipeline() -> Pipeline:
    """Text to term counts (same tokens as the token job), then one vector with
    the numeric columns."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review", outputCol="words", pattern=rv.TOKEN_SEPARATOR, gaps=True,
                       toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="terms", stopWords=rv.STOP_WORDS, caseSensitive=True),
        HashingTF(inputCol="terms", outputCol="term_counts", numFeatures=TERM_BUCKETS),
        VectorAssembler(inputCols=["term_counts", *NUMERIC_FEATURES], outputCol="features"),
    ])


def fit_models(train: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """The fitted feature pipeline and classifier pipeline (naive Bayes, then the
    class position mapped back to its rating)."""
    features = feature_pipeline().fit(train)
    featurised = features.transform(train).withColumn("rating_text", F.col("rating").cast("string"))
    labels = StringIndexer(inputCol="rating_text", outputCol="label", stringOrderType="alphabetAsc").fit(featurised)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    nb_model = nb.fit(labels.transform(featurised))
    to_rating = IndexToString(inputCol="prediction", outputCol="predicted_rating", labels=labels.labels)
    return features, PipelineModel(stages=[nb_model, to_rating])


def predict(rows: DataFrame, features: PipelineModel, classifier: PipelineModel) -> DataFrame:
    """``(_c0, rating, prediction)`` with prediction a rating value."""
    scored = classifier.transform(features.transform(rows))
    return scored.select("_c0", "rating", F.col("predicted_rating").cast("int").alias("prediction"))


def save_models(features: PipelineModel, classifier: PipelineModel, model_dir: str) -> None:
    features.write().save(f"{model_dir}/features")
    classifier.write().save(f"{model_dir}/classifier")


def load_models(model_dir: str) -> tuple[PipelineModel, PipelineModel]:
    return PipelineModel.load(f"{model_dir}/features"), PipelineModel.load(f"{model_dir}/classifier")


def train_rating_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fit preparation, split, train and save everything under ``model_dir``;
    write held-out predictions and their metrics there too. Returns the
    held-out predictions as stored."""
    # Reading numbers and times from text is dear, and several passes need them.
    typed = rv.type_reviews(read_table(spark, data_dir, "reviews_raw")).drop("_c4", "_c8").persist()
    index, fills = rv.fit_preparation(typed)
    rv.save_preparation(index, fills, f"{model_dir}/preparation")
    index, fills = rv.load_preparation(spark, f"{model_dir}/preparation")
    rows = model_rows(typed, index, fills).persist()
    features, classifier = fit_models(rows.where(F.col("part") == "train"))
    save_models(features, classifier, model_dir)
    held_out = predict(rows.where(F.col("part") == "test"), features, classifier)
    held_out.write.mode("errorifexists").parquet(f"{model_dir}/held_out_predictions")
    rows.unpersist()
    typed.unpersist()
    stored = spark.read.parquet(f"{model_dir}/held_out_predictions")
    classification_metrics(stored, "rating", "prediction").write.mode("errorifexists").parquet(
        f"{model_dir}/held_out_metrics")
    return stored


_TRAINED: dict[tuple, str] = {}


def _table_state(table: DataFrame) -> tuple:
    """Changes when a file of a stored table is added, removed or written anew. Reads no column."""
    files = table.select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(file_path, file_modification_time))")).first())


def trained_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of a rating model trained on ``data_dir``: trained on first use and
    shared by the later jobs of the application, until the reviews change."""
    key = (spark.sparkContext.applicationId, data_dir, *_table_state(read_table(spark, data_dir, "reviews_raw")))
    if key not in _TRAINED:
        model_dir = fresh_dir(spark, "review-model")
        train_rating_model(spark, data_dir, model_dir)
        _TRAINED[key] = model_dir
    return _TRAINED[key]


def review_rating_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the rating classifier and return held-out predictions; models,
    preparation state and metrics are saved under ``model_dir``."""
    if model_dir is not None:
        return train_rating_model(spark, data_dir, model_dir)
    return spark.read.parquet(f"{trained_model(spark, data_dir)}/held_out_predictions")


def score_with_saved(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Held-out reviews scored with the models loaded back from ``model_dir``;
    scores and their accuracy and weighted F1 are written to a new folder under
    the shared root."""
    typed = rv.type_reviews(read_table(spark, data_dir, "reviews_raw"))
    index, fills = rv.load_preparation(spark, f"{model_dir}/preparation")
    features, classifier = load_models(model_dir)
    rows = model_rows(typed, index, fills).where(F.col("part") == "test")
    scored = predict(rows, features, classifier)
    dst = fresh_dir(spark, "review-reload-scores")
    scored.write.mode("errorifexists").parquet(f"{dst}/scores")
    stored = spark.read.parquet(f"{dst}/scores")
    classification_metrics(stored, "rating", "prediction").write.mode("errorifexists").parquet(
        f"{dst}/metrics")
    return stored


def review_model_reload_score(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score held-out reviews with the saved models, loaded by path (trained
    first when no model folder is given)."""
    return score_with_saved(spark, data_dir, model_dir or trained_model(spark, data_dir))


def scoring_stream(raw_stream: DataFrame, model_dir: str) -> DataFrame:
    """A stream of raw review records scored with the saved state and models.

    Copies of a review (same id) are scored once; the id set seen so far is the
    stream's only state.
    """
    spark = raw_stream.sparkSession
    index, fills = rv.load_preparation(spark, f"{model_dir}/preparation")
    features, classifier = load_models(model_dir)
    typed = rv.type_reviews(raw_stream.dropDuplicates(["_c0"]))
    prepared = rv.apply_preparation(typed, index, fills, keep=["_c0"])
    return predict(prepared, features, classifier)


def run_scoring_stream(raw_stream: DataFrame, model_dir: str, out_dir: str,
                       timeout_s: float | None = None) -> None:
    writer = sinks.append_files(scoring_stream(raw_stream, model_dir), f"{out_dir}/scored",
                                f"{out_dir}/checkpoint")
    sinks.run_available(writer, timeout_s)


def review_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The raw review export consumed as a stream and scored once per review."""
    model_dir = model_dir or trained_model(spark, data_dir)
    out = out_dir or fresh_dir(spark, "review-stream-scores")
    stream = sources.table_stream(spark, data_dir, "reviews_raw", schema=rv.RAW_SCHEMA)
    run_scoring_stream(stream, model_dir, out)
    return spark.read.parquet(f"{out}/scored")


def run_running_metrics(scored_stream: DataFrame, out_dir: str, timeout_s: float | None = None) -> None:
    """Cumulative accuracy and weighted F1 after every micro-batch.

    The state is the confusion table (rating x prediction counts). Each batch's
    metrics row is written under its batch id with overwrite, so a retried
    batch replaces its own row.
    """
    confusion = scored_stream.groupBy("rating", "prediction").agg(F.count(F.lit(1)).alias("n"))

    def to_metrics(batch: DataFrame, batch_id: int) -> DataFrame:
        m = metrics_from_confusion(batch, "rating", "prediction")
        return m.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.col("n").alias("n_scored"),
                        "accuracy", "weighted_f1")

    writer = sinks.batch_log(confusion, f"{out_dir}/metrics", f"{out_dir}/checkpoint", "complete",
                             transform=lambda b, i: to_metrics(b, i).drop("batch_id"))
    sinks.run_available(writer, timeout_s)


def review_stream_running_metrics(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Running metrics of the streamed rating predictions, one row per micro-batch."""
    out = out_dir or fresh_dir(spark, "review-running-metrics")
    review_stream_scoring(spark, data_dir, model_dir, f"{out}/scoring")
    scored = sources.parquet_stream(spark, f"{out}/scoring/scored")
    run_running_metrics(scored, out)
    log = spark.read.parquet(f"{out}/metrics")
    return log.select(F.col("batch_id").cast("bigint"), "n_scored", "accuracy", "weighted_f1")
