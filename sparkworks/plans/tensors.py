"""A classifier for raw training tensors, with features learnt from their pixels.

Pixels are averaged over small squares, which Python does in Arrow batches; the
principal components of those averages over the training rows are the features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.metrics import classification_metrics
from sparkworks.session import fresh_dir, ship_package
from sparkworks.sources.tables import read_table

CHANNELS, SIDE = 3, 32
TEST_BATCH = "test_batch"


def labelled_tensors(tensors: DataFrame) -> DataFrame:
    """Each tensor with a label from 0 to 9 once."""
    return tensors.select("tensor_id", "batch_name", "label", "pixels").where("label BETWEEN 0 AND 9").distinct()


def pooled_pixels(tensors: DataFrame, square: int = 4) -> DataFrame:
    """``tensors`` with ``pooled``, the mean of every ``square`` x ``square`` pixels of each
    channel, in place of ``pixels`` (channel by channel, rows from the top)."""
    ship_package(tensors.sparkSession)
    others = [c for c in tensors.columns if c != "pixels"]
    cells = SIDE // square

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels = [np.frombuffer(p.as_buffer(), np.uint8) for p in batch.column(len(others))]
            blocks = np.array(pixels).reshape(-1, CHANNELS, cells, square, cells, square).mean(axis=(3, 5)) / 255
            pooled = pa.array(list(blocks.reshape(len(pixels), -1)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pooled], names=[*others, "pooled"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in tensors.select(*others).dtypes)
    return tensors.select(*others, "pixels").mapInArrow(pool, f"{schema}, pooled array<double>")


def classify_tensors(tensors: DataFrame, out_dir: str, components: int = 24, partitions: int = 16) -> DataFrame:
    """``(tensor_id, label, prediction)`` for the labelled tensors of the test batch.

    Scaling, components and a logistic regression are fitted to the other batches alone.
    Model, predictions, and their accuracy and weighted F1 are saved below ``out_dir``.
    Rows are dealt to ``partitions`` by id and sorted, so the order of the input does not
    change the sums behind the model.
    """
    spark = tensors.sparkSession
    rows = pooled_pixels(labelled_tensors(tensors)).select(
        "tensor_id", "batch_name", "label", array_to_vector("pooled").alias("pooled"))
    rows.repartition(partitions, "tensor_id").sortWithinPartitions("tensor_id").write.parquet(f"{out_dir}/features")
    rows = spark.read.parquet(f"{out_dir}/features")
    train, test = rows.where(F.col("batch_name") != TEST_BATCH), rows.where(F.col("batch_name") == TEST_BATCH)
    model = Pipeline(stages=[
        StandardScaler(inputCol="pooled", outputCol="scaled", withMean=True),
        PCA(k=components, inputCol="scaled", outputCol="features"),
        LogisticRegression(regParam=0.01, family="multinomial")]).fit(train)
    model.write().save(f"{out_dir}/model")
    scored = model.transform(test).select("tensor_id", "label", F.col("prediction").cast("int").alias("prediction"))
    scored.write.parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    classification_metrics(stored, "label", "prediction").write.parquet(f"{out_dir}/metrics")
    return stored


def tensor_label_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted labels of the test batch by a classifier trained on the other batches."""
    return classify_tensors(read_table(spark, data_dir, "image_tensors"), out_dir or fresh_dir(spark, "tensor-classifier"))
