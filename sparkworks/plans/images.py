"""Image files and model outputs: catalogue, class balance, top classes, modal
predictions, model comparison and metrics, plus raw training tensors.

Files are rows ``(path, modification_time, length, content)``, as Spark's
``binaryFile`` source reads a folder tree. Model outputs are one row per image
and model with the raw class scores. Everything here is native Spark: the PNG
size comes from the header bytes, the top class from array functions, and the
summaries are two-level aggregates that combine inside each task before the
shuffle, so a dominant class or model does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.common import as_col
from sparkworks.functions.images import channels_last_bytes, label_below, name_matches, png_size
from sparkworks.operators.metrics import classification_metrics, metrics_from_confusion
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table
from sparkworks.streaming import sinks, sources

IMAGE_ROOT = "images/train"
# The five image models whose outputs are compared, in column order.
MODEL_NAMES = ["compact_v2", "dense_v1", "classic_v1", "shuffle_v2", "residual_v1"]
TENSOR_SHAPE = (3, 32, 32)  # channels, height, width of a raw training tensor


def read_image_files(spark: SparkSession, root: str, glob: str = "*.png") -> DataFrame:
    """Files under ``root`` at any depth whose name matches ``glob``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root)
            .withColumnRenamed("modificationTime", "modification_time"))


def catalog(files: DataFrame, glob: str = "*.png", root: str = IMAGE_ROOT, size=png_size) -> DataFrame:
    """``(path, modification_time, label, size, content)`` of files matching
    ``glob``; label is the folder below ``root``; ``size`` reads the pixel size
    from the bytes (the PNG header by default, in the JVM)."""
    return files.where(name_matches("path", glob)).select(
        "path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
        label_below("path", root).alias("label"), size("content").alias("size"), "content")


def top_class(scores: DataFrame, classes: DataFrame) -> DataFrame:
    """Per model output with scores: the first position of the largest score,
    its class name and description, and the raw score."""
    best = F.array_max("scores")
    picked = scores.where(F.col("scores").isNotNull()).select(
        "score_id", "path", "model_name",
        (F.array_position("scores", best) - 1).cast("int").alias("class_index"), best.alias("score"))
    return picked.join(classes.select("class_index", "class_name", "description"), "class_index", "left") \
        .select("score_id", "path", "model_name", "class_index", "class_name", "description", "score")


def labelled(top: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """Top-class rows of images that lie in a label folder, with that label."""
    return top.withColumn("label", label_below("path", root)).where(F.col("label") != "")


def modal_prediction(top: DataFrame) -> DataFrame:
    """``(label, model_name, prediction, n, n_total)``: the most frequent
    description per label and model, ties to the smallest description."""
    counts = labelled(top).groupBy("label", "model_name", "description").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("label", "model_name").agg(
        F.min_by(F.struct("description", "n"), F.struct((-F.col("n")).alias("k"), F.col("description")))
        .alias("best"),
        F.sum("n").alias("n_total")).select(
        "label", "model_name", F.col("best.description").alias("prediction"), F.col("best.n").alias("n"),
        F.col("n_total").cast("bigint").alias("n_total"))


def model_comparison(modal: DataFrame, models: list[str] | None = None) -> DataFrame:
    """One row per label, one column per model holding its modal prediction."""
    return modal.groupBy("label").pivot("model_name", models or MODEL_NAMES).agg(F.first("prediction"))


def predicted_label(description) -> Column:
    """The description up to its first comma (all of it when there is none)."""
    return F.split(as_col(description), ",", 2).getItem(0)


def model_metrics(top: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 per model against the folder labels."""
    rows = labelled(top).select("model_name", F.col("label").alias("truth"),
                                predicted_label("description").alias("predicted"))
    return classification_metrics(rows, "truth", "predicted", ["model_name"])


def label_suspects(scores: DataFrame, classes: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """``(path, label, predicted, p_predicted, p_label, n_scores)`` of images that the models together
    take for something else than their folder says.

    Scores become probabilities within each output, those of classes with one word (the description up to its
    first comma) are added, and an image's outputs are averaged. The likeliest word is
    ``predicted``; probabilities that agree to 12 digits tie, and the smallest word wins.
    """
    rows = scores.where(F.col("scores").isNotNull()).withColumn("label", label_below("path", root)).where("label <> ''")
    shifted = rows.select("path", "label", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))).alias("e"))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    each = shifted.select("path", "label", total.alias("total"), F.posexplode("e").alias("class_index", "e"))
    words = classes.select("class_index", predicted_label("description").alias("word"))
    per_word = each.join(words, "class_index", "left").groupBy("path", "label", "word").agg(
        F.sum(F.col("e") / F.col("total")).alias("p"), F.count_if(F.col("class_index") == 0).alias("outputs"))
    order = F.when(F.col("word").isNotNull(), F.struct((-F.round("p", 12)).alias("p"), "word"))
    best = per_word.groupBy("path", "label").agg(
        F.min_by(F.struct("word", "p"), order).alias("best"), F.sum("outputs").alias("n_scores"),
        F.coalesce(F.max(F.when(F.col("word") == F.col("label"), F.col("p"))), F.lit(0.0)).alias("p_label"))
    return best.where(F.col("best.word") != F.col("label")).select(
        "path", "label", F.col("best.word").alias("predicted"), (F.col("best.p") / F.col("n_scores")).alias("p_predicted"),
        (F.col("p_label") / F.col("n_scores")).alias("p_label"), "n_scores")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(read_table(spark, data_dir, "image_files"))


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_class(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "model_classes"))


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of the PNG files with label and pixel size."""
    return _catalog(spark, data_dir)


def image_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued images per label, by label."""
    return _catalog(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy("label")


def image_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-scoring class of every model output."""
    return _top(spark, data_dir)


def image_label_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images that probably lie in the wrong label folder."""
    return label_suspects(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "model_classes"))


def image_modal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent prediction per true label and model."""
    return modal_prediction(_top(spark, data_dir))


def image_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal predictions of the five models side by side, per label."""
    return model_comparison(modal_prediction(_top(spark, data_dir)))


def image_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each model."""
    return model_metrics(_top(spark, data_dir))


def run_model_metrics_stream(scores: DataFrame, classes: DataFrame, out_dir: str,
                             timeout_s: float | None = None) -> None:
    """Running per-model metrics over a stream of model outputs. The state is
    the confusion counts per model; after each micro-batch every model's
    cumulative metrics are written under the batch id."""
    top = labelled(top_class(scores, classes))
    confusion = (top.select("model_name", F.col("label").alias("truth"),
                            predicted_label("description").alias("predicted"))
                 .groupBy("model_name", "truth", "predicted").agg(F.count(F.lit(1)).alias("n")))
    writer = sinks.batch_log(confusion, f"{out_dir}/metrics", f"{out_dir}/checkpoint", "complete",
                             transform=lambda b, i: metrics_from_confusion(b, "truth", "predicted", "n",
                                                                           ["model_name"]))
    sinks.run_available(writer, timeout_s)


def image_model_running_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-model metrics kept up to date as model outputs stream in; returns
    each model's latest metrics."""
    out = out_dir or fresh_dir(spark, "image-running-metrics")
    scores = sources.table_stream(spark, data_dir, "model_scores",
                                  schema="score_id bigint, path string, model_name string, scores array<float>")
    run_model_metrics_stream(scores,
                             read_table(spark, data_dir, "model_classes"), out)
    return sinks.latest_per_key(spark.read.parquet(f"{out}/metrics"), ["model_name"])


def distinct_tensors(tensors: DataFrame) -> DataFrame:
    """One row per tensor id; rows sharing an id are copies, so a whole-row
    distinct (a hash aggregate) is enough."""
    return tensors.select("tensor_id", "batch_name", "label", "pixels").distinct()


def tensors_channels_last(tensors: DataFrame, shape=TENSOR_SHAPE) -> DataFrame:
    """``(tensor_id, label, pixels)`` with pixels as channel-last byte values."""
    c, h, w = shape
    return tensors.select("tensor_id", "label",
                          channels_last_bytes("pixels", c, h, w).alias("pixels"))


def write_by_label(tensors: DataFrame, dst: str, names: list[str] | None = None,
                   quarantine: str | None = None, shape=TENSOR_SHAPE) -> DataFrame:
    """Lay out all tensor batches as one folder per class name under ``dst``;
    rows without a label in range go to ``quarantine``. Returns the dataset
    read back."""
    names = names or [f"class_{i}" for i in range(10)]
    rows = distinct_tensors(tensors)
    ok = F.col("label").between(0, len(names) - 1)
    good = rows.where(ok).select(
        "tensor_id", "batch_name", "label",
        F.get(F.array(*[F.lit(n) for n in names]), F.col("label")).alias("label_name"),
        channels_last_bytes("pixels", *shape).alias("pixels"))
    good.write.mode("errorifexists").partitionBy("label_name").parquet(dst)
    if quarantine:
        rows.where(~ok | F.col("label").isNull()).write.mode("errorifexists").parquet(quarantine)
    back = tensors.sparkSession.read.parquet(dst)
    return back.select("tensor_id", "batch_name", "label", "label_name", "pixels")


def tensor_channels_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw training tensors reordered to channel-last, one per id."""
    return tensors_channels_last(distinct_tensors(read_table(spark, data_dir, "image_tensors")))


def tensor_batch_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tensors per dataset batch and label."""
    return (distinct_tensors(read_table(spark, data_dir, "image_tensors"))
            .groupBy("batch_name", "label").agg(F.count(F.lit(1)).alias("n")))


def tensor_write_by_label(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          names: list[str] | None = None) -> DataFrame:
    """All tensor batches written as a labelled dataset, one folder per class."""
    out = out_dir or fresh_dir(spark, "tensor-dataset")
    return write_by_label(read_table(spark, data_dir, "image_tensors"), f"{out}/by_label", names,
                          f"{out}/quarantine")


# DuckDB statements stating what the image queries return, over the stored tables.
_TOP_CTE = """
WITH top AS (
  SELECT s.score_id, s.path, s.model_name, s.class_index, c.class_name, c.description, s.score
  FROM (SELECT score_id, path, model_name, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS class_index,
               list_max(scores) AS score
        FROM model_scores WHERE scores IS NOT NULL) s
  LEFT JOIN model_classes c ON s.class_index = c.class_index
), lab AS (
  SELECT *, regexp_extract(path, '(?:^|/)images/train/([^/]+)/', 1) AS label FROM top
), labelled AS (SELECT * FROM lab WHERE label <> ''
), modal AS (
  SELECT label, model_name, description AS prediction, n, n_total FROM (
    SELECT label, model_name, description, CAST(count(*) AS BIGINT) AS n,
      CAST(sum(count(*)) OVER (PARTITION BY label, model_name) AS BIGINT) AS n_total,
      row_number() OVER (PARTITION BY label, model_name ORDER BY count(*) DESC, description) AS rk
    FROM labelled GROUP BY label, model_name, description) WHERE rk = 1
), pairs AS (
  SELECT model_name, label AS truth, split_part(description, ',', 1) AS predicted FROM labelled
), support AS (
  SELECT model_name, truth AS c, count(*) AS support, count(*) FILTER (WHERE truth = predicted) AS tp
  FROM pairs GROUP BY ALL
), predicted AS (SELECT model_name, predicted AS c, count(*) AS predicted FROM pairs GROUP BY ALL
), metrics AS (
  SELECT s.model_name, CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
    sum(support * CASE WHEN tp > 0 THEN 2.0 * tp / (support + coalesce(p.predicted, 0)) ELSE 0 END) / sum(support)
      AS weighted_f1
  FROM support s LEFT JOIN predicted p ON s.model_name = p.model_name AND s.c = p.c GROUP BY s.model_name
)
"""

IMAGE_TOP_CLASS_SQL = _TOP_CTE + "SELECT * FROM top"
IMAGE_MODAL_PREDICTION_SQL = _TOP_CTE + "SELECT * FROM modal"
IMAGE_MODEL_COMPARISON_SQL = _TOP_CTE + "SELECT label, {} FROM modal GROUP BY label".format(
    ", ".join(f"max(prediction) FILTER (WHERE model_name = '{m}') AS {m}" for m in MODEL_NAMES))
IMAGE_MODEL_METRICS_SQL = _TOP_CTE + "SELECT * FROM metrics"
IMAGE_MODEL_RUNNING_METRICS_SQL = IMAGE_MODEL_METRICS_SQL

_CATALOG_CTE = """
WITH cat AS (
  SELECT path, modification_time, regexp_extract(path, '(?:^|/)images/train/([^/]+)/', 1) AS label,
    CASE WHEN octet_length(content) >= 24 AND substr(hex(content), 1, 16) = '89504E470D0A1A0A'
              AND substr(hex(content), 25, 8) = '49484452'
         THEN {'width': CAST(('0x' || substr(hex(content), 33, 8))::BIGINT AS INTEGER),
               'height': CAST(('0x' || substr(hex(content), 41, 8))::BIGINT AS INTEGER)} END AS size,
    content
  FROM image_files WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '[^/]*\\.png')
)
"""
IMAGE_CATALOG_SQL = _CATALOG_CTE + "SELECT * FROM cat"
IMAGE_LABEL_COUNTS_SQL = _CATALOG_CTE + "SELECT label, CAST(count(*) AS BIGINT) AS n FROM cat GROUP BY label"

_TENSORS_CTE = """
WITH t AS (SELECT DISTINCT ON (tensor_id) * FROM image_tensors)
"""
TENSOR_BATCH_LABEL_COUNTS_SQL = _TENSORS_CTE + \
    "SELECT batch_name, label, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY batch_name, label"
_CHANNELS_LAST = ("list_transform(range(3072), lambda i: CAST(('0x' || substr(hex(pixels), "
                  "2 * ((i % 3) * 1024 + i // 3) + 1, 2))::INTEGER AS INTEGER))")
TENSOR_CHANNELS_LAST_SQL = _TENSORS_CTE + f"SELECT tensor_id, label, {_CHANNELS_LAST} AS pixels FROM t"
TENSOR_WRITE_BY_LABEL_SQL = _TENSORS_CTE + f"""
SELECT tensor_id, batch_name, label, 'class_' || CAST(label AS VARCHAR) AS label_name, {_CHANNELS_LAST} AS pixels
FROM t WHERE label BETWEEN 0 AND 9
"""

IMAGE_LABEL_SUSPECTS_SQL = """
WITH outputs AS (
    SELECT score_id, path, regexp_extract(path, 'images/train/([^/]+)/', 1) AS label,
           unnest(scores)::DOUBLE AS score, unnest(range(len(scores))) AS class_index
    FROM model_scores WHERE scores IS NOT NULL),
shares AS (
    SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY score_id) AS p FROM outputs WHERE label <> ''),
words AS (
    SELECT path, label, split_part(description, ',', 1) AS word, sum(p) / count(DISTINCT score_id) AS p, count(DISTINCT score_id) AS n
    FROM shares JOIN model_classes USING (class_index) GROUP BY ALL)
SELECT path, label, arg_min(word, (-round(p, 12), word)) AS predicted, max(p) AS p_predicted,
       coalesce(max(p) FILTER (word = label), 0) AS p_label, max(n) AS n_scores
FROM words GROUP BY path, label HAVING predicted <> label
"""
