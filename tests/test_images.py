import struct
import zlib

import numpy as np
import pytest

from sparkworks.functions.images import channels_last_bytes, png_size
from sparkworks.plans import images as im
from tests.conftest import assert_same_rows, duck_for

PAIRS = [("image_catalog", "IMAGE_CATALOG_SQL"), ("image_label_counts", "IMAGE_LABEL_COUNTS_SQL"),
         ("image_top_class", "IMAGE_TOP_CLASS_SQL"), ("image_modal_prediction", "IMAGE_MODAL_PREDICTION_SQL"),
         ("image_model_comparison", "IMAGE_MODEL_COMPARISON_SQL"), ("image_model_metrics", "IMAGE_MODEL_METRICS_SQL"),
         ("image_model_running_metrics", "IMAGE_MODEL_RUNNING_METRICS_SQL"),
         ("tensor_batch_label_counts", "TENSOR_BATCH_LABEL_COUNTS_SQL"),
         ("tensor_channels_last", "TENSOR_CHANNELS_LAST_SQL"), ("tensor_write_by_label", "TENSOR_WRITE_BY_LABEL_SQL")]


def png_bytes(width, height, rgb=None):
    """A minimal RGB PNG, made up for the test."""
    rgb = rgb if rgb is not None else np.zeros((height, width, 3), np.uint8)
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(height))
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_sql(spark, sf_dir, odd_dir, query, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(getattr(im, query)(spark, d), duck_for(d), getattr(im, sql))


def test_png_size_and_truncation(spark):
    good = png_bytes(31, 55)
    # Deliberately truncated and mislabelled copies of the made-up image.
    df = spark.createDataFrame([(good,), (good[:30],), (good[:20],), (b"GIF89a" + good[6:],)], "c binary")
    got = [r[0] for r in df.select(png_size("c")).collect()]
    assert [tuple(g) if g else None for g in got] == [(31, 55), (31, 55), None, None]


def test_channels_last_matches_numpy(spark):
    rng = np.random.default_rng(5)
    raw = rng.integers(0, 256, 3 * 4 * 2, dtype=np.uint8)
    df = spark.createDataFrame([(bytes(raw),)], "p binary")
    got = df.select(channels_last_bytes("p", 3, 4, 2)).first()[0]
    assert got == raw.reshape(3, 8).T.ravel().tolist()
    small = spark.createDataFrame([(bytes(range(12)),)], "p binary")
    assert small.select(channels_last_bytes("p", 3, 2, 2)).first()[0] == [0, 4, 8, 1, 5, 9, 2, 6, 10, 3, 7, 11]


def test_read_image_tree(spark, tmp_path):
    for rel in ["images/train/cat/a.png", "images/train/b.png", "images/train/cat/c.PNG", "images/train/cat/d.txt"]:
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(png_bytes(3, 2))
    cat = im.catalog(im.read_image_files(spark, str(tmp_path)))
    got = sorted((r.path.rsplit("/", 1)[-1], r.label, tuple(r.size)) for r in cat.collect())
    assert got == [("a.png", "cat", (3, 2)), ("b.png", "", (3, 2))]


def test_running_model_metrics_restart(spark, sf_dir, tmp_path):
    from sparkworks.streaming import sinks, sources

    scores = spark.read.parquet(f"{sf_dir}/model_scores.parquet")
    classes = spark.read.parquet(f"{sf_dir}/model_classes.parquet")
    src = tmp_path / "t" / "model_scores.parquet"
    parts = scores.randomSplit([0.4, 0.3, 0.3], seed=5)
    parts[0].coalesce(1).write.mode("append").parquet(str(src))
    out = str(tmp_path / "out")

    def run():
        stream = sources.table_stream(spark, str(tmp_path / "t"), "model_scores", max_files_per_trigger=1)
        im.run_model_metrics_stream(stream, classes, out)

    run()
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(str(src))
    run()
    run()
    got = {r.model_name: (r.n, round(r.accuracy, 9), round(r.weighted_f1, 9))
           for r in sinks.latest_per_key(spark.read.parquet(f"{out}/metrics"), ["model_name"]).collect()}
    want = {r.model_name: (r.n, round(r.accuracy, 9), round(r.weighted_f1, 9))
            for r in im.model_metrics(im.top_class(scores, classes)).collect()}
    assert got == want
    assert spark.read.parquet(f"{out}/metrics").select("batch_id").distinct().count() == 3


def test_label_suspects_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(im.image_label_suspects(spark, folder), duck_for(folder), im.IMAGE_LABEL_SUSPECTS_SQL)


def test_label_suspects_weigh_every_output(spark):
    classes = spark.createDataFrame([(0, "x0", "cat, tabby"), (1, "x1", "dog"), (2, "x2", "cat, tiger")],
                                    "class_index int, class_name string, description string")
    rows = [("images/train/dog/a.png", [1.0, 1.5, 1.0]),  # both kinds of cat together outweigh the dog
            ("images/train/cat/b.png", [1.0, 1.5, 1.0]), ("images/train/dog/c.png", None), ("images/train/d.png", [9.0, 0.0, 0.0]),
            ("images/train/fox/e.png", [800.0, 800.0, -800.0]), ("images/train/fox/e.png", [0.0, 0.0, -1600.0])]  # a tie
    scores = spark.createDataFrame(rows, "path string, scores array<float>")
    got = {r["path"][-5:]: r for r in im.label_suspects(scores, classes).collect()}
    assert {k: (r["predicted"], r["n_scores"]) for k, r in got.items()} == {"a.png": ("cat", 1), "e.png": ("cat", 2)}
    assert abs(got["a.png"]["p_predicted"] + got["a.png"]["p_label"] - 1) < 1e-12 and got["e.png"]["p_label"] == 0
