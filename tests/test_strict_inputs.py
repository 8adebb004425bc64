"""Inputs that used to be dropped, misread or fatal."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from sparkworks.functions.messages import csv_fields, is_json_object
from sparkworks.functions.parsing import parse_dmy_hm, parse_timestamp_exact
from sparkworks.plans import orders, review_model
from sparkworks.streaming import sources


def column(spark, values, make):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r[0] for r in rows.select("i", make("v").alias("o")).orderBy("i").select("o").collect()]


def test_very_long_quoted_field(spark):
    field = 'x""' * 50_000  # made-up payload
    assert column(spark, [f'a,"{field}",b'], csv_fields) == [["a", 'x"' * 50_000, "b"]]


@pytest.mark.parametrize("text,ok", [
    ('{"a": "b"}', True), (' {"a": {"b": [1]}} ', True), ("{}", True), ('{"a":1,"a":2}', True), ('{"a": 1} junk', False),
    ('{"a": 1} {"a": 2}', False), ('{"a": 1}, {"a": 2}', False), ("{'a': 'b'}", False), ('{"a": "b\nc"}', False),
    ('{}] [{}', False), ('{}} {"x":{}', False), ("[{}]", False), ('"a"', False), ("null", False), ("", False), (None, False)])
def test_only_one_whole_json_object(spark, text, ok):
    assert column(spark, [text], is_json_object) == [ok]


def test_times_are_exact(spark):
    times = ["2020-01-02 03:04:05", "2020-01-02 03:04:60", "2020-01-02 03:04:05\n"]
    assert [t is not None for t in column(spark, times, parse_timestamp_exact)] == [True, False, False]
    assert column(spark, ["01-02-2020 03:04\n"], parse_dmy_hm) == [None]


def test_table_streams_read_old_files_at_any_path(spark, tmp_path):
    folder, out = tmp_path / "t.parquet", str(tmp_path / "out")
    spark.range(5).repartition(1).write.parquet(str(folder))

    def take():
        stream = sources.table_stream(spark, f"file://{tmp_path}", "t")
        query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{out}-state")
                 .trigger(availableNow=True).start(out))
        query.awaitTermination(60)
        return spark.read.parquet(out).count()

    assert take() == 5
    late = folder / "part-late.parquet"
    shutil.copy(next(folder.glob("part-*.parquet")), late)
    os.utime(late, (time.time() - 400 * 86400,) * 2)
    assert take() == 10


def test_no_term_is_dropped(spark):
    rows = spark.range(300).select(F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(999)), lambda i: F.concat(
        F.lit("t"), F.col("id").cast("string"), F.lit("x"), i.cast("string")))).alias("review"),
        *[F.lit(1.0).alias(c) for c in review_model.NUMERIC_FEATURES])
    counted = review_model.feature_pipeline().fit(rows).transform(rows)  # 300,000 distinct terms
    assert {sum(r[0].values) for r in counted.select("term_counts").collect()} == {1000.0}


def test_late_messages_do_not_count(spark, small_dir):
    messages = spark.createDataFrame(
        [(i, f"2023-04-01 00:{i // 60:02d}:{i % 60:02d}") for i in range(1200)] + [(1200 + i, "2023-04-01 00:00:07") for i in range(50)]
        + [(1250 + i, f"2023-04-01 01:00:{i % 60:02d}") for i in range(400)], "msg_offset bigint, t string").select(
        "msg_offset", F.col("t").cast("timestamp_ntz").alias("msg_timestamp"))
    out = orders.fresh_dir(spark, "late-test")
    orders.run_watermarked_window_stream(orders.stream_by_offset(messages), out)
    windows = spark.read.parquet(f"{out}/windows")
    assert windows.where("window_start = timestamp_ntz'2023-04-01 00:00:05'").first()["n"] == 10
