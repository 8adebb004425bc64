from pyspark.sql import functions as F

from sparkworks.functions.timeofday import hour_bucket, hour_from_line
from sparkworks.plans import logs
from sparkworks.streaming import sources
from tests.conftest import assert_same_rows, duck_for


def test_hour_from_line_and_bucket(spark):
    df = spark.createDataFrame(
        [("d,09:05",), ("d,9:05",), ("",), ("2024-01-01",), ("d,23:59\r",), ("d,24:00",),
         ("d,00:00,x",), ("junk text",), ("d,18:00",)], "line string")
    got = [tuple(r) for r in df.select(hour_from_line("line"), hour_bucket(hour_from_line("line"))).collect()]
    assert got == [(9, "6-12"), (None, None), (None, None), (None, None), (23, "18-24"),
                   (24, None), (0, "0-6"), (None, None), (18, "18-24")]


def test_bucket_edges(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (23,), (24,), (None,)], "h int")
    got = [r[0] for r in df.select(hour_bucket("h")).collect()]
    assert got == ["0-6", "0-6", "6-12", "18-24", None, None]


def test_every_header_copy_dropped(spark):
    h = logs.LOG_HEADER
    df = spark.createDataFrame([(h,), ("2024-01-01,10:00",), (h,), (h + "\r",)], "line string")
    counts = {r["bucket"]: r["n"] for r in logs.hour_bucket_counts(df).collect()}
    assert counts == {"6-12": 1, None: 1}


def test_histogram_matches_sql(spark, sf_dir):
    assert_same_rows(logs.log_hour_histogram(spark, sf_dir), duck_for(sf_dir), logs.LOG_HOUR_HISTOGRAM_SQL)


def test_histogram_on_odd_rows(spark, odd_dir):
    assert_same_rows(logs.log_hour_histogram(spark, odd_dir), duck_for(odd_dir), logs.LOG_HOUR_HISTOGRAM_SQL)


def test_line_hours_and_malformed(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        con = duck_for(d)
        assert_same_rows(logs.log_line_hours(spark, d), con, logs.LOG_LINE_HOURS_SQL)
        assert_same_rows(logs.log_malformed_lines(spark, d), con, logs.LOG_MALFORMED_LINES_SQL)


def test_histogram_sums_to_body_lines(spark, sf_dir):
    counts = logs.log_hour_histogram(spark, sf_dir)
    total = counts.agg(F.sum("n")).first()[0]
    lines = spark.read.parquet(f"{sf_dir}/access_log.parquet")
    assert total == lines.where(F.col("line") != logs.LOG_HEADER).count()
    nulls = [r["n"] for r in counts.collect() if r["bucket"] is None]
    assert (nulls[0] if nulls else 0) == logs.log_malformed_lines(spark, sf_dir).count()


def test_text_output_shape(spark, tmp_path):
    src = tmp_path / "logs"
    src.mkdir()
    (src / "a.csv").write_text(logs.LOG_HEADER + "\n2024-01-01,01:00\n2024-01-01,9:00\n")
    (src / "b.csv").write_text(logs.LOG_HEADER + "\n2024-01-01,13:00\n")
    dst = str(tmp_path / "out")
    logs.log_histogram_job(spark, str(src), dst)
    lines = sorted(r[0] for r in spark.read.text(dst).collect())
    assert lines == ["('0-6', 1)", "('12-18', 1)", "(None, 1)"]


def test_histogram_stream_restarts_without_double_counting(spark, tmp_path, sf_dir):
    src = tmp_path / "lines"
    src.mkdir()
    header = logs.LOG_HEADER
    schema = "line_id bigint, line string"
    spark.createDataFrame([(1, header), (2, "2024-01-01,01:00"), (3, "x")], schema) \
        .coalesce(1).write.mode("append").parquet(str(src / "access_log.parquet"))
    out = str(tmp_path / "out")
    stream = lambda: sources.table_stream(spark, str(src), "access_log")
    logs.run_histogram_stream(stream(), out)
    spark.createDataFrame([(4, "2024-01-01,02:00"), (5, "2024-01-01,13:00"), (6, header)], schema) \
        .coalesce(1).write.mode("append").parquet(str(src / "access_log.parquet"))
    logs.run_histogram_stream(stream(), out)
    logs.run_histogram_stream(stream(), out)
    got = {r["bucket"]: r["n"] for r in logs.current_histogram(spark, out).collect()}
    assert got == {"0-6": 2, "12-18": 1, None: 1}
    batches = spark.read.parquet(f"{out}/updates").select("batch_id").distinct().count()
    assert batches == 2


def test_histogram_stream_matches_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same_rows(logs.log_histogram_stream(spark, d), duck_for(d), logs.LOG_HOUR_HISTOGRAM_SQL)
