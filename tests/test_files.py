import os

from sparkworks.functions.text import line_count, utf8_text
from sparkworks.plans import files as fl
from sparkworks.streaming import sources
from tests.conftest import assert_same_rows, duck_for


def test_line_count_edges(spark):
    # Made-up file contents, including deliberately invalid UTF-8 bytes.
    rows = [(b"",), (b"a\n",), (b"a\r\nb\r\n",), (b"\xc3\n\xff",), (b"one",)]
    df = spark.createDataFrame(rows, "c binary")
    got = [tuple(r) for r in df.select(line_count("c"), utf8_text("c")).collect()]
    assert got == [(1, ""), (2, "a\n"), (3, "a\r\nb\r\n"), (2, None), (1, "one")]


def test_explode_keeps_positions(spark):
    # Made-up files; the last one is deliberately not valid UTF-8.
    df = spark.createDataFrame([("p", b"a\r\n\nb"), ("q", b""), ("r", b"\xff\n")],
                               "path string, content binary")
    got = sorted(tuple(r) for r in fl.explode_lines(df).collect())
    assert got == [("p", 1, "a\r"), ("p", 2, ""), ("p", 3, "b"), ("q", 1, "")]
    dropped = sorted(tuple(r) for r in fl.explode_lines(df, keep_empty=False).collect())
    assert dropped == [("p", 1, "a\r"), ("p", 3, "b")]


def test_file_queries_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        con = duck_for(d)
        assert_same_rows(fl.text_whole_files(spark, d), con, fl.TEXT_WHOLE_FILES_SQL)
        assert_same_rows(fl.text_file_line_counts(spark, d), con, fl.TEXT_FILE_LINE_COUNTS_SQL)
        assert_same_rows(fl.text_explode_lines(spark, d), con, fl.TEXT_EXPLODE_LINES_SQL)
        assert_same_rows(fl.file_arrival_line_counts(spark, d), con, fl.FILE_ARRIVAL_LINE_COUNTS_SQL)


def test_arrival_stream_reports_each_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "a").mkdir(parents=True)
    (inbox / "a" / "one.txt").write_bytes(b"x\ny\n")
    (inbox / "two.txt").write_bytes(b"z")
    out = str(tmp_path / "out")
    fl.run_line_count_stream(sources.file_arrivals(spark, str(inbox), max_files_per_trigger=1), out)
    # A new file arrives with an older modification time; the restarted query
    # picks it up and does not report the first two again.
    late = inbox / "a" / "late.txt"
    late.write_bytes(b"1\n2\n3")
    day_ago = os.path.getmtime(inbox / "two.txt") - 86_400
    os.utime(late, (day_ago, day_ago))
    fl.run_line_count_stream(sources.file_arrivals(spark, str(inbox)), out)
    got = sorted((os.path.basename(r.path), r.n_lines) for r in spark.read.parquet(f"{out}/counts").collect())
    assert got == [("late.txt", 3), ("one.txt", 3), ("two.txt", 1)]


def test_read_files_tree(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "f.txt").write_bytes(b"a\nb")
    (tmp_path / "g.TXT").write_bytes(b"c")
    got = sorted((os.path.basename(r.path), r.n_lines)
                 for r in fl.file_line_counts(fl.read_files(spark, str(tmp_path))).collect())
    assert got == [("f.txt", 2), ("g.TXT", 1)]
