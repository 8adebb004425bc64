import csv
import os
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkworks.functions.messages import csv_fields
from sparkworks.plans import orders as od
from sparkworks.streaming import sources
from tests.conftest import assert_same_rows, duck_for

MSG_SCHEMA = "msg_offset bigint, msg_partition int, msg_timestamp timestamp_ntz, msg_key binary, msg_value binary"


def test_queries_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        con = duck_for(d)
        assert_same_rows(od.orders_typed(spark, d), con, od.ORDERS_TYPED_SQL)
        assert_same_rows(od.order_stream_parse(spark, d), con, od.ORDER_STREAM_PARSE_SQL)
        assert_same_rows(od.order_preview(spark, d), con, od.ORDER_PREVIEW_SQL)
        assert_same_rows(od.order_window_counts_by_order_time(spark, d), con,
                         od.ORDER_WINDOW_COUNTS_BY_ORDER_TIME_SQL)
        assert_same_rows(od.order_stream_window_counts(spark, d), con, od.ORDER_STREAM_WINDOW_COUNTS_SQL)
        assert_same_rows(od.order_replay_batches(spark, d), con, od.ORDER_REPLAY_BATCHES_SQL)


def test_csv_fields_match_python_csv(spark):
    lines = ['1,Yoga Mat,Amex,5.1', '2,"a, b",,x', '3,"q ""z""", c ,', ' 4 ,x', 'a,"",b', ',', 'only']
    got = [r[0] for r in spark.createDataFrame([(l,) for l in lines], "l string")
           .select(csv_fields("l")).collect()]
    assert got == [next(csv.reader([l])) for l in lines]


def test_csv_payload_parse_brute_force(spark, sf_dir):
    got = {r["msg_offset"]: tuple(r)[1:] for r in od.order_csv_payload_parse(spark, sf_dir).collect()}
    want = {}
    for r in pq.read_table(f"{sf_dir}/order_messages.parquet").to_pylist():
        try:
            v = json.loads(r["msg_value"].decode("utf-8"))
        except Exception:
            continue
        if isinstance(v, str):
            fields = next(csv.reader([v]), [])
            want[r["msg_offset"]] = tuple((fields + [None] * 8)[:8])
    assert want and got == want


def test_publish_round_trips(spark, sf_dir, tmp_path):
    # Made-up orders with quotes, commas, non-ASCII text and a missing field.
    rows = [(1, b'{"order_id": "1", "order_product_name": "Mug \\"XL\\", blue", "order_city_name": "S\\u00e3o Paulo"}'),
            (2, b'"1,a,b"'), (3, None)]
    msgs = spark.createDataFrame([(o, 0, dt.datetime(2023, 3, 30), None, v) for o, v in rows], MSG_SCHEMA)
    parsed = od.parse_messages(msgs)
    out = od.publish_orders(parsed, str(tmp_path / "pub"))
    back = od.parse_messages(out.select("msg_offset", F.lit(0).alias("msg_partition"),
                                        F.lit(dt.datetime(2023, 3, 30)).cast("timestamp_ntz").alias("msg_timestamp"),
                                        F.lit(None).cast("binary").alias("msg_key"),
                                        F.encode("value", "UTF-8").alias("msg_value")))
    cols = ["msg_offset"] + od.ORDER_FIELDS
    want = sorted(tuple(r) for r in parsed.where(~F.col("malformed")).select(*cols).collect())
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == want
    assert want[0][2] == 'Mug "XL", blue' and want[0][7] == "São Paulo"


def test_generate_properties(spark, sf_dir):
    typed = od.orders_typed(spark, sf_dir)
    a = od.generate_orders(typed, 500, seed=1)
    rows = a.collect()
    assert sorted(r.order_id for r in rows) == list(range(1, 501))
    products = {r[0] for r in typed.select("order_product_name").where("order_product_name IS NOT NULL").distinct().collect()}
    assert {r.order_product_name for r in rows} <= products
    assert all(10 <= r.order_amount <= 1000 for r in rows)
    as_of = dt.datetime(2023, 3, 30, 23, 0, 0)
    assert all(1 <= (as_of - r.order_datetime).total_seconds() <= 9999 for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, od.generate_orders(typed, 500, seed=1).collect()))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, od.generate_orders(typed, 500, seed=2).collect()))


def test_window_stream_restart_counts_once(spark, tmp_path):
    src = tmp_path / "t"
    base = dt.datetime(2023, 3, 30)
    mk = lambda offs: spark.createDataFrame(
        [(o, 0, base + dt.timedelta(seconds=s), None, b"x") for o, s in offs], MSG_SCHEMA)
    mk([(1, 0), (2, 4)]).coalesce(1).write.mode("append").parquet(str(src / "order_messages.parquet"))
    out = str(tmp_path / "out")
    run = lambda: od.run_window_count_stream(sources.table_stream(spark, str(src), "order_messages"), out)
    run()
    mk([(3, 5), (4, 10), (5, 1)]).coalesce(1).write.mode("append").parquet(str(src / "order_messages.parquet"))
    run()
    run()
    from sparkworks.streaming.sinks import latest_per_key
    got = {(r.window_start - base).total_seconds(): r.n
           for r in latest_per_key(spark.read.parquet(f"{out}/updates"), ["window_start"]).collect()}
    assert got == {-5: 3, 0: 4, 5: 2, 10: 1}


def test_watermark_drops_late_messages(spark, tmp_path):
    src = tmp_path / "t" / "order_messages.parquet"
    base = dt.datetime(2023, 3, 30)

    def part(offs):
        return spark.createDataFrame([(o, 0, base + dt.timedelta(seconds=s), None, b"x") for o, s in offs], MSG_SCHEMA)

    seen = set()
    for age, rows in [(120, [(1, 0), (2, 3600)]), (60, [(4, 7200)]), (0, [(3, 1)])]:
        part(rows).coalesce(1).write.mode("append").parquet(str(src))
        for f in set(src.glob("*.parquet")) - seen:  # arrivals one minute apart
            t = f.stat().st_mtime - age
            os.utime(f, (t, t))
            seen.add(f)
    out = str(tmp_path / "out")
    od.run_watermarked_window_stream(
        sources.table_stream(spark, str(tmp_path / "t"), "order_messages", max_files_per_trigger=1), out, "1 minute")
    got = {(r.window_start - base).total_seconds(): r.n for r in spark.read.parquet(f"{out}/windows").collect()}
    # Batch one counts 0 s and 3600 s and sets the watermark to 3540 s. Spark
    # drops rows behind the watermark of the previous batch, so the message at
    # 1 s, arriving in batch three, is dropped. Windows are emitted once closed;
    # those of the message at 7200 s are still open.
    assert got == {-5: 1, 0: 1, 3595: 1, 3600: 1}


def test_replay_delivers_partial_batch_once(spark, tmp_path):
    base = dt.datetime(2023, 3, 30)
    msgs = spark.createDataFrame([(o, 0, base, None, b"x") for o in [5, 1, 9, 3, 7, 2, 8]], MSG_SCHEMA)
    out = str(tmp_path / "replay")
    got = sorted(tuple(r) for r in od.replay_batches(msgs, out, batch_size=3).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (5, 2), (7, 2), (8, 2), (9, 3)]
    more = msgs.union(spark.createDataFrame([(0, 0, base, None, b"y")], MSG_SCHEMA))
    again = sorted(tuple(r) for r in od.replay_batches(more, out, batch_size=3).collect())
    assert again == got  # delivered batches are never sent again


def test_parse_stream_restart_keeps_each_message_once(spark, tmp_path):
    src = tmp_path / "t" / "order_messages.parquet"
    base = dt.datetime(2023, 3, 30)
    # Made-up messages: one object, one CSV line sent as a JSON string, one truncated.
    good = b'{"order_id": "1", "order_product_name": "Mug"}'
    rows = [(1, good), (2, b'"1,Mug,Visa"'), (3, b'{"order_id": "3"')]
    mk = lambda part: spark.createDataFrame([(o, 0, base, None, v) for o, v in part], MSG_SCHEMA)
    mk(rows[:2]).coalesce(1).write.mode("append").parquet(str(src))
    out = str(tmp_path / "out")
    run = lambda: od.run_parse_stream(sources.table_stream(spark, str(tmp_path / "t"), "order_messages"), out)
    run()
    mk(rows[2:]).coalesce(1).write.mode("append").parquet(str(src))
    run()
    run()
    parsed = spark.read.parquet(f"{out}/parsed").drop("batch_id")
    got = sorted((r.msg_offset, r.order_id, r.malformed) for r in parsed.collect())
    assert got == [(1, "1", False), (2, None, True), (3, None, True)]
    bad = sorted((r.msg_offset, r.raw_text) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert bad == [(2, '"1,Mug,Visa"'), (3, '{"order_id": "3"')]


def test_interrupted_replay_goes_on(spark, tmp_path, monkeypatch):
    base, out = dt.datetime(2023, 3, 30), str(tmp_path / "replay")
    rows = lambda offsets: spark.createDataFrame([(o, 0, base, None, b"x") for o in offsets], MSG_SCHEMA)
    want = [(o, i // 3 + 1) for i, o in enumerate(range(0, 40, 2))]
    log, entries = od.add_log_entry, []

    def stop_at_third(*entry):
        if len(entries) == 2:
            raise KeyboardInterrupt
        entries.append(entry)
        log(*entry)

    monkeypatch.setattr(od, "add_log_entry", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        od.replay_batches(rows(range(0, 40, 2)), out, 3, batches_per_delivery=2)
    monkeypatch.setattr(od, "add_log_entry", log)
    done = {(r["folder"]) for r in od.log_entries(spark, f"{out}/deliveries", od._DELIVERY)}
    assert len(done) == 2
    got = od.replay_batches(rows(range(0, 40, 2)), out, 3, batches_per_delivery=2)
    assert sorted(tuple(r) for r in got.collect()) == want
    got = od.replay_batches(rows([*range(0, 40, 2), 41, 43]), out, 3)
    assert sorted(tuple(r) for r in got.collect()) == want + [(41, 7), (43, 8)]
    assert done < {r["folder"] for r in od.log_entries(spark, f"{out}/deliveries", od._DELIVERY)}


def _lowest_offsets(messages):
    """Plain Python: the first message of each order, as (order_id, offset, product)."""
    first = {}
    for offset, value in sorted(messages):
        try:
            found = json.loads(value)
        except (TypeError, ValueError):
            continue
        line = next(csv.reader([found])) if isinstance(found, str) else [found.get("order_id"), found.get("order_product_name")]
        if str(line[0] or "").isdigit() and int(line[0]) not in first:
            first[int(line[0])] = (offset, line[1] if len(line) > 1 else None)
    return sorted((k, *v) for k, v in first.items())


def test_order_load_keeps_first_message_across_restarts(spark, tmp_path):
    # Made-up messages: orders sent again later, also in the other form, and some that hold none.
    base, src = dt.datetime(2023, 3, 30), tmp_path / "t" / "order_messages.parquet"
    order = lambda i, name: json.dumps({"order_id": str(i), "order_product_name": name}).encode()
    line = lambda i, name: json.dumps(f"{i},{name}").encode()
    parts = [[(1, order(7, "Mug")), (2, line(8, "Hat")), (3, order(7, "Other")), (4, b"{")],
             [(5, line(7, "Late")), (6, order(9, "Pen")), (7, None), (8, order("x", "Bad"))],
             [(9, order(8, "Late"))], [(10, order(9, "Late")), (11, line(10, "Cup")), (12, line(10, "Cup 2"))]]
    out = str(tmp_path / "out")
    for part in parts:
        (spark.createDataFrame([(o, 0, base, None, v) for o, v in part], MSG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(str(src)))
        od.run_order_load(sources.table_stream(spark, str(tmp_path / "t"), "order_messages"), out)
    got = spark.read.parquet(f"{out}/orders")
    want = _lowest_offsets([m for part in parts for m in part])
    assert sorted((r["order_id"], r["msg_offset"], r["order_product_name"]) for r in got.collect()) == want
    assert sorted(r["msg_offset"] for r in spark.read.parquet(f"{out}/rejected").collect()) == [4, 7, 8]


def test_stored_orders_are_loaded_once(spark, sf_dir):
    messages = spark.read.parquet(f"{sf_dir}/order_messages.parquet").collect()
    want = _lowest_offsets([(m["msg_offset"], bytes(m["msg_value"]).decode("utf-8", "replace") if m["msg_value"] else None) for m in messages])
    got = od.order_table_load(spark, sf_dir).collect()
    assert sorted((r["order_id"], r["msg_offset"], r["order_product_name"]) for r in got) == want
