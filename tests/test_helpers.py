from pyspark.sql import functions as F

from sparkworks.functions.messages import csv_fields, encode_payload, split_field
from sparkworks.operators.filters import filter_ranges
from sparkworks.sources.tables import read_csv_header, read_lines


def test_csv_payload_round_trip(spark):
    # Made-up order fields with commas, quotes and non-ASCII text.
    rows = [("1", 'Mug "XL", blue', "São Paulo"), ("2", "", "plain")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    enc = df.select(F.decode(encode_payload(["a", "b", "c"], "csv"), "UTF-8").alias("line"))
    back = [tuple(r[0]) for r in enc.select(csv_fields("line")).collect()]
    assert back == rows


def test_json_and_raw_payloads(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    got = df.select(F.decode(encode_payload(["a", "b"]), "UTF-8"), F.decode(encode_payload(["a"], "raw"), "UTF-8")).first()
    assert tuple(got) == ('{"a":"x"}', "x")


def test_split_field_and_ranges(spark):
    df = spark.createDataFrame([("Izmir,Turkey", 5), ("Lone", None), ("a,b", 11)], "p string, v int")
    parts = [tuple(r) for r in df.select(*split_field("p", ",", ["city", "country"])).collect()]
    assert parts == [("Izmir", "Turkey"), ("Lone", ""), ("a", "b")]
    assert [r.v for r in filter_ranges(df, {"v": (0, 10)}).collect()] == [5]
    assert [r.v for r in filter_ranges(df, {"v": (6, None)}).collect()] == [11]


def test_readers(spark, tmp_path):
    (tmp_path / "logs" / "a").mkdir(parents=True)
    (tmp_path / "logs" / "a" / "x.txt").write_text("one\ntwo\n")
    assert sorted(r.line for r in read_lines(spark, str(tmp_path / "logs")).collect()) == ["one", "two"]
    (tmp_path / "c.csv").write_text('h1,h2\n1,"a ""q"",\nb"\n')
    rows = read_csv_header(spark, str(tmp_path / "c.csv"), names=["x", "y"]).collect()
    assert [tuple(r) for r in rows] == [("1", 'a "q",\nb')]


def test_scale_settings():
    from sparkworks.session import MIB, scale_settings

    small = scale_settings(10 * MIB)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = scale_settings(100 * (1 << 40))  # 100 TiB
    assert big["spark.sql.shuffle.partitions"] == "200000"
    mid = scale_settings(1 << 40)  # 1 TiB at 256 MiB per partition
    assert mid["spark.sql.shuffle.partitions"] == "4096"


def test_kafka_records_map_to_message_rows(spark):
    import datetime as dt

    from sparkworks.plans.orders import parse_messages
    from sparkworks.streaming.sources import MESSAGE_SCHEMA, kafka_columns

    schema = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    # A made-up Kafka record as the Kafka source would deliver it.
    rec = spark.createDataFrame([(None, b'{"order_id": "7"}', "orders", 3, 41, dt.datetime(2023, 3, 30, 1, 2, 3), 0)],
                                schema)
    msgs = kafka_columns(rec)
    assert [(f.name, f.dataType.simpleString()) for f in msgs.schema.fields] == \
        [tuple(p.split(" ")) for p in MESSAGE_SCHEMA.split(", ")]
    row = parse_messages(msgs).first()
    assert (row.msg_offset, row.order_id, row.malformed) == (41, "7", False)
    assert row.msg_timestamp == dt.datetime(2023, 3, 30, 1, 2, 3)
