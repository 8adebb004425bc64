"""Order messages: parsing, typing, window counts, replay, publishing and generation.

Messages arrive as ``(msg_offset, msg_partition, msg_timestamp, msg_key,
msg_value)`` rows, the columns of a topic read through Spark's Kafka source and
of the stored message table. Parsing is row-local and runs in the scan's stage;
window counts aggregate partially inside each task before the shuffle, so the
exchange carries one row per window per task, and a hot product or partition
adds no skew to it.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.messages import csv_fields, encode_json, is_json_object, json_string_value
from sparkworks.functions.parsing import parse_decimal, parse_dmy_hm
from sparkworks.functions.text import utf8_text
from sparkworks.operators.joins import join_keyed
from sparkworks.operators.ordering import global_row_number, previous_within_key
from sparkworks.session import fresh_dir, fresh_name
from sparkworks.sources.datasets import add_log_entry, log_entries
from sparkworks.sources.tables import read_table
from sparkworks.streaming import sinks, sources

# The eight text fields of an order message, in their CSV order.
ORDER_FIELDS = ["order_id", "order_product_name", "order_card_type", "order_amount", "order_datetime",
                "order_country_name", "order_city_name", "order_ecommerce_website_name"]
ORDER_SCHEMA = ", ".join(f"`{f}` string" for f in ORDER_FIELDS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Each message as the eight order fields plus offset, record time and a
    ``malformed`` flag: true when the payload is not a UTF-8 JSON object."""
    # The payload is decoded and parsed once per message in its own projection;
    # the optimiser keeps it separate because the fields reference it many
    # times, so the JSON text is not re-parsed per field.
    parsed = messages.select(
        "msg_offset", F.col("msg_timestamp").cast("timestamp_ntz").alias("msg_timestamp"),
        F.from_json(utf8_text("msg_value"), ORDER_SCHEMA).alias("_p"),
        is_json_object(utf8_text("msg_value")).alias("_ok"))
    return parsed.select("msg_offset", *[F.when(F.col("_ok"), F.col(f"_p.{f}")).alias(f) for f in ORDER_FIELDS],
                         "msg_timestamp", (~F.col("_ok")).alias("malformed"))


def type_orders(parsed: DataFrame, *keep: str) -> DataFrame:
    """Well-formed parsed orders with natural types: 64-bit id, amount rounded
    half-even to cents, order time from ``dd-MM-yyyy HH:mm``. Columns in ``keep`` stay."""
    oid = F.col("order_id")
    return parsed.where(~F.col("malformed")).select(
        "msg_offset",
        F.when(oid.rlike(r"^[+-]?[0-9]+\z"), oid.try_cast("bigint")).alias("order_id"),
        "order_product_name", "order_card_type",
        F.bround(parse_decimal("order_amount"), 2).alias("order_amount"),
        parse_dmy_hm("order_datetime").alias("order_datetime"),
        "order_country_name", "order_city_name", "order_ecommerce_website_name", "msg_timestamp", *keep)


def csv_payload_orders(messages: DataFrame) -> DataFrame:
    """Orders recovered from messages whose payload is a JSON string holding a
    CSV line; missing trailing fields are null, extra fields are ignored."""
    line = json_string_value(utf8_text("msg_value"))
    rows = messages.select("msg_offset", csv_fields(line).alias("f")).where(F.col("f").isNotNull())
    return rows.select("msg_offset", *[F.get("f", i).alias(name) for i, name in enumerate(ORDER_FIELDS)])


def sliding_window_counts(df: DataFrame, ts: str, size: str = "10 seconds",
                          slide: str = "5 seconds") -> DataFrame:
    """Rows per window ``[s, s + size)`` for every ``s`` that is a multiple of
    ``slide`` since the epoch; every row falls in ``size / slide`` windows."""
    w = F.window(F.col(ts), size, slide)
    return (df.where(F.col(ts).isNotNull()).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order messages replayed as a topic, with the declared message schema."""
    return sources.table_stream(spark, data_dir, "order_messages", schema=sources.MESSAGE_SCHEMA)


def orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed order messages with their natural types."""
    return type_orders(parse_messages(_messages(spark, data_dir)))


def order_csv_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders recovered from CSV lines that were sent as JSON strings."""
    return csv_payload_orders(_messages(spark, data_dir))


def order_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` typed orders by offset: a bounded top-n, each task keeps n rows."""
    return orders_typed(spark, data_dir).orderBy("msg_offset").limit(n)


def order_window_counts_by_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s window counts by the order's own time."""
    return sliding_window_counts(orders_typed(spark, data_dir), "order_datetime")


def amount_by_product(typed: DataFrame) -> DataFrame:
    """``(order_product_name, order_card_type, n_orders, total_amount,
    mean_amount)`` over typed orders with an amount; redelivered copies count.
    Sums combine per task before the shuffle, so the dominant product is one
    partial row per task."""
    return (typed.where(F.col("order_amount").isNotNull())
            .groupBy("order_product_name", "order_card_type")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("order_amount").alias("total_amount"),
                 F.avg("order_amount").alias("mean_amount")))


def order_amount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, total and mean amount per product and card type."""
    return amount_by_product(orders_typed(spark, data_dir))


def late_messages(messages: DataFrame) -> DataFrame:
    """``(msg_offset, msg_timestamp, newest_before, late_by_seconds)`` for every
    message whose record time is earlier than the newest record time of all
    lower offsets: the arrivals a watermark has to allow for.

    The running maximum over offset order is computed range-partitioned (all
    rows form one ordered sequence spread over many tasks, with each
    partition's boundary value carried forward), not by a window over the
    whole table in one task.
    """
    rows = messages.select(F.lit(0).alias("_all"), "msg_offset",
                           F.col("msg_timestamp").cast("timestamp_ntz").alias("msg_timestamp"))
    near = previous_within_key(rows, "_all", ["msg_offset"], "msg_timestamp")
    late = near.where(F.col("msg_timestamp") < F.col("_prev_max"))
    micros = F.timestamp_diff("MICROSECOND", F.col("msg_timestamp"), F.col("_prev_max"))
    return late.select("msg_offset", "msg_timestamp", F.col("_prev_max").alias("newest_before"),
                       (micros.cast("double") / F.lit(1e6)).alias("late_by_seconds"))


def order_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages that arrived behind a newer record time, and by how much."""
    return late_messages(_messages(spark, data_dir))


def run_parse_stream(messages: DataFrame, out_dir: str, timeout_s: float | None = None) -> None:
    """Parse a message stream: rows go to ``<out_dir>/parsed`` and malformed
    messages, with their raw text, to ``<out_dir>/quarantine``. Each micro-batch
    writes folders named by its batch id, so a retried batch replaces itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read the micro-batch once for both outputs
        parse_messages(batch).write.mode("overwrite").parquet(f"{out_dir}/parsed/batch_id={batch_id}")
        (batch.where(~is_json_object(utf8_text("msg_value")))
         .select("msg_offset", "msg_timestamp", "msg_value", utf8_text("msg_value").alias("raw_text"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        batch.unpersist()

    writer = (messages.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(write))
    sinks.run_available(writer, timeout_s)


def order_stream_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order topic (here the stored message table) parsed as a stream."""
    out = out_dir or fresh_dir(spark, "order-parse-stream")
    run_parse_stream(_message_stream(spark, data_dir), out)
    return spark.read.parquet(f"{out}/parsed").drop("batch_id")


def run_window_count_stream(messages: DataFrame, out_dir: str, timeout_s: float | None = None) -> None:
    """Sliding window counts by record time over a message stream, in update
    mode, with no lateness limit: late messages still count."""
    parsed = parse_messages(messages)  # declares the payload; unused fields are pruned
    counts = sliding_window_counts(parsed, "msg_timestamp")
    writer = sinks.batch_log(counts, f"{out_dir}/updates", f"{out_dir}/checkpoint", "update")
    sinks.run_available(writer, timeout_s)


def order_stream_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages per 10 s window sliding by 5 s, by record time, from a stream."""
    out = out_dir or fresh_dir(spark, "order-window-stream")
    run_window_count_stream(_message_stream(spark, data_dir), out)
    return sinks.latest_per_key(spark.read.parquet(f"{out}/updates"), ["window_start"])


def run_watermarked_window_stream(messages: DataFrame, out_dir: str, lateness: str = "1 minute",
                                  timeout_s: float | None = None) -> None:
    """Sliding window counts that ignore messages later than ``lateness`` behind
    the newest record time seen, and emit each window once, when it closes.

    The watermark is the newest record time minus ``lateness``; a window is
    emitted and its state dropped when the watermark passes its end, and
    messages behind the watermark of the previous micro-batch are discarded
    (Spark never drops a message within the limit)."""
    ts = F.col("msg_timestamp").cast("timestamp_ntz").cast("timestamp")  # watermarks need a zoned clock
    stream = messages.select(ts.alias("record_time")).withWatermark("record_time", lateness)
    w = F.window("record_time", "10 seconds", "5 seconds")
    counts = (stream.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "n"))
    writer = sinks.append_files(counts, f"{out_dir}/windows", f"{out_dir}/checkpoint")
    sinks.run_available(writer, timeout_s)


def stream_by_offset(messages: DataFrame, slices: int = 8) -> DataFrame:
    """Stored messages as a stream that delivers them in ``slices`` micro-batches by
    offset, as a topic would. A watermark only moves between micro-batches, so a table
    read in one would never show a message as late. The slices are written one after
    the other, since a file stream follows modification times."""
    spark = messages.sparkSession
    files, out = spark.sparkContext.defaultParallelism, fresh_dir(spark, "messages-by-offset")
    cuts = messages.approxQuantile("msg_offset", [i / slices for i in range(1, slices)], 0.01)
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        part = messages if low is None else messages.where(F.col("msg_offset") > low)
        part = part if high is None else part.where(F.col("msg_offset") <= high)
        part.repartition(files).write.mode("append").parquet(out)
    return sources.parquet_stream(spark, out, max_files_per_trigger=files)


def order_window_counts_watermarked(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    lateness: str = "1 minute") -> DataFrame:
    """Closed sliding windows of the order stream, late messages beyond the limit dropped."""
    out = out_dir or fresh_dir(spark, "order-window-watermarked")
    run_watermarked_window_stream(stream_by_offset(_messages(spark, data_dir)), out, lateness)
    return spark.read.parquet(f"{out}/windows")


def number_batches(messages: DataFrame, batch_size: int = 10, max_rows: int | None = None, sent: int = 0) -> DataFrame:
    """Messages with ``batch_no``: the k-th message by offset, after ``sent`` earlier ones,
    goes to batch ``(k - 1) div batch_size + 1``; the last batch may be partial. Numbering is
    distributed (range partitions plus per-partition offsets), and the rows
    carry their columns along, so nothing is joined back."""
    numbered = global_row_number(messages, [F.col("msg_offset").asc()], "_k").withColumn("_k", F.col("_k") + sent)
    if max_rows is not None:
        numbered = numbered.where(F.col("_k") <= F.lit(max_rows))
    batch_no = (F.floor((F.col("_k") - 1) / F.lit(batch_size)) + 1).cast("bigint")
    return numbered.withColumn("batch_no", batch_no).drop("_k")


_DELIVERY = "folder string, n bigint, highest bigint"


def replay_batches(messages: DataFrame, out_dir: str, batch_size: int = 10, max_rows: int | None = None,
                   batches_per_delivery: int = 100_000) -> DataFrame:
    """Send the stored messages on in offset order, in bounded batches, and remember how far it got.

    Deliveries of up to ``batches_per_delivery`` batches are written one after the other to folders
    of their own below ``<out_dir>/batches``, which a file stream can follow. A log beside them
    gets an entry once a delivery is complete, with its highest offset. A later run
    begins after that offset: it goes on where an interrupted one ended, sends messages that
    were added since, and sends none again; numbers go on as if all had been sent at
    once. Returns the ``(msg_offset, batch_no)`` of everything delivered so far.
    """
    spark, log = messages.sparkSession, f"{out_dir}/deliveries"
    before = log_entries(spark, log, _DELIVERY)
    sent = sum(d["n"] for d in before)
    if before:
        messages = messages.where(F.col("msg_offset") > max(d["highest"] for d in before))
    staged = fresh_dir(spark, "replay")
    delivery = F.floor((F.col("batch_no") - 1) / batches_per_delivery).cast("bigint")
    (number_batches(messages, batch_size, max_rows, sent).withColumn("delivery", delivery)
     .write.partitionBy("delivery").parquet(staged))
    rows = spark.read.schema(f"{_fields(messages)}, batch_no bigint, delivery bigint").parquet(staged)
    for part in rows.groupBy("delivery").agg(F.count(F.lit(1)).alias("n"), F.max("msg_offset").alias("highest")).orderBy("delivery").collect():
        folder = fresh_name(f"{out_dir}/batches/{part['delivery']:09d}")
        rows.where(F.col("delivery") == part["delivery"]).drop("delivery").write.parquet(folder)
        add_log_entry(spark, log, _DELIVERY, (folder, part["n"], part["highest"]))
    folders = [d["folder"] for d in log_entries(spark, log, _DELIVERY)]
    delivered = "msg_offset bigint, batch_no bigint"
    return spark.read.schema(delivered).parquet(*folders) if folders else spark.createDataFrame([], delivered)


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def order_replay_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batch_size: int = 10) -> DataFrame:
    """The stored order messages replayed in batches of ten, final partial batch included."""
    return replay_batches(_messages(spark, data_dir), out_dir or fresh_dir(spark, "order-replay"), batch_size)


def orders_of_any_form(messages: DataFrame) -> DataFrame:
    """Typed orders from messages that hold a JSON object or a CSV line as a JSON string, with
    their payload. ``order_id`` is null where a message holds no usable order."""
    text = utf8_text("msg_value")
    read = messages.select("msg_offset", F.col("msg_timestamp").cast("timestamp_ntz").alias("msg_timestamp"), "msg_value",
                           F.when(is_json_object(text), F.from_json(text, ORDER_SCHEMA)).alias("_object"),
                           csv_fields(json_string_value(text)).alias("_line"))
    fields = [F.coalesce(F.col(f"_object.{name}"), F.get("_line", i)).alias(name) for i, name in enumerate(ORDER_FIELDS)]
    return type_orders(read.select("msg_offset", *fields, "msg_timestamp", "msg_value", F.lit(False).alias("malformed")), "msg_value")


def run_order_load(messages: DataFrame, out_dir: str, timeout_s: float | None = None) -> None:
    """Load a stream of messages, in offset order, into an order table that has every order once.

    The message with the lowest offset counts; later ones with its order id change nothing.
    Streaming state keeps that message for each order, and copies are combined inside each
    task first, so an order that is sent very often costs no more than others. New orders
    are appended to ``<out_dir>/orders``: those whose message lies behind the highest
    offset loaded before. Messages without an order go to ``<out_dir>/rejected`` with their
    payload. Progress is kept in checkpoints, and a repeated micro-batch replaces its earlier attempt.
    """
    spark = messages.sparkSession
    found = orders_of_any_form(messages)
    rejected = found.where("order_id IS NULL").select("msg_offset", "msg_timestamp", "msg_value")
    sinks.run_available(sinks.append_files(rejected, f"{out_dir}/rejected", f"{out_dir}/checkpoint-rejected"), timeout_s)
    columns = [c for c in found.columns if c not in ("order_id", "msg_value")]
    first = (found.where("order_id IS NOT NULL").groupBy("order_id")
             .agg(F.min_by(F.struct(*columns), F.col("msg_offset")).alias("_first")).select("order_id", "_first.*"))

    def write(batch: DataFrame, batch_id: int) -> None:
        loaded = -1 if batch_id == 0 else spark.read.parquet(f"{out_dir}/highest/batch_id={batch_id - 1}").first()[0]
        new = f"{out_dir}/orders/batch_id={batch_id}"
        batch.where(F.col("msg_offset") > loaded).write.mode("overwrite").parquet(new)
        (spark.read.schema("msg_offset bigint").parquet(new).agg(F.coalesce(F.max("msg_offset"), F.lit(loaded)).cast("bigint").alias("highest"))
         .write.mode("overwrite").parquet(f"{out_dir}/highest/batch_id={batch_id}"))

    writer = first.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(write)
    sinks.run_available(writer, timeout_s)


def order_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order of the topic once, from the first message that holds it."""
    out = out_dir or fresh_dir(spark, "order-table")
    run_order_load(stream_by_offset(_messages(spark, data_dir)), out)
    return spark.read.parquet(f"{out}/orders").select(
        *ORDER_FIELDS, "msg_offset", "msg_timestamp")


def publish_orders(parsed: DataFrame, dst: str) -> DataFrame:
    """One unkeyed JSON message per well-formed parsed order, written to ``dst``."""
    msgs = parsed.where(~F.col("malformed")).select("msg_offset", encode_json(ORDER_FIELDS).alias("value"))
    msgs.write.mode("errorifexists").parquet(dst)
    return parsed.sparkSession.read.parquet(dst)


def order_publish(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Parsed orders encoded as JSON messages and written to a folder sink."""
    return publish_orders(parse_messages(_messages(spark, data_dir)), dst or fresh_dir(spark, "order-publish"))


def generate_orders(categories: DataFrame, n: int = 1000, seed: int = 0,
                    as_of=dt.datetime(2023, 3, 30, 23, 0, 0)) -> DataFrame:
    """``n`` synthetic orders drawn from the category lists of ``categories``
    (typed orders): ids 1..n; product, card type, (country, city) pair and site
    each uniform over its distinct non-null values; amount uniform in [10, 1000]
    in cents; order time ``as_of`` minus 1..9999 whole seconds.

    Draws are seeded hashes of (seed, field, id), so a row does not depend on
    partitioning. Each list is numbered once and joined back by index, with orders
    of the same product spread over many tasks.
    """
    spark = categories.sparkSession
    ids = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    lists = {
        "product": ["order_product_name"],
        "card": ["order_card_type"],
        "place": ["order_country_name", "order_city_name"],
        "site": ["order_ecommerce_website_name"],
    }
    # All four lists are numbered in one distributed pass: rows (list, value)
    # ordered by list then value get global numbers, and a value's index in
    # its list is its number minus the list's first number plus one.
    value_type = "struct<a:string, b:string>"
    tagged = None
    for name, cols in lists.items():
        filled = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        part = categories.where(filled).select(
            F.lit(name).alias("list"),
            F.struct(F.col(cols[0]).alias("a"), (F.col(cols[1]) if len(cols) > 1 else F.lit(None))
                     .cast("string").alias("b")).cast(value_type).alias("value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    numbered = global_row_number(tagged.distinct(), [F.col("list"), F.col("value")], "k")
    bounds = numbered.groupBy("list").agg(F.min("k").alias("first"), F.count(F.lit(1)).alias("size"))
    indexed = numbered.join(bounds, "list").select("list", "value", (F.col("k") - F.col("first") + 1).alias("ix"))
    out = ids
    for name, cols in lists.items():
        one = indexed.where(F.col("list") == name)
        size = bounds.where(F.col("list") == name).select(F.max("size")).scalar()
        pick = F.when(size > 0, F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("order_id")), size) + 1)
        fields = [F.col("value.a").alias(cols[0])] + ([F.col("value.b").alias(cols[1])] if len(cols) > 1 else [])
        out = join_keyed(out.withColumn(f"_{name}_ix", pick), one.select(F.col("ix").alias(f"_{name}_ix"), *fields),
                         f"_{name}_ix", "left").drop(f"_{name}_ix")
    amount_cents = F.pmod(F.xxhash64(F.lit(seed), F.lit("amount"), F.col("order_id")), F.lit(99001)) + 1000
    back = F.pmod(F.xxhash64(F.lit(seed), F.lit("time"), F.col("order_id")), F.lit(9999)) + 1
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    # Built from its fields, so neither the Python nor the session time zone moves it.
    as_of_ts = F.make_timestamp_ntz(F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour),
                                    F.lit(t.minute), F.lit(t.second))
    return out.select(
        "order_id", "order_product_name", "order_card_type",
        F.bround(amount_cents / F.lit(100.0), 2).alias("order_amount"),
        (as_of_ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), back.cast("decimal(18,6)")))
        .alias("order_datetime"),
        "order_country_name", "order_city_name", "order_ecommerce_website_name")


def order_generate(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A synthetic order table of ``n`` rows with the category lists of the stored orders."""
    return generate_orders(orders_typed(spark, data_dir), n, seed)


# DuckDB statements stating what the order queries return, over the stored tables.
_PARSED_CTE = """
WITH src AS (
  SELECT msg_offset, msg_timestamp, try(decode(msg_value)) AS t FROM order_messages
), parsed AS (
  SELECT msg_offset,
    CASE WHEN ok THEN t->>'order_id' END AS order_id,
    CASE WHEN ok THEN t->>'order_product_name' END AS order_product_name,
    CASE WHEN ok THEN t->>'order_card_type' END AS order_card_type,
    CASE WHEN ok THEN t->>'order_amount' END AS order_amount,
    CASE WHEN ok THEN t->>'order_datetime' END AS order_datetime,
    CASE WHEN ok THEN t->>'order_country_name' END AS order_country_name,
    CASE WHEN ok THEN t->>'order_city_name' END AS order_city_name,
    CASE WHEN ok THEN t->>'order_ecommerce_website_name' END AS order_ecommerce_website_name,
    msg_timestamp, NOT ok AS malformed
  FROM (SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS ok FROM src)
), typed AS (
  SELECT msg_offset,
    CASE WHEN regexp_full_match(order_id, '[+-]?[0-9]+') THEN TRY_CAST(order_id AS BIGINT) END AS order_id,
    order_product_name, order_card_type,
    CASE WHEN regexp_full_match(order_amount, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN round_even(CAST(trim(order_amount) AS DOUBLE), 2) END AS order_amount,
    CASE WHEN regexp_full_match(order_datetime, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_datetime, '%d-%m-%Y %H:%M') END AS order_datetime,
    order_country_name, order_city_name, order_ecommerce_website_name, msg_timestamp
  FROM parsed WHERE NOT malformed
)
"""

ORDER_STREAM_PARSE_SQL = _PARSED_CTE + "SELECT * FROM parsed"
ORDERS_TYPED_SQL = _PARSED_CTE + "SELECT * FROM typed"
ORDER_PREVIEW_SQL = _PARSED_CTE + "SELECT * FROM typed ORDER BY msg_offset LIMIT 20"

_WINDOWS = """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(count(*) AS BIGINT) AS n
FROM (
  SELECT time_bucket(INTERVAL 5 SECOND, {ts}) AS window_start FROM {src} WHERE {ts} IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 SECOND, {ts}) - INTERVAL 5 SECOND FROM {src} WHERE {ts} IS NOT NULL
) GROUP BY window_start
"""

ORDER_STREAM_WINDOW_COUNTS_SQL = _WINDOWS.format(ts="msg_timestamp", src="order_messages")
ORDER_WINDOW_COUNTS_BY_ORDER_TIME_SQL = _PARSED_CTE + _WINDOWS.format(ts="order_datetime", src="typed")

ORDER_REPLAY_BATCHES_SQL = """
SELECT msg_offset, CAST((row_number() OVER (ORDER BY msg_offset) - 1) // 10 + 1 AS BIGINT) AS batch_no
FROM order_messages
"""

ORDER_AMOUNT_BY_PRODUCT_SQL = _PARSED_CTE + """
SELECT order_product_name, order_card_type, CAST(count(*) AS BIGINT) AS n_orders,
       sum(order_amount) AS total_amount, avg(order_amount) AS mean_amount
FROM typed WHERE order_amount IS NOT NULL GROUP BY ALL
"""

ORDER_LATE_MESSAGES_SQL = """
SELECT msg_offset, msg_timestamp, newest_before,
       CAST(epoch_us(newest_before) - epoch_us(msg_timestamp) AS DOUBLE) / 1e6 AS late_by_seconds
FROM (SELECT msg_offset, msg_timestamp,
        max(msg_timestamp) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM order_messages)
WHERE msg_timestamp < newest_before
"""
