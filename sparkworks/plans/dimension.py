"""Customer dimension history jobs (type 2 SCD on date of birth).

``apply_round`` applies one dated change set and writes the result as a new
snapshot, never over the table it reads; change rows that are not applied go to
a quarantine folder with their reason. ``replay_rounds`` applies every dated
round in order, each round reading the previous round's snapshot, which also
cuts the lineage between rounds. ``apply_round_sql`` does the same work through
SQL statements over declared tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.parsing import parse_dmy_date
from sparkworks.operators import scd2
from sparkworks.operators.history import holding_versions, join_as_of
from sparkworks.operators.ordering import global_row_number, previous_within_key
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table

DEFAULT_AS_OF = "12-03-2023"
DIM_COLUMNS = ["cust_id", "name", "dob", "validity_start", "validity_end"]


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.parse_dimension(read_table(spark, data_dir, "customer_dim").select(*[
        "cust_id", "name", "dob", "validity_start", "validity_end"]))


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dob_updates").select(
        "update_id", "cust_id", "name", "updated_dob", "change_date")


def apply_round(spark: SparkSession, dim: DataFrame, changes: DataFrame, as_of,
                out_dir: str) -> DataFrame:
    """Apply the changes dated ``as_of``; write ``<out_dir>/snapshot`` and
    ``<out_dir>/rejected``; return the snapshot read back from storage."""
    todays = scd2.round_changes(changes, as_of)
    result = scd2.apply_changes(dim, todays, as_of).select(*DIM_COLUMNS)
    result.write.mode("errorifexists").parquet(f"{out_dir}/snapshot")
    (scd2.rejected_changes(dim, todays, as_of).withColumn("change_date", F.lit(scd2.as_date(as_of)))
     .write.mode("errorifexists").parquet(f"{out_dir}/rejected"))
    return dim.sparkSession.read.parquet(f"{out_dir}/snapshot")


def scd2_apply_round(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """The dimension after one dated round of date-of-birth changes, full history kept."""
    return apply_round(spark, load_dimension(spark, data_dir), load_changes(spark, data_dir),
                       as_of, out_dir or fresh_dir(spark, "dim-round"))


def scd2_close_versions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every distinct dimension row, open versions of effectively changed keys closed at ``as_of``."""
    dim = load_dimension(spark, data_dir)
    todays = scd2.round_changes(load_changes(spark, data_dir), as_of)
    return scd2.close_versions(dim, todays, as_of).select(*DIM_COLUMNS)


def scd2_new_versions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Only the new open versions created by the round's effective changes."""
    dim = load_dimension(spark, data_dir)
    todays = scd2.round_changes(load_changes(spark, data_dir), as_of)
    return scd2.new_versions(dim, todays, as_of).select(*DIM_COLUMNS)


def dob_update_rejects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Change rows of one round that are not applied, with the first reason that applies."""
    dim = load_dimension(spark, data_dir)
    todays = scd2.round_changes(load_changes(spark, data_dir), as_of)
    return scd2.rejected_changes(dim, todays, as_of)


def change_rounds(changes: DataFrame, date_col: str = "change_date") -> list[dt.date]:
    """The distinct valid change dates, ascending. One small row per date reaches the driver."""
    rows = (changes.select(parse_dmy_date(date_col).alias("d")).where(F.col("d").isNotNull())
            .distinct().orderBy("d").collect())
    return [r["d"] for r in rows]


def replay_rounds(spark: SparkSession, dim: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply every dated round in date order; one snapshot and one quarantine per round."""
    current = dim
    for i, day in enumerate(change_rounds(changes)):
        current = apply_round(spark, current, changes, day, f"{out_dir}/round-{i:04d}-{day.isoformat()}")
    return current


def scd2_replay_rounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dimension rebuilt by applying every round of changes in date order."""
    return replay_rounds(spark, load_dimension(spark, data_dir), load_changes(spark, data_dir),
                         out_dir or fresh_dir(spark, "dim-replay"))


def change_activity(spark: SparkSession, changes: DataFrame, replay_dir: str) -> DataFrame:
    """``(change_date, outcome, n)``: per round, change rows applied and change
    rows rejected per reason, from a replay's quarantine folders. Every change
    row with a valid date counts once (copies share an update id)."""
    dated = (changes.select("update_id", parse_dmy_date("change_date").alias("change_date"))
             .where(F.col("change_date").isNotNull()).distinct())
    try:
        rejected = spark.read.parquet(f"{replay_dir}/round-*/rejected").select("update_id", "change_date", "reason")
    except AnalysisException:  # no dated rounds, so nothing was rejected
        rejected = spark.createDataFrame([], "update_id bigint, change_date date, reason string")
    outcome = F.coalesce(F.col("reason"), F.lit("applied"))
    return (dated.join(rejected, ["update_id", "change_date"], "left")
            .groupBy("change_date", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n")))


def dim_change_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applied and rejected change rows per round and reason over a full replay."""
    out = out_dir or fresh_dir(spark, "dim-replay")
    changes = load_changes(spark, data_dir)
    replay_rounds(spark, load_dimension(spark, data_dir), changes, out)
    return change_activity(spark, changes, out)


# Spark SQL form of one round. Parameter markers carry the as-of date; table
# names are filled in per run so concurrent runs never share a table.
_SQL_DECLARE = [
    "CREATE TABLE {dim} (cust_id BIGINT, name STRING, dob STRING, validity_start DATE, "
    "validity_end DATE) USING parquet LOCATION '{root}/dim'",
    "CREATE TABLE {upd} (update_id BIGINT, cust_id BIGINT, name STRING, updated_dob STRING, "
    "change_date STRING) USING parquet LOCATION '{root}/updates'",
    "INSERT INTO {dim} SELECT DISTINCT cust_id, name, dob, "
    "CASE WHEN validity_start RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$' "
    "THEN try_to_date(validity_start, 'dd-MM-yyyy') END, "
    "CASE WHEN validity_end RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$' "
    "THEN try_to_date(validity_end, 'dd-MM-yyyy') END FROM {raw_dim}",
    "INSERT INTO {upd} SELECT DISTINCT update_id, cust_id, name, updated_dob, change_date "
    "FROM {raw_upd} WHERE change_date = :as_of_text",
]

_SQL_EFFECTIVE = """
WITH opened AS (
  SELECT cust_id, count(*) AS n_open, max(struct(validity_start, dob, name)) AS o
  FROM {dim} WHERE validity_end = DATE'9999-12-12' GROUP BY cust_id
), summary AS (
  SELECT cust_id, min(updated_dob) AS lo, max(updated_dob) AS hi FROM {upd} GROUP BY cust_id
)
SELECT s.cust_id, o.o.name AS name, s.lo AS dob
FROM summary s JOIN opened o ON s.cust_id = o.cust_id
WHERE o.n_open = 1 AND s.lo IS NOT NULL AND s.lo = s.hi
  AND (o.o.dob IS NULL OR o.o.dob <> s.lo) AND :as_of > o.o.validity_start
"""

_SQL_STORE = [
    "CREATE TABLE {new} USING parquet LOCATION '{root}/new_versions' AS "
    "SELECT cust_id, name, dob, :as_of AS validity_start, DATE'9999-12-12' AS validity_end "
    "FROM ({effective})",
    "CREATE TABLE {closed} USING parquet LOCATION '{root}/closed_versions' AS "
    "SELECT d.cust_id, d.name, d.dob, d.validity_start, "
    "CASE WHEN n.cust_id IS NOT NULL AND d.validity_end = DATE'9999-12-12' THEN :as_of "
    "ELSE d.validity_end END AS validity_end "
    "FROM {dim} d LEFT JOIN {new} n ON d.cust_id = n.cust_id",
    "CREATE TABLE {result} USING parquet LOCATION '{root}/result' AS "
    "SELECT * FROM {closed} UNION ALL SELECT * FROM {new}",
]


def apply_round_sql(spark: SparkSession, raw_dim: DataFrame, raw_changes: DataFrame, as_of,
                    out_dir: str) -> DataFrame:
    """One round through SQL: declare and fill the dimension and change tables,
    store the new and the closed versions as tables, then store their union."""
    tag = out_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    names = {k: f"scd2_{k}_{tag}" for k in ("dim", "upd", "new", "closed", "result")}
    names.update(raw_dim=f"scd2_rawdim_{tag}", raw_upd=f"scd2_rawupd_{tag}", root=out_dir)
    raw_dim.createOrReplaceTempView(names["raw_dim"])
    raw_changes.createOrReplaceTempView(names["raw_upd"])
    args = {"as_of": scd2.as_date(as_of), "as_of_text": scd2.dmy_text(as_of)}
    for stmt in _SQL_DECLARE:
        spark.sql(stmt.format(**names), args={k: v for k, v in args.items() if f":{k}" in stmt})
    effective = _SQL_EFFECTIVE.format(**names)
    for stmt in _SQL_STORE:
        text = stmt.format(effective=effective, **names)
        spark.sql(text, args={"as_of": args["as_of"]} if ":as_of" in text else {})
    return spark.table(names["result"])


def scd2_apply_sql(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """The type 2 round of ``scd2_apply_round`` expressed as SQL over declared tables."""
    return apply_round_sql(spark, read_table(spark, data_dir, "customer_dim"),
                           read_table(spark, data_dir, "dob_updates"), as_of,
                           out_dir or fresh_dir(spark, "dim-sql"))


def dim_history_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dimension rows (repeats kept) numbered by key, end date, start date.

    The numbering is computed without a single-partition window: rows are
    range-partitioned and sorted, and each partition's offset comes from the
    per-partition counts.
    """
    raw = read_table(spark, data_dir, "customer_dim")
    rows = raw.select("cust_id", "name", "dob", parse_dmy_date("validity_start").alias("validity_start"),
                      parse_dmy_date("validity_end").alias("validity_end"))
    order = [F.col("cust_id").asc_nulls_first(), F.col("validity_end").asc_nulls_first(),
             F.col("validity_start").asc_nulls_first(), F.col("name").asc_nulls_first(),
             F.col("dob").asc_nulls_first()]
    numbered = global_row_number(rows, order, "pos")
    return numbered.select("pos", "cust_id", "name", "dob", "validity_start", "validity_end")


def dim_as_of(spark: SparkSession, data_dir: str, on_date="2021-06-30") -> DataFrame:
    """Per key, the version valid on ``on_date`` (latest start wins)."""
    day = scd2.as_date(on_date)
    dim = load_dimension(spark, data_dir)
    valid = dim.where((F.col("validity_start") <= F.lit(day)) & (F.lit(day) < F.col("validity_end")))
    best = valid.groupBy("cust_id").agg(F.max(F.struct("validity_start", "name", "dob")).alias("v"))
    return best.select("cust_id", "v.name", "v.dob", "v.validity_start")


def dated_versions(dim: DataFrame) -> DataFrame:
    """The dimension with its validity as dates, null where a text is no ``dd-MM-yyyy`` date."""
    return dim.select("cust_id", "name", "dob", parse_dmy_date("validity_start").alias("validity_start"),
                      parse_dmy_date("validity_end").alias("validity_end"))


def repair_history(dim: DataFrame, out_dir: str) -> DataFrame:
    """A history with exactly one version of each customer on any day from the first one
    covered to the end of time (9999-12-12).

    Where versions overlap, the one with the latest start holds, then the latest end, the
    greatest ``dob`` and the greatest name; on days that none covers, the one before holds on.
    The result is written to ``<out_dir>/snapshot`` and read back; rows with an invalid
    date go to ``<out_dir>/invalid`` as they came."""
    dated = dated_versions(dim)
    held = holding_versions(dated, "cust_id", "validity_start", "validity_end", ["dob", "name"], fill_gaps=True,
                            until=scd2.OPEN_END)
    (held.select("cust_id", "name", "dob", F.col("held_from").alias("validity_start"), F.col("held_until").alias("validity_end"))
     .write.mode("errorifexists").parquet(f"{out_dir}/snapshot"))
    invalid = [parse_dmy_date(c).isNull() for c in ("validity_start", "validity_end")]
    dim.where(invalid[0] | invalid[1]).write.mode("errorifexists").parquet(f"{out_dir}/invalid")
    return dim.sparkSession.read.parquet(f"{out_dir}/snapshot")


def dim_history_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer dimension with gaps and overlaps between versions removed."""
    return repair_history(read_table(spark, data_dir, "customer_dim").select(*DIM_COLUMNS), out_dir or fresh_dir(spark, "dim-repair"))


def customers_as_of(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Every order with the name and date of birth of its customer as they were on the day of the order."""
    held = holding_versions(dated_versions(dim), "cust_id", "validity_start", "validity_end", ["dob", "name"])
    return join_as_of(orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"), "o_custkey", "o_orderdate",
                      "o_orderkey", held, "cust_id", ["name", "dob", "validity_start"])


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the customer attributes that were valid on the order date."""
    return customers_as_of(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "customer_dim"))


def history_problems(dim: DataFrame, key: str = "cust_id", start: str = "validity_start",
                     end: str = "validity_end") -> DataFrame:
    """Keys whose versions do not form one clean chain: not exactly one open
    version, two versions sharing a day, or a gap between consecutive versions.

    Versions are ordered by start (then end) within each key. Each version's
    predecessor end and the largest end before it come from a range-partitioned
    pass, so no key is gathered into a single task; the per-key flags are then a
    map-side combined aggregate.
    """
    rows = dim.select(key, start, end)
    near = previous_within_key(rows, key, [start, end], end)
    flagged = near.select(
        key, end,
        ((F.col(start) < F.col(end)) & (F.col(start) < F.col("_prev_max"))).alias("ov"),
        (F.col(start) > F.col("_prev")).alias("gp"))
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col(end) == F.lit(scd2.OPEN_END)).alias("n_open"),
        F.coalesce(F.max("ov"), F.lit(False)).alias("overlap"),
        F.coalesce(F.max("gp"), F.lit(False)).alias("gap"))
    return per_key.where((F.col("n_open") != 1) | F.col("overlap") | F.col("gap"))


def dim_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the dimension's version chains, one row per bad key."""
    return history_problems(load_dimension(spark, data_dir))


# DuckDB statements stating what the dimension queries return, over the stored tables.
_DIM_CTE = """
WITH dim AS (
  SELECT DISTINCT cust_id, name, dob,
    CASE WHEN regexp_full_match(validity_start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         THEN CAST(try_strptime(validity_start, '%d-%m-%Y') AS DATE) END AS validity_start,
    CASE WHEN regexp_full_match(validity_end, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         THEN CAST(try_strptime(validity_end, '%d-%m-%Y') AS DATE) END AS validity_end
  FROM customer_dim
), upd AS (
  SELECT DISTINCT * FROM dob_updates WHERE change_date = '12-03-2023'
), summary AS (
  SELECT cust_id, min(updated_dob) AS lo, max(updated_dob) AS hi FROM upd GROUP BY cust_id
), opened AS (
  SELECT cust_id, count(*) AS n_open, min(name) AS o_name, min(dob) AS o_dob, min(validity_start) AS o_start
  FROM dim WHERE validity_end = DATE '9999-12-12' GROUP BY cust_id
), eff AS (
  SELECT s.cust_id, o.o_name AS name, s.lo AS dob
  FROM summary s JOIN opened o ON s.cust_id = o.cust_id
  WHERE o.n_open = 1 AND s.lo IS NOT NULL AND s.lo = s.hi
    AND (o.o_dob IS NULL OR o.o_dob <> s.lo) AND DATE '2023-03-12' > o.o_start
), closed AS (
  SELECT d.cust_id, d.name, d.dob, d.validity_start,
    CASE WHEN e.cust_id IS NOT NULL AND d.validity_end = DATE '9999-12-12' THEN DATE '2023-03-12'
         ELSE d.validity_end END AS validity_end
  FROM dim d LEFT JOIN eff e ON d.cust_id = e.cust_id
), fresh AS (
  SELECT cust_id, name, dob, DATE '2023-03-12' AS validity_start, DATE '9999-12-12' AS validity_end FROM eff
)
"""

SCD2_APPLY_ROUND_SQL = _DIM_CTE + "SELECT * FROM closed UNION ALL SELECT * FROM fresh"
SCD2_CLOSE_VERSIONS_SQL = _DIM_CTE + "SELECT * FROM closed"
SCD2_NEW_VERSIONS_SQL = _DIM_CTE + "SELECT * FROM fresh"

DOB_UPDATE_REJECTS_SQL = _DIM_CTE + """
, rows AS (SELECT DISTINCT update_id, cust_id, updated_dob FROM upd)
SELECT * FROM (
  SELECT r.update_id, r.cust_id,
    CASE WHEN o.n_open IS NULL THEN 'unknown_key'
         WHEN o.n_open > 1 THEN 'ambiguous_open'
         WHEN r.updated_dob IS NULL THEN 'null_value'
         WHEN o.o_dob IS NOT NULL AND o.o_dob = r.updated_dob THEN 'unchanged'
         WHEN s.lo <> s.hi THEN 'conflict'
         WHEN NOT (DATE '2023-03-12' > o.o_start) THEN 'not_after_start'
    END AS reason
  FROM rows r LEFT JOIN opened o ON r.cust_id = o.cust_id LEFT JOIN summary s ON r.cust_id = s.cust_id
) WHERE reason IS NOT NULL
"""

DIM_HISTORY_SORTED_SQL = """
WITH rows AS (
  SELECT cust_id, name, dob,
    CASE WHEN regexp_full_match(validity_start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         THEN CAST(try_strptime(validity_start, '%d-%m-%Y') AS DATE) END AS validity_start,
    CASE WHEN regexp_full_match(validity_end, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         THEN CAST(try_strptime(validity_end, '%d-%m-%Y') AS DATE) END AS validity_end
  FROM customer_dim
)
SELECT CAST(row_number() OVER (ORDER BY cust_id NULLS FIRST, validity_end NULLS FIRST,
         validity_start NULLS FIRST, name NULLS FIRST, dob NULLS FIRST) AS BIGINT) AS pos,
       cust_id, name, dob, validity_start, validity_end
FROM rows
"""

DIM_AS_OF_SQL = _DIM_CTE + """
SELECT cust_id, name, dob, validity_start FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY validity_start DESC,
            name DESC NULLS LAST, dob DESC NULLS LAST) AS rk
  FROM dim WHERE validity_start <= DATE '2021-06-30' AND DATE '2021-06-30' < validity_end
) WHERE rk = 1
"""

DIM_HISTORY_CHECK_SQL = _DIM_CTE + """
, flagged AS (
  SELECT cust_id, validity_start, validity_end,
    validity_start < validity_end AND validity_start < max(validity_end) OVER (
      PARTITION BY cust_id ORDER BY validity_start NULLS FIRST, validity_end NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ov,
    validity_start > lag(validity_end) OVER (
      PARTITION BY cust_id ORDER BY validity_start NULLS FIRST, validity_end NULLS FIRST) AS gp
  FROM dim
), per_key AS (
  SELECT cust_id, CAST(count(*) AS BIGINT) AS n_versions,
    CAST(count(*) FILTER (WHERE validity_end = DATE '9999-12-12') AS BIGINT) AS n_open,
    coalesce(bool_or(ov), false) AS overlap, coalesce(bool_or(gp), false) AS gap
  FROM flagged GROUP BY cust_id
)
SELECT * FROM per_key WHERE n_open <> 1 OR overlap OR gap
"""

ORDERS_CUSTOMER_AS_OF_SQL = """
WITH v AS (
    SELECT cust_id, name, dob, try_strptime(validity_start, '%d-%m-%Y')::DATE AS s, try_strptime(validity_end, '%d-%m-%Y')::DATE AS e
    FROM customer_dim),
ranked AS (
    SELECT o_orderkey, name, dob, s,
           row_number() OVER (PARTITION BY o_orderkey ORDER BY s DESC, e DESC, dob DESC NULLS LAST, name DESC NULLS LAST) AS k
    FROM orders JOIN v ON cust_id = o_custkey AND s <= o_orderdate::DATE AND o_orderdate::DATE < e)
SELECT o.o_orderkey, o_custkey, o_orderdate, o_totalprice, name, dob, s AS validity_start
FROM orders o LEFT JOIN ranked r ON r.o_orderkey = o.o_orderkey AND k = 1
"""
