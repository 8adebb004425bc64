"""Customers as a whole: people entered twice, and loading a full extract into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.parsing import parse_dmy_date, parse_ymd_date
from sparkworks.operators import scd2
from sparkworks.operators.components import linked_groups
from sparkworks.operators.joins import join_keyed
from sparkworks.plans.dimension import DIM_COLUMNS, dated_versions
from sparkworks.session import fresh_dir
from sparkworks.sources.tables import read_table


def same_people(dim: DataFrame) -> DataFrame:
    """``(cust_id, person_id, n_customers)`` for customer ids that belong to a person with several.

    Ids are one person if some version of each has the same name (in lower case, without
    outer spaces) and the same valid date of birth, directly or through other ids.
    Each id is linked to the smallest one with that name and date, so a common pair
    of the two costs one link per id.
    """
    born = F.coalesce(parse_dmy_date("dob"), parse_ymd_date("dob"))
    known = dim.select("cust_id", F.lower(F.btrim("name")).alias("name"), born.alias("born")).dropna().distinct()
    first = known.groupBy("name", "born").agg(F.min("cust_id").alias("first"), F.max("cust_id").alias("last"))
    links = join_keyed(known, first.where("first < last").drop("last"), ["name", "born"])
    return linked_groups(links, "cust_id", "first").select(
        F.col("member").alias("cust_id"), F.col("group_id").alias("person_id"), F.col("n_members").alias("n_customers"))


def dim_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that were given to one person, for merging their records."""
    return same_people(read_table(spark, data_dir, "customer_dim"))


def load_extract(dim: DataFrame, extract: DataFrame, as_of, out_dir: str) -> DataFrame:
    """The history after loading ``extract`` (``cust_id``, ``name``), all customers of the day ``as_of``.

    A version is current if it ends after that day. Customers without a current version
    get one from ``as_of`` on. Where a customer has exactly one, begun before ``as_of``,
    it ends that day if the customer is missing from the extract or has another name there; the new
    name then begins a version with the old date of birth. Everything else stays, and
    loading the same extract again changes nothing. A missing name changes no name. If the
    extract repeats a customer, the smallest name counts.

    The result is written to ``<out_dir>/snapshot`` and read back; rows with an invalid
    date go to ``<out_dir>/invalid`` as they came.
    """
    day = F.lit(scd2.as_date(as_of))
    dated = dated_versions(dim)
    (dim.where(parse_dmy_date("validity_start").isNull() | parse_dmy_date("validity_end").isNull())
     .write.mode("errorifexists").parquet(f"{out_dir}/invalid"))
    versions = dated.dropna(subset=["validity_start", "validity_end"]).distinct()
    is_current = F.col("validity_end") > day
    current = versions.where(is_current & F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("validity_start").alias("since"), F.min("name").alias("old_name"), F.min("dob").alias("dob"))
    arrived = extract.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.min("name").alias("name"), F.lit(True).alias("arrived"))
    old, gone = F.col("old_name"), F.col("arrived").isNull()
    renamed = F.col("name").isNotNull() & ~F.col("name").eqNullSafe(old)
    closes = (F.col("n") == 1) & (F.col("since") < day) & (gone | renamed)
    steps = (current.join(arrived, "cust_id", "full")
             .select("cust_id", "name", "dob", F.coalesce(closes, F.lit(False)).alias("closes"), F.col("n").isNull().alias("is_new"), gone.alias("gone"))
             .where("closes OR is_new"))
    path = f"{out_dir}/steps"
    steps.write.mode("errorifexists").parquet(path)
    steps = dim.sparkSession.read.parquet(path)
    kept = join_keyed(versions, steps.where("closes").select("cust_id", "closes"), "cust_id", "left").withColumn(
        "validity_end", F.when(F.col("closes") & is_current, day).otherwise(F.col("validity_end")))
    begun = steps.where("NOT gone").select("cust_id", "name", "dob", day.alias("validity_start"), F.lit(scd2.OPEN_END).alias("validity_end"))
    kept.select(*DIM_COLUMNS).unionByName(begun).distinct().write.mode("errorifexists").parquet(f"{out_dir}/snapshot")
    return dim.sparkSession.read.parquet(f"{out_dir}/snapshot")


def dim_load_extract(spark: SparkSession, data_dir: str, as_of="31-12-2023", out_dir: str | None = None) -> DataFrame:
    """The customer dimension after loading the full customer table of a day."""
    extract = read_table(spark, data_dir, "customer").select(F.col("c_custkey").cast("bigint").alias("cust_id"), F.col("c_name").alias("name"))
    return load_extract(read_table(spark, data_dir, "customer_dim").select(*DIM_COLUMNS), extract, as_of,
                        out_dir or fresh_dir(spark, "dim-extract"))


# DuckDB statements stating what the jobs return, over the stored tables.
DIM_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE known AS (
    SELECT DISTINCT cust_id, lower(trim(name)) AS name,
           coalesce(CASE WHEN regexp_full_match(dob, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(dob, '%d-%m-%Y') END,
                    CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d') END) AS born
    FROM customer_dim WHERE name IS NOT NULL),
links AS (
    SELECT DISTINCT a.cust_id AS a, b.cust_id AS b FROM known a JOIN known b USING (name, born) WHERE a.cust_id <> b.cust_id),
reached AS (
    SELECT a AS cust_id, a AS other FROM links
    UNION
    SELECT r.cust_id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT cust_id, min(other) AS person_id, count(*) AS n_customers FROM reached GROUP BY cust_id
"""

DIM_LOAD_EXTRACT_SQL = """
WITH versions AS (
    SELECT DISTINCT cust_id, name, dob, s::DATE AS s, e::DATE AS e FROM (
        SELECT *, try_strptime(validity_start, '%d-%m-%Y') AS s, try_strptime(validity_end, '%d-%m-%Y') AS e FROM customer_dim)
    WHERE s IS NOT NULL AND e IS NOT NULL),
current AS (
    SELECT *, count(*) OVER (PARTITION BY cust_id) AS n FROM versions WHERE e > DATE '2023-12-31'),
closing AS (
    SELECT v.*, c_custkey IS NOT NULL AS renamed, c_name
    FROM current v LEFT JOIN customer ON c_custkey = cust_id
    WHERE n = 1 AND s < DATE '2023-12-31' AND (c_custkey IS NULL OR c_name IS NOT NULL AND c_name IS DISTINCT FROM name))
SELECT cust_id, name, dob, s AS validity_start, e AS validity_end FROM versions
WHERE NOT (e > DATE '2023-12-31' AND cust_id IN (SELECT cust_id FROM closing))
UNION SELECT cust_id, name, dob, s, DATE '2023-12-31' FROM closing
UNION SELECT cust_id, c_name, dob, DATE '2023-12-31', DATE '9999-12-12' FROM closing WHERE renamed
UNION SELECT c_custkey, c_name, NULL, DATE '2023-12-31', DATE '9999-12-12' FROM customer
WHERE c_custkey NOT IN (SELECT cust_id FROM current)
"""
