"""As-of joins and repaired histories against trying every day. Rows are made up for the tests."""

import datetime as dt
import random

from sparkworks.plans import dimension
from tests.conftest import assert_same_rows, duck_for, rows_of_spark

DIM = "cust_id bigint, name string, dob string, validity_start string, validity_end string"
ORDERS = "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double"
FIRST, END = dt.date(2020, 1, 1), dt.date(9999, 12, 12)


def text(day):
    return day.strftime("%d-%m-") + f"{day.year:04d}"


def made_up(customers=60):
    rng, rows = random.Random(8), []
    for c in range(customers):
        for _ in range(rng.randrange(1, 6)):
            start = FIRST + dt.timedelta(rng.randrange(30))
            end = rng.choice([END, start + dt.timedelta(rng.randrange(12)), start + dt.timedelta(rng.randrange(12))])
            rows.append((c, rng.choice(["Ann", "ann "]), rng.choice([None, "01-02-1990", "05-02-1980"]), text(start), text(end)))
    return rows + rows[:20] + [(1, "Bad", None, "31-02-2020", text(END)), (2, "Bad", None, text(FIRST), "soon")]


def holder(rows, customer, day):
    valid = []
    for c, name, dob, start, end in rows:
        try:
            start, end = (dt.datetime.strptime(t, "%d-%m-%Y").date() for t in (start, end))
        except ValueError:
            continue
        if c == customer and start <= day < end:
            valid.append((start, end, dob or "", name))
    return max(valid, default=None)


def test_repair_holds_what_each_day_says(spark, tmp_path):
    rows = made_up()
    fixed = dimension.repair_history(spark.createDataFrame(rows, DIM), str(tmp_path / "a"))
    runs = {}
    for r in fixed.collect():
        runs.setdefault(r["cust_id"], []).append(r)
    for c in range(60):
        last, days = None, [FIRST + dt.timedelta(i) for i in range(60)] + [END - dt.timedelta(1)]
        for day in days:
            last = holder(rows, c, day) or last
            found = [r for r in runs.get(c, []) if r["validity_start"] <= day < r["validity_end"]]
            assert [(r["dob"] or "", r["name"]) for r in found] == ([last[2:]] if last else []), (c, day)
    assert spark.read.parquet(str(tmp_path / "a" / "invalid")).count() == 2
    assert dimension.history_problems(fixed).count() == 0
    as_text = fixed.selectExpr("cust_id", "name", "dob", "date_format(validity_start, 'dd-MM-yyyy') AS validity_start",
                               "date_format(validity_end, 'dd-MM-yyyy') AS validity_end")
    again = dimension.repair_history(as_text, str(tmp_path / "b"))
    assert rows_of_spark(again) == rows_of_spark(fixed)


def test_orders_take_the_version_of_their_day(spark):
    rows, rng = made_up(), random.Random(9)
    orders = [(i, rng.choice([3, 3, 3, rng.randrange(70), None]), rng.choice([None] + [dt.datetime(2020, 1, 1, 9) + dt.timedelta(k) for k in range(50)]), 1.5)
              for i in range(600)]
    got = dimension.customers_as_of(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(rows, DIM)).collect()
    assert len(got) == 600
    for r in got:
        best = holder(rows, r["o_custkey"], r["o_orderdate"].date()) if r["o_orderdate"] else None
        assert (r["validity_start"], r["dob"] or "", r["name"]) == ((best[0], *best[2:]) if best else (None, "", None))


def test_stored_orders_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        con = duck_for(folder)
        con.execute(f"CREATE VIEW orders AS SELECT * FROM read_parquet('{folder}/orders.parquet')")
        assert_same_rows(dimension.orders_customer_as_of(spark, folder), con, dimension.ORDERS_CUSTOMER_AS_OF_SQL)
