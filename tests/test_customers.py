"""People with several customer ids and loads of full extracts. Customers are made up for the tests."""

import random

import pytest

from sparkworks.operators.components import linked_groups
from sparkworks.plans import customers
from tests.conftest import assert_same_rows, duck_for, rows_of_spark

DIM = "cust_id bigint, name string, dob string, validity_start string, validity_end string"


def views(folder):
    con = duck_for(folder)
    con.execute(f"CREATE VIEW customer AS SELECT * FROM read_parquet('{folder}/customer.parquet')")
    return con


def test_stored_tables_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(customers.dim_duplicate_customers(spark, folder), views(folder), customers.DIM_DUPLICATE_CUSTOMERS_SQL)
        assert_same_rows(customers.dim_load_extract(spark, folder), views(folder), customers.DIM_LOAD_EXTRACT_SQL)


def test_people_are_found_through_others(spark):
    rows = [(5, "Ann Lee ", "01-02-1990"), (9, "ann lee", "1990-02-01"), (9, "Ann Roe", "01-02-1990"), (7, " ANN ROE", "01-02-1990"),
            (1, "Ann Lee", None), (2, "Ann Lee", "31-02-1990"), (3, "Bo", "01-02-1990"), (3, "Bo", "01-02-1990")]
    dim = spark.createDataFrame(rows, "cust_id bigint, name string, dob string")
    assert rows_of_spark(customers.same_people(dim)) == [(5, 5, 3), (7, 5, 3), (9, 5, 3)]
    assert customers.same_people(dim.limit(0)).count() == 0


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)], None])
def test_groups_equal_a_search(spark, links):
    rng = random.Random(3)
    links = links or [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    group = {x: {x} for pair in links for x in pair}
    for a, b in links:
        if group[a] is not group[b]:
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    want = sorted(((x, min(g), len(g)) for x, g in group.items() if len(g) > 1), key=repr)
    shuffled = spark.createDataFrame([*links, *[(b, a) for a, b in links[:9]]], "a int, b int")
    assert rows_of_spark(linked_groups(shuffled)) == want


def test_extract_is_loaded_once(spark, tmp_path):
    end = "12-12-9999"
    rows = [(1, "Ann", "01-01-1980", "01-01-1970", end), (2, "Bo", None, "01-01-1970", end), (3, "Cy", None, "01-01-1970", end),
            (4, "Di", None, "01-01-1970", "01-01-2020"), (5, "Ed", None, "01-01-1970", end), (5, "Ed", None, "01-01-2000", end),
            (6, "Flo", None, "01-01-1970", end), (7, "Gus", None, "soon", end)]
    extract = spark.createDataFrame([(1, "Anna"), (2, "Bo"), (4, "Di"), (6, None), (8, "Hal")], "cust_id bigint, name string")
    day, old, last = "2021-05-01", "1970-01-01", "9999-12-12"
    want = {(1, "Ann", old, day), (1, "Anna", day, last), (2, "Bo", old, last), (3, "Cy", old, day), (4, "Di", old, "2020-01-01"),
            (4, "Di", day, last), (5, "Ed", old, last), (5, "Ed", "2000-01-01", last), (6, "Flo", old, last), (8, "Hal", day, last)}
    loaded = customers.load_extract(spark.createDataFrame(rows, DIM), extract, "01-05-2021", str(tmp_path / "a"))
    got = [(r[0], r[1], str(r[3]), str(r[4])) for r in loaded.collect()]
    assert len(got) == len(want) and set(got) == want
    assert spark.read.parquet(str(tmp_path / "a" / "invalid")).count() == 1
    as_text = loaded.selectExpr("cust_id", "name", "dob", "date_format(validity_start, 'dd-MM-yyyy') AS validity_start",
                                "date_format(validity_end, 'dd-MM-yyyy') AS validity_end")
    assert rows_of_spark(customers.load_extract(as_text, extract, "01-05-2021", str(tmp_path / "b"))) == rows_of_spark(loaded)
