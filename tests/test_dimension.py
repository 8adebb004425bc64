import datetime as dt

from pyspark.sql import functions as F

from sparkworks.operators import scd2
from sparkworks.plans import dimension as dm
from tests.conftest import assert_same_rows, duck_for, rows_of_spark

D = dt.date
OPEN = scd2.OPEN_END

DIM_SCHEMA = "cust_id bigint, name string, dob string, validity_start string, validity_end string"
UPD_SCHEMA = "update_id bigint, cust_id bigint, name string, updated_dob string, change_date string"


def _dim(spark, rows):
    return scd2.parse_dimension(spark.createDataFrame(rows, DIM_SCHEMA))


def _upd(spark, rows):
    return spark.createDataFrame(rows, UPD_SCHEMA)


def test_three_customers_one_update(spark):
    dim = _dim(spark, [(1, "A", "01-01-1990", "01-01-1970", "12-12-9999"),
                       (2, "B", "02-02-1991", "01-01-1970", "12-12-9999"),
                       (3, "C", "03-03-1992", "01-01-1970", "12-12-9999")])
    upd = _upd(spark, [(1, 2, "b", "05-05-1985", "12-03-2023")])
    out = sorted(tuple(r) for r in scd2.apply_changes(dim, scd2.round_changes(upd, "12-03-2023"),
                                                      "12-03-2023").collect())
    assert out == [(1, "A", "01-01-1990", D(1970, 1, 1), OPEN),
                   (2, "B", "02-02-1991", D(1970, 1, 1), D(2023, 3, 12)),
                   (2, "B", "05-05-1985", D(2023, 3, 12), OPEN),
                   (3, "C", "03-03-1992", D(1970, 1, 1), OPEN)]


def test_reject_reasons_and_rerun_is_noop(spark):
    dim = _dim(spark, [(1, "A", "x", "01-01-1970", "12-12-9999"),
                       (2, "B", "y", "01-01-1970", "12-12-9999"),
                       (2, "B", "y2", "01-01-1970", "12-12-9999"),   # two open rows
                       (3, "C", "z", "01-01-1970", "12-12-9999"),
                       (4, "D", None, "01-01-2024", "12-12-9999"),
                       (5, "E", "e", "01-01-1970", "12-12-9999"),
                       (5, "E", "e", "01-01-1970", "12-12-9999")])   # repeated row
    day = "12-03-2023"
    upd = _upd(spark, [(1, 9, "?", "a", day),        # unknown key
                       (2, 2, "B", "b", day),        # ambiguous open
                       (3, 3, "C", None, day),       # null value
                       (4, 3, "C", "z", day),        # unchanged
                       (5, 1, "A", "p", day),        # conflict
                       (6, 1, "A", "q", day),        # conflict
                       (7, 4, "D", "d", day),        # not after start
                       (8, 5, "E", "new", day),      # applied
                       (8, 5, "E", "new", day)])     # delivered twice
    todays = scd2.round_changes(upd, day)
    rej = sorted(tuple(r) for r in scd2.rejected_changes(dim, todays, day).collect())
    assert rej == [(1, 9, "unknown_key"), (2, 2, "ambiguous_open"), (3, 3, "null_value"),
                   (4, 3, "unchanged"), (5, 1, "conflict"), (6, 1, "conflict"),
                   (7, 4, "not_after_start")]
    once = scd2.apply_changes(dim, todays, day)
    twice = scd2.apply_changes(once, todays, day)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 7


def test_two_later_dates_chain(spark):
    dim = _dim(spark, [(1, "A", "x", "01-01-1970", "12-12-9999")])
    upd = _upd(spark, [(1, 1, "A", "y", "12-03-2023"), (2, 1, "A", "z", "15-06-2023")])
    out = dm.replay_rounds(spark, dim, upd, dm.fresh_dir(spark, "test-replay"))
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(1, "A", "x", D(1970, 1, 1), D(2023, 3, 12)),
                    (1, "A", "y", D(2023, 3, 12), D(2023, 6, 15)),
                    (1, "A", "z", D(2023, 6, 15), OPEN)]
    assert dm.history_problems(out).count() == 0


def test_round_queries_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        con = duck_for(d)
        assert_same_rows(dm.scd2_apply_round(spark, d), con, dm.SCD2_APPLY_ROUND_SQL)
        assert_same_rows(dm.scd2_apply_sql(spark, d), con, dm.SCD2_APPLY_ROUND_SQL)
        assert_same_rows(dm.scd2_close_versions(spark, d), con, dm.SCD2_CLOSE_VERSIONS_SQL)
        assert_same_rows(dm.scd2_new_versions(spark, d), con, dm.SCD2_NEW_VERSIONS_SQL)
        assert_same_rows(dm.dob_update_rejects(spark, d), con, dm.DOB_UPDATE_REJECTS_SQL)


def test_history_queries_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        con = duck_for(d)
        assert_same_rows(dm.dim_history_sorted(spark, d), con, dm.DIM_HISTORY_SORTED_SQL)
        assert_same_rows(dm.dim_as_of(spark, d), con, dm.DIM_AS_OF_SQL)
        assert_same_rows(dm.dim_history_check(spark, d), con, dm.DIM_HISTORY_CHECK_SQL)


def test_replay_laws(spark, sf_dir):
    out = dm.scd2_replay_rounds(spark, sf_dir)
    changes = dm.load_changes(spark, sf_dir)
    again = dm.replay_rounds(spark, out, changes, dm.fresh_dir(spark, "test-replay-again"))
    assert rows_of_spark(out) == rows_of_spark(again)
    before = dm.history_problems(dm.load_dimension(spark, sf_dir)).select("cust_id")
    after = dm.history_problems(out).select("cust_id")
    assert after.join(before, "cust_id", "left_anti").count() == 0
    shuffled = dm.replay_rounds(spark, dm.load_dimension(spark, sf_dir), changes.orderBy(F.rand(7)),
                                dm.fresh_dir(spark, "test-replay-shuffled"))
    assert rows_of_spark(out) == rows_of_spark(shuffled)


def test_history_check_with_a_hot_key_matches_window(spark):
    import random

    from pyspark.sql import Window

    from sparkworks.operators.ordering import previous_within_key

    rng = random.Random(4)
    rows = []
    for k in range(1, 40):
        n = 300 if k == 7 else rng.randint(1, 4)  # key 7 holds most rows
        for _ in range(n):
            a = D(1970, 1, 1) + dt.timedelta(days=rng.randint(0, 20000))
            b = a + dt.timedelta(days=rng.randint(-5, 400)) if rng.random() > 0.1 else OPEN
            rows.append((k, a, b))
    df = spark.createDataFrame(rows, "k bigint, s date, e date")
    got = previous_within_key(df, "k", ["s", "e"], "e", num_partitions=9)
    w = Window.partitionBy("k").orderBy("s", "e")
    want = df.select("k", "s", "e", F.lag("e").over(w).alias("_prev"),
                     F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_change_activity_accounts_for_every_row(spark, sf_dir):
    out = dm.fresh_dir(spark, "test-activity")
    act = dm.dim_change_activity(spark, sf_dir, out)
    rows = act.collect()
    changes = dm.load_changes(spark, sf_dir)
    dated = changes.select("update_id", F.to_date(F.col("change_date"), "dd-MM-yyyy").alias("d")) \
        .where(F.col("change_date").rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$")).dropna().distinct()
    assert sum(r.n for r in rows) == dated.count()
    assert {r.outcome for r in rows} <= {"applied", *scd2.REJECT_REASONS}
    final = spark.read.parquet(sorted(str(p) for p in __import__("pathlib").Path(out).glob("round-*"))[-1] + "/snapshot")
    for r in rows:
        if r.outcome == "applied":
            opened = final.where(F.col("validity_start") == F.lit(r.change_date)).select("cust_id").distinct().count()
            assert 0 < opened <= r.n
