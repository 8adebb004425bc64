import datetime as dt
import random

from sparkworks.plans import logs
from tests.conftest import assert_same_rows, duck_for


def test_sessions_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(logs.log_user_sessions(spark, folder), duck_for(folder), logs.LOG_USER_SESSIONS_SQL)


def test_one_user_with_most_lines(spark):
    # Made-up log lines; one user has nine tenths of them, over all tasks.
    rng, start = random.Random(2), dt.datetime(2024, 1, 30, 22, 0)
    seen = [(rng.choice([7] * 9 + [8]), start + dt.timedelta(minutes=rng.randrange(60_000))) for _ in range(4000)]
    lines = [f"{t:%Y-%m-%d,%H:%M},{u}" + rng.choice(["", ",get,/", ","]) for u, t in seen]
    lines += ["2024-02-30,10:00,7", "2024-01-30,24:00,7", "2024-01-30,9:05,7", "date,time,user_id", "", "2024-01-30,09:05,7x"]
    got = logs.user_sessions(spark.createDataFrame([(x,) for x in lines], "line string").repartition(9)).collect()
    want = []
    for user in (7, 8):
        times = sorted(t for u, t in seen if u == user)
        parts = [[times[0]]]
        for before, t in zip(times, times[1:]):
            if t - before > dt.timedelta(minutes=30):
                parts.append([])
            parts[-1].append(t)
        want += [(user, p[0], p[-1], len(p)) for p in parts]
    assert sorted(tuple(r) for r in got) == want
