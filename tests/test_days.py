from strata.operators import sessions


def test_impossible_times_end_no_job(spark):
    # Made up: a time in nanoseconds among times in milliseconds.
    rows = [("s1", "u1", 1_770_000_000_000), ("s2", "u2", 1_700_000_000_000_000_000), ("s3", "u3", 1_770_000_000_001)]
    hits = spark.createDataFrame(rows, "sessionid string, userid string, t long")
    assert [(str(r.day), r.visitors) for r in sessions.daily_visitors(hits).collect()] == [("2026-02-02", 2)]
