"""Column functions on hand-made values, including odd and invalid ones."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from encore.functions import (
    euclidean_distance,
    join_genres,
    local_wall_text,
    match_key,
    ms_to_seconds,
    parse_played_at,
    seconds_to_hms,
    utc_date,
    window_cutoff,
)


def test_duration_floor(spark):
    rows = spark.createDataFrame([(999,), (215999,), (0,), (None,)], "ms long").select(ms_to_seconds("ms").alias("s")).collect()
    assert [r.s for r in rows] == [0, 215, 0, None]


def test_duration_text(spark):
    values = [(0,), (3661,), (86400,), (360000,), (None,)]
    rows = spark.createDataFrame(values, "s long").select(seconds_to_hms("s").alias("t")).collect()
    assert [r.t for r in rows] == ["00:00:00", "01:01:01", "24:00:00", "100:00:00", None]


def test_parsing_accepts_only_the_documented_form(spark):
    texts = [
        "2024-01-11T07:00:05.9Z", "2024-01-11T07:00:05.123456Z", "2024-01-11T07:00:05Z",
        "junk", "", None, "2024-02-30T00:00:00Z", "2024-01-11T24:00:00Z",
        " 2024-01-11T07:00:05Z", "2024-01-11T07:00:05z", "2024-01-11T07:00:05+00:00",
        "2024-01-11T07:00:05.1234567Z", "2024-01-11T07:00:05Z\n",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(F.unix_seconds(parse_played_at("t")).alias("u")).collect()]
    first = int(datetime(2024, 1, 11, 7, 0, 5, tzinfo=timezone.utc).timestamp())
    assert got[:3] == [first, first, first]
    assert got[3:] == [None] * (len(texts) - 3)


def _local(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(local_wall_text(parse_played_at("t")).alias("l"), utc_date(parse_played_at("t")).alias("d")).first()
    return row.l, str(row.d)


def test_local_time_with_daylight_saving(spark):
    assert _local(spark, "2024-07-01T03:00:00.999Z") == ("2024-06-30 | 23:00:00", "2024-07-01")
    assert _local(spark, "2024-03-10T06:59:59Z")[0] == "2024-03-10 | 01:59:59"
    assert _local(spark, "2024-03-10T07:00:00Z")[0] == "2024-03-10 | 03:00:00"
    assert _local(spark, "2024-11-03T05:30:00Z")[0] == "2024-11-03 | 01:30:00"
    assert _local(spark, "2024-11-03T06:30:00Z")[0] == "2024-11-03 | 01:30:00"


def test_window_cutoff_starts_at_local_midnight():
    as_of = datetime(2024, 2, 10, 12, tzinfo=timezone.utc)
    assert window_cutoff(as_of) == datetime(2024, 1, 11, 5, tzinfo=timezone.utc)
    assert window_cutoff(as_of, exact=True) == datetime(2024, 1, 11, 12, tzinfo=timezone.utc)
    summer = datetime(2024, 7, 31, tzinfo=timezone.utc)
    assert window_cutoff(summer) == datetime(2024, 7, 1, 4, tzinfo=timezone.utc)


def test_genre_text_and_match_key(spark):
    df = spark.createDataFrame(
        [(["pop", "rock"], "  The Band "), (["rock", "pop"], "the\tband"), ([], "X"), (None, None)],
        "g array<string>, n string",
    )
    rows = df.select(join_genres("g").alias("g"), match_key("n").alias("k")).collect()
    assert [r.g for r in rows] == ["pop, rock", "rock, pop", "", ""]
    assert [r.k for r in rows] == ["the band", "the\tband", "x", None]


def test_euclidean_distance_is_unscaled(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 4.0)], "a double, b double, c double, d double")
    assert df.select(euclidean_distance(["a", "b"], ["c", "d"]).alias("x")).first().x == 5.0
