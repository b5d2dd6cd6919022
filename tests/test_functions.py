import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions import (
    calendar_days,
    elapsed_days,
    is_valid_timestamp_text,
    month_index,
    packed_key,
    parse_timestamp,
    round_half_away,
    round_half_even,
    title_case,
    unpacked_key,
)


def test_title_case(spark):
    cities = ["mogi-guacu", "d'oeste", "SÃO PAULO", "  santa  rita ", "rio/br", "123abc", None]
    df = spark.createDataFrame([(c,) for c in cities], "c string")
    got = [r[0] for r in df.select(title_case(F.col("c"))).collect()]
    assert got == ["Mogi-Guacu", "D'oeste", "São Paulo", "  Santa  Rita ", "Rio/Br", "123abc", None]


def test_parse_timestamp_is_strict(spark):
    texts = ["2017-01-02 03:04:05", "2017-01-02", "2017-02-30 10:00:00", "31/12/2017 10:00", "not-a-date", "2017", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2017, 1, 2, 3, 4, 5), dt.datetime(2017, 1, 2), None, None, None, None, None]
    valid = [r[0] for r in df.select(is_valid_timestamp_text(F.col("t"))).collect()]
    assert valid[:5] == [True, True, False, False, False]


def test_calendar_and_elapsed_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2017, 1, 1, 23), dt.datetime(2017, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(calendar_days(F.col("a"), F.col("b")), elapsed_days(F.col("a"), F.col("b"))).first()
    assert tuple(r) == (1, 0)


def test_month_index(spark):
    df = spark.createDataFrame([(dt.date(2016, 11, 1), dt.date(2018, 2, 1))], "a date, b date")
    assert df.select(month_index(F.col("a"), F.col("b"))).first()[0] == 15


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.015,)], "x double")
    away = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    even = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert away == [2.68, 0.13, 1.02]
    assert even[1] == 0.12


def test_packed_keys_are_short_and_give_any_text_back(spark):
    digits = "00ff10a2b3c4d5e6f708192a3b4c5d6e"
    keys = [digits, digits.upper(), digits[:-1], digits + "\n", digits + "00", "sixteen letters!", "x" * 33, "ação", "", " " * 17, None]
    packed = packed_key(F.col("k"))
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed.alias("p"), unpacked_key(packed).alias("back")).collect()
    assert [r.back for r in rows] == keys
    assert [len(r.p) == 16 for r in rows if r.p is not None] == [True] + [False] * 9
    assert len({r.p and bytes(r.p) for r in rows}) == len(keys)
