from pyspark.sql import functions as F

from sluice.functions.text import lenient_int, lenient_int_reason, utc_text, utf8_text


def test_lenient_int_cases(spark):
    # Text-to-integer cases, including the ones older non-ANSI casts handled.
    cases = [
        (" 7 ", 7), ("1.9", 1), ("-1.9", -1), (".5", 0), ("7.", 7), ("+4", 4), ("x", None),
        ("1e2", None), ("0x1F", None), ("3000000000", None), ("", None), (None, None),
        ("٣", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
        (".", None), ("-.5", 0), ("\t12\n", 12), (" 12", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [v for _, v in cases]


def test_lenient_int_reasons(spark):
    df = spark.createDataFrame([(None,), ("  ",), ("3000000000",), ("1e2",), ("5",)], "t string")
    assert [r[0] for r in df.select(lenient_int_reason("t")).collect()] == ["null", "empty", "range", "format", None]


def test_utf8_text_replaces_invalid_bytes(spark):
    # Deliberately invalid UTF-8, made up for the test.
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,), (bytearray(b""),)], "b binary")
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == ["a�b", None, ""]


def test_utc_text_drops_trailing_zero_fraction(spark):
    df = spark.sql(
        "select timestamp'2026-03-01 00:00:25.379600' as a, timestamp'2026-03-01 00:00:25' as b"
    )
    row = df.select(utc_text(F.col("a")), utc_text(F.col("b"))).first()
    assert row[0] == "2026-03-01 00:00:25.3796"
    assert row[1] == "2026-03-01 00:00:25"


def test_utc_text_ignores_the_session_zone(spark):
    import datetime as dt

    instant = dt.datetime(2026, 3, 1, 0, 0, 25, 379600, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kolkata", "America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "ts timestamp")
            assert df.select(utc_text("ts")).first()[0] == "2026-03-01 00:00:25.3796"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
