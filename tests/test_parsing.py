"""Reading the text fields: byte counts, event times and payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logwarden.functions.parsing import bytes_to_long, parse_log_json, parse_time_strict, parse_time_tolerant
from logwarden.sources.messages import parse_messages, rejected_messages, tolerant_log

from .helpers import messages, record


def _eval(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_bytes_to_long(spark):
    texts = ["12", " 12 ", "12.7", "-5", "+7", "\t42\t", "1e3", "n/a", "", None, "1 2", "0x1F",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "12."]
    want = [12, 12, 12, -5, 7, 42, None, None, None, None, None, None,
            9223372036854775807, None, -9223372036854775808, None]
    assert _eval(spark, bytes_to_long, texts) == want


def test_strict_time_accepts_only_the_exact_pattern(spark):
    texts = ["2026-03-02T00:00:05", "2026-03-02T00:00:05Z", "[2026-03-02T00:00:05]",
             "2026-03-02 00:00:05", "2026-03-02T00:00:05.123", "2026-03-02T00:00:05+02:00",
             " 2026-03-02T00:00:05", "2026-3-02T00:00:05", "2026-02-30T00:00:05", "1772409600",
             "02/03/2026", "", None]
    got = _eval(spark, parse_time_strict, texts)
    assert got[0] == dt.datetime(2026, 3, 2, 0, 0, 5)
    assert got[1:] == [None] * (len(texts) - 1)


def test_tolerant_time_rescues_zone_letter_brackets_and_padding(spark):
    texts = ["2026-03-02T00:00:05Z", "[2026-03-02T00:00:05]", " \t2026-03-02T00:00:05 ",
             "2026-03-02 00:00:05", "2026-03-02T00:00:05.123", "2026-03-02T00:00:05+02:00",
             "1772409600", "02/03/2026", "", None]
    got = _eval(spark, parse_time_tolerant, texts)
    ok = dt.datetime(2026, 3, 2, 0, 0, 5)
    assert got == [ok, ok, ok, None, None, None, None, None, None, None]


def test_times_are_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-02T00:00:05",)], "v string")
        micros = df.select(F.unix_micros(parse_time_strict(F.col("v")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2026, 3, 2, 0, 0, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_json_must_be_one_whole_object(spark):
    """Made-up payloads: numbers keep their text, and anything around the object spoils it."""
    good = {
        '{"timestamp":1e3}': "1e3", '{"timestamp": -1.50 }': "-1.50", '{"timestamp":0}': "0", '{"timestamp":true}': "true",
        ' {"timestamp":"a:1,"} ': "a:1,", r'{"user_agent":"\\":2,","timestamp":7}': None, r'{"user_agent":"\":2,","timestamp":7}': "7",
        '{"b":{"c":1},"timestamp":12345678901234567890123}': "12345678901234567890123", '{"timestamp":"x\\n"}': "x\n",
        '{"user_agent":"' + r"\\" * 60_000 + '","timestamp":5}': "5",
    }
    bad = [
        "{'timestamp':'a'}", '{"timestamp":"a"} b', '{"timestamp":"a"}{"timestamp":"b"}', '{"timestamp":"a"}]', '{"timestamp":"a"},{"timestamp":"b"}',
        '{"timestamp":"a"}}', '{"timestamp":01}', '{"timestamp":1.}', '{"timestamp":NaN}', '{1:2}', "[1]", "null", "3", "", None,
    ]
    texts = [*good, *bad]
    found = _eval(spark, lambda c: parse_log_json(c), texts)
    assert [f and f["timestamp"] for f in found[: len(good)]] == list(good.values())
    assert found[len(good) :] == [None] * len(bad)


def test_json_parse_keeps_rows_and_reads_exact_keys(spark):
    # Made-up payloads covering the malformed shapes a topic can carry.
    payloads = [
        record(bytes_transferred="7"),
        '{"timestamp": "2026-03-02T00:00:01", "bytes_transferred": 12, "extra": 1}',
        '{"sourceIP": "10.0.0.9", "Action": "blocked", "timestamp": "2026-03-02T00:00:01"}',
        "{oops", "", "null", "[1, 2]", "<html>502</html>", None,
        '{"timestamp": "2026-03-02T00:00:01", "source_ip": null, "dest_ip": ""}',
    ]
    rows = {r["offset"]: r for r in parse_messages(messages(spark, payloads)).collect()}
    assert len(rows) == len(payloads)
    assert rows[0]["bytes_transferred"] == "7"
    assert rows[1]["bytes_transferred"] == "12"
    assert rows[2]["source_ip"] is None and rows[2]["action"] is None
    for i in range(3, 9):
        assert all(rows[i][f] is None for f in ("timestamp", "source_ip", "action"))
    assert rows[9]["source_ip"] is None and rows[9]["dest_ip"] == ""


def test_cleaning_and_quarantine_partition_the_messages(spark):
    # Made-up payloads: one per rejection reason plus two good ones.
    payloads = [
        record(), record("2026-03-02T00:00:05Z"), None, "{oops", "[1]",
        '{"source_ip": "10.0.0.1"}', '{"timestamp": null}', record("2026-03-02 00:00:05"),
    ]
    msgs = messages(spark, payloads)
    kept = {r["offset"] for r in tolerant_log(msgs).collect()}
    rejected = {r["offset"]: r["reason"] for r in rejected_messages(msgs).collect()}
    assert kept == {0, 1}
    assert rejected == {2: "null_payload", 3: "malformed", 4: "malformed",
                        5: "missing_timestamp", 6: "missing_timestamp", 7: "bad_timestamp"}


def test_landed_copies_are_removed(spark):
    msgs = messages(spark, [record(), record(source_ip="10.0.0.2")])
    doubled = msgs.unionByName(msgs.filter("offset = 1"))
    assert tolerant_log(doubled).count() == 2
