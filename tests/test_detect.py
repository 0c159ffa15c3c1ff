"""Windowed detectors on hand-built bursts, checked against hand-derived answers."""

from __future__ import annotations

import calendar
import collections
import random
import time

from logwarden.operators.detect import (
    all_alerts,
    brute_force_alerts,
    sliding_brute_force_alerts,
    volume_alerts,
)
from logwarden.sources.messages import tolerant_log

from .helpers import at, messages, record

MIB = 1024 * 1024


def _log(spark, recs):
    return tolerant_log(messages(spark, recs))


def _blocked(n, t, **kw):
    return [record(at(t), action="blocked", **kw) for _ in range(n)]


def test_brute_force_threshold_is_five(spark):
    four = _log(spark, _blocked(4, 10))
    five = _log(spark, _blocked(5, 10))
    assert brute_force_alerts(four).count() == 0
    [alert] = brute_force_alerts(five).collect()
    assert alert["attempts"] == 5
    assert alert["description"] == "brute force detected : 5 attempts targeted to 192.168.0.1"


def test_brute_force_windows_destinations_and_case_do_not_add_up(spark):
    across_minute = _blocked(3, 59) + _blocked(2, 60)
    across_dest = _blocked(3, 10) + _blocked(2, 10, dest_ip="192.168.0.2")
    upper = [record(at(10), action="BLOCKED") for _ in range(5)]
    for recs in (across_minute, across_dest, upper):
        assert brute_force_alerts(_log(spark, recs)).count() == 0


def test_brute_force_null_destination_gives_null_description(spark):
    [alert] = brute_force_alerts(_log(spark, _blocked(5, 10, dest_ip=None))).collect()
    assert alert["dest_ip"] is None and alert["description"] is None


def test_volume_threshold_and_window_edges(spark):
    below = [record(at(1), bytes_transferred=str(10 * MIB - 1))]
    exact = [record(at(1), bytes_transferred=str(10 * MIB))]
    split = [record(at(9), bytes_transferred=str(6 * MIB)), record(at(10), bytes_transferred=str(6 * MIB))]
    mixed = [record(at(1), bytes_transferred=str(6 * MIB), action="allowed"),
             record(at(2), bytes_transferred=str(6 * MIB), action="blocked", dest_ip="192.168.9.9")]
    assert volume_alerts(_log(spark, below)).count() == 0
    assert volume_alerts(_log(spark, exact)).count() == 1
    assert volume_alerts(_log(spark, split)).count() == 0
    assert volume_alerts(_log(spark, mixed)).count() == 1


def test_volume_skips_unreadable_and_caps_instead_of_wrapping(spark):
    big = str(2**63 - 1)
    recs = [record(at(1), bytes_transferred=big), record(at(2), bytes_transferred=big),
            record(at(3), bytes_transferred="n/a"), record(at(4), bytes_transferred="-5")]
    [alert] = volume_alerts(_log(spark, recs)).collect()
    assert alert["volume_transferred"] == 2**63 - 1
    nothing = [record(at(1), bytes_transferred="n/a")]
    assert volume_alerts(_log(spark, nothing)).count() == 0


def test_sliding_windows_match_brute_force_count(spark):
    rng = random.Random(5)
    # Made-up blocked bursts over two sources and destinations, with repeated timestamps.
    recs = [
        record(at(rng.randrange(0, 400)), action="blocked",
               source_ip=rng.choice(["10.0.0.1", "10.0.0.2", None]),
               dest_ip=rng.choice(["192.168.0.1", "192.168.0.2"]))
        for _ in range(300)
    ]
    got = {(r["source_ip"], r["dest_ip"], calendar.timegm(r["window_start"].timetuple()), r["attempts"])
           for r in sliding_brute_force_alerts(_log(spark, recs)).collect()}
    counts = collections.Counter()
    for r in recs:
        t = calendar.timegm(time.strptime(r["timestamp"], "%Y-%m-%dT%H:%M:%S"))
        for s in range(t - t % 10 - 50, t - t % 10 + 1, 10):
            counts[(r["source_ip"], r["dest_ip"], s)] += 1
    want = {(k[0], k[1], k[2], n) for k, n in counts.items() if n >= 5}
    assert want and got == want


def test_all_alerts_row_count_is_the_sum(spark):
    recs = _blocked(6, 5) + [record(at(2), bytes_transferred=str(11 * MIB)),
                             record(at(3), request_path="/f/../x")]
    log = _log(spark, recs)
    total = all_alerts(log).count()
    assert total == (brute_force_alerts(log).count() + volume_alerts(log).count() + 1)
