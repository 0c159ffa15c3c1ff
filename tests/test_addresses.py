"""Address normalisation against Python's ipaddress module."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from logwarden.functions.addresses import normalize_ip


def _python(text):
    if text is None:
        return None
    t = text.strip()
    parts = t.split(".")
    if len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and p.isascii() for p in parts):
        if all(int(p) <= 255 for p in parts):
            return ".".join(str(int(p)) for p in parts)
        return None
    if ":" in t and all(c in "0123456789abcdefABCDEF:." for c in t):
        try:
            packed = ipaddress.IPv6Address(t).packed
            groups = [f"{packed[i] << 8 | packed[i + 1]:x}" for i in range(0, 16, 2)]
        except ValueError:
            return None
        # Longest run of two or more zero groups (the first on a tie) becomes "::".
        best, start = (0, 0), None
        for i, g in enumerate(groups + ["x"]):
            if g == "0" and start is None:
                start = i
            elif g != "0" and start is not None:
                if i - start > best[1] - best[0]:
                    best = (start, i)
                start = None
        if best[1] - best[0] >= 2:
            return ":".join(groups[: best[0]]) + "::" + ":".join(groups[best[1]:])
        return ":".join(groups)
    return None


def test_normalize_matches_ipaddress(spark):
    rng = random.Random(3)
    # Made-up address texts: valid forms, padded, upper case, leading zeros and junk.
    texts = ["10.0.0.1", " 10.0.0.1 ", "010.000.000.001", "256.1.1.1", "1.2.3", "1.2.3.4.5",
             "2001:DB8::1", "2001:0db8:0000:0000:0000:0000:0000:0001", "::", "::1", "1::",
             "2001:db8:0:0:1:0:0:1", "2001:db8::1::2", "2001:db8:0:0:0:0:0:0:1", "fe80::1%eth0",
             "", None, "not-an-ip", "\t192.168.1.10\n", "1:0:0:2:0:0:0:3", "0:0:1:0:0:0:0:0"]
    for _ in range(200):
        groups = [rng.choice(["0", "0", "0000", "1", "ab", "FFFF", "0db8"]) for _ in range(8)]
        texts.append(":".join(groups))
        texts.append(str(ipaddress.IPv6Address(":".join(g.zfill(4) for g in groups))).upper())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", normalize_ip(F.col("t")).alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python(t), repr(t)


def test_ipv4_at_the_end_of_ipv6(spark):
    texts = ["::ffff:1.2.3.4", "64:FF9B::192.0.2.33", "1:2:3:4:5:6:7.8.9.10", "::1.2.3.256", "1:2:3:4:5:6:7:1.2.3.4", "::1.2.3.4:5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_ip(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["::ffff:102:304", "64:ff9b::c000:221", "1:2:3:4:5:6:708:90a", None, None, None]
