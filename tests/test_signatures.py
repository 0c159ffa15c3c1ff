"""Built-in signature families on one example per rule, and their known blind spots."""

from __future__ import annotations

import pytest

from logwarden.operators.detect import family_alerts, signature_alerts
from logwarden.config import SIGNATURE_FAMILIES
from logwarden.sources.messages import tolerant_log

from .helpers import messages, record

# Made-up request paths: (path, families it must raise).
PATHS = [
    ("/q?s=select id from users", {"sql"}),
    ("/q?s=insert into t", {"sql"}),
    ("/q?s=UPDATE t SET a", {"sql"}),
    ("/q?s=delete from t", {"sql"}),
    ("/q?s=drop table t", {"sql"}),
    ("/q?s=create database d", {"sql"}),
    ("/q?s=alter table t", {"sql"}),
    ("/q?s=truncate table t", {"sql"}),
    ("/login?u=x' OR 'a'='a", {"sql"}),
    ("/login?u=x' AND 'a'='a", {"sql"}),
    ("/item/1 = 1", {"sql"}),
    ("/item/1=2", {"sql"}),
    ("/f/true=true", {"sql"}),
    ("/f/false=false", {"sql"}),
    ("/login?u=admin'--", {"sql"}),
    ("/q/a/*x*/b", {"sql"}),
    ("/docs/page#top", {"sql"}),
    ("/c/<script>alert(1)</script>", {"xss"}),
    ("/c/<script src>", {"xss"}),
    ("/c/</script>", {"xss"}),
    ("/go/javascript:void(0)", {"xss"}),
    ("/go/vbscript:msgbox", {"xss"}),
    ("/go/data:text/html", {"xss"}),
    ("/f/../etc/passwd", {"traversal"}),
    ("/f/..\\boot.ini", {"traversal"}),
    ("/f/..%2fetc", {"traversal"}),
    ("/f/..%5cboot", {"traversal"}),
    ("/f/%2e%2e%2fetc", {"traversal"}),
    ("/f/%2e%2e%5cboot", {"traversal"}),
    ("/f/..%252fetc", {"traversal"}),
    ("/f/..%255cboot", {"traversal"}),
    ("/f/../<script>x</script>--", {"sql", "xss", "traversal"}),
    ("/shop?color=red", {"sql"}),
    ("/shop?brand=acme", {"sql"}),
    ("/c/<img src=x onerror=alert(1)>", {"sql"}),
    ("/c/<SCRIPT>x</SCRIPT>", set()),
    ("/f/..%2Fetc", set()),
    ("/q?s=select%20id%20from%20t", set()),
    ("/shop?color=", set()),
    ("/login?u=admin'#", set()),
    (None, set()),
    ("/index.html", set()),
]

# Made-up user agents: (agent, raises the scanner family).
AGENTS = [
    ("sqlmap/1.7", True), ("SQLNinja/0.2", True), ("sqldict", True), ("DirBuster-1.0", True),
    ("gobuster/3.6", True), ("Mozilla/5.00 (Nikto/2.5)", True),
    ("Mozilla/5.0 (compatible; Nmap Scripting Engine)", True), ("Nmap/7.94", False),
    ("curl/8.5", False), (None, False), ("Mozilla/5.0 (KHTML, like Gecko)", False),
]


@pytest.fixture(scope="module")
def path_log(spark):
    recs = [record(request_path=p, user_agent="Mozilla/5.0") for p, _ in PATHS]
    return tolerant_log(messages(spark, recs)).cache()


def test_request_path_families(path_log):
    got: dict[int, set] = {}
    names = {f.alert_type: f.name for f in SIGNATURE_FAMILIES}
    for r in signature_alerts(path_log).collect():
        got.setdefault(r["offset"], set()).add(names[r["alert_type"]])
    for offset, (path, families) in enumerate(PATHS):
        assert got.get(offset, set()) == families, path


def test_scanner_family(spark):
    recs = [record(user_agent=a, request_path="/index.html") for a, _ in AGENTS]
    log = tolerant_log(messages(spark, recs))
    tool = next(f for f in SIGNATURE_FAMILIES if f.name == "tool")
    hits = {r["offset"] for r in family_alerts(log, tool).collect()}
    assert hits == {i for i, (_, hit) in enumerate(AGENTS) if hit}


def test_one_scan_equals_union_of_families(path_log):
    one_scan = signature_alerts(path_log).select("offset", "alert_type", "severity")
    union = None
    for fam in SIGNATURE_FAMILIES:
        part = family_alerts(path_log, fam).select("offset", "alert_type", "severity")
        union = part if union is None else union.unionByName(part)
    assert sorted(one_scan.collect()) == sorted(union.collect())


def test_identical_records_give_separate_alerts(spark):
    recs = [record(request_path="/q?s=drop table t")] * 2
    alerts = signature_alerts(tolerant_log(messages(spark, recs))).collect()
    assert sorted(r["offset"] for r in alerts) == [0, 1]


def test_guarded_rules_agree_with_the_plain_alternation(spark):
    import random

    from pyspark.sql import functions as F

    from logwarden.functions.signatures import family_matches, rule_matches

    rng = random.Random(13)
    # Made-up fragments that exercise word ends, '=', boundaries and line breaks.
    parts = ["or", "and", "color", "brand", "=", " ", "x", "1", "\n", "--", "select", "FROM", "from",
             "#", "'", "table", "drop", "true", "=true", "/*", "*/", "<script", ">", "</script>",
             "nmap", "Script", "\U0001F600", "é", "into", "insert"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)],
                               "i int, request_path string, user_agent string")
    checks = []
    for fam in SIGNATURE_FAMILIES:
        plain = F.coalesce(F.col(fam.field).rlike(fam.pattern), F.lit(False))
        checks.append(family_matches(fam) == plain)
        checks += [rule_matches(fam.field, r) == F.coalesce(F.col(fam.field).rlike(r), F.lit(False))
                   for r in fam.rules]
    ok = F.lit(True)
    for c in checks:
        ok = ok & c
    assert df.filter(~ok).count() == 0


def test_long_hostile_path_is_searched_quickly(spark):
    import time

    from logwarden.functions.signatures import family_matches

    sql = next(f for f in SIGNATURE_FAMILIES if f.name == "sql")
    # Made-up hostile path: thousands of word-final "or" and no "=".
    df = spark.createDataFrame([("/x?" + "color or " * 20000,)], "request_path string")
    start = time.time()
    assert df.select(family_matches(sql)).first()[0] is False
    assert time.time() - start < 20
