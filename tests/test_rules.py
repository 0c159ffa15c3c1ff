"""Operator-supplied rules: validation reasons and matching."""

from __future__ import annotations

import datetime as dt

from logwarden.operators.rules import rule_alerts, validate_rules
from logwarden.sources.messages import tolerant_log

from .helpers import messages, record

SCHEMA = ("rule_id bigint, field string, pattern string, ignore_case boolean, alert_type string, "
          "severity string, enabled boolean, created_at timestamp")
T = dt.datetime(2026, 1, 1)
# Made-up rule table with one rule per rejection reason.
RULES = [
    (1, "user_agent", "masscan", True, "tool_based_attack", "medium", True, T),
    (2, "user_agent", "masscan", True, "tool_based_attack", "medium", True, T),
    (3, "request_path", "([a-z", False, "broken", "low", True, T),
    (4, "request_path", None, False, "empty", "low", True, T),
    (5, "referrer", "evil", True, "bad", "low", True, T),
    (6, "request_path", "/wp-admin", False, "cms_probe", "Low", True, T),
    (7, "request_path", "/\\.env\\b", False, "secret_probe", "high", False, T),
    (8, "request_path", "cmd=;?\\s*(cat|wget)\\s", True, "command_injection", "critical", True, T),
]


def test_validation_reasons(spark):
    got = {r["rule_id"]: (r["status"], r["reason"])
           for r in validate_rules(spark.createDataFrame(RULES, SCHEMA)).collect()}
    assert got == {
        1: ("accepted", None), 2: ("rejected", "duplicate"), 3: ("rejected", "invalid_pattern"),
        4: ("rejected", "null_pattern"), 5: ("rejected", "bad_field"),
        6: ("rejected", "unknown_severity"), 7: ("rejected", "disabled"), 8: ("accepted", None),
    }


def test_accepted_rules_raise_one_alert_per_match(spark):
    recs = [record(user_agent="MASSCAN/1.3"), record(request_path="/x?CMD=; cat /etc/passwd"),
            record(user_agent=None, request_path=None)]
    alerts = rule_alerts(tolerant_log(messages(spark, recs)), validate_rules(spark.createDataFrame(RULES, SCHEMA)))
    got = sorted((r["offset"], r["rule_id"], r["points"]) for r in alerts.collect())
    assert got == [(0, 1, 5), (1, 8, 20)]
