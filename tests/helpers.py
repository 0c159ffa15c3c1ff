"""Building small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from logwarden.config import LOG_FIELDS
from logwarden.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def record(ts: str | None = "2026-03-02T00:00:00", **fields) -> dict:
    """A log record with defaults for every field; keyword arguments override them."""
    base = {
        "timestamp": ts,
        "source_ip": "10.0.0.1",
        "dest_ip": "192.168.0.1",
        "protocol": "TCP",
        "action": "allowed",
        "threat_label": "benign",
        "log_type": "firewall",
        "bytes_transferred": "100",
        "user_agent": "Mozilla/5.0",
        "request_path": "/index.html",
    }
    base.update(fields)
    return {k: base[k] for k in LOG_FIELDS}


def messages(spark, records, arrival_lag_seconds: int = 1, partition: int = 0):
    """One message per record, offsets in order, arriving shortly after its event time.

    ``records`` holds dicts (encoded as JSON), raw strings (sent as they are) or None (a
    message without payload).
    """
    rows = []
    for offset, rec in enumerate(records):
        if rec is None:
            value, ts = None, T0
        elif isinstance(rec, str):
            value, ts = rec.encode(), T0
        else:
            value = json.dumps(rec).encode()
            try:
                ts = dt.datetime.strptime(rec["timestamp"], "%Y-%m-%dT%H:%M:%S")
            except (TypeError, ValueError):
                ts = T0
        broker = ts + dt.timedelta(seconds=arrival_lag_seconds)
        key = None if rec is None or isinstance(rec, str) else (rec.get("source_ip") or "").encode()
        rows.append((key, value, "netlog_raw", partition, offset, broker, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def at(seconds: float) -> str:
    """Event-time text ``seconds`` after 2026-03-02 00:00:00."""
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S")
