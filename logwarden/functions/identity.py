"""Deterministic identifiers, so recomputing an alert never gives it a second id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_FORMAT = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped text id: 128 bits of SHA-256 over the parts.

    The parts are serialised as one JSON object with explicit nulls, so NULL and empty text
    differ and field boundaries cannot blur. Times are written in UTC, so the session time
    zone changes nothing. 128 bits keep collisions negligible at billions of alerts.
    """
    fields = [part.alias(f"p{i}") for i, part in enumerate(parts)]
    payload = F.to_json(F.struct(*fields), _FORMAT)
    digest = F.sha2(payload, 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
