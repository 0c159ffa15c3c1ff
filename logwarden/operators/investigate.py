"""What analysts ask once there are alerts: the records behind them, and what came before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BRUTE_FORCE_TYPE, DEFAULT_CONFIG, VOLUME_TYPE, DetectionConfig
from ..functions.encoding import plain_path
from ..functions.parsing import bytes_to_long, evaluated_once
from ..functions.signatures import family_matches, severity_of_type
from . import detect
from .asof import nearest_before

DAY_SECONDS = 86_400


def _family(config: DetectionConfig, name: str):
    return next(family for family in config.families if family.name == name)


def alert_evidence(log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per alert and log record behind it, with what the record adds to the alert's amount.

    Windowed alerts are joined back to their records by window, source and host. The window is part
    of the key, so the records of a busy source spread over as many keys as it has windows.
    """
    null = F.lit(None)
    record = ("partition", "offset", F.col("timestamp").alias("event_time"))

    def behind(alerts: DataFrame, records: DataFrame, length: str, on: tuple[str, ...], detector: str, alert_type: str, amount) -> DataFrame:
        found = records.select(*on, *record, amount.cast("long").alias("amount"), F.window("timestamp", length)["start"].alias("window_start"))
        keys = alerts.select("window_start", *on)
        match = found["window_start"] == keys["window_start"]
        for name in on:
            match = match & found[name].eqNullSafe(keys[name])
        joined = found.join(keys, match, "left_semi")
        dest = F.col("dest_ip") if "dest_ip" in on else null.cast("string").alias("dest_ip")
        return joined.select(
            F.lit(detector).alias("detector"), F.lit(alert_type).alias("alert_type"), "source_ip", dest, "window_start", "partition", "offset", "event_time", "amount"
        )

    size = bytes_to_long(F.col("bytes_transferred"))
    brute = behind(
        detect.brute_force_alerts(log, config), log.filter(F.col("action") == config.blocked_action),
        config.brute_force_window, ("source_ip", "dest_ip"), "brute_force", BRUTE_FORCE_TYPE, F.lit(1),
    )
    volume = behind(detect.volume_alerts(log, config), log.filter(size.isNotNull()), config.volume_window, ("source_ip",), "volume", VOLUME_TYPE, size)
    pattern = detect.signature_alerts(log, config).select(
        F.lit("pattern").alias("detector"), "alert_type", "source_ip", null.cast("string").alias("dest_ip"), null.cast("timestamp").alias("window_start"),
        "partition", "offset", F.col("first_seen").alias("event_time"), null.cast("long").alias("amount"),
    )
    return brute.unionByName(volume).unionByName(pattern)


def breakthroughs(log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, allowed_action: str = "allowed") -> DataFrame:
    """Brute-force alerts after which the same source did get through to the same host.

    The first allowed access at or after the last blocked attempt counts, however late it comes.
    Only accesses between the pairs that have an alert are looked at.
    """
    pair = ("source_ip", "dest_ip")
    alerts = detect.brute_force_alerts(log, config).select(*pair, "window_start", "attempts", F.col("last_seen").alias("at")).dropna(subset=list(pair))
    allowed = log.filter(F.col("action") == allowed_action).select(*pair, F.col("timestamp").alias("at"), "partition", "offset", "request_path")
    allowed = allowed.join(alerts.select(*pair).distinct(), list(pair), "left_semi")
    found = nearest_before(alerts, allowed, pair, after=True).filter("found IS NOT NULL")
    return found.select(
        *pair, "window_start", "attempts", F.col("at").alias("last_blocked"), F.col("found.at").alias("allowed_at"),
        (F.unix_timestamp("found.at") - F.unix_timestamp("at")).alias("delay_seconds"), "found.partition", "found.offset", "found.request_path",
    )


def hidden_types(config: DetectionConfig = DEFAULT_CONFIG) -> Column:
    """The alert types that a record's plain request path has and the raw one has not."""
    families = [family for family in config.families if family.field == "request_path"]

    def types(path: Column) -> Column:
        return F.array_compact(F.array(*[F.when(family_matches(family, path), F.lit(family.alert_type)) for family in families]))

    def hidden(plain: Column) -> Column:
        return F.when(F.size(plain) > 0, F.array_except(plain, types(F.col("request_path"))))

    return evaluated_once(evaluated_once(plain_path(F.col("request_path")), types), hidden)


def evasive_requests(log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attacks in request paths that only show once encoding and letter case are taken away.

    One row per record and alert type that the plain path has and the raw one has not.
    """
    return evasive_alerts(log.select("partition", "offset", "source_ip", "request_path", F.explode(hidden_types(config)).alias("hit")), config)


def evasive_alerts(hits: DataFrame, config: DetectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts of records with one of their ``hidden_types`` each, as ``hit``."""
    severity = severity_of_type(F.col("hit"), config.severity_by_type)
    return hits.select("partition", "offset", "source_ip", "request_path", F.col("hit").alias("alert_type"), severity.alias("severity"))


def attack_sequences(log: DataFrame, config: DetectionConfig = DEFAULT_CONFIG, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Large transfers of sources that scanned and then tried an SQL injection before.

    Each step comes strictly after the one before it, by at most ``within_seconds``.
    """
    source = ("source_ip",)
    known = log.filter("source_ip IS NOT NULL")
    record = (*source, F.col("timestamp").alias("at"), "partition", "offset")
    scans = known.filter(detect.raises(known, _family(config, "tool"))).select(*record)
    injections = known.filter(detect.raises(known, _family(config, "sql"))).select(*record)
    prepared = nearest_before(injections, scans, source, within_seconds).filter("found IS NOT NULL").withColumnRenamed("found", "scan")
    transfers = detect.volume_alerts(known, config).select(*source, F.col("window_start").alias("at"), "volume_transferred")
    return nearest_before(transfers, prepared, source, within_seconds).filter("found IS NOT NULL").select(
        *source, F.col("at").alias("window_start"), "volume_transferred",
        "found.partition", "found.offset", F.col("found.at").alias("injected_at"),
        F.col("found.scan.partition").alias("scan_partition"), F.col("found.scan.offset").alias("scan_offset"), F.col("found.scan.at").alias("scanned_at"),
    )


def busy_ranges(sources: DataFrame, share: float = 0.01) -> DataFrame:
    """Address ranges with at least ``share`` of all records that busier, smaller ranges don't explain.

    ``sources`` has one row per IPv4 address (``ip_norm``) and its ``records``. Ranges are /24, /16
    and /8 blocks; a larger one is weighed without the busy smaller ones inside it.
    """
    parts = F.split("ip_norm", r"\.")
    blocks = sources.groupBy(*[F.get(parts, i).alias(f"part{i}") for i in range(3)]).agg(F.sum("records").alias("records"))
    blocks = blocks.withColumn("left", F.col("records"))
    total = blocks.agg(F.sum("records")).first()[0] or 1
    found = None
    for length in (24, 16, 8):
        names = [f"part{i}" for i in range(length // 8)]
        if length < 24:
            # ``left`` is what no busy smaller range explains.
            blocks = blocks.groupBy(*names).agg(F.sum("records").alias("records"), F.sum("left").alias("left"))
        busy = F.col("left") / total >= share
        address = F.concat_ws(".", *names, *[F.lit("0")] * (4 - len(names)))
        level = blocks.filter(busy).select(
            F.concat(address, F.lit(f"/{length}")).alias("address_range"), F.lit(length).alias("prefix_length"),
            "records", F.col("left").alias("unexplained"), (F.col("left") / total).alias("share"),
        )
        found = level if found is None else found.unionByName(level)
        blocks = blocks.withColumn("left", F.when(busy, 0).otherwise(F.col("left")))
    return found
