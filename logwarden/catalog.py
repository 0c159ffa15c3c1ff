"""Every query of the library by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import cleaning, detection, history, ingest, investigation, live, models, reports, scores, streams, tuning

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # Landed topic: copies, payloads, parsing and cleaning.
    "message_dedup": cleaning.message_dedup,
    "payload_decode": cleaning.payload_decode,
    "log_json_parse": cleaning.log_json_parse,
    "timestamp_parse_strict": cleaning.timestamp_parse_strict,
    "timestamp_parse_tolerant": cleaning.timestamp_parse_tolerant,
    "bytes_to_long": cleaning.bytes_to_long_query,
    "valid_log_filter": cleaning.valid_log_filter,
    "rejected_message_quarantine": cleaning.rejected_message_quarantine,
    "producer_retry_dedup": cleaning.producer_retry_dedup,
    "payload_schema_drift": cleaning.payload_schema_drift,
    "source_ip_normalize": cleaning.source_ip_normalize,
    # Detectors.
    "brute_force_alerts": detection.brute_force_alerts,
    "volume_alerts": detection.volume_alerts,
    "scanner_tool_alerts": detection.scanner_tool_alerts,
    "sql_injection_alerts": detection.sql_injection_alerts,
    "xss_alerts": detection.xss_alerts,
    "path_traversal_alerts": detection.path_traversal_alerts,
    "signature_alerts": detection.signature_alerts,
    "all_alerts": detection.all_alerts,
    "sliding_brute_force_alerts": detection.sliding_brute_force_alerts,
    "batch_scoped_alerts": detection.batch_scoped_alerts,
    "batch_summary": detection.batch_summary,
    "bounded_head": detection.bounded_head,
    "signature_rule_hits": detection.signature_rule_hits,
    "signature_rule_daily_hits": detection.signature_rule_daily_hits,
    "rule_precision_by_label": detection.rule_precision_by_label,
    "watch_rule_validate": detection.watch_rule_validate,
    "watch_rule_alerts": detection.watch_rule_alerts,
    # Scores, alert log and per-source tables.
    "severity_classify": scores.severity_classify,
    "severity_score": scores.severity_score,
    "alert_records": scores.alert_records,
    "threat_counters": scores.threat_counters,
    "threat_metadata": scores.threat_metadata,
    "threat_counters_upsert": scores.threat_counters_upsert,
    "threat_metadata_upsert": scores.threat_metadata_upsert,
    "per_source_tables_rebuild": scores.per_source_tables_rebuild,
    "counters_reconciliation": scores.counters_reconciliation,
    "ip_threat_view": scores.ip_threat_view,
    "top_risk_sources": scores.top_risk_sources,
    "new_attacker_sources": scores.new_attacker_sources,
    "duplicate_alert_collapse": scores.duplicate_alert_collapse,
    "attack_type_daily_trend": scores.attack_type_daily_trend,
    "repeated_offender_sources": scores.repeated_offender_sources,
    "returning_attacker_sources": scores.returning_attacker_sources,
    # Reports.
    "hourly_traffic_summary": reports.hourly_traffic_summary,
    "dest_host_exposure": reports.dest_host_exposure,
    "source_daily_activity": reports.source_daily_activity,
    "arrival_lag_report": reports.arrival_lag_report,
    "partition_skew_report": reports.partition_skew_report,
    "detector_label_agreement": reports.detector_label_agreement,
    "top_attack_paths": reports.top_attack_paths,
    "source_volume_anomalies": reports.source_volume_anomalies,
    "late_record_quarantine": reports.late_record_quarantine,
    "approx_distinct_sources_per_dest": reports.approx_distinct_sources_per_dest,
    "approx_bytes_quantiles": reports.approx_bytes_quantiles,
    "heavy_hitter_sources": reports.heavy_hitter_sources,
    "source_attack_sessions": reports.source_attack_sessions,
    # CSV files and the topic.
    "csv_log_ingest": ingest.csv_log_ingest,
    "csv_bad_line_quarantine": ingest.csv_bad_line_quarantine,
    "log_message_encode": ingest.log_message_encode,
    "log_message_publish": ingest.log_message_publish,
    "csv_replay_publish": ingest.csv_replay_publish,
    # Streaming jobs and their batch counterpart.
    "log_stream_source": streams.log_stream_source,
    "stream_dedup_messages": streams.stream_dedup_messages,
    "stream_window_alerts": streams.stream_window_alerts,
    "tolerant_detection_job": streams.tolerant_detection_job,
    "strict_detection_job": streams.strict_detection_job,
    "stream_resume": streams.stream_resume,
    "event_time_detection_job": streams.event_time_detection_job,
    "live_source_tables_job": streams.live_source_tables_job,
    "alert_log_sink": streams.alert_log_sink,
    "batch_detection_backfill": streams.batch_detection_backfill,
    # Following alerts up, histories and live follow-ups.
    "alert_evidence_records": investigation.alert_evidence_records,
    "brute_force_breakthroughs": investigation.brute_force_breakthroughs,
    "evasive_request_alerts": investigation.evasive_request_alerts,
    "attack_sequences": investigation.attack_sequences,
    "busy_address_ranges": investigation.busy_address_ranges,
    "log_history_job": history.log_history_job,
    "csv_file_detection_job": history.csv_file_detection_job,
    "traffic_rollup_job": history.traffic_rollup_job,
    "late_alert_correction_job": history.late_alert_correction_job,
    "source_address_merge_job": scores.source_address_merge_job,
    "detection_threshold_curve": tuning.detection_threshold_curve,
    "missed_attack_terms": tuning.missed_attack_terms,
    "stream_source_sessions": live.stream_source_sessions,
    "scan_then_injection_pairs": live.scan_then_injection_pairs,
    # Models.
    "attack_campaign_components": models.attack_campaign_components,
    "threat_label_classifier": models.threat_label_classifier,
    "source_behavior_clusters": models.source_behavior_clusters,
}
