"""DuckDB SQL that states what some queries return, used by the tests as an independent check.

Each constant is a complete query over views named after the tables (log_messages,
alert_log, ip_counters, ip_profiles, ...). They are written for clarity, not speed, and run
with the DuckDB session time zone set to UTC.
"""

from __future__ import annotations

# Distinct messages, each payload decoded and parsed into the ten text fields.
PARSED_MESSAGES_CTE = r"""
msg AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AS broker_time
  FROM log_messages
),
obj AS (
  SELECT *, CASE WHEN value IS NOT NULL
                  AND json_valid(try(decode(value)))
                  AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value)) END AS j
  FROM msg
),
parsed AS (
  SELECT "partition", "offset", broker_time, value, j,
         json_extract_string(j, '$.timestamp') AS ts_text,
         json_extract_string(j, '$.source_ip') AS source_ip,
         json_extract_string(j, '$.dest_ip') AS dest_ip,
         json_extract_string(j, '$.protocol') AS protocol,
         json_extract_string(j, '$.action') AS action,
         json_extract_string(j, '$.threat_label') AS threat_label,
         json_extract_string(j, '$.log_type') AS log_type,
         json_extract_string(j, '$.bytes_transferred') AS bytes_transferred,
         json_extract_string(j, '$.user_agent') AS user_agent,
         json_extract_string(j, '$.request_path') AS request_path
  FROM obj
)"""

# The cleaned log: payload present, timestamp text present and parsable after cleaning.
TOLERANT_LOG_CTE = (
    PARSED_MESSAGES_CTE
    + r""",
cleaned AS (
  SELECT *, regexp_replace(ts_text, '[^0-9T:-]', '', 'g') AS ts_clean
  FROM parsed WHERE value IS NOT NULL AND ts_text IS NOT NULL
),
tolerant AS (
  SELECT "partition", "offset", broker_time,
         CASE WHEN regexp_full_match(ts_clean, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts_clean, '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
         source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred,
         user_agent, request_path,
         CASE WHEN regexp_full_match(bytes_transferred, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN try_cast(regexp_extract(bytes_transferred, '^\s*([+-]?[0-9]+)', 1) AS BIGINT)
         END AS bytes
  FROM cleaned
),
log AS (SELECT * FROM tolerant WHERE "timestamp" IS NOT NULL)"""
)

MESSAGE_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type
FROM log_messages
"""

VALID_LOG_FILTER_SQL = f"""
WITH {TOLERANT_LOG_CTE}
SELECT "partition", "offset", "timestamp", source_ip, dest_ip, protocol, action, threat_label,
       log_type, bytes_transferred, user_agent, request_path
FROM log
"""

BYTES_TO_LONG_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(bytes_transferred, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
            THEN try_cast(regexp_extract(bytes_transferred, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT)
       END AS bytes
FROM parsed
"""

TIMESTAMP_PARSE_STRICT_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(ts_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END AS event_time
FROM parsed
"""

TIMESTAMP_PARSE_TOLERANT_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, c AS (
  SELECT "partition", "offset", regexp_replace(ts_text, '[^0-9T:-]', '', 'g') AS t FROM parsed
)
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S') END AS event_time
FROM c
"""

PAYLOAD_DECODE_SQL = """
SELECT DISTINCT "partition", "offset", decode(value) AS log_fragment
FROM log_messages WHERE value IS NOT NULL
"""

BRUTE_FORCE_ALERTS_SQL = f"""
WITH {TOLERANT_LOG_CTE}
SELECT source_ip, dest_ip,
       make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS window_start,
       count(*) AS attempts,
       'brute force' AS alert_type, 'high' AS severity,
       'brute force detected : ' || count(*) || ' attempts targeted to ' || dest_ip AS description
FROM log WHERE action = 'blocked'
GROUP BY source_ip, dest_ip, epoch_us("timestamp") // 60000000
HAVING count(*) >= 5
"""

VOLUME_ALERTS_SQL = f"""
WITH {TOLERANT_LOG_CTE}, g AS (
  SELECT source_ip, epoch_us("timestamp") // 10000000 AS w, sum(bytes::HUGEINT) AS v
  FROM log GROUP BY ALL
)
SELECT source_ip, make_timestamp(w * 10000000) AS window_start,
       least(v, 9223372036854775807)::BIGINT AS volume_transferred,
       'volume_attack' AS alert_type, 'high' AS severity,
       'volume attack detected : ' || least(v, 9223372036854775807)::BIGINT || ' bytes transferred'
         AS description
FROM g WHERE v >= 10485760
"""


def _signature_sql(where: str, alert_type: str, severity: str) -> str:
    return f"""
WITH {TOLERANT_LOG_CTE}
SELECT "partition", "offset", source_ip, protocol, user_agent, request_path,
       '{alert_type}' AS alert_type, '{severity}' AS severity
FROM log WHERE {where}
"""


# Family conditions in DuckDB's regular-expression dialect.
_TOOL = r"""regexp_matches(user_agent, '(?i)(sqlmap|sqlninja|sqldict|dirb|gobuster|nikto|nmap.*script)')"""
_SQL = r"""(regexp_matches(request_path, '(?i)(\bselect\b.*\bfrom\b|\binsert\b.*\binto\b|\bupdate\b.*\bset\b|\bdelete\b.*\bfrom\b|\bdrop\b.*\b(table|database)\b|\bcreate\b.*\b(table|database)\b|\balter\b.*\b(table|database)\b|\btruncate\b.*\b(table)\b|or\b.*=.*\b|and\b.*=.*\b|\b1\s*=\s*1\b|\b1\s*=\s*2\b|\btrue\b.*\b=true\b|\bfalse\b.*\b=false\b|--+|/\*.*\*/|\b#\b)'))"""
_XSS = r"""regexp_matches(request_path, '<script[^>]*>|</script>|javascript:|vbscript:|data:text/html')"""
_TRAVERSAL = r"""(contains(request_path, '../') OR contains(request_path, '..\') OR contains(request_path, '..%2f') OR contains(request_path, '..%5c') OR contains(request_path, '%2e%2e%2f') OR contains(request_path, '%2e%2e%5c') OR contains(request_path, '..%252f') OR contains(request_path, '..%255c'))"""

SCANNER_TOOL_ALERTS_SQL = _signature_sql(_TOOL, "tool_based_attack", "medium")
SQL_INJECTION_ALERTS_SQL = _signature_sql(_SQL, "SQL_INJECTION", "critical")
XSS_ALERTS_SQL = _signature_sql(_XSS, "XSS_PATTERNS", "high")
PATH_TRAVERSAL_ALERTS_SQL = _signature_sql(_TRAVERSAL, "PATH_TRAVERSAL", "high")

SIGNATURE_ALERTS_SQL = " UNION ALL ".join(
    f"({q})"
    for q in (
        SCANNER_TOOL_ALERTS_SQL,
        SQL_INJECTION_ALERTS_SQL,
        XSS_ALERTS_SQL,
        PATH_TRAVERSAL_ALERTS_SQL,
    )
)

ALL_ALERTS_SQL = f"""
SELECT 'brute_force' AS detector, alert_type, severity, source_ip, dest_ip, window_start,
       NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", attempts AS amount
FROM ({BRUTE_FORCE_ALERTS_SQL})
UNION ALL
SELECT 'volume', alert_type, severity, source_ip, NULL, window_start, NULL, NULL,
       volume_transferred
FROM ({VOLUME_ALERTS_SQL})
UNION ALL
SELECT 'pattern', alert_type, severity, source_ip, NULL, NULL, "partition", "offset", NULL
FROM ({SIGNATURE_ALERTS_SQL})
"""

_POINTS = """CASE severity WHEN 'critical' THEN 20 WHEN 'high' THEN 10 WHEN 'medium' THEN 5
                            WHEN 'low' THEN 2 END"""

THREAT_COUNTERS_SQL = f"""
SELECT source_ip AS ip_source, sum({_POINTS})::BIGINT AS threat_score, count(*) AS alert_count
FROM ({ALL_ALERTS_SQL}) WHERE source_ip IS NOT NULL GROUP BY source_ip
"""

SEVERITY_CLASSIFY_SQL = """
SELECT alert_id, attack_type,
       CASE attack_type WHEN 'SQL_INJECTION' THEN 'critical' WHEN 'XSS_PATTERNS' THEN 'high'
                        WHEN 'PATH_TRAVERSAL' THEN 'high' WHEN 'tool_based_attack' THEN 'medium'
                        ELSE 'low' END AS severity_class
FROM alert_log
"""

SEVERITY_SCORE_SQL = f"""
SELECT alert_id, severity, ({_POINTS})::INTEGER AS points FROM alert_log
"""

PER_SOURCE_TABLES_REBUILD_SQL = f"""
SELECT ip_source, sum(coalesce({_POINTS}, 0))::BIGINT AS threat_score, count(*) AS alert_count,
       max(detected_at) AS last_seen, list_sort(list_distinct(list(attack_type))) AS attack_types
FROM alert_log GROUP BY ip_source
"""

COUNTERS_RECONCILIATION_SQL = f"""
WITH r AS ({PER_SOURCE_TABLES_REBUILD_SQL})
SELECT coalesce(c.ip_source, r.ip_source) AS ip_source,
       coalesce(c.threat_score, 0) AS stored_score, coalesce(r.threat_score, 0) AS log_score,
       coalesce(c.alert_count, 0) AS stored_count, coalesce(r.alert_count, 0) AS log_count,
       CASE WHEN r.ip_source IS NULL THEN 'only_stored' WHEN c.ip_source IS NULL THEN 'only_log'
            ELSE 'differs' END AS status
FROM ip_counters c FULL OUTER JOIN r ON c.ip_source = r.ip_source
WHERE coalesce(c.threat_score, 0) <> coalesce(r.threat_score, 0)
   OR coalesce(c.alert_count, 0) <> coalesce(r.alert_count, 0)
"""

IP_THREAT_VIEW_SQL = """
SELECT coalesce(c.ip_source, p.ip_source) AS ip_source, c.threat_score, c.alert_count,
       p.last_seen, p.attack_types, coalesce(len(p.attack_types), 0)::INTEGER AS n_types
FROM ip_counters c FULL OUTER JOIN ip_profiles p ON c.ip_source = p.ip_source
"""

TOP_RISK_SOURCES_SQL = """
SELECT (row_number() OVER (ORDER BY threat_score DESC, alert_count DESC, c.ip_source))::INTEGER AS rank,
       c.ip_source, threat_score, alert_count, p.attack_types
FROM ip_counters c LEFT JOIN ip_profiles p ON c.ip_source = p.ip_source
ORDER BY rank LIMIT 100
"""

ATTACK_TYPE_DAILY_TREND_SQL = f"""
SELECT CAST(detected_at AS DATE) AS day, attack_type, count(*) AS alerts,
       count(DISTINCT ip_source) AS sources, sum(coalesce({_POINTS}, 0))::BIGINT AS points
FROM alert_log GROUP BY ALL
"""

REPEATED_OFFENDER_SOURCES_SQL = """
SELECT ip_source, count(DISTINCT CAST(detected_at AS DATE)) AS active_days, count(*) AS alerts,
       min(detected_at) AS first_alert, max(detected_at) AS last_alert
FROM alert_log GROUP BY ip_source HAVING count(DISTINCT CAST(detected_at AS DATE)) >= 3
"""

DUPLICATE_ALERT_COLLAPSE_SQL = """
WITH o AS (
  SELECT *, lag(detected_at) OVER (PARTITION BY ip_source, attack_type, severity
                                   ORDER BY detected_at, alert_id) AS prev
  FROM alert_log
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR detected_at - prev > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip_source, attack_type, severity ORDER BY detected_at, alert_id
                  ROWS UNBOUNDED PRECEDING) AS chain
  FROM o
)
SELECT arg_min(alert_id, (detected_at, alert_id)) AS alert_id, ip_source, attack_type, severity,
       min(detected_at) AS detected_at, count(*) AS copies
FROM s GROUP BY ip_source, attack_type, severity, chain
"""

# The cleaned log with one flag per signature family.
FLAGGED_LOG_CTE = (
    TOLERANT_LOG_CTE
    + f""",
flagged AS (
  SELECT *, coalesce({_TOOL}, false) AS is_tool, coalesce({_SQL}, false) AS is_sql,
         coalesce({_XSS}, false) AS is_xss, coalesce({_TRAVERSAL}, false) AS is_trav
  FROM log
),
typed AS (
  SELECT *, list_filter([CASE WHEN is_tool THEN 'tool_based_attack' END,
                         CASE WHEN is_sql THEN 'SQL_INJECTION' END,
                         CASE WHEN is_xss THEN 'XSS_PATTERNS' END,
                         CASE WHEN is_trav THEN 'PATH_TRAVERSAL' END], lambda x: x IS NOT NULL) AS types
  FROM flagged
)"""
)

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
WITH {TOLERANT_LOG_CTE}
SELECT date_trunc('hour', "timestamp") AS hour, protocol, action, count(*) AS records,
       (CASE WHEN sum(bytes::HUGEINT) IS NOT NULL THEN least(sum(bytes::HUGEINT), 9223372036854775807) END)::BIGINT AS bytes,
       count(DISTINCT source_ip) AS sources
FROM log GROUP BY ALL
"""

DEST_HOST_EXPOSURE_SQL = f"""
WITH {TOLERANT_LOG_CTE},
b AS (
  SELECT dest_ip, count(*) AS n_alerts, sum(attempts)::BIGINT AS attempts FROM (
    SELECT source_ip, dest_ip, count(*) AS attempts FROM log WHERE action = 'blocked'
    GROUP BY source_ip, dest_ip, epoch_us("timestamp") // 60000000 HAVING count(*) >= 5)
  GROUP BY dest_ip
),
t AS (
  SELECT dest_ip, count(*) AS records, count(*) FILTER (WHERE action = 'blocked') AS blocked,
         count(DISTINCT source_ip) FILTER (WHERE action = 'blocked') AS blocked_sources
  FROM log WHERE dest_ip IS NOT NULL GROUP BY dest_ip
)
SELECT t.dest_ip, records, blocked, blocked_sources, coalesce(n_alerts, 0) AS brute_force_alerts,
       coalesce(attempts, 0) AS attempts_in_alerts
FROM t LEFT JOIN b ON t.dest_ip = b.dest_ip
"""

SOURCE_DAILY_ACTIVITY_SQL = f"""
WITH {FLAGGED_LOG_CTE}
SELECT source_ip, CAST("timestamp" AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE action = 'blocked') AS blocked,
       coalesce((CASE WHEN sum(bytes::HUGEINT) IS NOT NULL THEN least(sum(bytes::HUGEINT), 9223372036854775807) END), 0)::BIGINT AS bytes,
       count(DISTINCT dest_ip) AS dests, sum(len(types))::BIGINT AS signature_alerts
FROM typed WHERE source_ip IS NOT NULL GROUP BY ALL
"""

ARRIVAL_LAG_REPORT_SQL = f"""
WITH {TOLERANT_LOG_CTE},
l AS (SELECT "partition", epoch_us(broker_time) - epoch_us("timestamp") AS lag FROM log)
SELECT "partition",
       CASE WHEN lag < -300000000 THEN 'future' WHEN lag <= 60000000 THEN 'on_time'
            WHEN lag <= 3600000000 THEN 'minutes' WHEN lag <= 86400000000 THEN 'hours'
            ELSE 'days' END AS bucket,
       count(*) AS records, trunc(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM l GROUP BY ALL
"""

PARTITION_SKEW_REPORT_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", key FROM log_messages),
k AS (SELECT "partition", key, count(*) AS n FROM m GROUP BY ALL),
top AS (
  SELECT "partition", arg_min(key, (-n, key)) AS top_key, max(n) AS top_n
  FROM k WHERE key IS NOT NULL GROUP BY "partition"
),
p AS (
  SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys,
         count(DISTINCT key) AS keys, min("offset") AS min_offset, max("offset") AS max_offset
  FROM m GROUP BY "partition"
)
SELECT p."partition", messages, null_keys, keys, top_key,
       coalesce(top_n / messages, 0.0) AS top_share, min_offset, max_offset
FROM p LEFT JOIN top ON p."partition" = top."partition"
"""

DETECTOR_LABEL_AGREEMENT_SQL = f"""
WITH {FLAGGED_LOG_CTE},
r AS (
  SELECT unnest(CASE WHEN len(types) > 0 THEN types ELSE ['none'] END) AS alert_type,
         coalesce(threat_label, 'unlabelled') AS threat_label
  FROM typed
),
c AS (SELECT alert_type, threat_label, count(*) AS records FROM r GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY alert_type) AS share FROM c
"""

TOP_ATTACK_PATHS_SQL = f"""
WITH s AS ({SIGNATURE_ALERTS_SQL}),
g AS (
  SELECT request_path, count(*) AS alerts, count(DISTINCT ("partition", "offset")) AS records,
         count(DISTINCT source_ip) AS sources, list_sort(list_distinct(list(alert_type))) AS attack_types
  FROM s GROUP BY request_path
)
SELECT (row_number() OVER (ORDER BY alerts DESC, request_path NULLS LAST))::INTEGER AS rank, *
FROM g ORDER BY rank LIMIT 50
"""

SOURCE_VOLUME_ANOMALIES_SQL = f"""
WITH {TOLERANT_LOG_CTE},
h AS (
  SELECT source_ip, date_trunc('hour', "timestamp") AS hour,
         coalesce((CASE WHEN sum(bytes::HUGEINT) IS NOT NULL THEN least(sum(bytes::HUGEINT), 9223372036854775807) END), 0)::BIGINT AS bytes
  FROM log WHERE source_ip IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT *, count(*) OVER w AS hours, avg(bytes::HUGEINT) OVER w AS mean_bytes
  FROM h WINDOW w AS (PARTITION BY source_ip)
),
s AS (
  SELECT *, sqrt(avg((bytes::DOUBLE - mean_bytes) * (bytes::DOUBLE - mean_bytes))
                 OVER (PARTITION BY source_ip)) AS sd
  FROM m
)
SELECT source_ip, hour, bytes, mean_bytes, (bytes - mean_bytes) / sd AS z
FROM s WHERE hours >= 24 AND sd > 0 AND (bytes - mean_bytes) / sd >= 3
"""

LATE_RECORD_QUARANTINE_SQL = f"""
WITH {TOLERANT_LOG_CTE},
l AS (SELECT *, epoch_us(broker_time) - epoch_us("timestamp") AS lag FROM log)
SELECT "partition", "offset", source_ip, "timestamp" AS event_time, broker_time,
       trunc(lag / 1000000)::BIGINT AS lag_seconds,
       CASE WHEN lag > 7200000000 THEN 'late' ELSE 'clock_fault' END AS reason
FROM l WHERE lag > 7200000000 OR lag < -300000000
"""

REJECTED_MESSAGE_QUARANTINE_SQL = f"""
WITH {PARSED_MESSAGES_CTE},
r AS (
  SELECT "partition", "offset", value,
         CASE WHEN value IS NULL THEN 'null_payload'
              WHEN j IS NULL THEN 'malformed'
              WHEN ts_text IS NULL THEN 'missing_timestamp'
              WHEN NOT regexp_full_match(regexp_replace(ts_text, '[^0-9T:-]', '', 'g'),
                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                OR try_strptime(regexp_replace(ts_text, '[^0-9T:-]', '', 'g'), '%Y-%m-%dT%H:%M:%S') IS NULL
                THEN 'bad_timestamp' END AS reason
  FROM parsed
)
SELECT "partition", "offset", reason, value FROM r WHERE reason IS NOT NULL
"""

PRODUCER_RETRY_DEDUP_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM log_messages),
o AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS prev
  FROM m
)
SELECT "partition", "offset", key, value, "timestamp" FROM o
WHERE prev IS NULL OR "timestamp" - prev > INTERVAL 15 MINUTE
"""

SLIDING_BRUTE_FORCE_ALERTS_SQL = f"""
WITH {TOLERANT_LOG_CTE},
w AS (
  SELECT source_ip, dest_ip, unnest(range(epoch_us("timestamp") // 10000000 - 5,
                                          epoch_us("timestamp") // 10000000 + 1)) AS k
  FROM log WHERE action = 'blocked'
)
SELECT source_ip, dest_ip, make_timestamp(k * 10000000) AS window_start, count(*) AS attempts
FROM w GROUP BY ALL HAVING count(*) >= 5
"""

_BATCHED_LOG_CTE = TOLERANT_LOG_CTE + """,
blog AS (SELECT *, epoch_us(broker_time) // 5000000 AS batch_id FROM log)"""

BATCH_SCOPED_ALERTS_SQL = f"""
WITH {_BATCHED_LOG_CTE}
SELECT batch_id, 'brute force' AS alert_type, source_ip, dest_ip,
       make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS window_start,
       count(*) AS amount
FROM blog WHERE action = 'blocked'
GROUP BY batch_id, source_ip, dest_ip, epoch_us("timestamp") // 60000000 HAVING count(*) >= 5
UNION ALL
SELECT batch_id, 'volume_attack', source_ip, NULL, make_timestamp(w * 10000000),
       least(v, 9223372036854775807)::BIGINT
FROM (SELECT batch_id, source_ip, epoch_us("timestamp") // 10000000 AS w, sum(bytes::HUGEINT) AS v
      FROM blog GROUP BY ALL)
WHERE v >= 10485760
"""

BATCH_SUMMARY_SQL = f"""
WITH {FLAGGED_LOG_CTE},
blog AS (SELECT *, epoch_us(broker_time) // 5000000 AS batch_id FROM typed),
a AS ({BATCH_SCOPED_ALERTS_SQL}),
ac AS (
  SELECT batch_id, count(*) FILTER (WHERE alert_type = 'brute force') AS brute_force,
         count(*) FILTER (WHERE alert_type = 'volume_attack') AS volume
  FROM a GROUP BY batch_id
),
r AS (SELECT batch_id, count(*) AS rows_received, sum(len(types))::BIGINT AS pattern FROM blog GROUP BY batch_id)
SELECT r.batch_id, rows_received, coalesce(brute_force, 0) AS brute_force,
       coalesce(volume, 0) AS volume, pattern
FROM r LEFT JOIN ac ON r.batch_id = ac.batch_id
"""

BOUNDED_HEAD_SQL = f"""
WITH {_BATCHED_LOG_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY "partition", "offset") AS rn FROM blog)
SELECT batch_id, "partition", "offset", "timestamp", source_ip, action, request_path
FROM r WHERE rn <= 3
"""

THREAT_COUNTERS_UPSERT_SQL = f"""
SELECT ip_source, sum(threat_score)::BIGINT AS threat_score, sum(alert_count)::BIGINT AS alert_count
FROM (SELECT ip_source, threat_score, alert_count FROM ip_counters
      UNION ALL SELECT * FROM ({THREAT_COUNTERS_SQL}))
GROUP BY ip_source
"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {PARSED_MESSAGES_CTE},
k AS (SELECT j, unnest(json_keys(j)) AS key_name FROM obj WHERE j IS NOT NULL)
SELECT key_name, count(*) AS messages,
       key_name IN ('timestamp', 'source_ip', 'dest_ip', 'protocol', 'action', 'threat_label',
                    'log_type', 'bytes_transferred', 'user_agent', 'request_path') AS in_schema,
       count(*) FILTER (WHERE json_type(j, '$."' || key_name || '"') = 'VARCHAR') AS string_values,
       count(*) FILTER (WHERE json_type(j, '$."' || key_name || '"') <> 'VARCHAR') AS other_values
FROM k GROUP BY key_name
"""

_COUNTED_LOG_CTE = TOLERANT_LOG_CTE + """,
counted AS (
  SELECT * FROM log
  WHERE epoch_us(broker_time) - epoch_us("timestamp") BETWEEN -300000000 AND 7200000000
)"""

STREAM_WINDOW_ALERTS_SQL = f"""
WITH {_COUNTED_LOG_CTE}
SELECT 'brute force' AS alert_type, source_ip, dest_ip,
       make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS window_start,
       count(*) AS amount
FROM counted WHERE action = 'blocked'
GROUP BY source_ip, dest_ip, epoch_us("timestamp") // 60000000 HAVING count(*) >= 5
UNION ALL
SELECT 'volume_attack', source_ip, NULL, make_timestamp(w * 10000000),
       least(v, 9223372036854775807)::BIGINT
FROM (SELECT source_ip, epoch_us("timestamp") // 10000000 AS w, sum(bytes::HUGEINT) AS v
      FROM counted GROUP BY ALL)
WHERE v >= 10485760
"""

TOLERANT_DETECTION_JOB_SQL = f"""
SELECT source_ip AS ip_source, alert_type AS attack_type, 'high' AS severity
FROM ({BATCH_SCOPED_ALERTS_SQL})
UNION ALL
SELECT source_ip, alert_type, severity FROM ({SIGNATURE_ALERTS_SQL})
"""

EVENT_TIME_DETECTION_JOB_SQL = f"""
SELECT source_ip AS ip_source, alert_type AS attack_type, 'high' AS severity, window_start
FROM ({STREAM_WINDOW_ALERTS_SQL})
UNION ALL
SELECT source_ip, alert_type, severity, NULL FROM ({SIGNATURE_ALERTS_SQL})
"""

_STRICT_LOG_CTE = PARSED_MESSAGES_CTE + r""",
slog AS (
  SELECT "partition", "offset", epoch_us(broker_time) // 5000000 AS batch_id,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
         source_ip, dest_ip, protocol, action, user_agent, request_path,
         CASE WHEN regexp_full_match(bytes_transferred, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
              THEN try_cast(regexp_extract(bytes_transferred, '^\s*([+-]?[0-9]+)', 1) AS BIGINT)
         END AS bytes
  FROM parsed
)"""

STRICT_DETECTION_JOB_SQL = f"""
WITH {_STRICT_LOG_CTE}
SELECT source_ip AS ip_source, 'brute force' AS attack_type, 'high' AS severity
FROM slog WHERE action = 'blocked' AND "timestamp" IS NOT NULL
GROUP BY batch_id, source_ip, dest_ip, epoch_us("timestamp") // 60000000 HAVING count(*) >= 5
UNION ALL
SELECT source_ip, 'volume_attack', 'high'
FROM (SELECT batch_id, source_ip, epoch_us("timestamp") // 10000000 AS w, sum(bytes::HUGEINT) AS v
      FROM slog WHERE "timestamp" IS NOT NULL GROUP BY ALL)
WHERE v >= 10485760
UNION ALL
SELECT source_ip, 'tool_based_attack', 'medium' FROM slog WHERE {_TOOL}
UNION ALL
SELECT source_ip, 'SQL_INJECTION', 'critical' FROM slog WHERE {_SQL}
UNION ALL
SELECT source_ip, 'XSS_PATTERNS', 'high' FROM slog WHERE {_XSS}
UNION ALL
SELECT source_ip, 'PATH_TRAVERSAL', 'high' FROM slog WHERE {_TRAVERSAL}
"""

BATCH_DETECTION_BACKFILL_SQL = f"""
SELECT source_ip AS ip_source, alert_type AS attack_type, severity, window_start
FROM ({ALL_ALERTS_SQL})
"""

LOG_JSON_PARSE_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT "partition", "offset", ts_text AS "timestamp", source_ip, dest_ip, protocol, action,
       threat_label, log_type, bytes_transferred, user_agent, request_path
FROM parsed
"""

LOG_STREAM_SOURCE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM log_messages
"""

ALERT_RECORDS_SQL = f"""
SELECT source_ip AS ip_source, alert_type AS attack_type, severity FROM ({ALL_ALERTS_SQL})
"""

ALERT_LOG_SINK_SQL = f"""
SELECT ip_source, attack_type, severity FROM alert_log
UNION ALL
SELECT source_ip, alert_type, severity FROM ({ALL_ALERTS_SQL})
"""

THREAT_METADATA_SQL = f"""
SELECT source_ip AS ip_source, list_sort(list_distinct(list(alert_type))) AS attack_types
FROM ({ALL_ALERTS_SQL}) WHERE source_ip IS NOT NULL GROUP BY source_ip
"""

# First sighting: the earliest event time of the records behind each alert.
NEW_ATTACKER_SOURCES_SQL = f"""
WITH {FLAGGED_LOG_CTE},
bf AS (
  SELECT source_ip, min("timestamp") AS first_seen, count(*) AS n
  FROM log WHERE action = 'blocked'
  GROUP BY source_ip, dest_ip, epoch_us("timestamp") // 60000000 HAVING count(*) >= 5
),
vol AS (
  SELECT source_ip, min("timestamp") AS first_seen
  FROM log GROUP BY source_ip, epoch_us("timestamp") // 10000000
  HAVING sum(bytes::HUGEINT) >= 10485760
),
sig AS (SELECT source_ip, "timestamp" AS first_seen, unnest(types) AS alert_type FROM typed WHERE len(types) > 0),
a AS (
  SELECT source_ip, first_seen, 'brute force' AS alert_type FROM bf
  UNION ALL SELECT source_ip, first_seen, 'volume_attack' FROM vol
  UNION ALL SELECT source_ip, first_seen, alert_type FROM sig
)
SELECT source_ip AS ip_source, min(first_seen) AS first_seen, count(*) AS n_alerts,
       list_sort(list_distinct(list(alert_type))) AS attack_types
FROM a WHERE source_ip IS NOT NULL
  AND source_ip NOT IN (SELECT ip_source FROM ip_profiles)
GROUP BY source_ip
"""

HEAVY_HITTER_SOURCES_SQL = f"""
WITH {TOLERANT_LOG_CTE}
SELECT source_ip, count(*)::DOUBLE AS est_records FROM log WHERE source_ip IS NOT NULL
GROUP BY source_ip ORDER BY count(*) DESC, source_ip LIMIT 20
"""

SOURCE_ATTACK_SESSIONS_SQL = f"""
WITH {FLAGGED_LOG_CTE},
r AS (
  SELECT source_ip, "timestamp", types,
         lag("timestamp") OVER (PARTITION BY source_ip ORDER BY "timestamp", "partition", "offset") AS prev,
         "partition", "offset"
  FROM typed WHERE len(types) > 0 AND source_ip IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > INTERVAL 300 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY source_ip ORDER BY "timestamp", "partition", "offset"
                  ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT source_ip, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS records, sum(len(types))::BIGINT AS alerts,
       list_sort(list_distinct(flatten(list(types)))) AS attack_types
FROM s GROUP BY source_ip, sid
"""

def _rule_hits_sql() -> str:
    from ..config import SIGNATURE_FAMILIES

    parts = []
    for fam in SIGNATURE_FAMILIES:
        for no, pattern in enumerate(fam.rules, start=1):
            rx = pattern.replace("'", "''")
            parts.append(
                f"SELECT '{fam.name}' AS family, {no} AS rule_no, count(*) AS records, "
                f"count(DISTINCT source_ip) AS sources FROM log "
                f"WHERE coalesce(regexp_matches({fam.field}, '{rx}'), false)"
            )
    return f"WITH {TOLERANT_LOG_CTE}\n" + "\nUNION ALL\n".join(parts)


SIGNATURE_RULE_HITS_SQL = _rule_hits_sql()

def _rule_daily_hits_sql() -> str:
    from ..config import SIGNATURE_FAMILIES

    parts = []
    for fam in SIGNATURE_FAMILIES:
        for no, pattern in enumerate(fam.rules, start=1):
            rx = pattern.replace("'", "''")
            parts.append(
                f"SELECT CAST(\"timestamp\" AS DATE) AS day, '{fam.name}' AS family, {no} AS rule_no, "
                f"count(*) AS records, count(DISTINCT source_ip) AS sources FROM log "
                f"WHERE coalesce(regexp_matches({fam.field}, '{rx}'), false) GROUP BY 1"
            )
    return f"WITH {TOLERANT_LOG_CTE}\n" + "\nUNION ALL\n".join(parts)


SIGNATURE_RULE_DAILY_HITS_SQL = _rule_daily_hits_sql()


def _rule_precision_sql() -> str:
    from ..config import SIGNATURE_FAMILIES

    parts = []
    for fam in SIGNATURE_FAMILIES:
        for no, pattern in enumerate(fam.rules, start=1):
            rx = pattern.replace("'", "''")
            parts.append(
                f"SELECT '{fam.name}' AS family, {no} AS rule_no, count(*) AS records, "
                f"count(*) FILTER (WHERE threat_label IN ('malicious', 'suspicious')) AS flagged, "
                f"count(*) FILTER (WHERE threat_label IS NULL) AS unlabelled FROM log "
                f"WHERE coalesce(regexp_matches({fam.field}, '{rx}'), false)"
            )
    return (
        f"WITH {TOLERANT_LOG_CTE},\nhits AS (\n" + "\nUNION ALL\n".join(parts) + """
),
shares AS (SELECT *, CASE WHEN records > 0 THEN flagged / records END AS precision FROM hits)
SELECT family, rule_no, records, flagged, unlabelled, precision,
       CASE WHEN precision IS NOT NULL THEN rank() OVER (ORDER BY precision DESC NULLS LAST) END AS rank
FROM shares"""
    )


RULE_PRECISION_BY_LABEL_SQL = _rule_precision_sql()

_PER_SOURCE_ALERT_CTES = NEW_ATTACKER_SOURCES_SQL.split(
    "\nSELECT source_ip AS ip_source, min(first_seen) AS first_seen"
)[0]

RETURNING_ATTACKER_SOURCES_SQL = _PER_SOURCE_ALERT_CTES + """,
f AS (
  SELECT source_ip AS ip_source, min(first_seen) AS first_new_alert, count(*) AS new_alerts
  FROM a WHERE source_ip IS NOT NULL GROUP BY source_ip
),
j AS (
  SELECT f.ip_source, p.last_seen, f.first_new_alert, f.new_alerts,
         (epoch_us(f.first_new_alert) // 1000000 - epoch_us(p.last_seen) // 1000000) / 86400.0
           AS quiet_days
  FROM f JOIN ip_profiles p ON f.ip_source = p.ip_source
)
SELECT ip_source, last_seen, first_new_alert, quiet_days, new_alerts FROM j WHERE quiet_days >= 7
"""

WATCH_RULE_VALIDATE_NOTE = "pattern validity depends on the Java regex engine; no DuckDB twin"


def all_reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for the queries that have one."""
    return {
        "message_dedup": MESSAGE_DEDUP_SQL,
        "payload_decode": PAYLOAD_DECODE_SQL,
        "bytes_to_long": BYTES_TO_LONG_SQL,
        "timestamp_parse_strict": TIMESTAMP_PARSE_STRICT_SQL,
        "timestamp_parse_tolerant": TIMESTAMP_PARSE_TOLERANT_SQL,
        "valid_log_filter": VALID_LOG_FILTER_SQL,
        "brute_force_alerts": BRUTE_FORCE_ALERTS_SQL,
        "volume_alerts": VOLUME_ALERTS_SQL,
        "scanner_tool_alerts": SCANNER_TOOL_ALERTS_SQL,
        "sql_injection_alerts": SQL_INJECTION_ALERTS_SQL,
        "xss_alerts": XSS_ALERTS_SQL,
        "path_traversal_alerts": PATH_TRAVERSAL_ALERTS_SQL,
        "signature_alerts": SIGNATURE_ALERTS_SQL,
        "all_alerts": ALL_ALERTS_SQL,
        "threat_counters": THREAT_COUNTERS_SQL,
        "severity_classify": SEVERITY_CLASSIFY_SQL,
        "severity_score": SEVERITY_SCORE_SQL,
        "per_source_tables_rebuild": PER_SOURCE_TABLES_REBUILD_SQL,
        "counters_reconciliation": COUNTERS_RECONCILIATION_SQL,
        "ip_threat_view": IP_THREAT_VIEW_SQL,
        "top_risk_sources": TOP_RISK_SOURCES_SQL,
        "attack_type_daily_trend": ATTACK_TYPE_DAILY_TREND_SQL,
        "repeated_offender_sources": REPEATED_OFFENDER_SOURCES_SQL,
        "duplicate_alert_collapse": DUPLICATE_ALERT_COLLAPSE_SQL,
        "hourly_traffic_summary": HOURLY_TRAFFIC_SUMMARY_SQL,
        "dest_host_exposure": DEST_HOST_EXPOSURE_SQL,
        "source_daily_activity": SOURCE_DAILY_ACTIVITY_SQL,
        "arrival_lag_report": ARRIVAL_LAG_REPORT_SQL,
        "partition_skew_report": PARTITION_SKEW_REPORT_SQL,
        "detector_label_agreement": DETECTOR_LABEL_AGREEMENT_SQL,
        "top_attack_paths": TOP_ATTACK_PATHS_SQL,
        "source_volume_anomalies": SOURCE_VOLUME_ANOMALIES_SQL,
        "late_record_quarantine": LATE_RECORD_QUARANTINE_SQL,
        "rejected_message_quarantine": REJECTED_MESSAGE_QUARANTINE_SQL,
        "producer_retry_dedup": PRODUCER_RETRY_DEDUP_SQL,
        "sliding_brute_force_alerts": SLIDING_BRUTE_FORCE_ALERTS_SQL,
        "batch_scoped_alerts": BATCH_SCOPED_ALERTS_SQL,
        "batch_summary": BATCH_SUMMARY_SQL,
        "bounded_head": BOUNDED_HEAD_SQL,
        "threat_counters_upsert": THREAT_COUNTERS_UPSERT_SQL,
        "payload_schema_drift": PAYLOAD_SCHEMA_DRIFT_SQL,
        "stream_window_alerts": STREAM_WINDOW_ALERTS_SQL,
        "tolerant_detection_job": TOLERANT_DETECTION_JOB_SQL,
        "stream_resume": TOLERANT_DETECTION_JOB_SQL,
        "strict_detection_job": STRICT_DETECTION_JOB_SQL,
        "log_json_parse": LOG_JSON_PARSE_SQL,
        "log_stream_source": LOG_STREAM_SOURCE_SQL,
        "alert_records": ALERT_RECORDS_SQL,
        "alert_log_sink": ALERT_LOG_SINK_SQL,
        "threat_metadata": THREAT_METADATA_SQL,
        "new_attacker_sources": NEW_ATTACKER_SOURCES_SQL,
        "heavy_hitter_sources": HEAVY_HITTER_SOURCES_SQL,
        "source_attack_sessions": SOURCE_ATTACK_SESSIONS_SQL,
        "signature_rule_hits": SIGNATURE_RULE_HITS_SQL,
        "signature_rule_daily_hits": SIGNATURE_RULE_DAILY_HITS_SQL,
        "rule_precision_by_label": RULE_PRECISION_BY_LABEL_SQL,
        "returning_attacker_sources": RETURNING_ATTACKER_SOURCES_SQL,
        "event_time_detection_job": EVENT_TIME_DETECTION_JOB_SQL,
        "batch_detection_backfill": BATCH_DETECTION_BACKFILL_SQL,
        "stream_dedup_messages": MESSAGE_DEDUP_SQL,
    }
