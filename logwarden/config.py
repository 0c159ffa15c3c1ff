"""Detection settings: thresholds, window lengths, signature rules and severity weights.

Everything a detector needs is a parameter with a default taken from here, so callers can
tune thresholds or supply their own rules without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten text fields every log record carries, in their usual order.
LOG_FIELDS = (
    "timestamp",
    "source_ip",
    "dest_ip",
    "protocol",
    "action",
    "threat_label",
    "log_type",
    "bytes_transferred",
    "user_agent",
    "request_path",
)

# Exact pattern of the event-time text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Brute force: blocked attempts per source, destination and one-minute window.
BRUTE_FORCE_THRESHOLD = 5
BRUTE_FORCE_WINDOW = "1 minute"
BLOCKED_ACTION = "blocked"

# Volume: bytes per source and ten-second window (10 MiB).
VOLUME_THRESHOLD = 10 * 1024 * 1024
VOLUME_WINDOW = "10 seconds"

# Points added to a source's threat score per alert, by severity.
SEVERITY_POINTS = {
    "critical": 20,
    "high": 10,
    "medium": 5,
    "low": 2,
}

# Severity of a signature alert by its type; any other type is "low".
SEVERITY_BY_TYPE = {
    "SQL_INJECTION": "critical",
    "XSS_PATTERNS": "high",
    "PATH_TRAVERSAL": "high",
    "tool_based_attack": "medium",
}
DEFAULT_SEVERITY = "low"

# Labels of the windowed detectors.
BRUTE_FORCE_TYPE = "brute force"
VOLUME_TYPE = "volume_attack"

# Signature rules, Java regular expressions searched unanchored in the raw field.
# SQL-injection signatures, searched in request_path.
SQL_INJECTION_RULES = (
    r"(?i)(\bselect\b.*\bfrom\b)",
    r"(?i)(\binsert\b.*\binto\b)",
    r"(?i)(\bupdate\b.*\bset\b)",
    r"(?i)(\bdelete\b.*\bfrom\b)",
    r"(?i)(\bdrop\b.*\b(table|database)\b)",
    r"(?i)(\bcreate\b.*\b(table|database)\b)",
    r"(?i)(\balter\b.*\b(table|database)\b)",
    r"(?i)(\btruncate\b.*\b(table)\b)",
    r"(?i)(or\b.*=.*\b)",
    r"(?i)(and\b.*=.*\b)",
    r"(?i)(\b1\s*=\s*1\b)",
    r"(?i)(\b1\s*=\s*2\b)",
    r"(?i)(\btrue\b.*\b=true\b)",
    r"(?i)(\bfalse\b.*\b=false\b)",
    r"--+",
    r"/\*.*\*/",
    r"(?i)(\b#\b)",
)

# Script-injection signatures, searched in request_path, letter case significant.
XSS_RULES = (
    r"<script[^>]*>.*?</script>",
    r"<script[^>]*>",
    r"</script>",
    r"javascript:",
    r"vbscript:",
    r"data:text/html",
)

# Scanning-tool signatures, searched in user_agent.
SCANNER_TOOL_RULES = (
    r"(?i)(sqlmap)",
    r"(?i)(sqlninja)",
    r"(?i)(sqldict)",
    r"(?i)(dirb)",
    r"(?i)(gobuster)",
    r"(?i)(nikto)",
    r"(?i)(nmap.*script)",
)

# Directory-traversal signatures, searched in request_path, letter case significant.
PATH_TRAVERSAL_RULES = (
    r"\.\./",
    r"\.\.\\",
    r"\.\.%2f",
    r"\.\.%5c",
    r"%2e%2e%2f",
    r"%2e%2e%5c",
    r"\.\.%252f",
    r"\.\.%255c",
)


@dataclass(frozen=True)
class SignatureFamily:
    """A named group of rules over one field; a record matching any rule raises one alert."""

    name: str
    alert_type: str
    field: str
    rules: tuple[str, ...]

    @property
    def pattern(self) -> str:
        """All rules as one alternation, compiled once per task by the JVM."""
        return "|".join(self.rules)


# The four built-in families, in the order their alerts are reported.
SIGNATURE_FAMILIES = (
    SignatureFamily("tool", "tool_based_attack", "user_agent", SCANNER_TOOL_RULES),
    SignatureFamily("sql", "SQL_INJECTION", "request_path", SQL_INJECTION_RULES),
    SignatureFamily("xss", "XSS_PATTERNS", "request_path", XSS_RULES),
    SignatureFamily("traversal", "PATH_TRAVERSAL", "request_path", PATH_TRAVERSAL_RULES),
)


@dataclass(frozen=True)
class DetectionConfig:
    """Thresholds, windows, rules and weights used by one detection run."""

    brute_force_threshold: int = BRUTE_FORCE_THRESHOLD
    brute_force_window: str = BRUTE_FORCE_WINDOW
    blocked_action: str = BLOCKED_ACTION
    volume_threshold: int = VOLUME_THRESHOLD
    volume_window: str = VOLUME_WINDOW
    families: tuple[SignatureFamily, ...] = SIGNATURE_FAMILIES
    severity_by_type: dict = field(default_factory=lambda: dict(SEVERITY_BY_TYPE))
    severity_points: dict = field(default_factory=lambda: dict(SEVERITY_POINTS))

    def __post_init__(self):
        unknown = set(self.severity_by_type.values()) - set(self.severity_points)
        if unknown or DEFAULT_SEVERITY not in self.severity_points:
            raise ValueError(f"severities without points: {sorted(unknown)}")


DEFAULT_CONFIG = DetectionConfig()
