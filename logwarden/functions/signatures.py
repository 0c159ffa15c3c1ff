"""Column expressions for signature matching, severities and points."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_SEVERITY, SEVERITY_BY_TYPE, SEVERITY_POINTS, SignatureFamily
from .parsing import evaluated_once


def _then(text: Column, first: str, then: str) -> Column:
    """True where ``then`` matches somewhere after the first match of ``first``.

    The text is split once at its first match of ``first`` (one linear search) and the
    remainder searched for ``then`` (another), with no position arithmetic.
    """
    rest = F.get(F.split(text, first, 2), 1)
    return F.coalesce(rest.rlike(then), F.lit(False))


# Rules with a ``.*`` gap are searched by a backtracking engine that restarts the scan at
# every candidate start, which is quadratic on long text full of such starts (word-final
# "or" and "and" are everywhere: "for", "error", "brand"). Each gets a linear necessary
# condition (its second part occurs after the first occurrence of its first part), checked
# before the rule's own regex, so results are unchanged.
_GUARDS = {
    r"(?i)(\bselect\b.*\bfrom\b)": lambda c: _then(c, r"(?i)\bselect\b", r"(?i)from"),
    r"(?i)(\binsert\b.*\binto\b)": lambda c: _then(c, r"(?i)\binsert\b", r"(?i)into"),
    r"(?i)(\bupdate\b.*\bset\b)": lambda c: _then(c, r"(?i)\bupdate\b", r"(?i)set"),
    r"(?i)(\bdelete\b.*\bfrom\b)": lambda c: _then(c, r"(?i)\bdelete\b", r"(?i)from"),
    r"(?i)(\bdrop\b.*\b(table|database)\b)": lambda c: _then(c, r"(?i)\bdrop\b", r"(?i)table|database"),
    r"(?i)(\bcreate\b.*\b(table|database)\b)": lambda c: _then(c, r"(?i)\bcreate\b", r"(?i)table|database"),
    r"(?i)(\balter\b.*\b(table|database)\b)": lambda c: _then(c, r"(?i)\balter\b", r"(?i)table|database"),
    r"(?i)(\btruncate\b.*\b(table)\b)": lambda c: _then(c, r"(?i)\btruncate\b", r"(?i)table"),
    r"(?i)(or\b.*=.*\b)": lambda c: _then(c, r"(?i)or\b", "="),
    r"(?i)(and\b.*=.*\b)": lambda c: _then(c, r"(?i)and\b", "="),
    r"(?i)(\btrue\b.*\b=true\b)": lambda c: _then(c, r"(?i)\btrue\b", r"(?i)=true"),
    r"(?i)(\bfalse\b.*\b=false\b)": lambda c: _then(c, r"(?i)\bfalse\b", r"(?i)=false"),
    r"/\*.*\*/": lambda c: _then(c, r"/\*", r"\*/"),
    r"<script[^>]*>.*?</script>": lambda c: _then(c, "<script", "</script>"),
    r"(?i)(nmap.*script)": lambda c: _then(c, r"(?i)nmap", r"(?i)script"),
}


# Text that is in every match of a rule, in lower case. Most records have none of it, and plain
# text is found much faster than a regular expression. Rules that begin with the same text are
# skipped together where it is missing ("ab" is in both "table" and "database").
_PARTS = {
    r"(?i)(\bselect\b.*\bfrom\b)": ("from", "select"),
    r"(?i)(\binsert\b.*\binto\b)": ("insert", "into"),
    r"(?i)(\bupdate\b.*\bset\b)": ("update", "set"),
    r"(?i)(\bdelete\b.*\bfrom\b)": ("from", "delete"),
    r"(?i)(\bdrop\b.*\b(table|database)\b)": ("ab", "drop"),
    r"(?i)(\bcreate\b.*\b(table|database)\b)": ("ab", "create"),
    r"(?i)(\balter\b.*\b(table|database)\b)": ("ab", "alter"),
    r"(?i)(\btruncate\b.*\b(table)\b)": ("ab", "truncate", "table"),
    r"(?i)(or\b.*=.*\b)": ("=", "or"),
    r"(?i)(and\b.*=.*\b)": ("=", "and"),
    r"(?i)(\b1\s*=\s*1\b)": ("=", "1"),
    r"(?i)(\b1\s*=\s*2\b)": ("=", "1", "2"),
    r"(?i)(\btrue\b.*\b=true\b)": ("=", "=true"),
    r"(?i)(\bfalse\b.*\b=false\b)": ("=", "=false"),
    r"--+": ("--",),
    r"/\*.*\*/": ("/*", "*/"),
    r"(?i)(\b#\b)": ("#",),
    r"<script[^>]*>.*?</script>": ("script", "<script", "</script>"),
    r"<script[^>]*>": ("script", "<script"),
    r"</script>": ("script", "</script>"),
    r"javascript:": ("script", "javascript:"),
    r"vbscript:": ("script", "vbscript:"),
    r"data:text/html": ("data:text/html",),
    r"(?i)(sqlmap)": ("sql", "sqlmap"),
    r"(?i)(sqlninja)": ("sql", "sqlninja"),
    r"(?i)(sqldict)": ("sql", "sqldict"),
    r"(?i)(dirb)": ("dirb",),
    r"(?i)(gobuster)": ("gobuster",),
    r"(?i)(nikto)": ("nikto",),
    r"(?i)(nmap.*script)": ("nmap", "script"),
    r"\.\./": ("..", "../"),
    r"\.\.\\": ("..", "..\\"),
    r"\.\.%2f": ("..", "..%2f"),
    r"\.\.%5c": ("..", "..%5c"),
    r"%2e%2e%2f": ("%2e%2e%", "%2e%2e%2f"),
    r"%2e%2e%5c": ("%2e%2e%", "%2e%2e%5c"),
    r"\.\.%252f": ("..", "..%252f"),
    r"\.\.%255c": ("..", "..%255c"),
}


def _has_part(text: Column, lower: Column, pattern: str, part: str) -> Column:
    # Letter case only matters to the rule itself; text without letters needs no lower case.
    exact = part == part.upper() or not pattern.startswith("(?i)")
    return (text if exact else lower).contains(part)


def _rule_expr(text: Column, lower: Column, pattern: str, skip: int = 0) -> Column:
    """True where ``text`` matches a rule, given that the first ``skip`` of its parts are there."""
    expr = text.rlike(pattern)
    if pattern in _GUARDS:
        expr = _GUARDS[pattern](text) & expr
    for part in reversed(_PARTS.get(pattern, ())[skip:]):
        expr = _has_part(text, lower, pattern, part) & expr
    return expr


def family_matches(family: SignatureFamily, text: Column | None = None) -> Column:
    """True where the family's field, or ``text`` in its place, matches any of its rules.

    NULL never matches. Rules of which no necessary part is known are searched as one alternation.
    """
    text = F.col(family.field) if text is None else text
    unknown = [r for r in family.rules if r not in _GUARDS and r not in _PARTS]
    alike: dict[tuple[str, bool], list[str]] = {}
    for rule in family.rules:
        if rule in _PARTS:
            alike.setdefault((_PARTS[rule][0], rule.startswith("(?i)")), []).append(rule)

    def any_rule(lower: Column) -> Column:
        expr = text.rlike("|".join(unknown)) if unknown else F.lit(False)
        for rule in family.rules:
            if rule in _GUARDS and rule not in _PARTS:
                expr = expr | _rule_expr(text, lower, rule)
        for (part, _), rules in alike.items():
            some = functools.reduce(operator.or_, [_rule_expr(text, lower, rule, skip=1) for rule in rules])
            expr = expr | (_has_part(text, lower, rules[0], part) & some)
        return expr

    # In a function of its own: so many rules in a row make one method too long to be compiled.
    return F.coalesce(evaluated_once(F.lower(text), any_rule), F.lit(False))


def rule_matches(field: str, pattern: str) -> Column:
    """True where ``field`` matches one rule; NULL fields never match."""
    text = F.col(field)
    return F.coalesce(_rule_expr(text, F.lower(text), pattern), F.lit(False))


def severity_of_type(alert_type: Column, table: Mapping[str, str] = SEVERITY_BY_TYPE) -> Column:
    """Severity of an alert type, compared exactly; unlisted types are low."""
    expr = None
    for label, severity in table.items():
        expr = (F if expr is None else expr).when(alert_type == F.lit(label), F.lit(severity))
    return expr.otherwise(F.lit(DEFAULT_SEVERITY)) if expr is not None else F.lit(DEFAULT_SEVERITY)


def points_of_severity(severity: Column, weights: Mapping[str, int] = SEVERITY_POINTS) -> Column:
    """Points of a severity, compared exactly; unknown severities give NULL."""
    expr = None
    for label, points in weights.items():
        expr = (F if expr is None else expr).when(severity == F.lit(label), F.lit(points))
    return expr.cast("int")
