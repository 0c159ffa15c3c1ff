"""Column expressions that read the text fields of a log record.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and never fail a task on dirty input: anything unreadable becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..config import TIMESTAMP_FORMAT
from ..schemas import LOG_SCHEMA

LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808

# Optional sign, digits, an optional fraction that is dropped, white space around.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"

# A number after a colon, with all strings and other text before it.
_BARE_NUMBER = (
    r'(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?[0-9]))*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}])"
)
# Where there may be one: a colon that ends a key, with a digit after it. Quick to search for.
_NUMBER_AHEAD = r':(?<=["\s]:)\s*+-?[0-9]'
_END = "end of payload"


def decode_utf8(value: Column) -> Column:
    """Message bytes as text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def evaluated_once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def parse_log_json(text: Column) -> Column:
    """The payload as a struct of the ten fields, or NULL if it is not one well-formed JSON object.

    Numbers keep the text they are written with. The parser reads only as far as the first value
    goes, so the payload is parsed as the first of two items: text after the object spoils them.
    """
    exact = F.when(text.rlike(_NUMBER_AHEAD), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')).otherwise(text)
    items = F.from_json(
        F.concat(F.lit("["), exact, F.lit(f',{{"timestamp":"{_END}"}}]')),
        ArrayType(LOG_SCHEMA),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    whole = lambda found: (F.size(found) == 2) & (F.get(found, 1)["timestamp"] == _END)
    return evaluated_once(items, lambda found: F.when(whole(found), F.get(found, 0)))


def bytes_to_long(text: Column) -> Column:
    """Byte-count text as a 64-bit integer.

    Reads an optional sign and digits, truncating any fraction; exponents, letters, inner
    spaces and values outside the 64-bit range give NULL.
    """
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("long"))


def parse_time_strict(text: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Event-time text read as UTC with the exact pattern, or NULL.

    A literal ``Z`` is appended and parsed as the zone, which pins the result to UTC
    whatever the session time zone, and still rejects text that already carries a zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def clean_time_text(text: Column) -> Column:
    """Event-time text with every character but digits, '-', 'T' and ':' deleted."""
    return F.regexp_replace(text, r"[^0-9\-T:]", "")


def parse_time_tolerant(text: Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Event-time text cleaned of padding, brackets and a trailing zone letter, then parsed.

    Text as long as a time and with its ``T`` in place needs no cleaning: had it anything to delete,
    it would be too short afterwards.
    """
    if fmt == TIMESTAMP_FORMAT:
        clean = (F.length(text) == 19) & (F.substring(text, 11, 1) == "T")
        return parse_time_strict(F.when(clean, text).otherwise(clean_time_text(text)), fmt)
    return parse_time_strict(clean_time_text(text), fmt)


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * seconds)


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour, independent of the session time zone."""
    return epoch_bucket(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def capped_long_sum(values: Column) -> Column:
    """Exact sum of 64-bit values, clamped to the 64-bit range instead of wrapping or failing.

    NULL values are skipped; the sum of none is NULL.
    """
    return _clamped(F.sum(values.cast("decimal(38,0)")))


def capped_window_sum(values: Column) -> Column:
    """The same result as ``capped_long_sum`` for groups of less than two billion rows, in less time.

    The upper and lower halves of the values are added up as 64-bit integers. Decimals, which are
    slow to add, are used only for totals that do not fit.
    """
    upper, lower = F.sum(F.shiftright(values, 32)), F.sum(values.bitwiseAND(F.lit(2**32 - 1)))
    total = F.try_add(F.try_multiply(upper, F.lit(2**32)), lower)
    return F.coalesce(total, _clamped(upper.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + lower))


def _clamped(total: Column) -> Column:
    clamped = F.greatest(F.least(total, F.lit(LONG_MAX)), F.lit(LONG_MIN))
    return F.when(total.isNotNull(), clamped).cast("long")
