"""Headed CSV log files, read from their lines.

The input is one row per line (file_name, line_no, line), as a line-oriented reader of a
folder of files produces it. Each file's first line is its header, so fields are mapped by
name per file and files may order their columns differently. Lines that cannot be read
whole are set aside with a reason instead of being dropped or half-parsed.

Headers are one row per file; they meet their data lines in a join on file_name. The
header side is tiny compared to the lines (one short row per file), so adaptive execution
broadcasts it when its measured size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LOG_FIELDS
from ..schemas import LOG_LINE_SCHEMA

# One CSV field: one that opens with a quote goes on to the closing quote (quotes inside doubled)
# and from there to the next comma; in any other field quotes are ordinary characters. Possessive
# loops consume whole runs of text per step, so a field of many kilobytes neither backtracks nor
# recurses once per character.
_QUOTED = r'[ \t]*+"(?:[^"]++|"")*+"[^,]*+'
_UNQUOTED = r'(?![ \t]*+")[^,]*+'
_FIELD = rf"(?:{_QUOTED}|{_UNQUOTED})"
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_QUOTED_VALUE = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
_PADDING = r"^[ \t]+|[ \t]+$"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored line table (file_name, line_no, line)."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(path)


def _whole_files(reader, folder: str) -> DataFrame:
    return (
        reader.option("pathGlobFilter", "*.csv")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), "value")
    )


def _file_rows(files: DataFrame) -> DataFrame:
    """Data lines of whole files, each with its own file's header names.

    A file is one row here, so its header travels with its lines and no join is needed;
    that also works on a stream, where a new file's header and lines arrive together.
    """
    # ``\z`` is the very end: Java's ``$`` would also match before a final line break.
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return files.select(
        "file_name",
        _header_names(F.element_at(lines, 1)).alias("names"),
        F.posexplode(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 2).cast("long").alias("line_no"), "line", "names")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of every CSV file in ``folder``, with line numbers and header names.

    Each file is read whole (one task per file), which numbers lines exactly and keeps
    a file's header with its lines; log files are rotated at a bounded size.
    """
    return _file_rows(_whole_files(spark.read, folder))


def csv_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV files landing in ``folder`` as a stream of data lines with header names."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_rows(_whole_files(reader, folder))


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, _PADDING, "")


def _field_value(raw: Column) -> Column:
    """A raw field as text: padding stripped, surrounding quotes removed, doubled quotes undone."""
    t = _strip(raw)
    inner = F.regexp_replace(F.regexp_extract(t, _QUOTED_VALUE, 1), '""', '"')
    return F.when(t.startswith('"'), _strip(F.concat(inner, F.regexp_extract(t, _QUOTED_VALUE, 2)))).otherwise(t)


def _header_names(header: Column) -> Column:
    """A header line's field names, stripped of padding, carriage return and byte-order mark."""
    text = F.regexp_replace(header, r"^\uFEFF", "")
    return F.transform(F.split(text, ","), lambda n: F.regexp_replace(n, r"^[ \t\r]+|[ \t\r]+$", ""))


def _headers(lines: DataFrame) -> DataFrame:
    """file_name and the header's field names."""
    return lines.filter(F.col("line_no") == 1).select("file_name", _header_names(F.col("line")).alias("names"))


def _with_names(lines: DataFrame) -> DataFrame:
    """Data lines of a line table joined to their file's header names."""
    data = lines.filter(F.col("line_no") > 1).select("file_name", "line_no", "line")
    return data.join(_headers(lines), "file_name", "left")


def _classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, header names and the reason they are set aside, if any.

    ``lines`` is a line table (file_name, line_no, line); rows that already carry their
    header ``names`` (whole-file reading) skip the header join.
    """
    joined = lines if "names" in lines.columns else _with_names(lines)
    joined = joined.withColumn("body", F.regexp_replace(F.col("line"), r"\r\z", ""))
    well_formed = F.col("body").rlike(_WELL_FORMED)
    # Every field follows a comma, so that an empty first one is found too; lines without quotes
    # (most of them) split on plain commas instead.
    quoted_split = F.regexp_extract_all(F.concat(F.lit(","), "body"), F.lit(f",({_FIELD})"), 1)
    plain_split = F.split(F.col("body"), ",", -1)
    fields = F.when(
        well_formed, F.when(F.col("body").contains('"'), quoted_split).otherwise(plain_split)
    )
    n_fields = F.size(F.col("fields"))
    n_names = F.size(F.col("names"))
    reason = (
        F.when(F.col("body").rlike(r"^\s*$"), "blank")
        .when(~F.col("well_formed"), "unbalanced_quote")
        .when(F.col("names").isNull(), "missing_header")
        .when(n_fields < n_names, "too_few_fields")
        .when(n_fields > n_names, "too_many_fields")
    )
    return (
        joined.select(
            "file_name", "line_no", "line", "body", "names", fields.alias("fields"),
            well_formed.alias("well_formed"),
        )
        .withColumn("reason", reason)
        .drop("body")
    )


def ingest_csv_lines(lines: DataFrame) -> DataFrame:
    """One record per well-formed data line: file_name, line_no and the ten fields as text.

    Fields are mapped by the file's header names; a field the header lacks is NULL and
    unknown header names are ignored. Empty fields are empty strings, never NULL.
    """
    ok = _classified_lines(lines).filter(F.col("reason").isNull())
    mapped = []
    for name in LOG_FIELDS:
        pos = F.array_position(F.col("names"), name)
        mapped.append(
            F.when(pos > 0, _field_value(F.element_at(F.col("fields"), pos.cast("int")))).alias(name)
        )
    return ok.select("file_name", "line_no", *mapped)


def quarantined_csv_lines(lines: DataFrame) -> DataFrame:
    """Every data line the ingest sets aside: file_name, line_no, raw line and reason.

    Reasons, first that applies: blank, unbalanced_quote, missing_header (the file has no
    header line), too_few_fields, too_many_fields.
    """
    return (
        _classified_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )
