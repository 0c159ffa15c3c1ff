"""CSV ingest against Python's csv module, plus the encode-then-parse round trip."""

from __future__ import annotations

import csv

from logwarden.config import LOG_FIELDS
from logwarden.schemas import LOG_LINE_SCHEMA
from logwarden.sources.csv_logs import ingest_csv_lines, quarantined_csv_lines
from logwarden.sources.messages import parse_messages
from logwarden.sources.topic import encode_messages

HEADER = ",".join(LOG_FIELDS)
# Made-up CSV files: padded and quoted fields, a reordered header with BOM and padding,
# carriage returns, blank, short, long and cut-off lines, Unicode and escaped quotes.
FILES = {
    "a.csv": [
        HEADER,
        "2026-03-02T00:00:01, 10.0.0.1 ,192.168.0.1,TCP,blocked,benign,ids,12,\"Mozilla/5.0 (KHTML, like Gecko)\",/x",
        ",10.0.0.2,192.168.0.1,UDP,allowed,benign,ids,7,curl,",
        "   ",
        "2026-03-02T00:00:02,10.0.0.3,192.168.0.1,TCP,allowed",
        "2026-03-02T00:00:03,10.0.0.4,192.168.0.1,TCP,allowed,benign,ids,1,a,b,extra,extra",
        "2026-03-02T00:00:04,10.0.0.5,192.168.0.1,TCP,allowed,benign,ids,1,\"say \"\"hi\"\"\",/café",
        "2026-03-02T00:00:05,10.0.0.6,192.168.0.1,TCP,allowed,benign,ids,1,\"cut off",
    ],
    "b.csv": [
        "﻿ request_path , timestamp,source_ip,dest_ip,protocol,action,threat_label,log_type,bytes_transferred,user_agent\r",
        "/p?q=1,2026-03-02T00:00:06,\t10.0.0.7\t,192.168.0.2,HTTP,blocked,malicious,waf, 5 ,sqlmap\r",
        "\r",
    ],
}


def _lines(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def _python_reference():
    ok, bad = {}, {}
    for f, lines in FILES.items():
        names = [n.strip(" \t\r") for n in lines[0].lstrip("﻿").split(",")]
        for no, line in enumerate(lines[1:], start=2):
            body = line[:-1] if line.endswith("\r") else line
            if not body.strip():
                bad[(f, no)] = "blank"
                continue
            try:
                fields = next(csv.reader([body], strict=True))
            except csv.Error:
                bad[(f, no)] = "unbalanced_quote"
                continue
            if len(fields) != len(names):
                bad[(f, no)] = "too_few_fields" if len(fields) < len(names) else "too_many_fields"
                continue
            rec = dict(zip(names, (v.strip(" \t") for v in fields)))
            ok[(f, no)] = tuple(rec.get(k) for k in LOG_FIELDS)
    return ok, bad


def test_ingest_and_quarantine_match_python_csv(spark):
    want_ok, want_bad = _python_reference()
    lines = _lines(spark)
    got_ok = {(r["file_name"], r["line_no"]): tuple(r[k] for k in LOG_FIELDS)
              for r in ingest_csv_lines(lines).collect()}
    got_bad = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantined_csv_lines(lines).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad
    assert not set(got_ok) & set(got_bad)


def test_quotes_count_only_where_a_field_opens(spark):
    """Made-up lines with quotes inside fields, after a closing quote and never closed."""
    lines = ["timestamp,user_agent,request_path", 't,5" disk,/a', 't,"Moz" x,/a', '"a,b"" c","",x"y"', ',,', '"x" "y,z",/a', ',"open, /a', 'a,b"c,"d']
    rows = spark.createDataFrame([("q.csv", i + 1, line) for i, line in enumerate(lines)], LOG_LINE_SCHEMA)
    read = {r.line_no: [r.timestamp, r.user_agent, r.request_path] for r in ingest_csv_lines(rows).collect()}
    assert read == {i + 1: next(csv.reader([line])) for i, line in enumerate(lines) if 1 <= i <= 5}
    assert {r.line_no: r.reason for r in quarantined_csv_lines(rows).collect()} == {7: "unbalanced_quote", 8: "unbalanced_quote"}


def test_encode_then_parse_gives_the_record_back(spark):
    ingested = ingest_csv_lines(_lines(spark))
    encoded = encode_messages(ingested).selectExpr(
        "key", "value", "cast(file_name = 'b.csv' as int) as partition", "line_no as offset"
    )
    back = {(r["partition"], r["offset"]): tuple(r[k] for k in LOG_FIELDS)
            for r in parse_messages(encoded).collect()}
    want = {(int(r["file_name"] == "b.csv"), r["line_no"]): tuple(r[k] for k in LOG_FIELDS)
            for r in ingested.collect()}
    assert back == want and len(want) == 4


def _write_folder(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, lines in FILES.items():
        (folder / name).write_bytes(("\n".join(lines) + "\n").encode())
    return str(folder)


def _by_base_name(rows):
    return {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): tuple(r[k] for k in LOG_FIELDS) for r in rows}


def test_folder_of_files_batch_and_stream(spark, tmp_path):
    from logwarden.sources.csv_logs import csv_folder_stream, read_csv_folder

    folder = _write_folder(tmp_path)
    want_ok, want_bad = _python_reference()
    assert _by_base_name(ingest_csv_lines(read_csv_folder(spark, folder)).collect()) == want_ok
    bad = quarantined_csv_lines(read_csv_folder(spark, folder)).collect()
    assert {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): r["reason"] for r in bad} == want_bad
    out = str(tmp_path / "streamed")
    (
        ingest_csv_lines(csv_folder_stream(spark, folder, max_files_per_trigger=1))
        .writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", str(tmp_path / "ckpt"))
        .trigger(availableNow=True).start().awaitTermination()
    )
    assert _by_base_name(spark.read.parquet(out).collect()) == want_ok
