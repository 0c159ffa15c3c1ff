"""Finding personal data: fixed formats, plus disguised forms picked by boosted trees.

Spans in a standard format (email, IP address, card with a valid check digit, international
phone number) are always found. Beyond them, generators with high recall propose spans that
may be personal data in another form: ``name (at) host (dot) com``, ``10.0.0[.]1``, a phone
number without its country code. Boosted trees judge each proposal by its format and the text
around it, and a threshold per kind, set for high precision on examples kept from training,
selects what is added.

The trees learn from the corpus itself: standard spans and disguised copies of them are
positive examples, other proposals are negative ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import BoostedTrees
from .common import read_documents, unit_interval

KINDS = ("email", "ip", "card", "phone")
#: Texts with digits or addresses that training may read.
TRAINING_TEXTS = 4000
#: Share of right spans asked of added ones, on examples kept from training.
PRECISION = 0.99

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starts inside a run of digits cannot succeed where the run's start failed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?")
_HOST = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\.|\[\.\]|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+")
_OTHER_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?(?:\.|\[\.\]|,) ?[0-9]{1,3}){3}(?![0-9])")
_OTHER_CARD = re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])")
_OTHER_PHONE = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])")
_HINT = re.compile(r"mail|contact|phone|tel|call|fax|card|visa|pay|addr|host|server|\bip\b", re.I)


class Span(NamedTuple):
    """Code points [start, end) of a text."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _local_part(text: str, at: int, floor: int) -> int:
    """Where the name before position ``at`` starts, not before ``floor``."""
    while at > floor and text[at - 1] in _LOCAL:
        at -= 1
    return at


def standard_spans(text: str) -> list[Span]:
    """Spans in a standard format, by kind and start; leftmost and apart within a kind."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start, host = _local_part(text, at, end), _DOMAIN.match(text, at + 1)
        if host and start < at:
            end = host.end()
            spans.append(Span("email", start, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            spans.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match.group())) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data in any form; they may overlap and most are not."""
    spans = []
    for match in _AT.finditer(text) if "@" in text or "(at)" in text or "[at]" in text else ():
        start, host = _local_part(text, match.start(), 0), _HOST.match(text, match.end())
        if host and start < match.start():
            spans.append(Span("email", start, host.end()))
    for kind, pattern in (("ip", _OTHER_IP), ("card", _OTHER_CARD), ("phone", _OTHER_PHONE)):
        spans += [Span(kind, *match.span()) for match in pattern.finditer(text)]
    return spans


def describe(text: str, span: Span) -> list[float]:
    """Features of a proposal: its format, and the characters and words around it."""
    body = text[span.start : span.end]
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 2]
    digits = _digits(body)
    groups = re.findall(r"[0-9]+", body) or [""]
    return [
        KINDS.index(span.kind),
        len(body),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        len(set(digits)),
        len(digits) > 1 and passes_luhn(digits),
        max(int(g[:9] or 0) for g in groups) <= 255,
        body.count(" "),
        body.count("."),
        body.count("-"),
        "(" in body,
        "[" in body,
        "@" in body,
        "at" in body,
        "dot" in body,
        before.endswith("+") or before[-3:-2] == "+",
        before[-1:].isalnum(),
        before[-1:] in tuple("\"'=#/_-."),
        after[:1].isalnum(),
        after[:1] in tuple("\"'=#/_-") or (after[:1] == "." and after[1:].isalnum()),
        bool(_HINT.search(before)),
    ]


def disguises(text: str, span: Span) -> list[tuple[str, Span]]:
    """The text around a standard span with the span in other forms that people use."""
    body = text[span.start : span.end]
    before, after = text[max(0, span.start - 30) : span.start], text[span.end : span.end + 5]
    forms = {
        "email": [body.replace("@", " (at) "), body.replace("@", "[at]").replace(".", "[dot]"), body.replace("@", " @ ")],
        "ip": [body.replace(".", "[.]"), "[.]".join(body.rsplit(".", 1))],
        "card": [re.sub(r"(\d{4})(?=\d)", r"\1.", _digits(body))],
        "phone": [re.sub(r"^\+[0-9]{1,3}[ .-]*", "", body), body[1:]],
    }[span.kind]
    return [(before + form + after, Span(span.kind, len(before), len(before) + len(form))) for form in forms]


class PersonalDataModel:
    """Boosted trees over proposals and the score each kind must reach."""

    def __init__(self) -> None:
        self.trees = BoostedTrees()
        self.thresholds = dict.fromkeys(KINDS, np.inf)

    def fit(self, texts: list[str], precision: float = PRECISION) -> PersonalDataModel:
        """Learn from the standard spans in ``texts``; without any, nothing is ever added."""
        rows, labels = [], []
        for text in texts:
            known = standard_spans(text)
            for span in known:
                for shown, disguised in [(text, span), *disguises(text, span)]:
                    # Only what a generator would propose is an example.
                    found = [p for p in proposals(shown) if p.kind == span.kind and _overlap(p, disguised)]
                    rows += [describe(shown, p) for p in found]
                    labels += [1] * len(found)
            others = [p for p in proposals(text) if not any(_overlap(p, span) for span in known)]
            rows += [describe(text, p) for p in others]
            labels += [0] * len(others)
        if len(set(labels)) < 2:
            return self
        features, truth = np.array(rows, np.float32), np.array(labels)
        kept = np.arange(len(truth)) % 3 == 0
        self.trees.fit(features[~kept], truth[~kept])
        scores = self.trees.score(features[kept])
        for number, kind in enumerate(KINDS):
            of_kind = features[kept][:, 0] == number
            order = np.argsort(-scores[of_kind], kind="stable")
            score, right = scores[of_kind][order], np.cumsum(truth[kept][of_kind][order])
            good = np.flatnonzero(right >= precision * np.arange(1, len(right) + 1))
            if len(good):
                # Halfway to the first example that would break the precision.
                last = good[-1]
                below = score[last + 1] if last + 1 < len(score) else 0.0
                self.thresholds[kind] = max(float(score[last] + below) / 2, 0.5)
        return self

    def added_spans(self, text: str, known: list[Span]) -> list[Span]:
        """Proposals that pass, best first, apart from ``known`` spans and each other."""
        fresh = [p for p in proposals(text) if not any(_overlap(p, span) for span in known)]
        if not fresh:
            return []
        scores = self.trees.score(np.array([describe(text, p) for p in fresh], np.float32))
        chosen: list[Span] = []
        for at in np.argsort(-scores, kind="stable"):
            span = fresh[at]
            if scores[at] >= self.thresholds[span.kind] and not any(_overlap(span, other) for other in chosen):
                chosen.append(span)
        return chosen


def _overlap(one: Span, other: Span) -> bool:
    return one.start < other.end and other.start < one.end


def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in ordered)


def train_personal_data(docs: DataFrame, rows: int = TRAINING_TEXTS) -> PersonalDataModel:
    """A model trained on at most ``rows`` distinct texts with an address or a longer number.

    Texts whose hashes fall below a bound are taken, so every run trains on the same ones. The
    bound follows from the number of such texts: no task sends more than its share to the driver.
    """
    useful = docs.filter(F.col("text").rlike(r"@|[0-9]\.[0-9]|\+[0-9]|[0-9]{7}")).select("text", F.xxhash64("text").alias("key"))
    total = useful.select("key").distinct().count()
    sample = useful.filter(unit_interval(F.col("key")) < rows / max(total, 1)).dropDuplicates(["key"])
    chosen = sorted((r.key, r.text) for r in sample.collect())
    return PersonalDataModel().fit([text for _, text in chosen[:rows]])


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Per row of ``docs``: counts of standard spans, a digest of them, and all spans.

    Spans are listed as kind:start:end in code points. NULL and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                known = standard_spans(text or "")
                kinds = [span.kind for span in known]
                rows.append(
                    (
                        *map(kinds.count, KINDS),
                        hashlib.sha256(_listed(known).encode()).hexdigest(),
                        _listed(known + shared.value.added_spans(text or "", known)),
                    )
                )
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    out, reach = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= reach:
            out += [text[reach : span.start], f"[{span.kind}]"]
        reach = max(reach, span.end)
    return "".join(out) + text[reach:]


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    docs = read_documents(spark, data_dir)
    return find_personal_data(docs, train_personal_data(docs))
