"""Secrets in texts: known forms, and strings that look as random as a key does.

Known forms are assignments to names such as ``password``, cloud access keys and long runs of
hexadecimal digits. Besides, every long string that mixes letters and digits takes three tests of
randomness within the encoding it seems to be in: how evenly its characters spread over the
alphabet (chi-squared), how often it changes between the alphabet's halves (runs), and how each
character goes with the next one (serial correlation). The lowest of the three p-values, times
three, is the chance that a random string looks that regular.

Strings are dismissed as ordinary by the Benjamini-Hochberg procedure, apart for every doubling of
length, since longer strings show their regularity more clearly. So of the strings dismissed in a
class at most a share of DISMISSED are expected to be random. What remains is reported.

Everything is built-in expressions. The texts are read once; what is found in them is written to
the shared checkpoint folder and read again when the classes' limits are known.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .common import read_documents

#: Expected share of random strings among those that are dismissed.
DISMISSED = 0.01
#: Shorter strings are too short for the tests to tell a key from a name.
LEAST_LENGTH = 24
_RANDOM_TEXT = rf"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}"

#: Alphabets from the narrowest to the widest; a string is taken to be in the first that has all of it.
_LOWER, _UPPER = string.ascii_lowercase, string.ascii_uppercase
ENCODINGS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    _UPPER + "234567",
    string.digits + _LOWER,
    string.digits + _UPPER,
    _UPPER + _LOWER + string.digits,
    _UPPER + _LOWER + string.digits + "+/",
    _UPPER + _LOWER + string.digits + "_-",
    _UPPER + _LOWER + string.digits + "+/_-",
)

#: p-values are counted in steps of a hundredth of a power of ten, down to 10**-30.
_STEPS, _LOWEST = 100, 3000
_SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Form:
    """A known form: all leftmost matches of ``pattern`` whose ``group`` has enough characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs of these digits are in every word, so they are not even listed.
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def _running_totals(numbers: Column, block: int = 256) -> Column:
    """The sum of all numbers before each one, added up by blocks so that long arrays stay cheap."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    def add_up(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
        sums = F.transform(starts, lambda at: total(F.slice(values, at, F.lit(block))))
        carried = lambda s: F.transform(s, lambda _, i: total(F.slice(s, F.lit(1), i)))
        return _given(
            _given(sums, carried),
            lambda before: F.transform(
                values,
                lambda _, i: F.get(before, F.floor(i / block).cast("int")) + total(F.slice(values, i - i % block + 1, i % block)),
            ),
        )

    return _given(numbers, add_up)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that do not overlap: (start, end, part), with ``part`` the given group.

    Places are counted in code points; ``end`` is the first one after the match.
    """
    found, parts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))

    def placed(whole: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
        gaps = F.transform(between, lambda piece: F.length(piece).cast("long"))
        sizes = F.transform(whole, lambda match: F.length(match).cast("long"))
        starts = _given(
            F.arrays_zip(gaps.alias("gap"), sizes.alias("size")),
            lambda rows: F.zip_with(
                _running_totals(F.transform(rows, lambda r: r["gap"] + r["size"])), rows,
                lambda before, r: F.struct((before + r["gap"]).alias("start"), (before + r["gap"] + r["size"]).alias("end")),
            ),
        )
        return F.zip_with(starts, parts if group else whole, lambda s, part: F.struct(s["start"].alias("start"), s["end"].alias("end"), part.alias("part")))

    none = F.array().cast("array<struct<start: bigint, end: bigint, part: string>>")
    return _given(found, lambda whole: F.when(F.size(whole) > 0, placed(whole)).otherwise(none))


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least as far from 0 as ``z`` (Lin's approximation)."""
    return _given(F.abs(z), lambda d: F.exp(-0.717 * d - 0.416 * d * d))


def _spread(values: Column, size: Column) -> Column:
    """Chi-squared test of even use of ``size`` characters, with its exact mean and variance.

    The cube root makes the statistic nearly normal (Wilson and Hilferty).
    """
    n = F.size(values)
    state = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).cast("long").alias("squares"))

    def count(s: Column, value: Column) -> Column:
        run = F.when(s["last"] == value, s["run"] + 1).otherwise(F.lit(1))
        # The squares of 1, 2, 3, ... differ by odd numbers.
        return F.struct(value.alias("last"), run.alias("run"), (s["squares"] + 2 * run - 1).alias("squares"))

    squares = F.aggregate(F.array_sort(values), state, count, lambda s: s["squares"])
    scale = (n - 1) / n
    freedom = (size - 1) / scale
    share = 2 / (9 * freedom)
    z = (F.pow((squares * size / n - n) / scale / freedom, F.lit(1 / 3)) - 1 + share) / F.sqrt(share)
    # Too even a spread is no sign of order.
    return _two_sided(F.greatest(z, F.lit(0.0)))


def _changes(values: Column, size: Column) -> Column:
    """Runs test: as many changes between the alphabet's halves as chance makes."""
    n = F.size(values)
    high = F.aggregate(values, F.lit(0), lambda a, v: a + (2 * v >= size).cast("int"))
    state = F.struct(F.get(values, 0).alias("last"), F.lit(1).alias("runs"))
    step = lambda s, v: F.struct(v.alias("last"), (s["runs"] + ((2 * s["last"] >= size) != (2 * v >= size)).cast("int")).alias("runs"))
    runs = F.aggregate(values, state, step, lambda s: s["runs"])

    def test(h: Column) -> Column:
        mean = 2.0 * h * (n - h) / n + 1
        variance = (mean - 1) * (mean - 2) / (n - 1)
        return F.when(variance > 0, _two_sided((runs - mean) / F.sqrt(variance))).otherwise(F.lit(0.0))

    return _given(high, test)


def _neighbours(values: Column) -> Column:
    """Serial correlation of each character with the next one."""
    n = F.size(values)
    mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / n

    def test(m: Column) -> Column:
        state = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("products"), F.lit(0.0).alias("squares"))
        step = lambda s, v: F.struct((v - m).alias("last"), (s["products"] + s["last"] * (v - m)).alias("products"), (s["squares"] + (v - m) * (v - m)).alias("squares"))
        correlation = F.aggregate(values, state, step, lambda s: F.when(s["squares"] > 0, s["products"] / s["squares"]))
        return F.coalesce(_two_sided((correlation + 1 / n) * F.sqrt(n)), F.lit(0.0))

    return _given(mean, test)


def randomness(text: Column) -> Column:
    """The chance that a random string looks as regular as ``text``, or NULL if it is no candidate.

    Candidates have letters and digits, and only characters of one of ENCODINGS.
    """
    fits = [F.when(text.rlike(f"^[{alphabet}]+$"), F.lit(alphabet)) for alphabet in ENCODINGS]
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")

    def tested(alphabet: Column) -> Column:
        places = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.position(c, alphabet) - 1)
        size = F.length(alphabet)
        return _given(places, lambda v: F.least(F.lit(1.0), 3 * F.least(_spread(v, size), _changes(v, size), _neighbours(v))))

    return F.when(mixed, _given(F.coalesce(*fits), lambda alphabet: F.when(alphabet.isNotNull(), tested(alphabet))))


def _limits(strings: DataFrame, dismissed: float) -> dict[int, int]:
    """Per length class, the step from which strings are dismissed as ordinary."""
    counts = strings.groupBy("length_class", "step").count()
    # Both windows hold at most one row per step.
    per_class = Window.partitionBy("length_class")
    lower = per_class.orderBy(F.desc("step"))
    share = F.sum("count").over(lower) / F.sum("count").over(per_class)
    passed = counts.select("length_class", "step", (F.pow(F.lit(10.0), -F.col("step") / _STEPS) <= dismissed * share).alias("passed"))
    rows = passed.filter("passed").groupBy("length_class").agg(F.min("step").alias("step")).collect()
    return {row["length_class"]: row["step"] for row in rows}


def _form_spans(text: Column, number: int, form: Form) -> Column:
    """One form's spans, to be sorted by start and then by the form's number."""
    kept = F.filter(matches(text, form.pattern, form.group), lambda m: F.length(m["part"]) >= form.least)
    return F.transform(
        kept, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("form"), F.lit(form.kind).alias("kind"), m["end"].alias("end"))
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(docs: DataFrame, dismissed: float = DISMISSED) -> DataFrame:
    """(doc_id, known, random): spans (kind, start, end) of secrets per row of ``docs``.

    ``known`` has the matches of FORMS by start, then form; ``random`` the strings that the tests
    take for random and that no known span touches. Places are code points, ends exclusive. NULL
    and empty texts have no spans; repeated rows and rows without doc_id are searched each. Other
    columns of ``docs`` are not read.
    """
    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = F.array_sort(F.concat(*[_form_spans(text, number, form) for number, form in enumerate(FORMS)]))
    known = F.transform(known, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def judged(m: Column) -> Column:
        step = lambda p: F.least(F.floor(-_STEPS * F.log10(F.greatest(p, F.lit(1e-99)))), F.lit(_LOWEST)).cast("int")
        length_class = F.floor(F.log2(F.length(m["part"]).cast("double"))).cast("int")
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), length_class.alias("length_class"), _given(randomness(m["part"]), step).alias("step"))

    strings = F.filter(F.transform(matches(text, _RANDOM_TEXT), judged), lambda s: s["step"].isNotNull())
    path = fresh_dir(docs.sparkSession, "secrets")
    rows.select("doc_id", known.alias("known"), strings.alias("strings")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    limits = _limits(found.select(F.explode("strings").alias("s")).select("s.length_class", "s.step"), dismissed)
    free = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    ordinary = lambda s: F.coalesce(*[F.when(s["length_class"] == c, s["step"] >= step) for c, step in limits.items()], F.lit(False))
    kept = F.filter("strings", lambda s: ~ordinary(s) & free(s))
    random = F.transform(kept, lambda s: F.struct(F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", F.col("known").cast(_SPAN).alias("known"), random.cast(_SPAN).alias("random"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Counts per known form, a digest of the known spans, and all spans as ``kind:start:end``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_count("known", form.kind).alias(f"n_{form.kind}") for form in FORMS]
    # Known spans come in order, and no random one starts where a known one does.
    by_start = lambda a, b: F.signum(a["start"] - b["start"]).cast("int")
    spans = F.when(F.size("random") == 0, F.col("known")).otherwise(F.array_sort(F.concat("known", "random"), by_start))
    return find_secrets(docs).select("doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"), written(spans).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, see ``secret_spans``."""
    return secret_spans(read_documents(spark, data_dir))
