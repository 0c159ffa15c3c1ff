"""Canonical text of IP addresses, as built-in column expressions.

IPv4 is written as four decimal parts without leading zeros. IPv6 is written in its
canonical short form: lower case, no leading zeros in a group, and the longest run of two or
more zero groups (the first, on a tie) replaced by ``::``. Text that is neither gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import evaluated_once

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
_HEX_GROUP = r"^[0-9a-f]{1,4}$"


def _ipv4(text: Column) -> Column:
    parts = [F.regexp_extract(text, _IPV4, i).cast("int") for i in range(1, 5)]
    in_range = F.lit(True)
    for p in parts:
        in_range = in_range & (p <= 255)
    return F.when(text.rlike(_IPV4) & in_range, F.concat_ws(".", *[p.cast("string") for p in parts]))


def _groups(side: Column) -> Column:
    """The colon-separated groups of one side of '::' (none for an empty side)."""
    return F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":"))


def _without_dotted_end(text: Column) -> Column:
    """An IPv6 address whose last four bytes are written as IPv4, in hexadecimal groups only."""
    dotted = _ipv4(F.substring_index(text, ":", -1))
    parts = [F.element_at(F.split(dotted, r"\."), i).cast("int") for i in range(1, 5)]
    groups = [F.lower(F.hex(parts[i] * 256 + parts[i + 1])) for i in (0, 2)]
    return F.when(dotted.isNotNull(), F.concat(F.regexp_replace(text, r"[^:]*$", ""), F.concat_ws(":", *groups))).otherwise(text)


def _ipv6(t: Column) -> Column:
    halves = F.split(t, "::")
    n_halves = F.size(halves)
    compressed = n_halves == 2
    left = _groups(F.element_at(halves, 1))
    right = F.when(compressed, _groups(F.element_at(halves, 2))).otherwise(F.array().cast("array<string>"))
    missing = F.lit(8) - F.size(left) - F.size(right)
    groups = F.when(
        compressed & (missing >= 1),
        F.concat(left, F.array_repeat(F.lit("0"), missing), right),
    ).when(~compressed & (F.size(left) == 8), left)
    characters = t.rlike(r"^[0-9a-f:]+$") & (n_halves <= 2)

    def checked(groups: Column) -> Column:
        valid = groups.isNotNull() & F.forall(groups, lambda g: g.rlike(_HEX_GROUP))
        return F.when(valid, evaluated_once(F.transform(groups, lambda g: F.regexp_replace(g, r"^0+(?=.)", "")), _folded))

    return F.when(characters, evaluated_once(groups, checked))


def _folded(short: Column) -> Column:
    """Eight groups as text, with the longest run of at least two zero groups (the first on a tie) as '::'."""
    flags = F.array_join(F.transform(short, lambda g: F.when(g == "0", "z").otherwise("n")), "")

    def longest(flags: Column) -> Column:
        runs = []
        for length in range(8, 1, -1):
            at = F.instr(flags, "z" * length)
            runs.append(F.when(at > 0, F.struct(at.alias("at"), F.lit(length).alias("len"))))
        return F.coalesce(*runs)

    def fold(run: Column) -> Column:
        after = run["at"] + run["len"]
        head = F.array_join(F.slice(short, F.lit(1), run["at"] - 1), ":")
        tail = F.array_join(F.slice(short, after, F.greatest(F.lit(9) - after, F.lit(0))), ":")
        return F.when(run.isNull(), F.array_join(short, ":")).otherwise(F.concat(head, F.lit("::"), tail))

    return evaluated_once(evaluated_once(flags, longest), fold)


def normalize_ip(text: Column) -> Column:
    """Canonical address text, or NULL when the trimmed text is no IPv4 or IPv6 address."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(_ipv4(t), F.when(t.contains(":"), evaluated_once(_without_dotted_end(F.lower(t)), _ipv6)))
