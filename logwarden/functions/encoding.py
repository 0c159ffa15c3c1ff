"""Percent-encoded text as built-in column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import evaluated_once


def percent_decoded(text: Column) -> Column:
    """``text`` with every encoded ASCII character decoded, in one pass from left to right.

    A percent sign without two hexadecimal digits below 80 after it stays as it is, like '+'.
    """

    def part(piece: Column, place: Column) -> Column:
        code = F.conv(F.substring(piece, 1, 2), 16, 10).cast("int")
        decoded = F.concat(F.char(code), piece.substr(F.lit(3), F.length(piece)))
        return F.when(place == 0, piece).when(piece.rlike("^[0-7][0-9A-Fa-f]"), decoded).otherwise(F.concat(F.lit("%"), piece))

    pieces = F.transform(F.split(text, "%", -1), part)
    return F.when(text.contains("%"), F.array_join(pieces, "")).otherwise(text)


def plain_path(path: Column) -> Column:
    """A request path with two layers of percent-encoding removed and ASCII letters in lower case."""
    twice = evaluated_once(percent_decoded(path), percent_decoded)
    return F.translate(twice, string.ascii_uppercase, string.ascii_lowercase)
