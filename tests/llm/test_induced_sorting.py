"""Induced suffix order and common prefixes against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logwarden.llm.induced_sorting import sorted_suffixes


def common_prefix(one: bytes, other: bytes) -> int:
    size = 0
    while size < min(len(one), len(other)) and one[size] == other[size]:
        size += 1
    return size


@pytest.mark.parametrize("in_memory", [10, 1 << 20])
def test_order_and_common_prefixes(in_memory):
    pick = random.Random(8)
    for _ in range(400):
        letters = pick.choice([b"a", b"ab", b"abc", b"ab\xff\x00", bytes(range(60, 90))])
        parts = [bytes(pick.choice(letters) for _ in range(pick.randint(1, 40))) for _ in range(pick.randint(1, 6))]
        text = np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.int64) + 1, 0) for p in parts])
        suffix = {}
        for part, end in zip(parts, np.flatnonzero(text == 0), strict=True):
            suffix |= {end - len(part) + n: part[n:] for n in range(len(part) + 1)}
        depth = 12
        order, common = sorted_suffixes(text, depth, in_memory)
        assert sorted(order) == list(range(len(text)))
        for one, other, shared in zip(order, order[1:], common[1:], strict=False):
            assert suffix[one][:depth] <= suffix[other][:depth], (parts, one, other)
            assert min(shared, depth) == min(common_prefix(suffix[one], suffix[other]), depth), (parts, one, other)
