"""Suffix arrays against plain sorting."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorline.llm.suffix_array import shared_prefixes, suffix_array


@settings(max_examples=500, deadline=None)
@given(st.integers(1, 5).flatmap(lambda k: st.lists(st.integers(0, k), max_size=60)))
def test_equals_sorted_suffixes(symbols):
    text = np.array(symbols, np.int64)
    want = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    order = suffix_array(text)
    assert order.tolist() == want
    shared = shared_prefixes(text, order)
    for i in range(1, len(want)):
        a, b = symbols[want[i - 1] :], symbols[want[i] :]
        n = int(shared[i])
        assert a[:n] == b[:n] and (len(a) == n or len(b) == n or a[n] != b[n])


def test_repetitive_texts():
    for symbols in ([1] * 3000, [2, 1] * 1000, list(range(500)), list(range(500, 0, -1)), [1, 2, 1, 1, 2, 1, 2, 1] * 100):
        want = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert suffix_array(np.array(symbols)).tolist() == want


class Counted(np.ndarray):
    """Counts the symbols that are looked up by place."""

    looked_up = 0

    def __getitem__(self, places):
        Counted.looked_up += np.size(places)
        return np.asarray(self)[places]


def test_shared_prefixes_of_repetitive_text_take_linear_time():
    text = np.array([1, 2, 3] * 1000)
    order = suffix_array(text)
    shared = shared_prefixes(text.view(Counted), order)
    assert sorted(shared.tolist()) == sorted([0, 0, 0, *range(1, len(text) - 2)])
    assert Counted.looked_up < 10 * len(text)
