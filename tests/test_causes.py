"""Tests for isolating failing items by bisection, compared with trying each item individually."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadloom.plans.causes import bisect_failures


def search(count, bad_indices, most=math.inf):
    """Run the bisection and return the errors by index, the indices in successful batches and the attempt count."""
    passed, attempts = [], []

    def run_batch(start, stop):
        attempts.append(start)
        if bad_in_batch := [i for i in bad_indices if start <= i < stop]:
            return f"bad {max(bad_in_batch)}"
        return "too many" if stop - start > most else passed.extend(range(start, stop))

    errors = bisect_failures(run_batch, count, run_batch(0, count))
    return errors, passed, len(attempts) - 1


@given(st.lists(st.booleans(), max_size=80).filter(any), st.integers(1, 100))
def test_bad_items_get_their_own_error_and_valid_items_succeed_once(failure_mask, most):
    bad_indices = [i for i, is_bad in enumerate(failure_mask) if is_bad]
    errors, passed, _ = search(len(failure_mask), bad_indices, most)
    assert errors == {i: f"bad {i}" for i in bad_indices}
    assert passed == [i for i, is_bad in enumerate(failure_mask) if not is_bad]


def test_batch_size_errors_are_not_attributed_to_items():
    errors, passed, attempts = search(1000, [], most=100)
    assert errors == {} and passed == list(range(1000)) and attempts < 50


@pytest.mark.parametrize(
    "count, failing", [(100_000, 20), (10_000, 100), (1000, 110), (1000, 500)]
)
def test_attempt_count_is_near_theoretical_lower_bound(count, failing):
    *_, attempts = search(count, random.Random(0).sample(range(count), failing))
    assert attempts < 1.25 * math.log2(math.comb(count, failing))


@pytest.mark.parametrize("count", [500, 100_000])
def test_contiguous_bad_items_take_about_one_attempt_each(count):
    *_, attempts = search(count, range(500))
    assert attempts < 500 + 3 * math.log2(count)
