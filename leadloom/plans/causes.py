"""Isolate the items that cause a batch call to fail, using few additional calls (adaptive group testing)."""

from __future__ import annotations

import math
from collections.abc import Callable


def bisect_failures(
    try_range: Callable[[int, int], str | None], count: int, error: str
) -> dict[int, str]:
    """Return the error of each individually failing item, by index, in a batch of `count` that failed with `error`.

    `try_range(start, stop)` returns a range's error, or None on success. The search makes one pass, so each
    valid item is in exactly one successful range. A failing range is bisected down to its first failing item.
    The next range is sized to fail about half the time at the observed failure rate, which maximizes the
    information per call. A rare failure thus costs about log2(distance from the previous failure) calls, and
    each item costs one call when all of them fail. If a range fails even though all of its subranges succeed,
    later ranges are capped at the largest size that has succeeded.
    """
    if count == 1:
        return {0: error}
    errors = {}
    start = 0
    failed_range_end = count
    success_streak_start = 0
    max_successful_size, size_limit = 0, count
    while start < count:
        if start < failed_range_end:
            size = (failed_range_end - start) // 2
        else:
            size = max(
                round(math.log(2) * start / max(len(errors), 1)),
                (start - success_streak_start) // 2,
            )
        stop = min(start + max(size, 1), start + size_limit, count)
        if (error := try_range(start, stop)) is None:
            start, max_successful_size = stop, max(max_successful_size, stop - start)
            if start == failed_range_end:
                size_limit = max_successful_size
        elif stop - start > 1:
            failed_range_end = stop
        else:
            errors[start] = error
            start = failed_range_end = success_streak_start = stop
    return errors
