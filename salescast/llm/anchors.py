"""Places in a sequence that depend on the content of a window around them.

In every window of a sequence, the gram with the smallest fingerprint is the
window's anchor.  Equal windows have equal anchors wherever they lie, so grouping
windows by anchor brings all copies of a window together, while neighbouring
windows mostly share theirs and travel as one stretch.
"""

from __future__ import annotations

import numpy as np

from salescast.llm.words import prefix_sums, stretches


def anchored_stretches(values: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, windows, anchor) of each run of windows with one anchor.

    ``values`` are 64-bit values of the symbols.  The run's symbols are those
    from its first window's start up to its last window's end.
    """
    n = len(values) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(values) - gram + 1)
    prints = stretches(prefix_sums(values), starts, starts + gram)
    # minima over the grams of a window, by doubling
    span, least = 1, prints
    width = window - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n], least[width - span :][: n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return first, np.diff(np.append(first, n)), least[first]
