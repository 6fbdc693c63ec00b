"""Per-key state machines used by the streaming jobs.

Each function takes one key's rows of a micro-batch (already sorted in
arrival order) and the key's state, and returns the rows to emit and the new
state.  They are plain pandas code, so they can be tested without Spark and
reused by any stateful operator.
"""

from __future__ import annotations

import math

import numpy as np


def rising_timer(last: float, due: int | None, clock: int | None, times: np.ndarray, temps: np.ndarray, horizon: int):
    """Rising-temperature timer over one key's readings.

    A reading's clock is the running maximum of ``times`` over the key,
    continuing from ``clock``.  For each reading: a pending deadline at or
    before its clock fires first;
    then a rise with no deadline pending sets ``clock + horizon``, a drop
    clears the deadline, equal values and NaN change nothing.
    Returns (fired deadlines, new last, pending deadline or None, new clock).
    """
    fired = []
    for x, t in zip(times, temps):
        clock = int(x) if clock is None else max(clock, int(x))
        c = clock
        if due is not None and due <= c:
            fired.append(due)
            due = None
        if not (math.isnan(t) or math.isnan(last)):
            if t > last and due is None:
                due = c + horizon
            elif t < last:
                due = None
        last = float(t)
    return fired, last, due, clock
