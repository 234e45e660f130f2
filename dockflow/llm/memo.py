"""What workers remember between calls, within bounds."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

IDLE_SECONDS = 0.3


class Memo(dict):
    """Remembers ``compute(key)``; starts afresh when ``limit`` keys are held.

    Words follow a steep frequency curve, so the frequent ones return to the
    memo at once after a fresh start, and a worker's memory stays bounded
    however many distinct words it meets.
    """

    def __init__(self, compute: Callable, limit: int = 1 << 18):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


_latest: dict[tuple, object] = {}
_release = threading.Timer(0, _latest.clear)  # of the last task; starts when that ends


def keep_latest(make: Callable) -> Callable:
    """Like ``functools.cache``, but of all functions so marked only the result asked for last is kept.

    A worker outlives its stage and serves the next ones.  It would otherwise
    hold the models and memos of every stage so far.
    """

    @functools.wraps(make)
    def kept(*args):
        key = (make, *args)
        if key not in _latest:
            _latest.clear()
            _latest[key] = make(*args)
        return _latest[key]

    return kept


@contextmanager
def released_when_idle(seconds: float = IDLE_SECONDS) -> Iterator[None]:
    """Around a task's work: what ``keep_latest`` keeps goes if no other task begins here within ``seconds``.

    Spark takes its workers in turn and may have more of them than tasks at a
    time, so those that wait would hold as much as those that work.
    """
    global _release
    _release.cancel()
    try:
        yield
    finally:
        _release = threading.Timer(seconds, _latest.clear)
        _release.daemon = True
        _release.start()
