"""Memoize per-word results in a worker process, with bounded memory use."""

from collections.abc import Callable, Hashable
from typing import Any, TypeVar

MAX_MEMO_ENTRIES = 340_000
MAX_MEMO_KEY_LENGTH = 64

T = TypeVar("T")

_process_cache: dict[tuple, Any] = {}


def kept(factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached per worker so that tasks reuse it and its memoized words.

    Only one object is cached at a time, so memory use does not grow across pipeline stages.
    """
    value = _process_cache.get((factory, args))
    if value is None:
        _process_cache.clear()
        value = _process_cache[factory, args] = factory(*args)
    return value


class Memo(dict):
    """A cache of ``compute`` results for short strings, cleared when it is full."""

    def __init__(self, compute: Callable[[str], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> Any:
        value = self._compute(key)
        if len(key) <= MAX_MEMO_KEY_LENGTH:
            if len(self) >= MAX_MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
