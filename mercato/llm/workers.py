"""Tables that a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returned for ``key``, built when it is first asked for.

    Workers serve several operations in a row. Only the last one's tables stay,
    so their memory doesn't add up.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]
