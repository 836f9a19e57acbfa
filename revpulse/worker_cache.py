"""Objects that a Python worker builds once and keeps for all its tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

HOME = "revpulse_worker_objects"


def once_per_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object that ``build`` made for ``key`` in this process, made now if there is none.

    This package reaches workers by value, with fresh globals for each task. So
    the objects are kept in a module of their own, which lives as long as the
    worker.
    """
    kept = sys.modules.setdefault(HOME, types.ModuleType(HOME)).__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]
