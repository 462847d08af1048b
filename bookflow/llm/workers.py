"""Objects that outlive a task in a reused Python worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any


def per_worker(name: str, make: Callable[[], Any]) -> Any:
    """The worker's object of this name, made on first use and kept for later tasks.

    Functions travel to tasks by value, each time with globals of their own; so the objects
    live in a module of the worker process.
    """
    kept = sys.modules.setdefault("bookflow_worker_objects", types.ModuleType("bookflow_worker_objects"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)
