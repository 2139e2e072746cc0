"""Garbage collection tuning for Python workers that run many short tasks."""

from __future__ import annotations

import gc

from creditloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Imported libraries create more objects than this; a task's own code and arguments far fewer.
_GC_FREEZE_THRESHOLD = 20_000


def freeze_gc_objects() -> None:
    """Freeze library objects so that the worker's garbage collection after each task skips them.

    Only unfrozen objects are counted: counting the frozen ones would also require traversing
    them, and would miss libraries imported by a later task.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
