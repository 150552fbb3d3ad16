"""Jobs: one function per question or load, taking ``(spark, root, ...)``.

``root`` is the folder holding the input tables (``{root}/{name}.parquet``).
Jobs that write put their tables under the session's work folder (see
``farebox.session``) unless a path is passed. ``jobs()`` lists them by name.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

MODULES = ("reports", "trip_keys", "ingest", "audits", "storage", "tip", "payloads", "rag",
           "trip_tables", "trip_history", "compaction", "demand")


def jobs() -> dict[str, Callable]:
    """Every public job function of the plan modules, by name."""
    found: dict[str, Callable] = {}
    for name in MODULES:
        module = importlib.import_module(f"{__name__}.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            # A job needs nothing beyond the session and the input folder.
            if names[:2] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                found[attr] = fn
    return found
