"""Ship this package's executor-side Python code with the tasks that use it.

Functions that run on executors (the per-key state fold, per-partition writers) are
pickled by value, so workers need not have the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package_code() -> None:
    """Pickle functions and classes of this package by value from now on (idempotent)."""
    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass  # already registered
