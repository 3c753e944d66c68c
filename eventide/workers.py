"""Shipping library code to Python workers.

Functions run by ``mapInPandas`` or ``applyInPandasWithState`` are pickled with
the task. Registering their module for pickling by value sends the code itself,
so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
