"""Make the library's Python code available to Spark's Python workers.

Functions that run inside tasks (the page reader, the registry JSON reader)
live in this package.  Executors may not have the package installed or on
their path, so the package is registered to be pickled by value: every task
receives the code it runs together with the task itself.
"""

from __future__ import annotations

import sys

_SHIPPED = False


def ship_library() -> None:
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["hoopframe"])
    _SHIPPED = True
