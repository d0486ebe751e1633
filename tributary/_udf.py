"""Ship this package's Python functions to Spark's Python workers by value.

Functions used in pandas UDFs, ``mapInPandas`` and ``applyInPandas`` live in modules of this
package. Registering those modules for pickling by value means workers need only the
third-party libraries (NumPy, pandas), not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
