"""Jobs and reports, grouped by data domain.

A function that takes `(spark, data_dir)` is a report over the tables stored in that directory. A function named
`start_...` starts a streaming job, given a `StreamJob` and its input streams. A report that takes `batches`
replays the stored tables through such a job, and returns the same rows regardless of the number of batches.

Each `.sql` file is a DuckDB reference query for the report of the same name; for approximate reports it computes
the exact values. The tests compare the reports against these queries, which aren't installed with the package.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions in this package, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
