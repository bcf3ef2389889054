"""Registry of report functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.plans import (
    ads,
    feeds,
    foods,
    gifts,
    images,
    matrices,
    outlets,
    prices,
    samples,
    traffic,
)

_MODULES = (
    traffic,
    ads,
    feeds,
    foods,
    gifts,
    samples,
    prices,
    outlets,
    matrices,
    images,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
