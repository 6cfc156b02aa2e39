"""Discovery of named queries and parsing of their string arguments."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from feedhouse.audits import queries as audits
from feedhouse.learning import queries as learning
from feedhouse.marts import queries as marts
from feedhouse.network import queries as network
from feedhouse.plans import queries as plans
from feedhouse.plans.gold import Lookback
from feedhouse.streaming import queries as streaming

# A query takes a SparkSession, a data directory and optional keyword arguments.
Query = Callable[..., DataFrame]

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Lookback: lambda run_time: Lookback(datetime.fromisoformat(run_time)),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the registered ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (plans, audits, marts, streaming, network, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_parameter_types(query: Query) -> dict[str, type]:
    """Return the types of a query's optional parameters, keyed by name."""
    params = inspect.signature(query).parameters.values()
    return {
        param.name: param.annotation
        for param in params
        if param.default is not param.empty
    }


def parse_arguments(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs. A ``Lookback`` is specified by its run time."""
    param_types = get_parameter_types(query)
    kwargs = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in param_types:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it has {[*param_types]}"
            )
        kwargs[name] = _PARSERS[param_types[name]](value)
    return kwargs
