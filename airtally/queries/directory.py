"""Registry of all predefined queries by name, used by the CLI."""

import inspect

from airtally.queries import (
    audits,
    choices,
    estimates,
    loading,
    releases,
    reports,
    selections,
    territories,
    trends,
    updates,
)

_MODULES = (
    audits,
    choices,
    estimates,
    loading,
    releases,
    reports,
    selections,
    territories,
    trends,
    updates,
)

QUERY_REGISTRY = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module
    and "sf_dir" in inspect.signature(function).parameters
}
