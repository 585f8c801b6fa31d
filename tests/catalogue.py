"""A registry of all retention queries over a snapshot folder, and a helper to run them concurrently."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib.util import find_spec

PACKAGES = "analytics cleaning identity ingest models plans quality reports scoring streaming".split()


def _discover_functions(module_name):
    functions = {}
    for module_path in filter(
        find_spec, (f"holdfast.{package}.{module_name}" for package in PACKAGES)
    ):
        module = importlib.import_module(module_path)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                functions[name] = function
    return functions


QUERIES = _discover_functions("queries")
STEPS = _discover_functions("steps")
ALL_DEFINITIONS = QUERIES | STEPS


@contextmanager
def running(request, task):
    """Yield futures of ``task(name)``, keyed by the ``name`` of each selected test that uses the requesting fixture.

    Query planning dominates runtime on small tables, so running queries concurrently is much faster.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(task, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)
