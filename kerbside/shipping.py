"""Serialize this package's NumPy helpers for executors that do not have the package installed."""

import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext, cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle the module's functions and classes by value so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def sent_once(context: SparkContext, function: Callable) -> Iterator[Callable]:
    """Broadcast ``function`` and yield a wrapper that calls it, to avoid pickling it per job."""
    broadcast = context.broadcast(cloudpickle.dumps(function))
    try:
        yield lambda *args, **kwargs: pickle.loads(broadcast.value)(*args, **kwargs)
    finally:
        broadcast.destroy()
