"""Serialization support for running Python helpers on executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value instead of by reference, so they ship with the tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
