"""Threat analytics for SSH and Telnet honeypot logs, on Spark."""

import sys

from pyspark import cloudpickle

from lurelake.functions.times import Period
from lurelake.session import build_session
from lurelake.sources.store import Store

__all__ = ["Period", "Store", "build_session"]

# Pickle by value so the few NumPy functions that run in tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
