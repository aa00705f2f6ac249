"""Trend analytics for large collections of short social posts, on Spark."""

import sys

from pyspark import cloudpickle

from tagtide.operators.posts import as_posts
from tagtide.operators.stop_list import StopList
from tagtide.operators.watchlist import Watchlist
from tagtide.session import build_session

__all__ = ["StopList", "Watchlist", "as_posts", "build_session"]

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
