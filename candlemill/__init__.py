"""Market price time series on Spark: ingestion, feature engineering, analysis and forecasting."""

import sys

from pyspark import cloudpickle

from candlemill.series import DAILY, Series
from candlemill.session import build_session

__all__ = ["DAILY", "Series", "build_session"]
__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
