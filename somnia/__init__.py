"""somnia: sleep-study feature extraction and cardiovascular-disease classification on Spark.

EDF polysomnography files become per-channel log power spectra, the spectra are
joined to subject outcomes, and a cross-validated L2 logistic regression is
trained and evaluated, every step a DataFrame job.

Functions that run Python inside Spark tasks are shipped to the executors by
value, so the package needs no installation on the cluster.
"""

from __future__ import annotations

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
