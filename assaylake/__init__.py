"""Load, validate and analyse multi-omics cohort studies on Spark."""

import sys

from pyspark import cloudpickle

from assaylake.model import Delivery, Study
from assaylake.session import build_session
from assaylake.sources.store import StudyStore

__all__ = ["Delivery", "Study", "StudyStore", "build_session"]

# Pickle the NumPy UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
