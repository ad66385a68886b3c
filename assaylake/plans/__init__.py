"""Named jobs. Each takes a SparkSession and an input folder, and returns one DataFrame.

The folder is either a study store or a directory with one ``<table>.parquet`` per table. Jobs never
modify it: load and merge jobs act as dry runs, writing to a scratch study in the shared folder and
returning results read back from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake.plans import analyses, audits, loads, questions, stages

Job = Callable[[SparkSession, str], DataFrame]
