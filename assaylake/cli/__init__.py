"""Command-line interface: ``python -m assaylake <action> ...``."""

from __future__ import annotations

import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from assaylake.errors import StudyError
from assaylake.session import build_session
from assaylake.sources.exports import write_tsv


def _run_action(spark: SparkSession, args: Namespace) -> DataFrame | None:
    result = args.perform(spark, args)
    if result is not None and args.output is not None:
        if args.format == "tsv":
            write_tsv(result, args.output)
        else:
            result.write.parquet(args.output)
    return result
