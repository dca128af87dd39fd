"""Lets Python workers import this package."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame

ROOT = str(Path(__file__).resolve().parents[2])


def importable(df: DataFrame) -> DataFrame:
    """``df``, after adding this package's folder to the workers' search path. That
    suffices where executors see the driver's folders; elsewhere the package comes
    with ``--py-files``."""
    settings = df.sparkSession.sparkContext.environment
    paths = [p for p in settings.get("PYTHONPATH", "").split(os.pathsep) if p]
    if ROOT not in paths:
        settings["PYTHONPATH"] = os.pathsep.join([*paths, ROOT])
    return df
