"""Time-based train/test splitting and reporting of evaluation metrics."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.catalog import Table

DEFAULT_CUTOFF = date(2025, 4, 1)

_log = logging.getLogger(__name__)


class Predictions(NamedTuple):
    """Model predictions and a single-row report of holdout metrics."""

    rows: DataFrame
    report: DataFrame

    def reported_to(self, target: Table) -> DataFrame:
        """Overwrite the target table with the report, log it, and return the predictions."""
        target.overwrite(self.report)
        _log.info("%s: %s", target.name, target.read().first().asDict())
        return self.rows


def add_train_test_flags(trips: DataFrame, cutoff: date) -> DataFrame:
    """Add ``trains`` and ``held_out`` flags to cleaned trips. Both are false for undated trips."""
    day, default = F.col("dt_refe"), F.lit(False)
    return trips.withColumns(
        {
            "trains": F.coalesce(day < cutoff, default),
            "held_out": F.coalesce(day >= cutoff, default),
        }
    )
