"""Quarantine malformed input so that a job can continue without silent data loss."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from linkloom.errors import RejectedInputError
from linkloom.sources.folders import move_to_backup, write_table
from linkloom.sources.scratch import measure, run_with_metrics

QUARANTINE = "quarantine"

log = logging.getLogger(__name__)


def quarantine(
    df: DataFrame,
    is_rejected: Column,
    output_dir: str,
    description: str,
    strict: bool = False,
) -> int:
    """Write rejected rows to ``<output_dir>/quarantine`` and return the valid row count, computed in the same pass.

    In strict mode, any rejected row fails the job after the quarantine table has been written.
    """
    path = f"{output_dir}/{QUARANTINE}"
    move_to_backup(df.sparkSession, path)
    count_exprs = {"rejected": count_if(is_rejected), "all": count("*")}
    counts = run_with_metrics(
        df,
        count_exprs,
        lambda observed_df: write_table(observed_df.where(is_rejected), path),
    ) or measure(df, count_exprs)
    rejected_count = counts["rejected"]
    if rejected_count and strict:
        raise RejectedInputError(f"found {rejected_count} {description}; see {path}")
    if rejected_count:
        log.info("set %d %s aside in %s", rejected_count, description, path)
    return counts["all"] - rejected_count
