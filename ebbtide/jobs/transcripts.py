"""Export the run log as text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbtide.operators.run_reports import get_latest_run_id
from ebbtide.operators.run_timeline import build_transcript

LATEST = "latest"


def export_run_log(
    log_df: DataFrame, output_dir: str, run_id: str | None = None
) -> None:
    """Write all runs, one run, or the ``LATEST`` finished run to a new directory of UTF-8 files.

    In filename order, the output contains each run's header followed by its log lines.
    """
    if run_id == LATEST:
        run_id = get_latest_run_id(log_df, "finished")
        if run_id is None:
            raise LookupError("the log holds no run")
    build_transcript(log_df, run_id).write.text(output_dir)
