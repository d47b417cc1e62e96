"""Row stamping for loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_stamp(df: DataFrame, job: str, as_of: dt.datetime | None = None, with_id: bool = False) -> DataFrame:
    """Add job name, ``yyyyMM`` period and load time (``as_of``, or now) to every row.

    A per-run id (``with_id``) is a fresh UUID per run, so leave it off where
    results must be repeatable.
    """
    loaded = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    out = df.withColumns({"job_name": F.lit(job), "period": F.date_format(loaded, "yyyyMM"), "loaded_at": loaded})
    return out.withColumn("run_id", F.lit(uuid.uuid4().hex)) if with_id else out
