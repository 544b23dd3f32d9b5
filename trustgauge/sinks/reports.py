"""JSON Lines reports for users and alerting tools."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame

_log = logging.getLogger(__name__)


def write_report(rows: DataFrame, location: str, name: str) -> str:
    """Write `rows` to a new timestamped directory under `location/name` and return its path.

    Reports from previous runs are retained.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:6]}"
    output_dir = f"{location.rstrip('/')}/{name}/run={run_id}"
    rows.write.json(output_dir, ignoreNullFields=False)
    _log.info("wrote the %s report to %s", name.replace("_", " "), output_dir)
    return output_dir
