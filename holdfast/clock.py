"""Timezone-naive UTC timestamps that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")
