"""Date arguments and trailing-window cutoffs.

Reports never read the wall clock: the run date ``as_of`` is an argument, so
a report is a pure function of its inputs. Cutoffs are built from literals so
Catalyst folds them to constants and pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closing date of the registry snapshot the tables describe; jobs use it as
# their default run date.
REGISTRY_AS_OF = dt.date(2026, 12, 31)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return REGISTRY_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def months_back(as_of: dt.date, months: int) -> Column:
    """``as_of`` minus whole calendar months, clamped to the month's end."""
    return F.add_months(F.lit(as_of), -int(months))


def days_back(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=int(days))
