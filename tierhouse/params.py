"""Run parameters of a load: the day birth dates are judged against
(``as_of``) and the timestamp stamped on silver rows (``loaded_at``)."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class LoadParams:
    as_of: _dt.date = _dt.date(2025, 1, 1)
    loaded_at: _dt.datetime = _dt.datetime(2025, 1, 1, 0, 0, 0)

    @classmethod
    def now(cls) -> "LoadParams":
        """Parameters for a production run: today and the current time."""
        stamp = _dt.datetime.now().replace(microsecond=0)
        return cls(as_of=stamp.date(), loaded_at=stamp)


# Pinned parameters: a report computed twice from the same tables is equal.
PINNED = LoadParams()
