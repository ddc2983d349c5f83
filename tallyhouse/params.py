"""Load parameters shared by the staging, fact and dimension jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# The warehouse's first cursor: loads start catching up from this instant.
DEFAULT_SINCE = datetime(2020, 1, 1)
# Load time used by the standard replayable run; facts and dimensions are
# stamped with it so that a rerun gives bit-identical tables.
DEFAULT_LOAD_TS = datetime(2025, 2, 1)


@dataclass(frozen=True)
class LoadParams:
    """Cursor and load time of one incremental load.

    ``since`` is an inclusive lower bound on the posting's order time (or the
    catalogue record's change time); there is no upper bound, so each load
    re-reads everything at or after the cursor and the upsert absorbs the
    overlap.  ``load_ts`` stamps ``updateDate`` of warehouse rows.
    """

    since: datetime = DEFAULT_SINCE
    load_ts: datetime = DEFAULT_LOAD_TS

    def with_since(self, since: datetime) -> "LoadParams":
        return replace(self, since=since)

    @property
    def batch_name(self) -> str:
        """A segment name that sorts by load time; reruns of a load share it."""
        return self.load_ts.strftime("%Y%m%d%H%M%S") + "-" + self.since.strftime("%Y%m%d%H%M%S")
