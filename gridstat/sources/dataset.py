"""Where a data folder keeps its tables.

A data folder holds ``trips.parquet`` (the point records), ``zones.parquet``
(the named rectangles) and ``zone_weights.parquet`` (analyst weights between
zones). Each may be a single file or a folder of part files.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DataFolder:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def trips(self) -> str:
        return self.table("trips")

    @property
    def trips_glob(self) -> str:
        """A glob matching the trips table, as the streaming file source needs a folder or glob."""
        return f"{self.root.rstrip('/')}/trip[s].parquet"

    @property
    def zones(self) -> str:
        return self.table("zones")

    @property
    def zone_weights(self) -> str:
        return self.table("zone_weights")
