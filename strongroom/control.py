"""Names of a vault's control columns, which hold load metadata rather than payload."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class ControlColumns:
    """Control column names. Pass a custom instance for a vault with different naming conventions.

    The loaders need only the first four. Jobs that read history also order versions by ``load_time``,
    then ``record_id``, then ``store_time`` if the vault has it, because record IDs may repeat across
    batches. Rows with the same key and the same values in all ordering columns are duplicates.
    """

    system: str = "ai_src_system"
    checksum: str = "ah_checksum"
    flag: str = "ai_current_flag"
    sub_sequence: str = "ax_sub_sequence"
    load_time: str = "load_ts"
    record_id: str = "record_id"
    store_time: str | None = None

    @property
    def version_order(self) -> list[str]:
        return [
            self.load_time,
            self.record_id,
            *([self.store_time] if self.store_time else []),
        ]

    @property
    def register_partitioning(self) -> list[str]:
        """Partition columns for hubs and links: the source system, so a load scans only its own partition."""
        return [self.system]

    @property
    def satellite_partitioning(self) -> list[str]:
        """Partition columns for satellites: current flag, so loads skip history, and month, as old keys rarely change."""
        return [self.flag, self.load_time]

    @property
    def is_current(self) -> Column:
        """True where the flag is exactly 1. Never null, so its negation keeps rows with a null flag."""
        return col(self.flag).eqNullSafe(1)


CONTROL = ControlColumns()
