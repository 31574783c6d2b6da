"""Recommend how to group attributes into satellites."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    col,
    count_distinct,
    from_json,
    lit,
    octet_length,
    posexplode,
    zeroifnull,
)

from strongroom.operators.history import count_change_patterns
from strongroom.sources.scratch import materialize

# Storage per version, excluding the payload: hash key, checksum, record id, load time and flag.
ROW_OVERHEAD_BYTES = 32 + 32 + 8 + 8 + 4


@dataclass(frozen=True)
class ChangeProfile:
    """Storage cost model for attribute groupings, using exact counts summed in Spark from stored ``patterns``."""

    keys: int
    widths: Mapping[str, float]
    patterns: DataFrame
    _changes: dict[frozenset[str], int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order_by: Sequence[str], attributes: Sequence[str]
    ) -> ChangeProfile:
        """Profile a log of full row images for how often attributes change together and their average byte widths."""
        width_aggs = [
            avg(zeroifnull(octet_length(col(name).cast("string"))))
            for name in attributes
        ]
        key_count, *avg_widths = (
            df.dropna(subset=key).agg(count_distinct(key), *width_aggs).first()
        )
        patterns_df = materialize(
            count_change_patterns(df, [key], order_by, attributes)
        )
        return cls(
            key_count,
            {name: width or 0.0 for name, width in zip(attributes, avg_widths)},
            patterns_df,
        )

    def count_changes(self, groups: Iterable[frozenset[str]]) -> None:
        """Compute and cache change counts for multiple groups in a single pass over the patterns."""
        uncached = list(set(groups).difference(self._changes))
        if not uncached:
            return
        groups_array = from_json(
            lit(json.dumps(list(map(sorted, uncached)))), "array<array<string>>"
        )
        exploded_df = self.patterns.select(
            "*", posexplode(groups_array).alias("number", "group")
        )
        counts = dict(
            exploded_df.where(arrays_overlap("changed", "group"))
            .groupBy("number")
            .sum("transitions")
            .collect()
        )
        self._changes.update(
            {group: counts.get(i, 0) for i, group in enumerate(uncached)}
        )

    def changes(self, group: frozenset[str]) -> int:
        self.count_changes([group])
        return self._changes[group]

    def versions(self, group: frozenset[str]) -> int:
        """Return the group's satellite row count: one per key plus one per change to any of its attributes."""
        return self.keys + self.changes(group)

    def stored_bytes(self, group: frozenset[str]) -> float:
        return self.versions(group) * (
            ROW_OVERHEAD_BYTES + sum(self.widths[name] for name in sorted(group))
        )

    def best_groups(self) -> list[frozenset[str]]:
        """Start with one satellite per attribute and greedily merge pairs until no merge reduces storage.

        Attributes that change together or rarely change are grouped. An attribute that often changes
        independently stays separate, since each of its versions would duplicate the other attributes.
        """

        def bytes_saved(pair: tuple[frozenset[str], frozenset[str]]) -> float:
            return sum(map(self.stored_bytes, pair)) - self.stored_bytes(
                pair[0] | pair[1]
            )

        groups = [frozenset([name]) for name in self.widths]
        while len(groups) > 1:
            self.count_changes(
                [*groups, *(left | right for left, right in combinations(groups, 2))]
            )
            if (
                bytes_saved(best_pair := max(combinations(groups, 2), key=bytes_saved))
                <= 0
            ):
                break
            groups = [group for group in groups if group not in best_pair] + [
                best_pair[0] | best_pair[1]
            ]
        return sorted(groups, key=lambda group: (-self.versions(group), sorted(group)))
