"""URL filtering by host and path rules, for allowlists and blocklists that may have many millions of entries."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    when,
)

from strongroom.llm.digest_array import DigestArray
from strongroom.llm.frames import let, temp_column_name, stored, text_or_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlFilter:
    """Allow and block rules that match URLs by host (including all subdomains) and path prefix."""

    entries: DigestArray
    # Only host suffixes and path prefixes of these sizes can match a rule, so only those are looked up.
    label_counts: list[int]
    path_lengths: list[int]

    @classmethod
    def build(cls, rules: DataFrame, **storage_options) -> UrlFilter:
        """Index ``rules``, which has ``host``, ``path`` and ``verdict`` (allow or block). See ``DigestArray.build``.

        A null path is treated as empty and matches every URL on the host. If a rule has both verdicts, block wins.
        Rules with no host, an unknown verdict or a non-empty path without a leading slash are ignored.
        """
        host = _ascii_lower(col("host"))
        path = coalesce("path", lit(""))
        is_valid = (
            host.rlike(r"\A[^/]+\z")
            & path.rlike(r"\A(/|\z)")
            & col("verdict").isin("allow", "block")
        )
        is_blocked = bool_or(col("verdict") == "block").alias("flag")
        deduped = stored(
            rules.where(is_valid)
            .groupBy(host.alias("host"), path.alias("path"))
            .agg(is_blocked)
        )
        sizes = deduped.rows.agg(
            collect_set(F.size(_split_host_labels(col("host")))),
            collect_set(length("path")),
        ).first()
        entries = DigestArray.build(
            deduped.rows.select(concat("host", "path").alias("key"), "flag"),
            **storage_options,
        )
        deduped.release()
        return cls(entries, *map(sorted, sizes))

    def judge(self, pages: DataFrame, default: str = "allow") -> DataFrame:
        """Add the ``host`` and ``path`` parsed from ``url``, the longest matching ``rule``, and its ``verdict``.

        The host follows the first ``://``, with A-Z lowercased. If the URL is null or has no ``://``, host and path
        are empty. If no rule matches, ``rule`` is null and the verdict is ``default``. Block wins ties between rules
        of equal length. URLs may be any length. Rows are evaluated independently without a shuffle, so duplicates get
        the same verdict and empty input gives empty output. Existing columns with the same names are overwritten.
        """
        url = text_or_empty("url")
        candidates_col = temp_column_name()
        matches_col = temp_column_name()
        parsed_df = pages.withColumns(
            {
                "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
                "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            }
        )
        ranked = transform(
            matches_col,
            lambda rule: struct(length(rule.key), rule.flag, rule.alias("rule")),
        )
        best_match = array_max(ranked).rule
        verdict = (
            when(best_match.flag, "block")
            .when(~best_match.flag, "allow")
            .otherwise(default)
        )
        return (
            parsed_df.withColumn(
                candidates_col, self._possible_rules(col("host"), col("path"))
            )
            .withColumn(matches_col, self.entries.found(col(candidates_col)))
            .withColumns({"rule": best_match.key, "verdict": verdict})
            .drop(candidates_col, matches_col)
        )

    def _possible_rules(self, host: Column, path: Column) -> Column:
        def filter_sizes(sizes: list[int], max_size: Column) -> Column:
            return F.filter(
                lit(sizes).cast("array<int>"), lambda size: size <= max_size
            )

        def get_host_suffixes(labels: Column) -> Column:
            counts = filter_sizes(self.label_counts, F.size(labels))
            return transform(
                counts, lambda count: array_join(F.slice(labels, -count, count), ".")
            )

        def append_path_prefixes(domain: Column) -> Column:
            return transform(
                filter_sizes(self.path_lengths, length(path)),
                lambda n: concat(domain, left(path, n)),
            )

        return flatten(
            transform(
                let(_split_host_labels(host), get_host_suffixes), append_path_prefixes
            )
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")
