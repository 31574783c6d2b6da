"""Orchestrate loads from specification files.

Loads are independent, so they run in parallel and one failure does not stop the rest.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from strongroom.control import CONTROL, ControlColumns
from strongroom.errors import AmbiguousBatchError, FlowError
from strongroom.operators.alignment import ColumnMatchMode
from strongroom.plans.loads import LoadCounts, run_load_spec
from strongroom.plans.specs import SPEC_COLUMNS, LoadSpec, TableType, read_specs
from strongroom.plans.validation import find_spec_errors, get_spec_error
from strongroom.session import PARALLEL_JOBS, run_in_parallel
from strongroom.sources.files import Folder, escape_path_name
from strongroom.sources.literals import create_literal_df
from strongroom.sources.warehouse import Sources, Targets

log = logging.getLogger(__name__)

Outcome = Literal["loaded", "invalid", "refused", "failed"]
SpecFilter = Callable[[LoadSpec], bool]
SpecCheck = Callable[[LoadSpec], str | None]


@dataclass(frozen=True)
class LoadResult:
    """The result of one load. If it was invalid or failed, ``counts`` is ``None`` and ``detail`` gives the reason."""

    spec: LoadSpec
    outcome: Outcome
    counts: LoadCounts | None = None
    detail: str | None = None

    def __str__(self) -> str:
        return f"{self.spec.spec_id} {self.spec.tgt_datastore_nm}: {self.outcome}, {self.detail or self.counts}"


@dataclass(frozen=True)
class FlowReport:
    """The results of a run, in ``spec_id`` order."""

    results: Sequence[LoadResult]

    @property
    def attempted(self) -> list[LoadSpec]:
        """The specs that passed validation."""
        return [result.spec for result in self.results if result.outcome != "invalid"]

    def check(self, tolerate: Sequence[Outcome] = ()) -> FlowReport:
        """Raise a single ``FlowError`` listing any unsuccessful loads whose outcome is not in ``tolerate``."""
        failures = [
            str(result)
            for result in self.results
            if result.outcome not in ("loaded", *tolerate)
        ]
        if failures:
            raise FlowError(
                f"{len(failures)} of {len(self.results)} loads did not go through:\n"
                + "\n".join(failures)
            )
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per load, with its outcome and its inserted, closed and modified row counts."""
        records = [
            {
                "spec_id": result.spec.spec_id,
                "tgt_datastore_nm": result.spec.tgt_datastore_nm,
                "outcome": result.outcome,
                **{
                    name: getattr(result.counts, name, None)
                    for name in ("inserted", "closed", "modified")
                },
            }
            for result in self.results
        ]
        schema = "spec_id long, tgt_datastore_nm string, outcome string, inserted long, closed long, modified long"
        return create_literal_df(spark, records, schema)


class RunJournal:
    """A persistent log of a run's completed loads. Rerunning with the same ``run_id`` resumes the run.

    A run can be interrupted after a load commits but before it is logged here. The retry is still idempotent,
    because the load ID is stored in the target's commit and the target detects the duplicate.
    """

    def __init__(self, root: Folder, run_id: str):
        self.run_id = run_id
        self.folder = root / "_runs" / escape_path_name(run_id)

    def load_id(self, spec: LoadSpec, queue_index: int = 0) -> str:
        """Derive a deterministic load ID from the spec's contents and its index in the target's load queue.

        The ID does not use the spec's position in a file, so a run can span several commands and be resumed
        with its files in a different order.
        """
        payload = json.dumps(
            [queue_index, *[getattr(spec, name) for name in SPEC_COLUMNS]]
        )
        return f"{escape_path_name(self.run_id)}-{hashlib.sha256(payload.encode()).hexdigest()[:16]}"

    def result_of(self, spec: LoadSpec, load_id: str) -> LoadResult | None:
        """Return the recorded result of a completed load, or ``None`` if there is none."""
        if not (self.folder / f"{load_id}.json").exists():
            return None
        entry = json.loads(self.folder.read_text(f"{load_id}.json"))
        return LoadResult(
            spec, entry["outcome"], LoadCounts(**entry["counts"]), entry["detail"]
        )

    def record(self, result: LoadResult, load_id: str) -> None:
        self.folder.create_text(f"{load_id}.json", json.dumps(asdict(result)))


@dataclass(frozen=True)
class Flow:
    """Runs loads from ``sources`` into ``targets``. With a ``journal``, an interrupted run can be resumed."""

    spark: SparkSession
    sources: Sources
    targets: Targets
    journal: RunJournal | None = None
    by: ColumnMatchMode = "name"
    control: ControlColumns = CONTROL
    parallel_loads: int = PARALLEL_JOBS
    own_system_only: bool = False

    def validate(self, spec_files: Sequence[str]) -> dict[LoadSpec, str | None]:
        """Map each spec in the files to its validation error, or ``None`` if valid. No table is modified."""
        return find_spec_errors(
            read_specs(self.spark, spec_files),
            self.sources,
            self.targets,
            self.by,
            self.control,
        )

    def run(
        self, spec_files: Sequence[str], only: SpecFilter = lambda spec: True
    ) -> FlowReport:
        """Validate the files together, then run the valid specs that match the ``only`` filter."""
        return self._run(
            {
                spec: error
                for spec, error in self.validate(spec_files).items()
                if only(spec)
            }
        )

    def run_as_hubs(
        self, spec_files: Sequence[str], validator: SpecCheck | None = None
    ) -> FlowReport:
        """Run every spec as a hub load, regardless of its type. Specs that target the same hub run sequentially.

        ``validator`` overrides the default per-spec validation.
        """
        validator = validator or (
            lambda spec: get_spec_error(
                spec, self.sources, self.targets, self.by, self.control
            )
        )
        specs = [
            replace(
                spec,
                table_type=TableType.HUB.value,
                project=spec.project or self.spark.catalog.currentCatalog(),
            )
            for spec in read_specs(self.spark, spec_files)
        ]
        return self._run({spec: validator(spec) for spec in specs})

    def run_per_system(self, spec_files: Sequence[str]) -> FlowReport:
        """Run every valid hub and link spec once per source system, loading only that system's rows."""
        valid_specs = [
            spec
            for spec, error in self.validate(spec_files).items()
            if not (error or spec.rule.is_versioned)
        ]

        def split_by_system(spec: LoadSpec) -> list[LoadSpec]:
            systems = (
                self.sources.read(*spec.source)
                .agg(collect_set(self.control.system))
                .first()[0]
            )
            return [
                replace(spec, tgt_partition_id=system) for system in sorted(systems)
            ]

        system_specs = [
            spec
            for specs in run_in_parallel(self.spark, split_by_system, valid_specs)
            for spec in specs
        ]
        return replace(self, own_system_only=True)._run(dict.fromkeys(system_specs))

    def _run(self, errors_by_spec: Mapping[LoadSpec, str | None]) -> FlowReport:
        results = [
            LoadResult(spec, "invalid", detail=error)
            for spec, error in errors_by_spec.items()
            if error
        ]
        specs_by_target = defaultdict(list)
        for spec, error in errors_by_spec.items():
            if error:
                log.warning(
                    "entry %s for %s is invalid: %s",
                    spec.spec_id,
                    spec.tgt_datastore_nm,
                    error,
                )
            else:
                specs_by_target[spec.tgt_dataset_nm, spec.tgt_datastore_nm].append(spec)

        queues = sorted(
            specs_by_target.values(),
            key=lambda queue: list(TableType).index(queue[0].rule),
        )
        for queue_results in run_in_parallel(
            self.spark, self._work_off, queues, self.parallel_loads
        ):
            results += queue_results
        return FlowReport(sorted(results, key=lambda result: result.spec.spec_id))

    def _work_off(self, queue: Sequence[LoadSpec]) -> list[LoadResult]:
        if self.journal is None:
            return [self._attempt(spec, None) for spec in queue]
        return [
            self._resume(spec, self.journal.load_id(spec, queue_index))
            for queue_index, spec in enumerate(queue)
        ]

    def _resume(self, spec: LoadSpec, load_id: str) -> LoadResult:
        """Run a load unless it already completed. Failed or refused loads made no changes and are retried."""
        result = self.journal.result_of(spec, load_id)
        if result is None:
            result = self._attempt(spec, load_id)
            if result.outcome == "loaded":
                self.journal.record(result, load_id)
        return result

    def _attempt(self, spec: LoadSpec, load_id: str | None) -> LoadResult:
        try:
            counts = run_load_spec(
                spec,
                self.sources,
                self.targets,
                self.by,
                self.control,
                load_id,
                self.own_system_only,
            )
        except AmbiguousBatchError as error:
            log.warning("%s was refused: %s", spec.tgt_datastore_nm, error)
            return LoadResult(spec, "refused", LoadCounts(), str(error))
        except Exception as error:
            log.exception("%s failed", spec.tgt_datastore_nm)
            return LoadResult(
                spec,
                "failed",
                detail=f"{type(error).__name__}: {error}".splitlines()[0],
            )
        return LoadResult(spec, "loaded", counts)
