"""Resumable daily pipeline for one hospital: back up, restore, report and publish."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardledger.plans.runlog import logged_run
from wardledger.reports.bundle import write_report_bundle
from wardledger.settings import ReportSettings
from wardledger.sources.datasets import Dataset, WriteOptions, find_dataset
from wardledger.sources.files import join_path, read_record, write_record
from wardledger.sources.publishing import replicate
from wardledger.sources.snapshots import rotate_snapshot, slot_folder
from wardledger.sources.staging import replace_staging
from wardledger.sources.tables import BillingTables, conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyLocations:
    """Storage locations for the daily pipeline.

    Attributes:
        backups: Directory for the seven weekday backup slots.
        work: Directory for staging tables, daily reports and run checkpoints.
        published: Parent directory of the published reports; read it with `get_latest_dataset`.
        database: Database name for querying the staging tables.
        backup_replica: Optional replica location for the weekday backup slots.
    """

    backups: str
    work: str
    published: str
    database: str = "billing_work"
    backup_replica: str | None = None


def run_daily_chain(
    source_tables: Mapping[str, DataFrame],
    locations: DailyLocations,
    settings: ReportSettings,
    file_format: str = "parquet",
    report_options: WriteOptions = WriteOptions(),
    collation: str | None = None,
) -> Dataset:
    """Back up ``source_tables``, restore the backup to staging, then build and publish the report.

    Each completed stage is checkpointed, so a rerun with the same settings resumes where it stopped.
    Each day's report is published to its own directory, so the previous report stays readable until
    the new one is complete. ``collation`` only affects how the report groups text; the backup
    preserves the original values.
    """
    as_of = settings.as_of
    run_name = f"{as_of:%Y-%m-%dT%H%M%S}"
    staging_dir = join_path(locations.work, "staging")
    report_dir = join_path(locations.work, "reports", run_name)
    checkpoint_path = join_path(locations.work, "runs", f"{run_name}.json")
    stages = _StageCheckpoints(
        checkpoint_path, settings, locations, file_format, collation
    )

    with logged_run(log, f"daily run of {as_of}"):
        backup = stages.run(
            "backup", lambda: rotate_snapshot(source_tables, locations.backups, as_of)
        )
        if locations.backup_replica:
            stages.run(
                "replicate",
                lambda: replicate(backup, slot_folder(locations.backup_replica, as_of)),
            )
        staging = stages.run(
            "restore",
            lambda: replace_staging(
                backup.tables(), staging_dir, locations.database, backup.properties
            ),
        )
        tables = BillingTables(
            lambda name: conform_to_schema(staging.table(name), name),
            collation=collation,
        )
        report = stages.run(
            "report",
            lambda: write_report_bundle(
                tables, settings, report_dir, file_format, control=report_options
            ),
        )
        return stages.run(
            "publish",
            lambda: replicate(report, join_path(locations.published, run_name)),
        )


class _StageCheckpoints:
    """Tracks a run's completed stages and their output paths."""

    def __init__(self, path: str, settings: ReportSettings, *options: object):
        self._spark = SparkSession.active()
        self._path = path
        self._as_of = settings.as_of
        self._parameters = repr((settings, *options))
        checkpoint = read_record(self._spark, path) or {}
        self._resumable = (
            checkpoint["outputs"]
            if checkpoint.get("parameters") == self._parameters
            else {}
        )
        self._outputs: dict[str, str] = {}

    def run(self, stage: str, action: Callable[[], Dataset]) -> Dataset:
        """Run a stage, or reuse its checkpointed output if that still matches this run's ``as_of``."""
        output = (
            find_dataset(self._spark, self._resumable[stage])
            if stage in self._resumable
            else None
        )
        if output is not None and output.as_of == self._as_of:
            log.info("%s of %s had already finished", stage, self._as_of)
            self._outputs[stage] = output.folder
            return output
        # Invalidate downstream checkpoints, which were built from this stage's previous output.
        self._resumable = {}
        self._save()
        output = action()
        self._outputs[stage] = output.folder
        self._save()
        return output

    def _save(self) -> None:
        state = {
            "parameters": self._parameters,
            "finished": list(self._outputs),
            "outputs": self._outputs,
        }
        write_record(self._spark, self._path, state)
