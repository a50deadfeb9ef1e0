"""Persistent journal of the daily job's runs, used to resume an interrupted run.

Each run has its own folder. A stage attempt writes one small JSON file when it begins and another
when it ends. The end file has an end timestamp only if the stage's output was written successfully.
If an attempt is killed, its end file is written when the next attempt starts.
"""

import json
import mmap
import time
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.evaluation import array_literal
from firmroll.operators.changes import get_latest_records
from firmroll.operators.monitoring import ATTEMPT_KEY
from firmroll.plans import stages
from firmroll.schema import ATTEMPT_SCHEMA, STAGES
from firmroll.sources import storage
from firmroll.sources.tables import file_stream_reader

_RUN_FILE = "_run.json"
_BEGIN = "begin"
_END = "end"
_GOLD_STAGE = "transformar_dados"


@dataclass(frozen=True)
class Delivery:
    """A run's input paths and ``feed`` name. Unused paths are None.

    CSV input is a folder or a table of lines. ZIP input is a folder or a table of archives.
    """

    csv_dir: str | None = None
    lines_table: str | None = None
    zip_dir: str | None = None
    archives_table: str | None = None
    feed: str = "registry"

    def __post_init__(self):
        if self.zip_dir and self.archives_table:
            raise ValueError("Archives come either from a folder or from a table.")

    def qualified(self, spark: SparkSession) -> Self:
        """Return a copy with fully qualified paths that do not depend on the working directory."""
        paths = {
            name: path for name, path in asdict(self).items() if path and name != "feed"
        }
        return replace(
            self, **{name: storage.qualified(spark, paths[name]) for name in paths}
        )


@dataclass(frozen=True)
class Outcome:
    """The record count, output shape, output path and additional counts reported by a stage."""

    registros: int
    num_partitions: int | None = None
    num_cols: int | None = None
    path: str | None = None
    counts: dict[str, int] | None = None


@dataclass(frozen=True)
class Attempt:
    """A ``schema.ATTEMPT_SCHEMA`` row, plus the other stage result fields and the output size."""

    run_id: int
    feed: str
    task: str
    try_number: int
    inicio: str
    cpu_inicio: float
    mem_inicio: int | None
    fim: str | None = None
    cpu_fim: float | None = None
    mem_fim: int | None = None
    registros: int | None = None
    num_partitions: int | None = None
    num_cols: int | None = None
    path: str | None = None
    counts: dict[str, int] | None = None
    size_bytes: int | None = None


class Run:
    """The settings and attempt history of one run in the journal ``folder``.

    A run writes its layers to a numbered ``slot`` that no published table references. A run that
    only refreshes ages reads the upstream layers from ``source_slot``.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: int):
        self.spark, self.run_id = spark, run_id
        self.folder = _run_folder(folder, run_id)
        settings = self._load(_RUN_FILE)
        self.day = date.fromisoformat(settings.pop("day"))
        self.strict: bool = settings.pop("strict")
        self.target: dict = settings.pop("target")
        self.slot: int = settings.pop("slot")
        self.source_slot: int = settings.pop("source_slot", self.slot)
        self._unpacked: str | None = settings.pop("unpacked", None)
        self.delivery = Delivery(**settings)
        # An attempt's end file sorts after its begin file and supersedes it.
        file_names = [
            name for name in storage.list_names(spark, self.folder) if name != _RUN_FILE
        ]
        latest_file_by_attempt = {name.partition("-")[0]: name for name in file_names}
        self.attempts = [
            Attempt(**self._load(name)) for name in latest_file_by_attempt.values()
        ]
        self._is_open = bool(file_names) and _BEGIN in file_names[-1]

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        folder: str,
        sources: Delivery,
        day: date,
        **settings: object,
    ) -> Self:
        """Start a new run. ``settings`` holds its ``strict`` flag and ``target`` configuration."""
        reserved_slots = set()
        for previous_run in iter_runs(spark, folder):
            previous_run._close()
            # A run interrupted while publishing may already have repointed some tables.
            if previous_run.last_attempt(STAGES[-1]):
                reserved_slots |= {previous_run.slot, previous_run.source_slot}
            if previous_run.is_published:
                break
        settings |= {
            "day": day.isoformat(),
            "slot": next(n for n in count(1) if n not in reserved_slots),
        }
        run_id = max(_list_run_ids(spark, folder), default=0) + 1
        path = storage.join(_run_folder(folder, run_id), _RUN_FILE)
        storage.create_text(
            spark, path, json.dumps(settings | asdict(sources.qualified(spark)))
        )
        return cls(spark, folder, run_id)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Run":
        """Return the most recently started run."""
        for run in iter_runs(spark, folder):
            return run
        raise FileNotFoundError(f"There is no run in {folder}.")

    @property
    def is_published(self) -> bool:
        return any(
            attempt.task == STAGES[-1] and attempt.fim for attempt in self.attempts
        )

    @property
    def tasks(self) -> tuple[str, ...]:
        """The stages this run must execute."""
        return (
            STAGES
            if self.source_slot == self.slot
            else STAGES[STAGES.index(_GOLD_STAGE) :]
        )

    @property
    def unpacked(self) -> str | None:
        """The folder the archives were extracted to, if any."""
        extract_attempt = self.last_attempt(STAGES[0])
        return extract_attempt.path if extract_attempt else self._unpacked

    def bronze_folders(self) -> list[str]:
        """Return the folders this run loads CSV files from."""
        return [folder for folder in (self.delivery.csv_dir, self.unpacked) if folder]

    def layer_path(self, output_dir: str, layer: str) -> str:
        """Return the path of ``layer`` for this run."""
        slot = self.slot if layer == stages.GOLD else self.source_slot
        return storage.join(output_dir, stages.LAYERS, str(slot), layer)

    def last_attempt(self, task: str) -> Attempt | None:
        """Return a stage's latest attempt, whether or not it finished."""
        return next(
            (attempt for attempt in reversed(self.attempts) if attempt.task == task),
            None,
        )

    def finished_stages(self, tasks: tuple[str, ...]) -> int:
        """Return the number of leading ``tasks`` that can be skipped on resume.

        A stage is skipped if its latest attempt succeeded, ran after the previous stage's latest
        attempt, and produced output that still matches the recorded size.
        """
        previous_index = -1
        for finished_count, task in enumerate(tasks):
            attempt = self.last_attempt(task)
            if (
                attempt is None
                or attempt.fim is None
                or self.attempts.index(attempt) < previous_index
            ):
                return finished_count
            if attempt.size_bytes != self._size(attempt.path):
                return finished_count
            previous_index = self.attempts.index(attempt)
        return len(tasks)

    def attempt(self, task: str, run_stage: Callable[[], Outcome]) -> None:
        """Run a stage and record its metrics. CPU and memory cover only the Python driver."""
        self._close()
        previous_attempt = self.last_attempt(task)
        try_number = previous_attempt.try_number + 1 if previous_attempt else 1
        attempt_key = (self.run_id, self.delivery.feed, task, try_number)
        attempt = Attempt(
            *attempt_key, inicio=_now(), cpu_inicio=0.0, mem_inicio=_resident_bytes()
        )
        self.attempts.append(attempt)
        self._save(_BEGIN)

        wall_start = time.perf_counter()
        cpu_start = time.process_time()
        try:
            result = run_stage()
            self.attempts[-1] = replace(
                attempt,
                fim=_now(),
                cpu_fim=100
                * (time.process_time() - cpu_start)
                / (time.perf_counter() - wall_start),
                mem_fim=_resident_bytes(),
                size_bytes=self._size(result.path),
                **asdict(result),
            )
        finally:
            self._close()

    def measurements(self) -> DataFrame:
        """Return this run's attempts with the schema of the ``stage_runs`` table."""
        attempts = array_literal(
            [*map(asdict, self.attempts)], f"array<struct<{ATTEMPT_SCHEMA}>>"
        )
        return self.spark.range(1, numPartitions=1).select(F.inline(attempts))

    def _size(self, path: str | None) -> int | None:
        return storage.size_in_bytes(self.spark, path) if path else None

    def _load(self, name: str) -> dict:
        return json.loads(
            storage.read_text(self.spark, storage.join(self.folder, name))
        )

    def _close(self) -> None:
        if self._is_open:
            self._save(_END)

    def _save(self, event: str) -> None:
        path = storage.join(self.folder, f"{len(self.attempts):06d}-{event}.json")
        storage.create_text(self.spark, path, json.dumps(asdict(self.attempts[-1])))
        self._is_open = event == _BEGIN


def iter_runs(spark: SparkSession, folder: str) -> Iterator[Run]:
    """Lazily load the runs in a journal, newest first."""
    return (
        Run(spark, folder, run_id)
        for run_id in sorted(_list_run_ids(spark, folder), reverse=True)
    )


def read_attempt_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the attempt metrics of all runs in a journal, for use by ``operators.monitoring``."""
    entries_df = spark.read.schema(ATTEMPT_SCHEMA).json(storage.join(folder, "*"))
    return get_latest_records(entries_df, ATTEMPT_KEY, ["fim"])


def stream_attempt_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a journal's attempt metrics, emitting each attempt once it has ended."""
    return file_stream_reader(spark, ATTEMPT_SCHEMA).json(
        storage.join(folder, "*", f"*-{_END}.json")
    )


def _list_run_ids(spark: SparkSession, folder: str) -> list[int]:
    return [int(name) for name in storage.list_names(spark, folder)]


def _run_folder(folder: str, run_id: int) -> str:
    return storage.join(folder, f"{run_id:06d}")


def _now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


def _resident_bytes() -> int | None:
    statm = Path("/proc/self/statm")
    return int(statm.read_text().split()[1]) * mmap.PAGESIZE if statm.exists() else None
