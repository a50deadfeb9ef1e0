"""Daily pipeline: load archives and bronze files, build each layer and publish the tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.delimited import COMMA
from firmroll.operators import monitoring
from firmroll.plans import stages
from firmroll.plans.inputs import discover_input_sources
from firmroll.plans.journal import Delivery, Outcome, Run, iter_runs
from firmroll.schema import RAW_SCHEMA, REPORT_DAY, STAGES
from firmroll.session import run_concurrently
from firmroll.sources import archives, bronze, storage
from firmroll.sources.csv_files import write_report
from firmroll.sources.databases import Catalog, Target
from firmroll.sources.layout import repartition_for_parallelism
from firmroll.sources.parquet import Written
from firmroll.sources.task_files import strip_carriage_return


class UnreadableOpenings(ValueError):
    """Raised when a strict run finds unparseable opening dates; gold is left unchanged."""


def daily_registry_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
    target: Target | None = None,
) -> DataFrame:
    """Run the daily job on bronze files and landed archives and return the published gold table."""
    job = DailyJob(spark, storage.output_path(spark, output_dir), target)
    job.run(discover_input_sources(spark, tables_dir), as_of)
    return job.target.read(spark, stages.GOLD)


class DailyJob:
    """Runs the stages in order, records each in a journal and stops at the first failure.

    Stages share state only through ``output_dir``, so a new process can resume an interrupted run.
    Layers are published to the Spark catalog unless another ``target`` is given. A ``strict`` job
    fails instead of writing gold with an unparseable opening date.

    Runs rotate between storage slots for their layers, and only the last stage switches the tables
    over. Until then readers see the last successful load, even if the current run fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        target: Target | None = None,
        strict: bool = False,
    ):
        self.spark, self.strict = spark, strict
        self.output_dir = storage.qualified(spark, output_dir)
        self.target = target or Catalog(self.path("tables"))
        self._named_target = target

    def run(self, sources: Delivery, day: date | None = None) -> Run:
        """Start a new run that loads ``sources`` and computes ages as of ``day`` (or today)."""
        return self._complete(self._begin(sources, day or date.today()))

    def resume(self) -> Run:
        """Resume the latest run from its first unfinished stage, with its original settings.

        The journal stores no credentials, so a relational target must be passed in again.
        """
        run = Run.latest(self.spark, self.path(stages.JOURNAL))
        self._take_target_of(run)
        return self._complete(run)

    def refresh(self, day: date) -> Run:
        """Start a new run that only recomputes the published load's ages as of ``day``.

        Like any new run, it supersedes an interrupted one.
        """
        for prior_run in iter_runs(self.spark, self.path(stages.JOURNAL)):
            if prior_run.is_published:
                self._take_target_of(prior_run)
                prior_settings = {
                    "source_slot": prior_run.source_slot,
                    "unpacked": prior_run.unpacked,
                }
                return self._complete(
                    self._begin(prior_run.delivery, day, **prior_settings)
                )
        raise FileNotFoundError(f"No run in {self.output_dir} has been published.")

    def superseded_folders(self) -> list[str]:
        """List layer and extraction directories not needed by the published load or a later run.

        The job overwrites old layers in rotation but deletes nothing; this is for a retention job.
        """
        layers, in_use = (stages.RAW, stages.CLEAN, stages.GOLD), set()
        for run in iter_runs(self.spark, self.path(stages.JOURNAL)):
            in_use |= {run.unpacked, *(self.layer(run, name) for name in layers)}
            if run.is_published:
                break
            in_use.add(self._unpacking_folder(run))

        def list_children(folder: str) -> list[str]:
            return [
                storage.join(folder, name)
                for name in storage.list_names(self.spark, folder)
            ]

        parents = [self.path(stages.BRONZE), *list_children(self.path(stages.LAYERS))]
        stale_paths = (
            path
            for parent in parents
            for path in list_children(parent)
            if path not in in_use
        )
        return [path for path in stale_paths if storage.is_folder(self.spark, path)]

    def extract(self, run: Run) -> Outcome:
        """Extract the archives and count the CSV files, failing if there are none."""
        sources = run.delivery
        extract_dir = None
        counts = {}
        if (archives_df := self._archives(sources)) is not None:
            extract_dir = self._unpacking_folder(run)
            counts = archives.unpack(archives_df, extract_dir).counts
        file_count = counts.get("csv_files", 0)
        if sources.csv_dir:
            file_count += bronze.Folder.listed(
                self.spark, sources.csv_dir, COMMA.suffix
            ).file_count
        if sources.lines_table:
            file_count += bronze.count_files(
                self.spark.read.parquet(sources.lines_table), COMMA.suffix
            )
        if not file_count:
            raise bronze.NoBronzeFile(f"No file ends in {COMMA.suffix}: {sources}")
        return Outcome(file_count, path=extract_dir, counts=counts)

    def load_raw(self, run: Run) -> Outcome:
        """Parse the source and extracted CSV files into the raw layer."""
        spark = self.spark
        sources = run.delivery
        line_dfs = []
        if sources.csv_dir:
            line_dfs.append(
                bronze.Folder.listed(spark, sources.csv_dir, COMMA.suffix).lines()
            )
        if run.unpacked:
            counts = run.last_attempt(STAGES[0]).counts
            folder_metadata = COMMA.suffix, counts["csv_files"], counts["csv_bytes"]
            line_dfs.append(
                bronze.Folder(spark, run.unpacked, *folder_metadata).lines()
            )
        if sources.lines_table:
            line_bytes = strip_carriage_return(F.col("line_bytes")).alias("line_bytes")
            table_df = repartition_for_parallelism(
                spark.read.parquet(sources.lines_table)
            )
            line_dfs.append(table_df.select("file_name", line_bytes))
        lines_df = reduce(DataFrame.union, line_dfs)
        return _to_stage_result(stages.write_raw(lines_df, self.layer(run, stages.RAW)))

    def clean(self, run: Run) -> Outcome:
        """Build the clean layer from the raw layer."""
        raw_df = self._text_layer(run, stages.RAW)
        return _to_stage_result(
            stages.write_clean(raw_df, self.layer(run, stages.CLEAN))
        )

    def enrich(self, run: Run) -> Outcome:
        """Build the gold layer from the clean layer."""
        clean_df = self._text_layer(run, stages.CLEAN)
        gold_path = self.layer(run, stages.GOLD)
        if not (run.strict or self.strict):
            return _to_stage_result(stages.write_gold(clean_df, gold_path, run.day))
        report_path = self.path(stages.INVALID_OPENING_DATES)
        validation = stages.write_gold_strictly(
            clean_df, gold_path, report_path, run.day
        )
        if not validation.passed:
            raise UnreadableOpenings(
                f"The offending values are listed in {report_path}."
            )
        return _to_stage_result(validation.gold)

    def report(self, run: Run) -> Outcome:
        """Write the profile, summary and state counts concurrently."""
        gold_df = self.spark.read.parquet(self.layer(run, stages.GOLD))
        write_tasks = [
            partial(stages.write_profile, gold_df, self.path(stages.PROFILE)),
            partial(stages.write_summary, gold_df, self.path(stages.SUMMARY)),
            partial(stages.write_state_counts, gold_df, self.path(stages.STATE_COUNTS)),
        ]
        profile = run_concurrently(self.spark, write_tasks)[0]
        return Outcome(profile.counts["profiled_rows"], path=profile.path)

    def publish(self, run: Run) -> Outcome:
        """Publish the four tables. The bronze table reuses the raw layer to avoid reparsing."""
        paths = {
            name: self.layer(run, name)
            for name in (stages.RAW, stages.CLEAN, stages.GOLD)
        }
        self.target.publish_stored(
            self.spark, {stages.BRONZE: paths[stages.RAW], **paths}
        )
        return Outcome(self.target.row_count(self.spark, stages.GOLD))

    def path(self, *names: str) -> str:
        """Return a path under this job's output directory."""
        return storage.join(self.output_dir, *names)

    def layer(self, run: Run, name: str) -> str:
        """Return the path of a run's raw, clean or gold layer."""
        return run.layer_path(self.output_dir, name)

    def _begin(self, sources: Delivery, day: date, **settings: object) -> Run:
        settings |= {
            "strict": self.strict,
            "target": self.target.description(self.spark),
        }
        return Run.begin(
            self.spark, self.path(stages.JOURNAL), sources, day, **settings
        )

    def _take_target_of(self, run: Run) -> None:
        kind = run.target["kind"]
        if self._named_target is None and kind == Catalog.__name__:
            self.target = Catalog(**run.target["settings"])
        if self.target.description(self.spark)["kind"] != kind:
            raise ValueError(f"Run {run.run_id} has a {kind} target; name that again.")

    def _unpacking_folder(self, run: Run) -> str:
        """Return an extraction directory unique to this attempt, so old files are not reloaded."""
        return self.path(stages.BRONZE, f"{run.run_id:06d}-{len(run.attempts)}")

    def _text_layer(self, run: Run, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(self.layer(run, name))

    def _archives(self, sources: Delivery) -> DataFrame | None:
        if sources.zip_dir:
            return archives.list_archives(self.spark, sources.zip_dir)
        if sources.archives_table:
            return self.spark.read.parquet(sources.archives_table)
        return None

    def _complete(self, run: Run) -> Run:
        stage_fns = (
            self.extract,
            self.load_raw,
            self.clean,
            self.enrich,
            self.report,
            self.publish,
        )
        try:
            for task in run.tasks[run.finished_stages(run.tasks) :]:
                run.attempt(task, partial(stage_fns[STAGES.index(task)], run))
        finally:
            run_log_df = monitoring.build_run_log(run.measurements())
            write_report(run_log_df, self.path(stages.RUN_LOG), "stage_no")
        return run


def _to_stage_result(result: Written) -> Outcome:
    column_count = len(result.rows.columns)
    return Outcome(
        result.row_count, result.partitions, column_count, result.path, result.counts
    )
