"""Change data capture over the base extract: latest versions, diffs and history.

An update is a full record with an ``update_id`` and an ``extracted_at`` timestamp. Results are
unaffected by duplicate or out-of-order delivery.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.dates import month_start
from firmroll.functions.measures import count_rows, is_active, total
from firmroll.functions.text import all_not_null, concat_matching_names
from firmroll.operators.layers import filter_valid_rows
from firmroll.operators.sieve import bloom_filter_candidates
from firmroll.operators.skew import HotKeys, per_key, salted_join
from firmroll.operators.windows import Windows
from firmroll.schema import (
    COLUMNS,
    IDENTIFIER,
    REQUIRED_COLUMNS,
    STATUS,
    VERSION_COLUMNS,
)
from firmroll.sources.storage import materialize


def is_valid_update() -> Column:
    """Check that an update's identifier and the columns required by cleaning are non-null."""
    return all_not_null(dict.fromkeys((*IDENTIFIER, *REQUIRED_COLUMNS)))


def filter_valid_updates(rows: DataFrame) -> DataFrame:
    """Keep valid updates, or base rows that can be updated. Duplicates are not removed."""
    return rows.filter(is_valid_update())


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str] = IDENTIFIER,
    version_columns: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_columns``.

    Spark applies the window group limit before and after the shuffle, so each task shuffles at
    most one row per key, regardless of how many versions the key has.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in version_columns)
    )
    ranked = rows.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def changed_fields(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """List, per updated identifier, the columns whose latest value matches none of its base rows.

    The base is first semi-joined to the updated identifiers. When those are small enough to
    broadcast, as with a daily batch, the remaining base rows are not shuffled.
    """
    updates = filter_valid_updates(updates)
    base = filter_valid_updates(raw)
    versions = (
        updates.select(*IDENTIFIER, *VERSION_COLUMNS)
        .distinct()
        .groupBy(*IDENTIFIER)
        .agg(
            F.max(F.struct(*VERSION_COLUMNS)).alias("latest"),
            count_rows().alias("versions"),
        )
    )
    versions = materialize(versions, "versions")

    value_columns = [name for name in COLUMNS if name not in IDENTIFIER]
    hot_keys = HotKeys(base, IDENTIFIER)
    matched_base = hot_keys.join(base, versions.select(*IDENTIFIER), "left_semi")
    joined = hot_keys.join(
        matched_base,
        get_latest_records(updates).select(
            *IDENTIFIER, F.struct(*value_columns).alias("new")
        ),
    )
    change_flags = {
        name: F.expr(f"NOT bool_or({name} <=> new.{name})") for name in value_columns
    }
    differences = joined.groupBy(*IDENTIFIER).agg(
        concat_matching_names(change_flags).alias("changed_columns")
    )

    changed_columns = F.col("changed_columns")
    change_type = (
        F.when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return versions.join(differences, list(IDENTIFIER), "left").select(
        *IDENTIFIER,
        "latest.update_id",
        change_type.alias("change_type"),
        F.coalesce(changed_columns, F.lit("")).alias("changed_columns"),
        "versions",
    )


def diff_extracts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the records found in only one of the two extracts, with their ``change`` type.

    A record only in ``later`` is ``added``, or ``changed`` if its identifier is in ``earlier``.
    Likewise, a record only in ``earlier`` is ``removed`` or ``superseded``.

    Records are compared by identifier and SHA-256 digest. Only those that differ are fetched in
    full, which avoids shuffling all thirty columns of unchanged records.
    """
    tagged_extracts = (
        filter_valid_updates(extract).select(
            *COLUMNS, F.lit(is_later).alias("is_later")
        )
        for extract, is_later in ((earlier, False), (later, True))
    )
    combined = DataFrame.union(*tagged_extracts)
    key = F.struct(*IDENTIFIER)
    # JSON distinguishes nulls from empty strings and keeps field boundaries unambiguous.
    digest = F.unhex(F.sha2(F.to_json(F.array(*COLUMNS)), 256)).alias("digest")
    digests = combined.select(*IDENTIFIER, digest, "is_later")
    differences = materialize(
        per_key(digests, IDENTIFIER, _find_unmatched_records), "differences"
    )
    candidates = (
        bloom_filter_candidates(combined, key, differences.select(key))
        .select(*COLUMNS)
        .distinct()
    )
    changed_records = candidates.select("*", digest).join(
        differences.select("digest", "change"), "digest"
    )
    return changed_records.select("change", *COLUMNS)


def status_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each establishment's status history as numbered validity periods (SCD Type 2).

    The first period has a null ``valid_from`` and the last a null ``valid_to``. The base extract
    is the first version; conflicting base rows resolve to the maximum status.
    """
    return per_key(
        _build_version_history(raw, updates, STATUS),
        IDENTIFIER,
        _build_validity_periods,
    )


def count_transitions(raw: DataFrame, updates: DataFrame, column: str) -> DataFrame:
    """Count the monthly ``changes`` of ``column`` from each ``old_value`` to each ``new_value``.

    An establishment's first version is not a change. Conflicting base rows resolve to the maximum.
    """

    def find_transitions(rows: DataFrame, windows: Windows) -> DataFrame:
        return _filter_changed_versions(rows, windows, column).filter(
            F.col("before").isNotNull()
        )

    return (
        per_key(
            _build_version_history(raw, updates, column), IDENTIFIER, find_transitions
        )
        .groupBy(
            month_start("extracted_at").alias("month_start"),
            F.col(f"before.{column}").alias("old_value"),
            F.col(column).alias("new_value"),
        )
        .agg(count_rows().alias("changes"))
    )


def get_registry_as_of(raw: DataFrame, updates: DataFrame, day: date) -> DataFrame:
    """Return a raw snapshot as of the end of ``day``, with ``update_id`` set on updated rows."""
    effective_updates = filter_valid_updates(updates).filter(
        F.to_date("extracted_at") <= F.lit(day)
    )
    updated_keys = materialize(
        effective_updates.select(*IDENTIFIER).distinct(), "replaced"
    )
    unchanged = salted_join(raw, updated_keys, IDENTIFIER, "left_anti")
    latest = get_latest_records(effective_updates).select(*COLUMNS, "update_id")
    return latest.unionByName(unchanged, allowMissingColumns=True)


def month_end_counts(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Count establishments by state and status as of the end of each month that has updates.

    Each version is valid from its own month until that of the next version. These intervals are
    aggregated before being exploded by month, which avoids rebuilding a snapshot for every month.
    """
    updates = filter_valid_updates(updates).withColumn(
        "since", F.last_day(F.to_date("extracted_at"))
    )
    first_updates = updates.groupBy(*IDENTIFIER).agg(F.min("since").alias("until"))
    base = filter_valid_rows(raw).select(*IDENTIFIER, "uf", STATUS)
    base_intervals = salted_join(base, first_updates, IDENTIFIER, "left")
    # This window runs after deduplicating to one version per identifier and month.
    next_version_month = F.lead("since").over(
        Window.partitionBy(*IDENTIFIER).orderBy("since")
    )
    update_intervals = get_latest_records(updates, [*IDENTIFIER, "since"]).withColumn(
        "until", next_version_month
    )
    interval_counts = (
        update_intervals.unionByName(base_intervals, allowMissingColumns=True)
        .groupBy("uf", is_active().alias("is_active"), "since", "until")
        .agg(count_rows().alias("rows"))
    )

    months = updates.select("since").distinct().agg(F.collect_list("since")).scalar()
    month_end = F.col("month_end")
    row_count = F.col("rows")
    has_started = F.col("since").isNull() | (F.col("since") <= month_end)
    has_ended = F.col("until").isNotNull() & (F.col("until") <= month_end)
    return (
        interval_counts.withColumn("months", months)
        .withColumn("month_end", F.explode("months"))
        .filter(has_started & ~has_ended)
        .groupBy("month_end", "uf")
        .agg(
            total(row_count).alias("establishments"),
            total(F.when(F.col("is_active"), row_count)).alias("active"),
            total(F.when(~F.col("is_active"), row_count)).alias("inactive"),
            total(F.when(F.col("is_active").isNull(), row_count)).alias(
                "unknown_status"
            ),
        )
    )


def _find_unmatched_records(rows: DataFrame, windows: Windows) -> DataFrame:
    is_later = F.col("is_later")
    is_earlier = F.col("is_earlier")
    records = rows.groupBy(*IDENTIFIER, "digest").agg(
        F.bool_or(is_later).alias("is_later"), F.bool_or(~is_later).alias("is_earlier")
    )
    presence_flags = {
        "was_known": F.bool_or(is_earlier),
        "is_known": F.bool_or(is_later),
    }
    change_type = (
        F.when(~F.col("was_known"), "added")
        .when(~F.col("is_known"), "removed")
        .when(is_later, "changed")
        .otherwise("superseded")
    )
    flagged = windows.in_groups(records, [], F.lit(True), **presence_flags)
    return flagged.filter(is_later != is_earlier).select(
        *IDENTIFIER, "digest", change_type.alias("change")
    )


def _build_version_history(
    raw: DataFrame, updates: DataFrame, column: str
) -> DataFrame:
    """Union a column's base and update values. Base rows have a null version, which sorts first."""
    base_values = filter_valid_updates(raw).select(*IDENTIFIER, column)
    update_values = filter_valid_updates(updates).select(
        *IDENTIFIER, *VERSION_COLUMNS, column
    )
    return update_values.unionByName(base_values, allowMissingColumns=True)


def _filter_changed_versions(
    timeline: DataFrame, windows: Windows, column: str
) -> DataFrame:
    """Keep first versions and those that change ``column``, with the prior value in ``before``."""
    versions = timeline.groupBy(*IDENTIFIER, *VERSION_COLUMNS).agg(
        F.max(column).alias(column)
    )
    # Wrap in a struct to distinguish a null value from a missing previous version.
    value = F.struct(column)
    with_previous = windows.look_back(
        versions,
        VERSION_COLUMNS,
        1,
        lambda window: {"before": F.lag(value).over(window)},
    )
    return with_previous.filter(~value.eqNullSafe(F.col("before")))


def _build_validity_periods(timeline: DataFrame, windows: Windows) -> DataFrame:
    period_starts = _filter_changed_versions(timeline, windows, STATUS).drop("before")
    numbered = windows.running_sum(period_starts, VERSION_COLUMNS, F.lit(1))
    periods = windows.look_back(
        numbered,
        [F.desc("running")],
        1,
        lambda window: {"valid_to": F.lag("extracted_at").over(window)},
    )
    return periods.select(
        *IDENTIFIER,
        F.col("running").cast("int").alias("period_no"),
        STATUS,
        F.col("extracted_at").alias("valid_from"),
        "valid_to",
    )
