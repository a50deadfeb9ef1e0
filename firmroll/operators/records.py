"""Parse bronze file lines into registry records and report malformed input."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.dates import compact_date
from firmroll.functions.delimited import COMMA, CORRUPT_RECORD_COLUMN, Dialect
from firmroll.functions.evaluation import evaluate_fields_once
from firmroll.functions.measures import count_rows
from firmroll.functions.text import all_not_null, is_full_match, count_occurrences
from firmroll.schema import COLUMNS, REQUIRED_COLUMNS

# Lines are numbered per file, so a block never contains more than this many lines.
_BLOCK_LINES = 4096

# Quotes further apart than this are treated as unmatched rather than as enclosing one field.
LONGEST_FIELD_BYTES = 64 * 1024**2


def parse(
    lines_df: DataFrame, dialect: Dialect = COMMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the dialect's files into one row per record: ``keep``, raw columns and ``malformed``.

    Fields map to columns by position, and empty fields become null. Records with too few fields
    are padded and those with too many are truncated; both are flagged as ``malformed``. Supports
    streaming unless the dialect is multiline, in which case ``keep`` is also limited to
    ``file_name``.
    """
    decoded_df = _decode_lines(lines_df, dialect)
    text = F.col("text")
    if dialect.multiline:
        merged_df = _merge_multiline_records(decoded_df, dialect).filter(
            ~text.isin("", "\r")
        )
        records_df = merged_df.withColumn("text", _strip_carriage_return(text))
    else:
        records_df = decoded_df.filter(_is_record())
    prepared_df = records_df.withColumn("text", dialect.prepared(text, len(COLUMNS)))
    parsed_df = prepared_df.select(
        *keep, evaluate_fields_once(dialect.parse(text, COLUMNS))
    )
    return parsed_df.select(
        *keep, *COLUMNS, F.col(CORRUPT_RECORD_COLUMN).isNotNull().alias("malformed")
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return CSV lines with the wrong field count, unchanged, with their file and line number."""
    text, expected_count = F.col("text"), len(COLUMNS)
    field_count = COMMA.field_count(text)
    candidates_df = _decode_lines(lines_df, COMMA).filter(
        ~COMMA.plainly_has(text, expected_count) & _is_record()
    )
    return candidates_df.filter(field_count != expected_count).select(
        "file_name",
        "line_no",
        field_count.alias("field_count"),
        F.when(field_count < expected_count, "short").otherwise("long").alias("reason"),
        text.alias("line_text"),
    )


def build_file_inventory(
    lines_df: DataFrame, listing_df: DataFrame | None = None
) -> DataFrame:
    """Count lines, records and bytes per file, and check each CSV's first-record field count.

    Files in ``listing_df``, which provides ``size_bytes``, are included even if they have no lines.
    """
    is_csv = F.col("file_name").endswith(COMMA.suffix)
    record_line_no = F.when(_is_record(), F.col("line_no"))
    decoded_df = lines_df.withColumn("text", F.decode("line_bytes", COMMA.encoding))
    files_df = decoded_df.groupBy("file_name").agg(
        count_rows().alias("line_count"),
        F.count(record_line_no).alias("record_count"),
        F.sum(F.octet_length("line_bytes") + 1).alias("size_bytes"),
        F.min_by(
            F.when(is_csv, COMMA.field_count(F.col("text"))), record_line_no
        ).alias("first_width"),
    )
    file_names_df = lines_df.select("file_name")
    if listing_df is not None:
        file_names_df = file_names_df.union(listing_df.select("file_name"))
        sizes_df = listing_df.select(
            "file_name", F.col("size_bytes").alias("listed_bytes")
        )
        files_df = files_df.join(sizes_df, "file_name", "full").fillna(
            0, ["line_count", "record_count"]
        )
        files_df = files_df.withColumn(
            "size_bytes", F.coalesce("listed_bytes", "size_bytes")
        )
    csv_count_df = file_names_df.filter(is_csv).distinct().agg(count_rows())
    return files_df.select(
        "file_name",
        is_csv.alias("is_csv"),
        "line_count",
        "record_count",
        "size_bytes",
        "first_width",
        (F.col("first_width") == len(COLUMNS)).alias("layout_ok"),
        csv_count_df.scalar().alias("csv_files"),
    )


def build_load_audit(lines_df: DataFrame) -> DataFrame:
    """Count the rows that reach gold and the data quality issues for each CSV file with records."""
    is_accepted = all_not_null(REQUIRED_COLUMNS)
    opening_date = F.col("data_inicio_atividade")
    has_invalid_date = (
        is_accepted & opening_date.isNotNull() & compact_date(opening_date).isNull()
    )
    return (
        parse(lines_df, keep=["file_name"])
        .groupBy("file_name")
        .agg(
            count_rows().alias("raw_rows"),
            F.count_if("malformed").alias("malformed_rows"),
            F.count_if(~is_accepted).alias("rejected_rows"),
            F.count_if(is_accepted).alias("gold_rows"),
            F.count_if(is_accepted & F.col("malformed")).alias("malformed_in_gold"),
            F.count_if(has_invalid_date).alias("unreadable_openings"),
        )
    )


def _decode_lines(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    matching_df = lines_df.filter(F.col("file_name").endswith(dialect.suffix))
    return matching_df.withColumn("text", F.decode("line_bytes", dialect.encoding))


def _is_record() -> Column:
    """Check that a line has more than spaces and tabs; usually short-circuits on the first byte."""
    return (F.substring("line_bytes", 1, 1) > F.lit(b" ")) | ~is_full_match(
        "text", r"[ \t]*+"
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _merge_multiline_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Merge the lines of each multiline record and return ``file_name, text``.

    A line with an odd number of quotes opens or closes a multiline record, so the running count
    of such lines within the file determines which record each line belongs to.
    """
    toggles_df = _count_quote_toggles(lines_df)
    running_toggles = F.col("seen")
    toggles = F.col("toggles")
    span_id = F.floor((running_toggles + 1) / 2)
    is_start = (toggles == 1) & (running_toggles % 2 == 1)
    # If a quote is never closed, closes too far away or cannot validly close here, the lines
    # after it must not be merged: they remain separate records.
    continuation_pattern = (
        rf'\A(?:[^"]++|"")*+(?:\z|"(?:{re.escape(dialect.separator)}|\r?\z))'
    )
    is_continuation = ((running_toggles - toggles) % 2 == 1) & F.col("text").rlike(
        continuation_pattern
    )
    in_span = (
        (is_start | is_continuation)
        & (span_id * 2 <= F.col("overall"))
        & ~F.col("runaway")
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    merged_text = F.array_join(sorted_lines["text"], "\n").alias("text")
    multiline_df = (
        toggles_df.filter(in_span).groupBy("file_name", span_id).agg(merged_text)
    )
    single_line_df = toggles_df.filter(~in_span).select("file_name", "text")
    return single_line_df.union(multiline_df.select("file_name", "text"))


def _count_quote_toggles(lines_df: DataFrame) -> DataFrame:
    """Add a quote-state flag (``toggles``), its running sum (``seen``) and total (``overall``).

    Toggles are counted per block of lines, and only block totals are accumulated across the file.
    This distributes a single large file across the cluster. Consecutive blocks without a toggle
    are flagged as ``runaway`` if their combined size exceeds ``LONGEST_FIELD_BYTES``.
    """
    block_keys = ["file_name", "block"]
    toggle_sum = F.sum("toggles")
    flagged_df = lines_df.select(
        "file_name",
        "line_no",
        "text",
        F.floor(F.col("line_no") / _BLOCK_LINES).alias("block"),
        (count_occurrences(F.col("text"), '"') % 2).alias("toggles"),
    )
    file_window = Window.partitionBy("file_name")
    no_toggle_bytes = F.when(toggle_sum == 0, F.sum(F.octet_length("text") + 1)).alias(
        "quiet_bytes"
    )
    block_totals_df = flagged_df.groupBy(*block_keys).agg(
        toggle_sum.alias("toggles"), no_toggle_bytes
    )
    offsets_df = block_totals_df.select(
        *block_keys,
        (toggle_sum.over(file_window.orderBy("block")) - F.col("toggles")).alias(
            "before"
        ),
        toggle_sum.over(file_window).alias("overall"),
        "quiet_bytes",
    )
    gap_bytes = F.sum("quiet_bytes").over(Window.partitionBy("file_name", "before"))
    exceeds_field_limit = F.col("quiet_bytes").isNotNull() & (
        gap_bytes > LONGEST_FIELD_BYTES
    )
    offsets_df = offsets_df.withColumn("runaway", exceeds_field_limit).drop(
        "quiet_bytes"
    )
    block_running_sum = toggle_sum.over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    return flagged_df.join(offsets_df, block_keys).withColumn(
        "seen", F.col("before") + block_running_sum
    )
