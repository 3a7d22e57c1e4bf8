"""List each site's dumps, check their completeness and select the one to use."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from wardledger.dumps.outline import DumpSource, DumpText, last_mark
from wardledger.dumps.syntax import DUMP_SUFFIX, regexp_extract_or_null
from wardledger.functions.periods import WEEKDAY_NAMES, day_of

SELECTION_RULES = ("name", "time", "time_complete")


def is_dump() -> Column:
    """Match file names with the dump suffix, excluding leftover ``.sql``, ``.tmp`` and ``.SQL.GZ`` files."""
    return col("file_name").endswith(DUMP_SUFFIX)


def recency_key() -> Column:
    """Return a sort key that orders files by modification time, breaking ties by name and then ID."""
    return struct("modified_at", "file_name", "file_id")


def summarize_lines(dump_lines: DumpSource) -> DataFrame:
    """Return ``line_count`` and ``is_complete`` (based on the last line) for each non-empty file.

    Aggregates only line numbers, never text. Supports both streaming and batch input.
    """
    if isinstance(dump_lines, DumpText):
        return dump_lines.summary().drop("last_line")
    return dump_lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        last_mark().eqNullSafe(F.max("line_no")).alias("is_complete"),
    )


def with_line_summary(backup_files: DataFrame, dump_lines: DumpSource) -> DataFrame:
    """Add ``line_count`` and ``is_complete`` to every file. Files with no lines are marked incomplete."""
    files_with_summary = backup_files.join(
        summarize_lines(dump_lines), "file_id", "left"
    )
    return files_with_summary.fillna({"line_count": 0, "is_complete": False})


def list_snapshots(backup_files: DataFrame, today: date) -> DataFrame:
    """List every dump with its weekday slot and age, plus a ``no_dump`` row for each site without one."""
    slot = regexp_extract_or_null(
        "file_name", rf"_backup_({'|'.join(WEEKDAY_NAMES)})\.sql\.gz\z"
    )
    sites = backup_files.groupBy("site_id").agg(bool_or(is_dump()).alias("has_dump"))
    sites_without_dumps = sites.filter(~col("has_dump")).select("site_id")
    return (
        backup_files.filter(is_dump())
        .unionByName(sites_without_dumps, allowMissingColumns=True)
        .select(
            "site_id",
            "file_name",
            "file_id",
            when(col("file_id").isNull(), "no_dump").otherwise("found").alias("status"),
            slot.alias("slot"),
            "modified_at",
            "size_bytes",
            datediff(lit(today), day_of("modified_at")).alias("age_days"),
        )
    )


def select_dump(rule: str, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the `recency_key` of a site's selected dump, or null if none.

    ``name`` selects the greatest file name. Weekday names do not sort chronologically, so Wednesday's dump
    is selected all week. ``time`` selects the latest dump, and ``time_complete`` the latest complete one.
    """
    if rule not in SELECTION_RULES:
        raise ValueError(f"rule must be one of {SELECTION_RULES}, got {rule!r}")
    is_eligible = is_dump() if condition is None else is_dump() & condition
    if rule == "name":
        return max_by(
            recency_key(), when(is_eligible, struct("file_name", recency_key()))
        )
    if rule == "time_complete":
        is_eligible &= col("is_complete")
    return F.max(when(is_eligible, recency_key()))


def candidate_dumps(backup_files: DataFrame, rule: str) -> DataFrame:
    """Return the ``file_id`` of each dump to read for a rule. Most rules select by file metadata alone."""
    if rule == "time_complete":
        return backup_files.filter(is_dump()).select("file_id")
    selected = backup_files.groupBy("site_id").agg(
        select_dump(rule).file_id.alias("file_id")
    )
    return selected.select("file_id").dropna()


def select_snapshots(backup_files: DataFrame, dump_lines: DumpSource) -> DataFrame:
    """Return the selected dump per site and rule, with its lag in days behind the site's latest dump."""
    per_site = with_line_summary(backup_files, dump_lines).groupBy("site_id")
    selected = per_site.agg(
        *[select_dump(rule).alias(rule) for rule in SELECTION_RULES]
    )
    latest_day = day_of("time.modified_at").alias("latest_day")
    return selected.unpivot(
        ["site_id", latest_day], list(SELECTION_RULES), "rule", "pick"
    ).select(
        "site_id",
        "rule",
        "pick.file_id",
        "pick.file_name",
        "pick.modified_at",
        datediff("latest_day", day_of("pick.modified_at")).alias("days_stale"),
    )


def usable_dumps(backup_files: DataFrame, dump_lines: DumpSource) -> DataFrame:
    """Return the dumps that end with a completion marker."""
    complete_files = summarize_lines(dump_lines).filter("is_complete")
    dumps = backup_files.filter(is_dump()).join(complete_files, "file_id", "semi")
    return dumps.select("site_id", "file_id", "file_name", "modified_at")


def with_dump_sequence(dumps: DataFrame) -> DataFrame:
    """Number each site's dumps chronologically and add the previous file ID and next modification time."""
    site_window = Window.partitionBy("site_id").orderBy(recency_key())
    return dumps.withColumns(
        {
            "dump_no": row_number().over(site_window),
            "previous_file_id": lag("file_id").over(site_window),
            "next_modified_at": lead("modified_at").over(site_window),
        }
    )
