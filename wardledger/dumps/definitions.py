"""Parse table definitions and detect schema drift between consecutive dumps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from wardledger.dumps.catalog import with_dump_sequence, usable_dumps
from wardledger.dumps.outline import (
    LINES_PER_BLOCK,
    DumpSource,
    DumpText,
    ensure_outline,
)

# DDL lines are short, and larger blocks mean fewer definitions cross a block boundary.
LINES_PER_OUTLINE_BLOCK = 2048


def parse_table_definitions(dump_lines: DumpSource) -> DataFrame:
    """Return one row per definition: ``file_id``, ``table_name``, ``defined_at`` and ordered ``columns``.

    A definition runs from its CREATE TABLE line, ``defined_at``, to the next line that starts with
    a closing parenthesis. Each of its columns has a ``name`` and a ``type``.
    """
    definition_start = struct("table_name", col("line_no").alias("defined_at"))
    column_struct = struct("line_no", "name", "type")
    return (
        _with_next_closing_line(ensure_outline(dump_lines).structure())
        .filter(col("closed_at").isNotNull())
        .groupBy("file_id", "lane", "closed_at")
        .agg(
            collect_list(when(col("table_name") != "", definition_start)).alias(
                "starts"
            ),
            sort_array(collect_list(when(col("name") != "", column_struct))).alias(
                "columns"
            ),
        )
        .select("file_id", inline("starts"), "columns")
        .withColumn(
            "columns",
            F.filter("columns", lambda column: column.line_no > col("defined_at")),
        )
    )


def _with_next_closing_line(outline: DataFrame) -> DataFrame:
    """Backward-fill ``closed_at`` and give all lines of a definition the same partition key, ``lane``.

    Most definitions fit in one block and use its number as the key. Only a block's first definition
    and its unclosed last one can span blocks; these share the file's null ``lane`` partition.
    """
    block_window = Window.partitionBy("file_id", "block")
    lane_window = Window.partitionBy("file_id", "lane")
    return (
        outline.withColumn("block", floor(col("line_no") / LINES_PER_OUTLINE_BLOCK))
        .withColumns(
            {
                "closed_at": F.min("closed_at").over(
                    block_window.orderBy(desc("line_no"))
                ),
                "first_closed_at": F.min("closed_at").over(block_window),
            }
        )
        .withColumn(
            "lane", when(col("closed_at") > col("first_closed_at"), col("block"))
        )
        .withColumn(
            "closed_at", F.min("closed_at").over(lane_window.orderBy(desc("line_no")))
        )
    )


def blocks_to_read(text: DumpText) -> DataFrame:
    """Return one row per selected dump, table and data ``block``, with dump metadata and ``definitions``.

    ``definitions`` lists the table definitions in effect anywhere in the block, latest first. Data
    lines look this up with a single equi-join whose keys avoid skew regardless of file size.
    """
    definition = struct("defined_at", col("columns.name").alias("column_names"))
    definitions = parse_table_definitions(text).groupBy("file_id", "table_name")
    definitions = definitions.agg(
        sort_array(collect_list(definition), asc=False).alias("definitions")
    )
    first_line = col("block") * LINES_PER_BLOCK

    def applies_to_block(candidate: Column, index: Column) -> Column:
        is_superseded = coalesce(
            get("definitions", index - 1).defined_at < first_line, lit(False)
        )
        return (candidate.defined_at < first_line + LINES_PER_BLOCK) & ~is_superseded

    blocks = (
        text.data_blocks()
        if text.dumps is None
        else text.data_blocks().join(text.dumps, "file_id")
    )
    blocks_with_definitions = blocks.join(
        definitions, ["file_id", "table_name"], "left"
    )
    return blocks_with_definitions.withColumn(
        "definitions", F.filter("definitions", applies_to_block)
    )


def defined_columns(dump_lines: DumpSource) -> DataFrame:
    """Return each column's ``type`` and ``position`` from the last definition per file and table.

    For duplicate column names, the first occurrence is kept.
    """
    per_table = parse_table_definitions(dump_lines).groupBy("file_id", "table_name")
    return (
        per_table.agg(max_by("columns", "defined_at").alias("columns"))
        .select("*", posexplode("columns").alias("index", "column"))
        .withColumn("position", col("index") + 1)
        .filter(array_position("columns.name", col("column.name")) == col("position"))
        .select(
            "file_id",
            "table_name",
            col("column.name").alias("column_name"),
            "column.type",
            "position",
        )
    )


def detect_schema_drift(backup_files: DataFrame, dump_lines: DumpSource) -> DataFrame:
    """Return the columns added, dropped, retyped or moved between a site's consecutive usable dumps."""
    pair_keys = ["site_id", "file_id", "previous_file_id"]
    dump_lines = ensure_outline(dump_lines)
    sides = (
        with_dump_sequence(usable_dumps(backup_files, dump_lines))
        .filter(col("previous_file_id").isNotNull())
        .withColumns({"old": col("previous_file_id"), "new": col("file_id")})
        .unpivot(pair_keys, ["old", "new"], "side", "side_file_id")
    )
    columns = defined_columns(dump_lines).withColumnRenamed("file_id", "side_file_id")
    pivot_exprs = {
        f"{side}_{attribute}": F.max(when(col("side") == side, col(attribute)))
        for attribute in ("type", "position")
        for side in ("old", "new")
    }
    change_kind = (
        when(col("old_position").isNull(), "added")
        .when(col("new_position").isNull(), "dropped")
        .when(col("old_type") != col("new_type"), "retyped")
        .when(col("old_position") != col("new_position"), "moved")
    )
    return (
        sides.join(columns, "side_file_id")
        .groupBy(*pair_keys, "table_name", "column_name")
        .agg(*[expr.alias(name) for name, expr in pivot_exprs.items()])
        .select(
            *pair_keys,
            "table_name",
            "column_name",
            change_kind.alias("change_kind"),
            *pivot_exprs,
        )
        .filter(col("change_kind").isNotNull())
    )
