"""Parse the INSERT lines of dumps into tuples and fields."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    when,
)

from wardledger.dumps import syntax
from wardledger.dumps.definitions import blocks_to_read
from wardledger.dumps.outline import (
    DumpSource,
    line_block,
    ensure_outline,
    target_table,
)
from wardledger.sources.scratch import materialize


def parse_insert_lines(
    dump_lines: DumpSource, tables: Collection[str] | None = None
) -> DataFrame:
    """Return the INSERT lines with ``table_name`` and ``column_names``, optionally filtered to ``tables``.

    Column names come from the line's explicit column list, falling back to the table's latest preceding
    definition in the file, then to null. The text is shuffled at most once: when it is large, when the
    outline is too large to broadcast, or when there are too few input files for full parallelism.
    """
    dump_text = ensure_outline(dump_lines)
    line_text = col("line_text")
    targets = [""] if tables is None else [f"`{name}` " for name in tables]
    is_requested = reduce(
        or_, [line_text.startswith(syntax.DATA_PREFIX + target) for target in targets]
    )
    join_keys = ["file_id", "table_name", "block"]
    blocks = blocks_to_read(dump_text)
    lines = dump_text.lines.filter(is_requested).withColumns(
        {"table_name": target_table(), "block": line_block()}
    )
    if (
        dump_text.is_large
        or len(dump_text.lines.inputFiles())
        < lines.sparkSession.sparkContext.defaultParallelism
    ):
        lines = dump_text.spread(lines, *join_keys)
        # Each task loads only its own blocks. A broadcast join would load all; sort-merge would sort the text.
        blocks = blocks.hint("shuffle_hash")
    else:
        blocks = materialize(blocks, "blocks", dump_text.scratch)
    latest_definition = get(
        F.filter(
            "definitions", lambda definition: definition.defined_at < col("line_no")
        ),
        0,
    )
    return (
        lines.join(blocks, join_keys)
        .withColumn(
            "column_names",
            coalesce(
                syntax.extract_column_names(line_text), latest_definition.column_names
            ),
        )
        .withColumn("table_name", nullif(col("table_name"), lit("")))
        .drop("block", "definitions")
    )


def split_tuples(lines: DataFrame) -> DataFrame:
    """Explode `parse_insert_lines` to one row per tuple, with ``tuple_no`` and raw ``content`` and ``fields``.

    ``fault`` is null for a restorable tuple and ``field_count`` for one with the wrong number of fields.
    A line rejected as ``malformed_line`` or ``no_columns`` yields a single row with ``tuple_no`` 0.
    Only those rows retain ``line_text``. ``line_tuples`` is the number of tuples in the line.
    """
    is_malformed = array_contains("_tuples", "")
    line_fault = when(is_malformed, "malformed_line").when(
        col("column_names").isNull(), "no_columns"
    )
    is_rejected = col("fault").isNotNull()
    validated_lines = (
        lines.withColumns(
            {
                "_tuples": syntax.extract_tuples("line_text"),
                "_width": size("column_names"),
            }
        )
        .withColumns({"fault": line_fault, "line_tuples": size("_tuples")})
        .withColumn("line_text", when(is_rejected, col("line_text")))
    )
    accepted_tuples = when(~is_rejected, col("_tuples"))
    return (
        validated_lines.select(
            "*", posexplode_outer(accepted_tuples).alias("_index", "content")
        )
        # Emit the fields from a generator so they are not re-parsed for each downstream filter.
        .withColumn("fields", explode(array(syntax.extract_fields("content"))))
        .withColumns(
            {
                "tuple_no": coalesce(col("_index") + 1, lit(0)),
                "fault": coalesce(
                    "fault", when(size("fields") != col("_width"), "field_count")
                ),
            }
        )
        .drop("_tuples", "_width", "_index")
    )
