"""Read multiline CSV files in parallel, with multiple tasks per file.

Spark's built-in reader cannot split these files, because a line alone does not show whether it starts inside quotes.
However, each line applies one of three transitions to the quote state: it preserves it, toggles it, or resets it to a
fixed value. Running aggregates over these transitions give each line's starting state, and therefore its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    get,
    regexp_replace,
    sort_array,
    struct,
)

from riskloom.functions.csv_text import ends_in_quotes, split_cells
from riskloom.operators.running import RunningAggregate, in_slices
from riskloom.schemas import SchemaError
from riskloom.sources.workspace import materialize

_LINE_POSITION_COLUMNS = ["split", "line"]


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. A mid-field quote, as in ``5" pipe``, does not open one."""
    return not spark.read.text(path).filter(ends_in_quotes("value")).isEmpty()


def read_records(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read the first ``num_columns`` fields of each non-header record. Raise ``SchemaError`` if file headers differ."""
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line",
            "value",
        )
    )
    records = materialize(
        lines.join(_assign_record_numbers(lines), "line")
        .groupBy("file", "record")
        .agg(
            array_join(
                sort_array(collect_list(struct(*_LINE_POSITION_COLUMNS, "value")))[
                    "value"
                ],
                "\n",
            ).alias("text")
        )
        .withColumn("text", regexp_replace("text", r"\r\z", ""))
        .select("record", split_cells("text").alias("cells"))
    )
    if records.filter("record = 1").distinct().count() > 1:
        raise SchemaError(f"in {path}, one file's header does not conform to another's")
    return records.filter("record > 1").select(
        *(get("cells", index) for index in range(num_columns))
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Map each ``line`` to its ``record`` number within its file. Blank lines between records are dropped."""
    transitions = lines.select(
        "file",
        *_LINE_POSITION_COLUMNS,
        col("value").isin("", "\r").alias("blank"),
        col("value").contains('"').alias("quoted"),
        ends_in_quotes("value").cast("int").alias("from_outside"),
        ends_in_quotes("""'"' || value""").cast("int").alias("from_inside"),
    )

    def add_running_aggregates(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return in_slices(df, ["file"], _LINE_POSITION_COLUMNS, aggregates)

    with_toggle_counts = add_running_aggregates(
        transitions,
        swaps=RunningAggregate("sum", "int(from_outside > from_inside)"),
        last_quoted=RunningAggregate(
            "max", "IF(quoted, struct(split, line), NULL)", whole=True
        ),
    ).fillna(0, ["swaps"])
    state_reset_expr = "IF(from_outside = from_inside, struct(split, line, from_outside + swaps AS state), NULL)"
    # Stop at the last line containing a quote, so an unterminated quote does not consume the rest of the file.
    in_quotes_expr = (
        "(nvl(settled.state, 0) + swaps) % 2 = 1 AND struct(split, line) <= last_quoted"
    )
    states = add_running_aggregates(
        with_toggle_counts, settled=RunningAggregate("max", state_reset_expr)
    ).withColumn("begins", expr(f"int(NOT ({in_quotes_expr}))"))
    record_lines = states.filter("begins = 0 OR NOT blank").select(
        "file", *_LINE_POSITION_COLUMNS, "begins"
    )
    return add_running_aggregates(
        record_lines, earlier=RunningAggregate("sum", "begins")
    ).selectExpr("line", "nvl(earlier, 0) + begins AS record")
