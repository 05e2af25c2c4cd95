"""Header CSV input with every column as nullable text.

Two entry points share one set of parser options, so a file read from storage
and a line kept in a table parse the same way:

* :func:`read_csv` reads header CSV files with a declared all-string schema.
* :func:`parse_csv_lines` parses a table of raw lines (one row per physical
  line, with its file and line number), as delivered extracts are stored.

Semantics (Spark's CSV parser in PERMISSIVE mode): fields split on commas
outside double quotes and enclosing quotes are removed; an empty field, quoted
or not, is NULL; all other text is kept exactly, white space and ``NA``
included; a short line is padded with NULL and fields past the schema are
dropped; no type is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options common to files and lines; white space is significant text.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def string_schema(columns: Sequence[str]) -> T.StructType:
    """A flat schema of nullable strings, one per column, in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read header CSV files as ``columns`` (all nullable strings); header lines are skipped."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .schema(string_schema(columns))
        .csv(path if isinstance(path, str) else list(path))
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV files; NULL is written as an empty field."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("header", "true").csv(path)


def field_count(line: str | Column) -> Column:
    """Number of fields in a CSV line: one more than its commas outside double quotes."""
    col = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(col, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))) + 1


def parse_csv_lines(
    lines: DataFrame,
    columns: Sequence[str],
    line_col: str = "line",
    line_no_col: str = "line_no",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a table of raw CSV lines into rows of ``columns`` (nullable strings).

    Line 0 of each file is its header and empty lines are not rows. The parse is
    a per-row JVM expression (``from_csv``), so it runs in whole-stage codegen
    on every partition with no shuffle. ``keep`` names input columns carried
    through (file id, line number, ...).
    """
    ddl = ", ".join(f"`{c}` STRING" for c in columns)
    parsed = lines.where((F.col(line_no_col) > 0) & (F.col(line_col) != "")).select(
        *[F.col(k) for k in keep],
        F.from_csv(F.col(line_col), ddl, CSV_OPTIONS).alias("_row"),
    )
    return parsed.select(*keep, *[F.col("_row").getField(c).alias(c) for c in columns])
