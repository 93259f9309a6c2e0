"""Read CSV files by header name and write them without altering string values."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from panelcast.functions.text import (
    NOT_SPACE,
    has_open_quote,
    snake_case,
    split_csv_line,
)
from panelcast.operators.ranking import add_row_number

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, and backslashes are treated as literals.
CSV_OPTIONS = {"escape": '"', "encoding": "UTF-8"}
# Number of low bits in ``line_order`` reserved for the position within a file.
_FILE_POSITION_BITS = 40
# Extracts the row index within a partition from ``monotonically_increasing_id``.
_ROW_INDEX_MASK = (1 << 33) - 1
_MAX_BROADCAST_FILES = 100_000


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write a directory of CSV files with headers, overwriting by default. Nulls are written as empty fields."""
    writer = df.write.mode(mode).partitionBy(*partition_by).options(**CSV_OPTIONS)
    writer.csv(
        path,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, Sequence[str]],
    required: Sequence[str],
    file_pattern: str = "*",
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read string columns from CSV files whose headers may differ, adding ``file_path`` and ``line_order``.

    ``aliases`` maps each output column to its accepted headers in normalized form (trimmed, lowercased,
    spaces replaced with underscores). A file missing a ``required`` column raises an error, or is logged
    and skipped if ``skip_unreadable`` is set. Missing optional columns are null.

    Spark binds CSV columns by position across all files, so a first pass builds a lookup table of each
    file's column indexes, which is then joined to the records.
    """
    file_metadata = _build_file_metadata(
        _read_headers(spark, path, file_pattern, aliases, required), aliases, required
    )
    # Safe to collect: the path lists are no larger than the file listing Spark has already built.
    n_readable, max_columns, unreadable_files, multiline_paths = (
        file_metadata.selectExpr(
            "count_if(size(lacks) = 0)",
            "max(width) FILTER (WHERE size(lacks) = 0)",
            "collect_list(struct(file_path, lacks)) FILTER (WHERE size(lacks) > 0)",
            "collect_list(file_path) FILTER (WHERE size(lacks) = 0 AND has_line_breaks)",
        ).first()
    )
    for file_path, missing_columns in sorted(unreadable_files):
        if not skip_unreadable:
            raise ValueError(
                f"Required columns are missing: {file_path} lacks {', '.join(missing_columns)}."
            )
        log.warning(
            "Skipping an unreadable file: %s lacks %s.",
            file_path,
            ", ".join(missing_columns),
        )
    if not n_readable:
        raise FileNotFoundError(f"There is no readable CSV file at {path}.")

    def read_records(file_filter: Column, multiline: bool) -> DataFrame:
        cell_columns = [f"cell_{index}" for index in range(max_columns)]
        return (
            spark.read.schema(", ".join(f"{column} string" for column in cell_columns))
            .options(**CSV_OPTIONS)
            .csv(
                path,
                header=True,
                multiLine=multiline,
                pathGlobFilter=file_pattern,
                recursiveFileLookup=True,
            )
            .filter(file_filter)
            .selectExpr(
                "_metadata.file_path",
                f"_metadata.file_block_start + (monotonically_increasing_id() & {_ROW_INDEX_MASK}) AS position",
                f"array({', '.join(cell_columns)}) AS cells",
            )
        )

    # A file is splittable across tasks unless a quoted field contains a line break.
    path_col = col("_metadata.file_path")
    records = read_records(
        ~path_col.isin(
            [*multiline_paths, *(row.file_path for row in unreadable_files)]
        ),
        False,
    )
    if multiline_paths:
        records = records.union(read_records(path_col.isin(multiline_paths), True))
    readable_files = file_metadata.filter("size(lacks) = 0").hint(
        "broadcast" if n_readable <= _MAX_BROADCAST_FILES else "merge"
    )
    return records.join(readable_files, "file_path").selectExpr(
        *(f"get(cells, {name}_at) AS {name}" for name in aliases),
        "file_path",
        f"shiftleft(file_no, {_FILE_POSITION_BITS}) + position AS line_order",
    )


def list_extra_headers(
    spark: SparkSession, path: str, aliases: Mapping[str, Sequence[str]]
) -> list[str]:
    """Return the sorted, normalized headers of the CSV files at ``path`` that are not listed in ``aliases``."""
    headers = (
        _read_headers(spark, path, "*", aliases, list(aliases))
        .select(explode("names"))
        .distinct()
    )
    return sorted(
        {name for (name,) in headers.collect() if name}.difference(*aliases.values())
    )


def _read_headers(
    spark: SparkSession,
    path: str,
    file_pattern: str,
    aliases: Mapping[str, Sequence[str]],
    required: Sequence[str],
) -> DataFrame:
    """Return each file's normalized header ``names`` and a ``has_line_breaks`` flag for multiline fields."""
    lines = spark.read.text(path, pathGlobFilter=file_pattern, recursiveFileLookup=True)
    header_pattern = "|".join(
        re.escape(header).replace("_", "[ _]")
        for name in required
        for header in aliases[name]
    )
    # Blank out every line except header candidates, so each file aggregates into only a few groups.
    # A candidate contains a required column name and does not start with a date or an ID.
    is_header_candidate = col("value").rlike(
        rf"(?is)^(?![\d-]++,).*?(?:{header_pattern})"
    )
    first_lines = (
        lines.filter(col("value").rlike(NOT_SPACE))
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            when(is_header_candidate, col("value")).otherwise("").alias("line"),
            monotonically_increasing_id().alias("serial"),
            has_open_quote(col("value")).alias("is_open"),
        )
        .groupBy("file_path", "file_block_start", "line")
        .agg(F.min("serial").alias("serial"), bool_or("is_open").alias("is_open"))
        .groupBy("file_path")
        .agg(
            expr("min_by(line, struct(file_block_start, serial)) AS line"),
            expr("any(is_open) AS has_line_breaks"),
        )
    )
    return first_lines.withColumn(
        "names", transform(split_csv_line(col("line")), snake_case)
    )


def _build_file_metadata(
    file_headers: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    required: Sequence[str],
) -> DataFrame:
    """Build one numbered row per file with its column indexes and missing required columns (``lacks``)."""

    def find_column_index(name: str) -> Column:
        alias_matches = transform("names", lambda header: header.isin(*aliases[name]))
        return (array_position(alias_matches, True) - 1).cast("int").alias(f"{name}_at")

    missing_sql = ", ".join(
        f"if({name}_at < 0, '{aliases[name][0]}', NULL)" for name in required
    )
    metadata = file_headers.select(
        "file_path",
        "has_line_breaks",
        size("names").alias("width"),
        *map(find_column_index, aliases),
    )
    return add_row_number(
        metadata.selectExpr("*", f"array_compact(array({missing_sql})) AS lacks"),
        ["file_path"],
        "file_no",
    )
