"""Read and write feeds as UTF-8 CSV files with a header line, mapping fields by position.

An unquoted empty field is null and a quoted one is an empty string. Each record may end in LF or
CRLF. Rows are ordered by file name, then by position within each file.

Files of any size are read as lines so that they can be split across tasks. The few multiline
records, which have a line break inside quotes, are reassembled afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterhouse.errors import MissingFeedError
from shutterhouse.functions import text
from shutterhouse.operators.keys import number_rows
from shutterhouse.schemas.feeds import FEEDS, get_text_fields
from shutterhouse.schemas.table import Table
from shutterhouse.sources.journal import Folder
from shutterhouse.sources.quarantine import ValidationResult, to_quarantine_rows
from shutterhouse.workspace import materialize

# A feed directory, or a mapping from each feed to its file or directory.
Delivery = str | Mapping[Table, str]

# A quote that is still open after this many lines is treated as unmatched.
MAX_RECORD_LINES = 100_000

_LINES_PER_BLOCK = 1 << 20
_CORRUPT_RECORD_COLUMN = "raw_record"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def feed_path(feed_dir: str, feed: Table) -> str:
    """Return a feed's path under `feed_dir`: a CSV file or a directory of CSV files."""
    return f"{feed_dir}/{feed.name}.csv"


def locate_feeds(spark: SparkSession, delivery: Delivery) -> dict[Table, str]:
    """Return a delivery's feed paths. Raise if none exist or an explicit path is missing."""
    is_explicit = not isinstance(delivery, str)
    paths = (
        delivery if is_explicit else {feed: feed_path(delivery, feed) for feed in FEEDS}
    )
    found = {feed: path for feed, path in paths.items() if Folder(spark, path).exists()}
    if not found or (is_explicit and len(found) < len(paths)):
        missing = ", ".join(path for feed, path in paths.items() if feed not in found)
        raise MissingFeedError(
            f"There is no feed at {missing}." if paths else "No feed is given."
        )
    return found


def write_text_feed(rows: DataFrame, path: str, feed: Table) -> None:
    """Write the fields of an all-text feed to a new directory of CSV files."""
    rows.select(*get_text_fields(feed)).write.options(**_WRITE_OPTIONS).csv(path)


def read_text_feed(
    spark: SparkSession,
    path: str,
    feed: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_record_lines: int = MAX_RECORD_LINES,
) -> ValidationResult:
    """Read an all-text feed, adding each row's `file_name` and `line_no`.

    Every line that is not blank or a header ends up in an accepted or a rejected record. A record
    is rejected if it has the wrong number of fields or a quote inside an unquoted field. If a quote
    is not closed within `max_record_lines`, only the line containing it is rejected.

    The files are fully parsed once, passed through `transform` and materialized in the shared
    scratch directory, so downstream steps see the same rows even if more files arrive.
    """
    fields = get_text_fields(feed)
    raw_line = F.col("raw_line")
    lines_df = _read_numbered_lines(spark, path)
    records_df = _merge_multiline_records(
        lines_df,
        materialize(
            _find_multiline_records(lines_df, max_record_lines), "quoted-breaks"
        ),
    )
    records_df = _strip_carriage_return(records_df).join(
        _header_line_numbers(lines_df), "line_no", "left_anti"
    )
    split_df = records_df.filter(raw_line != "").withColumn(
        "fields", text.split_csv_fields(raw_line, len(fields))
    )
    parsed_df = split_df.select(
        *(
            text.unquote(F.col("fields")[index]).alias(name)
            for index, name in enumerate(fields)
        ),
        F.when(F.col("fields").isNull(), raw_line).alias(_CORRUPT_RECORD_COLUMN),
        "file_name",
        "line_no",
    )
    parsed_df = materialize(transform(parsed_df), "feed")
    is_malformed = F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    malformed_df = parsed_df.filter(is_malformed).select(
        _CORRUPT_RECORD_COLUMN, "file_name", "line_no"
    )
    return ValidationResult(
        parsed_df.filter(~is_malformed).drop(_CORRUPT_RECORD_COLUMN),
        to_quarantine_rows(malformed_df, feed, "malformed"),
    )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line-delimited feed without parsing, as `raw_line`, `file_name` and `line_no`."""
    return _strip_carriage_return(_read_numbered_lines(spark, path))


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first raw line of each file, regardless of its content."""
    return lines_df.join(_header_line_numbers(lines_df), "line_no", "left_anti")


def _header_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))


def _find_multiline_records(lines_df: DataFrame, max_record_lines: int) -> DataFrame:
    """Map each `line_no` of a multiline record to the record's first line number, `opens`.

    A multiline record spans two consecutive quote transitions: lines that open or close a quoted
    field. Most transitions can only do one of the two, which fixes the open/close parity (`phase`);
    ambiguous ones alternate from there. Parsing therefore recovers from an unmatched quote at the
    next unambiguous transition. Transitions are sorted within blocks, and only the parity carries
    over to the next block.
    """
    line = F.col("raw_line")
    block_keys = ["file_name", "block"]
    transition = F.struct("line_no", "leaves")
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    known_phase = F.expr("if(enters <> leaves, turn + int(leaves), NULL)")
    transitions_df = (
        lines_df.filter(line.contains('"'))
        .withColumns(
            {
                "enters": text.can_start_multiline_record(line),
                "leaves": text.can_end_multiline_record(line),
            }
        )
        .filter("enters OR leaves")
        .withColumn("block", F.expr(f"line_no div {_LINES_PER_BLOCK}"))
        .withColumn("turn", F.row_number().over(block_window))
        .withColumn("phase", F.last(known_phase, ignorenulls=True).over(block_window))
        .withColumn("next", F.lead(transition).over(block_window))
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_phase = F.last(F.col("before") + F.col("phase"), ignorenulls=True).over(
        preceding_window
    )
    blocks_df = (
        transitions_df.groupBy(*block_keys)
        .agg(
            F.max("turn").alias("turns"),
            F.max("phase").alias("phase"),
            F.min(transition).alias("top"),
        )
        .withColumn("before", F.sum("turns").over(file_window) - F.col("turns"))
        .withColumn(
            "first_phase", F.coalesce(carried_phase, F.lit(1)) - F.col("before")
        )
        .select(
            *block_keys, "first_phase", F.lead("top").over(file_window).alias("beyond")
        )
    )
    return (
        transitions_df.join(blocks_df, block_keys)
        .withColumn("next", F.coalesce("next", "beyond"))
        .filter("(turn - coalesce(phase, first_phase)) % 2 = 0")
        .filter(f"next.leaves AND next.line_no - line_no < {max_record_lines}")
        .selectExpr(
            "line_no AS opens", "explode(sequence(line_no, next.line_no)) AS line_no"
        )
    )


def _merge_multiline_records(lines_df: DataFrame, multiline_df: DataFrame) -> DataFrame:
    """Concatenate each multiline record's lines, leaving them separate if not valid CSV."""
    merged_text = F.array_join("lines.raw_line", "\n")
    merged_record = F.array(
        F.struct(F.col("opens").alias("line_no"), merged_text.alias("raw_line"))
    )
    records = F.when(text.is_csv_record(merged_text), merged_record).otherwise(
        F.col("lines")
    )
    merged_df = (
        lines_df.join(multiline_df, "line_no")
        .groupBy("file_name", "opens")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "raw_line"))).alias("lines")
        )
        .select("file_name", F.inline(records))
    )
    return lines_df.join(multiline_df, "line_no", "left_anti").unionByName(merged_df)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS raw_line",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
    )
    return number_rows(lines_df, ["file_name", "split"], "line_no").drop("split")


def _strip_carriage_return(lines_df: DataFrame) -> DataFrame:
    line = F.col("raw_line")
    stripped = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines_df.withColumn("raw_line", stripped)
