"""Type conversion and row-level validation for the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.logic import any_of, first_true_name
from shutterhouse.functions.text import (
    as_json,
    split_csv_fields,
    has_names,
    parse_flag,
    unquote,
)
from shutterhouse.functions.times import parse_instant
from shutterhouse.operators.integrity import check_rules
from shutterhouse.schemas.feeds import (
    LIST_FEED,
    MEDIAFILE_FEED,
    PAIR_FEED,
    PREFERENCE_FEED,
    PREFERENCE_FIELDS,
)
from shutterhouse.sources.quarantine import ValidationResult, to_quarantine_rows
from shutterhouse.workspace import materialize


def convert_mediafile_feed(feed: DataFrame) -> DataFrame:
    """Parse the boolean and timestamp columns and record each row's first error in `problem`.

    Invalid rows also keep their raw values in `record`. Empty strings are valid names, emails and
    URLs, and an empty `trashed_datetime` means that the file is not trashed.
    """
    raw = F.col("_raw")
    converted = feed.withColumns(
        {
            "_raw": F.struct(*feed.columns),
            "is_favorite": parse_flag(F.col("is_favorite")),
            "trashed_datetime": parse_instant(F.col("trashed_datetime")),
            "uploaded_datetime": parse_instant(F.col("uploaded_datetime")),
        }
    )
    error_code = first_true_name(
        {
            "missing_user": F.col("user_name").isNull() | F.col("user_email").isNull(),
            "missing_url": F.col("object_storage_url").isNull(),
            "missing_favorite": raw.is_favorite.isNull(),
            "bad_favorite": F.col("is_favorite").isNull(),
            "missing_uploaded": raw.uploaded_datetime.isNull()
            | (raw.uploaded_datetime == ""),
            "bad_uploaded": F.col("uploaded_datetime").isNull(),
            "bad_trashed": (raw.trashed_datetime != "")
            & F.col("trashed_datetime").isNull(),
        }
    )
    raw_record = F.when(F.col("problem").isNotNull(), as_json("_raw.*"))
    return (
        converted.withColumn("problem", error_code)
        .withColumn("record", raw_record)
        .drop("_raw")
    )


def split_by_validation_error(converted: DataFrame) -> ValidationResult:
    """Split the converted mediafile feed into valid typed rows and quarantine rows."""
    is_valid = F.col("problem").isNull()
    return ValidationResult(
        converted.filter(is_valid).drop("problem", "record"),
        to_quarantine_rows(
            converted.filter(~is_valid),
            MEDIAFILE_FEED,
            F.col("problem"),
            F.col("record"),
        ),
    )


def valid_mediafile_rows(feed: DataFrame) -> DataFrame:
    """Return the valid, typed rows of the mediafile feed. Also supports streaming DataFrames."""
    return split_by_validation_error(convert_mediafile_feed(feed)).accepted


def screen_mediafile_feed(feed: DataFrame) -> ValidationResult:
    """Validate the mediafile feed, materializing the converted rows so they are parsed once."""
    return split_by_validation_error(
        materialize(convert_mediafile_feed(feed), "converted")
    )


def parse_typed_feed(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse raw CSV lines into the string and boolean columns in `schema`, and add a `status`.

    The status is 'malformed', 'bad_flag' or 'missing_value', whichever applies first, or 'ok'.
    """
    flags = [name for name, data_type in schema.items() if data_type == "boolean"]
    raw_fields = F.col("_fields")
    df = lines.withColumn(
        "_fields", split_csv_fields(F.col("raw_line"), len(schema))
    ).withColumns({name: unquote(raw_fields[i]) for i, name in enumerate(schema)})
    status = first_true_name(
        {
            "malformed": raw_fields.isNull(),
            "bad_flag": any_of(
                F.col(f).isNotNull() & parse_flag(F.col(f)).isNull() for f in flags
            ),
            "missing_value": any_of(F.col(name).isNull() for name in schema),
            "ok": F.lit(True),
        }
    )
    parsed_flags = {name: parse_flag(F.col(name)) for name in flags}
    return df.withColumns({"status": status, **parsed_flags}).drop("_fields")


def parse_preference_lines(lines: DataFrame) -> DataFrame:
    """Parse headerless preference lines into three fields and a `status`, and materialize them."""
    return materialize(parse_typed_feed(lines, PREFERENCE_FIELDS), "preferences")


def split_by_status(parsed: DataFrame) -> ValidationResult:
    """Split parsed preference lines into valid rows and quarantine rows that keep the raw line."""
    is_valid = F.col("status") == "ok"
    raw_record = as_json("file_name", "line_no", "raw_line")
    return ValidationResult(
        parsed.filter(is_valid).select("line_no", *PREFERENCE_FIELDS),
        to_quarantine_rows(
            parsed.filter(~is_valid), PREFERENCE_FEED, F.col("status"), raw_record
        ),
    )


def screen_preference_feed(lines: DataFrame) -> ValidationResult:
    """Validate the headerless raw lines of the preferences feed."""
    return split_by_status(parse_preference_lines(lines))


def screen_list_feed(feed: DataFrame) -> ValidationResult:
    """Accept list rows that have a URL, and reject those with album or tag names but no URL."""
    has_url = F.col("object_storage_url").isNotNull()
    has_any_names = has_names(F.col("album_names")) | has_names(F.col("tag_names"))
    return ValidationResult(
        feed.filter(has_url),
        to_quarantine_rows(
            feed.filter(~has_url & has_any_names), LIST_FEED, "missing_url"
        ),
    )


def screen_pair_feed(feed: DataFrame) -> ValidationResult:
    """Accept pairs of two different URLs, and reject self-pairs and pairs with a null URL."""
    url_1 = F.col("object_storage_url_1")
    url_2 = F.col("object_storage_url_2")
    self_pairs = check_rules(feed, PAIR_FEED.rules).drop("rule_name")
    incomplete_pairs = feed.filter(url_1.isNull() | url_2.isNull())
    return ValidationResult(
        feed.filter(url_1 != url_2),
        to_quarantine_rows(self_pairs, PAIR_FEED, "self_pair").unionByName(
            to_quarantine_rows(incomplete_pairs, PAIR_FEED, "missing_url")
        ),
    )
