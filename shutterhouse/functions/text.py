"""Parse boolean flags, name lists and CSV fields, and normalize strings for comparison."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean string values accepted in feeds.
TRUE_STRINGS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_STRINGS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

# A CSV field is either fully quoted, with inner quotes doubled, or has no commas or quotes.
# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CSV_FIELD = f'("{_QUOTED_TEXT}"|[^,"]*+)'

# Matches one name in a comma-separated list, excluding leading and trailing spaces.
_LIST_NAME = "[^, ](?:[^,]*[^, ])?"


def lower_ascii(text: Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(_is_ascii(text), F.lower(text)).otherwise(translated)


def parse_flag(text: Column) -> Column:
    """Parse a boolean, ignoring surrounding spaces and ASCII case; null if missing or invalid."""

    def matches_any(values: tuple[str, ...]) -> Column:
        return text.rlike(rf"(?i)\A *+(?:{'|'.join(values)}) *+\z")

    return F.when(matches_any(FALSE_STRINGS), False).when(
        matches_any(TRUE_STRINGS), True
    )


def split_names(name_list: Column) -> Column:
    """Split a comma-separated list into an array of names, keeping duplicates.

    Spaces are trimmed and empty names dropped. Tabs, line breaks and quotes are preserved.
    """
    return F.regexp_extract_all(name_list, F.lit(_LIST_NAME), 0)


def has_names(name_list: Column) -> Column:
    """Check whether a list contains at least one name; false for a null list."""
    return F.coalesce(name_list.rlike(_LIST_NAME), F.lit(False))


def fits_in_list(name: Column) -> Column:
    """Check whether a name round-trips through `split_names` unchanged."""
    return (name != "") & ~name.contains(",") & (F.trim(name) == name)


def fold_name(name: Column) -> Column:
    """Trim whitespace, normalize to Unicode NFC and lowercase. Accents are preserved."""
    trimmed = F.btrim(name, F.lit(" \t\r\n"))
    # Spark has no Unicode normalization function, but it bundles ICU for collation support.
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), trimmed, F.lit(False)
    )
    return F.lower(F.when(~_is_ascii(name), normalized).otherwise(trimmed))


def split_csv_fields(record: Column, width: int) -> Column:
    """Split a CSV record, keeping quotes; null unless it has exactly `width` well-formed fields."""
    is_well_formed = record.rlike(rf"\A{','.join([_CSV_FIELD] * width)}\z")
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"{_CSV_FIELD},"), 1
    )
    split_fields = F.split(record, ",")
    unquoted = F.when(
        ~record.contains('"'), F.when(F.size(split_fields) == width, split_fields)
    )
    return unquoted.when(is_well_formed, fields)


def can_start_multiline_record(line: Column) -> Column:
    """Check whether a line can start a multiline CSV record."""
    return line.rlike(rf'\A(?:{_CSV_FIELD},)*+"{_QUOTED_TEXT}\z')


def can_end_multiline_record(line: Column) -> Column:
    """Check whether a line can end a multiline CSV record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_CSV_FIELD})*+\r?\z')


def is_csv_record(text: Column) -> Column:
    """Check whether a string is a well-formed CSV record with any number of fields."""
    return text.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\r?\z")


def unquote(field: Column) -> Column:
    """Unquote a CSV field. An empty field is null if unquoted, or an empty string if quoted."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def as_json(*columns: str) -> Column:
    """Serialize the given columns as a JSON object, preserving nulls and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(F.struct(*columns), options)


def _is_ascii(text: Column) -> Column:
    """Check whether a string is ASCII-only, which allows a much faster code path."""
    return F.octet_length(text) == F.length(text)
