"""Readers and parsers for the raw format: headerless, unquoted, ``::``-delimited UTF-8 text.

A ratings line is ``user::movie::rating::seconds`` and a catalog line is ``movie::title::genres``.
The parsers accept any batch or streaming DataFrame with a ``line`` column.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from ratewright.functions.ratings import is_in_rating_range

SEPARATOR = "::"
LINE_SCHEMA = "line string"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class _NumericFormat(NamedTuple):
    pattern: str
    data_type: str


# Numbers are ASCII digits, possibly padded with spaces. Eighteen digits always fit in a bigint.
_INTEGER = _NumericFormat(r" *[0-9]{1,18} *", "bigint")
_DECIMAL = _NumericFormat(r" *[0-9]+(?:\.[0-9]+)? *", "double")
_RATING_FIELDS = {
    "user_id": _INTEGER,
    "movie_id": _INTEGER,
    "rating": _DECIMAL,
    "ts": _INTEGER,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column, accepting LF or CRLF line endings."""
    return (
        spark.read.schema(LINE_SCHEMA)
        .text(path, lineSep="\n")
        .select(_strip_carriage_return())
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_lines``, adding a ``line_id`` that sorts by file path and line position."""
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    lines = spark.read.schema(LINE_SCHEMA).text(path, lineSep="\n")
    return lines.select(line_id.alias("line_id"), _strip_carriage_return())


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the text files arriving under ``path`` into a ``line`` column."""
    reader = spark.readStream.schema(LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(path, lineSep="\n").select(_strip_carriage_return())


def escape_lines_for_write(lines: DataFrame) -> DataFrame:
    """Escape lines so they round-trip unchanged when written as one text file per partition.

    The readers strip one trailing CR per line and one leading byte-order mark (BOM) per file, so
    these characters are doubled when they occur in those positions.
    """
    line = col("line")
    # The low 33 bits of this id hold the row number within the partition.
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    extra_bom = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    extra_cr = when(line.endswith("\r"), "\r")
    return lines.select(concat_ws("", extra_bom, line, extra_cr).alias("line"))


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid ratings lines into typed rows, dropping invalid lines without raising."""
    return lines.filter(_is_valid_line()).select(
        *map(_extract_rating_field, _RATING_FIELDS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid ratings lines unchanged, with the first failed check as ``reason``.

    Lines that are empty or contain only spaces are neither valid nor rejected.
    """
    fields = split("line", SEPARATOR)

    def get_raw_field(name: str) -> Column:
        return get(fields, list(_RATING_FIELDS).index(name))

    def is_malformed(name: str) -> Column:
        return ~_is_full_match(get_raw_field(name), _RATING_FIELDS[name].pattern)

    reason = (
        when(size(fields) != len(_RATING_FIELDS), "field_count")
        .when(is_malformed("user_id"), "user_id")
        .when(is_malformed("movie_id"), "movie_id")
        .when(is_malformed("rating"), "rating")
        .when(
            ~is_in_rating_range(get_raw_field("rating").try_cast("double")), "off_scale"
        )
        .otherwise("ts")
    )
    return lines.filter((trim("line") != "") & ~_is_valid_line()).withColumn(
        "reason", reason
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id`` (null if invalid) and the raw ``title`` and ``genres`` columns.

    A missing title or genres field becomes an empty string. Extra separators stay in ``genres``.
    """
    fields = split("line", SEPARATOR, 3)
    movie_id = when(
        _is_full_match(fields[0], _INTEGER.pattern),
        fields[0].try_cast(_INTEGER.data_type),
    )
    return lines.withColumns(
        {
            "movie_id": movie_id,
            "title": coalesce(get(fields, 1), lit("")),
            "genres": coalesce(get(fields, 2), lit("")),
        }
    )


def deduplicate_movies(parsed_df: DataFrame) -> DataFrame:
    """Return the record with the highest ``line_id`` for each non-null ``movie_id``."""
    latest_record = max_by(struct("title", "genres"), "line_id").alias("last")
    valid_df = parsed_df.filter(isnotnull("movie_id"))
    return valid_df.groupBy("movie_id").agg(latest_record).select("movie_id", "last.*")


def _strip_carriage_return() -> Column:
    line = col("line")
    stripped = left(line, length(line) - 1)
    return when(line.endswith("\r"), stripped).otherwise(line).alias("line")


def _is_valid_line() -> Column:
    """Validate a ratings line using a single regex, so only invalid lines need to be split."""
    line_pattern = SEPARATOR.join(fmt.pattern for fmt in _RATING_FIELDS.values())
    return _is_full_match(col("line"), line_pattern) & is_in_rating_range(
        _extract_rating_field("rating")
    )


def _extract_rating_field(name: str) -> Column:
    """Extract and cast a field from a well-formed ratings line."""
    prefix = substring_index("line", SEPARATOR, list(_RATING_FIELDS).index(name) + 1)
    raw_value = substring_index(prefix, SEPARATOR, -1)
    return raw_value.try_cast(_RATING_FIELDS[name].data_type).alias(name)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
