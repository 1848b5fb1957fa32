"""Read and write CSV files with a header row.

Spark's defaults can silently corrupt data: a malformed number becomes null, which here would turn a sold barcode
into an unused one, ``12D`` is parsed as a number, and file names are treated as glob patterns. These readers
avoid all three.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import PurePosixPath

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.errors import InputError
from tallygate.functions import csv_text
from tallygate.functions.columns import named
from tallygate.functions.text import row_to_text
from tallygate.operators.joins import skew_join
from tallygate.sources.folders import exists, resolve_literal_path, materialize

# Sorting the output of `load_columns` by these columns restores the original line order.
FILE_ORDER_COLUMNS = ("split_no", "row_no")
# Output column of `load_columns` that holds the unrequested fields, serialized as a text record.
EXTRA_FIELDS = "extra_fields"

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False, "columnPruning": False}

# Substrings of Spark error messages that indicate bad input rather than a cluster failure, most informative first.
_PARSE_ERROR_MARKERS = (
    "CAST_INVALID_INPUT",
    "CSV header",
    "MALFORMED_CSV_RECORD",
    "MALFORMED_RECORD_IN_PARSING",
    "TextParsingException",
    "not a gzip file",
    "incorrect header check",
    "Unexpected end of input stream",
)


def make_read_error(path: object, cause: str) -> InputError:
    """Build the :class:`InputError` used to report any failure to read a file."""
    name = PurePosixPath(path).name if isinstance(path, (str, os.PathLike)) else path
    return InputError(f"Unable to read file {name}: {cause}")


@contextmanager
def _translate_read_errors(path: object) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise make_read_error(path, error.getMessage()) from error
    except (PySparkException, Py4JJavaError) as error:
        lines = str(error).splitlines()
        cause = next(
            (
                line.strip()
                for marker in _PARSE_ERROR_MARKERS
                for line in lines
                if marker in line
            ),
            None,
        )
        if cause is None:
            raise
        raise make_read_error(path, cause) from error


def require_file(spark: SparkSession, path: str | os.PathLike) -> None:
    if not isinstance(path, (str, os.PathLike)) or path == "":
        raise make_read_error(path, "not a path.")
    if not exists(spark, os.fspath(path)):
        raise make_read_error(path, f"{path} does not exist.")


def _read_text(
    spark: SparkSession, path: str | os.PathLike, multi_line: bool
) -> DataFrame:
    require_file(spark, path)
    source, options = resolve_literal_path(spark, os.fspath(path))
    reader = spark.read.options(**_DIALECT_OPTIONS, **_STRICT_OPTIONS, **options)
    with _translate_read_errors(path):
        raw_df = reader.csv(source)
        if not raw_df.columns:
            raise make_read_error(path, "it has no header.")
        if not multi_line:
            return raw_df
        # Without an explicit line separator, the parser normalizes line breaks inside quoted fields.
        (first_line,) = spark.read.options(**options).text(source, lineSep="\n").first()
        return reader.csv(
            source,
            raw_df.schema,
            multiLine=True,
            lineSep="\r\n" if first_line.endswith("\r") else "\n",
        )


def read_csv(
    spark: SparkSession,
    path: str | os.PathLike,
    infer_types: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, without glob expansion. Empty fields become null.

    A single pass validates every line and infers each column's type as the first of bigint, double and boolean
    that fits all its values, falling back to string. Without ``infer_types``, all columns are strings.
    ``multi_line`` allows line breaks in quoted values, but makes files non-splittable.

    :raises InputError: if ``path`` is not a path, does not exist, has no header or has a malformed line.
    """
    raw_df = _read_text(spark, path, multi_line)
    with _translate_read_errors(path):
        types = raw_df.agg(
            *(_infer_type(named(name)) for name in raw_df.columns)
        ).first()
    if not infer_types:
        return raw_df
    return raw_df.select(
        *(
            named(name).cast(data_type).alias(name)
            for name, data_type in zip(raw_df.columns, types, strict=True)
        )
    )


def _infer_type(value: Column) -> Column:
    is_integer = csv_text.matches_pattern(value, "-?[0-9]++")
    type_checks = {
        "bigint": is_integer & value.try_cast("bigint").isNotNull(),
        # Longer integers could lose precision as doubles.
        "double": F.when(is_integer, F.length(value) <= 15).otherwise(
            csv_text.matches_pattern(value, csv_text.DOUBLE_PATTERN)
        ),
        "boolean": F.lower(value).isin("true", "false"),
    }
    candidate_types = (
        F.when(F.bool_and(F.when(value.isNotNull(), check)), data_type)
        for data_type, check in type_checks.items()
    )
    return F.coalesce(*candidate_types, F.lit("string"))


def load_columns(
    spark: SparkSession,
    path: str | os.PathLike,
    column_types: Mapping[str, str | None],
    multi_line: bool = False,
) -> DataFrame:
    """Load the columns in ``column_types`` by name and cast them, adding file order columns and any extra fields.

    The CSV is parsed once and materialized in the shared folder, so any malformed line raises
    :class:`InputError` here, before the caller has written anything. A column of type ``None`` becomes bigint only
    if every value round-trips through bigint unchanged, and remains a string otherwise.
    """
    raw_df = _read_text(spark, path, multi_line)
    if missing_columns := [name for name in column_types if name not in raw_df.columns]:
        raise make_read_error(
            path,
            f"it lacks column {', '.join(missing_columns)}; it has {raw_df.columns}.",
        )
    typed_columns = {
        name: (
            _strict_cast(name, data_type) if data_type else _parse_number_or_text(name)
        )
        for name, data_type in column_types.items()
    }
    fields = [value.alias(name) for name, value in typed_columns.items()]
    if extra_columns := [name for name in raw_df.columns if name not in column_types]:
        fields.append(row_to_text(extra_columns).alias(EXTRA_FIELDS))
    with _translate_read_errors(path):
        materialized_df = materialize(_with_file_order(raw_df, fields))
    return materialized_df.withColumns(
        {
            name: _resolve_column_type(materialized_df, name)
            for name, data_type in column_types.items()
            if not data_type
        }
    )


def _strict_cast(name: str, data_type: str) -> Column:
    """Cast a column, failing on invalid values whether or not ANSI mode is enabled."""
    value = named(name).try_cast(data_type)
    message = F.format_string(
        f"CAST_INVALID_INPUT: '%s' in column {name} is not of type {data_type}",
        named(name),
    )
    return F.when(
        named(name).isNotNull() & value.isNull(), F.raise_error(message)
    ).otherwise(value)


def _parse_number_or_text(name: str) -> Column:
    """Parse a value into a struct of its bigint ``number`` and, if that does not round-trip, the original ``text``."""
    number = named(name).try_cast("bigint")
    text = F.when(~number.cast("string").eqNullSafe(named(name)), named(name))
    return F.struct(number.alias("number"), text.alias("text"))


def _resolve_column_type(materialized_df: DataFrame, name: str) -> Column:
    number = named(name)["number"]
    text = named(name)["text"]
    # If all values are numeric, Parquet null count statistics let Spark answer this without scanning any rows.
    return (
        number
        if materialized_df.filter(text.isNotNull()).isEmpty()
        else F.coalesce(text, number.cast("string"))
    )


def _with_file_order(raw_df: DataFrame, fields: list[Column]) -> DataFrame:
    """Select ``fields`` and add sort keys that order rows by file name, split offset and position in the split."""
    df = raw_df.select(
        *fields,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_no"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    files = sorted(raw_df.inputFiles())
    if len(files) == 1:
        return df.drop("file")
    stride = (2**63 - 1) // len(files)
    file_offsets = pa.table(
        {"file": files, "file_start": [index * stride for index in range(len(files))]}
    )
    # The file listing and the metadata column differ in the number of slashes after the scheme.
    normalized_path = F.replace("file", F.lit(":///"), F.lit(":/"))
    joined_df = skew_join(
        df.withColumn("file", normalized_path),
        raw_df.sparkSession.createDataFrame(file_offsets).withColumn(
            "file", normalized_path
        ),
        ["file"],
        "left",
    )
    return joined_df.withColumn(
        "split_no", F.col("file_start") + F.col("split_no")
    ).drop("file", "file_start")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of part files, each with a header. Nulls become empty fields; whitespace is preserved."""
    df.write.options(**_DIALECT_OPTIONS, lineSep="\n").csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv` with the given schema."""
    source, options = resolve_literal_path(spark, path)
    return (
        spark.read.options(
            **_DIALECT_OPTIONS, **_STRICT_OPTIONS, **options, lineSep="\n"
        )
        .schema(schema)
        .csv(source)
    )
