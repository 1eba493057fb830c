"""Read and write the analysed snapshot as CSV, the export format for dashboards and spreadsheets."""

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import ArrayType, StructField, StructType

from boardmood.files import exists
from boardmood.functions.tokens import parse_tokens, print_tokens
from boardmood.schemas import ANALYZED_ARTICLES, STRING, record
from boardmood.sources.editions import Publication
from boardmood.sources.first_lines import (
    read_first_line_per_file,
    read_distinct_first_lines,
)
from boardmood.sources.tables import create_empty_df

ANALYZED_SNAPSHOT = StructType(
    [field for field in ANALYZED_ARTICLES if field.name != "table_day"]
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
COLUMN_ALIASES = {"date": "created_at"}

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
# By default the parser uses NUL as charToEscapeQuoteEscaping and drops it from quoted fields.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "multiLine": True,
}
# Multi-line CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 100_000

Header = tuple[str, ...]


def write_csv(df: DataFrame, output_dir: str, byte_order_mark: bool = False) -> None:
    """Append rows to a directory as CSV files with a header. Spreadsheets need the byte order mark to detect UTF-8."""
    column_names = list(df.columns)
    if byte_order_mark:
        column_names[0] = BYTE_ORDER_MARK + column_names[0]
    csv_df = df.select(*map(_serialize_field, df.schema)).toDF(*column_names)
    csv_df.write.options(
        header=True, maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    ).csv(output_dir, mode="append")


def publish_snapshot(
    analyzed_df: DataFrame, location: str, byte_order_mark: bool = False
) -> None:
    """Atomically replace the snapshot at ``location`` with the given analysed articles."""
    with Publication.at(
        analyzed_df.sparkSession, location
    ).new_edition() as version_dir:
        write_csv(
            analyzed_df.select(*ANALYZED_SNAPSHOT.names), version_dir, byte_order_mark
        )


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a published snapshot, a directory of CSV files or a single file, and cast it to ``schema``.

    Each file is parsed by its own header, which may start with a byte order mark and may use ``date`` as an alias of
    ``created_at``. Empty strings and missing columns load as null, and a missing location gives an empty DataFrame.
    Header detection reads only first lines, so the data is scanned once.
    """
    publication = Publication(spark, location)
    path = publication.current() if publication.has_editions() else location
    if not path or not exists(spark, path):
        return create_empty_df(spark, schema)
    paths_by_header = (
        _group_files_by_header(spark, path)
        if path == location
        else _read_version_header(spark, path)
    )
    dfs = []
    for header, paths in sorted(paths_by_header.items()):
        if len(set(header)) < len(header):
            raise ValueError(f"{paths[0]} names a column twice.")
        raw_df = (
            spark.read.schema(record(**dict.fromkeys(header, STRING)))
            .options(**_CSV_READ_OPTIONS)
            .csv(paths)
        )
        dfs.append(
            raw_df.select(
                *(
                    _deserialize_field(field, header).alias(field.name)
                    for field in schema
                )
            )
        )
    return reduce(DataFrame.union, dfs) if dfs else create_empty_df(spark, schema)


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of :func:`publish_snapshot`.

    CSV cannot represent null, so empty strings load as null in every column except ``clean_content``.
    """
    return read_csv(spark, location, ANALYZED_SNAPSHOT).fillna({"clean_content": ""})


def _parse_header(line: str) -> Header:
    [raw_names] = csv.reader([line.removeprefix(BYTE_ORDER_MARK)])
    return tuple(
        COLUMN_ALIASES.get(name, name)
        for name in (raw.lstrip(BYTE_ORDER_MARK) for raw in raw_names)
    )


def _read_version_header(
    spark: SparkSession, version_dir: str
) -> dict[Header, list[str]]:
    """Read the header from any one file of a version. A single job wrote all the files, so their headers match."""
    return {
        _parse_header(row.value): [version_dir]
        for row in spark.read.text(version_dir).take(1)
    }


def _group_files_by_header(
    spark: SparkSession, location: str
) -> dict[Header, list[str]]:
    """Group file paths by header. If all files share one header, map it to ``location`` itself."""
    headers = set(map(_parse_header, read_distinct_first_lines(spark, location)))
    if len(headers) <= 1:
        return dict.fromkeys(headers, [location])
    paths_by_header = defaultdict(list)
    for path, line in read_first_line_per_file(spark, location):
        paths_by_header[_parse_header(line)].append(path)
    return paths_by_header


def _serialize_field(field: StructField) -> Column:
    value = col(field.name)
    return (
        print_tokens(value)
        if isinstance(field.dataType, ArrayType)
        else value.cast("string")
    )


def _deserialize_field(field: StructField, header: Header) -> Column:
    raw_value = (
        nullif(col(field.name), lit(""))
        if field.name in header
        else lit(None).cast("string")
    )
    return (
        parse_tokens(raw_value)
        if isinstance(field.dataType, ArrayType)
        else raw_value.cast(field.dataType)
    )
