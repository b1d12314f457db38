"""Lossless reading and writing of semicolon-delimited CSV files with a header row."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripledger.sources.datasets import SCHEMAS

# Quotes are escaped by doubling and backslashes are literal. An empty field is null and "" is an
# empty string. Setting lineSep explicitly preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# About 40 MB of trip records per file.
_ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class TextLayout:
    """The schema and line format of a producer's CSV files.

    Spark cannot split a file across tasks in multiline mode, so producers of very large files
    should avoid line breaks in values.
    """

    schema: str = SCHEMAS["trips_raw"]
    line_end: str = "\n"
    breaks_in_values: bool = True


def read_text_files(spark: SparkSession, path: str, layout: TextLayout) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    return (
        spark.read.schema(layout.schema)
        .options(**_CSV_OPTIONS)
        .options(lineSep=layout.line_end, multiLine=layout.breaks_in_values)
        # With the default nullValue, the reader would also parse "" as null.
        .options(nullValue=uuid4().hex, enforceSchema="false", mode="FAILFAST")
        .csv(path)
    )


def write_text_files(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory in the CSV format that `read_text_files` expects.

    Values may contain line breaks, so the files are not splittable. Rows per file are capped so
    that larger datasets produce more files rather than larger ones.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
