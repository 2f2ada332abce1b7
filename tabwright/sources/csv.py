"""CSV files with a header line.

Quoting follows RFC 4180: fields are enclosed in double quotes when needed and an inner
quote is doubled, so quoted commas stay inside a field.  Empty unquoted fields are nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options shared by the reader and the writer: comma separator, double-quote quoting with
# doubled inner quotes, white space kept as data, empty field = null.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read CSV files with a header.

    Without ``schema`` the column types are inferred from the files (one extra pass over
    the data); pass an explicit schema in production to skip it.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV part files with a header line each; nulls become empty fields.

    Non-empty strings that would read back as null (the empty string) are quoted.
    """
    (
        df.write.options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("emptyValue", '""')
        .mode("errorifexists")
        .csv(path)
    )
