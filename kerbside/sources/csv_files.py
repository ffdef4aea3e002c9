"""CSV I/O in the analysts' dialect: UTF-8, a header row, ``NA`` for null and doubled inner quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.parsing import parse_as
from kerbside.operators.columns import normalize_column_names
from kerbside.operators.dictionaries import column_types

NULL_TEXT = "NA"

# Values may contain line breaks, so the files are not splittable and are kept small.
ROWS_PER_FILE = 500_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_TEXT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files with the same header, treating ``NA`` and empty strings as null.

    The schema is never inferred: without ``schema`` every column is a string. A header or value
    that does not match the schema raises an error.
    """
    reader = spark.read.options(
        **_DIALECT,
        emptyValue=NULL_TEXT,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema=schema)


def read_typed_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    variable_types: DataFrame,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files, normalize column names and apply the types from the variable dictionary.

    Raises ``ValueError`` if any ``required`` column is missing.
    """
    raw_df = normalize_column_names(read_csv(spark, path))
    if missing_columns := [name for name in required if name not in raw_df.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    types = column_types(variable_types, raw_df.columns)
    return raw_df.withColumns(
        {name: parse_as(F.col(name), types[name]) for name in raw_df.columns}
    )
