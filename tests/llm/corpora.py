"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import create_summary_table

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PYTHON_NODES = re.compile("Python|Pandas|Arrow|ExistingRDD")


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bdgklmnprstaeioué", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_summary_table(spark, rows, schema).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs escaping."""
    return df.withColumns({name: F.lit(f"own {name}") for name in (*names, "a.b `c`")})


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run ``sql`` in DuckDB against the named ``tables`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sort_rows(connection.sql(sql).fetchall())


def has_python_plan_nodes(df: DataFrame) -> bool:
    return bool(
        _PYTHON_NODES.search(df._jdf.queryExecution().executedPlan().toString())
    )


EDGE_CASE_DOCUMENTS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\x0b\x0c"),
    (9_004, "É é \u00a0 İ \U0001f6b2 K\x00K \u2028"),
    (9_005, generate_text("repeated row", 40)),
    (9_005, generate_text("repeated row", 40)),
    (None, generate_text("no id", 40)),
    (-(2**62), generate_text("very long", 60_000)),
]
