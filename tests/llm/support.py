"""Shared helpers for the corpus operator tests. All test texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftline.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on ul".split()

# Column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score label draw fold spans fingerprint component_id root key mask count row item_id host path rule verdict "
    "template shape purity page site templates rank query_id token_ids n_tokens start shard"
).split()


def prose(seed: object, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, some of them frequent, deterministically from the seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus columns that collide with the operators' column names."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in CONFLICTING_COLUMN_NAMES that is not already present."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
