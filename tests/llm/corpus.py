"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lauter.sources.tables import local_table

SYLLABLES = "ka lo mi re su ta ne po vi da ge hu ñe çà ßu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   spaces \n\n lines\n",
    "naïve 🍺 日本語 \x00 nul\u00a0\u00a0 nbsp\u3000 \nwide\u2003\nem \x1c sep\x85 next",
    "it's we'll 12,5 x²  <|endoftext|> <s> done \n",
    "x" * 5000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a random word sequence with almost no repeated 5-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return local_table(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan contains a node that requires Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))
