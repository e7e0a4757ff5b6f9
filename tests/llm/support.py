"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row spans names fingerprint root first count block shard draw cohort point kept n_words "
    "length start piece host path rule verdict digest score quality redacted _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï\u00a0cödé \U0001f600 İ\u2003x\0y",
    "\n\na\vb\fc\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int, line_words: int = 25) -> str:
    """Generate deterministic synthetic text with varied words, sentences and lines."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu é".split()
    parts = []
    for position in range(1, words + 1):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        separator = (
            ".\n"
            if position % line_words == 0
            else rng.choice([" "] * 9 + [", ", ". "])
        )
        parts.append(word + separator)
    return "".join(parts).rstrip()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with a constant language and source."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({"lang": F.lit("en"), "source": F.lit("web")})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(sf_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{sf_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows and count the occurrences of each, converting list values to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
