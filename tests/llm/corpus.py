"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()
# Column names that the operators use internally, for testing name collisions.
_CONFLICTING_COLUMNS = """
    count score kept component component_id tile bucket signature tree row lines line origin dropped n_lines leaf
    template window place word words rare matches labels toxic key host path listed rule verdict token_ids given
    turns written index item_id start end replacement
"""


def random_text(rng: Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


LONG_TEXT = "\n".join([random_text(Random(0), 60_000), "x" * 300_000])
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (4, "\0"),
    (5, "Twice the same row"),
    (5, "Twice the same row"),
    (6, "one id"),
    (6, "and two texts 😀 確認 İß"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, LONG_TEXT),
]


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMNS.split()
            if name not in rows.columns
        }
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS))


def save(data_dir: Path, name: str, rows, schema: str) -> str:
    pq.write_table(arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def read_sample_texts(data_dir: Path) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
