"""Small test corpora with edge cases. All texts here, including PII and abusive content, are synthetic."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changelake.session import create_local_df

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "12 345 !?",
    "́",
    "It's we'LL they're 'll ''s \n'd  two  blanks   wide\x00nul\x1c\x85end  ",
    "Größe ÉTÉ İstanbul 漢字かな 😀👩‍👩‍👧 नमस्ते ٣٤ ½",
    "before <|endoftext|><|endoftext|>'s after <|endof",
    "text|>",
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "results key score fingerprint digest more identity changed n_tokens n_words contaminated redacted decoded "
    "sections payload size content anchor start node rank block toxic"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns to test for name collisions."""
    records = zip(ids or range(len(texts)), texts, strict=True)
    return with_conflicting_columns(
        create_local_df(spark, records, "doc_id long, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables to ``data_dir`` and return its path. Missing columns are null and missing tables are empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row, strict=False)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
