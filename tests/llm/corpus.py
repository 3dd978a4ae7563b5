"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from pacemark.llm.tokens import TOKEN_DTYPE, Encoder

Document = tuple[int | None, str | None, str | None]

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "address code count fingerprint first group header ids key length node number payload place rank row score "
    "secrets size spans start taken tile a.b"
).split()

_SYLLABLES = "th er an in on re ed nd ha at en es ou ing tion é ñ ß".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def generate_documents(count: int, longest: int = 300) -> list[Document]:
    rng = random.Random(count)
    return [
        (n, generate_text(rng.randint(1, longest), n), rng.choice("aaabbc"))
        for n in range(count)
    ]


def generate_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, a very long text, duplicate rows and ids, and extreme id values."""
    return [
        (1000, None, "a"),
        (1001, "", None),
        (1002, " \t\n\x0b\x0c\r ", "b"),
        (1003, "One", ""),
        (1004, generate_text(30_000, 4), "a"),
        (1005, "a row that comes twice", "b"),
        (1005, "a row that comes twice", "b"),
        (1005, "the same id with another text", None),
        (None, "a text without an id", "c"),
        (None, None, None),
        (
            -7,
            "ÉCOLE no break \U0001f600 \x00 日本語 のテキスト <|endoftext|> it's",
            "é",
        ),
        (2**63 - 1, "x" * 3000, "\U0001f600"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS}
        | {"tags": expr("map('k', 1)")}
    )


def create_df(
    spark: SparkSession,
    rows: list[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(partitions))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def encode_with_reference_tokenizer(
    encoder: Encoder, texts: Iterable[str | None]
) -> list[bytes]:
    """Encode each whole text directly with the ``tokenizers`` library and append the end-of-text token id."""
    encodings = Tokenizer.from_str(encoder.definition).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, encoder.end_id], TOKEN_DTYPE).tobytes()
        for encoding in encodings
    ]
