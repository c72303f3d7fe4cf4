"""Small corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    " lead and\u00a0trail\u2003stay\x1cjoined \n",
    "İstanbul ǅ ΣΑΣ straße e\u0301te\u0301 😀😀 𝒳 中文字符 \x00 nul",
    "it's 12345 they'll\n\n\n   x\t\ty  <|endoftext|> a|b #1 &c",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text made of synthetic alphabetic words."""
    randrange = random.Random(str(seed)).randrange
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    return " ".join(
        "a" + str(randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, source[, lang]]) rows."""

    def to_record(
        doc_id: int, text: str, source: str = "site", lang: str = "en"
    ) -> dict:
        values = [doc_id, text, lang, source, None if text is None else len(text)]
        return dict(zip(DOCUMENTS.names, values))

    return pa.Table.from_pylist([to_record(*row) for row in rows], DOCUMENTS)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], tasks: int = 3
) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).coalesce(tasks)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or need escaping."""
    return df.withColumns({name: lit("mine") for name in ("row_key", "a.b`c", *names)})


def still_mine(row: object, *names: str) -> bool:
    return all(row[name] == "mine" for name in ("row_key", "a.b`c", *names))
