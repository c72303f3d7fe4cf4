"""Production settings for the corpus jobs, shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from strikemart.llm.byte_bpe import BytePairCodec, read_ranks
from strikemart.llm.mixing import MixtureLevel, mix_documents
from strikemart.llm.toxicity import ToxicityModel, fit_to_labels
from strikemart.llm.url_filter import ALLOW, BLOCK, UrlRule
from strikemart.llm.word_tokenizer import WordTokenizer

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Curated sources by domain; all other sources are treated as web text.
DOMAIN_SOURCES = {
    "encyclopedia": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17"),
    "forums": ("src18", "src19"),
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 9, "encyclopedia": 5, "books": 4, "forums": 2}),
    MixtureLevel("lang", {"en": 10, "de": 4, "fr": 4, "es": 4}),
    MixtureLevel("source"),
)
MIXTURE_SHARE = 0.8
MAX_EPOCHS = 2

# Columns included in each document's leaf hash in the manifest.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Embeddings are quantized to integers before whitening, with a large offset to keep them positive.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
WHITENED_COMPONENTS = 32

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size from 64 MB to 8 MB, unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8m")


def load_byte_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    return BytePairCodec(spark, read_ranks(_tokenizer_file(tokenizer_dir, RANK_FILE)))


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> WordTokenizer:
    return WordTokenizer(spark, _tokenizer_file(tokenizer_dir, WORD_TOKENIZER_FILE))


def held_out() -> Column:
    """Flag the 20% of documents whose labels are excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_to_labels(documents, labels.filter(~held_out()))


def training_mixture(documents: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Sample documents for training, adding `domain`, `epoch` and `draw` columns.

    Budgets are measured in `tokens`, which defaults to the token count from `load_byte_codec`.
    """
    if tokens is None:
        tokens = load_byte_codec(documents.sparkSession).token_count()
    source = col("source")
    curated = [
        when(source.isin(*names), domain) for domain, names in DOMAIN_SOURCES.items()
    ]
    with_domain = documents.withColumn("domain", coalesce(*curated, lit("web")))
    return mix_documents(
        with_domain,
        MIXTURE_LEVELS,
        share=MIXTURE_SHARE,
        max_epochs=MAX_EPOCHS,
        tokens=tokens,
    )


def _tokenizer_file(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
