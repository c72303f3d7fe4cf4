"""Corpus pipeline: filter toxic documents, deduplicate, redact secrets, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from strikemart.llm import recipe
from strikemart.llm.frames import apply_preserving_columns, stage_and_cleanup
from strikemart.llm.secret_scan import redact_secrets, scan_secrets
from strikemart.llm.simhash import drop_near_duplicates
from strikemart.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. Keep null and empty texts."""
    return drop_toxic(docs, recipe.train_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the lowest ID in each.

    Texts with no words form a single cluster.
    """
    recipe.use_small_batches(spark)
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples, and update `n_chars`. No rows are dropped."""

    def redact(df: DataFrame) -> DataFrame:
        n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
        return redact_secrets(scan_secrets(df)).withColumn("n_chars", n_chars)

    return apply_preserving_columns(
        docs, ["doc_id", "text", "source", "n_chars"], redact
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with token budgets based on the final stage's tokenizer.

    Rows from low-resource sources appear once per epoch in which they are sampled. Source and
    language pairs with only null or empty texts are excluded.
    """
    recipe.use_small_batches(spark)
    return apply_preserving_columns(
        docs, ["doc_id", "text", "lang", "source"], recipe.training_mixture
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and a round-trip check. Null text is treated as empty."""
    recipe.use_small_batches(spark)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    tokens_df = recipe.load_byte_codec(spark).encode_verified(docs)
    return tokens_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("mixing", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    A stage's input and intermediate tables are released once its output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return recipe.read_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        return stage_and_cleanup(
            lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
