"""Run each corpus operator on its full table with production settings and summarize the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from strikemart.llm import recipe
from strikemart.llm.frames import stage
from strikemart.llm.line_frequency import remove_frequent_lines
from strikemart.llm.neighbours import find_nearest_neighbours
from strikemart.llm.page_quality import fit_quality
from strikemart.llm.recipe import read_table
from strikemart.llm.secret_scan import LIVE, PATTERNS, scan_secrets
from strikemart.llm.simhash import cluster_near_duplicates
from strikemart.llm.substring_dedup import remove_repeated_passages
from strikemart.llm.text_quality import METRIC_COLUMNS, with_text_quality
from strikemart.llm.texts import normalize_whitespace, text_or_empty
from strikemart.llm.token_store import read_token_store, write_token_store
from strikemart.llm.toxicity import THRESHOLD, score_toxicity
from strikemart.llm.url_filter import classify_urls
from strikemart.llm.whitening import fit_whitening, is_valid_vector, whiten
from strikemart.llm.wrapper_induction import extract_main_text
from strikemart.sources.scratch import scratch_folder


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, keep flag and digest after boilerplate removal."""
    cleaned = remove_frequent_lines(
        with_text_quality(read_table(spark, folder, "documents"))
    )
    is_kept = (col("kept") & ~col("base_failed")).alias("kept")
    return cleaned.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        is_kept,
        "removed_lines",
        "removed_share",
        length(text_or_empty()).cast("long").alias("cleaned_chars"),
        sha2(text_or_empty(), 256).alias("cleaned_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report secret spans, treating each document as a repository and its source as the owner.

    Base patterns report the full match, so an assignment's span starts at its keyword.
    """

    def adjust_start(span: Column) -> Column:
        start = when(span["kind"].isin(base_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        return span.withField("start", start)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [pattern.kind for pattern in PATTERNS if pattern.base]
    scanned = scan_secrets(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "secrets", sort_array(transform("secrets", adjust_start))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans(F.filter("secrets", lambda span: span["status"] == LIVE)).alias(
            "live_spans"
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page, basing host reputation on the rate of low-quality pages.

    The page classifier is trained on the documents' quality labels.
    """
    pages, *training_tables = (
        read_table(spark, folder, name) for name in ("pages", "documents", "labels")
    )
    predictions = pages.select(
        "url", fit_quality(*training_tables).is_bad_page("html").alias("bad")
    )
    verdicts = classify_urls(pages, predictions, recipe.URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def byte_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    codec = recipe.load_byte_codec(spark, tokenizer_dir)
    return codec.round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read back and summarize each document."""
    tokenizer = recipe.load_word_tokenizer(spark, tokenizer_dir)
    ids = tokenizer.encode("text", recipe.END_OF_DOCUMENT_ID).alias("token_ids")
    tokens = read_table(spark, folder, "documents").select("doc_id", ids)
    path = scratch_folder(spark, "tokens")
    write_token_store(tokens, path, tokenizer.id_bytes)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Training excludes held-out labels."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(
        documents, recipe.train_toxicity_model(documents, folder)
    ).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def training_mixture(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a row per sampled document and epoch, with its stratum, sort key and token count."""
    n_tokens = (
        recipe.load_byte_codec(spark, tokenizer_dir).token_count().alias("n_tokens")
    )
    documents = stage(
        read_table(spark, folder, "documents").select(
            "doc_id", "lang", "source", n_tokens
        )
    )
    sampled = recipe.training_mixture(documents, col("n_tokens"))
    return sampled.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "repeats")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, using per-host wrapper induction."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_blocks")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding to steps of 1/64 and return its top 32 whitened components.

    `deviation` is the exact squared distance from the mean, multiplied by n squared. It is null on
    64-bit overflow, and a vector is dropped if any of its quantized values overflows.
    """

    def quantize(value: Column) -> Column:
        steps = floor(value.cast("double") * recipe.GRID_STEPS)
        return try_add(steps, lit(recipe.GRID_ORIGIN))

    valid_embeddings = read_table(spark, folder, "embeddings").filter(
        is_valid_vector("embedding")
    )
    points = valid_embeddings.select(
        "vec_id", transform("embedding", quantize).alias("x")
    )
    model = fit_whitening(points, recipe.WHITENED_COMPONENTS, "x")
    valid_points = points.filter(model.fits("x"))
    n = lit(model.count).cast("long")
    sums = (
        valid_points.select(posexplode("x"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    totals = array(*[lit(total) for _, total in sorted(sums)]).cast("array<long>")
    diffs = zip_with(
        "x", totals, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(valid_points.withColumn("deviation", deviation), model, "x")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(variance_ratios, "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )
