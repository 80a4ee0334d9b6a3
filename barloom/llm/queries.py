"""Queries that run each operator on its full table with production settings. Each takes ``(spark, tables_dir)``."""

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    bpe,
    decontamination,
    language,
    main_text,
    minhash,
    mixing,
    neighbours,
    spherical_caps,
    substrings,
    toxicity,
    warc,
)
from barloom.llm.staging import settle
from barloom.llm.words import word_count
from barloom.sinks.output import Output

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5
# Hold out 20% of the documents from training for model evaluation.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """Broadcast the production tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR env variable."""
    return bpe.broadcast_tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def plan_word_mix(documents: DataFrame) -> DataFrame:
    """Plan the production data mix, with a corpus-sized word budget and round-robin source weights of 5, 2 and 1."""
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.plan_mix(doc_sizes, mixing.round_robin_weights(*SOURCE_WEIGHTS))


def fit_and_score_toxicity(
    spark: SparkSession, documents: DataFrame, tables_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled training split and add a ``score`` to every document."""
    train_labels = read(spark, tables_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    return toxicity.with_toxicity_score(
        documents, toxicity.fit_toxicity_model(documents, train_labels)
    )


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning the cleaned text and what was removed."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = substrings.remove_passages(
        documents, substrings.find_repeated_passages(documents)
    )
    return cleaned.select("doc_id", "removed_words", "passages", "text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    plan = plan_word_mix(read(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    decoded = bpe.encode(
        read(spark, tables_dir, "documents"),
        load_tokenizer(spark, tokenizer_dir),
        decoded=True,
    )
    return decoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        # to_json joins the ids with commas without allocating a string per id.
        "sha2(replace(substr(to_json(token_ids), 2), ']'), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster at cosine similarity >= 0.9."""
    return spherical_caps.find_near_duplicate_vectors(
        read(spark, tables_dir, "embeddings"), threshold=0.9
    )


def document_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at Jaccard similarity >= 0.8 over two-word shingles."""
    config = minhash.MinHashConfig(shingle_words=2, threshold=0.8)
    return minhash.find_near_duplicates(
        read(spark, tables_dir, "documents"), config
    ).drop("n_rows")


def archive_round_trip(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata.

    Writes ``archives`` and ``quarantine``, a log of unreadable byte ranges, to the output directory.
    """
    pages = read(spark, tables_dir, "pages")
    output = Output(spark, output_dir)
    archives = output.publish(
        "archives", lambda folder: warc.write_archives(pages, folder.path)
    )
    scanned = warc.scan_archives(spark, archives.path)
    scanned = settle(
        scanned.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload", "url"
        )
    )
    output.save("quarantine", warc.get_quarantine_log(scanned))
    records = warc.resolve_revisits(scanned, "payload_bytes")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = fit_and_score_toxicity(
        spark, read(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir
    )
    prediction_expr = f"CAST(score >= {TOXICITY_THRESHOLD} AS int) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages that explicitly mark up their article."""
    pages = read(spark, tables_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_token_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    documents = read(spark, tables_dir, "documents")
    predictions = language.identify_languages(
        documents,
        language.fit_language_model(documents.filter(f"NOT {HOLDOUT_CONDITION}")),
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "ambiguous"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = decontamination.compute_contamination(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    )
    return contamination.selectExpr(
        *("doc_id", "n_words", "n_hit", "CAST(size(item_ids) AS long) AS n_items"),
        *(
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
        ),
    )
