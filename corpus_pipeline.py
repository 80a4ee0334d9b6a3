"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input
tables. All but the last preserve the columns of ``docs``, including any extra columns regardless
of their names. Stages process texts of any length without truncation, and empty input yields empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe, minhash, mixing, substrings
from barloom.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_and_score_toxicity,
    load_tokenizer,
    plan_word_mix,
    read,
)
from barloom.session import session_builder
from barloom.sinks.output import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a classifier trained on the labelled documents.

    Null texts, empty texts and non-toxic duplicates are kept.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    non_toxic = fit_and_score_toxicity(spark, packed, sf_dir).filter(
        F.col("score") < TOXICITY_THRESHOLD
    )
    return _select_document_columns(docs, non_toxic.select("row.*", "text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts never match and are kept, as are rows with a null ID.
    """
    return _select_document_columns(
        docs,
        minhash.drop_near_duplicates(
            docs, minhash.MinHashConfig(shingle_words=5, threshold=0.8)
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left empty.

    If present, ``n_chars`` is recomputed for modified texts. All other rows are unchanged, including null or empty texts.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    cleaned = substrings.remove_passages(
        packed, substrings.find_repeated_passages(docs)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("IF(removed_words > 0, length(text), row.n_chars)")
        )
    return _select_document_columns(
        docs,
        cleaned.filter("removed_words = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, so that every source meets its target word count.

    Copies keep their ID. A null source is treated as a separate source, and documents with no words are excluded.
    """
    return mixing.apply_mix(docs, plan_word_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, n_tokens and the decoded ``text``. Null text is treated as empty."""
    encoded = bpe.encode(docs, load_tokenizer(spark), decoded=True)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet under the stage name and read back."""
    docs = read(spark, sf_dir, "documents")
    output = Output(spark, output_dir)
    for name, stage in STAGES:
        docs = output.save(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets each stage's result")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.tables, args.output)


def _select_document_columns(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


if __name__ == "__main__":
    main()
