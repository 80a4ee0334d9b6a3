"""Score toxicity by comparing two Kneser-Ney bigram models, one of toxic and one of ordinary text.

Toxic examples are scarce, so two independent models would differ mostly by sampling noise. Both
models therefore use the *pooled* counts of all labelled text, except for *marked* terms: words, stems
and bigrams that are far more frequent in toxic text, across many distinct contexts. Counting distinct
contexts instead of occurrences prevents duplicates of one document from marking its words. Every
training word is in the vocabulary. An out-of-vocabulary (OOV) word backs off to its stem if the stem
is marked, and otherwise to a single OOV token.

The model is fitted on a bounded sample and stored in DataFrames without pruning. A text's
log-likelihood ratio is a sum of term weights, one for each of its words, stems, contexts and
bigrams. The most frequent terms (the head) are broadcast, and the rest (the tail) are joined.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.kernels import (
    GOLDEN_GAMMA,
    map_slices,
    mix64,
    offsets_to_parent_indices,
    run_offsets,
    share,
    make_text_udf,
)
from barloom.llm.key_filter import KeyFilter
from barloom.llm.staging import get_broadcast_threshold, broadcast_if_small, settle
from barloom.llm.words import PUNCTUATION_TABLE, Words

_CLASSES = ("ordinary", "toxic")
_START, _UNSEEN, _ANY = range(3)
_STEM_BYTES = 5
_DISCOUNT = 0.75
# Text length is smoothed to hypot(words, this), so that one weak signal cannot dominate a short text's score.
_SMOOTHING_WORDS = 25
# A term is marked if the log Bayes factor for being _MARKED_RATE_RATIO times as frequent in toxic text,
# versus equally frequent, is at least _LOG_BAYES_FACTOR_THRESHOLD.
_MARKED_RATE_RATIO = 50
_LOG_BAYES_FACTOR_THRESHOLD = 7.0
# A context sets bit i of a 64-bit cardinality sketch with a probability that decays by this factor per bit.
_BIT_DECAY = 0.8
_COUNT_BATCH_BYTES = 1 << 22
_EXAMPLES_PER_TASK = 500
_ROTATION_BITS = 21
_TERM_BYTES = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Interpolated Kneser-Ney tables, each with separate columns for ordinary and toxic text."""

    bigrams: DataFrame
    """The ``discounted`` count of each (context, token) pair."""
    contexts: DataFrame
    """The ``total`` count of each context and the ``backoff`` probability mass reserved by discounting."""
    tokens: DataFrame
    """The stem and ``continuation`` probability of each token."""
    prior_log_odds: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int | None = 3000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the ``documents`` (doc_id, text) that have a non-null label in ``labels`` (doc_id, toxic).

    Up to ``max_examples`` ids per class are sampled by a seeded hash, and their texts are read in full;
    None disables sampling. The class prior is estimated from all labels.

    A document is toxic if any of its labels is nonzero, even if they conflict. Null texts are treated
    as empty, duplicate rows are each counted, and other columns are ignored. If either class has no
    examples, no term is marked and every text scores the class prior.
    """
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.expr("max(CAST(toxic AS int) != 0) AS is_toxic"))
    doc_labels = settle(doc_labels.join(documents.select("doc_id"), "doc_id", "semi"))
    num_toxic, num_labelled = doc_labels.agg(
        F.count_if("is_toxic"), F.count("*")
    ).first()
    if max_examples is not None:
        ranked = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        doc_labels = (
            ranked.where("is_toxic")
            .limit(max_examples)
            .union(ranked.where("NOT is_toxic").limit(max_examples))
        )
    doc_labels = broadcast_if_small(doc_labels)
    examples = documents.select("doc_id", "text").join(doc_labels, "doc_id")
    examples = settle(
        examples.repartition(doc_labels.count() // _EXAMPLES_PER_TASK + 1, "doc_id")
    )

    def count_words(batch: pa.RecordBatch):
        words, stems, offsets = _hash_words_and_stems(batch["text"])
        contexts = _before(words, offsets)
        is_toxic = batch["is_toxic"].to_numpy(False)[offsets_to_parent_indices(offsets)]
        counts = (
            _count_by_key(keys, contexts, is_toxic, keys, stems)
            for keys in (words, stems)
        )
        return [np.concatenate(arrays) for arrays in zip(*counts)]

    def count_bigrams(batch: pa.RecordBatch):
        words, _, offsets = _hash_words_and_stems(batch["text"])
        contexts = _before(words, offsets)
        is_toxic = batch["is_toxic"].to_numpy(False)[offsets_to_parent_indices(offsets)]
        return _count_by_key(
            _bigram_keys(contexts, words),
            _before(contexts, offsets),
            is_toxic,
            contexts,
            words,
        )

    words = settle(_aggregate_counts(examples, count_words, "token", "stem"))
    totals = [
        total or 0
        for total in words.where("token != stem").agg(*map(F.sum, _CLASSES)).first()
    ]
    words = _flag_marked_words(words.withColumn("evidence", _log_bayes_factor(totals)))
    bigrams = _aggregate_counts(examples, count_bigrams, "context", "token")
    bigrams = settle(
        bigrams.select(
            "context",
            "token",
            *_CLASSES,
            (_log_bayes_factor(totals) >= _LOG_BAYES_FACTOR_THRESHOLD).alias("marked"),
        )
    )
    tables = _build_kneser_ney_tables(
        _compute_class_counts(bigrams, words, totals), words
    )
    return ToxicityModel(
        *tables, math.log((num_toxic + 0.5) / (num_labelled - num_toxic + 1))
    )


def with_toxicity_score(
    documents: DataFrame, model: ToxicityModel, reference_length: int = 100
) -> DataFrame:
    """Add or replace ``score`` in ``documents`` (doc_id, text): the toxicity of the whole text, from 0 to 1.

    The score is the probability that a text of ``reference_length`` words with the same per-word
    log-likelihood ratio is toxic. A toxic passage is therefore diluted in a long clean text, and length
    itself has no effect beyond a few dozen words. At most ``spark.barloom.broadcastBytes`` of terms are
    broadcast; that setting does not affect the scores.

    Null texts and texts without words score 0. Duplicate rows and rows with a null id are scored
    normally. All other columns are preserved regardless of name, and empty input gives empty output.
    """
    spark = documents.sparkSession
    terms, oov_log_ratio = _compute_term_weights(model)
    min_frequency = _min_broadcast_frequency(
        terms, get_broadcast_threshold(spark) // _TERM_BYTES
    )
    head_terms = (
        terms.where(F.col("uses") >= min_frequency).select("key", "weight").toArrow()
    )
    head_broadcast = share(
        spark,
        (
            pd.Index(head_terms["key"].to_numpy()),
            np.append(head_terms["weight"].to_numpy(), 0.0),
        ),
    )

    def sum_head_weights(texts: pa.Array) -> pa.Array:
        (key_arrays, offsets), (key_index, weights) = (
            _compute_term_keys(texts),
            head_broadcast.value,
        )
        word_log_ratios = oov_log_ratio + sum(
            weights[key_index.get_indexer(keys)] for keys in key_arrays
        )
        sums = np.bincount(
            offsets_to_parent_indices(offsets), word_log_ratios, len(texts)
        ).astype(float)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), pa.array(sums)], ["words", "log_ratio"]
        )

    # The digest is part of the join key to distinguish different texts with the same id.
    df = documents.selectExpr(
        "struct(*) AS row", "coalesce(doc_id, 0L) AS id", "xxhash64(text) AS digest"
    )
    if min_frequency:
        tail_terms = terms.where(F.col("uses") < min_frequency).drop("uses")
        tail_sums = _sum_tail_weights(
            df.select("id", "digest", "row.text"), tail_terms, head_broadcast
        )
        df = df.join(broadcast_if_small(tail_sums), ["id", "digest"], "left")
    else:
        df = df.withColumn("tail", F.lit(0.0))
    df = df.withColumn(
        "head",
        make_text_udf(sum_head_weights, "words long, log_ratio double")("row.text"),
    )
    log_ratio_per_word = F.expr(
        f"(head.log_ratio + coalesce(tail, 0)) / hypot(head.words, {_SMOOTHING_WORDS})"
    )
    score = (
        1 + F.tanh((model.prior_log_odds + reference_length * log_ratio_per_word) / 2)
    ) / 2
    score = F.when(F.col("head.words") > 0, score).otherwise(0.0)
    return df.select(F.col("row").withField("score", score).alias("row")).select(
        "row.*"
    )


def _compute_term_weights(model: ToxicityModel) -> tuple[DataFrame, float]:
    """Return the term table (key, uses, weight) and the OOV log ratio, the baseline that weights are added to.

    An unseen bigram's probability is a product, so its log ratio is the sum of its context's and its
    token's. A seen bigram's weight is its difference from that sum, just as a word's is relative to its stem.
    """

    def log_ratio(probability_template: str) -> Column:
        return F.expr(
            f"ln(({probability_template.format('toxic')}) / ({probability_template.format('ordinary')}))"
        )

    def select_terms(df: DataFrame, key: Column, weight: Column) -> DataFrame:
        return df.select(key.alias("key"), "uses", weight.alias("weight"))

    token_log_ratio = log_ratio("{0}_continuation")
    context_log_ratio = log_ratio("{0}_backoff")
    bigram_log_ratio = log_ratio(
        "{0}_discounted / {0}_total + {0}_backoff * {0}_continuation"
    )
    oov_log_ratio = (
        model.tokens.where(f"token = {_UNSEEN}").select(token_log_ratio).first()[0]
    )
    stems = model.tokens.where("stem IS NULL").select(
        F.col("token").alias("stem"), token_log_ratio.alias("of_stem")
    )
    tokens = model.tokens.join(stems, "stem", "left")
    bigrams = model.bigrams.join(
        model.contexts.drop("uses").hint("shuffle_hash"), "context"
    )
    bigrams = bigrams.join(
        model.tokens.drop("uses", "stem").hint("shuffle_hash"), "token"
    )
    terms = (
        select_terms(
            tokens,
            F.col("token"),
            token_log_ratio - F.coalesce("of_stem", F.lit(oov_log_ratio)),
        )
        .union(
            select_terms(
                model.contexts, _bigram_key_column(F.lit(_ANY)), context_log_ratio
            )
        )
        .union(
            select_terms(
                bigrams,
                _bigram_key_column(F.col("token")),
                bigram_log_ratio - context_log_ratio - token_log_ratio,
            )
        )
    )
    return settle(terms.where("weight != 0")), oov_log_ratio


def _min_broadcast_frequency(terms: DataFrame, row_budget: int) -> int:
    """Return the smallest power-of-two frequency cutoff that keeps at most ``row_budget`` terms, or 0 if all fit."""
    for bit_length, count in sorted(
        terms.groupBy(F.length(F.bin("uses"))).count().collect(), reverse=True
    ):
        row_budget -= count
        if row_budget < 0:
            return 1 << bit_length
    return 0


def _sum_tail_weights(
    texts: DataFrame, tail_terms: DataFrame, head_broadcast: Broadcast
) -> DataFrame:
    """Sum the weights of the non-broadcast terms in each text, by id and digest."""
    tail_filter = KeyFilter.of(tail_terms, "key")

    def count_candidate_keys(batch: pa.RecordBatch):
        key_arrays, offsets = _compute_term_keys(batch["text"])
        keys = np.stack(key_arrays, axis=1).ravel()
        row_indices = np.repeat(offsets_to_parent_indices(offsets), len(key_arrays))
        candidates = np.flatnonzero(tail_filter.passes(keys))
        candidates = candidates[
            head_broadcast.value[0].get_indexer(keys[candidates]) < 0
        ]
        candidates = candidates[np.lexsort((keys[candidates], row_indices[candidates]))]
        run_bounds = run_offsets(row_indices[candidates], keys[candidates])
        candidates = candidates[run_bounds[:-1]]
        return (
            batch["id"].take(row_indices[candidates]),
            batch["digest"].take(row_indices[candidates]),
            keys[candidates],
            np.diff(run_bounds),
        )

    key_counts = map_slices(
        texts,
        "text",
        count_candidate_keys,
        "id long, digest long, key long, times long",
    )
    sums = (
        key_counts.join(tail_terms, "key")
        .groupBy("id", "digest")
        .agg(F.expr("sum(times * weight) AS total"))
    )
    # Duplicate rows each contributed the same sum, so divide by the row count.
    sums = sums.join(texts.groupBy("id", "digest").count(), ["id", "digest"])
    return sums.selectExpr("id", "digest", "total / count AS tail")


def _compute_term_keys(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word, stem, context and bigram keys of every word, and the text offsets."""
    words, stems, offsets = _hash_words_and_stems(texts)
    contexts = _before(words, offsets)
    key_arrays = (
        words,
        stems,
        _bigram_keys(contexts, _ANY),
        _bigram_keys(contexts, words),
    )
    return [keys.view(np.int64) for keys in key_arrays], offsets


def _bigram_keys(contexts: np.ndarray, tokens: np.ndarray | int) -> np.ndarray:
    return (
        ~((contexts << _ROTATION_BITS) | (contexts >> (64 - _ROTATION_BITS))) ^ tokens
    )


def _bigram_key_column(token: Column) -> Column:
    """Return the Spark equivalent of ``_bigram_keys`` for the ``context`` column and ``token``."""
    rotated = f"shiftleft(context, {_ROTATION_BITS}) | shiftrightunsigned(context, {64 - _ROTATION_BITS})"
    return F.expr(f"~({rotated})").bitwiseXOR(token.cast("long"))


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes (always even), stem hashes (always odd) and text offsets. A stem is a byte prefix."""
    words = Words.of(texts, PUNCTUATION_TABLE)
    stems = words.limb_hashes(
        words.starts, np.minimum(words.ends - words.starts, _STEM_BYTES)
    )
    return words.hashes() << 1, stems | 1, words.offsets


def _before(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = _START
    return shifted


def _count_by_key(
    keys: np.ndarray,
    contexts: np.ndarray,
    is_toxic: np.ndarray,
    *id_columns: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each distinct key's ``id_columns`` values, per-class counts and per-class context sketches."""
    codes, unique_keys = pd.factorize(keys)
    source_indices = np.empty(len(unique_keys), np.int64)
    source_indices[codes] = np.arange(len(keys))
    codes += len(unique_keys) * is_toxic
    uniform_hashes = ((mix64(keys + contexts * GOLDEN_GAMMA) >> 11) + 1) / (1 << 53)
    bit_positions = np.minimum(
        np.log(uniform_hashes) / math.log(_BIT_DECAY), 63
    ).astype(np.int64)
    sketches = np.zeros(2 * len(unique_keys), np.int64)
    np.bitwise_or.at(sketches, codes, 1 << bit_positions)
    counts = np.bincount(codes, minlength=2 * len(unique_keys))
    return (
        *(column[source_indices].view(np.int64) for column in id_columns),
        *np.split(counts, 2),
        *np.split(sketches, 2),
    )


def _aggregate_counts(examples: DataFrame, kernel, *keys: str) -> DataFrame:
    schema = ", ".join(
        f"{name} long"
        for name in (*keys, *_CLASSES, "ordinary_contexts", "toxic_contexts")
    )
    count_aggs = (F.sum(name).alias(name) for name in _CLASSES)
    sketch_aggs = (
        F.bit_count(F.bit_or(f"{name}_contexts")).alias(f"{name}_bits")
        for name in _CLASSES
    )
    return (
        map_slices(examples, "text", kernel, schema, _COUNT_BATCH_BYTES)
        .groupBy(*keys)
        .agg(*count_aggs, *sketch_aggs)
    )


def _log_bayes_factor(totals: list[int]) -> Column:
    """Compute the log Bayes factor for a term being marked, from its estimated distinct contexts per class."""
    if not all(totals):
        return F.lit(0.0)
    cardinalities = np.geomspace(1, 1e8, 512)
    bit_probs = (1 - _BIT_DECAY) * _BIT_DECAY ** np.arange(64)
    cardinality_lookup = F.lit(
        np.interp(
            np.arange(65),
            (1 - (1 - bit_probs) ** cardinalities[:, None]).sum(axis=1),
            cardinalities,
        )
    )
    ordinary, toxic = (
        F.least(name, cardinality_lookup[F.col(f"{name}_bits")]) for name in _CLASSES
    )
    log_normalizer = math.log(
        (totals[0] + _MARKED_RATE_RATIO * totals[1]) / sum(totals)
    )
    return toxic * math.log(_MARKED_RATE_RATIO) - (toxic + ordinary) * log_normalizer


def _flag_marked_words(counts: DataFrame) -> DataFrame:
    """Flag words as marked ``by_itself``, or ``by_stem`` if the stem is marked and the word's evidence is inconclusive."""
    stems = counts.where("token = stem").selectExpr("stem", "evidence AS stem_evidence")
    return (
        counts.where("token != stem")
        .join(stems, "stem")
        .selectExpr(
            *(
                "token",
                "stem",
                f"evidence >= {_LOG_BAYES_FACTOR_THRESHOLD} AS by_itself",
            ),
            f"stem_evidence >= {_LOG_BAYES_FACTOR_THRESHOLD} AND abs(evidence) < {_LOG_BAYES_FACTOR_THRESHOLD} AS by_stem",
        )
    )


def _compute_class_counts(
    bigrams: DataFrame, words: DataFrame, totals: list[int]
) -> DataFrame:
    """Compute each bigram's count and its contribution to its token's continuation count, per class.

    Marked terms use class-specific counts scaled to the full corpus size. All others use the pooled counts.
    """
    marked_words = broadcast_if_small(
        words.where("by_itself OR by_stem").selectExpr("token", "true AS marked_token")
    )
    is_marked_token = F.col("marked_token").isNotNull()
    pooled_count = F.col("ordinary") + F.col("toxic")
    columns = []
    for name, total in zip(_CLASSES, totals):
        scale = sum(totals) / max(total, 1)
        count = F.when(
            is_marked_token | F.col("marked"), F.col(name) * scale
        ).otherwise(pooled_count)
        continuation = F.when(is_marked_token, F.sign(name) * scale).otherwise(1.0)
        discounted = F.greatest(count - _DISCOUNT, F.lit(0.0))
        columns += [
            count.alias(name),
            continuation.alias(f"{name}_continues"),
            discounted.alias(f"{name}_discounted"),
        ]
    return bigrams.join(marked_words, "token", "left").select(
        "context", "token", pooled_count.alias("uses"), *columns
    )


def _build_kneser_ney_tables(
    bigrams: DataFrame, words: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    def expand_per_class(*templates: str) -> list[str]:
        return [template.format(name) for template in templates for name in _CLASSES]

    def sum_columns(*names: str) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]

    contexts = bigrams.groupBy("context").agg(
        *sum_columns("uses", *expand_per_class("{0}", "{0}_discounted"))
    )
    backoff_exprs = expand_per_class(
        "greatest({0}, 1) AS {0}_total",
        "1 - {0}_discounted / greatest({0}, 1) AS {0}_backoff",
    )
    contexts = settle(contexts.selectExpr("context", "uses", *backoff_exprs))

    count_columns = ["uses", "shared", *expand_per_class("{0}_continues")]
    vocabulary = settle(
        bigrams.withColumn("shared", F.lit(1))
        .groupBy("token")
        .agg(*sum_columns(*count_columns))
        .join(words, "token")
    )
    # Estimate the frequency of a marked stem's OOV forms from its forms that are too rare to classify individually.
    stems = (
        vocabulary.where("by_stem")
        .groupBy(F.col("stem").alias("token"))
        .agg(*sum_columns(*count_columns))
    )
    oov_token = bigrams.sparkSession.range(_UNSEEN, _UNSEEN + 1, numPartitions=1).toDF(
        "token"
    )
    tokens = (
        vocabulary.unionByName(stems, True)
        .unionByName(oov_token, True)
        .fillna(0, count_columns)
    )
    discounted_exprs = (
        f"greatest({name}_continues - {_DISCOUNT}, 0) AS {name}" for name in _CLASSES
    )
    tokens = tokens.selectExpr("*", "shared + 1 AS base", *discounted_exprs)
    totals = tokens.agg(
        *sum_columns("base", *expand_per_class("{0}", "{0}_continues"))
    ).first()
    columns = []
    for name in _CLASSES:
        total = max(totals[f"{name}_continues"], 1)
        probability = (
            F.col(name) / total
            + (1 - totals[name] / total) * F.col("base") / totals["base"]
        )
        columns.append(probability.alias(f"{name}_continuation"))
    tokens = settle(tokens.select("token", "stem", "uses", *columns))
    return (
        bigrams.select("context", "token", "uses", *expand_per_class("{0}_discounted")),
        contexts,
        tokens,
    )
