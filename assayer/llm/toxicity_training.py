"""Train a toxicity model, including its lexicon, on labelled documents in any language."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    from_json,
    length,
    lit,
    log,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from assayer.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from assayer.llm.texts import iter_chunks, sanitize_text
from assayer.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    TokenizedTexts,
    ToxicityModel,
    features,
    word_folding,
)
from assayer.operators.ordering import top_n_per_group
from assayer.operators.skew import ensure_parallelism
from assayer.sources.records import share
from assayer.sources.scratch import materialize

# Minimum purity of a term, where 0 is the base rate and 1 means every occurrence is toxic.
_MIN_PURITY = 0.55
# Minimum clean occurrences to allowlist a fuzzy match, and the pseudocount given to a prior weight.
_ORDINARY_USES, _PRIOR_USES = 2, 2
_RIDGE_PENALTY = 0.1


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    seeds: Iterable[str] = (),
    max_rows_per_label: int = 20_000,
    shard_terms: int = 1000,
    max_allowlist_size: int = 200_000,
) -> ToxicityModel:
    """Train a model on up to ``max_rows_per_label`` keys per class, toxic (1) and clean (0), sampled by key hash.

    The lexicon contains ``seeds`` plus every word that is significantly associated with toxic texts, alone or pooled
    with its misspellings. Pooling runs in shards of ``shard_terms`` candidates. Null labels and keys are ignored,
    keys with conflicting labels are treated as toxic, and duplicate keys use their first text. If either class has
    no examples, the model is built from ``seeds`` alone.
    """
    examples = materialize(
        _build_training_examples(docs, labels, key, text, label, max_rows_per_label)
    )
    word_counts = materialize(_count_word_occurrences(examples))
    vocab_size, toxic_count, clean_count = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_count and clean_count):
        return ToxicityModel.of_terms(seeds)
    base_rate = toxic_count / (toxic_count + clean_count)
    terms = _drop_cooccurring_weak_terms(
        _select_predictive_words(
            word_counts, base_rate, math.log(vocab_size), shard_terms
        ),
        examples,
    )
    model = _fit_term_weights(
        ToxicityModel.of_terms([*terms, *seeds]),
        word_counts,
        base_rate,
        max_allowlist_size,
    )
    scanned = ensure_parallelism(examples).select(
        "toxic", model.scan(docs.sparkSession, col("text")).alias("scan")
    )
    table = scanned.select(
        array(col("toxic").cast("double"), *features(col("scan")))
    ).toArrow()
    training_data = np.array(sorted(table[0].to_pylist()))
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            training_data[:, 1:], training_data[:, 0]
        ),
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_rows_per_label: int,
) -> DataFrame:
    key_labels = labels.groupBy(col(key).alias("key")).agg(
        (F.max(label).cast("int") > 0).alias("toxic")
    )
    samples = [
        key_labels.filter(predicate)
        .orderBy(xxhash64("key"), "key")
        .limit(max_rows_per_label)
        for predicate in ("toxic", "NOT toxic")
    ]
    sampled_keys = broadcast(reduce(DataFrame.union, samples))
    texts = docs.select(col(key).alias("key"), col(text).alias("text")).join(
        sampled_keys, "key"
    )
    return top_n_per_group(texts, ["key"], ["text"]).select(
        sanitize_text("text").alias("text"), "toxic"
    )


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``clean`` occurrences.

    Toxic occurrences are deduplicated by their two neighbouring words. Otherwise every word in a heavily duplicated
    toxic text would look abusive.
    """
    folding_table = share(examples.sparkSession, word_folding())

    def count_chunk(texts: pa.Array, is_toxic: bool) -> pa.RecordBatch:
        tokenized = TokenizedTexts(texts, folding_table.value)
        keys = tokenized.which.astype(np.int64) << 32
        if is_toxic:
            hashes = np.array(
                [xxh32_intdigest(word.encode()) for word in tokenized.vocabulary],
                np.int64,
            )
            left = np.insert(hashes[tokenized.which], 0, 0)
            right = np.append(hashes[tokenized.which], 0)
            left[tokenized.words.first] = right[tokenized.words.first] = 0
            keys |= (left[:-1] * 31 + right[1:]) % (1 << 31)
        keys, counts = np.unique(keys, return_counts=True)
        words = pa.array(tokenized.vocabulary, pa.string()).take(keys >> 32)
        context_hashes = pa.array(
            keys.astype(np.int32), mask=np.full(len(keys), not is_toxic)
        )
        return pa.record_batch(
            {"word": words, "setting": context_hashes, "clean": counts * (not is_toxic)}
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                yield from (
                    count_chunk(chunk, is_toxic)
                    for chunk in iter_chunks(texts, 1 << 21)
                )

    partial_counts = ensure_parallelism(examples).mapInArrow(
        count_batches, "word string, setting int, clean bigint"
    )
    by_word = partial_counts.filter(length("word") <= MAX_TERM_LENGTH).groupBy("word")
    return by_word.agg(
        count_distinct("setting").alias("toxic"), F.sum("clean").alias("clean")
    )


def _purity(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    return (toxic_count / (toxic_count + clean_count) - base_rate) / (1 - base_rate)


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio (LLR) against the base rate, or null if purity is below ``_MIN_PURITY``."""
    total = toxic_count + clean_count
    toxic_llr = toxic_count * log(toxic_count / total / base_rate)
    clean_llr = coalesce(
        clean_count * log(clean_count / total / (1 - base_rate)), lit(0.0)
    )
    return when(
        _purity(toxic_count, clean_count, base_rate) >= _MIN_PURITY,
        toxic_llr + clean_llr,
    )


def _fuzzy_match_terms(
    word_counts: DataFrame, search: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the word counts matched by ``search``, adding the ``term`` index and edit distance (``edits``)."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_ids, term_ids, edits = search(batch["word"].to_pylist())
            yield batch.take(word_ids).append_column(
                "term", pa.array(term_ids)
            ).append_column("edits", pa.array(edits))

    return ensure_parallelism(word_counts).mapInArrow(
        match_batches, f"{word_counts.schema.toDDL()}, term bigint, edits bigint"
    )


def _select_predictive_words(
    word_counts: DataFrame, base_rate: float, min_llr: float, shard_terms: int
) -> dict[str, float]:
    """Return the LLR of each word that reaches ``min_llr``, pooling rare words with their misspellings."""
    scored = word_counts.filter("toxic > 1").withColumn(
        "own", _log_likelihood_ratio(col("toxic"), col("clean"), base_rate)
    )
    llr_by_term = dict(
        scored.filter(col("own") >= min_llr)
        .filter("own > 0")
        .select("word", "own")
        .collect()
    )
    rare_words = scored.filter(col("own") < min_llr).filter("own > 0").select("word")
    for shard in batched(
        (row["word"] for row in rare_words.toLocalIterator()), shard_terms
    ):
        llr_by_term |= _select_terms_with_misspellings(
            Lexicon(shard), word_counts, base_rate, min_llr
        )
    return llr_by_term


def _select_terms_with_misspellings(
    candidates: Lexicon, word_counts: DataFrame, base_rate: float, min_llr: float
) -> dict[str, float]:
    counts_by_distance = (
        _fuzzy_match_terms(word_counts, candidates.matches)
        .groupBy("term", "edits")
        .sum("toxic", "clean")
    )
    window = Window.partitionBy("term").orderBy("edits")
    pooled_llr = _log_likelihood_ratio(
        F.sum("sum(toxic)").over(window), F.sum("sum(clean)").over(window), base_rate
    )
    scored = (
        counts_by_distance.select("term", pooled_llr.alias("pooled"))
        .groupBy("term")
        .agg(F.max("pooled").alias("strength"))
    )
    return {
        candidates.terms[term_id]: llr
        for term_id, llr in scored.filter(col("strength") >= min_llr).collect()
    }


def _drop_cooccurring_weak_terms(
    llr_by_term: dict[str, float], examples: DataFrame
) -> list[str]:
    """Drop terms that, in at least 90% of their toxic texts, co-occur with a term of over four times their LLR."""
    if not llr_by_term:
        return []
    scored = ToxicityModel.of_terms(llr_by_term).score(examples.filter("toxic"))
    doc_terms = scored.select(
        array_distinct(F.filter("hits", lambda hit: hit["edits"] == 0)["term"]).alias(
            "terms"
        )
    )
    llr_map = from_json(lit(json.dumps(llr_by_term)), "map<string, double>")
    max_llr = array_max(transform("terms", lambda term: llr_map[term]))
    exploded = doc_terms.withColumn("strongest", max_llr).withColumn(
        "term", explode("terms")
    )
    undominated_rates = exploded.groupBy("term").agg(
        avg((4 * llr_map[col("term")] >= col("strongest")).cast("int"))
    )
    selected_terms = [term for term, rate in undominated_rates.collect() if rate > 0.1]
    return sorted(selected_terms, key=lambda term: (-llr_by_term[term], term))


def _fit_term_weights(
    model: ToxicityModel,
    word_counts: DataFrame,
    base_rate: float,
    max_allowlist_size: int,
) -> ToxicityModel:
    """Build the allowlist, then fit a weight per term and edit distance from the purity of the remaining matches.

    Words with a single clean occurrence still count towards the weights, as a proxy for unseen benign words.
    """
    is_benign = _purity(col("toxic"), col("clean"), base_rate) < _MIN_PURITY
    should_allowlist = is_benign & (col("clean") >= _ORDINARY_USES) & (col("edits") > 0)
    matches = materialize(_fuzzy_match_terms(word_counts, model.lexicon.closest))
    allowlist = (
        matches.filter(should_allowlist)
        .orderBy(desc("clean"), "word")
        .limit(max_allowlist_size)
        .toArrow()["word"]
    )
    grouped = matches.filter(~should_allowlist).groupBy("term", "edits")
    term_stats = grouped.agg(
        expr("sum(toxic + clean)"), _purity(F.sum("toxic"), F.sum("clean"), base_rate)
    )
    weights = model.weights.copy()
    for term_id, edits, count, purity in term_stats.collect():
        weights[term_id, edits] = (
            count * max(purity, 0) + _PRIOR_USES * weights[term_id, edits]
        ) / (count + _PRIOR_USES)
    return replace(model, weights=weights, ordinary=frozenset(allowlist.to_pylist()))


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression using Newton's method, with L2 regularization towards the prior coefficients."""
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coefficients / 2)
        gradient = inputs.T @ (labels - probs) - _RIDGE_PENALTY * (coefficients - prior)
        step = np.linalg.solve(
            inputs.T * (probs * (1 - probs)) @ inputs
            + _RIDGE_PENALTY * np.eye(len(prior)),
            gradient,
        )
        coefficients = coefficients + step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
