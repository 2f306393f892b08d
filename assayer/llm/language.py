"""Language identification using interpolated Kneser-Ney character models.

Texts are lowercased, and each run of non-letter characters is collapsed to one space. Spark counts the n-grams in all
training texts and estimates one model per language. The models are broadcast as sorted hash arrays, and each text is
assigned the language with the lowest per-character cross-entropy. Models too large to broadcast remain in a DataFrame
and are joined to the texts' n-grams. Neither strategy prunes any n-grams.

Each n-gram is packed into one integer: a sentinel 1 bit followed by its symbols, with the last in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    pmod,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from assayer.llm.texts import (
    SPACE,
    iter_chunks,
    code_points,
    letter_folding,
    to_list_array,
    map_chunks,
    to_struct_array,
    segment_sums,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from assayer.operators.skew import skew_safe_join
from assayer.session import configure_session
from assayer.sources.records import share
from assayer.sources.scratch import materialize, release

UNDETERMINED = "und"

_CALIBRATION_FOLDS, _FEWEST_TO_CALIBRATE = 10, 10
_TEMPERATURES = [2 ** (power / 2) for power in range(-4, 11)]
# Above roughly this many characters, topic variation between texts outweighs sampling noise.
_SATURATION_LENGTH = 1000


def _symbol_bits(order: int) -> int:
    return 62 // order


def _alphabet(order: int) -> np.ndarray:
    """Build the code point to symbol lookup table. Values exceeding the symbol bit width wrap around and collide."""
    folded = letter_folding().astype(np.int64)
    min_symbol = SPACE + 1
    return np.where(
        folded == SPACE,
        SPACE,
        min_symbol + (folded - min_symbol) % ((1 << _symbol_bits(order)) - min_symbol),
    )


def _extract_ngrams(
    texts: pa.Array, alphabet: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and the text offsets. Each text has an implicit leading space."""
    chars, offsets = code_points(texts)
    symbols = alphabet[chars]
    bits = _symbol_bits(order)
    skip_mask = symbols == SPACE
    skip_mask[1:] &= skip_mask[:-1].copy()
    symbols = symbols[~skip_mask]
    offsets = offsets - np.searchsorted(np.flatnonzero(skip_mask), offsets)
    padded = np.concatenate([np.full(order - 1, SPACE), symbols])
    ngrams = np.ones(len(symbols), np.int64)
    for position in range(order):
        ngrams <<= bits
        ngrams |= padded[position : position + len(symbols)]
    for position in range(order - 2):
        boundary_idx = offsets[offsets + position < len(ngrams)] + position
        ngrams[boundary_idx] &= (1 << bits * order) | ((1 << bits * (position + 2)) - 1)
    return ngrams, offsets


class _HashArray:
    """Lookup table from n-grams to numeric values, sorted by a collision-free hash."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray) -> None:
        sort_idx = np.argsort(self._hash(ngrams))
        self._hashes = self._hash(ngrams)[sort_idx]
        self._values = values[sort_idx]

    @staticmethod
    def _hash(ngrams: np.ndarray) -> np.ndarray:
        return ngrams.view(np.uint64) * 0x9E3779B97F4A7C15

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        hashes = self._hash(ngrams)
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class CharacterModel:
    """Discounted n-gram probabilities. Each context's remaining mass is its backoff weight for the next lower order."""

    def __init__(self, ngrams: np.ndarray, probs: np.ndarray, order: int) -> None:
        self._order = order
        self._bits = _symbol_bits(order)
        contexts, inverse = np.unique(ngrams >> self._bits, return_inverse=True)
        self._shares = _HashArray(ngrams, probs)
        self._backoffs = _HashArray(contexts, 1 - np.bincount(inverse, probs))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probs = np.full(len(ngrams), 2.0**-self._bits)
        for length in range(1, self._order + 1):
            sentinel = 1 << self._bits * length
            suffixes = ngrams & (sentinel - 1) | sentinel
            probs = (
                self._shares.get(suffixes, 0)
                + self._backoffs.get(suffixes >> self._bits, 1) * probs
            )
        return probs


@dataclass(frozen=True)
class ModelTable:
    """Language models stored as distributed ``lang``, ``gram`` and ``share`` rows, never collected to one process."""

    names: list[str]
    shares: DataFrame
    order: int

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def with_entropies(self, df: DataFrame) -> DataFrame:
        """Add ``length`` and per-language ``entropies`` columns. Duplicate texts are scored only once."""
        configure_session(df.sparkSession)
        keyed_df = materialize(df.withColumn("digest", unhex(sha2("text", 256))))
        texts_df = keyed_df.select("digest", "text").distinct()
        ngrams_df = materialize(
            texts_df.select(
                "digest",
                _ngram_counts_per_text(df.sparkSession, self.order).alias("grams"),
            )
        )
        counts_df = ngrams_df.select("digest", inline("grams"))
        surprisal_df = materialize(self._costs(counts_df.select("gram").distinct()))
        joined_df = skew_safe_join(counts_df, surprisal_df, "gram").select(
            "digest", "n", posexplode("bits").alias("place", "bits")
        )
        per_lang_df = joined_df.groupBy("digest", "place").agg(
            expr("sum(n) AS n"), expr("sum(n * bits) / sum(n) AS bits")
        )
        entropies = sort_array(collect_list(struct("place", "bits")))["bits"].alias(
            "entropies"
        )
        metrics_df = materialize(
            per_lang_df.groupBy("digest").agg(F.max("n").alias("length"), entropies)
        )
        release(ngrams_df, surprisal_df)
        return (
            skew_safe_join(keyed_df, metrics_df, "digest", "left")
            .drop("digest")
            .fillna({"length": 0})
        )

    def _costs(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute each n-gram's surprisal (``bits``) per language, mirroring ``CharacterModel.probabilities``."""
        bits = _symbol_bits(self.order)
        probs_df = self.shares.select("lang", col("gram").alias("suffix"), "share")
        context = shiftright("suffix", bits).alias("context")
        backoffs_df = probs_df.groupBy("lang", context).agg(
            (1 - F.sum("share")).alias("backoff")
        )
        pairs_df = ngrams_df.select(
            "gram",
            explode(lit(self.names)).alias("lang"),
            lit(2.0**-bits).alias("chance"),
        )
        for length in range(1, self.order + 1):
            sentinel = 1 << bits * length
            pairs_df = pairs_df.withColumn(
                "suffix", col("gram") % sentinel + sentinel
            ).withColumn("context", context)
            pairs_df = skew_safe_join(
                skew_safe_join(pairs_df, probs_df, ["lang", "suffix"], "left"),
                backoffs_df,
                ["lang", "context"],
                "left",
            )
            pairs_df = pairs_df.selectExpr(
                "gram",
                "lang",
                "coalesce(share, 0) + coalesce(backoff, 1) * chance AS chance",
            )
        sorted_by_lang = sort_array(
            collect_list(struct("lang", (-log2("chance")).alias("bits")))
        )
        return pairs_df.groupBy("gram").agg(sorted_by_lang["bits"].alias("bits"))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``limits`` maps each language to its mean cross-entropy and anomaly score threshold.

    Languages with too few calibration texts fall back to the most permissive limits among the other languages.
    """

    models: dict[str, CharacterModel] | ModelTable
    order: int
    temperature: float = 1.0
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        order: int = 4,
        reject_rate: float = 0.01,
        max_grams: int = 2_000_000,
    ) -> LanguageIdentifier:
        """Train on all rows with a language label and at least one letter. Rows are not deduplicated.

        A 10% holdout is also scored by models trained on the other 90%. This calibrates the softmax temperature and
        the thresholds, which reject about ``reject_rate`` of each language's own texts. Models with at most
        ``max_grams`` n-grams in total are broadcast. Larger ones use a join, which is slower but gives the same results.
        """
        docs_df = docs.select(
            col(lang_col).alias("lang"), sanitize_text(text_col).alias("text")
        )
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
        labelled_df = docs_df.filter("lang IS NOT NULL").withColumn("aside", is_holdout)
        probs_df = materialize(
            _kneser_ney(_count_ngrams_by_language(labelled_df, order), order)
        )
        uncalibrated = cls(
            _build_models(probs_df.filter("NOT final"), order, max_grams), order
        )
        calibrated = uncalibrated._calibrated(labelled_df.filter("aside"), reject_rate)
        return replace(
            calibrated, models=_build_models(probs_df.filter("final"), order, max_grams)
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits) and ``rejected`` columns.

        Ties are broken by language name. A text is rejected if its anomaly score exceeds the predicted language's
        threshold. Texts that are null or have no letters are labelled 'und', scored 0 and rejected, as are all texts
        if no models were trained.
        """
        has_prediction = col("text").rlike(r"\p{L}") & col("best").isNotNull()
        mean_entropy, threshold = (
            _best_language_value({lang: pair[i] for lang, pair in self.limits.items()})
            for i in (0, 1)
        )
        return unwrap_rows(
            self._measured(wrap_rows(docs, text_col)),
            lang_pred=when(has_prediction, col("best")).otherwise(UNDETERMINED),
            score=when(has_prediction, _confidence(self.temperature)).otherwise(0.0),
            cross_entropy=when(has_prediction, col("lowest")),
            rejected=~has_prediction
            | coalesce(_anomaly_score(mean_entropy) > threshold, lit(False)),
        )

    def _measured(self, df: DataFrame) -> DataFrame:
        """Add ``length``, ``entropies``, the minimum cross-entropy (``lowest``) and its language (``best``)."""
        if isinstance(self.models, ModelTable):
            scored_df = self.models.with_entropies(df)
        else:
            metrics = _cross_entropies(
                df.sparkSession, list(self.models.values()), self.order
            )
            scored_df = df.withColumn("measures", metrics).select(
                *df.columns, "measures.*"
            )
        best_idx = array_position("entropies", array_min("entropies")).cast("int") - 1
        languages = lit(list(self.models)).cast("array<string>")
        return scored_df.withColumns(
            {"lowest": array_min("entropies"), "best": F.get(languages, best_idx)}
        )

    def _calibrated(
        self, holdout_df: DataFrame, reject_rate: float
    ) -> LanguageIdentifier:
        scored_df = materialize(
            self._measured(holdout_df)
            .filter("length > 0 AND best IS NOT NULL")
            .drop("text")
        )
        is_correct = col("best") == col("lang")
        brier_scores = scored_df.agg(
            *[
                avg((_confidence(t) - is_correct.cast("int")) ** 2)
                for t in _TEMPERATURES
            ]
        ).first()
        if brier_scores[0] is None:
            return self
        correct_by_lang = scored_df.filter(is_correct).groupBy("best")
        lang_stats = correct_by_lang.agg(
            expr("sum(lowest * length) / sum(length)"), count("*")
        ).collect()
        means = {
            lang: mean
            for lang, mean, num_texts in lang_stats
            if num_texts >= _FEWEST_TO_CALIBRATE
        }
        thresholds = dict(
            correct_by_lang.agg(
                percentile_approx(
                    _anomaly_score(_best_language_value(means)), 1 - reject_rate
                )
            ).collect()
        )
        limits = {lang: (means[lang], thresholds[lang]) for lang in means}
        if limits:
            limits = (
                dict.fromkeys(
                    self.models, tuple(map(max, zip(*limits.values(), strict=True)))
                )
                | limits
            )
        return replace(
            self, temperature=_TEMPERATURES[np.argmin(brier_scores)], limits=limits
        )


def _best_language_value(by_lang: dict[str, float]) -> Column:
    keys = lit(list(by_lang)).cast("array<string>")
    values = lit(list(by_lang.values())).cast("array<double>")
    return try_element_at(map_from_arrays(keys, values), col("best"))


def _confidence(temperature: float) -> Column:
    """Return the best language's softmax probability over negative cross-entropies, sharpened by text length."""

    def add_odds(acc: Column, entropy: Column) -> Column:
        return acc + exp((col("lowest") - entropy) * sqrt("length") / temperature)

    return 1 / aggregate("entropies", lit(0.0), add_odds)


def _anomaly_score(mean_entropy: Column) -> Column:
    return (col("lowest") - mean_entropy) / sqrt(
        1 / greatest("length", lit(1)) + 1 / _SATURATION_LENGTH
    )


def _cross_entropies(
    spark: SparkSession, models: Sequence[CharacterModel], order: int
) -> Column:
    broadcast = share(spark, (models, _alphabet(order)))

    def score_chunk(texts: pa.Array) -> pa.Array:
        models, alphabet = broadcast.value
        ngrams, offsets = _extract_ngrams(texts, alphabet, order)
        encoded = pa.array(ngrams).dictionary_encode()
        lengths = np.diff(offsets)
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        entropies = np.empty((len(texts), len(models)))
        for column, model in zip(entropies.T, models, strict=True):
            surprisal = -np.log2(model.probabilities(unique_ngrams))
            column[:] = segment_sums(
                surprisal[inverse], offsets, np.float64
            ) / np.maximum(lengths, 1)
        return to_struct_array(
            length=lengths,
            entropies=to_list_array(
                entropies.ravel(), np.arange(len(texts) + 1) * len(models)
            ),
        )

    return map_chunks(
        score_chunk,
        col("text"),
        "struct<length: bigint, entropies: array<double>>",
        1 << 21,
    )


def _ngram_counts_per_text(spark: SparkSession, order: int) -> Column:
    """Return each text's distinct n-grams and their counts."""
    alphabet = share(spark, _alphabet(order))

    def count_ngrams(texts: pa.Array) -> pa.Array:
        ngrams, offsets = _extract_ngrams(texts, alphabet.value, order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        pairs, counts = np.unique(
            np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32 | inverse,
            return_counts=True,
        )
        bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return to_list_array(
            to_struct_array(gram=unique_ngrams[pairs.astype(np.uint32)], n=counts),
            bounds,
        )

    return map_chunks(
        count_ngrams, col("text"), "array<struct<gram: bigint, n: bigint>>"
    )


def _count_ngrams_by_language(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, both over all texts (``final`` is true) and excluding the holdout (false)."""
    alphabet = share(labelled_df.sparkSession, _alphabet(order))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["lang", "aside"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                group_mask = pc.and_(
                    *[pc.equal(batch[name], value) for name, value in group.items()]
                )
                for texts in iter_chunks(batch["text"].filter(group_mask), 1 << 21):
                    ngrams, counts = pc.value_counts(
                        _extract_ngrams(texts, alphabet.value, order)[0]
                    ).flatten()
                    keys = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(keys | {"gram": ngrams, "n": counts})

    counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, aside boolean, gram bigint, n bigint"
    )
    train_and_total = array(F.sum(when(~col("aside"), col("n"))), F.sum("n"))
    totals_df = (
        counts_df.groupBy("lang", "gram")
        .agg(train_and_total.alias("both"))
        .select("lang", "gram", posexplode("both"))
    )
    return materialize(
        totals_df.selectExpr("pos = 1 AS final", "lang", "gram", "col AS n").filter(
            "n > 0"
        )
    )


def _kneser_ney(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute discounted probabilities (``share``) for n-grams of all orders. Lower orders use continuation counts."""
    bits = _symbol_bits(order)
    model_keys = ["final", "lang"]

    def get_suffix(length: int) -> Column:
        sentinel = 1 << bits * min(length, order)
        return col("gram") % sentinel + sentinel

    suffix_structs = [
        struct(lit(length), get_suffix(length), get_suffix(length + 1))
        for length in range(1, order + 1)
    ]
    suffixes_df = counts_df.select(
        *model_keys,
        "n",
        inline(array(*suffix_structs)).alias("length", "gram", "longer"),
    )
    adjusted_count = when(col("length") == order, F.sum("n")).otherwise(
        count_distinct("longer")
    )
    ngrams_df = materialize(
        suffixes_df.groupBy(*model_keys, "length", "gram").agg(
            adjusted_count.alias("mass")
        )
    )

    n1, n2 = (count_if(col("mass") == frequency) + 1 for frequency in (1, 2))
    discounts_df = ngrams_df.groupBy(*model_keys, "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # The window and broadcast stay small: at most one row per symbol in a context, and one discount per model and order.
    context_window = Window.partitionBy(*model_keys, shiftright("gram", bits))
    joined_df = ngrams_df.withColumn("total", F.sum("mass").over(context_window)).join(
        F.broadcast(discounts_df), [*model_keys, "length"]
    )
    return joined_df.selectExpr(
        *model_keys, "gram", "(mass - discount) / total AS share"
    )


def _build_models(
    probs_df: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel] | ModelTable:
    if probs_df.count() > max_grams:
        return ModelTable(
            sorted(row["lang"] for row in probs_df.select("lang").distinct().collect()),
            probs_df,
            order,
        )
    table = probs_df.select("lang", "gram", "share").toArrow().sort_by("gram")
    models = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        models[lang] = CharacterModel(
            lang_table["gram"].to_numpy(), lang_table["share"].to_numpy(), order
        )
    return models
