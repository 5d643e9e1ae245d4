"""Word-based language identification with backoff to character n-grams.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A word in any
language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean
over its known n-grams of the highest order that has a match. A text's score is the mean over its words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.values import column
from tablegate.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    to_python_list,
    list_array,
    matrix_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    struct_array,
    segment_sums,
)
from tablegate.llm.execution import (
    make_batch_builder,
    digest,
    materialize_with_cleanup,
    map_groups,
    map_slices,
    apply_text_udf,
    slice_batches,
    text,
    unwrap_with_column,
)
from tablegate.operators.joins import lookup
from tablegate.runtime.workspace import materialize

UNDETERMINED = "und"
# Sentinel n-gram order for whole-word features.
_WORD_ORDER = 0
# Fraction of the in-memory entry budget reserved for the most frequent n-grams.
_GRAM_SHARE = 0.05
# Approximate number of bytes of a stored model that a task looks up at a time.
_LOOKUP_BYTES = 8 << 20

# Per text: the accumulated ``gains`` of its scored words, and the ``rare`` words (``size`` bytes) not yet scored.
_PARTIAL_SCORE_SCHEMA = "block long, digest binary, words long, gains array<double>, rare array<string>, size long"


def extract_letter_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters, including their combining marks."""
    tokens = Words.of(texts)
    cleaned_tokens = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"(^|[^\pL\pM])\PL*", " "
    )
    parts = Words.of(cleaned_tokens)
    return Words(parts.distinct, *tokens.expand(parts.codes, parts.offsets))


class _WordFeatures:
    """Feature hasher for words and their character n-grams. Each word is padded with a space on both sides."""

    def __init__(self, words: pa.Array):
        padded = "".join(f" {word} " for word in to_python_list(words))
        self._letters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        self._offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)

    def features(
        self, word_indices: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' feature hashes of the given order, and each feature's word index."""
        starts = self._offsets[word_indices]
        lengths = np.diff(self._offsets)[word_indices]
        if order == _WORD_ORDER:
            positions = concat_ranges(np.zeros_like(starts), lengths).astype(np.uint64)
            char_hashes = mix64(
                self._letters[concat_ranges(starts, lengths)]
                | positions << np.uint64(32)
            )
            return (
                segment_sums(char_hashes.view(np.int64), lengths_to_offsets(lengths)),
                word_indices,
            )
        counts = np.maximum(lengths - order + 1, 0)
        ngram_starts = concat_ranges(starts, counts)
        ngram_hashes = np.full(len(ngram_starts), order, np.uint64)
        for step in range(order):
            ngram_hashes = (
                ngram_hashes * GOLDEN_GAMMA + self._letters[ngram_starts + step]
            )
        return mix64(ngram_hashes).view(np.int64), np.repeat(word_indices, counts)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log frequencies in CSR layout. Entries ``offsets[i]:offsets[i + 1]`` belong to the sorted ``features[i]``.

    A feature unseen in a language has base-10 log frequency ``-penalty``. An entry's gain is its log frequency minus
    that baseline. If the model does not fit in memory, ``stored`` holds the ``gains`` of every ``feature`` and the
    arrays hold only the most frequent features. ``word_gains`` and ``predict`` are then approximate, while
    ``with_language`` uses all entries.
    """

    languages: list[str]
    longest_gram: int
    penalty: float
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    stored: DataFrame | None = None

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's index in the in-memory arrays, and a mask of the features that were found."""
        indices = np.searchsorted(self.features, features)
        is_known = indices < len(self.features)
        is_known[is_known] = self.features[indices[is_known]] == features[is_known]
        return indices, is_known

    def in_memory(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that have a whole-word feature in memory."""
        return self.find(
            _WordFeatures(words).features(np.arange(len(words)), _WORD_ORDER)[0]
        )[1]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a (words, languages) matrix of gains. A word with no known features gets a row of zeros."""
        gains = np.zeros((len(words), len(self.languages)))
        hasher = _WordFeatures(words)
        unscored = np.arange(len(words))
        for order in (_WORD_ORDER, *range(self.longest_gram, 0, -1)):
            features, word_indices = hasher.features(unscored, order)
            indices, is_known = self.find(features)
            indices = indices[is_known]
            word_indices = word_indices[is_known]
            n_known = np.bincount(word_indices, minlength=len(words))
            sizes = self.offsets[indices + 1] - self.offsets[indices]
            entries = concat_ranges(self.offsets[indices], sizes)
            word_indices = np.repeat(word_indices, sizes)
            np.add.at(
                gains,
                (word_indices, self.entry_languages[entries]),
                self.entry_gains[entries] / n_known[word_indices],
            )
            unscored = unscored[n_known[unscored] == 0]
        return gains

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return struct_array(
                lang=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        words = extract_letter_words(texts)
        totals = np.column_stack(
            [words.totals(gains) for gains in self.word_gains(words.distinct).T.copy()]
        )
        means = totals / np.maximum(words.counts, 1)[:, None]
        confidence = 1 / (10 ** (means - means.max(axis=1, keepdims=True))).sum(axis=1)
        best = np.where(words.counts > 0, means.argmax(axis=1), len(self.languages))
        return struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(best),
            score=confidence * (words.counts > 0),
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_order: int = 5,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all labeled documents.

    At most ``max_entries`` (language, feature) pairs are held in memory, at about 24 bytes each. A larger model is kept
    in full in a scratch table, so the limit affects how ``with_language`` executes but not its result.
    """
    log_freqs = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_log_frequencies(docs, label_col, max_order)
    )
    max_rarity_by_lang = dict(
        log_freqs.groupBy("lang").agg(_rarity_bucket(F.min("frequency"))).collect()
    )
    languages = sorted(max_rarity_by_lang)
    # Treat a feature unseen in a language as ten times rarer than the rarest observed feature.
    penalty = max(max_rarity_by_lang.values(), default=-1) / 100 + 1
    entries, stored = (
        log_freqs.withColumn("gain", (F.col("frequency") + penalty).cast("float")),
        None,
    )
    if entries.count() > max_entries:
        stored = materialize_with_cleanup(
            docs.sparkSession, lambda: _group_by_feature(entries, languages)
        )
        entries = _select_top_features(stored, languages, max_entries)

    table = entries.select("lang", "feature", "gain").toArrow()
    table = table.sort_by([("feature", "ascending"), ("lang", "ascending")])
    features, starts = np.unique(table["feature"].to_numpy(), return_index=True)
    entry_languages = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    gains = table["gain"].to_numpy()
    offsets = np.append(starts, len(table))
    return LanguageModel(
        languages, max_order, penalty, features, offsets, entry_languages, gains, stored
    )


def _compute_log_frequencies(
    docs: DataFrame, label_col: str, max_order: int
) -> DataFrame:
    counts = materialize(_count_features(docs, label_col, max_order))
    totals = materialize(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    joined = lookup(counts, totals, ["lang", "order"])
    return joined.selectExpr(
        "lang",
        "feature",
        f"order = {_WORD_ORDER} AS is_word",
        "log10(count / total) AS frequency",
    )


def _rarity_bucket(log_freq: Column) -> Column:
    """Bucket the negative log10 frequency in steps of 0.01, which keeps its histogram to a few hundred rows."""
    return F.ceil(-100 * log_freq).alias("rarity")


def _group_by_feature(entries: DataFrame, languages: list[str]) -> DataFrame:
    gains = F.array(
        *(
            F.max(F.when(F.col("lang") == lang, F.col("gain")).otherwise(0))
            for lang in languages
        )
    )
    stats = (
        _rarity_bucket(F.max("frequency")),
        F.max("is_word").alias("is_word"),
        F.count("*").alias("n"),
    )
    return entries.groupBy("feature").agg(gains.alias("gains"), *stats)


def _select_top_features(
    stored: DataFrame, languages: list[str], max_entries: int
) -> DataFrame:
    """Select the entries of the most frequent features, up to ``max_entries``.

    A selected feature keeps its entries for all languages, so it is never mistaken for unseen in one of them.
    Words take priority over all but the most frequent n-grams: an omitted word costs a joined row wherever it occurs,
    an omitted n-gram only one per distinct out-of-vocabulary word. Features of equal rarity are split into hash
    buckets to make full use of the budget.
    """
    ranked = stored.withColumn("level", F.expr("rarity * 16 + pmod(feature, 16)"))
    histogram = sorted(ranked.groupBy("is_word", "level").agg(F.sum("n")).collect())

    def find_cutoff(words: bool, budget: float) -> tuple[int, int]:
        """Return the highest word or n-gram level that fits the budget, and its cumulative entry count."""
        level_counts = [
            (-1, 0),
            *(
                (level, count)
                for is_word, level, count in histogram
                if is_word == words
            ),
        ]
        cumulative = np.cumsum([count for _, count in level_counts])
        last = np.searchsorted(cumulative, budget, side="right") - 1
        return level_counts[last][0], int(cumulative[last])

    _, reserved_entries = find_cutoff(False, _GRAM_SHARE * max_entries)
    word_cutoff, word_entries = find_cutoff(True, max_entries - reserved_entries)
    ngram_cutoff, _ = find_cutoff(False, max_entries - word_entries)
    top_features = ranked.where(
        F.col("level") <= F.when(F.col("is_word"), word_cutoff).otherwise(ngram_cutoff)
    )
    entry = F.explode(F.map_from_arrays(F.lit(languages), "gains")).alias(
        "lang", "gain"
    )
    return top_features.select("feature", entry).where("gain > 0")


def _count_features(docs: DataFrame, label_col: str, max_order: int) -> DataFrame:
    """Count features per language. Words are aggregated first, so n-grams come from the vocabulary, not the corpus."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words = extract_letter_words(batch["text"])
        langs = batch["lang"].dictionary_encode()
        pairs = (
            words.codes * len(langs.dictionary) + langs.indices.to_numpy()[words.owners]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        word_codes, lang_codes = np.divmod(pairs, len(langs.dictionary))
        return {
            "lang": langs.dictionary.take(lang_codes),
            "word": words.distinct.take(word_codes),
            "count": counts,
        }

    def count_features(batch: pa.RecordBatch) -> dict:
        hasher, parts = _WordFeatures(batch["word"]), []
        for order in (_WORD_ORDER, *range(1, max_order + 1)):
            features, word_indices = hasher.features(np.arange(len(batch)), order)
            counts = pa.table(
                batch.select(["lang", "count"]).take(word_indices)
            ).append_column("feature", [features])
            counts = counts.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            parts.append(counts.append_column("order", [np.full(len(counts), order)]))
        combined = pa.concat_tables(parts).rename_columns({"count_sum": "count"})
        return {name: combined[name].combine_chunks() for name in combined.column_names}

    labeled = docs.select(
        F.col(label_col).cast("string").alias("lang"), text().alias("text")
    ).where("lang IS NOT NULL")
    word_counts = map_slices(
        labeled, count_words, "lang string, word string, count long"
    )
    vocabulary = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    features = map_slices(
        vocabulary,
        count_features,
        "lang string, order int, feature long, count long",
        "word",
    )
    return features.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )


def with_language(
    docs: DataFrame, model: LanguageModel, into: str = "language"
) -> DataFrame:
    """Add a struct column with the most likely ``lang`` and its ``score``, predicted from the text alone.

    The score is the language's normalized per-word likelihood: near 1 for monolingual text, and at most about 0.5
    for an even mix or an unknown language. Ties resolve to the language that sorts first. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the training data had no words.

    A model that fits in memory needs no shuffle. With a larger one, rare-word lookups are batched per block of texts.
    """
    if model.stored is not None:
        predictions = materialize_with_cleanup(
            docs.sparkSession, lambda: _predict_languages(docs, model)
        )
        rows = docs.select(
            digest(text()).alias("digest"),
            F.struct(*map(column, docs.columns)).alias("row"),
        )
        joined = unwrap_with_column(
            lookup(rows, predictions, ["digest"]), into, F.col("verdict")
        )
        return joined.select(*map(column, docs.withColumn(into, F.lit(None)).columns))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang: string, score: double>",
    )
    return docs.withColumn(into, prediction)


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a prediction (``verdict``) per text ``digest``. Score common words map-side and shuffle only the rest."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, stored=None)
    )

    def extract_word_features(words: pa.Array) -> np.ndarray:
        return np.vstack(
            [
                *_WordFeatures(words).features(np.arange(len(words)), _WORD_ORDER),
                np.full(len(words), _WORD_ORDER),
            ]
        )

    def extract_ngram_features(words: pa.Array) -> np.ndarray:
        hasher = _WordFeatures(words)
        unresolved = np.arange(len(words))
        parts = []
        for order in range(broadcast_model.value.longest_gram, 0, -1):
            features, word_indices = hasher.features(unresolved, order)
            parts.append((features, word_indices, np.full(len(word_indices), order)))
            # A word with an in-memory n-gram will not back off to lower orders.
            unresolved = np.setdiff1d(
                unresolved, word_indices[broadcast_model.value.find(features)[1]]
            )
        return np.hstack([np.zeros((3, 0), np.int64), *parts])

    scored = materialize(
        _score_common_words(docs, broadcast_model, _lookup_batch_size(model))
    )
    scored = materialize(
        _score_rare_words(scored, model, extract_word_features, whole_words=True)
    )
    scored = _score_rare_words(scored, model, extract_ngram_features, whole_words=False)
    # Duplicate texts scale the gains and the word count equally, so the means are unaffected.
    totals = (
        F.sum(F.col("gains")[lang_index]) for lang_index in range(len(model.languages))
    )
    means = F.array(*(total / F.greatest(F.sum("words"), F.lit(1)) for total in totals))
    averaged = scored.groupBy("digest").agg(
        means.alias("means"), F.sum("words").alias("words")
    )
    lang = F.element_at(
        F.lit(model.languages), F.expr("int(array_position(means, best))")
    )
    score = F.expr(
        "1 / aggregate(means, 0D, (total, mean) -> total + pow(10, mean - best))"
    )
    has_words = F.col("words") > 0
    lang = F.when(has_words, lang).otherwise(UNDETERMINED)
    score = F.when(has_words, score).otherwise(0.0)
    prediction = F.struct(lang.alias("lang"), score.alias("score"))
    return averaged.withColumn("best", F.array_max("means")).select(
        "digest", prediction.alias("verdict")
    )


def _lookup_batch_size(model: LanguageModel) -> int:
    """Return the number of features a task looks up at a time. Each takes a 64-bit hash plus a float per language."""
    return _LOOKUP_BYTES // (8 + 4 * len(model.languages))


def _accumulate_scores(
    words: Words,
    gains: Iterable[np.ndarray],
    is_scored: np.ndarray,
    prev_gains: np.ndarray | int = 0,
) -> dict:
    """Add the distinct words' per-language ``gains`` to each text's ``prev_gains``. Unscored words stay in ``rare``."""
    is_rare = ~is_scored[words.codes]
    return {
        "gains": matrix_array(
            prev_gains + np.column_stack([words.totals(row) for row in gains])
        ),
        "rare": list_array(
            words.distinct.take(words.codes[is_rare]),
            lengths_to_offsets(is_rare)[words.offsets],
        ),
        "size": words.totals(pc.binary_length(words.distinct).to_numpy() * ~is_scored),
    }


def _score_common_words(
    docs: DataFrame, broadcast_model: Broadcast, block_size: int
) -> DataFrame:
    """Score the in-memory words and group adjacent texts into blocks of about ``block_size`` bytes of rare words."""
    build_batch = make_batch_builder(_PARTIAL_SCORE_SCHEMA)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in slice_batches(batches):
            words = extract_letter_words(batch["text"])
            is_common = broadcast_model.value.in_memory(words.distinct)
            gains = np.zeros((len(broadcast_model.value.languages), len(is_common)))
            gains[:, is_common] = broadcast_model.value.word_gains(
                words.distinct.filter(is_common)
            ).T
            scored = _accumulate_scores(words, gains, is_common) | {
                "digest": batch["digest"],
                "words": words.counts,
            }
            # A fixed overhead per text bounds the rows in a block, even when texts have no rare words.
            starts = byte_offset + lengths_to_offsets(scored["size"] + 4)
            byte_offset = starts[-1]
            yield build_batch(
                scored | {"block": first_block + starts[:-1] // block_size}
            )

    return docs.select(digest(text()).alias("digest"), text().alias("text")).mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )


def _score_rare_words(
    partial_scores: DataFrame,
    model: LanguageModel,
    extract_features: Callable[[pa.Array], np.ndarray],
    whole_words: bool,
) -> DataFrame:
    """Score rare words as ``word_gains`` does, using either the stored model's whole words or its n-grams.

    ``partial_scores`` should be materialized. ``extract_features`` maps words to three rows: feature hashes, word
    indices and orders. The model is hash-partitioned into shards by feature. Each block sends a shard one request
    listing the distinct features it needs and gets one response. Requests therefore never outnumber features, and a
    word that occurs in every text causes no shard skew.
    """
    entries = model.stored.where(F.col("is_word") == whole_words).select(
        "feature", "gains"
    )
    # A word has about as many n-grams of a given order as it has letters.
    n_lookups = (
        partial_scores.agg(F.sum(F.size("rare") if whole_words else "size")).first()[0]
        or 0
    )
    n_shards = 1 + (entries.count() + n_lookups) // _lookup_batch_size(model)
    n_languages = len(model.languages)

    def build_requests(block: pa.RecordBatch) -> dict:
        features = pc.unique(
            extract_features(block["rare"].flatten().unique())[0]
        ).to_numpy()
        features = features[np.argsort(features % n_shards)]
        offsets = run_offsets(features % n_shards)
        requests = {
            "shard": features[offsets[:-1]] % n_shards,
            "features": list_array(features, offsets),
        }
        return requests | {"block": pa.repeat(block["block"][0], len(offsets) - 1)}

    def lookup_features(requests: pa.RecordBatch, shard: pa.RecordBatch) -> dict:
        indices = pc.index_in(requests["features"].flatten(), shard["feature"])
        offsets = lengths_to_offsets(np.asarray(indices.is_valid()))[
            lengths_to_offsets(requests["features"].value_lengths().to_numpy())
        ]
        matches = shard.take(indices.drop_null())
        gains = list_array(matches["gains"].flatten(), offsets * n_languages)
        return {
            "block": requests["block"],
            "features": list_array(matches["feature"], offsets),
            "gains": gains,
        }

    def score_block(block: pa.RecordBatch, responses: pa.RecordBatch) -> dict:
        words = Words.from_lists(block["rare"])
        features, word_indices, orders = extract_features(words.distinct)
        indices = (
            pc.index_in(features, responses["features"].flatten())
            .fill_null(-1)
            .to_numpy()
        )
        max_orders = np.full(len(words.distinct), -1)
        np.maximum.at(max_orders, word_indices[indices >= 0], orders[indices >= 0])
        is_longest_match = (indices >= 0) & (orders == max_orders[word_indices])
        indices, word_indices = (
            indices[is_longest_match],
            word_indices[is_longest_match],
        )
        n_known = np.bincount(word_indices)[word_indices]
        feature_gains, prev_gains = (
            batch["gains"].flatten().to_numpy().reshape(-1, n_languages)
            for batch in (responses, block)
        )
        gains = (
            np.bincount(word_indices, row[indices] / n_known, len(max_orders))
            for row in feature_gains.T
        )
        return dict(zip(block.column_names, block.columns)) | _accumulate_scores(
            words, gains, max_orders >= 0, prev_gains
        )

    requests = map_groups(
        partial_scores,
        "block",
        build_requests,
        "block long, shard long, features array<long>",
    )
    sharded = entries.withColumn("shard", F.pmod("feature", F.lit(n_shards)))
    responses = map_groups(
        requests,
        "shard",
        lookup_features,
        "block long, features array<long>, gains array<float>",
        sharded,
    )
    return map_groups(
        partial_scores, "block", score_block, _PARTIAL_SCORE_SCHEMA, responses
    )
