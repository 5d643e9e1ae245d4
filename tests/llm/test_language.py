from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tablegate.llm.jobs import identify_languages
from tablegate.llm.language import (
    fit_language_model,
    extract_letter_words,
    with_language,
)
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_text, read_stored_rows
from tests.support import collect_sorted_rows
from tests.traffic import finished_stages

LANGUAGES = {"aa": SYLLABLES, "bb": ("kö", "szt", "ül", "gy", "an", "de")}
TRAINING_TEXTS = {
    lang: generate_text(400, 1, syllables) for lang, syllables in LANGUAGES.items()
}


@pytest.fixture(scope="module")
def training(documents, table):
    return table(
        "lang string, text string",
        *TRAINING_TEXTS.items(),
        (None, "unlabelled"),
        ("cc", None),
        ("dd", "123"),
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def features(word: str, ngram_size: int) -> list[str]:
    return (
        [
            f" {word} "[start : start + ngram_size]
            for start in range(len(word) + 3 - ngram_size)
        ]
        if ngram_size
        else [word]
    )


def test_extracts_letter_sequences_with_combining_marks():
    words = extract_letter_words(pa.array(["L'ÉTÉ, 2nd é ́ 1́x", "... 42"]))
    assert words.distinct.take(words.codes).to_pylist() == ["l", "été", "nd", "é", "x"]
    assert words.counts.tolist() == [5, 0]


@pytest.mark.parametrize(
    "word", ["an", "kö", "mentmentmentment", "köülszttheger", "zq", "語"]
)
def test_word_score_backs_off_to_first_level_with_known_features(model, word):
    vocabularies = [text.split() for text in TRAINING_TEXTS.values()]
    for ngram_size in (0, 5, 4, 3, 2, 1):
        counts_by_language = [
            Counter(
                ngram
                for training_word in words
                for ngram in features(training_word, ngram_size)
            )
            for words in vocabularies
        ]
        if known_ngrams := [
            ngram
            for ngram in features(word, ngram_size)
            if any(counts[ngram] for counts in counts_by_language)
        ]:
            break
    expected = [
        np.mean(
            [
                (
                    log10(counts[ngram] / counts.total())
                    if counts[ngram]
                    else -model.penalty
                )
                for ngram in known_ngrams
            ]
        )
        for counts in counts_by_language
    ]
    assert model.word_gains(pa.array([word]))[0] - model.penalty == pytest.approx(
        expected, abs=1e-5
    )


def test_handles_edge_case_rows(model, odd_documents):
    predictions_df = with_language(odd_documents, model, into="key")
    assert predictions_df.columns == odd_documents.columns
    for text, (lang, score) in predictions_df.select("text", "key").collect():
        assert (
            lang in LANGUAGES and 0.5 <= score <= 1
            if (text or "").strip()
            else (lang, score) == ("und", 0)
        )


def test_breaks_ties_alphabetically_by_language(documents, table):
    tied_model = fit_language_model(
        table("lang string, text string", ("zz", "same words"), ("yy", "same words"))
    )
    assert collect_sorted_rows(
        with_language(documents((1, "words")), tied_model), "language.*"
    ) == [("yy", 0.5)]


def test_bounded_model_respects_max_entries_and_distinguishes_languages(training):
    bounded_model = fit_language_model(training, max_entries=150)
    texts = pa.array(
        [generate_text(30, 2, syllables) for syllables in LANGUAGES.values()]
    )
    assert len(bounded_model.entry_gains) <= 150
    assert bounded_model.predict(texts).field("lang").to_pylist() == list(LANGUAGES)


@pytest.mark.parametrize("max_entries", [0, 150])
def test_max_entries_does_not_change_predictions(
    training, model, documents, max_entries
):
    words = sorted({word for text in TRAINING_TEXTS.values() for word in text.split()})
    docs_df = documents(
        *EDGE_CASE_ROWS,
        *enumerate([*words, "köülszttheger", "zq", "語", "an kö zq zq"], 100),
    )
    predictions_df = with_language(
        docs_df, fit_language_model(training, max_entries=max_entries), into="key"
    )
    expected = dict(with_language(docs_df, model).select("text", "language").collect())
    actual = predictions_df.select("text", "key").collect()
    assert predictions_df.columns == docs_df.columns and len(actual) == docs_df.count()
    for text, (lang, score) in actual:
        assert (lang, score) == (
            expected[text].lang,
            pytest.approx(expected[text].score),
        )


def test_model_fit_on_empty_input_predicts_undetermined(documents):
    empty_model = fit_language_model(documents())
    assert collect_sorted_rows(
        with_language(documents((1, "words")), empty_model), "language.*"
    ) == [("und", 0.0)]
    assert collect_sorted_rows(with_language(documents(), empty_model)) == []


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_shop):
    labels = dict(read_stored_rows(medium_shop, "documents", "doc_id", "lang"))
    predictions = collect_sorted_rows(identify_languages(spark, medium_shop))
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(labels) < 0.3
        and np.mean(is_correct) > 0.98
    )


def test_bounded_model_prioritizes_words_over_ngrams(training):
    vocabularies = [
        extract_letter_words(pa.array([text])).distinct
        for text in TRAINING_TEXTS.values()
    ]
    max_entries = int(1.1 * sum(map(len, vocabularies)))
    bounded_model = fit_language_model(training, max_entries=max_entries)
    assert (
        bounded_model.stored is not None
        and len(bounded_model.entry_gains) <= max_entries
    )
    assert all(bounded_model.in_memory(words).all() for words in vocabularies)


def assert_same_predictions(actual_df, expected_df) -> None:
    columns = "doc_id", "text", "language.*"
    assert collect_sorted_rows(actual_df, *columns) == [
        (*row, pytest.approx(score))
        for *row, score in collect_sorted_rows(expected_df, *columns)
    ]


def test_rare_word_lookup_does_not_shuffle_one_row_per_word(
    spark, training, model, documents
):
    unseen_words = [
        "".join(parts)
        for parts in product(SYLLABLES, SYLLABLES, SYLLABLES, LANGUAGES["bb"])
    ]
    docs_df = documents(
        *((doc_id, " ".join(unseen_words[doc_id::20])) for doc_id in range(20))
    )
    bounded_model = fit_language_model(training, max_entries=150)
    with finished_stages(spark) as stages:
        predictions_df = with_language(docs_df, bounded_model)
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < bounded_model.stored.count() + len(unseen_words) / 100
    )
    assert_same_predictions(predictions_df, with_language(docs_df, model))


def test_small_blocks_and_shards_do_not_change_predictions(
    training, model, documents, monkeypatch, as_if_large
):
    monkeypatch.setattr("tablegate.llm.language._LOOKUP_BYTES", 16_000)
    mixed_texts = [
        generate_text(seed % 9, seed, SYLLABLES + LANGUAGES["bb"] + ("語", "zq"))
        for seed in range(300)
    ]
    docs_df = documents(*EDGE_CASE_ROWS, *enumerate(mixed_texts * 2, 100))
    assert_same_predictions(
        with_language(docs_df, fit_language_model(training, max_entries=150)),
        with_language(docs_df, model),
    )


@pytest.mark.parametrize("texts", [[], [None, "42"], ["語"]])
def test_bounded_model_handles_few_or_no_lookups(training, model, documents, texts):
    docs_df = documents(*enumerate(texts))
    assert_same_predictions(
        with_language(docs_df, fit_language_model(training, max_entries=150)),
        with_language(docs_df, model),
    )
