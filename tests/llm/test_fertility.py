from collections import Counter
from importlib.resources import files
from math import log2

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablegate.llm.fertility import with_fertility_verdict
from tablegate.llm.fertility_measures import COUNT_METRICS, compute_text_metrics
from tablegate.llm.jobs import apply_quality_rules
from tablegate.llm.vocabularies import PIECE_BPE, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    replace_words,
    read_stored_rows,
    token_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows

CYRILLIC = ("по", "ра", "сти", "но", "ва", "ле", "ко", "ми", "да", "ре", "ту", "зна")


def count_with_sql(rows) -> list[tuple]:
    connection = duckdb.connect().register(
        "documents", pa.table(list(zip(*rows)), names=["doc_id", "text"])
    )
    return connection.sql(
        (files("tablegate.llm") / "text_counts.sql").read_text()
    ).fetchall()


def test_edge_case_counts_match_reference_sql(documents):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a b c\n\n \n \na b c\r\na b c",
        "a a a a",
        "a b",
        "c a b",
        "<#>&|",
    ]
    rows = list(enumerate(texts))
    scored_df = with_fertility_verdict(documents(*rows)).select("doc_id", "fertility.*")
    assert_same_rows(
        collect_sorted_rows(scored_df, "doc_id", *COUNT_METRICS, "base_failed"),
        count_with_sql(rows),
    )


def test_fertility_metrics_match_reference_tokenizers(documents):
    words = ["The", "cat", "ᚠᚢᚦ", "cat", "naïveté", "🦜"]
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(PIECE_BPE))
    pieces = [piece for word in words for piece in model.encode(word)]
    metrics = (
        documents((1, " \n".join(words))).select(compute_text_metrics()).first()[0]
    )
    assert metrics.chars_per_token == len("".join(words)) / len(
        token_ids(" " + " ".join(words))
    )
    assert metrics.chars_per_piece == len("".join(words)) / len(pieces)
    assert metrics.fallback_share == np.mean(list(map(model.is_byte, pieces))) > 0
    probabilities = [count / len(pieces) for count in Counter(pieces).values()]
    assert metrics.token_entropy == pytest.approx(
        -sum(p * log2(p) for p in probabilities)
    )
    assert metrics.script == "Latin"


def test_uses_language_thresholds_with_script_fallback(documents, table):
    # The mojibake and menu samples are synthetic.
    cases = {
        "sound": ("en", generate_text(200, seed=900)),
        "sound, without a language": (None, generate_text(200, 901, CYRILLIC)),
        "of a rare language": (
            "rare",
            generate_text(200, 902, ("kö", "szt", "ül", "gy")),
        ),
        "menu": ("en", generate_text(100, seed=903).replace(" ", " | ")),
        "broken encoding": (
            None,
            generate_text(200, 904, CYRILLIC).encode().decode("latin-1"),
        ),
        "raw bytes": ("en", generate_text(200, seed=905).replace("er", "ᚠ")),
    }
    rows = [("", "en", generate_text(200, seed)) for seed in range(50)]
    rows += [("", "ru", generate_text(200, seed, CYRILLIC)) for seed in range(50)]
    docs_df = table(
        "name string, lang string, text string",
        *rows,
        *((name, *fields) for name, fields in cases.items()),
    )
    rejected = dict(
        collect_sorted_rows(
            with_fertility_verdict(docs_df).where("NOT fertility.kept"),
            "name",
            "fertility.outside",
        )
    )
    assert rejected.keys() == {"menu", "broken encoding", "raw bytes"}
    assert (
        "relative_entropy" in rejected["menu"]
        and "fallback_share" in rejected["raw bytes"]
    )


def test_script_thresholds_reject_low_quality_text_in_rare_languages(documents, table):
    # The language codes and the mojibake and menu samples are synthetic.
    cases = {
        "sound": generate_text(200, seed=900),
        "foreign": generate_text(200, 902, ("kö", "szt", "ül", "gy")),
        "other script": generate_text(200, 901, CYRILLIC),
        "menu": generate_text(100, seed=903).replace(" ", " | "),
        "broken encoding": generate_text(200, 904, CYRILLIC).encode().decode("latin-1"),
        "raw bytes": generate_text(200, seed=905).replace("er", "ᚠ"),
    }
    docs_df = table(
        "lang string, text string",
        *(("en", generate_text(200, seed)) for seed in range(50)),
        *cases.items(),
    )
    rejected = collect_sorted_rows(
        with_fertility_verdict(docs_df).where("NOT fertility.kept"), "lang"
    )
    assert rejected == [("broken encoding",), ("menu",), ("raw bytes",)]


def test_near_duplicates_do_not_skew_thresholds(documents):
    low_quality_text = generate_text(100, seed=0).replace(" ", " | ")
    near_duplicates = [
        (doc_id, replace_words(low_quality_text, 0, word=f"copy{doc_id}"))
        for doc_id in range(100, 400)
    ]
    scored_df = with_fertility_verdict(
        documents(
            *((doc_id, generate_text(200, doc_id)) for doc_id in range(60)),
            *near_duplicates,
        )
    )
    assert collect_sorted_rows(scored_df.where("fertility.kept"), "doc_id") == [
        (doc_id,) for doc_id in range(60)
    ]


def test_preserves_columns_and_applies_only_base_rules_to_edge_case_rows(odd_documents):
    scored_df = with_fertility_verdict(odd_documents)
    assert collect_sorted_rows(scored_df.drop("fertility")) == collect_sorted_rows(
        odd_documents
    )
    assert collect_sorted_rows(scored_df.where("fertility.kept"), "doc_id") == [
        (doc_id,) for doc_id in (-7, 6, 6, 6, 2**62, None, None)
    ]


def test_invalid_bytes_count_as_characters(documents):
    invalid_utf8_df = documents((1, "")).withColumn(
        "text", F.lit(b"ab\xff c").cast("string")
    )
    assert collect_sorted_rows(
        invalid_utf8_df.select(compute_text_metrics().alias("m")),
        "m.n_words",
        "m.word_chars",
    ) == [(2, 4)]


def test_empty_input_returns_no_rows(documents):
    assert collect_sorted_rows(with_fertility_verdict(documents())) == []


def test_job_matches_reference_sql_and_quality_labels(spark, medium_shop):
    scored_df = apply_quality_rules(spark, medium_shop)
    expected = count_with_sql(
        read_stored_rows(medium_shop, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, "doc_id", *COUNT_METRICS, "base_failed"),
        expected,
    )
    labels = dict(read_stored_rows(medium_shop, "labels", "doc_id", "quality"))
    predictions = collect_sorted_rows(
        scored_df.where("NOT base_failed"), "doc_id", "kept"
    )
    false_positive_rate, true_positive_rate = (
        np.mean(
            [is_kept for doc_id, is_kept in predictions if labels.get(doc_id) == label]
        )
        for label in (0, 1)
    )
    assert true_positive_rate > 0.98 and false_positive_rate < 0.5
