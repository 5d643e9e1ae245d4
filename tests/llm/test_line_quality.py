import numpy as np
import pytest

from tablegate.llm.jobs import classify_quality
from tablegate.llm.line_quality import fit_line_model, with_line_quality
from tests.llm.corpora import generate_text, read_stored_rows
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def sentence(seed: int) -> str:
    return generate_text(15 + seed % 20, seed).capitalize() + "."


def menu(seed: int) -> str:
    return generate_text(15 + seed % 20, seed).replace(" ", " | ")


@pytest.fixture(scope="module")
def corpus(documents):
    generators = (menu, sentence)
    return documents(
        *(
            (
                doc_id,
                "\n".join(
                    generators[doc_id % 2](9 * doc_id + n)
                    for n in range(1 + doc_id % 7)
                ),
            )
            for doc_id in range(200)
        )
    )


@pytest.fixture(scope="module")
def model(corpus, table):
    edge_case_labels = [(None, 1), (3, None), (5, 1), (5, 0), (999, 0)]
    return fit_line_model(
        corpus,
        table(
            LABELS_SCHEMA,
            *((doc_id, doc_id % 2) for doc_id in range(200)),
            *edge_case_labels
        ),
    )


def test_document_score_is_length_weighted_mean_of_line_scores(documents, model):
    lines = [*map(sentence, range(5000, 5006)), *map(menu, range(6000, 6005))]
    ((score, line_scores),) = collect_sorted_rows(
        with_line_quality(documents((1, "\n".join(lines))), model), "quality.*"
    )
    assert [probability > 0.5 for probability in line_scores] == [True] * 6 + [
        False
    ] * 5
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines))), abs=1e-6
    )


def test_scores_edge_case_rows(odd_documents, model):
    scored_df = with_line_quality(odd_documents, model, into="row")
    assert scored_df.columns == odd_documents.columns
    for text, (score, line_scores) in scored_df.select("text", "row").collect():
        assert len(line_scores) == (text or "").count("\n") + 1
        assert 0 <= score <= 1 if (text or "").strip() else score == 0


def test_training_sample_is_independent_of_partitioning(corpus, table):
    labels_df = table(LABELS_SCHEMA, *((doc_id, doc_id % 2) for doc_id in range(200)))
    first, second = (
        fit_line_model(docs_df, labels_df, sample_size=40)
        for docs_df in (corpus, corpus.repartition(5))
    )
    assert np.array_equal(first.weights, second.weights)


def test_model_fitted_without_labels_scores_one_half(documents, table):
    untrained_model = fit_line_model(documents(), table(LABELS_SCHEMA))
    assert collect_sorted_rows(
        with_line_quality(documents((1, "words")), untrained_model), "quality.score"
    ) == [(0.5,)]
    assert collect_sorted_rows(with_line_quality(documents(), untrained_model)) == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_shop):
    true_labels = dict(read_stored_rows(medium_shop, "labels", "doc_id", "quality"))
    predictions = collect_sorted_rows(classify_quality(spark, medium_shop))
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in predictions
            if held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(correct) > 0.9
