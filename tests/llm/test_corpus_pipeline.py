import corpus_pipeline
from tablegate.runtime.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, replace_words, token_ids
from tests.support import collect_sorted_rows

SYLLABLES = {
    "bb": ("kö", "szt", "ül", "gy", "ak", "me"),
    "cc": ("по", "ра", "сти", "но", "ва", "ле"),
}


def test_each_stage_removes_its_injected_defects(spark, table):
    clean_texts = {doc_id: generate_text(200, doc_id) for doc_id in range(60)}
    repeated_passage = generate_text(55, seed=500)
    defective_texts = {
        100: "too short",
        101: generate_text(100, seed=101).replace(" ", " | "),
        102: generate_text(200, 102, ("αβ", "γο", "δε", "λι", "μυ", "τα", "ση")),
        103: clean_texts[0],
        104: replace_words(clean_texts[1], 100),
        105: f"{generate_text(150, seed=105)}:{repeated_passage}",
        106: f"{repeated_passage};{generate_text(150, seed=106)}",
    }
    rows = [
        (doc_id, text, "aa" if doc_id in clean_texts else None)
        for doc_id, text in (clean_texts | defective_texts).items()
    ]
    rows += [
        (200 + n, generate_text(60, n, syllables), lang)
        for n, (lang, syllables) in enumerate(SYLLABLES.items())
    ]
    docs_df = table("doc_id long, text string, lang string", *rows)
    docs_df = docs_df.selectExpr(
        "*",
        "length(text)::long AS n_chars",
        "1 AS language",
        "2 AS fertility",
        "3 AS repeats",
    )

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, ""))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.select("doc_id").subtract(output_df.select("doc_id"))
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [[100, 101], [102], [103, 104], []]

    expected_texts = {
        doc_id: text.replace(repeated_passage, "")
        for doc_id, text, _ in rows
        if doc_id not in range(100, 105)
    }
    assert collect_sorted_rows(docs_df.drop("lang")) == [
        (doc_id, text, len(text), 1, 2, 3) for doc_id, text in expected_texts.items()
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (doc_id, len(token_ids(text)) + 1) for doc_id, text in expected_texts.items()
    ]


def test_pipeline_handles_edge_case_rows(spark, documents, tmp_path):
    documents(*EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(packed_df.where("start = 0"), "doc_id") == [
        (-7,),
        (6,),
        (6,),
        (2**62,),
        (None,),
    ]


def test_pipeline_handles_empty_corpus(spark, documents, tmp_path):
    documents().write.parquet(f"{tmp_path}/documents")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
