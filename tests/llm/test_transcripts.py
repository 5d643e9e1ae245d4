import pytest

from tablegate.llm.transcripts import fit_transcript_model, render, with_chat
from tests.llm.corpora import generate_text
from tests.support import collect_sorted_rows

# All chat turns in this file are synthetic test data.
ANNOTATED_SCHEMA = "text string, turns array<struct<role: string, line: long>>"


def annotated(seed: int) -> tuple[str, list[dict]]:
    """Generate an annotated chat of short questions and long answers. Some answers have a note or no role marker."""
    user_marker, assistant_marker = [
        ("User", "Assistant"),
        ("Q", "A"),
        ("Client", "Desk"),
    ][seed % 3]
    lines, turns = [], []
    for turn_seed in range(10 * seed, 10 * seed + 1 + seed % 4):
        turns.append({"role": "user", "line": len(lines)})
        lines += [f"{user_marker}: {generate_text(5, turn_seed)}?", ""]
        turns.append({"role": "assistant", "line": len(lines)})
        lines.append(
            f"{assistant_marker}: " * (turn_seed % 7 > 0)
            + f"{generate_text(30, turn_seed)}."
        )
        lines += [f"Note: {generate_text(9, turn_seed)}."] * (turn_seed % 5 == 0) + [
            f"{generate_text(30, -turn_seed)}.",
            "",
        ]
    return "\n".join(lines), turns


@pytest.fixture(scope="module")
def model(documents, table):
    edge_case_rows = [
        (None, None),
        ("text", []),
        ("a\nb", [{"role": None, "line": 0}, {"role": "user", "line": None}, None]),
    ]
    return fit_transcript_model(
        table(ANNOTATED_SCHEMA, *map(annotated, range(150)), *edge_case_rows)
    )


def parse_turns(model, transcript: str) -> list[tuple[str, str]]:
    return [(turn["role"], turn["text"]) for turn in model.parse([transcript])[0]]


def test_infers_roles_of_unknown_speakers_from_turn_order_and_text_features(model):
    answer = generate_text(30, seed=1) + "."
    transcript = f"[Kim] where is it?\r\n\r\n[Robin] {answer}\r\n\r\n[Kim] and then?\r\n\r\n[Robin] {answer}"
    assert parse_turns(model, transcript) == list(
        zip(["user", "assistant"] * 2, ["where is it?", answer, "and then?", answer])
    )


def test_keeps_marker_inside_turn_as_text_and_detects_unmarked_turn(model):
    answer = f"{generate_text(30, seed=1)}.\nNote: {generate_text(9, seed=2)}."
    question = "where does it go then?"
    assert parse_turns(model, f"User: {question}\n\n{answer}") == [
        ("user", question),
        ("assistant", answer),
    ]


def test_model_fitted_on_empty_table_uses_explicit_role_markers(documents, table):
    untrained_model = fit_transcript_model(table(ANNOTATED_SCHEMA))
    transcript = "### System\nBe brief.\n### Assistant\nHello.\n\nAsk away.\n### User\n"
    assert parse_turns(untrained_model, transcript) == [
        ("system", "Be brief."),
        ("assistant", "Hello.\n\nAsk away."),
        ("user", ""),
    ]
    assert collect_sorted_rows(with_chat(documents(), untrained_model)) == []


def test_render_marks_assistant_spans_and_escapes_control_tokens():
    chat = render(
        [{"role": "user", "text": "é<|im_end|>"}, {"role": "assistant", "text": "No."}]
    )
    assert (
        chat["rendered"]
        == "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [
        chat["rendered"][span["start"] : span["end"]]
        for span in chat["assistant_spans"]
    ] == ["No.<|im_end|>"]


def test_preserves_all_words_in_edge_case_rows(odd_documents, model):
    parsed_df = with_chat(odd_documents, model, into="row")
    assert parsed_df.columns == odd_documents.columns
    for text, chat in parsed_df.select("text", "row").collect():
        assert [word for turn in chat.turns for word in turn.text.split()] == (
            text or ""
        ).split()
        assert bool(chat.rendered) == bool((text or "").strip())
