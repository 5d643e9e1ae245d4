"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model.

A line's hidden state is the speaker's role and whether the line starts a turn. The observations are its speaker marker,
if any, and its formatting. Viterbi decoding combines these with the transition probabilities, so roles are recovered
even when markers are personal names, are missing, or appear inside a turn ("Note: ...").
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import to_python_list, lengths_to_offsets
from tablegate.llm.chains import viterbi
from tablegate.llm.execution import map_slices, apply_text_udf, text

ROLES = ("system", "user", "assistant")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_PATTERN = r"([^\W\d_][\w-]{0,19}(?: \w{1,12})?)"
# Supported speaker marker formats. Each may be preceded by a timestamp.
_MARKER_PATTERNS = (
    rf"{_SPEAKER_PATTERN} ?:(?!\S)",
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?::|\s*$)",
    rf"\*\*{_SPEAKER_PATTERN}:?\*\*:?",
    rf"\[{_SPEAKER_PATTERN}\]:?(?!\S)",
    rf"<\|?{_SPEAKER_PATTERN}\|?>",
    rf"{_SPEAKER_PATTERN} ?>{{1,3}}(?!\S)",
)
_MARKER = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:" + "|".join(_MARKER_PATTERNS) + ") ?"
)

FEATURES = ("speaker", "marker", "length", "ending", "line_before")
# Speaker names are hashed into this many buckets, which bounds the model size regardless of the input.
_NUM_FEATURE_VALUES = 4096
_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class _Transcript:
    lines: list[str]
    markers: list[re.Match | None]

    @classmethod
    def of(cls, raw_text: str) -> "_Transcript":
        lines = raw_text.replace("\r\n", "\n").split("\n")
        return cls(lines, list(map(_MARKER.match, lines)))

    def features(self) -> list[tuple[int, ...]]:
        """Return the values of ``FEATURES`` for each line."""
        matches = [marker for marker in self.markers if marker]
        name_counts = Counter(marker[marker.lastindex].casefold() for marker in matches)
        format_counts = Counter(marker.lastindex for marker in matches)
        rows, prev_line_type = [], 0
        for line, marker in zip(self.lines, self.markers):
            speaker = marker_type = 0
            if marker:
                name = marker[marker.lastindex].casefold()
                speaker = 1 + zlib.crc32(name.encode()) % (_NUM_FEATURE_VALUES - 1)
                marker_type = (
                    1
                    + (name_counts[name] > 1)
                    + 2
                    * (format_counts[marker.lastindex] == max(format_counts.values()))
                )
            content = line[marker.end() if marker else 0 :].strip()
            ending = ".?!:".find(content[-1]) + 2 if content else 0
            rows.append(
                (
                    speaker,
                    marker_type,
                    len(content).bit_length(),
                    ending,
                    prev_line_type,
                )
            )
            prev_line_type = 1 if content else 2 if marker else 3
        return rows

    def turns(
        self, states: Sequence[int], roles: Sequence[str]
    ) -> list[dict[str, str]]:
        """Group lines into turns, stripping each turn's marker and its leading and trailing blank lines."""
        turns = []
        for line, marker, state in zip(self.lines, self.markers, states):
            role_idx, is_continuation = divmod(state, 2)
            if is_continuation:
                turns[-1][2].append(line)
            else:
                turns.append(
                    (roles[role_idx], marker, [line[marker.end() if marker else 0 :]])
                )
        joined = (
            (role, marker, "\n".join(lines).strip("\n"))
            for role, marker, lines in turns
        )
        return [
            {"role": role, "text": content}
            for role, marker, content in joined
            if marker or content.strip()
        ]


def render(turns: Sequence[dict[str, str]]) -> dict:
    """Render turns as ChatML and compute the character spans that the assistant is trained to produce.

    Control tokens inside a turn are escaped by inserting a space, so the text cannot inject a turn.
    """
    parts, spans, offset = [], [], 0
    for turn in turns:
        content = turn["text"]
        for token in (TURN_START, TURN_END):
            content = content.replace(token, f"{token[0]} {token[1:]}")
        header = f"{TURN_START}{turn['role']}\n"
        body = f"{content}{TURN_END}"
        if turn["role"] == "assistant":
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return {"turns": turns, "rendered": "".join(parts), "assistant_spans": spans}


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * role`` starts a turn for that role, and ``2 * role + 1`` continues it."""

    roles: tuple[str, ...]
    initial: np.ndarray
    transitions: np.ndarray
    # Indexed by (feature, value, state).
    emissions: np.ndarray

    def parse(self, raw_texts: Sequence[str]) -> list[list[dict[str, str]]]:
        transcripts = list(map(_Transcript.of, raw_texts))
        offsets = lengths_to_offsets(
            [len(transcript.lines) for transcript in transcripts]
        )
        features = np.array(
            list(
                chain.from_iterable(transcript.features() for transcript in transcripts)
            )
        )
        scores = sum(table[column] for table, column in zip(self.emissions, features.T))
        scores[offsets[:-1]] += self.initial
        paths = np.split(viterbi(scores, self.transitions, offsets), offsets[1:-1])
        return [
            transcript.turns(path.tolist(), self.roles)
            for transcript, path in zip(transcripts, paths)
        ]


def fit_transcript_model(
    annotated_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM from emission and transition counts over all annotated transcripts.

    The input needs ``text`` and ``turns`` columns, where each turn has a ``role`` and a zero-based starting ``line``.
    Lines outside a turn of one of the ``roles`` are ignored. The count array has a fixed size. With no training data,
    the model still starts a turn at each marker and uses the role the marker names, if any.
    """
    roles, num_states = tuple(roles), 2 * len(roles)
    # Transitions are counted as an extra feature: the previous state, or ``num_states`` for the first line.
    shape = (len(FEATURES) + 1, _NUM_FEATURE_VALUES, num_states)

    def count_features(batch: pa.RecordBatch) -> dict:
        counts = np.zeros(shape, np.int64)
        for raw_text, turns in zip(
            to_python_list(batch["text"]), batch["turns"].to_pylist()
        ):
            features = _Transcript.of(raw_text).features()
            states = _annotated_states(turns or [], len(features), roles)
            values = np.column_stack([features, np.append(num_states, states[:-1])])
            line_idx, feature_idx = np.nonzero((values >= 0) & (states >= 0)[:, None])
            np.add.at(
                counts,
                (feature_idx, values[line_idx, feature_idx], states[line_idx]),
                1,
            )
        return {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    counts_df = map_slices(
        annotated_df.select(text().alias("text"), "turns"),
        count_features,
        "cell long, count long",
    )
    totals = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = _prior_counts(shape, roles)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    return TranscriptModel(
        roles,
        *_log_transitions(counts[-1, : num_states + 1]),
        _log_emissions(counts[:-1]),
    )


def _annotated_states(
    turns: list[dict | None], num_lines: int, roles: tuple[str, ...]
) -> np.ndarray:
    """Return each line's annotated state, or -1 if unknown."""
    role_by_start_line = {turn["line"]: turn["role"] for turn in turns if turn}
    states, role = np.full(num_lines, -1), None
    for line_idx in range(num_lines):
        role = role_by_start_line.get(line_idx, role)
        if role in roles:
            states[line_idx] = 2 * roles.index(role) + (
                line_idx not in role_by_start_line
            )
    return states


def _prior_counts(shape: tuple[int, ...], roles: tuple[str, ...]) -> np.ndarray:
    """Return pseudocounts for a few turns per role, each a marker naming the role followed by an unmarked line."""
    counts = np.zeros(shape)
    for role_idx, role in enumerate(roles):
        for is_continuation, (speaker, marker_type, *_) in enumerate(
            _Transcript.of(f"{role}:\n").features()
        ):
            counts[[0, 1], [speaker, marker_type], 2 * role_idx + is_continuation] = 4
    return counts


def _log_transitions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return initial and transition log probabilities.

    A new turn can start from any state, but a continuation must follow a state with the same role.
    """
    prev_state, next_state = np.indices(counts.shape)
    smoothed = (counts + 1) * (
        (next_state % 2 == 0) | (prev_state // 2 == next_state // 2)
    )
    with np.errstate(divide="ignore"):
        log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return log_probs[-1], log_probs[:-1]


def _log_emissions(counts: np.ndarray) -> np.ndarray:
    """Return emission log probabilities, smoothed towards the marginal distribution. Unseen values favour no state."""
    marginal = counts.sum(axis=2, keepdims=True) / np.maximum(
        counts.sum(axis=(1, 2), keepdims=True), 1
    )
    return np.log(
        np.where(
            marginal > 0,
            (counts + marginal) / (counts.sum(axis=1, keepdims=True) + 1),
            1,
        )
    )


def with_chat(
    transcripts: DataFrame, model: TranscriptModel, into: str = "chat"
) -> DataFrame:
    """Add a struct column with the ``turns`` parsed from ``text``, their ``rendered`` ChatML and ``assistant_spans``.

    Null or blank text has no turns. All words are preserved except the markers that start turns, and a marker with no
    content produces an empty turn. Ties are broken by the model's role order. Does not trigger a shuffle.
    """
    return_type = f"struct<turns: {_TURNS_TYPE}, rendered: string, assistant_spans: array<struct<start: long, end: long>>>"
    chat_col = apply_text_udf(
        lambda texts: list(map(render, model.parse(to_python_list(texts)))), return_type
    )
    return transcripts.withColumn(into, chat_col)
