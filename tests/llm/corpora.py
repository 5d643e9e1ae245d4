"""Synthetic test corpora and simple reference implementations for computing expected results."""

import random
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tablegate.llm.vocabularies import BYTE_BPE, ID_TYPE, vocabulary_path

SYLLABLES = (
    "an",
    "ber",
    "con",
    "de",
    "er",
    "for",
    "ing",
    "le",
    "ment",
    "on",
    "pro",
    "re",
    "sta",
    "ter",
    "the",
    "ver",
)


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "x"),
    (
        5,
        "Żółć 日本語のテキスト 🙂🙂 é \x00 \x1c    two  spaces\r\nwe'll <|endoftext|> 12345",
    ),
    (6, generate_text(120, seed=1)),
    (6, generate_text(120, seed=1)),
    (6, generate_text(120, seed=2)),
    (None, generate_text(120, seed=3)),
    (None, generate_text(120, seed=4)),
    (None, None),
    (-7, generate_text(120, seed=3)),
    (2**62, generate_text(20_000, seed=5)),
    (9, "a" * 3000),
]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def id_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def brute_force_components(
    items: dict[int, object], is_similar: Callable[[object, object], bool]
) -> list[tuple[int, int]]:
    """Return each ID paired with the minimum ID in its connected component."""
    component_ids = {item_id: item_id for item_id in items}
    for left, right in combinations(items, 2):
        if component_ids[left] != component_ids[right] and is_similar(
            items[left], items[right]
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                item_id: min_id if label == max_id else label
                for item_id, label in component_ids.items()
            }
    return sorted(component_ids.items())
