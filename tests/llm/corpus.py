"""Helpers for building small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatledger.llm.tokens import SharedTokenizer

SYLLABLES = "ka lo mi ren sut va pé gor ni tha ßo ul".split()

# Text fragments whose boundaries may trigger tokenizer edge cases.
FRAGMENTS = [
    *"   \n\n\t\r.,!'aZ7é\u0301Σ你🙂\x85\xa0\u2003\u3000\x1c",
    "'s",
    "the",
    "<|endoftext|>",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "Two  Words",
    "  padded\tand\x0bvertically\x0cspaced\r\n",
    "It's 1999, isn't it?  Yes... they'll say 'so'.\n\n\nEnd ",
    "naïve café e\u0301 İstanbul ΟΔΟΣ straße ǅ 你好，世界 🙂👍🏽 \U00031350x",
    "no\u00a0break \u00a0 wide\u3000 \nnext\x85 line\u2028 sep\x1c \x00nul \u180e \ufeff",
    "before<|endoftext|> after <|endoftext|><|startoftext|> <|endoftext",
    "#*$%&|<> symbols ### only",
    "same line\nsame line\n\n \nsame line \nsame line",
    "x" * 3_000,
    "echo " * 300,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, replacement: str = "changed") -> str:
    """Replace the words at the given positions with ``replacement``."""
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, hash-partitioned by ``doc_id``."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(
        num_partitions, "doc_id"
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    groups: list[list] = []
    for node in nodes:
        adjacent_groups = [
            group for group in groups if any(has_edge(node, member) for member in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            sum(adjacent_groups, [node])
        ]
    return {node: min(group) for group in groups for node in group}


def jumbled(seed: int) -> str:
    """Generate a short text by concatenating random :data:`FRAGMENTS`."""
    return "".join(random.Random(seed).choices(FRAGMENTS, k=20))


def encode_whole_text(tokenizer: SharedTokenizer, text: str | None) -> list[int]:
    """Return the token IDs from encoding the whole text in one call to the tokenizers library."""
    return tokenizer.encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
