"""Small test corpora. All texts and both languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoplake.llm.tokenizing import tokenizer_path
from tests.helpers import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa"),
    "bb": ("zré", "vy", "ch", "og", "üw", "bd"),
}
# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "score",
        "predicted",
        "lang_pred",
        "fingerprint",
        "token_ids",
        "keep_id",
        "group_size",
        "kept",
        "shard",
        "slot",
    ),
    *(
        "row",
        "key",
        "_KEY",
        "_link",
        "_content",
        "_dropped",
        "label",
        "start",
        "range",
        "node",
        "file",
        "own",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate random text with ten words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + (" " if (i + 1) % 10 else ".\n") for i, word in enumerate(words)
    ).strip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "12 + 34",
    "One",
    "Ünïcode\N{COMBINING ACUTE ACCENT} 日本語 🙂 \N{NBSP} \N{EM SPACE}x\N{IDEOGRAPHIC SPACE}\n\n  y\x00z\x1c w",
    "it's <|endoftext|> they'll<|endoftext|>\n",
    "x" * 20_000,
    generate_text(0, 40_000),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with three partitions from ``(doc_id, text, ...)`` tuples."""
    return frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` with sparse ids, plus a duplicated row and a row with a null id."""
    rows = [((i - 3) * 10**15, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, (7, "said twice"), (7, "said twice"), (None, "nobody wrote this")]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` to ``docs`` with the literal value ``mine``."""
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and return the token ids."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
