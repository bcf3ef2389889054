"""Small test corpora. All texts, languages and noise are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "ka": "ka ri to mu se na ho yu ki mo".split(),
    "wel": "wel brith ang llyn dor gwa ysh pen cw fyr".split(),
    "zé": "zé quo ël vè ñu xi bó çà jü ré".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !!",
    "a\x1cb\u00a0c\u2003d\x85e 🙂 İß É é",
    "same line\nsame line\n\n\n same line\nsame line",
    "x" * 70_000,
    "to and fro " * 9_000,
]


def prose(seed: int, n_words: int = 80, language: str = "ka") -> str:
    """Generate random sentences from a vocabulary skewed toward short words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(("", ",", ".", ".\n"), (20, 2, 2, 1))[0] for word in words
    )


def junk(seed: int, n_words: int = 80, language: str = "ka") -> str:
    """Generate low-quality text by corrupting prose with symbols, uppercasing or separators."""
    words = prose(seed, n_words, language).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def replace_words(text: str, *positions: int) -> str:
    """Replace the words of ``text`` at the given positions with placeholders."""
    return " ".join(
        f"other{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def make_document_rows(
    texts: list[str | None], language: str | None = "ka", first_id: int = 0
) -> list[tuple]:
    return [
        (i, text, language, f"site{i % 3}", len(text or ""))
        for i, text in enumerate(texts, first_id)
    ]


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns to ``df``, using each column's name as its value."""
    return df.withColumns({name: lit(name) for name in names})
