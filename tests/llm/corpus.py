"""Helpers for generating small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "aa": "ka ti mo ra su ne lo pi da ku".split(),
    "bb": "sch ung ei pf ver ö ach tz ber ie".split(),
    "cc": "ко ли ра ст но ве ду ша ты жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "one\tTWO",
    "12 345 ...",
    "\n\nÉcole élève    日本語 😀 é\x00x \x1c y\x85 z\r\n\r\n",
    "it's <|endoftext|> we'll,  go.\n\n\n  ΣΑΣ İ.   ",
    "x" * 30_000,
]


def prose(chance: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate text of random pseudo-words, grouped into sentences and lines."""
    words = [
        "".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(chance, n_words).split()
    return chance.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            f"{words[0]} {words[1]}\n" * n_words,
        ]
    )


def documents(spark: SparkSession, rows, *extra_cols: str) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame, adding constant ``extra_cols`` to test column name collisions."""
    return make_df(spark, rows, "doc_id bigint, text string").withColumns(
        dict.fromkeys(extra_cols, lit("clash"))
    )
