"""Small test corpora. All texts, including the deliberately garbled ones, are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Zwei Wörter 駅",
    "😀 \x00 \x1c\x85",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "or",
    "dil",
    "an",
    "é",
    "po",
    "is",
    "ne",
    "gra",
    "um",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, length: int) -> str:
    """Generate ``length`` random words of one to four syllables. Five-word shingles rarely repeat by chance."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def junk(rng: random.Random, length: int) -> str:
    return " ".join(
        word.upper() + rng.choice(["!!", "###", "$$$"])
        for word in split_words(prose(rng, length))
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = split_words(text)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = split_words(
            prose(rng, rng.randint(0, 1))
        )
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, spread over three partitions in arbitrary order."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id long, text string", rows).repartition(3)
