"""Small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnrst" for vowel in "aeiouäé"]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The operators' output and intermediate column names, plus names that need quoting.
CONFLICTING_COLUMNS = """text_key original their_id kept keep_id score count node size token units removed ids
    length label host path row_no digest any SimHash meta.url back`tick""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"x{seed}"], ["the", words[index]]])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def edge_case_rows() -> Rows:
    """Return null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Ünï çode 漢字 🙂\x00   x\u0085 <|endoftext|> it's  42\n\n end "),
        (905, generate_text(905, 60_000)),
        (None, generate_text(906, 70)),
        (None, None),
        (907, generate_text(907, 70)),
        (907, generate_text(907, 70)),
        (908, generate_text(908, 70)),
        (908, generate_text(909, 70)),
        (-(2**63), generate_text(910, 9)),
        (2**63 - 2, generate_text(911, 9)),
    ]


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with some null attributes and conflicting extra column names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(
            {
                "lang": F.when(F.col("doc_id") % 2 == 0, "en"),
                "source": F.when(F.col("doc_id") % 3 > 0, "web"),
                "n_chars": F.when(
                    F.col("doc_id") % 5 > 0, F.length("text").cast("bigint")
                ),
                **{name: F.lit("extra") for name in CONFLICTING_COLUMNS},
            }
        )
    )


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def connected_components(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each of the ``count`` nodes, including the node itself."""
    components = [{node} for node in range(count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components
