"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from clickmill.sources.literal import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "north": "th er an in re on at en nd st".split(),
    "south": "ra ión os do ña ue ci ll ga mi".split(),
    "east": "ко ва ни ль ст ра по же ду мы".split(),
    "west": "zu qy xk wj oo yy kv pf üb gh".split(),
}
# Column names that the operators add or use internally.
_CONFLICTING_COLUMNS = (
    "_0 _1 arc blocks cell contaminated copy count covered draw end fingerprint first id id_hash items keep kept "
    "known_spans label length lines n_hit n_words offset pieces place point removed root score shard size slice "
    "slot spans start taken target text_hash turn Score a.b"
).split()


def generate_text(seed: int, n_words: int = 120, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 4))))
        word = (
            word.capitalize() if not words or words[-1].rstrip().endswith(".") else word
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0])
    return "".join(words).rstrip()


def make_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def edge_case_rows() -> list[tuple]:
    """Return ``DOCUMENT_SCHEMA`` rows with nulls in each column, wordless texts, a very long text and duplicates."""
    return [
        *(
            (doc_id, generate_text(doc_id), "north", f"source{doc_id % 3}")
            for doc_id in range(12)
        ),
        (20, None, None, None),
        (21, "", "north", "source0"),
        (22, " \t\n\n\n ", None, "source1"),
        (23, generate_text(23, 200_000), "north", None),
        (24, "x" * 5_000 + "\x00 é 😀", "south", ""),
        (None, generate_text(30), "north", "source0"),
        (None, None, None, None),
        (3, generate_text(3), "north", "source0"),
        (4, generate_text(31, language="south"), "south", "source1"),
        (25, generate_text(5), "north", "source2"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(create_map(lit(name), lit(1)).alias(name) for name in _CONFLICTING_COLUMNS),
    )
