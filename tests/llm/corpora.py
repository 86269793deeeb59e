"""Synthetic test corpora and a brute-force reference for connected components."""

import random
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "thor skel vik ulf brand hald grim stad fjor ing".split(),
    "south": "ma li no ra ca ve so ti lu ña".split(),
    "east": "ко ла ми ре ст ов ни ка до зы".split(),
}
CLASHING_COLUMNS = """
    row id key node root rule kept score slot shard draw found finding origin pattern clause identity value_0 tokens
    probability n_words n_tokens token_ids decoded lang_pred fingerprint component_id start _salt odd.name
""".split()
_COLUMNS = [
    ("doc_id", pa.int64()),
    ("text", pa.string()),
    ("lang", pa.string()),
    ("source", pa.string()),
]
_SCHEMA = pa.schema([*_COLUMNS, ("n_chars", pa.int64())])


def prose(seed: int, n_words: int, language: str = "north") -> str:
    """Generate deterministic sentences of synthetic words in the given language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_ROWS = [
    (0, None, None, None, None),
    (1, "", "north", "web", 0),
    (2, " \t\r\n\v\f", "north", None, 6),
    (3, prose(3, 60), "north", "web", 1),
    (3, prose(3, 60), "north", "web", 1),
    (3, prose(4, 60, "south"), "south", "books", 1),
    (None, prose(5, 40, "east"), "east", "books", 1),
    (None, prose(3, 60), None, "web", 1),
    (7, prose(7, 30_000), "north", "web", None),
    (8, "x" * 20_001, "north", "web", 20_001),
    (9, "12 + 34 = 46 \0 \U0001f600", None, "web", 16),
    (-10, "It's <|endoftext|> İSTANBUL, e\u0301te\u0301\u00a0ΟΔΟΣ", "south", "", 1),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame. Trailing columns omitted from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def brute_force_components(
    n_nodes: int, is_linked: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node, computed by checking all pairs."""
    components = [{node} for node in range(n_nodes)]
    for a in range(n_nodes):
        for b in range(a):
            if components[a] is not components[b] and is_linked(a, b):
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return components
