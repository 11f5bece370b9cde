"""Text generators and helpers for the corpus tests. All text is synthetic."""

import random
from itertools import product

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren tus val or ni sha pe dun gri".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = [1 / rank for rank in range(5, len(WORDS) + 5)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "É ß 中文 😀\x0bx\x0cy\r\nz\x00 \xa0",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc key lot cell count hash start end rank group first offset boxed spans".split()


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, _WEIGHTS, k=words))


def documents(spark, records):
    return make_df(spark, DOCUMENTS_SCHEMA, list(records))


def with_conflicting_columns(df, names=CONFLICTING_COLUMNS):
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))


def has_own_columns(row, names=CONFLICTING_COLUMNS):
    return all(row[name] == f"own {name}" for name in names)


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, by brute force."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
