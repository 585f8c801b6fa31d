"""Helpers for the corpus tests. All texts, addresses and chat turns in this folder are synthetic test data."""

import os
import random
from collections import Counter
from pathlib import Path

import duckdb

from holdfast.definitions import load_sql_definition
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 !?",
    "Straße İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301e",
    "日本語のテキスト 😀😀 a\u00a0b\u2003c",
    "nul\x00inside\x0b\x0c\x1f\x85end",
    "it's 'quoted'... <|endoftext|> <s> ▁ a.b,c!?  two  spaces ",
    "a" * 3000,
]


def generate_words(num_words, seed=0, letters="abcdefghijklmnop", vocabulary=3000):
    """Generate a list of synthetic words with Zipf-distributed frequencies, as in natural language."""
    rng = random.Random(letters)
    lexicon = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(vocabulary)
    ]
    return random.Random(seed).choices(
        lexicon, [1 / rank for rank in range(1, vocabulary + 1)], k=num_words
    )


def generate_texts(num_texts, avg_words, seed=0, **word_options):
    """Generate ``num_texts`` different texts of about ``avg_words`` words each."""
    words = generate_words(2 * num_texts * avg_words, seed, **word_options)
    rng = random.Random(seed)
    return [
        " ".join(
            words[2 * i * avg_words :][
                : rng.randint(avg_words // 2, 3 * avg_words // 2)
            ]
        )
        for i in range(num_texts)
    ]


def documents(spark, texts):
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def brute_force_components(ids, edges):
    """Return ``(id, degree, minimum id in its connected component)`` per row, given edges as pairs of row indices."""
    component_ids, changed = list(ids), True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= component_ids[src] != component_ids[dst]
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    degrees = Counter(index for edge in edges for index in edge)
    return sorted(
        (node_id, degrees[index], component_ids[index])
        for index, node_id in enumerate(ids)
    )


def run_reference_sql(name, folder):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(load_sql_definition(name)).to_arrow_table()
