"""Small synthetic corpora and reference implementations of the operators."""

import os
import random
import string
from functools import cache

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallydock.llm.queries import END_ID, TOKENIZER
from tallydock.llm.tokens import tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key size draw score fingerprint identity node root start end ids spans copies part count".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İstanbul ΟΔΟΣ e\u0301 \u0301x ﬁ 😀\u00a0no\u2003break\x1cfile\x85next \x00 漢字",
    "it's <|endoftext|> a<|startoftext|>b 'll 123",
    "x" * 5000,
]


def data_dir(scale_factor):
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale_factor}")


def table(spark, rows, schema, partitions=3):
    """Build a partitioned DataFrame with extra columns that must not cause name collisions or affect results."""
    struct = StructType.fromDDL(schema)
    records = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    extras = [
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in struct.names
    ]
    return (
        spark.createDataFrame(records, struct)
        .coalesce(partitions)
        .selectExpr("*", *extras)
    )


def documents(spark, rows, partitions=3):
    return table(spark, rows, "doc_id long, text string", partitions)


def words(seed, num_words, vocab_size=5000):
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return list(map(_generate_word, word_ids))


def generate_text(seed, num_words, vocab_size=5000):
    return " ".join(words(seed, num_words, vocab_size))


@cache
def _generate_word(number):
    rng = random.Random(number)
    return "".join(
        rng.choice(string.ascii_lowercase) + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


@cache
def tokenizer(name=TOKENIZER):
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text, name=TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, END_ID]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
