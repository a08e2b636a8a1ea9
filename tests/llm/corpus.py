"""Small test corpora. All texts are synthetic."""

import random

from tests.helpers import assert_matches_sql, make_df

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket content copies count digest group_size key kept label node offset owner piece rank rate row rows score "
    "shard start text_hash weight"
).split()

# Nulls, empty and blank texts, duplicate rows, an id with two texts, and int64 boundary ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "an id with"),
    (6, "two different texts"),
    (None, "a text without an id"),
    (None, "one"),
    (None, None),
    (-(2**63), "Straße \U0001f680 中文\x00"),
    (2**63 - 1, "12345 !!!"),
]


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, rows, schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = make_df(spark, schema, rows).repartition(3)
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def assert_matches_corpus_sql(df, sql, data_dir):
    assert_matches_sql(df, sql, data_dir, tables=("documents", "embeddings"))
