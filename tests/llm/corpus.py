"""Small test corpora. All text in this module is synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from ratewright.sources.tables import create_small_table, table_path
from tests.support import make_arrow_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé".split()


def prose(seed, n_words=80):
    """Generate sentences of synthetic words with the skewed word frequencies of real text."""
    rng = random.Random(seed)

    def generate_word():
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip().capitalize()


LONG_TEXT = prose("long", 70_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and  trailing \n",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x",
    "no break line\x1cfile\x85next",
    "漢字かな 🙂🙂 ﻿mark nul\x00byte \x00 ▁low▁bar",
    "<|endoftext|> <s> it's 12345 #*$%&|<> \\",
    "same line\nsame line\n \n \nsame line\r\nother",
    "spam " * 200,
    "x" * 3000,
    LONG_TEXT,
]

# Edge-case texts, then a duplicate row, a duplicate id with different text, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, prose(100)),
    (100, prose(100)),
    (100, prose(101)),
    (None, prose(102)),
    (None, None),
    (-(2**63), prose(103)),
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row key host count counts score number place first member fingerprint root parent block "
    "bucket label labels terms pieces vector width shard SLOT sequence_id n_rows kept turns parsed "
    "_piece _salt _hot _key0 _range a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_documents_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df):
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir, **rows_by_table):
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pandas()


def run_duckdb_query(data_dir, table_name, query):
    """Run a DuckDB query against one corpus table and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
