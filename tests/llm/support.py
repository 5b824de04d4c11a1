"""Synthetic test texts and pure-Python reference implementations of several operators."""

import random
import re
import string

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_key hashes site line_hash fingerprint component_id leads n row size item place ids "
    "length words label draw score found a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two WORDS",
    "\x00 nul \x1c\x85 and wide spaces\r\n",
    "İstanbul Straße K 漢字 😀😀",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke mi no ru sa te vi lo du fen gar".split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a random sentence of synthetic words and English stop words."""
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return " ".join(words).capitalize() + "."


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def make_shingles(text: str | None, size: int) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return [" ".join(words[start : start + size]) for start in starts]


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    """Read a table column into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]
