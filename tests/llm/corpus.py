"""Small test corpora. All texts, chat turns and credentials are synthetic."""

import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordflow.sources.literals import literal_rows

Document = tuple[int | None, str | None]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row found block key digest kept keep_id text_hash size words views score label n node "
    "component length ids held_out verdict _key _salt"
).split()

_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXT_DOCS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, " One\n"),
    (6, "Ärger İst K\u212a ß\u00a0nbsp\u2028line \x1c\x85 😀 nul\x00 e\u0301"),
    (7, "again " * 300),
    (-8, generate_text(8, 60)),
    (2**62, generate_text(8, 60).replace(" ", " \r\n")),
    (10, generate_text(10, 60_000)),
    (11, "x" * 50_000),
]
EDGE_CASE_ID_DOCS: list[Document] = [
    (None, generate_text(20, 40)),
    (None, generate_text(21, 40)),
    (30, generate_text(20, 40)),
    (31, generate_text(22, 40)),
    (31, generate_text(22, 40)),
    (31, generate_text(23, 40)),
]


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of `rows`, with an extra column for each conflicting name."""
    docs = literal_rows(spark, "doc_id bigint, text string", rows)
    return docs.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sample_rows(
    data_root: Path, table: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    rows = pq.read_table(
        data_root / scale / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in `text` with unique tokens."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)
