"""Small test corpora. All words and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.parsing import quoted
from skerry.sources.literal import literal_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": "ka ri to mu se la no pi de vo".split(),
    "south": "zé gü bra sho wix qua fle jö yst ach".split(),
    "east": "да ли мо ру ше ко ни ва ты бе".split(),
}
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *"key row digest fingerprint group count counts level language others value name bucket shape run first".split(),
    *"_on _VALUE _fields _key _salt _salts _plan _item _goal _extra _tie _matches _known _leaf _candidates".split(),
    "dotted.name",
    "back`tick",
)


def generate_text(seed: object, num_words: int = 80, language: str = "north") -> str:
    """Generate sentences of random words. The output is deterministic for the given arguments."""
    rng = random.Random(repr(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source`` values."""
    return literal_table(
        spark,
        [(*row, *("north", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (900, None, "north", "web"),
        (901, "", "north", "web"),
        (902, " \t\r\n\x0b\x0c ", "north", "web"),
        (903, generate_text("long", 120_000), "north", "books"),
        (904, generate_text("repeated"), "north", "web"),
        (904, generate_text("repeated"), "north", "web"),
        (905, generate_text("tied"), "north", "web"),
        (905, generate_text("tied too"), "north", "web"),
        (None, generate_text("no id"), "north", "web"),
        (None, generate_text("no id either"), "north", "web"),
        (906, generate_text("no language"), None, "web"),
        (907, generate_text("no source"), "north", None),
        (None, None, None, None),
        (
            -(2**63),
            "İstanbul\u00a0ǅ ß\u2028x\x00y 🙂 e\u0301 <|endoftext|> 'tis\x1c\x85end",
            "north",
            "web",
        ),
        (2**63 - 1, "one", "north", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each column in ``CONFLICTING_COLUMNS`` still has its name as its value."""
    assert {
        tuple(row) for row in df.select(*map(quoted, CONFLICTING_COLUMNS)).collect()
    } == {CONFLICTING_COLUMNS}
