"""Small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.examples.vocabulary import generate_words
from tests.llm.brute_force import Texts
from tests.raw_data import create_df

PROSE = (
    "The harbour wakes before the town does. By five the first boats are back, and the crews "
    "carry their boxes up the wet steps to the market, where buyers from the hotels already wait. "
    "Nobody says much. Prices are agreed with a nod, written on a scrap of paper and settled at "
    "the end of the week. When the sun clears the hill, the ferry sounds its horn, the bakery "
    "opens its shutters, and the children start along the sea wall on their way to school."
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "a\x00b \x1f c\x7fd",
    "İstanbul ΣΟΦΟΣ straße É é",
    "no\u00a0break\u2003space\u0085here",
    "\U0001f6eb 日本語のテキスト \U0001f6eb",
    "line\nline\n\n \n \nline\r\nline",
    "x" * 30_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` words whose sequence is unique to the seed."""
    return " ".join(generate_words(Random(seed), n_words, n_words))


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Replace approximately ``fraction`` of the words with random tokens."""
    rng = Random(seed)
    words = (
        f"w{rng.getrandbits(30)}" if rng.random() < fraction else w
        for w in text.split()
    )
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> Texts:
    """Assign document IDs that are sparse, unordered and sometimes negative."""
    return {
        (index * 7919) % 10_007 * 2**33 - 2**40: text
        for index, text in enumerate(texts)
    }


def create_documents_df(spark: SparkSession, texts: Texts) -> DataFrame:
    return create_df(
        spark, "doc_id bigint, text string", list(texts.items())
    ).repartition(3)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as row tuples, without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def read_document_texts(data_dir: str) -> Texts:
    return dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
