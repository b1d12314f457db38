"""Small test corpora. All text defined here is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tripledger.sources.datasets import dataset_path

Corpus = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor band block chosen component count crowded digest firsts ids length offset part piece "
    "rank removed result runs score shard shingle size start suspects weight"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_corpus() -> Corpus:
    """Build a corpus of nulls, blanks, duplicate texts/rows/ids, unusual characters and long texts."""
    shared_text = random_text(1, 120)
    return [
        (-(2**63), shared_text),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, shared_text),
        (5, shared_text),
        (6, "a lesser text under the same id"),
        (6, f"{random_text(2, 30)}\n{shared_text}\n\n  {random_text(3, 30)} "),
        (None, shared_text),
        (None, None),
        (7, "naïve café 東京 🙂 \x00 ÀB c \x1c é " * 20),
        (8, "x" * 30_000),
        (9, "ab " * 4000),
        (10, random_text(4, 40_000)),
        (11, random_text(4, 30_000) + " and another ending"),
        (2**63 - 1, shared_text.upper()),
    ]


def create_documents_df(
    spark: SparkSession, corpus: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame with extra columns that collide with operator-internal names."""
    docs = create_df(spark, "doc_id bigint, text string", corpus).repartition(
        partitions
    )
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def get_texts_by_id(corpus: Corpus) -> dict[int, str | None]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    rows_with_id = [(doc_id, text) for doc_id, text in corpus if doc_id is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1] or ""))
    )


def load_sample_corpus(data_dir: str) -> Corpus:
    table = pq.read_table(dataset_path(data_dir, "documents"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
