"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cinelake.llm.tokenizing import resolve_tokenizer_path
from tests.support import sample_dir

TABLES = ("documents", "labels", "pages")
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row doc block node digest size Score kept spans copies start label weight body payload a.b`c"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "one two",
        " one  two ",
        "a\0b",
        "x" * 5_000,
    ),
    "no\xa0break \u2003 thin\x85 line\u2028 \x1c, e\u0301. \u0301a ΟΔΟΣ İ ß, 日本語。 🎬🎬 ×. ÷,",
    "it's we'll 'tis 3.14, 1,000 ... <|endoftext|> a  b   c \n d\n\n\ne .\n.\n",
    "same\nsame\n\n \n \nsame \nother\nsame",
    "a b c a b c a b d " * 30,
    generate_text(1, 40_000),
]
# Edge-case texts, plus duplicate rows, one ID shared by two texts, and null IDs.
EDGE_CASE_DOCUMENTS = [
    *((10_000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20_000, generate_text(2, 80))] * 3,
    *[(20_001, generate_text(3, 80)), (20_001, generate_text(4, 80))],
    *[
        (None, generate_text(2, 80)),
        (None, generate_text(5, 80)),
        (None, generate_text(5, 80)),
        (None, None),
    ],
    *[(-(2**63), generate_text(6, 80)), (2**63 - 1, generate_text(6, 80))],
]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to Parquet with the conflicting columns added and return the directory."""
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{name}.parquet")
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each text in a single ``tokenizers`` call and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
