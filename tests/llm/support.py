"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import functools
import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "Two words",
    "It's  DONE,isn't it?\n\n  we'll see 'twas 1,024.50",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE café ́x ≮ ÿÀ×Ø",
    "no  break  em　　 wide\u0085 next​ \x1c sep\x00nul",
    "日本語のテキスト、句読点。 😀😀 emoji👍🏽",
    "text<|endoftext|> more <|ENDOFTEXT|> <|startoftext|>,",
    "x" * 3000,
    "again " * 500,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "predicted",
    "statistics",
    "start",
    "length",
    "n_tokens",
    "text_hash",
    "doc",
    "digest",
    "node",
    "item",
    "item_id",
    "payload",
    "original",
    "edits",
    "fingerprint",
    "license",
    "sentences",
    "quality",
    "held_out",
)

_SYLLABLES = "ba ke li mo nu pra ste thi vor wen ung sch é ñ ü".split()


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words mixed with common stop words."""
    words = []
    for _ in range(num_words):
        is_common = rng.random() < 0.3
        word = (
            rng.choice(["the", "of", "and", "to"])
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).strip()


def make_edge_case_documents(
    ordinary: int = 30, long_words: int = 3000
) -> list[tuple[int | None, str | None]]:
    """Build typical, edge-case and long documents with sparse, negative, null and duplicate ids and a duplicate row."""
    rng = random.Random(1)
    all_texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randint(20, 400)) for _ in range(ordinary)),
        random_prose(rng, long_words),
    ]
    rows = [(index * 10**10 - 7, text) for index, text in enumerate(all_texts)]
    rows += [
        (None, random_prose(rng, 30)),
        (rows[-2][0], random_prose(rng, 30)),
        rows[-3],
    ]
    rng.shuffle(rows)
    return rows


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(3).withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return the expected token ids by encoding the full text with the ``tokenizers`` library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
