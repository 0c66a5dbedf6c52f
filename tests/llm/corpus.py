"""Builders for small test corpora. All texts, addresses and insults are synthetic."""

import itertools
import random
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  Words ",
    "▁marked▁ and <s> or </s>\r\n\n<0x41>",
    "no\u00a0break \u2028 ÉCOLE École İstanbul ΟΔΟΣ",
    "\ufeff😀 𝒜stral\x00zero 日本語のテキスト \ufffd",
    " " * 70 + "a" * 70,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row doc key stream epoch shard position spans sanitised entities identity node repeat label"
    " score size original n_tokens vector copies leaf block"
).split()

_SYLLABLES = "ba ke mi no pu ra se ti vo wu ther and ing el or".split()
_WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(_WORDS) + 1))
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3], k=num_words)
    words = rng.choices(_WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" ,.\n")
        + "."
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def embeddings(
    spark: SparkSession, vectors: np.ndarray, labels: Sequence = ()
) -> DataFrame:
    rows = zip(itertools.count(), vectors.tolist(), labels or itertools.repeat(0))
    return create_df(spark, EMBEDDINGS_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def components(
    num_nodes: int, get_neighbours: Callable[[int], Iterable[int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    component_ids: dict[int, int] = {}
    for root in range(num_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(get_neighbours(node))
    return [component_ids[node] for node in range(num_nodes)]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "InArrow", "InPandas"))
