import pytest

from tests.build import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    EDGE_CASE_VECTORS,
    generate_text,
)


def write_tables(spark, output_dir, documents=(), labels=(), embeddings=()) -> str:
    tables = {
        "documents": create_df(spark, DOCUMENTS_SCHEMA, documents),
        "labels": create_df(spark, LABELS_SCHEMA, labels),
        "embeddings": create_df(spark, EMBEDDINGS_SCHEMA, embeddings),
    }
    for name, df in tables.items():
        corpus.with_clashing_columns(df).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write tables with nulls in every column, duplicate rows and IDs, and extra columns."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1), "made up: ann@example.org"]
    documents = [(n, text, [None, "a"][n % 2]) for n, text in enumerate(texts)]
    vectors = [
        (20 * n, vector, 1)
        for n, vector in enumerate([*EDGE_CASE_VECTORS, [1.0, 0.0], [1.0, 0.1]])
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        [
            *documents,
            documents[-1],
            (None, generate_text(2)),
            (None, None),
            (3, generate_text(3)),
        ],
        [(None, 1, 1), (2, None, None), *[(n, n % 2, n % 2) for n in range(12)] * 2],
        [*vectors, vectors[-1], (None, [1.0, 1.0], None)],
    )
