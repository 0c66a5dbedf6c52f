"""Tests for the named queries against sample, edge-case and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from kerbtime.llm import queries
from tests.compare import read_table
from tests.llm.test_pieces import REFERENCE_TOKENIZER
from tests.llm.test_sanitise import plain_spans, reference_term_spans
from tests.llm.test_simhash import reference_components, plain_fingerprint

PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.piece_digests: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.embedding_duplicates: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    ),
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint,"
        " base_sha256 string, spans string"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.token_counts: "doc_id bigint, source string, n_pre_tokens bigint, n_tokens bigint",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
}


def run_all_queries(spark, data_dir: str) -> dict:
    def run_query(query) -> pd.DataFrame:
        df = query(spark, data_dir)
        assert ", ".join(map(" ".join, df.dtypes)).startswith(EXPECTED_SCHEMAS[query])
        return df.toArrow().sort_by(df.columns[0]).to_pandas()

    with ThreadPoolExecutor(5) as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


@pytest.fixture(scope="module")
def results(spark, medium_data) -> dict:
    return run_all_queries(spark, medium_data)


@pytest.fixture(scope="module")
def docs(medium_data) -> pd.DataFrame:
    return read_table(medium_data, "documents").sort_by("doc_id").to_pandas()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_folds(df: pd.DataFrame, num_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_piece_digests_match_sentencepiece(results, docs):
    df = results[queries.piece_digests]
    token_ids = REFERENCE_TOKENIZER.encode(list(docs.text))
    assert list(df.n_tokens) == list(map(len, token_ids))
    assert list(df.ids_sha256) == [digest(",".join(map(str, ids))) for ids in token_ids]
    assert list(df.decoded_sha256) == list(
        map(digest, REFERENCE_TOKENIZER.decode(token_ids))
    )


def test_neighbours_meet_recall_target(results, medium_data):
    table = read_table(medium_data, "embeddings").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    df = results[queries.embedding_neighbours]
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert len(df) == len(vectors[::20]) * 20
    assert np.mean(df.score >= np.sort(scores)[df.query_id, -20] - 1e-12) >= 0.9


def test_pii_spans_match_reference_implementation(results, docs):
    df = results[queries.personal_data]
    entity_spans = docs.text.map(plain_spans)
    serialised = entity_spans.map(
        lambda spans: ",".join("{kind}:{start}:{end}".format(**s) for s in spans)
    )
    assert list(df.base_sha256) == list(map(digest, serialised))
    assert list(df.n_card) == list(serialised.str.count("card"))
    for actual, entities, terms in zip(
        df.spans, entity_spans, reference_term_spans(list(docs.text))
    ):
        offsets = [
            tuple(map(int, span.split(":")[1:])) for span in actual.split(",") if span
        ]
        assert sorted(offsets) == sorted(
            [(s["start"], s["end"]) for s in entities] + terms
        )


def test_source_mix_meets_targets_within_tolerance(results, docs):
    df = results[queries.source_mix]
    assert list(df["size"]) == [len(text.encode().split()) for text in docs.text]
    assert (df.taken <= 2 * df["size"]).all()
    by_source = df.groupby(docs.source)
    assert by_source.target.first().sum() == pytest.approx(1.5 * df["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


@pytest.mark.parametrize(
    ("query", "label", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", (5, 0), 0.95),
        (queries.quality_scores, "quality", (3, 1), 0.98),
    ],
)
def test_classifiers_meet_held_out_accuracy_target(
    results, medium_data, query, label, fold, accuracy
):
    df = results[query]
    assert list(df.held_out) == list(assign_folds(df, fold[0]) == fold[1])
    held_out_df = df[df.held_out].merge(read_table(medium_data, "labels").to_pandas())
    assert np.mean(held_out_df.predicted == held_out_df[label]) >= accuracy


def test_simhash_groups_match_brute_force(results, docs):
    df = results[queries.simhash_groups]
    assert list(df.fingerprint[:100]) == [
        f"{plain_fingerprint(t):016x}" for t in docs.text[:100]
    ]
    fingerprints = np.array(
        [int(hex_value, 16) for hex_value in df.fingerprint], np.uint64
    )
    assert list(df.component_id) == list(
        docs.doc_id[reference_components(fingerprints, 3)]
    )


def test_language_model_beats_baseline_on_held_out_texts(results):
    df = results[queries.language_model_scores]
    assert list(df.held_out) == list(assign_folds(df, 7) == 2)
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    assert df.score[df.held_out].sum() > df.base_score[df.held_out].sum()


def test_queries_preserve_row_count_on_edge_case_tables(spark, odd_corpus):
    table_by_key = {"doc_id": "documents", "vec_id": "embeddings"}
    for df in run_all_queries(spark, odd_corpus).values():
        if table_name := table_by_key.get(df.columns[0]):
            assert len(df) == len(read_table(odd_corpus, table_name))
        nullable_columns = [
            "doc_id",
            "vec_id",
            "source",
            "component_id",
            "audited_recall",
        ]
        assert len(df) and df.drop(
            columns=nullable_columns, errors="ignore"
        ).notna().all(axis=None)


def test_empty_tables_return_no_rows(spark, empty_corpus):
    assert all(df.empty for df in run_all_queries(spark, empty_corpus).values())
