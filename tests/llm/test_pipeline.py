from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from kerbtime.llm.recipe import read_table
from kerbtime.scratch import materialize
from tests.llm.conftest import write_tables
from tests.llm.corpus import CLASHING_COLUMNS, generate_text
from tests.llm.test_pieces import REFERENCE_TOKENIZER


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Clean texts mixed with synthetic low-quality texts and a fake email address.
    texts = {n: generate_text(n, 100 + 20 * n) for n in range(60)}
    texts |= {n: " | ".join(generate_text(n).split()) for n in range(60, 80)}
    texts |= {
        80: texts[3],
        81: texts[59] + " more",
        82: f"{generate_text(82)} Ask ann@example.org.",
    }
    texts |= {83: generate_text(83, 200_000)}
    rows = [
        (n, text, f"s{n % 3 if n < 82 else 0}", "xx", len(text))
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n < 60)) for n in range(75)]
    )

    docs = input_df = read_table(spark, data_dir, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs.append(docs.toPandas().sort_values("doc_id").set_index("doc_id"))
    filtered, deduplicated, masked, mixed, encoded = outputs

    assert list(filtered.index) == [*range(60), 80, 81, 82, 83]
    assert list(deduplicated.index) == [*range(60), 82, 83]
    assert masked.drop(82).equals(deduplicated.drop(82))
    assert masked.text[82].endswith("Ask <EMAIL>.") and masked.n_chars[82] == len(
        masked.text[82]
    )
    assert (
        mixed.equals(masked.loc[mixed.index]) and mixed.index.value_counts().max() == 2
    )
    assert (mixed[CLASHING_COLUMNS] == "mine").all(axis=None)
    assert list(map(list, encoded.ids)) == REFERENCE_TOKENIZER.encode(list(mixed.text))
    assert encoded.round_trips.all()


def test_each_stage_handles_edge_case_rows_independently(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    with ThreadPoolExecutor(5) as pool:
        filtered, deduplicated, masked, mixed, encoded = pool.map(
            lambda stage: stage[1](spark, docs, odd_corpus).toArrow(),
            corpus_pipeline.STAGES,
        )
    assert all(
        table.column_names == docs.columns
        for table in (filtered, deduplicated, masked, mixed)
    )
    # Deduplication drops three of the four rows with no words, plus one duplicate row.
    assert len(deduplicated) == docs.count() - 3 - 1
    assert len(masked) == len(encoded) == docs.count()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
