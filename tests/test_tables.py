from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from kerbtime import scratch
from kerbtime.sources import tables
from kerbtime.sources.tables import Table
from tests.build import create_df
from tests.compare import to_sorted_tuples

SCHEMA = "key string, value int, day date"
MONDAY = date(2026, 5, 4)
TUESDAY = date(2026, 5, 5)
EXISTING_ROWS = [("a", 1, MONDAY), ("b", 1, MONDAY), ("c", 1, TUESDAY), (None, 1, None)]


@pytest.fixture
def table(spark, warehouse):
    partitioned_table = warehouse.table("t", SCHEMA, partition_by="day")
    partitioned_table.overwrite(create_df(spark, SCHEMA, EXISTING_ROWS))
    return partitioned_table


def test_table_is_empty_before_first_write(warehouse):
    df = warehouse.table("t", SCHEMA).read()
    assert df.dtypes == [("key", "string"), ("value", "int"), ("day", "date")]
    assert df.isEmpty()


def test_merge_is_idempotent_and_preserves_other_partitions(spark, table):
    unaffected_files = set(Path(table.path).glob(f"day={TUESDAY}/*"))
    updates = [("a", None, MONDAY), ("d", 2, MONDAY), (None, 2, None)]
    for _ in range(2):
        table.merge(create_df(spark, SCHEMA, updates), ["key"])
        assert to_sorted_tuples(table.read()) == [
            updates[0],
            *EXISTING_ROWS[1:3],
            *updates[1:],
        ]
    assert set(Path(table.path).glob(f"day={TUESDAY}/*")) == unaffected_files


def test_merge_appends_new_keys_and_compacts_small_files_at_threshold(
    spark, table, monkeypatch
):
    def list_partition_files() -> set[Path]:
        return set(Path(table.path).glob(f"day={MONDAY}/part-*"))

    existing_files = list_partition_files()
    table.merge(create_df(spark, SCHEMA, [EXISTING_ROWS[0], ("d", 2, MONDAY)]), ["key"])
    assert existing_files < list_partition_files()

    monkeypatch.setattr(tables, "SMALL_FILES", 2)
    table.merge(create_df(spark, SCHEMA, [("e", 2, MONDAY)]), ["key"])
    assert len(list_partition_files()) == 1
    assert to_sorted_tuples(table.read([MONDAY]), "key") == list(zip("abde"))


def test_merge_keeps_existing_row_with_higher_precedence(spark, table):
    table.merge(
        create_df(spark, SCHEMA, [("a", 0, MONDAY), ("b", 2, MONDAY)]),
        ["key"],
        ["value"],
    )
    assert to_sorted_tuples(table.read([MONDAY]), "key", "value") == [
        ("a", 0),
        ("b", 1),
    ]


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    spark, table, monkeypatch
):
    def clear_partition_and_fail(self, rows, overwrite_mode):
        self.write_partition(rows.limit(0), MONDAY)
        raise OSError("made-up failure between dropping a partition and replacing it")

    updates_df = create_df(spark, SCHEMA, [("a", 2, MONDAY)])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "_publish", clear_partition_and_fail)
        table.merge(updates_df, ["key"])
    assert table.read([MONDAY]).isEmpty()

    table.merge(updates_df, ["key"])
    assert to_sorted_tuples(table.read()) == [("a", 2, MONDAY), *EXISTING_ROWS[1:]]


def test_replace_partitions_clears_partition_with_no_new_rows(spark, table):
    table.replace_partitions(
        create_df(spark, SCHEMA, [("e", 5, MONDAY)]), days=[MONDAY, TUESDAY]
    )
    assert to_sorted_tuples(table.read()) == [("e", 5, MONDAY), (None, 1, None)]


def test_partition_value_cannot_cause_path_traversal(spark, warehouse):
    table = warehouse.table("t", SCHEMA, partition_by="key")
    key = "x/../.. 100%*"
    table.overwrite(create_df(spark, SCHEMA, [(key, 1), ("other", 1)]))
    table.write_partition(create_df(spark, SCHEMA, [(key, 2)]), key)
    assert to_sorted_tuples(table.read([key])) == [(key, 2, None)]
    assert table.read().count() == 2


def test_temporary_result_is_deleted_on_context_exit(spark):
    with scratch.temporarily_materialized(spark.range(3), "numbers") as materialized_df:
        temp_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert materialized_df.count() == 3
    assert temp_dir.parent.exists() and not temp_dir.exists()


def create_mock_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_space_uses_shared_checkpoint_dir():
    cluster_session = create_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_folder(cluster_session, "edges").startswith(
        "hdfs:///shared/kerbtime-"
    )


def test_cluster_scratch_space_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(create_mock_session("yarn", {}), "edges")
