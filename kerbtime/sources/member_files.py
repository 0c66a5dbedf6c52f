"""Extract timetable archive members to dated CSV copies and load them into Parquet tables.

Each table has one file per publisher, so overwriting one publisher's records leaves the others
unchanged. Column names come from the member's CSV header. Columns in `MEMBER_FIELDS` are always
present with their declared types; all others are strings.
"""

import itertools
import shutil
from collections.abc import Iterator
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbtime.sources import archives as zips
from kerbtime.sources.files import FileStore, safe_name
from kerbtime.sources.schemas import MEMBER_FIELDS

# Lineage columns. The underscore prefix avoids collisions with the member's own columns.
ORIGIN_FIELDS = {
    "_agency_id": "bigint",
    "_feed": "string",
    "_archive_id": "bigint",
    "_member": "string",
}
RECORDS_PER_ROW_GROUP = 200_000

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "double",
}


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(extra_ddl)])


def _extract_archive(
    download: dict, payload: bytes | None, csv_store: FileStore
) -> Iterator[dict]:
    folder = (
        f"agency_id={download['agency_id']}/feed={safe_name(download['feed'])}"
        f"/download={download['fetched_at'].astimezone(UTC):%Y-%m-%d}_{download['archive_id']}"
    )
    for archive, member, error in zips.checked_members(payload):
        metadata = {**download, "member": member, "problem": error}
        if not error:
            metadata["copy"] = f"{folder}/{safe_name(member)}"
            with (
                archive.open(member) as source,
                csv_store.create(metadata["copy"]) as target,
            ):
                shutil.copyfileobj(source, target)
            with zips.read_csv(archive.open(member)) as (header, _):
                metadata["header"] = header
        yield metadata


def extract_members(archives_df: DataFrame, csv_store: FileStore) -> DataFrame:
    """Extract every readable archive member, unmodified, to `csv_store`.

    Each output row has either the member's `header` and extracted path (`copy`), or a `problem`.
    """
    extra_ddl = "member string, problem string, header array<string>, copy string"
    schema = _extend_schema(archives_df.drop("payload"), extra_ddl)
    arrow_schema = to_arrow_schema(schema)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            downloads = batch.drop_columns("payload").to_pylist()
            for download, payload in zip(downloads, batch["payload"]):
                member_rows = list(
                    _extract_archive(download, payload.as_py(), csv_store)
                )
                yield pa.RecordBatch.from_pylist(member_rows, arrow_schema)

    return archives_df.mapInArrow(extract_batches, schema)


def resolve_column_types(member: str, header: list[str]) -> dict[str, str]:
    """Map a member's columns to types, keeping the first of any case-insensitive duplicates."""
    declared_types = MEMBER_FIELDS.get(member.removesuffix(".txt"), {})
    canonical_names: dict[str, str] = {}
    for name in (*declared_types, *header):
        if name and name.lower() not in ORIGIN_FIELDS:
            canonical_names.setdefault(name.lower(), name)
    return {
        name: declared_types.get(name, "string") for name in canonical_names.values()
    }


def _store_member(metadata: dict, csv_store: FileStore, table_store: FileStore) -> int:
    """Overwrite a publisher's Parquet file from its CSV copy and return the empty field count."""
    dtypes = resolve_column_types(metadata["member"], metadata["header"])
    empty_field_count = 0
    schema = pa.schema(
        {name: _ARROW_TYPES[t] for name, t in (dtypes | ORIGIN_FIELDS).items()}
    )
    file_name = safe_name(f"{metadata['agency_id']}-{metadata['feed']}.parquet")
    with (
        zips.read_csv(csv_store.open(metadata["copy"])) as (header, records),
        table_store.create(f"{safe_name(metadata['table_name'])}/{file_name}") as file,
        pq.ParquetWriter(file, schema) as writer,
    ):
        while batch := list(itertools.islice(records, RECORDS_PER_ROW_GROUP)):
            raw_cols: dict[str, list[str]] = {}
            transposed = itertools.zip_longest(header, *batch, fillvalue="")
            for name, *values in itertools.islice(transposed, len(header)):
                raw_cols.setdefault(name, values)
                empty_field_count += values.count("")
            typed_cols = {
                name: zips.typed_values(raw_cols.get(name, [""] * len(batch)), dtype)
                for name, dtype in dtypes.items()
            }
            lineage_cols = {
                name: [metadata[name[1:]]] * len(batch) for name in ORIGIN_FIELDS
            }
            writer.write_table(pa.table(typed_cols | lineage_cols, schema))
    return empty_field_count


def store_members(
    members_df: DataFrame, csv_store: FileStore, table_store: FileStore
) -> DataFrame:
    """Write members flagged `is_latest` to their `table_name` and add an `empty_fields` count."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            empty_field_counts = [
                (
                    _store_member(metadata, csv_store, table_store)
                    if metadata["is_latest"]
                    else None
                )
                for metadata in batch.to_pylist()
            ]
            yield batch.append_column(
                "empty_fields", pa.array(empty_field_counts, pa.int64())
            )

    return members_df.mapInArrow(
        write_batches, _extend_schema(members_df, "empty_fields bigint")
    )
