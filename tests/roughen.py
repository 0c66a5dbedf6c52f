"""Build a dirty copy of a dataset with nulls, duplicate rows and keys, extreme values and key skew.

All injected data quality issues are synthetic and exist only for testing.
"""

import copy
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLES, read_table

NON_NULLABLE_FIELDS = {"loaded_at", "feed"}
PAYLOAD_TABLES = {"landed_files", "feed_snapshots", "timetable_archives"}
EXTREME_EPOCHS = [-(2**63), -1, 0, 4_000_000_000, 4_000_000_001, 2**63 - 1]
EXTREME_NUMBERS = [float("nan"), float("inf"), -1e30, 0.0, 2.0123456789012, -179.99999]


def _inject_nulls(row: dict, rng: random.Random) -> None:
    for name, value in row.items():
        if name not in NON_NULLABLE_FIELDS and rng.random() < 0.004:
            row[name] = None
        elif isinstance(value, dict):
            _inject_nulls(value, rng)


def _corrupt_ping(ping: dict, rng: random.Random) -> None:
    if rng.random() < 0.002:
        ping["timestamp"] = rng.choice(EXTREME_EPOCHS)
    if ping["position"] and rng.random() < 0.004:
        ping["position"][rng.choice(list(ping["position"]))] = rng.choice(
            EXTREME_NUMBERS
        )
    # Create a hot key by giving about 30% of vehicles the same ID.
    if ping["vehicle"] and (ping["vehicle"]["id"] or "").endswith(("0", "1", "2")):
        ping["vehicle"]["id"] = "shared"


def _corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table_name in PAYLOAD_TABLES:
        for row in rows[5::37]:
            if "payload" in row:
                row["payload"] = None
        return rows
    rows = rows + copy.deepcopy(rng.sample(rows, len(rows) // 20))
    for original in rng.sample(rows, len(rows) // 40):
        near_duplicate = copy.deepcopy(original)
        column = rng.choice(list(original))
        near_duplicate[column] = copy.deepcopy(rng.choice(rows)[column])
        rows.append(near_duplicate)
    for row in rows:
        _inject_nulls(row, rng)
        if table_name == "position_log":
            _corrupt_ping(row, rng)
    rng.shuffle(rows)
    return rows


def write_dirty_copy(data_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for table_name in TABLES:
        table = read_table(data_dir, table_name)
        rows = _corrupt_rows(table_name, table.to_pylist(), rng)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )
