"""Storage reports against the footers as pyarrow reads them, and the cost of one filter
on two sort keys."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from martlens.plans import storage

ROWS = [{"region": f"r{k % 10}", "day": k // 10, "is_marital": 1} for k in range(10_000)]


def _written(folder, *keys: str) -> str:
    """A table of two files with row groups of 500 rows, sorted by ``keys``."""
    rows = sorted(ROWS, key=lambda r: [r[k] for k in keys])
    for part in range(2):
        pq.write_table(pa.Table.from_pylist(rows[part * 5000:(part + 1) * 5000]),
                       folder / f"part-{part}.parquet", row_group_size=500)
    return str(folder)


def test_column_size_equals_the_footers(spark, tmp_path):
    path = _written(tmp_path, "day")
    stored, raw = Counter(), Counter()
    for file in tmp_path.glob("*.parquet"):
        footer = pq.read_metadata(file)
        for group in range(footer.num_row_groups):
            for c in range(footer.num_columns):
                column = footer.row_group(group).column(c)
                stored[column.path_in_schema] += column.total_compressed_size
                raw[column.path_in_schema] += column.total_uncompressed_size
    found = storage.column_size(spark, path).collect()
    assert {r.name: (r.compressed_col, r.uncompressed_col) for r in found} == {
        name: (stored[name], raw[name]) for name in stored}
    assert [r.compressed_col for r in found] == sorted(stored.values(), reverse=True)


def test_region_filter_reads_less_when_region_leads_the_sort_key(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "region").mkdir()
    tables = {"day": _written(tmp_path / "day", "day"),
              "region": _written(tmp_path / "region", "region", "day")}
    cost = {r.table: r for r in storage.scan_cost(
        spark, tables, storage.cohort_b_bounds("r3"), ["region", "day"]).collect()}
    assert (cost["day"].read_rows, cost["day"].row_groups_read) == (10_000, 20)
    assert (cost["region"].read_rows, cost["region"].row_groups_read) == (1000, 2)
    assert cost["region"].read_bytes < cost["day"].read_bytes
