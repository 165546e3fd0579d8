"""Row keys stay the same however a scan is split."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tessera.sources.tagged import read_line_table, with_row_key


def test_keys_do_not_depend_on_the_split(spark, sf01):
    folder = tempfile.mkdtemp(prefix="lines-")
    table = pq.read_table(os.path.join(sf01, "news_lines.parquet"))
    for i in range(5):
        pq.write_table(table.slice(i * 40, 40), os.path.join(folder, f"{i}.parquet"))
    found = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.files.minPartitionNum", partitions)
        found.append(sorted((r["row_key"], r["line"] or "") for r in with_row_key(read_line_table(spark, folder)).collect()))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1]
    assert len({key for key, _ in found[0]}) == len(found[0])
