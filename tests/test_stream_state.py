"""What streams remember between batches."""

from __future__ import annotations

import os

from ticketflow.session import run_dir
from ticketflow.streaming.stateful import append_to, dedupe_rows


def test_seen_rows_are_kept_on_disk_and_across_restarts(spark):
    base = run_dir(spark, "seen").removeprefix("file:")
    for values in ([1, 2, 2, None], [2, 3, None]):
        spark.createDataFrame([(v,) for v in values], "v int").write.mode("append").parquet(f"{base}/in")
        rows = spark.readStream.schema("v int").parquet(f"{base}/in")
        append_to(dedupe_rows(rows, ["v"]), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert sorted(str(r.v) for r in spark.read.parquet(f"{base}/out").collect()) == ["1", "2", "3", "None"]
    with open(os.path.join(base, "checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
