"""Live preview: counts and the parts in which the stream keeps its state."""

import datetime as dt
from pathlib import Path

from storelens import schemas
from storelens.streaming.preview import run_preview


def test_state_has_the_asked_number_of_parts_and_counts_each_session_once(spark, tmp_path):
    # Made-up sessions: 30 at 10:00 in Kolkata, each delivered twice, the second time in a later file.
    start = dt.datetime(2026, 3, 2, 4, 30, tzinfo=dt.UTC)
    rows = [{"session_id": i, "brand": "a", "started_at": start, "received_at": start, "human_or_bot_session": "human", "added_to_cart": i < 10}
            for i in range(30)]
    fields = schemas.T.StructType([schemas.T.StructField(f.name, f.dataType) for f in schemas.WEB_SESSIONS.fields])
    for delivery in ("1", "2"):
        spark.createDataFrame(rows, fields).coalesce(1).write.parquet(str(tmp_path / "in" / delivery))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = run_preview(spark, f"{tmp_path}/in/*/*.parquet", spark.createDataFrame([("a",)], "brand string"), f"{tmp_path}/out",
                      f"{tmp_path}/checkpoint", state_partitions=3)
    assert [tuple(r) for r in got.collect()] == [("a", dt.date(2026, 3, 2), 10, 30, 10)]
    parts = [{p.name for p in operator.iterdir() if p.name.isdigit()} for operator in Path(tmp_path, "checkpoint", "state").iterdir()]
    assert parts == [{"0", "1", "2"}] * 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
