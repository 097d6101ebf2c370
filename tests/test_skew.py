"""The shuffle-join path of attach: same results as broadcast, hot and NULL keys salted."""

from __future__ import annotations

import pytest

from cabflow.operators import attach as attach_mod


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(attach_mod, "ROWS_PER_TASK", 500)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_attach_mapped_keys_without_broadcast(spark, no_broadcast):
    trips = spark.createDataFrame(
        [(1, 10, float(i)) for i in range(1200)] + [(None, 10, -1.0), (2, None, -2.0)],
        "VendorID long, PULocationID long, d double",
    )
    summary = spark.createDataFrame([(1, 10, 5.0), (2, 20, 7.0)], "v long, z long, s double")
    out = attach_mod.attach(trips, summary, {"VendorID": "v", "PULocationID": "z"})
    assert out.columns == ["VendorID", "PULocationID", "d", "v", "z", "s"]
    got = {r["d"]: (r["v"], r["z"], r["s"]) for r in out.collect()}
    assert len(got) == 1202
    assert got[0.0] == (1, 10, 5.0) and got[1199.0] == (1, 10, 5.0)
    assert got[-1.0] == (None, None, None) and got[-2.0] == (None, None, None)
