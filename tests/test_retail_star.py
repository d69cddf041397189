"""The retail star schema against SQL, and its dimensions against its facts."""

import os

import pytest

from quarry.plans import retail_star as R
from quarry.sources.snapshots import read_latest_snapshot
from quarry.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(R.run_retail_star_load(spark, d), d, R.RETAIL_STAR_SQL)


def test_dimensions_and_quarantine(spark, sf0001, tmp_path):
    lineitem, *others = [read_table(spark, sf0001, t) for t in ("lineitem", "orders", "customer", "nation", "region")]
    orders = others[0]
    lost = orders.orderBy("o_orderkey").limit(5).select("o_orderkey")
    others[0] = orders.join(lost, "o_orderkey", "left_anti")
    root = str(tmp_path / "star")
    facts = R.load_retail_star(lineitem, *others, root)
    rejected = read_latest_snapshot(spark, f"{root}/lines_without_order")
    assert rejected.count() == lineitem.join(lost, lineitem["l_orderkey"] == lost["o_orderkey"]).count() > 0
    assert facts.count() + rejected.count() == lineitem.count()
    for name in ("date", "customer", "segment", "region"):
        ids = read_latest_snapshot(spark, f"{root}/{name}").select(f"{name}_id")
        assert ids.count() == ids.distinct().count()
        assert facts.filter(f"{name}_id IS NOT NULL").join(ids, f"{name}_id", "left_anti").count() == 0
