"""The command line drives a load, a refresh, publishing and reports."""

from __future__ import annotations

from fixture_rows import LINES, write_csv
from salesmart.__main__ import REPORTS, main
from salesmart.sources.store import WarehouseStore


def test_load_refresh_publish_report(spark, scratch, capsys):
    first = write_csv(scratch, LINES[:5], "first.csv")
    both = write_csv(scratch, LINES, "both.csv")
    root = f"{scratch}/warehouse"
    assert main(["load", "--export", first, "--warehouse", root], spark) == 0
    assert main(["refresh", "--export", both, "--warehouse", root], spark) == 0
    assert "fact_sales: 2 rows added" in capsys.readouterr().out
    assert main(["publish", "--warehouse", root], spark) == 0
    assert "v_customer_sales_ranked" in capsys.readouterr().out
    for view in sorted(REPORTS):
        assert main(["report", view, "--warehouse", root, "--rows", "3"], spark) == 0
    assert WarehouseStore(spark, root).read().fact.count() == 7
