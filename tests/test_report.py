"""The load report agrees with the audits and counts it is made of."""

from __future__ import annotations

from racelake import queries as q


def test_report_figures(spark, odd_base):
    report = q.load_report(spark, odd_base).toPandas()
    assert not report.duplicated(["table_name", "check_name", "item"]).any()
    part = lambda t, c: report[(report.table_name == t) & (report.check_name == c)].set_index("item").figure
    results = q.process_results(spark, odd_base).toPandas()
    assert part("race_results", "rows").sum() == len(results)
    assert part("race_results", "rounds")["2026"] == results[results.race_year == 2026]["round"].nunique()
    assert part("drivers", "rows").tolist() == [q.process_drivers(spark, odd_base).count()]
    assert {t for t in report[report.check_name == "null_keys"].table_name} == {"drivers", "constructors", "circuits", "pitstops"}
    paging = q.paging_completeness(spark, odd_base).toPandas()
    assert (report.check_name == "page_shortfall").sum() == (~paging.complete.fillna(False).astype(bool)).sum()
    held = set(part("pitstops", "held_back").index)
    assert not held & set(part("pitstops", "rows").index)
