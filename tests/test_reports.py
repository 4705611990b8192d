"""The published text of each report against the query that it comes from."""

from pathlib import Path

from fieldwork.plans import eras, incidents, reports
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_every_report_is_written_in_order_and_replaced(spark, tmp_path):
    out = str(tmp_path / "reports")
    reports.publish_incident_reports(spark, SMALL, out)
    found = {}
    for r in reports.publish_incident_reports(spark, SMALL, out).orderBy("report", "line_no").collect():
        found.setdefault(r["report"], []).append(r["line"])
        assert r["line_no"] == len(found[r["report"]])
    written = {d.name: [x for f in sorted(d.glob("part-*")) for x in f.read_text().splitlines()] for d in Path(out).iterdir()}
    assert written == {name: found.get(name, []) for name in reports.REPORTS}

    query = lambda run: [tuple(r) for r in run(spark, SMALL).collect()]
    assert found["top_blocks"] == [f"({k},{n})" for k, n in query(incidents.top_blocks)]
    assert found["annual_late"] == [f"({y},{n})" for era, y, n in sorted(query(eras.era_annual_counts)) if era == "late"]
    codes = [(-r["per_year"], r["iucr"]) for r in eras.era_average_by_code(spark, SMALL).collect() if r["era"] == "early"]
    assert found["iucr_early"] == [f"({k},{-n})" for n, k in sorted(codes)]
    assert found["arrests_by_hour"] == [f"{h}\t{n}" for h, n in sorted(query(incidents.arrests_by_hour), key=lambda r: (-r[1], r[0]))]
    assert found["monthly_average"] == [f"{m}\t{int(a) + 1}" for m, a in sorted(query(incidents.monthly_average_incidents))]


def test_a_table_without_rows_publishes_empty_reports(spark, tmp_path):
    empty = incidents.read_table(spark, SMALL, "incidents").limit(0)
    assert reports.publish_reports(empty, str(tmp_path / "none")).count() == 0
