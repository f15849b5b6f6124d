"""Reports read back from every export format equal the preview rows."""

import datetime as dt

import pytest

from steelyard.operators import reports
from steelyard.plans import queries as q


@pytest.mark.parametrize("fmt", reports.EXPORT_FORMATS)
def test_export_round_trip(spark, root_small, scratch_dir, fmt):
    report = q.inventory_report(spark, root_small)
    spec = reports.REPORTS["inventory"]
    out = reports.export_report(report, "inventory", fmt, scratch_dir, dt.date(2026, 6, 30)).first()
    assert (out.name, out.rows) == ("Inventory_Report_20260630", report.count())
    back = reports.read_export(spark, f"{scratch_dir}/{out.name}.{fmt}", fmt, spec)
    assert back.columns == list(spec.headings)
    preview = report.select(*[report[c].alias(h) for c, h in zip(spec.columns, spec.headings)])
    assert preview.exceptAll(back).count() == 0 and back.exceptAll(preview).count() == 0


def test_unknown_report_key_writes_nothing(spark, root_small, scratch_dir):
    import os
    with pytest.raises(KeyError):
        reports.export_report(q.inventory_report(spark, root_small), "nope", "csv", scratch_dir, dt.date(2026, 1, 1))
    assert os.listdir(scratch_dir) == []


def test_report_strings(spark, root_small):
    r = q.transaction_report(spark, root_small).orderBy("position").first()
    assert r.invoice.startswith("TXN-") and r.total.startswith("₱")
    c = q.commission_report(spark, root_small).first()
    assert c.rate.endswith("%") and c.sales.startswith("₱")


def test_every_exported_file_has_an_audit_row(spark, root_tiny, scratch_dir):
    files = q.report_export(spark, root_tiny, f"{scratch_dir}/reports", f"{scratch_dir}/audit")
    logged = spark.read.parquet(f"{scratch_dir}/audit")
    assert {r.action for r in logged.collect()} == {"REPORT_EXPORTED"}
    assert logged.count() == files.count() == len(q.REPORT_QUERIES) * len(reports.EXPORT_FORMATS)
