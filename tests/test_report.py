"""The whole analysis report: every section over the stored summary equals
the same report built straight from the raw tables."""

from paylens.plans import jobs
from paylens.plans.report import SECTIONS, funnel_analysis_report
from tests.conftest import data_dir
from tests.oracle import normalise


def test_report_sections_equal_standalone_jobs(spark):
    folder = data_dir("sf0.001")
    index = {r.section: r.rows for r in funnel_analysis_report(spark, folder).collect()}
    assert list(index) == list(SECTIONS)
    summary = jobs.summary_of(spark, folder)
    for name, build in SECTIONS.items():
        expected = [tuple(r) for r in build(summary).collect()]
        assert index[name] == len(expected), name
        standalone = getattr(jobs, name)(spark, folder)
        assert normalise([tuple(r) for r in standalone.collect()]) == normalise(expected), name
