"""Physical plans: filters reach the scan, nested columns are pruned, no Python runs in data preparation."""

from __future__ import annotations

from conftest import sf_dir
from itinera.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_pushed_and_columns_pruned(spark):
    text = plan(jobs.load_tour_clicks(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(tour_id), GreaterThanOrEqual(date,2024-03-01)" in text
    assert "GreaterThan(tour_id,0)" in text
    narratives = plan(jobs.compute_narratives(spark, sf_dir("sf0.01")))
    read_schema = narratives.split("ReadSchema:")[1].split("\n")[0]
    assert "event_id" not in read_schema and "tour_id" in read_schema


def test_data_preparation_runs_no_python(spark):
    for name in ("compute_narratives", "compute_mixed_narratives", "narrative_index_sequences", "split_report"):
        text = plan(getattr(jobs, name)(spark, sf_dir("sf0.01")))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
