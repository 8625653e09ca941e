"""Physical plans: Python only in model jobs, no single-task windows over observations,
filters and column pruning reaching the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from frames import data_dir

from barline.plans import bars, calendar, forecasts, linear, panel

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [bars.clean_bar_history, bars.explore_bar_profile, bars.bar_conflict_report,
        bars.time_split_by_series, bars.minmax_scale_series, bars.holdout_except,
        calendar.resample_calendar_days, calendar.train_bounds_scaling,
        forecasts.evaluate_forecast_run, forecasts.evaluate_on_common_dates,
        forecasts.pair_forecasts_actuals, linear.close_on_open_slice, calendar.align_series_calendar]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_relational_jobs(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [bars.explore_bar_profile, bars.time_split_by_series,
                                 forecasts.evaluate_on_common_dates, calendar.resample_calendar_days],
                         ids=lambda j: j.__name__)
def test_observation_windows_are_keyed(spark, job):
    assert "SinglePartition" not in plan_text(job(spark, data_dir("sf0.001")))


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(bars.select_bar_history(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(trade_date,2022-01-01)" in text and "LessThan(trade_date,2024-01-01)" in text
    text = plan_text(bars.split_sizes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<series_id:bigint,trade_date:date>" in text


@pytest.mark.parametrize("job", [panel.pivot_indicator_panel, panel.panel_dates, panel.assemble_feature_vectors, panel.expand_feature_vectors,
                                 panel.labelled_panel, panel.processed_series], ids=lambda j: j.__name__)
def test_indicator_rows_are_picked_where_they_are_read(spark, job):
    assert "SortMergeJoin" not in plan_text(job(spark, data_dir("sf0.001")))
