"""Physical plans: no Python in the data path, filters and columns reach the scans, one shuffle for the mart."""

from __future__ import annotations

from isobar.operators import decode, dimensions, enrich, facts, pressure
from isobar.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_runs_without_python(spark, sf001):
    df = decode.decode_observations(Tables(spark, sf001).reports)
    df.collect()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "*(" in plan  # the projection runs inside whole-stage code generation


def test_plausible_filters_pushed_and_columns_pruned(spark, sf001):
    df = enrich.plausible_rows(Tables(spark, sf001).facts).select("station", "slp")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(report_type), IsNotNull(slp), IsNotNull(prp), EqualTo(report_type,FM-15)" in plan
    assert "ReadSchema: struct<station:string,report_type:string,slp:double,prp:double>" in plan


def test_period_slice_pushes_the_date_range(spark, sf001):
    plan = _plan(facts.period_slice(Tables(spark, sf001).facts, 2024, 9))
    assert "GreaterThanOrEqual(date,2024-09-01T00:00)" in plan and "LessThan(date,2024-10-01T00:00)" in plan


def test_mart_has_broadcast_joins_and_one_shuffle_by_station(spark, sf001):
    t = Tables(spark, sf001)
    df = pressure.pressure_mart(t.facts, dimensions.clean_locations(t.history), t.regions)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("Window [") == 1
    executed = _plan(df)
    assert executed.count("hashpartitioning(station") == 1


def test_decoding_cuts_fields_without_splitting_them(spark, sf001):
    """Splitting every packed field into an array takes longer than all the rest of decoding."""
    assert "split(" not in _plan(decode.decode_observations(Tables(spark, sf001).reports))
