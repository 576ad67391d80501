import pytest

from datalathe.plans import charts as CH
from tests.oracle import assert_same

CASES = [
    (CH.home_value_series_long, CH.HOME_VALUE_SERIES_LONG_SQL),
    (CH.home_values_for_month, CH.HOME_VALUES_FOR_MONTH_SQL),
    (CH.home_value_extent, CH.HOME_VALUE_EXTENT_SQL),
    (CH.state_storm_classes, CH.STATE_STORM_CLASSES_SQL),
    (CH.storm_events_nested, CH.STORM_EVENTS_NESTED_SQL),
    (CH.flood_event_stack, CH.FLOOD_EVENT_STACK_SQL),
    (CH.yearly_event_scales, CH.YEARLY_EVENT_SCALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_log_classes_cases(spark):
    from datalathe.operators.scales import log_classes

    df = spark.createDataFrame([(1, 0), (1, 20), (1, 1000), (2, 1)], "p int, v long")
    got = {(r.p, r.v): r["class"] for r in log_classes(df, "p", "v").collect()}
    assert got == {(1, 0): 1, (1, 20): 5, (1, 1000): 9, (2, 1): 9}


def test_stack_bounds(spark):
    from datalathe.operators.windows import stack_offsets

    df = spark.createDataFrame([(2000, "a", 3), (2000, "c", 2)], "y int, s string, v long")
    got = [tuple(r) for r in stack_offsets(df, "y", "s", "v", ["a", "b", "c"]).collect()]
    assert got == [(2000, "a", 3, 0, 3, 5), (2000, "b", 0, 3, 3, 5), (2000, "c", 2, 3, 5, 5)]


def test_forecast_matches_numpy(spark, sf001):
    import numpy as np

    f = {r.zip: r.predicted_price for r in CH.home_value_forecast(spark, sf001).collect()}
    long = CH.home_value_series_long(spark, sf001).filter("value IS NOT NULL").toPandas()
    for z, g in list(long.groupby("zip"))[:50]:
        idx = np.array([(int(m[:4]) - 2018) * 12 + int(m[5:]) - 2 for m in g.month])
        if len(set(idx)) < 2:
            continue
        slope, intercept = np.polyfit(idx, g.value.to_numpy(float), 1)
        assert abs(f[z] - (intercept + slope * 24)) <= 1e-6 * max(1.0, abs(f[z]))
