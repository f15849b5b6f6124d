"""Past forecasts against a separate model run for each month."""

import numpy as np
from pyspark.sql import functions as F

from steelyard.operators import backtest, forecast as fc
from steelyard.plans import queries as q


def test_each_month_equals_its_own_run(spark, root_tiny):
    dataset = q.monthly_dataset(spark, root_tiny).cache()
    found = backtest.forecast_backtest(dataset).toPandas()
    months = sorted(found.forecast_month.unique())
    rows = fc.lag_features(dataset).cache()
    for month in (months[0], months[len(months) // 2], months[-1]):
        known = fc.chronological_split(rows.where(F.col("period_month") < F.lit(month)))
        model = fc.fit_demand_model(known.where("not is_test"))
        assert model.rank == 6
        asked = model.predict(rows.where(F.col("period_month") == F.lit(month))).toPandas().set_index("material_id").sort_index()
        got = found[found.forecast_month == month].set_index("material_id").sort_index()
        assert list(got.index) == list(asked.index)
        np.testing.assert_allclose(got.predicted, np.maximum(asked.predicted, 0), rtol=1e-5, atol=1e-5)
        np.testing.assert_allclose(got.actual, asked.demand_qty)


def test_months_that_a_run_can_forecast():
    months = [{"period_month": m, "rows": 5, "active_projects": a} for m, a in enumerate([3, 2, 0, 4, 0, 0, 7])]
    # 24 rows are known from the sixth month on; a month without projects takes over the count before it.
    assert backtest._runs(months, 0.2, 24) == {5: (3, 0.0), 6: (4, 7.0)}
    assert backtest._runs(months, 0.2, 10) == {2: (0, 2.0), 3: (1, 4.0), 4: (2, 4.0), 5: (3, 0.0), 6: (4, 7.0)}


def test_short_histories_give_no_rows(spark, root_tiny):
    dataset = q.monthly_dataset(spark, root_tiny).where("period_month < '2020-04-01'")
    assert backtest.forecast_backtest(dataset).collect() == []
