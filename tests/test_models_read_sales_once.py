"""Models that are fitted in many passes go through the sales once."""

import pytest

from cratedig import jobs


@pytest.mark.parametrize("job", [jobs.churn_prediction, jobs.customer_spend_forecast], ids=lambda j: j.__name__)
def test_scores_come_from_stored_features(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan and "parquet" not in plan.lower()
