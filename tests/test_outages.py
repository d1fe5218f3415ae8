"""Outages of deployments, on rows made up for these tests."""

from feedlens.operators.outages import deployment_outages

RESULTS = "deployment string, chain string, bucket_start long, query_count double, gateway_query_success_rate double, user_attributed_error_rate double"
ATTEMPTS = "deployment string, chain string, bucket_start long, indexer string, query_count double, num_200 double"


def test_outages_are_runs_of_bad_buckets(spark):
    results = [
        ("one", "base", 0, 40.0, 0.5, None), ("one", "base", 0, 60.0, 1.0, None),  # two gateways: 20 of 100 failed
        ("one", "base", 300, 100.0, 0.25, 0.25),
        ("one", "base", 600, 100.0, 0.5, 0.5),  # users' own errors
        ("one", "base", 900, 100.0, 0.5, None), ("one", "base", 1500, 49.0, 0.0, None), ("one", "base", 1800, 100.0, None, None),
        (None, None, 300, 80.0, 0.75, 0.5), (None, None, 600, 80.0, 0.75, None),
    ]
    attempts = [
        ("one", "base", 0, "b", 50.0, 40.0), ("one", "base", 300, "a", 30.0, 20.0), ("one", "base", 300, "c", 30.0, 30.0),
        ("one", "base", 300, None, 30.0, 0.0), ("one", "base", 300, "d", None, 1.0), ("one", "base", 600, "c", 90.0, 0.0),
        (None, None, 600, "c", 9.0, 9.0), ("one", None, 900, "c", 9.0, 0.0),
    ]
    found = deployment_outages(spark.createDataFrame(results, RESULTS), spark.createDataFrame(attempts, ATTEMPTS))
    assert {tuple(r) for r in found.collect()} == {
        ("one", "base", 0, 600, 2, 200.0, 70.0, 3, 20.0, "a"),
        ("one", "base", 900, 1200, 1, 100.0, 50.0, 0, 0.0, None),
        (None, None, 600, 900, 1, 80.0, 20.0, 1, 0.0, None),
    }
    nothing = deployment_outages(spark.createDataFrame([], RESULTS), spark.createDataFrame([], ATTEMPTS))
    assert nothing.count() == 0
