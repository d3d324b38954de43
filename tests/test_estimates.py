"""Validate estimates against exact counts, brute-force fits and holdout outcomes."""

import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from holdfast import Warehouse
from holdfast.definitions import build_definition_sql
from holdfast.estimates import (
    forecasts,
    lifetime,
    propensity,
    segments,
    summaries,
    weibull,
)
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    spell,
    write_extract,
)

CUT_OFF = date(2024, 4, 30)
MODELS = {
    "churn_outcomes": propensity.churn_risk_model,
    "winback_outcomes": propensity.winback_model,
}


@pytest.fixture(params=["odd", "medium", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sketches_are_compact_and_approximate_exact_counts(spark, folder):
    warehouse = Warehouse(spark, folder)
    estimated = collect_rows(summaries.approx_active_users(spark, warehouse))
    exact = sorted(run_sql(build_definition_sql("active_by_calendar_range"), folder)[1])
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
    sketches = collect_rows(
        warehouse.store.read(summaries.MONTHLY_SKETCHES), "subscriptions"
    )
    assert all(len(sketch) < 33_000 for (sketch,) in sketches)


def test_quantiles_match_exact_order_statistics(spark, folder):
    samples = defaultdict(list)
    for group, measure, days in run_sql(
        build_definition_sql("period_and_gap_lengths"), folder
    )[1]:
        samples[group, measure].append(days)
    expected = [
        (
            *key,
            percentile,
            len(days),
            sorted(days)[math.ceil(len(days) * percentile / 100) - 1],
        )
        for key, days in samples.items()
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert_same_rows(
        collect_rows(summaries.approx_period_quantiles(spark, folder)), expected
    )


def test_nowcast_counts_are_exact_and_estimates_are_at_least_observed(spark, folder):
    nowcast_df = forecasts.snapshot_tail_nowcast(spark, folder)
    assert_matches_sql(
        nowcast_df.drop("estimated_dau"), build_definition_sql("tail_counts"), folder
    )
    assert all(
        estimate >= observed for _, observed, _, estimate in collect_rows(nowcast_df)
    )


def test_nowcast_approximates_next_delivery_without_leakage(spark, medium, empty):
    rows = collect_rows(forecasts.snapshot_tail_nowcast(spark, medium))
    error = sum(abs(estimate - actual) for _, _, actual, estimate in rows)
    assert error <= 0.1 * sum(actual for _, _, actual, _ in rows)
    empty_delivery = Warehouse(spark, empty).extract.next_delivery()
    no_delivery_rows = collect_rows(
        forecasts.snapshot_tail_nowcast(spark, medium, empty_delivery)
    )
    assert [row[3] for row in no_delivery_rows] == [row[3] for row in rows]


@pytest.mark.parametrize(
    ("shape", "scale"), [(0.3, 2.0), (1.0, 40.0), (1.3, 4.5), (6.0, 20.0)]
)
def test_weibull_fit_recovers_known_parameters(shape, scale):
    tenure = np.arange(25.0)
    survivors = 1e6 * np.exp(-((tenure / scale) ** shape))
    churned = np.append(-np.diff(survivors), 0)
    customers = np.append(churned[:-1], survivors[-1])
    assert weibull.fit(tenure, customers, churned) == pytest.approx((shape, scale))


@pytest.mark.parametrize(
    ("tenure", "churned", "still_there"),
    [
        ([600, 601, 602], [40, 50, 40], [0, 0, 0]),
        ([0, 1, 60], [1e9, 1, 1], [0, 0, 5]),
        ([3, 4, 5, 66], [1, 100, 1, 0], [0, 0, 0, 1e9]),
    ],
)
def test_weibull_fit_maximises_likelihood_on_skewed_counts(
    tenure, churned, still_there
):
    tenure, churned, still_there = np.array([tenure, churned, still_there], dtype=float)

    def log_likelihood(shape, scale):
        with np.errstate(divide="ignore"):
            cumhaz, next_cumhaz = np.exp(
                shape * (np.log([tenure, tenure + 1]) - np.log(scale))
            )
        return (
            churned @ np.log(-np.expm1(cumhaz - next_cumhaz))
            - (churned + still_there) @ cumhaz
        )

    shape, scale = weibull.fit(tenure, churned + still_there, churned)
    factors = (0.999, 1, 1.001)
    grid_scores = [
        log_likelihood(shape * a, scale * b) for a in factors for b in factors
    ]
    assert log_likelihood(shape, scale) == max(grid_scores)


def test_lifetime_fits_are_local_likelihood_maxima(spark, folder):
    columns, rows = run_sql(build_definition_sql("first_churn_tenures"), folder)
    groups = {
        name: group
        for name, group in pd.DataFrame(rows, columns=columns).groupby("acq_taxonomy")
        if group.has_churned.sum() >= 100
        and group.tenure[group.has_churned].nunique() >= 3
    }

    def log_likelihood(group, shape, scale):
        surv, next_surv = (
            np.exp(-(((group.tenure + step) / scale) ** shape)) for step in (0, 1)
        )
        return np.log(surv - next_surv * group.has_churned).sum()

    fits = collect_rows(lifetime.lifetime_curve_fit(spark, folder))
    assert [fit[0] for fit in fits] == sorted(groups)
    for name, customers, churned, shape, scale, median in fits:
        group, factors = groups[name], (0.9999, 1, 1.0001)
        assert (customers, churned) == (len(group), group.has_churned.sum())
        assert math.exp(-((median / scale) ** shape)) == pytest.approx(0.5)
        grid_scores = [
            log_likelihood(group, shape * a, scale * b)
            for a in factors
            for b in factors
        ]
        assert log_likelihood(group, shape, scale) == max(grid_scores)


@pytest.mark.parametrize(
    ("outcomes", "least_auc", "most_bias"),
    [("churn_outcomes", 0.65, 0.05), ("winback_outcomes", 0.8, 0.02)],
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scores_meet_auc_and_bias_thresholds_on_holdout_quarter(
    spark, medium, scale, outcomes, least_auc, most_bias
):
    extract = str(Path(medium).with_name(scale))
    rows = collect_rows(MODELS[outcomes](spark, extract))
    assert_same_rows(
        [row[:2] for row in rows], run_sql(build_definition_sql(outcomes), extract)[1]
    )
    scored_pdf = pd.DataFrame(rows, columns=["customer_id", "outcome", "score"])
    positives = scored_pdf.outcome.sum()
    negatives = (~scored_pdf.outcome).sum()
    u_stat = (
        scored_pdf.score.rank()[scored_pdf.outcome].sum()
        - positives * (positives + 1) / 2
    )
    assert u_stat / (positives * negatives) >= least_auc
    assert abs(scored_pdf.score.mean() - scored_pdf.outcome.mean()) <= most_bias


@pytest.mark.parametrize("outcomes", MODELS)
def test_activity_after_cutoff_does_not_leak_into_scores(
    spark, odd, tmp_path, outcomes
):
    tables = generate_edge_case_tables()
    tables["activity"] = [
        (customer_id, subscription_id, from_date, min(to_date, CUT_OFF))
        for customer_id, subscription_id, from_date, to_date in tables["activity"]
        if from_date and to_date and from_date <= min(to_date, CUT_OFF)
    ]
    warehouse = Warehouse(spark, odd, target=str(tmp_path / "target"))
    full = collect_rows(MODELS[outcomes](spark, warehouse))
    truncated = collect_rows(
        MODELS[outcomes](spark, write_extract(tmp_path / "cut", **tables))
    )
    assert [row[::2] for row in full] == [row[::2] for row in truncated]
    assert_same_rows(
        [row[:2] for row in full], run_sql(build_definition_sql(outcomes), odd)[1]
    )
    assert list(tmp_path.glob("target/models/*/*/metadata"))


def test_churn_risk_defaults_to_half_without_history(spark, tmp_path):
    activity = [spell(1, 10, "04-20", "05-10")]
    extract = write_extract(tmp_path, customers=[(1, None)], activity=activity)
    assert collect_rows(propensity.churn_risk_model(spark, extract)) == [(1, True, 0.5)]


def distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("extract", ["odd", "small"])
def test_segment_inertia_is_close_to_full_kmeans_with_restarts(spark, request, extract):
    folder = request.getfixturevalue(extract)
    rows = collect_rows(segments.customer_segments(spark, folder))
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql(build_definition_sql("customer_traits"), folder)[1],
    )
    points = np.log1p([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(60):
        distances = ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2)
        for _ in range(30):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    distances = distances_to_centroids(points, labels)
    assert distances[np.arange(len(rows)), labels].sum() <= 1.3 * best_inertia
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("customers", [0, 1, 7])
def test_identical_customers_share_a_segment(spark, tmp_path, customers):
    extract = write_extract(
        tmp_path,
        customers=[(cust_id, None) for cust_id in range(customers)],
        activity=[
            spell(cust_id, cust_id, "03-01", "03-09") for cust_id in range(customers)
        ],
    )
    assert (
        collect_rows(segments.customer_segments(spark, extract), "segment")
        == [(0,)] * customers
    )
