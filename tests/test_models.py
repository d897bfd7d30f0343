"""Tests that each model satisfies its defining conditions and that saved models reproduce the results."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.builders import table
from tests.compare import assert_same_rows, published
from tripmesh.models import distribution, network, rhythm
from tripmesh.models.iteration import ConvergenceError
from tripmesh.queries import models, sql

CELLS_SCHEMA = "flow string, centroidid_o bigint, centroidid_d bigint, bucket_utc timestamp_ntz, trips bigint"
CENTROIDS_SCHEMA = "centroidid bigint, centroid_x double, centroid_y double"
OD_PAIR_COLUMNS = ["flow", "centroidid_o", "centroidid_d"]
MONDAY = datetime(2022, 10, 24, 16)


@pytest.fixture(scope="module")
def trips(larger_duck):
    trips_pdf = larger_duck.sql(sql.build_statement("trip_rows")).df()
    return trips_pdf.assign(
        recent=trips_pdf.local_date >= np.unique(trips_pdf.local_date)[-7],
        local_hour=trips_pdf.local_time.dt.hour,
    )


@pytest.fixture(scope="module")
def analysis_matrix(larger_duck):
    """Return the zone IDs and a dense matrix of interzonal trip counts."""
    cells_pdf = (
        larger_duck.sql(sql.build_statement("od_matrix_analysis_zones"))
        .df()
        .query("centroidid_o != centroidid_d")
    )
    zone_ids = np.union1d(cells_pdf.centroidid_o, cells_pdf.centroidid_d)
    counts = np.zeros((len(zone_ids), len(zone_ids)))
    np.add.at(
        counts,
        (
            zone_ids.searchsorted(cells_pdf.centroidid_o),
            zone_ids.searchsorted(cells_pdf.centroidid_d),
        ),
        cells_pdf.trips,
    )
    return zone_ids, counts


@pytest.fixture
def saved(spark, monkeypatch, tmp_path):
    """Redirect model output to ``tmp_path`` and return a function that loads a saved model by name."""
    monkeypatch.setattr(models, "work_folder", lambda spark, name: str(tmp_path / name))
    return lambda name: published(spark, tmp_path / name).toArrow().to_pandas()


def pair_cells(spark, counts, day=0):
    return table(
        spark,
        [("int_int", *pair, MONDAY + timedelta(day), n) for pair, n in counts.items()],
        CELLS_SCHEMA,
    )


def test_balanced_matrix_matches_recent_marginals(spark, larger_dir, trips):
    result = models.balance_od_matrix(spark, larger_dir).toArrow().to_pandas()
    base_counts = trips[~trips.recent].groupby(OD_PAIR_COLUMNS).size()
    assert list(result.base_trips) == [
        base_counts.get(pair, 0)
        for pair in result[OD_PAIR_COLUMNS].itertuples(index=False, name=None)
    ]
    for zone_col in OD_PAIR_COLUMNS[1:]:
        marginals = result.groupby(["flow", zone_col]).balanced_trips.sum().to_dict()
        assert marginals == pytest.approx(
            trips[trips.recent].groupby(["flow", zone_col]).size().to_dict(), rel=1e-9
        )
    for _, group in result.assign(
        factor=result.balanced_trips / (result.base_trips + 0.1)
    ).groupby("flow"):
        assert (
            np.linalg.matrix_rank(
                group.pivot(
                    index=OD_PAIR_COLUMNS[1],
                    columns=OD_PAIR_COLUMNS[2],
                    values="factor",
                ),
                rtol=1e-10,
            )
            == 1
        )


def test_gravity_fit_solves_likelihood_equations(spark, larger_dir, trips, saved):
    result = models.gravity_model(spark, larger_dir).toArrow().to_pandas()
    interzonal_trips = trips.query("flow == 'int_int' and centroidid_o != centroidid_d")
    origins = set(interzonal_trips.centroidid_o)
    destinations = set(interzonal_trips.centroidid_d)
    assert len(result) == len(origins) * len(destinations) - len(origins & destinations)
    assert result.trips.sum() == len(interzonal_trips)
    log_marginals = [
        np.log(result.groupby(zone_col).trips.transform("sum"))
        for zone_col in OD_PAIR_COLUMNS[1:]
    ]
    design_matrix = np.column_stack(
        [np.ones(len(result)), *log_marginals, result.distance_km]
    )
    assert design_matrix.T @ result.fitted_trips == pytest.approx(
        design_matrix.T @ result.trips, rel=1e-10
    )
    coefficients, residual, *_ = np.linalg.lstsq(
        design_matrix, np.log(result.fitted_trips)
    )
    assert (
        residual < 1e-15
        and list(result.decay.unique()) == pytest.approx([coefficients[3]])
        and coefficients[3] < 0
    )
    assert dict(saved("gravity_coefficients").values) == pytest.approx(
        dict(zip(distribution.GRAVITY_TERMS, coefficients))
    )


@pytest.mark.parametrize(
    "counts",
    [{(1, 2): 5, (2, 1): 3}, {(1, 2): 4, (3, 4): 2, (5, 6): 1}],
    ids=["dependent terms", "decay runs off to infinity"],
)
def test_gravity_fit_is_null_without_unique_finite_solution(spark, counts):
    centroids_df = table(
        spark,
        [(zone, (zone - 1) // 2 * 0.3, zone % 2 * 0.01) for zone in range(1, 7)],
        CENTROIDS_SCHEMA,
    )
    fitted_df = distribution.fit_gravity_model(
        pair_cells(spark, counts), centroids_df
    ).result
    assert_same_rows(
        fitted_df.select("fitted_trips", "decay").distinct(), [(None, None)]
    )


def test_destination_model_outperforms_marginal_shares(
    spark, larger_dir, larger_duck, trips, saved
):
    result = models.destination_zone_model(spark, larger_dir).toArrow().to_pandas()
    assert (
        result.train_trips.sum() == sum(~trips.recent) and result.probability.min() > 0
    )
    assert np.allclose(result.groupby(OD_PAIR_COLUMNS[:2]).probability.sum(), 1)
    marginal_shares = result.groupby(OD_PAIR_COLUMNS[::2]).train_trips.transform(
        "sum"
    ) / result.groupby("flow").train_trips.transform("sum")
    assert result.test_trips @ -np.log(result.probability) < 0.99 * (
        result.test_trips @ -np.log(marginal_shares)
    )

    od_pdf = larger_duck.sql(sql.build_statement("od_table")).df()
    unzoned_counts = (
        od_pdf[od_pdf.centroidid_d.isna()].groupby(OD_PAIR_COLUMNS[:2]).size()
    )
    imputed_counts = result.groupby(OD_PAIR_COLUMNS[:2]).imputed_trips.sum()
    assert np.allclose(
        imputed_counts, unzoned_counts.reindex(imputed_counts.index, fill_value=0)
    )
    assert dict(
        saved("destination_model").set_index(OD_PAIR_COLUMNS).probability
    ) == dict(result.set_index(OD_PAIR_COLUMNS).probability)


def test_forecast_outperforms_baseline(spark, larger_dir, trips, saved):
    result = models.zone_demand_forecast(spark, larger_dir).toArrow().to_pandas()
    train_trips = trips.query("flow != 'ext_int' and not recent")
    baselines = train_trips.groupby("centroidid_o").size() / (
        24 * train_trips.local_date.nunique()
    )
    assert len(result) == len(baselines) * 7 * 24 and np.allclose(
        result.baseline, result.centroidid.map(baselines)
    )
    assert result.forecast.min() >= 0
    assert np.mean((result.forecast - result.trips) ** 2) < 0.8 * np.mean(
        (result.baseline - result.trips) ** 2
    )
    result["day_type"] = [
        "weekend" if day.weekday() > 4 else "weekday" for day in result.local_date
    ]
    assert len(result.merge(saved("departure_model"))) == len(result)


def test_holdout_counts_do_not_leak_into_forecast(spark):
    def run_forecast(holdout_trips):
        rows = [
            (
                "int_int",
                1,
                1,
                MONDAY + timedelta(day),
                5 + day if day < 3 else holdout_trips,
            )
            for day in range(10)
        ]
        return rhythm.forecast_departures(table(spark, rows, CELLS_SCHEMA)).result.drop(
            "trips"
        )

    assert_same_rows(run_forecast(1), run_forecast(1_000))


def test_assigns_each_zone_to_nearest_cluster_centre(spark, larger_dir, trips, saved):
    result = (
        models.zone_profile_clusters(spark, larger_dir)
        .toArrow()
        .to_pandas()
        .set_index("centroidid")
        .sort_index()
    )
    weekday_trips = trips[(trips.flow != "ext_int") & (trips.local_time.dt.weekday < 5)]
    profiles = (
        weekday_trips.groupby("centroidid_o")
        .local_hour.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    centres = profiles.groupby(result.cluster_id).mean()
    assert len(centres) == 3 and all(
        group.index.min() == cluster_id
        for cluster_id, group in result.groupby("cluster_id")
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centres.to_numpy(), axis=2
    )
    assert np.allclose(result.distance, distances.min(axis=1))
    assert list(centres.index[distances.argmin(axis=1)]) == list(result.cluster_id)
    saved_centres = saved("cluster_centres").pivot(
        index="cluster_id", columns="local_hour", values="share"
    )
    assert np.allclose(saved_centres[centres.columns], centres)


def test_pagerank_matches_stationary_distribution(spark, larger_dir, analysis_matrix):
    zone_ids, counts = analysis_matrix
    outflow = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0, counts / outflow.clip(1), 1 / len(zone_ids)
    )
    scores = np.linalg.solve(
        np.eye(len(zone_ids)) - 0.85 * transition_matrix.T,
        np.full(len(zone_ids), 0.15 / len(zone_ids)),
    )
    marginals = (counts.sum(axis=axis).astype(int).tolist() for axis in (1, 0))
    assert_same_rows(
        models.zone_flow_rank(spark, larger_dir),
        zip(zone_ids.tolist(), *marginals, scores),
    )


def test_no_move_or_merge_improves_modularity(
    spark, larger_dir, larger_duck, analysis_matrix
):
    result = (
        models.travel_communities(spark, larger_dir)
        .toArrow()
        .to_pandas()
        .sort_values("centroidid")
    )
    zone_ids, counts = analysis_matrix
    edge_weights = (counts + counts.T) / (2 * counts.sum())
    modularity_matrix = edge_weights - np.outer(
        edge_weights.sum(axis=0), edge_weights.sum(axis=0)
    )
    membership = (
        result.community.to_numpy()[:, None] == result.community.unique()
    ).astype(float)
    community_matrix = membership.T @ modularity_matrix @ membership
    assert list(result.modularity.unique()) == pytest.approx(
        [np.trace(community_matrix)]
    )
    assert (
        result.groupby("community").centroidid.transform("min") == result.community
    ).all()

    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (
        2 * (affinity.max(axis=1).clip(0) - (affinity * membership).sum(axis=1)).max()
        < 1e-6
    )
    assert 2 * (community_matrix - np.diag(np.diag(community_matrix))).max() < 1e-6
    zones_pdf = (
        larger_duck.sql(sql.build_statement("zone_geometry_summary"))
        .df()
        .query("layer == 'analysis'")
    )
    centroid_x = zones_pdf.set_index("centroidid").centroid_x[zone_ids].to_numpy()
    is_west = centroid_x <= np.median(centroid_x)
    assert (
        np.trace(community_matrix)
        >= modularity_matrix[is_west[:, None] == is_west].sum()
    )


def test_disconnected_triangles_form_separate_communities(spark):
    counts = {
        (3 * triangle + vertex, 3 * triangle + (vertex + 1) % 3): 1
        for triangle in range(64)
        for vertex in range(3)
    }
    communities_df = network.detect_communities(
        pair_cells(spark, counts),
        table(spark, [(zone, zone, 0) for zone in range(192)], CENTROIDS_SCHEMA),
    )
    assert_same_rows(
        communities_df, [(zone, 2, zone - zone % 3, 63 / 64) for zone in range(192)]
    )


def test_solvers_raise_convergence_error_after_max_passes(spark):
    cells_df = pair_cells(spark, {(1, 2): 9, (2, 1): 7, (2, 3): 1}).union(
        pair_cells(spark, {(1, 1): 500, (2, 2): 1}, day=1)
    )
    for solve in (
        lambda: network.compute_pagerank(cells_df, max_passes=1),
        lambda: network.detect_communities(
            cells_df, table(spark, [], CENTROIDS_SCHEMA), max_passes=1
        ),
        lambda: rhythm.cluster_departure_profiles(cells_df, max_passes=1),
        lambda: distribution.balance_matrix(
            cells_df, recent_days=1, floor=0.0, max_passes=2
        ),
    ):
        with pytest.raises(ConvergenceError):
            solve()


def test_balances_od_pair_missing_from_base_matrix(spark):
    cells_df = pair_cells(spark, {(1, 1): 3, (9, 9): 4}).union(
        pair_cells(spark, {(1, 1): 5, (1, 2): 2}, day=1)
    )
    expected = [("int_int", 1, 1, 3, 5.0), ("int_int", 1, 2, 0, 2.0)]
    assert_same_rows(distribution.balance_matrix(cells_df, recent_days=1), expected)


def test_pagerank_handles_dangling_node(spark):
    ranks_df = network.compute_pagerank(pair_cells(spark, {(1, 2): 4, (3, 3): 9}))
    assert_same_rows(ranks_df, [(1, 4, 0, 1 / 2.85), (2, 0, 4, 1.85 / 2.85)])


def test_identical_profiles_collapse_into_one_cluster(spark):
    clusters_df = rhythm.cluster_departure_profiles(
        pair_cells(spark, {(5, 1): 1, (6, 1): 70, (7, 7): 3})
    ).result
    assert_same_rows(clusters_df, [(5, 1, 5, 0.0), (6, 70, 5, 0.0), (7, 3, 5, 0.0)])


def test_models_return_empty_results_for_empty_input(spark):
    cells_df = pair_cells(spark, {})
    centroids_df = table(spark, [], CENTROIDS_SCHEMA)
    fits = [
        distribution.fit_gravity_model(cells_df, centroids_df),
        rhythm.forecast_departures(cells_df),
        rhythm.cluster_departure_profiles(cells_df),
    ]
    other_results = [
        distribution.balance_matrix(cells_df),
        network.compute_pagerank(cells_df),
        network.detect_communities(cells_df, centroids_df),
    ]
    assert all(df.isEmpty() for df in [*(fit.result for fit in fits), *other_results])


def test_communities_follow_trips_rather_than_spatial_proximity(spark):
    counts = {
        (1, 3): 5,
        (3, 5): 5,
        (5, 1): 5,
        (2, 4): 5,
        (4, 6): 5,
        (6, 2): 5,
        (7, 7): 99,
    }
    centroids_df = table(
        spark, [(zone, zone, 0) for zone in range(1, 8)], CENTROIDS_SCHEMA
    )
    communities_df = network.detect_communities(pair_cells(spark, counts), centroids_df)
    assert_same_rows(
        communities_df, [(zone, 10, 2 - zone % 2, 0.5) for zone in range(1, 7)]
    )


def test_destination_model_handles_missing_zones_and_timestamps(spark):
    train_time = "2022-03-09 20:00:00"
    test_time = "2022-03-10 20:00:00"
    rows = (
        [(1, 5, train_time)] * 9
        + [(2, 6, train_time)] * 9
        + [(1, 6, test_time), (3, 5, test_time), (1, 5, "soon")]
    )
    rows += [(1, None, None), (1, None, test_time), (None, 5, train_time)]
    od_df = table(
        spark, rows, "centroidid_o bigint, centroidid_d bigint, start_time string"
    )
    fit = distribution.fit_destination_choice(
        od_df.selectExpr("'int_int' AS flow", "*"), test_days=1
    )
    expected = [
        (1, 5, 9, 0, 0.95, 1.9),
        (1, 6, 0, 1, 0.05, 0.1),
        (2, 5, 0, 0, 0.05, 0.0),
        (2, 6, 9, 0, 0.95, 0.0),
    ]
    assert_same_rows(fit.result.drop("flow"), expected)
