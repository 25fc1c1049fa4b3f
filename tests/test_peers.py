"""Nearest facilities against a comparison of all with all."""

from __future__ import annotations

import os

import numpy as np
import pytest

from staffwise.operators import peers
from staffwise.plans import snapshot

from conftest import data_root


def check_peers(facilities, got):
    """Every facility has its nearest others, but for which of equally distant ones it has."""
    facilities, got = facilities.toPandas(), got.toPandas().sort_values(["PROVNUM", "peer_rank"])
    means = facilities[peers.LIKENESS].to_numpy(float)
    deviation = np.where(np.ptp(means, axis=0) > 0, means.std(axis=0), np.inf)
    place = dict(zip(facilities.PROVNUM, means / deviation))
    hprd = dict(zip(facilities.PROVNUM, facilities.hprd))
    each = min(10, len(facilities) - 1)
    assert len(got) == each * len(facilities) and not got.duplicated(["PROVNUM", "peer"]).any()
    every = np.array(list(place.values()))
    for number, rows in got.groupby("PROVNUM"):
        distances = np.sort(np.sqrt(((every - place[number]) ** 2).sum(axis=1)))[1 : each + 1]
        assert rows.peer_rank.tolist() == list(range(1, each + 1)) and number not in set(rows.peer)
        assert np.allclose(rows.distance, distances, atol=1e-9)
        assert np.allclose(rows.distance, [np.linalg.norm(place[p] - place[number]) for p in rows.peer], atol=1e-9)
        assert rows.peer_hprd.tolist() == [hprd[p] for p in rows.peer] and set(rows.hprd) == {hprd[number]}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_peers_are_the_nearest_facilities(spark, folder):
    path = os.path.join(data_root(), folder)
    check_peers(peers.facility_means(snapshot.curated(spark, path)), snapshot.compare_facility_with_peers(spark, path))


def test_peers_among_copies_clusters_and_outliers(spark):
    rng = np.random.default_rng(6)
    places = [*rng.normal(0, 1, (300, 3)), *rng.normal(5, 0.001, (200, 3)), *[[2.0, 2.0, 2.0]] * 150, *[[3.0, 3.0, 3.0]] * 4, [1e6, 0.0, 0.0]]
    rows = [(f"{i:04}", *map(float, place), float(i)) for i, place in enumerate(places)]
    schema = "PROVNUM string, certified_beds double, avg_residents_per_day double, TOTAL_HPRD_ADJ double, hprd double"
    table = spark.createDataFrame(rows, schema)
    for facilities in (table, table.where("PROVNUM < '0007'"), table.where("PROVNUM BETWEEN '0500' AND '0520'")):
        check_peers(facilities, peers.compare_with_peers(facilities))
    for few in (0, 1):
        assert peers.compare_with_peers(table.limit(few)).count() == 0


def test_means_take_finite_values_of_known_providers(spark):
    rows = [("1", " 10 ", "5", 1.0, 2.0), ("1", "inf", "7", 3.0, None), ("2", "x", "5", 1.0, 2.0), (None, "1", "1", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "PROVNUM string, certified_beds string, avg_residents_per_day string, TOTAL_HPRD_ADJ double, TOTAL_HPRD double")
    assert [tuple(r) for r in peers.facility_means(table).collect()] == [("1", 10.0, 6.0, 2.0, 2.0)]


def test_a_search_stays_near_its_facility(spark):
    rng = np.random.default_rng(7)
    rows = [(f"{i:04}", 0.0, *map(float, place)) for i, place in enumerate(rng.uniform(0, 1, (3000, 3)))]
    points = spark.createDataFrame(rows, "PROVNUM string, hprd double, x double, y double, z double")
    assert peers._candidates(points, 1.0, 11).count() < 100 * len(rows)
