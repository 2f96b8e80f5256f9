"""Analyses of places and schools on small rows that are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from litlake.plans import dashboards, inequality, territory
from litlake.plans.neighbours import great_circle_km, neighbour_means

STUDENTS = "ano long, id_municipio string, id_escola string, rede string, proficiencia double, peso_aluno double"


def test_neighbours_near_cube_edges_poles_and_the_date_line(spark):
    points = [(f"{lon},{lat}", 2024, lon, lat, lon + lat) for lat in (-89.9, -0.45, 0.0, 0.44, 89.6, 90.0) for lon in (-180.0, -179.5, -60.0, -59.2, 0.0, 0.89, 179.7)]
    points += [("0.0,0.0", 2025, 0.0, 0.0, 1.0)]
    frame = spark.createDataFrame(points, "name string, ano long, lon double, lat double, rate double")
    found = {(r["ano"], r["name"]): (r["neighbours"], r["neighbour_mean"]) for r in neighbour_means(frame, "ano", "name", "rate", 100.0).collect()}

    def near(a, b):
        chord = math.sin(math.radians(a[3] - b[3]) / 2) ** 2
        chord += math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(chord, 1))) <= 100

    for a in points:
        rates = [b[4] for b in points if a[1] == b[1] and a[0] != b[0] and near(a, b)]
        if not rates:
            assert (a[1], a[0]) not in found
            continue
        count, mean = found[a[1], a[0]]
        assert count == len(rates) and mean == pytest.approx(sum(rates) / len(rates))


def test_neighbours_where_points_crowd(spark):
    """Many points in reach of each other, some at one place, repeated, without a name or without a value."""
    spread = [(f"s{i}", 2024, -47.0 + (i * 37 % 101) / 40, -15.0 + (i * 53 % 97) / 40, i * 0.25) for i in range(300)]
    shared = [(f"c{i}", 2024, -46.0, -14.0, i * 0.5) for i in range(150)]
    odd = [*spread[:2], shared[0], (None, 2024, -46.0, -14.0, 1.0), ("unrated", 2024, -46.0, -14.0, None), ("alone", 2024, 10.0, 50.0, 1.0), ("a", None, -46.0, -14.0, 1.0)]
    frame = spark.createDataFrame(spread + shared + odd, "name string, ano long, lon double, lat double, rate double")
    means = neighbour_means(frame, "ano", "name", "rate", 100.0)
    found = {(r["ano"], r["name"]): (r["neighbours"], r["neighbour_mean"]) for r in means.collect()}

    a, b = frame.alias("a"), frame.alias("b")
    close = great_circle_km(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat")) <= 100.0
    pairs = a.join(b, (F.col("a.ano") == F.col("b.ano")) & (F.col("a.name") != F.col("b.name")) & close)
    expected = pairs.groupBy("a.ano", "a.name").agg(F.count("*"), F.avg("b.rate")).collect()
    assert found == {(ano, name): (count, pytest.approx(mean)) for ano, name, count, mean in expected}
    assert len(found) == 451


def _rows_met(frame) -> int:
    """The most rows that a join or an opened array gave when the frame was last collected."""
    most, plans = 0, [frame._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        elif name.endswith("Join") or name == "Generate":
            most = max(most, plan.metrics().apply("numOutputRows").value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return most


def test_neighbours_at_one_place_are_summed_up_not_paired(spark):
    count = 1500
    rows = spark.range(count).select(F.lit(2024).alias("ano"), F.format_string("%06d", "id").alias("name"), F.lit(1.0).alias("lon"), F.lit(2.0).alias("lat"), F.lit(3.0).alias("rate"))
    means = neighbour_means(rows, "ano", "name", "rate", 100.0)
    assert {(r["neighbours"], r["neighbour_mean"]) for r in means.collect()} == {(count - 1, 3.0)}
    assert 0 < _rows_met(means) < count * count / 10


def test_distance_is_that_of_the_sphere(spark):
    quarter = spark.range(1).select(great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(90.0), F.lit(0.0)).alias("km")).first()["km"]
    assert quarter == pytest.approx(6371 * math.pi / 2)


@pytest.fixture(scope="module")
def directory(spark):
    rows = [("m1", "SP", "Sudeste"), ("m2", "SP", "Sudeste"), ("m3", "RJ", "Sudeste"), ("m4", None, None), ("m5", "MG", None)]
    return spark.createDataFrame(rows, "id_municipio string, sigla_uf string, nome_regiao string")


def test_variance_shares_at_their_limits(spark, directory):
    rows = [
        # Only municipalities differ; only schools differ; only students differ; all scores are equal.
        *[(2023, m, m, "2", score, w) for m, score in (("m1", 700.1), ("m2", 800.3)) for w in (1.5, 2.5)],
        *[(2024, "m1", school, "2", score, 1.0) for school, score in (("a", 700.1), ("b", 800.3)) for _ in range(3)],
        *[(2025, "m1", "a", "2", score, 1.0) for score in (700.1, 800.3)],
        *[(2023, "m3", school, "2", 700.1, 0.3) for school in "abc"],
        (2023, "m4", "x", "2", 1.0, 1.0), (2023, "m1", "m1", "2", None, 1.0),
    ]
    found = {(r["sigla_uf"], r["ano"]): r for r in inequality.variance_shares(spark.createDataFrame(rows, STUDENTS), directory).collect()}
    shares = {key: tuple(r)[4:] for key, r in found.items()}
    assert shares == {
        ("SP", 2023): (pytest.approx(1), 0, 0), ("SP", 2024): (0, pytest.approx(1), 0),
        ("SP", 2025): (0, 0, pytest.approx(1)), ("RJ", 2023): (None, None, None),
    }
    assert found["RJ", 2023]["variance"] == 0 and found["SP", 2025]["variance"] == pytest.approx(50.1**2)


def test_sampling_error_of_one_school_and_of_equal_results(spark, directory):
    rows = [
        (2023, "m1", "a", "2", 750.0, 0.1), (2023, "m2", "b", "2", 760.0, 0.7), (2024, "m1", "a", "2", 743.0, 1.0), (2024, "m2", "b", "2", 742.9, 3.0),
        (2023, "m3", "c", "2", 700.0, 1.0), (2025, "m1", "a", "2", 750.0, 1.0),
    ]
    found = {(r["sigla_uf"], r["ano"]): tuple(r)[2:] for r in inequality.rate_sampling_error(spark.createDataFrame(rows, STUDENTS), directory).collect()}
    # Two schools, weights 1 and 3: each deviates by 100 x 1/4 x 3/4 from the state's rate of 25.
    error = math.sqrt(2 * 2 * 18.75**2)
    assert found["SP", 2023] == (2, pytest.approx(100), 0, None, None)
    assert found["SP", 2024] == (2, pytest.approx(25), pytest.approx(error), pytest.approx(-75), pytest.approx(error))
    assert found["SP", 2025] == (1, 100, None, 75, None) and found["RJ", 2023] == (1, 0, None, None, None)


def test_every_level_of_the_summary_adds_up(spark, directory):
    rows = [(2024, m, "s", network, score, 1.0) for m in ("m1", "m2", "m3", "m4", "m5", "lost") for network, score in (("2", 750.0), ("3", None), ("3", 1.0))]
    summary = dashboards.literacy_summary(spark.createDataFrame(rows, STUDENTS), directory).cache()
    totals = summary.groupBy("level", "rede").agg(F.sum("students").alias("n")).collect()
    assert {(r["level"], r["rede"]): r["n"] for r in totals} == {
        (level, network): n for level in dashboards.LEVELS for network, n in (("all", 18), ("2", 6), ("3", 12))
    }
    # A missing region is a place of its own, beside the subtotal of the country.
    regions = summary.where("level = 'region' AND rede = 'all'").collect()
    assert {r["nome_regiao"]: r["students"] for r in regions} == {"Sudeste": 9, None: 9}


def test_a_repeated_network_code_fails_even_a_count(spark, sf0001, tmp_path):
    results = spark.read.parquet(f"{sf0001}/municipio.parquet")
    results.union(results.where("rede = '6'").limit(1)).write.parquet(str(tmp_path / "municipio.parquet"))
    with pytest.raises(Exception, match="network code repeats"):
        territory.network_rate_pivot(spark, str(tmp_path)).count()
