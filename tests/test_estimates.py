"""Sketch-based estimates checked against exact counts computed by DuckDB."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict

import pytest

from litlake.plans import estimates
from tests.conftest import data_dir, duck

SIZES = ["sf0.01", "odd"]

_WITH_STATE = """SELECT a.*, d.sigla_uf FROM alunos a
    LEFT JOIN diretorio_municipio d ON a.id_municipio IS NOT DISTINCT FROM d.id_municipio"""


@pytest.mark.parametrize("size", SIZES)
def test_quantiles_within_rank_error(spark, size):
    source_dir = data_dir(size)
    got = estimates.proficiency_quantiles_approx(spark, source_dir).collect()
    values = defaultdict(list)
    for uf, ano, p in duck(source_dir).execute(
        f"SELECT sigla_uf, ano, proficiencia FROM ({_WITH_STATE}) "
        "WHERE sigla_uf IS NOT NULL AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)"
    ).fetchall():
        values[(uf, ano)].append(p)
    assert {(r.sigla_uf, r.ano) for r in got} == set(values)
    for r in got:
        group = sorted(values[(r.sigla_uf, r.ano)])
        n = len(group)
        assert r.n == n
        slack = max(0.01 * n, 1)
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert abs(bisect_right(group, est) - q * n) <= slack, (r, q)


@pytest.mark.parametrize("size", SIZES)
def test_distinct_students_within_bound(spark, size):
    source_dir = data_dir(size)
    got = {(r.sigla_uf, r.ano): (r.rows, r.approx_students) for r in estimates.distinct_students_approx(spark, source_dir).collect()}
    exact = {
        (uf, ano): (rows, students)
        for uf, ano, rows, students in duck(source_dir).execute(
            f"SELECT sigla_uf, ano, count(*), count(DISTINCT id_aluno) FROM ({_WITH_STATE}) "
            "WHERE sigla_uf IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    assert set(got) == set(exact)
    for key, (rows, students) in exact.items():
        assert got[key][0] == rows
        bound = 2 if students < 40 else 0.05 * students
        assert abs(got[key][1] - students) <= bound, (key, got[key], students)


@pytest.mark.parametrize("size", SIZES)
def test_sample_sizes_within_bounds_and_repeatable(spark, size):
    source_dir = data_dir(size)
    sample = estimates.stratified_student_sample(spark, source_dir)
    kept = defaultdict(int)
    rows = sample.collect()
    for r in rows:
        kept[(r.sigla_uf, r.ano)] += 1
    assert len(rows) == len(set(tuple(r) for r in rows))
    for uf, ano, n in duck(source_dir).execute(f"SELECT sigla_uf, ano, count(*) FROM ({_WITH_STATE}) GROUP BY ALL").fetchall():
        k = kept.get((uf, ano), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (uf, ano, k, n)
    again = estimates.stratified_student_sample(spark, source_dir).repartition(3).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)
