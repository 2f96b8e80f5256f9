"""Sources read by catalog name or by format, and student deliveries into a lasting lake."""

from __future__ import annotations

import pytest

from litlake.operators.quality import DuplicateKeyError
from litlake.plans import delivery
from litlake.sources.addresses import SourceAddress, column_facts, ingest_addressed
from litlake.sources.lake import Lake
from litlake.sources.tables import current, read_table
from tests.conftest import assert_same_rows, normalized

# Made-up rows: a null, an empty text, blanks at the ends, both Unicode forms, quotes and line breaks.
ROWS = [(1, "a ", 0.1), (1, "a ", 0.1), (None, None, None), (2, "", -0.0), (3, "P\u00fablica", 1e300), (3, "Pu\u0301blica", 1.0), (4, 'x;"y"\nz', 2.5)]
KIND = "ano bigint, rede string, taxa double"


@pytest.mark.parametrize("format", ["csv", "json", "parquet", "orc"])
def test_copies_of_files_equal_their_sources(spark, tmp_path, format):
    options = {"csv": {
        "header": "true", "sep": ";", "nullValue": "\\N", "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }, "json": {"ignoreNullFields": "false"}}.get(format, {})
    rows = spark.createDataFrame(ROWS, KIND)
    rows.write.format(format).options(**options).save(str(tmp_path / "source"))
    address = SourceAddress("s", "files/s", path=str(tmp_path / "source"), format=format, options=options, schema=KIND)
    copies = ingest_addressed(spark, [address], Lake.under(str(tmp_path / "lake")))
    copy = read_table(spark, copies["s"])
    assert copy.dtypes == rows.dtypes and normalized(copy.collect()) == normalized(rows.collect())
    facts = {r["column_name"]: tuple(r)[2:] for r in column_facts(spark, copies).collect()}
    assert facts == {"ano": ("bigint", 7, 6, 4), "rede": ("string", 7, 6, 5), "taxa": ("double", 7, 6, 5)}


def test_catalog_tables_of_one_short_name_stay_apart(spark, tmp_path):
    sources = []
    for number, database in enumerate(("first_place", "second_place")):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
        spark.range(number + 1).write.saveAsTable(f"{database}.towns")
        sources.append(SourceAddress(database, f"{database}/towns", table=f"{database}.towns"))
    copies = ingest_addressed(spark, sources, Lake.under(str(tmp_path / "lake")))
    assert [read_table(spark, copies[s.name]).count() for s in sources] == [1, 2]
    with pytest.raises(ValueError, match="several sources"):
        ingest_addressed(spark, [sources[0], SourceAddress("other", sources[0].place, table="second_place.towns")], Lake.under(str(tmp_path)))
    with pytest.raises(ValueError, match="either"):
        SourceAddress("none", "none")


def test_a_delivery_runs_again_and_refuses_repeated_students(spark, sf0001, tmp_path):
    source = tmp_path / "source"
    sent = spark.read.parquet(f"{sf0001}/alunos_remessas.parquet")
    sent.write.parquet(str(source / "alunos_remessas.parquet"))
    (source / "diretorio_municipio.parquet").symlink_to(f"{sf0001}/diretorio_municipio.parquet")
    lake = Lake.under(str(tmp_path / "lake"))
    for _ in range(2):
        assert_same_rows(delivery.student_delivery_end_to_end(spark, str(source), lake), delivery.STUDENT_DELIVERY_SQL, sf0001)
        assert read_table(spark, lake.clean("alunos")).count() == sent.count()
    tables = (lake.clean("alunos"), lake.analytic(delivery.MUNICIPAL_LITERACY))
    before = [current(spark, uri) for uri in tables]
    sent.limit(3).write.mode("append").parquet(str(source / "alunos_remessas.parquet"))
    with pytest.raises(DuplicateKeyError) as refused:
        delivery.student_delivery_end_to_end(spark, str(source), lake)
    assert refused.value.surplus == 3 and [current(spark, uri) for uri in tables] == before
    found = read_table(spark, lake.findings).where("finding = 'surplus_keys'").first()
    assert found["value"] == 3
