"""The corpus preparation, stage by stage, and the parts of it that a small table cannot reach."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from litlake.llm import decontamination, licences, quality, secret_scan
from litlake.sources.catalog import read_source
from tests.llm.test_corpus import by_id, prose


def test_each_stage_takes_all_rows_of_the_one_before(spark, sf0001, tmp_path):
    docs = source = read_source(spark, sf0001, "documents")
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, sf0001)
        if name == "token shards":
            held = {d.doc_id for r in result.collect() for d in r.documents}
            assert held == ids(docs)
            break
        assert result.columns == source.columns
        result.write.parquet(str(tmp_path / str(place)))
        kept = spark.read.parquet(str(tmp_path / str(place)))
        assert 0 < len(ids(kept)) and ids(kept) <= ids(docs)
        if name == "quality rules":
            assert ids(kept) == {i for i, r in by_id(quality.judge_quality(docs)).items() if r["kept"]}
        if name == "benchmark decontamination":
            found = decontamination.find_leaks(kept, read_source(spark, sf0001, "benchmark"))
            assert found.where("contaminated").count() == 0
        docs = kept


def test_clean_prose_of_any_script_is_kept(spark):
    # Sentences made up for the test.
    russian = "Вчера вечером мы долго гуляли по старому городу и говорили о новой книге которую написал наш сосед номер"
    polish = "Wczoraj wieczorem długo spacerowaliśmy po starym mieście i rozmawialiśmy o nowej książce którą napisał nasz sąsiad numer"
    chinese = "昨天晚上我们在老城里散步了很久并且谈到了邻居写的那本关于河流和山脉的新书大家都觉得非常有意思"
    numbered = lambda text, n: "\n".join(f"{text} {chr(0x430 + i)}{i}" for i in range(n))
    texts = {"ru": numbered(russian, 12), "pl": numbered(polish, 12), "none": " ".join(f"qx{i}z" for i in range(200))}
    texts["zh"] = "。 ".join(chinese[i:] + chinese[:i] for i in range(15))
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = by_id(quality.judge_quality(rows, max_repeat_percent=100))
    assert {i: r["kept"] for i, r in found.items()} == {"ru": True, "pl": True, "zh": True, "none": False}


@pytest.mark.parametrize("at_once", [1, 2])
def test_findings_stored_between_benchmark_blocks(spark, monkeypatch, at_once):
    docs = spark.createDataFrame([(i, prose(i, 60)) for i in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(f"q{i}", " ".join(prose(i, 60).split()[20:40])) for i in range(0, 30, 2)], "item_id string, text string")
    whole = sorted(decontamination.find_leaks(docs, items).collect())
    monkeypatch.setattr(decontamination, "BLOCKS_AT_ONCE", at_once)
    assert sorted(decontamination.find_leaks(docs, items, block_bytes=300).collect()) == whole
    assert sum(r["n_hit"] >= 20 for r in whole) == 15


GNU = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by " \
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
NOTICES = {
    "GPL-2.0": [GNU.format("program", "General", 2), "License: GPLv2"],
    "GPL-3.0": [GNU.format("program", "General", 3), "under the GNU General Public License v3.0"],
    "LGPL-2.1": [GNU.format("library", "Lesser General", "2.1")],
    "MIT": ["License: MIT", "SPDX-License-Identifier: MIT", "It has the MIT license."],
    "Apache-2.0": ["Apache 2.0 license", "License: Apache-2.0", "Apache License, Version 2.0"],
    "Zlib": ["zlib license", dict(licences.TEXTS)["Zlib"]],
    "Unlicense": [dict(licences.TEXTS)["Unlicense"]],
    "EPL-2.0": [dict(licences.TEXTS)["EPL-2.0"], "Eclipse Public License 2.0"],
}


def test_common_notices_name_their_licence_and_version(spark):
    rows = [(f"{name}/{i}", f"{prose(1, 30)}. {text} {prose(2, 30)}") for name, texts in NOTICES.items() for i, text in enumerate(texts)]
    rows += [(f"{name}/whole", text) for name, text in licences.TEXTS]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r["doc_id"], [x["licence"] for x in r["licences"]]) for r in found] == [(i, [i.split("/")[0]]) for i, _ in rows]


def test_secrets_match_a_plain_search_and_a_ledger_lasts(spark, sf0001, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = {r["doc_id"]: r for r in secret_scan.document_secrets(spark, sf0001, ledger).collect()}
    contents = spark.read.parquet(ledger).count()
    assert {r["doc_id"]: r for r in secret_scan.document_secrets(spark, sf0001, ledger).collect()} == first
    assert spark.read.parquet(ledger).count() == contents
    for row in read_source(spark, sf0001, "documents").collect():
        text, n = row["text"] or "", first[row["doc_id"]]
        assert n["n_hex"] == sum(len(m) >= 32 for m in re.findall("[0-9a-f]+", text))
        assert n["n_access"] == sum(len(m) >= 16 for m in re.findall("AKIA[A-Z0-9]+", text))
