"""The corpus operators on small made-up rows, against brute force, round trips and held-out rows.

All texts, secrets and addresses here are invented for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from litlake.llm import decontamination, language, licences, lm_scoring, mixing, near_duplicates
from litlake.llm import quality, secret_scan, token_shards, url_filter
from litlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
VOCABULARY = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "of", "and", *VOCABULARY)) for _ in range(words))


def changed(text: str, every: int) -> str:
    words = text.split()
    words[every // 2::every] = ["changed"] * len(words[every // 2::every])
    return " ".join(words)


TEXTS = {
    1: prose(1, 300), 2: prose(1, 300), 3: changed(prose(1, 300), 120), 4: changed(prose(1, 300), 12),
    5: prose(5, 60), 6: "", 7: None, 8: " \t\n ", 9: "one", 10: "ONE!", 11: prose(11, 30_000),
    12: "été " * 40, 13: prose(13, 80) + "\n" + "same line here\n" * 9, 14: "…—€",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and very long texts, a repeated row, and clashing extra columns."""
    rows = [(i, text, "en" if i % 2 else "fr", ("a", "b", None)[i % 3], "x", None) for i, text in TEXTS.items()]
    rows += [rows[0], (None, "text without an id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def test_quality_counts_and_verdict(docs, empty):
    found = by_id(quality.judge_quality(docs))
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {g for g in grams if grams.count(g) > 1} if len(words) < 1000 else set()
        repeated = {k + j for k, g in enumerate(grams) if g in twice for j in range(5)}
        assert found[i]["n_words"] == len(words)
        assert found[i]["word_chars"] == sum(map(len, words))
        if len(words) < 1000:
            assert found[i]["n_repeat_words"] == len(repeated)
    assert found[13]["n_dup_lines"] == 8
    assert found[1]["kept"] and not found[7]["kept"] and not found[12]["kept"]
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}
    assert quality.judge_quality(empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    found = by_id(near_duplicates.group_near_duplicates(docs))
    assert found[1]["group_id"] == found[2]["group_id"] == found[3]["group_id"] == 1 and found[1]["group_size"] == 4
    assert found[4]["group_id"] == 4 and found[10]["group_id"] == 9
    assert all(found[i]["group_size"] == 1 for i in (5, 6, 7, 8, 11))
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id <= 5").collect()) == [1, 4, 5]
    assert near_duplicates.group_near_duplicates(empty).count() == 0

    texts = {i: changed(prose(i % 12, 80), 20 + i) for i in range(150)}
    sets = {i: {tuple(words_of(t)[k:k + 5]) for k in range(76)} for i, t in texts.items()}
    groups = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    links = [(a, b) for a, b in combinations(texts, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert links and all(groups[a]["group_id"] == groups[b]["group_id"] for a, b in links)


def test_texts_on_the_edge_of_a_large_group(spark):
    """A text that resembles only one member of a large group still joins it."""
    def replaced(words, places, mark):
        return [f"{mark}{i}" if i in places else w for i, w in enumerate(words)]

    base = prose(21, 300).split()
    texts = [replaced(base, {7 * k % 300}, f"copy{k}x") for k in range(60)]
    for k in range(12):
        near = replaced(base, {20 + k, 90 + k, 160 + k, 230 + k}, f"near{k}x")
        texts += [near, replaced(near, {50 + k, 120 + k, 190 + k, 270 + k}, f"edge{k}x")]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in texts]
    similar = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert all(similar(60 + 2 * k, 61 + 2 * k) and not similar(0, 61 + 2 * k) for k in range(12))
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = by_id(near_duplicates.group_near_duplicates(rows))
    assert {row["group_id"] for row in found.values()} == {0}


def test_copies_among_many_texts_of_one_template(spark):
    """Unlike texts that share most of their words hide no copies from each other."""
    template, texts = prose(31, 170), {}
    for k in range(1000):
        texts[k] = f"{template} " + " ".join(f"own{k}x{i}" for i in range(30))
    for k in range(60):
        texts[1000 + k] = f"{template} " + " ".join(f"own{k}x{i}" if i < 10 else f"new{k}x{i}" for i in range(30))
    found = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert [found[1000 + k]["group_id"] for k in range(60)] == list(range(60))
    assert all(found[k]["group_size"] == (2 if k < 60 else 1) for k in range(1000))


def test_copies_with_a_repeated_passage(spark):
    """A passage counts once, however often a copy repeats it."""
    texts = {}
    for k in range(80):
        texts[k] = prose(400 + k, 204)
        texts[100 + k] = f"{texts[k]} " + " ".join([prose(600 + k, 45)] * 10)
    sets = {i: {tuple(words_of(t)[j:j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items()}
    assert all(len(sets[k] & sets[100 + k]) >= 0.8 * len(sets[k] | sets[100 + k]) for k in range(80))
    found = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert [found[100 + k]["group_id"] for k in range(80)] == list(range(80))



def test_links_that_share_only_common_shingles_are_all_found(spark):
    # Made-up sets of shingles: each shingle is in most texts, and every second text is like the one before.
    draw, sets = np.random.default_rng(7), []
    for _ in range(40):
        grams = [int(g) for g in draw.permutation(30)]
        sets += [grams[:20], grams[1:21]]
    texts = spark.createDataFrame([(i, [1]) for i in range(len(sets))], "id long, bands array<long>")
    roots = texts.selectExpr("id", "id AS root")
    grams = spark.createDataFrame(list(enumerate(sets)), "id long, grams array<int>")
    rarest = near_duplicates._shared_rarest(texts, roots, grams, 0.8)
    alike = lambda a, b: len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})
    links = {(a, b) for b in range(len(sets)) for a in range(b) if alike(a, b)}
    pairs = lambda found: {(row["a"], row["b"]) for row in found.collect()}
    assert links - pairs(near_duplicates._later_candidates(rarest, 0.8)), "the centres alone lose links here"
    assert links <= pairs(near_duplicates._last_candidates(rarest, roots, 0.8))


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for row in roots:
        groups.setdefault(row["root"], set()).add(row["id"])
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 160))]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_leaks_match_all_windows(spark, docs, empty, block_bytes):
    long = TEXTS[1].split()
    items = [(1, " ".join(long[40:60])), (2, "zzz " + " ".join(long[100:112])), (3, "One"), (4, None), (5, " ".join(long[50:70]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontamination.find_leaks(docs, benchmark, block_bytes=block_bytes))
    for i, text in TEXTS.items():
        words, hit, named = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(13, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named.add(str(item))
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(named)), i
    assert found[1]["contaminated"] and not found[5]["contaminated"]
    assert 1 not in {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, prose(i, 5 + i % 40), ("a", "a", "a", "b", "c", None)[i % 6]) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, keep=("doc_id", "source")).collect()
    total = sum(r["size"] for r in mixed)
    sources = {r["source"]: r for r in mixed}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(total)
    for source, row in sources.items():
        taken = sum(r["taken"] for r in mixed if r["source"] == source)
        assert row["target"] <= 3 * row["source_size"] + 1e-6 and abs(taken - row["target"]) <= 45
    assert all(r["taken"] <= 3 * r["size"] for r in mixed)
    assert sorted(mixed) == sorted(mixing.mix_sources(table.repartition(7), keep=("doc_id", "source")).collect())
    assert mixing.documents_in_mix(docs).columns == docs.columns
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(empty).count() == 0


def test_shards_hold_every_token_once(spark, docs, empty, tmp_path):
    uri, vocabulary = str(tmp_path / "shards"), token_shards.read_vocabulary()
    path = str(tmp_path / "docs")
    docs.write.parquet(path)
    rows = token_shards.write_token_shards(
        spark.read.parquet(path), uri, vocabulary=vocabulary, sequence_tokens=64, shard_bytes=4096
    ).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    sequences = list(token_shards.read_sequences(uri))
    assert all((a == b).all() for a, b in zip(token_shards.read_sequences(uri, 45), sequences[45:], strict=True))
    encoder = token_shards.PieceEncoder(vocabulary)
    for i in (3, 5, 7, 11, 12, 14):
        parts = sorted((d["token"], r["slot"], d["start"], d["tokens"]) for r in rows for d in r["documents"] if d["doc_id"] == i)
        tokens = np.concatenate([sequences[s][a:a + n] for _, s, a, n in parts]).tolist()
        assert tokens.pop() == encoder.end and encoder.encoding.decode(tokens) == (TEXTS[i] or "")
    assert token_shards.write_token_shards(empty, str(tmp_path / "none"), vocabulary=vocabulary).count() == 0


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(count):
    order = token_shards.permute(np.arange(count), count, key=3)
    assert sorted(order.tolist()) == list(range(count))


def test_scores_match_exact_counts(docs, empty, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 40)  # most words take the join
    rows = lm_scoring.score_texts(docs, docs["doc_id"] > 3).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    seen = [w for i, t in TEXTS.items() if i > 3 for w in tokens(t)]
    counts = {w: seen.count(w) for w in set(seen)}
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"]:
            own = tokens(TEXTS[row["doc_id"]])
            base = sum(np.log10((counts.get(w, 0) + 0.1) / (len(seen) + 0.1 * (len(counts) + 1))) for w in own)
            assert row["base_score"] == pytest.approx(base) and row["n_known"] == sum(w in counts for w in own)
            assert row["score"] <= 0 and row["train_tokens"] == len(seen)
    assert lm_scoring.score_texts(empty, empty["doc_id"] > 3).count() == 0


@pytest.mark.parametrize("page_levels, frequent_words", [(1 << 15, 1 << 19), (1, 1 << 19), (1, 40), (1 << 15, 40)])
def test_scores_count_every_pair(docs, monkeypatch, page_levels, frequent_words):
    """Pairs and words that do not fit the broadcast parts count as much as those that do."""
    monkeypatch.setattr(lm_scoring, "PAGE_LEVELS", page_levels)
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", frequent_words)
    small = docs.where("doc_id <> 11 and doc_id <> 12 and doc_id <> 13")
    texts = {i: [*(t or "").lower().split(), None] for i, t in TEXTS.items() if i not in (11, 12, 13)}
    learnt = [t for i, t in texts.items() if i > 3]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(t, t[1:]))
    single = lambda w: (words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))
    for i, row in by_id(lm_scoring.score_texts(small, small["doc_id"] > 3)).items():
        own = texts[i]
        follows = [(pairs[a, b] + 400 * single(b)) / (words[a] + 400) for a, b in zip(own, own[1:])]
        assert row["score"] == pytest.approx(np.log10([single(own[0]), *follows]).sum(), rel=1e-4), i


def test_secrets_are_scanned_once_per_content(spark, docs, empty, tmp_path):
    ledger = str(tmp_path / "ledger")
    texts = [
        (1, "é token: 'abcd1234efgh'"), (2, "é token: 'abcd1234efgh'"), (3, "token=short"), (4, "AKIA" + "Q" * 12),
        (5, "0123456789abcdef" * 2), (6, None),
    ]
    versions = spark.createDataFrame(texts, "doc_id long, text string")
    found = by_id(secret_scan.scan_versions(versions, ledger))
    assert [(f["kind"], f["start"], f["end"]) for f in found[1]["findings"]] == [("assign", 2, 22)]
    assert found[1]["findings"] == found[2]["findings"] and not found[3]["findings"] and not found[6]["findings"]
    assert found[4]["findings"][0]["kind"] == "access" and found[5]["findings"][0]["kind"] == "hex"
    assert spark.read.parquet(ledger).count() == 5
    more = versions.union(spark.createDataFrame([(7, "secret = another1")], "doc_id long, text string"))
    assert len(by_id(secret_scan.scan_versions(more, ledger))[7]["findings"]) == 1
    assert spark.read.parquet(ledger).count() == 6
    assert secret_scan.scan_versions(docs, ledger).count() == docs.count()
    assert secret_scan.scan_versions(empty, str(tmp_path / "none")).count() == 0


def test_licence_notices(spark, docs, empty):
    texts = [(1, prose(1, 50) + ". Released under the MIT License. " + prose(2, 9)), (2, "Licensed under CC BY-NC 4.0."), (3, prose(3, 99)), (4, None)]
    found = by_id(licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")))
    assert [found[i]["licence"] for i in (1, 2, 3, 4)] == ["MIT", "CC-BY-NC-4.0", None, None]
    assert (found[1]["licences"][0]["start"], found[1]["licences"][0]["end"]) == (50, 55)
    assert licences.find_licences(docs).count() == docs.count() and licences.find_licences(empty).count() == 0


def test_close_licences_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {} Public License, version {}."
    bsd = dict(licences.TEMPLATES)
    notices = {
        "GPL-3.0": gnu.format("General", 3), "GPL-2.0": gnu.format("General", 2), "LGPL-3.0": gnu.format("Lesser General", 3),
        "AGPL-3.0": gnu.format("Affero General", 3), "CC-BY-3.0": "Licensed under CC BY 3.0.", "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
        "BSD-2-Clause": bsd["BSD-2-Clause"], "BSD-3-Clause": bsd["BSD-3-Clause"],
    }
    rows = [(name, f"{prose(1, 20)}. {text} {prose(2, 20)}") for name, text in notices.items()]
    rows.append(("both", f"{notices['GPL-2.0']} {prose(3, 30)} {notices['GPL-3.0'].replace('This', 'Our')}"))
    found = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {**{name: [name] for name in notices}, "both": ["GPL-2.0", "GPL-3.0"]}


def test_names_may_hold_words_as_long_as_a_host_part(spark):
    long = "pneumonoultramicroscopicsilicovolcanoconiosis"
    texts = spark.createDataFrame([(f"the {long} news and the {long}",)], "text string")
    names = spark.createDataFrame([(f"the{long}news",), ("newsthe",)], "name string")
    found = {r["name"]: r["words"] for r in url_filter.segment_names(names, texts).collect()}
    assert found == {f"the{long}news": ["the", long, "news"], "newsthe": ["news", "the"]}


def test_address_rules_and_names(spark):
    page = "<p>red car red car blue boat boat</p>"
    urls = [
        "http://RedCar.example.net/x?q", "https://www.redcar.example.net/en/1", "http://example.com/de/#a", "http://a.org/fr/",
        "http://redcar.example.com/en/1", "http://net", None, "no address",
    ]
    pages = spark.createDataFrame([(i, u, page) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in url_filter.judge_addresses(pages).collect()}
    assert [rows[i]["rule"] for i in range(8)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert rows[0]["host"] == "redcar.example.net" and rows[0]["path"] == "/x" and rows[7]["host"] == ""
    assert rows[4]["words"] == ["car", "red"] and {r["verdict"] for r in rows.values()} == {"allow", "block"}
    assert url_filter.judge_addresses(pages.limit(0)).count() == 0
    assert url_filter.split_name("redcar", {"red": 5, "car": 5}, 100) == ["red", "car"]


def test_languages_of_held_out_texts(spark, docs, empty):
    languages = {"xa": "bcdfg", "xb": "klmnp"}
    make = lambda lang, seed: " ".join(
        random.Random(seed * 100 + k).choice(languages[lang]) + "ae"[k % 2] + random.Random(k + seed).choice(languages[lang]) for k in range(40)
    )
    taught = spark.createDataFrame([(make(lang, i), lang) for i in range(30) for lang in languages], "text string, lang string")
    model = language.LanguageModel.fit(taught)
    new = [(i, make(("xa", "xb")[i % 2], 1000 + i)) for i in range(20)] + [(20, make("xa", 50) + " " + make("xb", 51)), (21, "…—€ 12"), (22, None)]
    found = by_id(language.identify_languages(spark.createDataFrame(new, "doc_id long, text string"), model))
    assert all(found[i]["lang_pred"] == ("xa", "xb")[i % 2] for i in range(20))
    assert {x["lang"] for x in found[20]["languages"]} == set(languages)
    assert found[21]["lang_pred"] == found[22]["lang_pred"] == "und" and found[22]["score"] == 0
    assert language.identify_languages(docs, language.LanguageModel.fit(empty)).where("lang_pred <> 'und'").count() == 0
