"""Allow or block pages by their address: list rules first, then the words of host and path.

Host names run words together. Each name is cut into the most likely words by a
Viterbi search over word counts taken from the pages themselves. A multinomial
naive Bayes model over the words of host and path, learnt from the addresses
that the rules decide, judges the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column, stored
from litlake.sources.catalog import read_source

# (verdict, host, path): a rule fits its host with all subdomains and every path that starts with its own.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# The parts of a host name have 63 characters at most, and so have the words in them.
LONGEST_WORD = 63
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without a ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as (verdict, rule), or null."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(chosen)
    return chosen


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that make up ``name``; unknown words cost more by their length."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            count = counts.get(word)
            cost = -log(count / total) if count else log(total + 1) + 2.5 * len(word)
            choices.append((best[start][0] + cost, start))
        best.append(min(choices))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _segmenter(total: int):
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = batch.column(0), batch.column(1).to_pylist()
            words = [split_name(n.as_py(), {w["word"]: w["count"] for w in own or []}, total) for n, own in zip(names, found)]
            yield pa.record_batch([names, pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return segment


def segment_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut every ``name`` into words that occur in ``texts`` (column ``text``): (name, words).

    The pieces of the names are joined to the word counts, so the vocabulary may
    be of any size and no task holds it. A name gives at most 63 * LONGEST_WORD
    pieces.
    """
    names = names.select("name").distinct()
    ends = lambda i: F.sequence(F.lit(1), F.least(F.length("name") - i + 1, F.lit(LONGEST_WORD)))
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.transform(ends(i), lambda n: F.substring(F.col("name"), i, n))))
    pieces = names.where(F.length("name") > 0).select("name", F.explode(F.array_distinct(pieces)).alias("word"))
    words = texts.select(F.explode(F.split(F.translate("text", UPPER, LOWER), "[^a-z]+")).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("word").agg(F.count("*").alias("count")), "page-words")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(1))).first()[0]
    found = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("found"))
    return names.join(found, "name", "left").mapInArrow(_segmenter(total), "name string, words array<string>")


def judge_addresses(
    pages: DataFrame, *, keep: tuple[str, ...] = ("page_id",), rules: tuple[tuple[str, str, str], ...] = RULES
) -> DataFrame:
    """Allow or block every page by its ``url``, one row per input row.

    Returns the ``keep`` columns, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``words`` (what the model reads). The last part of a
    host name and the words that the rules name are left out of the model, since
    the rules speak for them. A null or malformed address has no words and gets
    the more frequent verdict of the rules, as does any tie; without any page
    that a rule decides, all others are allowed. Equal addresses are judged
    once, so a host with many pages costs a task no more than its distinct paths.
    """
    host, path = host_and_path(column("url"))
    kept = {f"keep_{i}": column(c) for i, c in enumerate(keep)}
    rows = pages.select(*[c.alias(n) for n, c in kept.items()], host.alias("host"), path.alias("path"))
    distinct = rows.groupBy("host", "path").agg(F.count("*").alias("pages"))
    distinct = distinct.withColumn("decided", rule_for(F.col("host"), F.col("path"), rules))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "addresses")

    labels = F.split("host", r"\.")
    names = F.flatten(F.transform(F.slice(labels, 1, F.size(labels) - 1), lambda x: F.split(x, "[^a-z]+")))
    in_host = distinct.select("id", F.explode(names).alias("name")).where("name <> ''")
    text = F.regexp_replace(F.coalesce(column("html").cast("string"), F.lit("")), "<[^>]*>", " ").alias("text")
    cut = segment_names(in_host, pages.select(text))
    in_host = in_host.join(cut, "name").select("id", F.explode("words").alias("word"))
    in_path = distinct.select("id", F.explode(F.split(F.translate("path", UPPER, LOWER), "[^a-z]+")).alias("word"))
    named = sorted({w for _, h, p in rules for w in (h + p).replace("/", ".").split(".") if w})
    words = stored(in_host.union(in_path).where((F.col("word") != "") & ~F.col("word").isin(named)), "address-words")

    # Multinomial naive Bayes: word counts per verdict over the pages that rules decide.
    blocked = (F.col("decided.verdict") == "block").cast("long") * F.col("pages")
    taught = distinct.where("decided IS NOT NULL").select("id", "pages", blocked.alias("blocked"))
    counts = words.join(taught, "id").groupBy("word").agg(
        F.sum("blocked").alias("blocked"), F.sum(F.col("pages") - F.col("blocked")).alias("allowed")
    )
    counts = stored(counts, "address-word-counts")
    seen = counts.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("allowed"), F.lit(0)), F.count("*")).first()
    prior = taught.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    weight = F.log((F.col("blocked") + 1) / F.lit(float(seen[0] + seen[2] + 1))) - F.log(
        (F.col("allowed") + 1) / F.lit(float(seen[1] + seen[2] + 1))
    )
    odds = log((prior[0] + 1) / (prior[1] - prior[0] + 1)) if prior[1] else -1.0
    unseen = log((seen[1] + seen[2] + 1) / (seen[0] + seen[2] + 1))
    scores = words.join(counts.select("word", weight.alias("weight")), "word", "left").groupBy("id").agg(
        F.sum(F.coalesce("weight", F.lit(unseen))).alias("odds"), F.array_sort(F.collect_list("word")).alias("words")
    )
    blocks = F.coalesce("odds", F.lit(0.0)) + F.lit(odds) > 0
    judged = distinct.join(scores, "id", "left").select(
        "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.when(blocks, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
    )
    return rows.join(judged, ["host", "path"]).select(
        *[F.col(n).alias(c) for n, c in zip(kept, keep)], "host", "path", "rule", "verdict", "words"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(read_source(spark, source_dir, "pages"))
