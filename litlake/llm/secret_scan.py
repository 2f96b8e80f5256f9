"""Find secrets in every version of every text, scanning each content once.

A ledger table holds what each (content, rules) pair gave. A run addresses all
versions by their content, scans the contents that the ledger lacks under the
present rules, appends them, and joins the findings back to every path.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column
from litlake.session import fresh_workspace
from litlake.sources.catalog import read_source
from litlake.sources.tables import child_names

# (kind, pattern, group whose length counts, least length), in the order in which equal starts are listed.
RULES = (
    (
        "assign",
        r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1, 8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----", 0, 1),
)
# Any change to the rules changes their version, and contents are then scanned again.
RULES_VERSION = f"v{hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]}"
FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[dict]:
    """The findings of all rules, by start and then in the order of the rules."""
    found = []
    for place, (kind, pattern, group, least) in enumerate(RULES):
        for m in re.finditer(pattern, text, re.ASCII):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), place, m.end(), kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [find_secrets(text.as_py()) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["content", "findings"])


def scan_versions(versions: DataFrame, ledger: str, *, path: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Secrets in every row of ``versions``: the ``path`` columns, ``content`` (a digest) and ``findings``.

    ``ledger`` is the folder of the ledger table, made if it is missing. A text
    that many rows share is scanned once, in this and in later runs, until
    RULES_VERSION changes. The append is all or nothing, so a run that fails
    leaves no half-scanned content behind. A null text is an empty one. Rows
    with the same path and text give the same findings, once per row.
    """
    spark = versions.sparkSession
    text = F.coalesce(column("text").cast("string"), F.lit(""))
    own = {f"path_{i}": column(c) for i, c in enumerate(path)}
    rows = versions.select(*[c.alias(n) for n, c in own.items()], F.sha2(text, 256).alias("content"), text.alias("text"))
    # One row carries each content; others are told by the digest alone.
    address = F.xxhash64(*own)
    carriers = rows.groupBy("content").agg(F.min(address).alias("address"))
    schema = f"content string, findings {FINDINGS}, rules string"
    if child_names(spark, ledger):
        known = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == RULES_VERSION)
        carriers = carriers.join(known.select("content"), "content", "left_anti")
    # The join keys are unique, so a content with many copies is no hot key. A
    # hash table of digests avoids sorting the texts.
    unseen = rows.select(address.alias("address"), "content", "text").join(
        carriers.hint("shuffle_hash"), ["address", "content"], "left_semi"
    )
    scanned = unseen.select("content", "text").mapInArrow(_scan, f"content string, findings {FINDINGS}")
    scanned.withColumn("rules", F.lit(RULES_VERSION)).write.mode("append").partitionBy("rules").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0))
    # A row that repeats path and text may have been scanned twice.
    known = known.select("content", "findings").dropDuplicates(["content"])
    return rows.drop("text").join(known, "content", "left").select(
        *[F.col(n).alias(c) for n, c in zip(own, path)], "content",
        F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"),
    )


def _listed(findings: F.Column) -> F.Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, with counts and a digest of the three basic kinds.

    With a lasting ``ledger`` a run scans only the texts that no earlier run has seen;
    without one it starts anew.
    """
    found = scan_versions(read_source(spark, source_dir, "documents"), ledger or fresh_workspace(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"),
    )
