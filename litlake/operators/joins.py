"""Left lookups that keep every fact row, so unmatched rows can be audited."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ColumnCollisionError(ValueError):
    """A looked-up attribute already exists on the fact side."""


class AmbiguousDictionaryError(ValueError):
    """One code carries two different labels in the same dictionary scope."""


def enrich_lookup(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``keys``, adding ``attrs`` after the fact columns.

    Unmatched fact rows are kept with null attributes; a key repeated in ``dim``
    multiplies its fact rows. With ``null_safe`` (the default) null keys match
    each other. Spark chooses the join strategy: a size-checked broadcast when
    the projected lookup side is small, otherwise a shuffle join, with adaptive
    execution splitting skewed keys.
    """
    clash = [a for a in attrs if a in fact.columns]
    if clash:
        raise ColumnCollisionError(f"columns {clash} exist on both sides of the lookup")
    renamed = {k: f"__lookup_key_{i}" for i, k in enumerate(keys)}
    right = dim.select(
        *[F.col(f"`{k}`").alias(renamed[k]) for k in keys],
        *[F.col(f"`{a}`") for a in attrs],
    )
    cond = None
    for k in keys:
        left_c, right_c = fact[f"`{k}`"], right[renamed[k]]
        term = left_c.eqNullSafe(right_c) if null_safe else left_c == right_c
        cond = term if cond is None else cond & term
    joined = fact.join(right, cond, "left")
    return joined.select(*[fact[f"`{c}`"] for c in fact.columns], *[right[a] for a in attrs])


def scoped_dictionary(
    dictionary: DataFrame,
    table: str,
    column: str,
    *,
    code_col: str = "chave",
    label_col: str = "valor",
    table_col: str = "id_tabela",
    column_col: str = "nome_coluna",
) -> DataFrame:
    """Distinct (code, label) pairs of one table and column of a code dictionary."""
    return (
        dictionary.where((F.col(table_col) == table) & (F.col(column_col) == column))
        .select(F.col(code_col).alias("code"), F.col(label_col).alias("label"))
        .distinct()
    )


def require_single_label(pairs: DataFrame, by: str = "code") -> None:
    """Fail when a value of ``by`` has two different partners in a (code, label) table."""
    other = "label" if by == "code" else "code"
    clash = pairs.groupBy(by).agg(F.count_distinct(F.col(other)).alias("n"), F.count("*").alias("rows"))
    bad = clash.where("rows > 1").limit(5).collect()
    if bad:
        raise AmbiguousDictionaryError(
            f"{by} values with more than one {other}: {[r[by] for r in bad]}"
        )


def decode_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    table: str,
    column: str,
    code_column: str,
    label_column: str,
) -> DataFrame:
    """Add ``label_column``: the label of ``code_column`` in the table-scoped dictionary.

    Codes match exactly (no trimming or case folding); a missing or null code
    gives a null label. Exact repeated dictionary rows count once; a code with
    two labels fails the job.
    """
    pairs = scoped_dictionary(dictionary, table, column)
    require_single_label(pairs, by="code")
    lookup = pairs.withColumnsRenamed({"code": code_column, "label": label_column})
    return enrich_lookup(df, lookup, [code_column], [label_column], null_safe=False)


def enrich_unique(fact: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Left-join ``attrs`` of the one ``dim`` row with the same ``key``; fail when a used key has several.

    The check is a filter, so it acts whichever columns are read. Null keys match each other.
    """
    lookup = dim.groupBy(key).agg(*[F.first(a).alias(a) for a in attrs], F.count("*").alias("__copies"))
    joined = enrich_lookup(fact, lookup, [key], [*attrs, "__copies"])
    message = F.concat(F.lit(f"lookup rows repeat key ({key}): "), F.coalesce(F.col(key).cast("string"), F.lit("null")))
    single = F.when(F.col("__copies") > 1, F.raise_error(message).cast("boolean")).otherwise(True)
    return joined.where(single).drop("__copies")
