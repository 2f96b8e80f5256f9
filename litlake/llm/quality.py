"""Quality rules: a threshold table compiled into native column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column, free_name, where_once
from litlake.sources.catalog import read_source

# White space that parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r" \t\n\x0B\f\r"
SYMBOLS = "[#*$%&|<>]"
# Scripts whose words are not parted by spaces.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
# Letters of all scripts but the Latin one.
OTHER_SCRIPT = r"[\p{L}&&[^\p{IsLatin}]]"
# Very common words: English, French, German, Spanish, Portuguese, Italian, Dutch, Polish, Czech,
# Swedish and Danish, Romanian, Hungarian, Turkish, Finnish, Indonesian, Vietnamese and Swahili prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "on", "be", "was", "by", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "pour", "dans", "est", "sur", "par", "en",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf", "im", "dem",
    "el", "los", "las", "y", "del", "una", "con", "por", "para", "se", "no", "es", "al", "lo",
    "o", "os", "do", "da", "em", "um", "uma", "não", "com",
    "il", "di", "che", "per", "non", "sono", "della",
    "het", "een", "van", "niet", "dat", "op",
    "i", "w", "z", "na", "nie", "jest", "że",
    "v", "je", "že", "ale",
    "och", "att", "som", "det", "av", "og", "til", "er", "på",
    "și", "în", "nu", "cu", "este",
    "az", "és", "hogy", "nem",
    "ve", "bir", "bu", "için",
    "ja", "on", "ei", "että",
    "yang", "dan", "dengan", "ini",
    "và", "của", "là", "có",
    "ya", "wa", "na", "kwa",
)


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``metric`` lies outside ``least`` to ``most``.

    The rule is asked of texts with ``from_words`` words or more, and only if ``share``, a
    column, is at most half where it is named.
    """

    metric: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    share: str | None = None


# Natural prose of any length passes all of these. Stop words are only asked of
# longer texts, since a short clean text may have none, and of Latin script, which
# the list is for. Word lengths say nothing where spaces do not part words.
RULES = (
    Rule("mean_word_chars", least=2.0, most=25.0, share="unspaced_share"),
    Rule("symbols_per_word", most=0.3),
    Rule("exclamations_per_word", most=0.5),
    Rule("stop_word_share", least=0.01, from_words=100, share="other_script_share"),
    Rule("duplicate_line_share", most=0.5),
)


def _repeat_words(df: DataFrame, hashes: str, window: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of words that the text holds at least twice."""
    wh = F.col(hashes)
    following = [lambda i, j=j: F.get(wh, i + j) for j in range(1, window)]
    grams = F.transform(
        F.slice(wh, 1, F.greatest(F.size(wh) - (window - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[f(i) for f in following]),
    )
    df = df.withColumn("grams", grams)
    # Only texts with a repeated window are sorted to find where it occurs.
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.sort_array(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(repeats, placed))
    s = F.col("placed")
    twice = F.filter(s, lambda x, j: x["h"].eqNullSafe(F.get(s, j - 1)["h"]) | x["h"].eqNullSafe(F.get(s, j + 1)["h"]))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    at = F.col("starts")
    covered = F.transform(at, lambda p, j: F.least(F.lit(window), F.coalesce(F.get(at, j + 1) - p, F.lit(window))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def _count_rare(text: str, pattern: str) -> Column:
    """Characters that fit ``pattern``, which no ASCII character does: most texts need no search."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, 0).otherwise(F.regexp_count(text, F.lit(pattern))).cast("long")


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean: true where every rule of the table passes."""
    passed = F.lit(True)
    for rule in rules:
        value = F.col(rule.metric)
        inside = F.lit(True)
        if rule.least is not None:
            inside = inside & (value >= rule.least)
        if rule.most is not None:
            inside = inside & (value <= rule.most)
        exempt = F.col("n_words") < rule.from_words
        if rule.share:
            exempt = exempt | (F.col(rule.share) > 0.5)
        passed = passed & (exempt | inside)
    return passed


def judge_quality(
    docs: DataFrame,
    *,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    window: int = 5,
) -> DataFrame:
    """Measure every text and apply the threshold table, with native expressions only.

    Returns one row per input row: the ``keep`` columns, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, the
    ratios that the rules read, ``base_failed`` (too few words, or too many of
    them in repeated windows) and ``kept``. A null or blank text has no words
    and fails. Rows never influence each other, so repeated rows, ties and
    skewed sources need no care; an empty table gives an empty result.
    """
    text = F.coalesce(column(text_col), F.lit(""))
    df = docs.select(*[column(c).alias(f"keep_{i}") for i, c in enumerate(keep)], text.alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", f"[{SPACES}]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    df = df.withColumn("lines", lines).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.select(
        *[F.col(f"keep_{i}") for i in range(len(keep))],
        "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        _count_rare("text", UNSPACED).alias("n_unspaced"),
        _count_rare("text", OTHER_SCRIPT).alias("n_other_script"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    df = _repeat_words(df, "hashes", window)
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    df = df.withColumns({
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "exclamations_per_word": F.col("n_exclamations") / per_word,
        "stop_word_share": F.col("n_stop_words") / per_word,
        "unspaced_share": F.col("n_unspaced") / F.greatest(F.col("word_chars"), F.lit(1)),
        "other_script_share": F.col("n_other_script") / F.greatest(F.col("word_chars"), F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    })
    few_or_repeated = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    df = df.withColumn("base_failed", few_or_repeated)
    return df.select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & compile_rules(rules)).alias("kept"),
        "mean_word_chars", "symbols_per_word", "exclamations_per_word", "stop_word_share", "duplicate_line_share",
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    row = free_name(docs, "row")
    packed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias(row), column("text"))
    judged = judge_quality(packed, keep=(row,), **options)
    return where_once(judged, "kept").select(*[F.col(row).getField(c).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, ratios and the keep decision for every document."""
    return judge_quality(read_source(spark, source_dir, "documents"))
