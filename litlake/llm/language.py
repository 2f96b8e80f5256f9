"""Language identification of texts that may mix languages.

Each language has a multinomial model of byte trigrams in lower-case words. A
text is a mixture of languages: expectation-maximisation over its words gives
each language's share, and a penalised likelihood decides how many languages
the text really needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column
from litlake.llm.text import LOWER, SLICE_BYTES, TextSlice, byte_set, text_slices
from litlake.sources.catalog import read_source

# Trigrams are hashed to this many features, which bounds the model per language.
FEATURE_BITS = 16
SMOOTHING = 0.5
STEPS = 6
# A further language must raise the log-likelihood by this much per doubling of the words.
PENALTY = 3.0
# Counts held by a training task before it hands them on, in languages.
LANGUAGES_AT_ONCE = 64
UNKNOWN = "und"

_LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))
_MODEL = "lang string, feature int, count long"


@dataclass
class Trigrams:
    """Features of a slice in order, and where each word and each text begins among them."""

    features: np.ndarray
    word_starts: np.ndarray
    word_rows: np.ndarray
    rows: np.ndarray


def trigrams(part: TextSlice) -> Trigrams:
    """The byte trigrams of every word, its start and end included."""
    data = LOWER[part.data]
    here = np.where(_LETTERS[data], data, 0).astype(np.uint32)
    starts = part.offsets[:-1][part.offsets[:-1] < len(here)]
    one = np.concatenate([[0], here[:-1]]).astype(np.uint32)[:len(here)]
    one[starts] = 0
    two = np.concatenate([[0], one[:-1]]).astype(np.uint32)[:len(here)]
    two[starts] = 0
    at = np.flatnonzero((here != 0) | (one != 0))
    here, one, two = here[at], one[at], two[at]
    code = (two << np.uint32(16)) | (one << np.uint32(8)) | here
    features = (code * np.uint32(2654435769)) >> np.uint32(32 - FEATURE_BITS)
    words = np.flatnonzero((one == 0) & (here != 0))
    rows = np.searchsorted(part.offsets, at, side="right") - 1
    return Trigrams(features, words, rows[words], rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of a task's (lang, text) rows."""
    size, counts = 1 << FEATURE_BITS, {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.record_batch(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(found[at], pa.int64())],
                names=["lang", "feature", "count"],
            )
        counts.clear()

    for batch in batches:
        codes = batch.column(0).dictionary_encode()
        langs, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        for part in text_slices(batch.column(1)):
            grams = trigrams(part)
            own = codes[part.first_row + grams.rows]
            for code in np.unique(own).tolist():
                more = np.bincount(grams.features[own == code], minlength=size)
                counts[langs[code]] = counts.get(langs[code], 0) + more
            if len(counts) > LANGUAGES_AT_ONCE:
                yield from flush()
    yield from flush()


@dataclass
class LanguageModel:
    """Log-probability of each trigram feature (rows) in each language (columns)."""

    langs: list[str]
    log_probability: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Learn from the ``text`` of all rows with a ``lang``.

        The model has at most 2**FEATURE_BITS counts per language, whatever the
        size of the corpus, so it is small enough to hold and to broadcast.
        """
        labelled = docs.where(F.col("lang").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string"))
        counts = labelled.mapInArrow(_count, _MODEL).groupBy("lang", "feature").agg(F.sum("count").alias("count")).toArrow()
        langs = sorted(set(counts.column("lang").to_pylist()))
        table = np.full((1 << FEATURE_BITS, len(langs)), SMOOTHING)
        place = {lang: i for i, lang in enumerate(langs)}
        columns = np.array([place[x] for x in counts.column("lang").to_pylist()], dtype=np.int64)
        table[counts.column("feature").to_numpy(), columns] += counts.column("count").to_numpy()
        return cls(langs, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32))


def _mixture(weight: np.ndarray, first: np.ndarray, rows: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text, and its log-likelihood beside the words' peaks.

    ``weight`` has the likelihood of each word in each language; the words of
    text r begin at ``first[r]``; ``rows`` names the text of each word.
    """
    share = allowed / allowed.sum(axis=1, keepdims=True)
    counts = np.diff(np.append(first, len(rows)))[:, None]
    for _ in range(STEPS):
        part = weight * share[rows]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / counts
    total = np.log((weight * share[rows]).sum(axis=1))
    return share, np.add.reduceat(total, first)


def _identify(part: TextSlice, model: LanguageModel) -> list[list[tuple[str, float]]]:
    """The languages of each text with their shares, the largest first."""
    grams = trigrams(part)
    out: list[list[tuple[str, float]]] = [[] for _ in range(part.rows)]
    if not len(grams.word_starts) or not model.langs:
        return out
    score = np.stack(
        [np.add.reduceat(model.log_probability[:, i][grams.features], grams.word_starts) for i in range(len(model.langs))], axis=1
    )
    peak = score.max(axis=1, keepdims=True)
    weight = np.exp(np.maximum(score - peak, -60)).astype(np.float64)
    present, first = np.unique(grams.word_rows, return_index=True)
    counts = np.diff(np.append(first, len(grams.word_rows)))
    rows = np.repeat(np.arange(len(present)), counts)
    alone = np.add.reduceat(np.log(weight), first, axis=0)
    best = alone.max(axis=1)
    posterior = np.exp(alone - best[:, None])
    posterior /= posterior.sum(axis=1, keepdims=True)
    chosen, value = posterior, best.copy()
    single = np.ones(len(present), dtype=bool)
    penalty = PENALTY * np.log2(counts + 1)
    share, together = _mixture(weight, first, rows, np.ones((len(present), len(model.langs))))
    ranked = np.argsort(-share, axis=1, kind="stable")
    for size in range(2, len(model.langs) + 1):
        # Only texts that all languages together explain much better can gain from another one.
        open_ = np.flatnonzero(together - (size - 1) * penalty > value)
        if not len(open_):
            break
        allowed = np.full((len(open_), len(model.langs)), 1e-12)
        np.put_along_axis(allowed, ranked[open_, :size], 1.0, axis=1)
        own = np.concatenate([np.arange(first[r], first[r] + counts[r]) for r in open_])
        begins = np.concatenate([[0], np.cumsum(counts[open_])[:-1]])
        mixed, likelihood = _mixture(weight[own], begins, np.repeat(np.arange(len(open_)), counts[open_]), allowed)
        gain = likelihood - (size - 1) * penalty[open_]
        better = gain > value[open_]
        value[open_[better]] = gain[better]
        chosen[open_[better]] = mixed[better]
        single[open_[better]] = False
    for i, row in enumerate(present.tolist()):
        order = np.argsort(-chosen[i], kind="stable")[: 1 if single[i] else None]
        out[row] = [(model.langs[j], float(min(chosen[i, j], 1.0))) for j in order if chosen[i, j] >= 0.01 or j == order[0]]
    return out


def _identifier(model):
    """A pass that turns (row, text) into (row, languages)."""
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_bytes = max(SLICE_BYTES * 4 // max(len(model.value.langs), 4), 1 << 16)
        for batch in batches:
            for part in text_slices(batch.column(1), slice_bytes):
                found = _identify(part, model.value)
                for r, langs in enumerate(found):
                    # Bytes outside ASCII may be signs and not letters.
                    if langs and not any(c.isalpha() for c in part.text(r)):
                        found[r] = []
                listed = pa.array([[{"lang": a, "share": b} for a, b in x] for x in found], kind)
                yield pa.record_batch([batch.column(0).slice(part.first_row, part.rows), listed], names=["row", "languages"])

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, *, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The languages of every text, one row per input row.

    Returns the ``keep`` columns, ``languages`` (each with its share of the
    words, largest first), ``lang_pred`` (the largest) and ``score`` (its share,
    or its posterior probability if the text needs one language only). A text
    that is null or has no letter, or a model without languages, gives ``und``
    with score 0. Every text is judged whole and by itself.
    """
    kept = F.struct(*[column(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    df = docs.select(kept.alias("row"), column("text").cast("string").alias("text"))
    schema = f"row {df.schema['row'].dataType.simpleString()}, languages array<struct<lang:string,share:double>>"
    found = df.mapInArrow(_identifier(docs.sparkSession.sparkContext.broadcast(model)), schema)
    top = F.get("languages", F.lit(0))
    return found.select(
        *[F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)],
        F.coalesce(top["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(top["share"], F.lit(0.0)).alias("score"), "languages",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a third of them, by id, is held out of the training."""
    docs = read_source(spark, source_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = LanguageModel.fit(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
