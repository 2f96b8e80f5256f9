"""Score texts with a bigram model held in a log-frequency Bloom filter.

A word pair seen c times is stored under each of the count levels up to c. A
count is read back by asking for level 1, 2, 3 and so on until one is missing,
so frequent pairs cost a few bits more and no pair itself is stored. The filter
is broadcast. It grows with the training text up to the memory that a worker may
give it, in pages that are built by separate tasks. Beyond that size each page keeps
the most frequent pairs that fit. The others stay in a table with their counts and
are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column, stored
from litlake.llm.text import NOT_SPACE, TextSlice, mix, signed, split_words, text_slices
from litlake.sources.catalog import read_source

# The filter has pages of 2**PAGE_BITS bits, as many as the training tokens may need,
# but at most 2**MOST_PAGES_BITS, which take 128 MB of every worker.
PAGE_BITS = 18
MOST_PAGES_BITS = 12
# Bits set per stored level, and levels that a page takes: about 2% of absent levels seem present.
PROBES = 5
PAGE_LEVELS = (1 << PAGE_BITS) // 8
# Words looked up from a broadcast table; rarer words are joined.
FREQUENT_WORDS = 1 << 19
# Hashes that a counting task gathers before it hands on their counts.
COUNT_AT_ONCE = 1 << 21
# Scoring holds some twenty numbers per token, so it takes smaller slices.
SCORED_BYTES = 2 << 20
# Added to every word's count.
ADDED = 0.1
# Weight of the single-word model, in observations of the preceding word.
PRIOR = 400.0

END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xA0761D6478BD642F)
_IN_PAGE = np.uint64((1 << PAGE_BITS) - 1)
_BITS = np.uint8(1) << np.arange(8, dtype=np.uint8)


def _levels() -> np.ndarray:
    """The least count of each level: every count up to 5, then steps of a quarter."""
    least = [1]
    while least[-1] < 1 << 60:
        least.append(max(least[-1] + 1, least[-1] * 5 // 4))
    return np.array(least, dtype=np.int64)


LEVELS = _levels()
# The count that a level stands for; level 0 is an absent n-gram.
LEVEL_COUNTS = np.concatenate([[0.0], np.sqrt(LEVELS * (np.append(LEVELS[1:], LEVELS[-1] * 5 // 4) - 1.0))])


def tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of the tokens of each text: its words in lower case, then an end."""
    words = split_words(part, NOT_SPACE)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(part.rows + 1)


def pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every two neighbouring tokens."""
    return mix(hashes[:-1] * _PAIR + hashes[1:])


def _counter(order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into (hash, count) rows of their tokens or of their token pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(signed(found)), pa.array(counts.astype(np.int64))], names=["hash", "count"])

        for batch in batches:
            for part in text_slices(batch.column(0)):
                found, first = tokens(part)
                if order == 2:
                    found = np.delete(pairs(found), first[1:-1] - 1)
                waiting.append(found)
                size += len(found)
                if size >= COUNT_AT_ONCE:
                    yield flush()
                    waiting, size = [], 0
        if size:
            yield flush()

    return count


def page_of(hashes: np.ndarray, pages_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1)) >> np.uint64(63 - pages_bits)


def _probes(hashes: np.ndarray, level: int | np.ndarray, pages_bits: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first bit of the page, seed, step) for ``level`` of the n-grams; probe i is bit seed + i * step of the page."""
    seed = hashes * _PAIR + np.atleast_1d(level).astype(np.uint64) * END
    seed ^= seed >> np.uint64(31)
    page = page_of(hashes, pages_bits) << np.uint64(PAGE_BITS)
    return page, seed, (seed >> np.uint64(32)) | np.uint64(1)


def _page_builder(levels_per_page: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn (page, hash, count) rows, each page's rows together and the frequent first, into pages and what they leave out.

    A row with ``bits`` is a page, and its ``count`` tells how many pairs did not
    fit. Each of these has a row with its ``hash`` and count.
    """
    size = (1 << PAGE_BITS) // 8
    names = ["page", "bits", "hash", "count"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, bits, room, left_out = -1, np.zeros(0, dtype=np.uint8), 0, 0

        def done() -> pa.RecordBatch:
            columns = [pa.array([page], pa.int32()), pa.array([bits.tobytes()], pa.binary()), pa.nulls(1, pa.int64()), pa.array([left_out], pa.int64())]
            return pa.record_batch(columns, names=names)

        for batch in batches:
            pages = batch.column(0).to_numpy()
            hashes = batch.column(1).to_numpy().view(np.uint64)
            levels = np.searchsorted(LEVELS, batch.column(2).to_numpy(), side="right")
            edges = np.concatenate([[0], np.flatnonzero(np.diff(pages)) + 1, [len(pages)]])
            for begin, end in zip(edges[:-1], edges[1:]):
                if begin == end:
                    continue
                if pages[begin] != page:
                    if page >= 0:
                        yield done()
                    page, bits, room, left_out = int(pages[begin]), np.zeros(size, dtype=np.uint8), levels_per_page, 0
                used = np.cumsum(levels[begin:end])
                fit = int(np.searchsorted(used, room, side="right"))
                room = room - int(used[fit - 1]) if fit else room
                if fit < end - begin:
                    room = 0
                    rest = batch.slice(begin + fit, end - begin - fit)
                    left_out += len(rest)
                    yield pa.record_batch([rest.column(0), pa.nulls(len(rest), pa.binary()), rest.column(1), rest.column(2)], names=names)
                own, count = hashes[begin:begin + fit], levels[begin:begin + fit]
                each = np.repeat(own, count)
                level = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + 1
                _, seed, step = _probes(each, level)
                for i in range(PROBES):
                    at = (seed + np.uint64(i) * step) & _IN_PAGE
                    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        if page >= 0:
            yield done()

    return build


@dataclass
class BigramModel:
    """Totals of the training tokens, the filter of pairs, and exact counts of frequent words.

    ``full`` marks the pages that leave pairs out; ``every_word`` tells that no
    word is missing from ``words``.
    """

    tokens: int
    distinct: int
    bits: np.ndarray
    full: np.ndarray
    every_word: bool
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame) -> tuple["BigramModel", DataFrame, DataFrame]:
        """Learn from the ``text`` of all rows; also returns the counts of every word and of the pairs outside the filter."""
        texts = texts.select(F.coalesce(column("text").cast("string"), F.lit("")).alias("text"))
        kind = "hash long, count long"
        total = F.sum("count").alias("count")
        words = stored(texts.mapInArrow(_counter(1), kind).groupBy("hash").agg(total), "word-counts")
        all_tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        # The least level from which on the words fit the broadcast table.
        level = F.floor(4 * F.log2("count"))
        common, least = 0, None
        for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
            common += row["count"]
            if common > FREQUENT_WORDS:
                break
            least = row["level"]
        frequent = words.where(F.lit(False) if least is None else level >= least).toArrow().sort_by("hash")
        # A pair takes no more levels than it has tokens.
        pages_bits = min(max(-(-all_tokens // PAGE_LEVELS) - 1, 0).bit_length(), MOST_PAGES_BITS)
        page = F.shiftrightunsigned(F.shiftrightunsigned("hash", 1), 63 - pages_bits).cast("int")
        # One shuffle by page serves the counts, the order within a page and the filter.
        counted = texts.mapInArrow(_counter(2), kind).withColumn("page", page)
        counted = counted.repartition("page").groupBy("page", "hash").agg(total)
        ordered = counted.sortWithinPartitions("page", F.desc("count"), "hash")
        bits = np.zeros((1 << pages_bits, (1 << PAGE_BITS) // 8), dtype=np.uint8)
        full = np.zeros(1 << pages_bits, dtype=bool)
        built = stored(ordered.mapInArrow(_page_builder(PAGE_LEVELS), "page int, bits binary, hash long, count long"), "pair-filter")
        # One partition of pages after the other reaches the driver, which holds the filter only once.
        for row in built.where("bits is not null").select("page", "bits", "count").toLocalIterator():
            bits[row["page"]] = np.frombuffer(row["bits"], dtype=np.uint8)
            full[row["page"]] = row["count"] > 0
        found = [frequent.column(c).to_numpy() for c in ("hash", "count")]
        model = cls(all_tokens, distinct, bits.reshape(-1), full, len(frequent) == distinct, *found)
        return model, words, built.where("hash is not null").select("hash", "count")

    @property
    def pages_bits(self) -> int:
        return len(self.full).bit_length() - 1

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of pairs as the filter knows them, to within their level."""
        level, left = np.zeros(len(hashes), dtype=np.int64), np.arange(len(hashes))
        number, pages_bits = 0, self.pages_bits
        while len(left):
            number += 1
            page, seed, step = _probes(hashes.take(left), number, pages_bits)
            # Most pairs without this level fail at the first probe or two.
            for _ in range(PROBES):
                at = page | (seed & _IN_PAGE)
                found = self.bits.take((at >> np.uint64(3)).view(np.int64)) & _BITS.take((at & np.uint64(7)).view(np.int64))
                kept = np.flatnonzero(found)
                if len(kept) < len(left):
                    left, page, seed, step = left.take(kept), page.take(kept), seed.take(kept), step.take(kept)
                seed = seed + step
            level[left] = number
        return LEVEL_COUNTS[np.minimum(level, len(LEVEL_COUNTS) - 1)]

    def word_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Exact counts of words; 0 for those outside the table."""
        if not len(self.words):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, signed(hashes)), len(self.words) - 1)
        return np.where(self.words[at] == signed(hashes), self.counts[at], 0)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))


def _scorer(model):
    """A pass from (row, text) to token counts, scores, and the words and pairs that are still to be looked up.

    The probability of a word after another, (pair + PRIOR * single) / (count of
    the first + PRIOR), is the product of ``single``, of 1 / (1 + count / PRIOR)
    and of 1 + pair / (PRIOR * single). So each word and each pair adds a part of
    its own to the score, whenever its count is found.
    """
    names = ["row", "n_tokens", "n_known", "base_score", "score", "rare", "open"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            for part in text_slices(batch.column(1), SCORED_BYTES):
                all_tokens, first = tokens(part)
                distinct, place = np.unique(all_tokens, return_inverse=True)
                exact = m.word_counts(distinct)
                settled = (exact > 0) | m.every_word
                single = m.word_probability(exact)
                base = np.where(settled, np.log10(single), 0.0)
                leading = np.where(distinct == END, 0.0, np.log10(1 + exact / PRIOR))
                two, pair_place = np.unique(pairs(all_tokens), return_inverse=True)
                count = m.count(two)
                missing = (count == 0) & m.full[page_of(two, m.pages_bits)]
                before, after = place[:-1], place[1:]
                # No pair is more frequent than its first word, and none has a word that was never seen.
                together = np.minimum(count[pair_place], np.where(settled, exact, np.inf)[before])
                possible = (exact > 0) | ~settled
                within = possible[before] & possible[after]
                within[first[1:-1] - 1] = False
                waits = within & (missing[pair_place] | (~settled[after] & (together > 0)))
                gain = np.zeros(len(all_tokens))
                at = np.flatnonzero(within & ~waits & (together > 0))
                gain[at] = np.log10(1 + together[at] / (PRIOR * single[after[at]]))
                rare, waits = np.flatnonzero(~settled[place]), np.flatnonzero(waits)
                second = after[waits]
                unknown = pa.StructArray.from_arrays([
                    pa.array(signed(two[pair_place[waits]])), pa.array(together[waits]),
                    pa.array(signed(distinct[second]), mask=settled[second]), pa.array(exact[second]),
                ], names=["hash", "together", "second", "second_count"])
                total = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first_row, part.rows), pa.array(np.diff(first)),
                    total((exact > 0).astype(np.int64)[place]), total(base[place]), total((base - leading)[place] + gain),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(signed(all_tokens[rare]))),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(waits, first), pa.int32()), unknown),
                ], names=names)

    return score


def score_texts(docs: DataFrame, learn_from: Column, *, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Log-probability of every text under a model of the rows where ``learn_from`` holds.

    Returns one row per input row: the ``keep`` columns, ``n_tokens`` (words and
    the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (exact single-word counts) and ``score`` (the bigram model).
    A null text is an empty one and has an end only. Without training rows
    every token is unseen. Words too rare for the broadcast table and pairs too
    rare for the filter get their exact counts by a join, so every n-gram counts
    while the broadcast parts keep their size as the corpus grows.
    """
    model, words, left_out = BigramModel.fit(docs.where(learn_from))
    kept = F.struct(F.monotonically_increasing_id().alias("id"), *[column(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    df = docs.select(kept.alias("row"), column("text").cast("string").alias("text"))
    kind = df.schema["row"].dataType.simpleString()
    schema = (
        f"row {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>, "
        "open array<struct<hash:long,together:double,second:long,second_count:long>>"
    )
    scored = stored(df.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model)), schema), "scored-texts")
    single = lambda count: (count + ADDED) / F.lit(model.tokens + ADDED * (model.distinct + 1))

    rare = scored.select(F.col("row.id").alias("id"), F.explode("rare").alias("hash"))
    rare = rare.groupBy("id", "hash").agg(F.count("*").alias("times")).join(words, "hash", "left")
    seen = F.coalesce(F.col("count"), F.lit(0))
    alone = F.col("times") * F.log10(single(seen))
    leading = F.when(F.col("hash") == int(END.view(np.int64)), 0.0).otherwise(F.col("times") * F.log10(1 + seen / PRIOR))
    parts = rare.select("id", alone.alias("base"), (alone - leading).alias("more"), F.when(seen > 0, F.col("times")).otherwise(0).alias("known"))

    met = scored.select(F.col("row.id").alias("id"), F.inline("open")).join(left_out, "hash", "left")
    met = met.withColumn("together", F.coalesce("count", "together")).where("together > 0").drop("count")
    if not model.every_word:
        # Pairs whose second word is known go by their own hash, which spreads them and finds no word.
        met = met.withColumn("word", F.coalesce("second", "hash")).join(words.toDF("word", "count"), "word", "left")
        met = met.withColumn("second_count", F.when(F.col("second").isNull(), F.col("second_count")).otherwise(F.coalesce("count", F.lit(0))))
    gain = F.log10(1 + F.col("together") / (PRIOR * single(F.col("second_count"))))
    parts = parts.union(met.select("id", F.lit(0.0), gain, F.lit(0)))

    more = parts.groupBy("id").agg(*[F.sum(c).alias(f"more_{c}") for c in ("base", "more", "known")])
    joined = scored.drop("rare", "open").withColumn("id", F.col("row.id")).join(more, "id", "left")
    return joined.select(
        *[F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)], "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_more", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of them, by id, is held out of the training."""
    docs = read_source(spark, source_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
