"""Mining of phrases whose words keep together, by best-first growth.

A phrase of two to ``longest`` words is worth ``2000000 * a / (l + r)``: its count against
the counts of the two parts of its weakest cut. A phrase is never more frequent than its
beginning, so the count of a beginning bounds the score of everything that grows from it.
Growth therefore starts with the beginnings of the highest bounds and leaves the others
unread. Once enough phrases score at least as high as the best bound left, these are the
answer of that language; otherwise a language goes on with a lower limit.

Texts are read where they lie. Tasks count the phrases of a slice with numpy and Spark adds
the counts up. What growth may continue is told to the tasks as a table of 2**27 bits,
whatever the size of the corpus; a bit set by chance costs a count, never a phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm import tables
from tripcast.llm.hashing import GOLDEN, mix, word_hashes

SLICE_BYTES = 1_500_000
SCALE = 2_000_000
#: 64-bit words of the table that tells tasks which phrases to extend.
TABLE_WORDS = 1 << 21
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True
COUNTS = "lang long, phrase array<long>, n long"
#: Counts that a task packs at a time, and occurrences of words for each bucket of counts.
PACKED, BUCKET_WORDS = 1 << 19, 1 << 19


def joined(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that continue the phrases ``keys`` by one word each."""
    return mix(keys * np.uint64(3) + words + GOLDEN)


def phrase_keys(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    return reduce(joined, words.T[1:], words[:, 0])


def place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase is noted in a table of bits: word and bit."""
    return (keys >> np.uint64(43)).astype(np.int64), (keys >> np.uint64(37)) & np.uint64(63)


def noted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at, bit = place(keys)
    return (table[at] >> bit & np.uint64(1)).astype(bool)


def table_of(phrases: DataFrame) -> np.ndarray:
    """A table of bits that notes every row of ``phrases (phrase)``, all of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column(0).flatten().to_numpy().view(np.uint64)
                at, bit = place(phrase_keys(flat.reshape(batch.num_rows, -1)))
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)),
                                                  pa.array((np.uint64(1) << bit).view(np.int64))], ["at", "bits"])

    found = phrases.select("phrase").mapInArrow(run, "at int, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    rows = found.toArrow()  # at most TABLE_WORDS rows
    table = np.zeros(TABLE_WORDS, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


class Words:
    """The words of some texts in a row: their hashes, languages and pieces."""

    def __init__(self, texts: list[bytes], langs: np.ndarray) -> None:
        self.data = b"\n".join(texts).lower()
        hashes, self.first = word_hashes(self.data, WORD_ENDS)
        ends = np.cumsum([len(text) + 1 for text in texts])
        self.lang = langs[np.searchsorted(ends, self.first, side="right")]
        self.piece = np.cumsum(PIECE_ENDS[np.frombuffer(self.data, np.uint8)], dtype=np.int32)[self.first]
        self.hashes = mix(hashes + self.lang.view(np.uint64) * GOLDEN)
        self.paired: np.ndarray | None = None

    def starts(self, size: int, pairs: np.ndarray | None = None) -> np.ndarray:
        """First words of all phrases of ``size`` words; with ``pairs``, only of phrases made of these."""
        last = len(self.hashes) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        whole = self.piece[size - 1:] == self.piece[:last]
        if pairs is not None:
            if self.paired is None:
                self.paired = noted(pairs, joined(self.hashes[:-1], self.hashes[1:]))
            for k in range(size - 1):
                whole &= self.paired[k:k + last]
        return np.flatnonzero(whole)

    def keys(self, starts: np.ndarray, size: int) -> np.ndarray:
        return phrase_keys(self.hashes[starts[:, None] + np.arange(size)])

    def text(self, start: int, size: int) -> str:
        end = self.first[start + size - 1]
        while end < len(self.data) and not WORD_ENDS[self.data[end]]:
            end += 1
        return re.sub("[ \t]+", " ", self.data[self.first[start]:end].decode())


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """``(lang, text)`` batches in slices of bounded size; a single long text is a slice of its own."""
    for batch in batches:
        langs, texts = batch.column(0).to_numpy(), batch.column(1).cast(pa.binary()).fill_null(b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield Words(texts[at:to].to_pylist(), langs[at:to])
            at = to


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different key, and how often it occurs or the sum of its ``counts``."""
    number, different = pd.factorize(keys)
    at = np.empty(len(different), np.int64)
    at[number] = np.arange(len(keys))
    return at, np.bincount(number, counts, len(different)).astype(np.int64)


def phrase_counts(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Counts of the phrases of ``size`` words that begin at ``starts``: lines of language, count and words."""
    at, counts = tally(words.keys(starts, size))
    first = starts[at]
    return np.column_stack((words.lang[first], counts, words.hashes[first[:, None] + np.arange(size)].view(np.int64)))


def phrase_rows(counts: np.ndarray) -> pa.RecordBatch:
    """Lines of :func:`phrase_counts` as rows of ``COUNTS``."""
    size = counts.shape[1] - 2
    phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * size, pa.int32()), pa.array(counts[:, 2:].ravel()))
    return pa.RecordBatch.from_arrays([pa.array(counts[:, 0]), phrases, pa.array(counts[:, 1])], ["lang", "phrase", "n"])


def packed(counts: Iterator[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts as ``(bucket, size, block)`` rows; those of one phrase always go to the same bucket."""
    held: dict[int, list[np.ndarray]] = {}

    def rows(size: int) -> pa.RecordBatch:
        lines = np.concatenate(held.pop(size))
        bucket = (phrase_keys(lines[:, 2:].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[order], return_index=True)
        blocks = [part.tobytes() for part in np.split(lines[order], first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), size, np.int32)), pa.array(blocks, pa.binary())],
                                          ["bucket", "size", "block"])

    for lines in counts:
        if len(lines):
            size = lines.shape[1] - 2
            held.setdefault(size, []).append(lines)
            if sum(map(len, held[size])) > PACKED:
                yield rows(size)
    for size in list(held):
        yield rows(size)


def added(texts: DataFrame, count, buckets: int, least: int) -> DataFrame:
    """The phrases that ``count`` finds at least ``least`` times in all slices of the texts together.

    Most phrases of a large corpus are rare, so there are nearly as many counts as words. They
    are shuffled in blocks and added up with numpy, a bucket at a time, and only frequent ones become rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed((lines for words in slices(batches) for lines in count(words)), buckets)

    def add(bucket: pa.Table) -> pa.Table:
        found = []
        for size in pc.unique(bucket["size"]).to_pylist():
            blocks = bucket.filter(pc.equal(bucket["size"], size))["block"]
            lines = np.concatenate([np.frombuffer(block.as_buffer(), np.int64) for block in blocks]).reshape(-1, size + 2)
            at, counts = tally(phrase_keys(lines[:, 2:].view(np.uint64)), lines[:, 1])
            frequent = np.flatnonzero(counts >= least)
            lines = lines[at[frequent]]
            lines[:, 1] = counts[frequent]
            found.append(phrase_rows(lines))
        return pa.Table.from_batches(found)

    return texts.mapInArrow(run, "bucket int, size int, block binary").groupBy("bucket").applyInArrow(add, COUNTS)


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of all words; the empty phrase has the number of words of its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in slices(batches):
            yield phrase_rows(phrase_counts(words, np.arange(len(words.hashes)), 1))
            at, totals = tally(words.lang)
            yield phrase_rows(np.column_stack((words.lang[at], totals)))

    return texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, frequent: np.ndarray, buckets: int, least: int) -> DataFrame:
    """Counts from ``least`` on of all phrases of two words that are both noted in ``frequent``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(words: Words) -> Iterator[np.ndarray]:
        known = noted(shared.value, words.hashes)
        starts = words.starts(2)
        yield phrase_counts(words, starts[known[starts] & known[starts + 1]], 2)

    return added(texts, count, buckets, least)


def count_longer(texts: DataFrame, pairs: np.ndarray, grown: dict[int, np.ndarray], buckets: int, least: int) -> DataFrame:
    """Counts from ``least`` on of longer phrases of frequent ``pairs``.

    For each ``size`` in ``grown`` these are the phrases whose first or last ``size - 1``
    words are noted there. All occurrences of a phrase are counted, or none.
    """
    shared = texts.sparkSession.sparkContext.broadcast((pairs, grown))

    def count(words: Words) -> Iterator[np.ndarray]:
        frequent, tables_ = shared.value
        for size, table in tables_.items():
            starts = words.starts(size, frequent)
            wanted = (noted(table, words.keys(starts, size - 1)) | noted(table, words.keys(starts + 1, size - 1)))
            yield phrase_counts(words, starts[wanted], size)

    return added(texts, count, buckets, least)


def share(part: Column, whole: Column) -> Column:
    """``SCALE * part / whole``, rounded down, exact beyond 64 bits."""
    return F.call_function("div", part.cast("decimal(20,0)") * F.lit(SCALE), whole.cast("decimal(20,0)"))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score`` and the part counts ``l`` and ``r`` of the lowest-scoring cut.

    Phrases with a part that ``counts`` lacks are left out.
    """
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    parts = cuts.withColumn("one", F.slice("phrase", F.lit(1), F.col("cut"))).withColumn(
        "two", F.slice("phrase", F.col("cut") + 1, F.size("phrase")))
    for part, name in (("one", "l"), ("two", "r")):
        parts = parts.join(counts.select(F.col("phrase").alias(part), F.col("n").alias(name)), part)
    cut = F.struct(share(F.col("n"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r")
    lowest = parts.groupBy("lang", "phrase", "n").agg(F.min(cut).alias("lowest"), F.count(F.lit(1)).alias("cuts"))
    return lowest.filter(F.col("cuts") == F.size("phrase") - 1).select("lang", "phrase", "n", "lowest.score", "lowest.l", "lowest.r")


def promising(phrases: DataFrame, counts: DataFrame, limits: DataFrame) -> DataFrame:
    """The phrases from which others of the ``limit`` of their language may grow."""
    first = counts.filter("size(phrase) = 1").select(F.col("phrase")[0].alias("first"), F.col("n").alias("opening"))
    bound = share(F.col("n"), F.col("n") + F.col("opening"))
    return (phrases.withColumn("first", F.col("phrase")[0]).join(first, "first").join(limits, "lang")
            .filter(bound >= F.col("limit")).select("lang", "phrase", "n"))


def contained(counts: DataFrame, percent: int) -> DataFrame:
    """Per phrase ``within``: the count of the most frequent phrase that is one word longer."""
    longer = counts.filter("size(phrase) > 2")
    shorter = F.explode(F.array(F.slice("phrase", F.lit(1), F.size("phrase") - 1),
                                F.slice("phrase", F.lit(2), F.size("phrase") - 1)))
    return longer.select(shorter.alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("within"))


def phrase_texts(texts: DataFrame, found: DataFrame, pairs: np.ndarray, longest: int) -> DataFrame:
    """``(phrase, text)`` for the phrases in ``found``."""
    wanted = {size: table_of(found.filter(F.size("phrase") == size)) for size in range(2, longest + 1)}
    shared = texts.sparkSession.sparkContext.broadcast((pairs, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, tables_ = shared.value
        given = {size: np.zeros(0, np.uint64) for size in tables_}  # each task gives a phrase once
        for words in slices(batches):
            for size, table in tables_.items():
                starts = words.starts(size, frequent)
                keys = words.keys(starts, size)
                hits = np.flatnonzero(noted(table, keys))
                hits = hits[tally(keys[hits])[0]]
                hits = hits[~np.isin(keys[hits], given[size])]
                given[size] = np.concatenate((given[size], keys[hits]))
                hits = starts[hits]
                phrases = [words.hashes[at:at + size].view(np.int64) for at in hits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases, pa.list_(pa.int64())), pa.array([words.text(at, size) for at in hits], pa.string())],
                    ["phrase", "text"])

    return texts.mapInArrow(run, "phrase array<long>, text string").groupBy("phrase").agg(F.min("text").alias("text"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = 2000, least: int = 30,
                 longest: int = 4, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words are runs of anything but blanks and tabs, with A-Z lower-cased; phrases stay
    within pieces, which end at ``. , ; : ! ?`` and line breaks. Candidates occur ``least`` times. One that
    lies within a longer candidate with ``percent`` % of its count or more is dropped. Ties in the
    score go to the higher count, then to the smaller text. ``n`` counts all words of the
    language. Null text counts as empty, a null language as ``und``. Repeated rows
    count each time; other columns are ignored; no documents give no rows.
    """
    named = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("name"), F.col(text_col).alias("text"))
    texts = named.select(F.xxhash64("name").alias("lang"), "text")
    words = tables.materialise(count_words(texts).filter((F.col("n") >= least) | (F.size("phrase") == 0)), "words")
    frequent = words.filter("size(phrase) = 1")
    total = words.filter("size(phrase) = 0").agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total // BUCKET_WORDS
    pairs = tables.materialise(count_pairs(texts, table_of(frequent), buckets, least), "pairs")
    counts, pair_table = frequent.unionByName(pairs), table_of(pairs)
    ranked_pairs = tables.materialise(scored(pairs, counts), "pair-scores")
    open_, answers, depth = texts, [], 2 * top
    langs = words.select("lang").distinct()
    while True:
        # The limit of a language is the score of its pair at this depth, or 0 if it has fewer pairs.
        order = Window.partitionBy("lang").orderBy(F.desc("score"), "phrase")
        deep = (ranked_pairs.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= depth)
                .groupBy("lang").agg(F.min("score").alias("limit"), F.max("at").alias("at"))
                .select("lang", F.when(F.col("at") == depth, F.col("limit")).otherwise(0).alias("limit")))
        limits = tables.materialise(langs.join(deep, "lang", "left").select("lang", F.coalesce("limit", F.lit(0)).alias("limit")),
                                    "limits")
        known, last = counts, pairs
        for size in range(3, longest + 1):
            growing = tables.materialise(promising(last, counts, limits), "growing")
            grown = {size: table_of(growing)}
            for k in range(1, size - 2):  # without its first k words a phrase may be one that growth passed by
                rest = F.slice("phrase", F.lit(k + 1), F.lit(size - k - 1))
                grown[size - k] = table_of(growing.select(rest.alias("phrase")))
            last = tables.materialise(count_longer(open_, pair_table, grown, buckets, least), "longer")
            known = known.unionByName(last).distinct()
            last = last.filter(F.size("phrase") == size)
        phrases = known.filter("size(phrase) > 1").join(langs, "lang", "left_semi")
        best = (scored(phrases, known).join(limits, "lang").filter("score >= limit")
                .join(contained(known, percent), "phrase", "left")
                .filter(F.col("within").isNull() | (100 * F.col("within") < percent * F.col("n"))))
        best = tables.materialise(best.drop("within"), "best")
        settled = (limits.join(best.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left")
                   .select("lang", (F.coalesce("found", F.lit(0)) >= top).alias("enough") | (F.col("limit") == 0)))
        settled = tables.materialise(settled.toDF("lang", "done"), "settled")
        answers.append(best.join(settled.filter("done"), "lang", "left_semi"))
        langs = settled.filter("NOT done").select("lang")
        if not langs.head(1):
            break
        open_, depth = texts.join(langs, "lang", "left_semi"), 4 * depth
    # Ties with the last place are told apart by their texts.
    places = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    found = reduce(DataFrame.unionByName, answers).withColumn("place", F.rank().over(places)).filter(F.col("place") <= top)
    found = tables.materialise(found, "found")
    order = Window.partitionBy("lang").orderBy("place", "text")
    totals = words.filter("size(phrase) = 0").select("lang", F.col("n").alias("total"))
    names = named.select("name").distinct().select(F.xxhash64("name").alias("lang"), "name")
    return (found.join(phrase_texts(texts, found, pair_table, longest), "phrase").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).join(totals, "lang").join(names, "lang")
            .select(F.col("name").alias("lang"), "rank", F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r",
                    F.col("total").alias("n"), "score"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the ``documents`` table."""
    return mine_phrases(tables.read(spark, data_dir, "documents"))
