"""Phrases whose words occur together more often than their parts would by chance.

Texts are split into pieces at punctuation and line ends, and pieces into words.
A first pass counts words and pairs of neighbouring words.  A phrase can only be
frequent if all its pairs are, so the second pass counts, from every position, the
longest run of words joined by frequent pairs.  It does so in a burst trie of word
ids (``hattrie``) that spills whole subtrees in order.  The runs that begin with the same
pair are merged in one partition, where every phrase that they begin with is counted.  So at
most one row leaves a task for each word of text, however many phrases are frequent.

Frequent pairs are known to the tasks by a bitmap of fixed size.  Where two pairs
share a bit, a rare phrase may be counted and dropped later; no frequent one is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.hattrie import HatTrie
from meterflow.llm.words import BASE
from meterflow.session import ship_package
from meterflow.sources.store import stage

# A-Z become lower case, and every mark that ends a piece becomes a comma.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz,,,,,,,,,")

# Bits of the map of frequent pairs: 16 MB, whatever the corpus.
PAIR_BITS = 2**27
# Bits in each row that Spark's bitmap functions build.
ROW_BITS = 2**15
# Runs are dealt out by their first three words where their first two are a larger share of all words than this.
COMMON_SHARE = 0.001

# What a task holds before it passes counts on: words of text, distinct words, and strings in the trie.
WORDS_HELD = 4_000_000
VOCABULARY_HELD = 1_000_000
STRINGS_HELD = 1_000_000
ROWS_A_BATCH = 50_000


class Vocabulary(dict):
    """Ids from 1 for words as they come; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b",": 0})
        self.hashes = np.zeros(1024, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        if number == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros(number, np.uint64)])
        self.hashes[number] = xxhash.xxh3_64_intdigest(word)
        return number

    def ids(self, text: bytes) -> np.ndarray:
        """The ids of a text's words, with a 0 between pieces and at the end."""
        found = text.translate(_FOLDED).replace(b",", b" , ").split()
        found.append(b",")
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def pair_hashes(left: np.ndarray, right: np.ndarray, lang: str) -> np.ndarray:
    """A hash for each pair of neighbouring words of a language, from the hashes of both words."""
    mixed = (left + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))) * np.uint64(BASE)
    mixed ^= mixed >> np.uint64(29)
    mixed = (mixed + right) * np.uint64(BASE)
    return mixed ^ (mixed >> np.uint64(32))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        yield from zip(batch.column("lang").to_pylist(), (x.as_py() for x in batch.column("text")))


def _rows(columns: dict[str, list | np.ndarray], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in types], schema=types)
    for at in range(0, whole.num_rows, ROWS_A_BATCH):
        yield whole.slice(at, ROWS_A_BATCH)


_PARTS = pa.schema([("lang", pa.string()), ("word", pa.string()), ("pair", pa.int64()), ("times", pa.int64())])
_RUNS = pa.schema([("lang", pa.string()), ("head", pa.int64()), ("phrase", pa.binary()), ("shortest", pa.int32()), ("times", pa.int64())])
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("times", pa.int64())])


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (``lang``, ``word``), of pairs by hash (``pair``), and of all words (``lang`` alone)."""
    held: dict[str, tuple[Vocabulary, list[np.ndarray]]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, (words, texts) in held.items():
            ids = np.concatenate(texts)
            times = np.bincount(ids, minlength=len(words))[1:]
            named = [*list(words)[1:], None]
            yield from _rows(
                {"lang": [lang] * len(named), "word": named, "pair": [None] * len(named), "times": [*times.tolist(), int(times.sum())]}, _PARTS
            )
            both = (ids[:-1] > 0) & (ids[1:] > 0)
            pairs, times = np.unique(ids[:-1][both] << 32 | ids[1:][both], return_counts=True)
            hashes = pair_hashes(words.hashes[pairs >> 32], words.hashes[pairs & 0xFFFFFFFF], lang).view(np.int64)
            nothing = pa.nulls(len(pairs), pa.string())
            yield from _rows({"lang": nothing, "word": nothing, "pair": hashes, "times": times}, _PARTS)
        held.clear()

    waiting = 0
    for lang, text in _by_language(batches):
        words, texts = held.setdefault(lang, (Vocabulary(), []))
        texts.append(words.ids(text))
        waiting += len(texts[-1])
        if waiting > WORDS_HELD:
            yield from passed_on()
            waiting = 0
    yield from passed_on()


def _sorted_run(lang: str, words: Vocabulary, named: pa.Array, table: np.ndarray, times: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    first, second = table[:, 0], table[:, 1]
    lengths = (table > 0).sum(axis=1)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    head, shortest = pair_hashes(words.hashes[first], words.hashes[second], lang), np.full(len(table), 2)
    phrases = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), named.take(pa.array(table[table > 0])))
    if (spread := np.isin(head, common)).any():
        # A common pair is passed on by itself with its count, and its longer runs by their first three words.
        _, at, of = np.unique(first[spread] << 32 | second[spread], return_index=True, return_inverse=True)
        at = np.flatnonzero(spread)[at]
        pairs = {"head": head[at], "phrase": pc.list_slice(phrases.take(pa.array(at)), 0, 2), "times": np.bincount(of, times[spread]).astype(np.int64)}
        longer = spread & (lengths > 2)
        head[longer], shortest[longer] = pair_hashes(head[longer], words.hashes[table[longer, 2]], lang), 3
        rest = np.flatnonzero(longer | ~spread)
        head, shortest, times = (np.concatenate(x) for x in ((head[rest], pairs["head"]), (shortest[rest], np.full(len(at), 2)), (times[rest], pairs["times"])))
        phrases = pa.concat_arrays([phrases.take(pa.array(rest)), pairs["phrase"]])
    columns = {"head": head.view(np.int64), "phrase": pc.binary_join(phrases, b"\0"), "shortest": shortest, "times": times}
    yield from _rows({"lang": pa.repeat(lang, len(times)), **columns}, _RUNS)


def count_runs(is_frequent: Callable[[np.ndarray], np.ndarray], longest: int, common: Sequence[int] = ()) -> Callable:
    """A function that counts runs of 2 to ``longest`` words in which all pairs are frequent, one from each position.

    Its rows are ``lang``, ``head`` (a hash of the first words, which names the partition), ``phrase`` (words
    with a zero byte between them), ``shortest`` (the number of words from which the run's beginnings are to
    be counted) and ``times``.  ``common`` has the hashes of pairs that are too common for one partition.
    """
    too_common = np.array(common, np.int64).view(np.uint64)

    def spilled(lang: str, words: Vocabulary, trie: HatTrie, keep: int) -> Iterator[pa.RecordBatch]:
        # UTF-8 has no byte 255, so a zero byte can stand between words and come before all others in order.
        named = pa.array([word.replace(b"\0", b"\xff") for word in words], pa.binary())
        for table, times in trie.spill_rows(keep):
            yield from _sorted_run(lang, words, named, table, times, too_common)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[Vocabulary, HatTrie]] = {}
        for lang, text in _by_language(batches):
            words, trie = held.setdefault(lang, (Vocabulary(), HatTrie(width=longest)))
            ids = words.ids(text)
            joined = (ids[:-1] > 0) & (ids[1:] > 0)
            joined[joined] = is_frequent(pair_hashes(words.hashes[ids[:-1][joined]], words.hashes[ids[1:][joined]], lang))
            starts = np.flatnonzero(joined)
            table = np.zeros((len(starts), longest), np.int64)
            table[:, 0], going = ids[starts], np.ones(len(starts), bool)
            for n in range(1, longest):
                going &= joined[np.minimum(starts + n - 1, len(joined) - 1)] & (starts + n < len(ids))
                table[going, n] = ids[starts[going] + n]
            trie.add_rows(table)
            if len(words) > VOCABULARY_HELD:
                yield from spilled(lang, *held.pop(lang), keep=0)
            elif len(trie) > STRINGS_HELD:
                yield from spilled(lang, words, trie, keep=STRINGS_HELD // 2)
        for lang, (words, trie) in held.items():
            yield from spilled(lang, words, trie, keep=0)

    return counted


def count_beginnings(min_count: int, longest: int) -> Callable:
    """A function that counts the phrases with which runs begin, from runs in order of ``head``, ``lang`` and ``phrase``.

    It leaves out phrases that occur less than ``min_count`` times, but for the first and last of a batch:
    their other runs may be in the next one, so the counts of a phrase are still to be added up.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column("phrase"), b"\0")
            lengths = pc.list_value_length(words).to_numpy()
            table = np.zeros((len(lengths), longest + 1), np.int64)
            table[:, 0] = batch.column("lang").dictionary_encode().indices.to_numpy()
            table[:, 1:][np.arange(longest) < lengths[:, None]] = words.flatten().dictionary_encode().indices.to_numpy()
            shortest, times = batch.column("shortest").to_numpy(), batch.column("times").to_numpy()
            for k in range(2, longest + 1):
                rows = np.flatnonzero((lengths >= k) & (shortest <= k))
                if not len(rows):
                    continue
                of = table[rows, : k + 1]
                starts = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]).any(axis=1)]))
                sums = np.add.reduceat(times[rows], starts)
                kept = sums >= min_count
                kept[[0, -1]] = True
                at = pa.array(rows[starts[kept]])
                phrases = pc.binary_join(pc.list_slice(words.take(at), 0, k), b" ")
                named = [phrase.replace(b"\xff", b"\0").decode() for phrase in phrases.to_pylist()]
                yield from _rows({"lang": batch.column("lang").take(at), "phrase": named, "words": [k] * len(named), "times": sums[kept]}, _PHRASES)

    return counted


def frequent_pairs(pairs: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for pair hashes: true for all in ``pairs``, and for others that share a bit with one."""
    place = F.col("pair").bitwiseAND(PAIR_BITS - 1)
    rows = pairs.groupBy(F.floor(place / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(place % ROW_BITS).alias("bits"))
    bitmap = np.zeros((PAIR_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, bits in rows.toLocalIterator():
        bitmap[row] = np.frombuffer(bits, np.uint8)
    shared = pairs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def known(hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64(PAIR_BITS - 1)
        return (shared.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    return known


def phrase_counts(docs: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Every word and phrase of up to ``longest`` words that occurs at least ``min_count`` times, and the words of each language.

    The first result has ``lang``, ``phrase``, ``words`` and ``times``; the second ``lang`` and ``n``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    all_words = F.isnull("word") & F.isnull("pair")
    parts = texts.mapInArrow(count_parts, "lang string, word string, pair long, times long").groupBy("lang", "word", "pair")
    parts = stage(parts.agg(F.sum("times").alias("times")).where((F.col("times") >= min_count) | all_words), "words")
    pairs, sizes = parts.where("pair is not null"), parts.where(all_words)
    n = sizes.agg(F.sum("times")).first()[0] or 0
    common = [row.pair for row in pairs.where(F.col("times") > COMMON_SHARE * n).collect()]
    runs = texts.mapInArrow(
        count_runs(frequent_pairs(pairs), longest, common), "lang string, head long, phrase binary, shortest int, times long"
    )
    runs = runs.repartition("head").sortWithinPartitions("head", "lang", "phrase")
    phrases = runs.mapInArrow(count_beginnings(min_count, longest), "lang string, phrase string, words int, times long")
    phrases = phrases.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count)
    words = parts.where("word is not null").select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "times")
    return stage(words.unionByName(phrases), "phrases"), sizes.select("lang", F.col("times").alias("n"))


def score() -> Column:
    """``1000 a n / (l r)`` of the columns of these names, rounded down; exact up to 17 digits each."""
    above = "cast(1000 as decimal(4, 0)) * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))"
    return F.expr(f"({above}) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, contained_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often their words occur together than apart.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two, where the parts
    occur ``l`` and ``r`` times, and scores ``1000 a n / (l r)``, rounded down, with ``n`` words in
    its language; its lowest-scoring cut counts.  A phrase is left out if a longer one holds it
    in at least ``contained_percent`` of its occurrences.

    Takes ``text`` and ``lang``; other columns are ignored.  Repeated rows count each time.  A
    null text is empty, a null language is ``und``.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent phrase, then by the phrase's
    bytes.  No rows come from an empty table, or where no phrase is frequent.
    """
    counts, sizes = phrase_counts(docs, min_count, longest)
    phrases = counts.where("words > 1").withColumn("split", F.split("phrase", " "))

    def part(start: int | str, length: str):
        return F.expr(f"array_join(slice(split, {start}, {length}), ' ')")

    inner = phrases.where("words > 2").select("lang", "times", F.explode(F.array(part(1, "words - 1"), part(2, "words - 1"))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("times") * contained_percent)
    )
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", F.col("times").alias("a"), "k", part(1, "k").alias("left"), part("k + 1", "words - k").alias("right")
    )
    known = counts.select("lang", "phrase", "times")
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]).join(sizes, "lang")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
