"""Phrases whose words occur together more often than their parts would by chance.

Each task counts the phrases of its texts.  The counts of all tasks meet range by range, where a
range holds phrases by their first two words, and an acyclic automaton is built from each range
in sorted order: words label its arcs, and the weights along a path add up to the phrase's
count.  Equal endings share their states.  Building them after the counts have met costs time by
distinct phrases, not by phrases of every task.  A range too large for memory is built in parts,
whose automata are united and their weights summed.  The counts of a phrase's parts are then
looked up in the automaton of each part's range.

A phrase can only be frequent if all its neighbouring words are, so a first pass counts pairs of
neighbouring words by a hash.  The frequent ones are marked in a bitmap of fixed size, and later
counts leave out what cannot reach the limit.  The bitmap may let rare phrases through, never
drop a frequent one, and the final counts are exact.

Texts without a language form the language ``und``.  NULL and empty texts have no words, repeated
texts count each time, ties are decided by phrase, and no texts give no phrases.
"""

from __future__ import annotations

import heapq
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as hash_of

from tidemark.session import work_dir

MOST_WORDS = 5
NO_LANGUAGE = "und"
BITMAP_BITS = 1 << 26
BLOCK_BITS = 1 << 15  # of one binary value that Spark's bitmap functions build
# Pairs held by a worker before they are counted, and phrases before their counts are passed on.
PAIRS_HELD, PHRASES_HELD = 4_000_000, 800_000
RANGES_PER_TASK = 4

# Marks that end a piece of text become a full stop, which then stands alone; tabs become blanks.
_MARKS = b".,;:!?\n\x0b\x0c\r"
_SPLIT = bytes.maketrans(_MARKS + b"\t", b"." * len(_MARKS) + b" ")
_END = hash_of(b".")
_MIX = np.uint64(0x9E3779B97F4A7C15)

Phrase = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """Words in order, lower-cased in A-Z, with a full stop wherever a piece ends."""
    plain = (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPLIT)
    return plain.replace(b".", b" . ").split() + [b"."]


def build_automaton(phrases: Iterable[tuple[Phrase, int]]) -> list[tuple]:
    """An acyclic automaton from sorted phrases with counts; its first state is the last one.

    A state is ``(weight if a phrase ends here or None, ((word, weight, state), ...))``.  Weights
    move towards the start as far as all phrases behind an arc share them.
    """
    states, known = [], {}
    path: list[list] = [[None, []]]  # states that later phrases may still extend
    last: Phrase = ()

    def finish(depth: int) -> None:
        while len(path) > depth:
            end, arcs = path.pop()
            state = (end, tuple(map(tuple, arcs)))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            if path:
                path[-1][1][-1][2] = known[state]

    for phrase, count in phrases:
        shared = 0
        while shared < len(last) and shared < len(phrase) and last[shared] == phrase[shared]:
            shared += 1
        finish(shared + 1)
        for depth in range(shared):
            arc, behind = path[depth][1][-1], path[depth + 1]
            extra = max(0, arc[1] - count)
            if extra:
                arc[1] -= extra
                for later in behind[1]:
                    later[1] += extra
                if behind[0] is not None:
                    behind[0] += extra
            count -= arc[1]
        for word in phrase[shared:]:
            path[-1][1].append([word, count, None])
            path.append([None, []])
            count = 0
        path[-1][0] = count
        last = phrase
    finish(0)
    # The start is never shared with an inner state, so that it comes last.
    if known[states[-1]] != len(states) - 1 or len(states) > 1 and any(
            target == len(states) - 1 for _, arcs in states for *_, target in arcs):
        states.append(states[-1])
    return states


def phrases_of(states: list[tuple]) -> Iterator[tuple[Phrase, int]]:
    """All phrases of an automaton with their counts, sorted."""

    def walk(state: int, before: Phrase, weight: int):
        end, arcs = states[state]
        if end is not None:
            yield before, weight + end
        for word, more, target in arcs:
            yield from walk(target, (*before, word), weight + more)

    return walk(len(states) - 1, (), 0)


def unite(automata: Iterable[list[tuple]], least: int = 1) -> list[tuple]:
    """One automaton with the summed counts of all; phrases below ``least`` are left out."""
    merged = groupby(heapq.merge(*map(phrases_of, automata)), key=lambda found: found[0])
    summed = ((phrase, sum(n for _, n in same)) for phrase, same in merged)
    return build_automaton(found for found in summed if found[1] >= least)


class Lookup:
    """Counts of single phrases in an automaton."""

    def __init__(self, states: list[tuple]):
        self.states = states
        self._arcs: dict[int, dict] = {}

    def count(self, phrase: Phrase) -> int:
        state, total = len(self.states) - 1, 0
        for word in phrase:
            if state not in self._arcs:
                self._arcs[state] = {w: (n, target) for w, n, target in self.states[state][1]}
            more, state = self._arcs[state][word]
            total += more
        return total + self.states[state][0]


def range_of(phrase: bytes, ranges: int) -> int:
    return hash_of(b" ".join(phrase.split(b" ", 2)[:2])) % ranges


def _texts_by_language(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
    found = defaultdict(list)
    for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
        found[lang].extend(words_of(text))
    return found


def _keys(lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``words`` are words, and hashes of each word and of each pair of neighbours."""
    hashes = np.fromiter(map(hash_of, words), np.uint64, len(words))
    of_lang = np.uint64(hash_of(lang.encode()))
    return hashes != _END, hashes ^ of_lang, (hashes[:-1] * _MIX + hashes[1:]) ^ of_lang


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and pair of neighbours occurs in a task's texts, by hash."""
    held, size = [], 0

    def counted():
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        table = pa.table({"key": keys.view(np.int32), "n": counts.astype(np.int64)})
        return table.to_batches(max_chunksize=100_000)

    for batch in batches:
        for lang, words in _texts_by_language(batch).items():
            inner, single, pairs = _keys(lang, words)
            # Half of each hash is enough: it has more bits than the bitmap tells apart.
            held += [k.astype(np.uint32) for k in (single[inner], pairs[inner[:-1] & inner[1:]])]
            size += len(held[-1]) + len(held[-2])
            if size > PAIRS_HELD:
                yield from counted()
                held, size = [], 0
    if size:
        yield from counted()


def frequent_keys(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with a bit for each word and pair that occurs ``least`` times or more.

    It has the same size however many there are.
    """
    counts = texts.mapInArrow(count_keys, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))
    bit = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1))
    blocks = counts.where(F.col("n") >= least).groupBy(
        F.floor(bit / BLOCK_BITS).cast("int").alias("block")).agg(
        F.bitmap_construct_agg(bit % BLOCK_BITS).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, bits in blocks:
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(words: list[bytes], lang: str, bitmap: np.ndarray, counts: Counter) -> int:
    """Add the phrases of ``words`` that may be frequent to ``counts``; returns how many words
    there are.

    From each word the longest such phrase is counted, for all those that it begins with.
    """
    inner, single, pairs = _keys(lang, words)
    counts.update(compress(words, (inner & _marked(bitmap, single)).tolist()))
    joined = np.zeros(len(words) + MOST_WORDS, bool)
    joined[:len(pairs)] = inner[:-1] & inner[1:] & _marked(bitmap, pairs)
    starts = np.flatnonzero(joined)
    length, goes_on = np.ones(len(starts), int), np.ones(len(starts), bool)
    for step in range(MOST_WORDS - 1):
        goes_on &= joined[starts + step]
        length += goes_on
    counts.update(b" ".join(words[a:b]) for a, b in zip(starts.tolist(), (starts + length).tolist()))
    return int(inner.sum())


def count_texts(texts: DataFrame, bitmap: np.ndarray, ranges: int) -> DataFrame:
    """Counts of the phrases of each task by language and range, as one value for each range.

    The phrases are joined by line feeds, which no word holds.  The empty phrase counts all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)

        def counted():
            for lang, found in counts.items():
                dealt = defaultdict(list)
                for phrase in found:
                    dealt[range_of(phrase, ranges)].append(phrase)
                rows = [(lang, at, b"\n".join(phrases), np.array([found[p] for p in phrases]).tobytes())
                        for at, phrases in dealt.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["lang", "at", "phrases", "counts"])

        for batch in batches:
            for lang, words in _texts_by_language(batch).items():
                counts[lang][b""] += count_phrases(words, lang, shared.value, counts[lang])
            if sum(map(len, counts.values())) > PHRASES_HELD:
                yield from counted()
                counts.clear()
        yield from counted()

    return texts.mapInArrow(count, "lang string, at long, phrases binary, counts binary")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                             schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)],
                                         schema=schema)


def _with_beginnings(counts: Counter, least: int = 1) -> list[tuple[Phrase, int]]:
    """Sorted counts of the phrases in ``counts`` and of all that they begin with, from two words on.

    A phrase occurs no more often than what it begins with, so the search for longer ones ends
    where a beginning occurs less than ``least`` times.
    """
    found: dict[Phrase, int] = {}
    left = [(tuple(text.split(b" ")) if text else (), n) for text, n in counts.items()]
    for length in range(2, MOST_WORDS + 1):
        sums: Counter = Counter()
        for words, n in left:
            sums[words[:length]] += n
        frequent = {phrase: n for phrase, n in sums.items() if n >= least}
        found |= frequent
        left = [row for row in left if len(row[0]) > length and row[0][:length] in frequent]
    return sorted(found.items())


def automaton_of(counted: Iterable[tuple[bytes, int]], least: int, held: int = PHRASES_HELD
                 ) -> list[tuple]:
    """One automaton from counts of phrases in any order, repeats included, as in ``unite``.

    At most ``held`` phrases are counted together.
    """
    parts, counts = [], Counter()
    for phrase, n in counted:
        if len(counts) == held:
            parts.append(build_automaton(_with_beginnings(counts)))
            counts = Counter()
        counts[phrase] += n
    if parts:
        return unite([*parts, build_automaton(_with_beginnings(counts))], least)
    return build_automaton(_with_beginnings(counts, least))


def build_ranges(counts: DataFrame, least: int) -> DataFrame:
    """One automaton per language and range, with the phrases that occur ``least`` times or more."""
    schema = pa.schema([("lang", pa.string()), ("at", pa.int64()), ("automaton", pa.binary())])

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of a range follow each other, so only one range is held at a time.
        for (lang, at), same in groupby(_rows(batches), key=lambda row: row[:2]):
            counted = (found for *_, phrases, counts in same for found in zip(
                phrases.split(b"\n"), np.frombuffer(counts, np.int64).tolist()))
            states = automaton_of(counted, least)
            yield from _batches(iter([(lang, at, pickle.dumps(states))]), schema)

    return counts.repartition("lang", "at").sortWithinPartitions("lang", "at").mapInArrow(
        built, "lang string, at long, automaton binary")


def list_phrases(automata: DataFrame) -> DataFrame:
    """Phrases of all automata with their number of words and count."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()),
                        ("a", pa.int64())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((lang, b" ".join(phrase).decode("utf-8", "replace"), len(phrase), n)
                         for lang, _, data in _rows(batches)
                         for phrase, n in phrases_of(pickle.loads(data))), schema)

    return automata.select("lang", "at", "automaton").mapInArrow(
        listed, "lang string, phrase string, words int, a long")


def look_up(automata: DataFrame, parts: DataFrame, ranges: int) -> DataFrame:
    """``parts`` (``lang``, ``phrase``, ``cut``, ``part``) with the count ``f`` of each part.

    Parts travel to the automaton of their range, which comes first there.
    """
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("cut", pa.int32()),
                        ("part", pa.string()), ("f", pa.int64())])

    @F.pandas_udf("long")
    def range_at(part):
        return part.map(lambda text: range_of(text.encode(), ranges))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers():
            table = None
            for lang, _, automaton, phrase, cut, part in _rows(batches):
                if automaton is not None:
                    table = Lookup(pickle.loads(automaton))
                else:
                    yield lang, phrase, cut, part, table.count(tuple(part.encode().split(b" ")))
        return _batches(answers(), schema)

    asked = parts.withColumn("at", range_at("part"))
    both = automata.unionByName(asked, allowMissingColumns=True).select(
        "lang", "at", "automaton", "phrase", "cut", "part")
    return both.repartition("lang", "at").sortWithinPartitions(
        "lang", "at", F.col("automaton").isNull()).mapInArrow(
        answered, "lang string, phrase string, cut int, part string, f long")


def score_phrases(phrases: DataFrame, automata: DataFrame, ranges: int) -> DataFrame:
    """Phrases of two words and more with the score of their weakest cut.

    The score is 1000 times the phrase's count over the count expected of its two parts, rounded
    down; it is computed in whole numbers of up to 38 digits.
    """
    several = phrases.where("words > 1")
    split = F.split("phrase", " ")
    cut = several.select("lang", "phrase", "a", split.alias("w"),
                         F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    left = F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ")
    right = F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ")
    cut = cut.select("lang", "phrase", "a", "cut", left.alias("left"), right.alias("right"))
    parts = cut.select("lang", "phrase", "cut", F.explode(F.array_distinct(F.array("left", "right")))
                       .alias("part"))
    counts = look_up(automata, parts, ranges)
    known = cut.join(counts, ["lang", "phrase", "cut"]).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("part") == F.col("left"), F.col("f"))).alias("l"),
        F.max(F.when(F.col("part") == F.col("right"), F.col("f"))).alias("r"))
    totals = phrases.where("words = 0").select("lang", F.col("a").alias("n"))
    exact = known.join(totals, "lang").withColumn("score", F.expr(
        "(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0)))"
        " div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("c")
    return exact.groupBy("lang", "phrase", "a", "n").agg(weakest).select(
        "lang", "phrase", "a", "c.l", "c.r", "n", "c.score")


def whole_phrases(scored: DataFrame) -> DataFrame:
    """Phrases that also occur outside every longer phrase they are part of.

    A phrase that only occurs within a longer one does so within one that is a word longer.
    """
    words = F.split("phrase", " ")
    shorter = [F.array_join(F.slice(words, start, F.size(words) - 1), " ") for start in (1, 2)]
    inside = scored.where(F.size(words) > 2).select(
        "lang", F.explode(F.array(*shorter)).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    return scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100,
                      best: int = 2000) -> DataFrame:
    """The ``best`` phrases per language among those that occur ``least`` times or more."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    ranges = RANGES_PER_TASK * max(1, texts.rdd.getNumPartitions())
    path = work_dir(spark, "collocations")
    counts = count_texts(texts, frequent_keys(texts, least), ranges)
    build_ranges(counts, least).write.parquet(f"{path}/automata")
    automata = spark.read.parquet(f"{path}/automata")
    list_phrases(automata).write.parquet(f"{path}/phrases")
    scored = score_phrases(spark.read.parquet(f"{path}/phrases"), automata, ranges)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return whole_phrases(scored).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                      "a", "l", "r", "n", "score")
