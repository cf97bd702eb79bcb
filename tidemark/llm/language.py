"""Language identification by cross-parsing against labelled text.

A suffix automaton per language recognises every substring of that language's sample
words.  A text is parsed into the longest phrases the automaton knows; the language that
needs the fewest phrases, each costed at the bits that point into its sample, wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
# Labelled text that one language's automaton is built from; the sample is the only part
# of the corpus that the model sees.
SAMPLE_CHARS = 40_000
SAMPLE_DOCS = 200
# Distinct words remembered by one Python worker, in characters.
CACHE_CHARS = 2_000_000

_WORD = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """Every substring of ``text``, as one transition table per state."""

    def __init__(self, text: str):
        self.edges: list[dict[str, int]] = [{}]
        link, longest, last = [-1], [0], 0
        for ch in text:
            state = len(self.edges)
            self.edges.append({})
            longest.append(longest[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and ch not in self.edges[at]:
                self.edges[at][ch] = state
                at = link[at]
            if at >= 0:
                known = self.edges[at][ch]
                if longest[known] == longest[at] + 1:
                    link[state] = known
                else:  # split: the shorter contexts of ``known`` get a state of their own
                    copy = len(self.edges)
                    self.edges.append(dict(self.edges[known]))
                    longest.append(longest[at] + 1)
                    link.append(link[known])
                    while at >= 0 and self.edges[at].get(ch) == known:
                        self.edges[at][ch] = copy
                        at = link[at]
                    link[known] = link[state] = copy
            last = state

    def phrases(self, text: str) -> int:
        """Number of longest-match phrases that ``text`` falls into."""
        edges, start = self.edges, self.edges[0]
        state, count = -1, 0
        for ch in text:
            state = edges[state].get(ch, -1) if state >= 0 else -1
            if state < 0:
                count += 1
                state = start.get(ch, -1)
        return count


class LanguageModel:
    """One automaton per language, built when first used in a process."""

    def __init__(self, samples: dict[str, str]):
        self.samples = dict(sorted(samples.items()))
        self._parsers: list[SuffixAutomaton] = []
        # Words share few combinations of phrase counts, so each is kept as a number.
        self._known: dict[str, int] = {}
        self._known_chars = 0
        self._kinds: dict[tuple[int, ...], int] = {}
        self._costs = np.zeros((0, len(self.samples)))

    def __getstate__(self):
        return self.samples

    def __setstate__(self, samples):
        self.__init__(samples)

    def _kind(self, word: str) -> int:
        """The number of the word's phrase counts, one count per language."""
        if not self._parsers:
            self._parsers = [SuffixAutomaton(s) for s in self.samples.values()]
        padded = f" {word} "
        counts = tuple([a.phrases(padded) for a in self._parsers])
        kind = self._kinds.setdefault(counts, len(self._kinds))
        if self._known_chars > CACHE_CHARS:
            self._known.clear()
            self._known_chars = 0
        self._known[word] = kind
        self._known_chars += len(word)
        return kind

    def detect(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and its lead over the runner-up, from 0 to 1."""
        words = _WORD.findall(text.lower()) if text else []
        if not words or not self.samples:
            return UNKNOWN, 0.0
        known, new = self._known, self._kind
        seen = np.bincount([known[w] if w in known else new(w) for w in words],
                           minlength=len(self._costs))
        if len(self._kinds) > len(self._costs):
            bits = [math.log2(len(s) + 2) for s in self.samples.values()]
            self._costs = np.array(list(self._kinds)) * bits
            seen = np.pad(seen, (0, len(self._costs) - len(seen)))
        totals = seen @ self._costs
        order = np.argsort(totals, kind="stable")
        runner_up = totals[order[1]] if len(order) > 1 else 2 * totals[order[0]]
        return list(self.samples)[order[0]], float(1 - totals[order[0]] / runner_up)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS
                    ) -> LanguageModel:
    """Build a model from a bounded sample of labelled texts.

    Per language, the ``sample_docs`` distinct texts with the lowest hashes are taken, and
    their distinct words fill at most ``sample_chars`` characters.  Rows without text or
    language are ignored; without any labelled row, every text is ``und``.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    # Only hashes are ranked; the texts behind the few that win are read in a second pass.
    # Ranking within parts of a language first leaves few of them for the task of the whole.
    chosen = rows.select("lang", "hash", F.pmod("hash", F.lit(16)).alias("part")).distinct()
    for group in (["lang", "part"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= sample_docs)
    chosen = chosen.select("lang", "hash")
    words = F.expr(r"array_distinct(regexp_extract_all(lower(text), '\\p{L}+', 0))")
    sample = (rows.join(F.broadcast(chosen), ["lang", "hash"])
              .select("lang", "hash", F.slice(words, 1, sample_chars // 8).alias("words"))
              .dropDuplicates(["lang", "hash"]).orderBy("lang", "hash"))
    samples: dict[str, dict[str, None]] = {}
    size: dict[str, int] = {}
    for row in sample.toLocalIterator():
        seen = samples.setdefault(row["lang"], {})
        for word in row["words"]:
            if word not in seen and size.get(row["lang"], 0) + len(word) < sample_chars:
                seen[word] = None
                size[row["lang"]] = size.get(row["lang"], 0) + len(word) + 1
    return LanguageModel({k: f" {' '.join(v)} " for k, v in samples.items() if v})


def language_detector(model: LanguageModel):
    """A function of a text column that gives a struct ``(lang, score)`` for each text.

    NULL, empty and letterless texts are ``und`` with score 0; equal costs go to the
    language that sorts first.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame([known.detect(t) for t in texts], columns=["lang", "score"])

    return detect


def detect_language(model: LanguageModel, text: Column | str) -> Column:
    """The language and score of each text, as ``language_detector`` gives them."""
    return language_detector(model)(text)


def in_training_fold(doc_id: Column) -> Column:
    """True for the two thirds of documents whose id hash leaves them for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1
