"""Spelling variants: rare words grouped under the frequent word they differ from by one letter.

Words are near if one inserted, deleted or replaced letter turns one into the other. A near pair
shares the first or the last half of its letters, so words meet in groups by these halves. A group
holds one bitset per position and letter, with a bit for each of its words. Many words at a time
then read their letters against all words of the group at once: shifted positions keep track of the
words that match so far without an error, or with one letter more, less or replaced. Bits are in
order of frequency, so the first bit left is the best near word, and no pairs are listed.

Groups have a bounded size at any number of words: halves that very many words share are dealt over
several groups, each part meeting each other.

Null texts have no words. Repeated rows and ties have defined results: repeated rows count again, and
of equally frequent near words the first in code point order holds. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.staging import staged
from txnflow.sources.tables import read_table

LEAST_LETTERS = 6
LEAST_COUNT = 5  # occurrences of a word that counts
MORE_FREQUENT = 5  # times that a word's form is more frequent than the word
GROUP_WORDS = 8192  # words that are compared with each other at a time, about
LONG_WORD = 64  # longer words get groups of their own, so that bitsets stay few
CHUNK = 256  # words that read a group's bitsets at a time

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FOUND = "word string, n_near long, order long, form string"


def latin_words(text: Column, least_letters: int = LEAST_LETTERS) -> Column:
    """Runs of Latin letters in a text, A-Z in lower case, without those that are too short."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}"), F.lit(0))
    return F.when(text.rlike("[A-Z]"), F.transform(runs, lambda w: F.translate(w, CAPITALS, CAPITALS.lower()))).otherwise(runs)


def word_counts(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words in ``words``, one row per occurrence, that are long and frequent enough."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class LetterIndex:
    """Bitsets over ``words`` for each position and letter, and for each class of words."""

    def __init__(self, chars: np.ndarray, lengths: np.ndarray, classes: np.ndarray):
        word = np.repeat(np.arange(len(lengths)), lengths)
        self.codes, row = np.unique(self.code(np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths), chars), return_inverse=True)
        self.rows = self._bitsets(len(self.codes), row, word, len(lengths))
        self.classes, row = np.unique(classes, return_inverse=True)
        self.of_class = self._bitsets(len(self.classes), row, np.arange(len(lengths)), len(lengths))

    @staticmethod
    def code(position: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return position.astype("i8") << 32 | letter

    @staticmethod
    def _bitsets(n: int, row: np.ndarray, bit: np.ndarray, bits: int) -> np.ndarray:
        """``n`` bitsets and an empty one after them."""
        sets = np.zeros((n + 1, -(-bits // 64)), "u8")
        np.bitwise_or.at(sets, (row, bit // 64), np.uint64(1) << (bit % 64).astype("u8"))
        return sets

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``position``."""
        code = self.code(np.full(len(letters), position), letters)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return self.rows[np.where(self.codes[at] == code, at, len(self.codes))]

    def members(self, wanted: int) -> np.ndarray:
        at = int(np.searchsorted(self.classes, wanted))
        return self.of_class[at if at < len(self.classes) and self.classes[at] == wanted else -1]

    def near(self, letters: np.ndarray, shorter: int, last_half: int) -> np.ndarray:
        """For each row of ``letters`` (words of one length), the bitset of its near words among
        those of class (``shorter``, ``last_half``): the lesser length of both, and which half they share."""
        length = letters.shape[1]
        exact = np.full((len(letters), self.rows.shape[1]), ~np.uint64(0))
        replaced, added, left_out = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        first_half = exact
        for k in range(length):
            here = self.at(k, letters[:, k])
            if shorter == length:
                replaced = replaced & here | exact
                added = (added | exact) & self.at(k + 1, letters[:, k])
            else:
                left_out = left_out & self.at(k - 1, letters[:, k]) | exact
            exact = exact & here
            if k + 1 == shorter // 2:
                first_half = exact
        if shorter == length:
            found = replaced & ~exact & self.members(class_of(shorter, last_half, length))
            found |= (added | exact) & self.members(class_of(shorter, last_half, length + 1))
        else:
            found = left_out & self.members(class_of(shorter, last_half, length - 1))
        # Pairs that share both halves count in the groups of the first half only.
        return found & ~first_half if last_half else found & first_half


def class_of(shorter, last_half, length):
    """One number for the class of a word in a group: see ``LetterIndex.near``."""
    return (shorter * 2 + last_half) * 2 + (length - shorter)


def _compare(table: pa.Table) -> pa.Table:
    """Number of near words and the best one, for each word of a group that looks for some."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words = table["word"].to_pylist()
    lengths = np.fromiter(map(len, words), "i8", len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("i8")
    begin = np.cumsum(lengths) - lengths
    n, shorter, last_half = (table[c].to_numpy() for c in ("n", "shorter", "last_half"))
    classes = class_of(shorter.astype("i8"), last_half, lengths)
    held = np.flatnonzero(table["held"].to_numpy())
    if not len(held):
        return pa.table({c.split()[0]: [] for c in FOUND.split(", ")}).cast(_FOUND)
    index = LetterIndex(np.concatenate([chars[a: a + k] for a, k in zip(begin[held].tolist(), lengths[held].tolist())]),
                        lengths[held], classes[held])
    asked = np.flatnonzero(table["asks"].to_numpy())
    asked = asked[np.argsort(classes[asked], kind="stable")]
    rows, counts, best = [], [], []
    for same in np.split(asked, np.flatnonzero(np.diff(classes[asked])) + 1):
        for at in range(0, len(same), CHUNK):
            some = same[at: at + CHUNK]
            letters = chars[begin[some][:, None] + np.arange(lengths[some[0]])]
            found = index.near(letters, int(shorter[some[0]]), int(last_half[some[0]]))
            count = np.bitwise_count(found).sum(axis=1, dtype="i8")
            hit = np.flatnonzero(count)
            part = (found[hit] != 0).argmax(axis=1)
            value = found[hit, part]
            bit = np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1))
            rows.append(some[hit])
            counts.append(count[hit])
            best.append(held[part * 64 + bit])
    rows, counts, best = (np.concatenate(x) for x in (rows, counts, best))
    word = table["word"].combine_chunks()
    return pa.table({"word": word.take(pa.array(rows)), "n_near": counts, "order": -n[best], "form": word.take(pa.array(best))}).cast(_FOUND)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("order", pa.int64()), ("form", pa.string())])


def near_words(counts: DataFrame) -> DataFrame:
    """For each word of ``counts`` (word, n) that has near words: n_near, and the best one as ``form`` with ``form_n``."""
    length = F.length("word")

    def entry(shorter: Column, last_half: int) -> Column:
        half = F.floor(shorter / 2).cast("int")
        part = F.right("word", half) if last_half else F.left("word", half)
        return F.struct(shorter.alias("shorter"), F.lit(last_half).alias("last_half"),
                        F.xxhash64(shorter, F.lit(last_half), part).alias("half"))

    entries = counts.select("word", "n", F.inline(F.array(*[entry(length - less, side) for less in (0, 1) for side in (0, 1)])))
    groups = 1 + counts.count() * 4 // GROUP_WORDS
    # At most one row per GROUP_WORDS entries, so it can be sent to every task.
    common = entries.groupBy("half").count().where(F.col("count") > GROUP_WORDS).select(
        "half", F.ceil(F.col("count") / GROUP_WORDS).cast("int").alias("parts"))
    entries = entries.join(F.broadcast(common), "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word", F.lit("part")), F.col("parts")).cast("int")
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    pair = lambda asking, holding, asks, holds: F.struct(asking.alias("asking"), holding.alias("holding"), asks.alias("asks"), holds.alias("held"))
    true = F.lit(True)
    meets = F.concat(F.transform(parts, lambda p: pair(own, p, true, p == own)),
                     F.transform(F.filter(parts, lambda p: p != own), lambda p: pair(p, own, F.lit(False), true)))
    place = F.xxhash64("half", "asking", "holding")
    group = F.when(length > LONG_WORD, place).otherwise(F.pmod(place, F.lit(groups)))
    met = entries.select("*", F.inline(meets)).select("word", "n", "shorter", "last_half", "asks", "held", group.alias("group"))
    found = met.groupBy("group").applyInArrow(_compare, FOUND)
    best = F.min(F.struct("order", "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms from word to word ends."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(roots.join(further, "root", "left"), "roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Variants among ``words`` (word), one row per occurrence.

    Returns per word: its form (the most frequent near word, if frequent enough, else null), the
    root that forms lead to (the word itself if it has no form), n, n_near and form_n.
    """
    counts = staged(word_counts(words), "words")
    near = staged(counts.join(near_words(counts), "word", "left"), "near-words")
    known = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    roots = last_forms(near.where(known).select("word", "form"))
    return near.join(roots, "word", "left").select(
        "word", F.when(known, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(known, F.col("form_n")).alias("form_n"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, data_dir, "documents").select(F.explode(latin_words(F.col("text"))).alias("word")))
