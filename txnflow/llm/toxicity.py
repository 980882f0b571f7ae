"""Toxicity by a weighted lexicon.

Texts are folded first: case, letters of other scripts that look Latin, and digits or signs used
as letters. An Aho-Corasick automaton then finds the lexicon's terms where a word begins with one.
Hits inside an exception phrase don't count. The sum of the terms' weights, for the length of the
text, gives a score from 0 to 1.

The lexicon starts from a short list of insults. Labelled documents add terms and weights: word
beginnings that many toxic documents hold and clean ones hardly do. Learning reads at most
``TOXIC_ROWS`` and ``CLEAN_ROWS`` labelled documents; scoring reads whole texts.

Null and empty texts score 0. Repeated rows score alike. Rows without a label teach nothing; if
labels contradict each other for one id, it counts as toxic. With no labels the short list is used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from types import ModuleType

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.labels import held_out, labelled_texts
from txnflow.llm.staging import staged
from txnflow.sources.tables import read_table

# Insults that count without any labels; the weight is that of an average learned term.
INSULTS = ["bastard", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
# Phrases in which such a word is no insult.
EXCEPTIONS = ["clown fish", "clownfish", "pond scum", "trash bag", "trash bin", "trash can"]

# Signs and letters of other scripts that stand in for Latin letters.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
CYRILLIC = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d"}
GREEK = {"α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
FOLDED = str.maketrans(SIGNS | CYRILLIC | GREEK | {chr(0xFF41 + k): chr(97 + k) for k in range(26)})

TOXIC_ROWS, CLEAN_ROWS = 4_000, 8_000  # labelled documents to learn from
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], "u8")  # each orders phrases anew
PREFIX = range(4, 13)  # letters of a word's beginning that can be a term
LEAST_TEXTS = 3  # toxic documents below which the log-odds' error can't be estimated
LEAST_EVIDENCE = 1.5  # lower bound of a learned term's log-odds
MIDDLE = 0.8  # hits per 1,000 words that score one half
WORD_CHARS = 6  # characters of an average word, with the space
SHORT = 600  # characters added to every length, so that one hit in a short text isn't all
TOXIC = 0.7


def fold(text: str) -> str:
    return text.lower().translate(FOLDED)


def _beginnings(text: str) -> set[str]:
    words = set(re.findall(r"[^\W\d_]{4,}", fold(text)))
    return {w[:n] for w in words for n in PREFIX if n <= len(w)}


class Lexicon:
    """Terms with weights, as an automaton that is built where it is used."""

    def __init__(self, weights: dict[str, float], exceptions: list[str] = EXCEPTIONS):
        self.weights, self.exceptions, self.automaton = weights, exceptions, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def _build(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        automaton.make_automaton()
        return automaton

    def score(self, text: str | None) -> float:
        if not text or not self.weights:
            return 0.0
        if self.automaton is None:
            self.automaton = self._build()
        text = fold(text)
        hits, excused = [], []
        for end, (length, weight) in self.automaton.iter(text):
            start = end - length + 1
            if start == 0 or not text[start - 1].isalpha():
                if weight is None:
                    excused.append((start, end))
                else:
                    hits.append((start, weight))
        total = sum(w for at, w in hits if not any(a <= at <= b for a, b in excused))
        density = 1000 * WORD_CHARS * total / (len(text) + SHORT)
        return density / (density + MIDDLE)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds signatures: near copies of a text share at least one, and other texts hardly ever do."""
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            words = (text or "").split()
            phrases = set(zip(words, words[1:], words[2:], words[3:])) or {tuple(words)}
            hashes = np.array([xxhash.xxh64_intdigest(" ".join(p)) for p in phrases], "u8")
            least = [int((hashes * m).min()) for m in MIXERS]
            found.append([f"{i}{j} {least[i]} {least[j]}" for i, j in combinations(range(len(least)), 2)])
        yield batch.append_column("signatures", pa.array(found, pa.list_(pa.string())))


def _without_near_copies(texts: DataFrame) -> DataFrame:
    """``texts`` (text, toxic) without those that share a signature with an earlier one: words that
    only copies of one text hold are no evidence."""
    rows = staged(texts.mapInArrow(_signed, "text string, toxic int, signatures array<string>").withColumn("row", F.monotonically_increasing_id()), "labelled")
    firsts = rows.select("row", "toxic", F.explode("signatures").alias("signature")).groupBy("toxic", "signature").agg(F.min("row").alias("row"))
    # A text that comes first for all of its signatures is kept.
    kept = firsts.groupBy("row").count().where(F.col("count") == len(MIXERS) * (len(MIXERS) - 1) // 2)
    return staged(rows.join(F.broadcast(kept), "row", "left_semi").select("text", "toxic"), "labelled-once")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many clean texts hold each term."""
    counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(_beginnings(text or ""))
    for toxic, found in enumerate(counts):
        n = pa.array(found.values(), pa.int64())
        none = pa.array([0] * len(n), pa.int64())
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()), "toxic": n if toxic else none, "clean": none if toxic else n})


def _log_odds(n, m, toxic: int, clean: int, of: ModuleType = math) -> tuple:
    """Lower bound and estimate of the log-odds of a term that ``n`` of the toxic and ``m`` of the
    clean texts hold. ``of`` has the functions: for numbers, or for columns."""
    odds = of.log((n + 0.5) / (toxic + 1)) - of.log((m + 0.5) / (clean + 1))
    return odds - 1.64 * of.sqrt(1 / (n + 0.5) + 1 / (m + 0.5)), odds


def choose_terms(toxic: dict[str, int], clean: dict[str, int]) -> dict[str, float]:
    """Weights of the terms that tell toxic from clean texts, 1 on average. Of terms that begin
    alike, the one with the strongest evidence stands for all."""
    evidence = {}
    for term, n in toxic.items():
        if term:
            bound, odds = _log_odds(n, clean.get(term, 0), toxic[""], clean.get("", 0))
            if bound >= LEAST_EVIDENCE:
                evidence[term] = (round(bound, 6), len(term), odds)
    chosen: dict[str, float] = {}
    for term in sorted(evidence, key=lambda t: (*(-x for x in evidence[t][:2]), t)):
        if not any(term.startswith(c) or c.startswith(term) for c in chosen):
            chosen[term] = evidence[term][2]
    mean = sum(chosen.values()) / max(1, len(chosen))
    return {t: w / mean for t, w in chosen.items()}


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon of the short list and of terms learned from ``labels`` (doc_id, toxic)."""
    texts = labelled_texts(docs, labels, "toxic", TOXIC_ROWS, CLEAN_ROWS).select("text", F.col("label").alias("toxic"))
    texts = _without_near_copies(texts)
    toxic, clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = texts.select("text", "toxic").mapInArrow(_counted, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    bound, _ = _log_odds(F.col("toxic"), F.col("clean"), toxic, clean, F)
    # Rounding may differ between the two log functions, so terms on the edge are left to choose_terms.
    found = counts.where((F.col("toxic") >= LEAST_TEXTS) & (bound >= LEAST_EVIDENCE - 1e-9)).collect()
    weights = choose_terms({r.term: r.toxic for r in found} | {"": toxic}, {r.term: r.clean for r in found} | {"": clean})
    return Lexicon({t: 1.0 for t in INSULTS if not any(t.startswith(w) for w in weights)} | weights)


def _scored(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [lexicon.score(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})


def _accepted(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array([lexicon.score(t.as_py()) < threshold for t in batch["text"]], pa.bool_()))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, threshold: float = TOXIC) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out (its label taught nothing), score and predicted."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    scored = rows.mapInArrow(partial(_scored, lexicon=lexicon), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = TOXIC) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.mapInArrow(partial(_accepted, lexicon=lexicon, threshold=threshold), docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_scores(docs, learn_lexicon(docs, read_table(spark, data_dir, "labels")))
