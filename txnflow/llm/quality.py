"""Text quality by attention over passages.

A text is a bag of passages with one label for the whole. Every passage is encoded; a gate learns
from the labels how much each passage says about the text, and the weighted mean of the encodings
gives the score. So a few junk passages in a long text can decide, without labels for passages.

The model is small and is trained on the driver from at most ``GOOD_ROWS`` and ``POOR_ROWS``
labelled documents. Scoring reads whole texts, in parallel. Null and empty texts are one empty
passage and get a score as well. If no label may be learned from, every text scores one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.labels import held_out, labelled_texts
from txnflow.sources.tables import read_table

PASSAGE_WORDS = 150
FEATURES = 256 + 4
GOOD_ROWS, POOR_ROWS = 3_000, 2_000  # labelled documents to learn from
HIDDEN, GATE = 24, 12
EPOCHS, BATCH, RATE = 30, 128, 0.01
GOOD = 0.5


def passages(text: str | None) -> np.ndarray:
    """Features of each passage: how often each byte occurs, and how words repeat."""
    words = (text or "").split()
    rows = []
    for k in range(0, len(words) or 1, PASSAGE_WORDS):
        part = words[k: k + PASSAGE_WORDS]
        data = np.frombuffer(" ".join(part).encode(), "u1")
        n = max(1, len(part))
        repeats = sum(map(str.__eq__, part, part[1:]))
        rows.append(np.append(np.sqrt(np.bincount(data, minlength=256) / max(1, len(data))),
                              [len(set(part)) / n, repeats / n, len(data) / n / 20, len(part) / PASSAGE_WORDS]))
    return np.array(rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class PassageAttention:
    """Gated attention over the passages of a text, with one score per text."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        sizes = {"encode": (FEATURES, HIDDEN), "encode_at": (HIDDEN,), "view": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "score": (HIDDEN,), "score_at": ()}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if s and not k.endswith("_at") else np.zeros(s) for k, s in sizes.items()}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the texts whose passages begin at ``first`` in ``x``, with all steps."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_at"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        level = np.exp((view * gate) @ w["attend"])  # bounded: both factors are at most one
        share = level / np.add.reduceat(level, first)[of]
        mean = np.add.reduceat(share[:, None] * h, first)
        return {"h": h, "view": view, "gate": gate, "of": of, "share": share, "mean": mean, "p": _sigmoid(mean @ w["score"] + w["score_at"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log-loss, by weight."""
        w, s = self.weights, self.forward(x, first)
        out = (s["p"] - label) / len(label)
        pull = out[s["of"], None] * w["score"]
        about = np.einsum("ij,ij->i", pull, s["h"] - s["mean"][s["of"]]) * s["share"]  # by attention level
        view = about[:, None] * w["attend"] * s["gate"] * (1 - s["view"] ** 2)
        gate = about[:, None] * w["attend"] * s["view"] * s["gate"] * (1 - s["gate"])
        h = (s["share"][:, None] * pull + view @ w["view"].T + gate @ w["gate"].T) * (1 - s["h"] ** 2)
        return {"encode": x.T @ h, "encode_at": h.sum(0), "view": s["h"].T @ view, "gate": s["h"].T @ gate,
                "attend": (s["view"] * s["gate"]).T @ about, "score": s["mean"].T @ out, "score_at": out.sum()}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> PassageAttention:
        """Adam over shuffled batches of texts, given as the features of their passages."""
        rng, step = np.random.default_rng(2), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(EPOCHS if len(texts) else 0):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), BATCH):
                some = [texts[i] for i in order[k: k + BATCH]]
                first = np.cumsum([0, *map(len, some[:-1])])
                step += 1
                for name, g in self.gradients(np.concatenate(some), first, labels[order[k: k + BATCH]]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.999 * square[name] + 0.001 * g**2
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] = self.weights[name] - RATE * change
        if not len(texts):
            self.weights["score"] = self.weights["score"] * 0
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = [passages(t) for t in texts]
        return self.forward(np.concatenate(found), np.cumsum([0, *map(len, found[:-1])]))["p"] if found else np.zeros(0)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [passages(t.as_py()).astype("f4").tobytes() for t in batch["text"]]
        yield batch.drop_columns("text").append_column("passages", pa.array(found, pa.binary()))


def learn_quality(docs: DataFrame, labels: DataFrame) -> PassageAttention:
    """Model of ``labels`` (doc_id, quality). The driver gets the features of a bounded sample."""
    sample = labelled_texts(docs, labels, "quality", GOOD_ROWS, POOR_ROWS).select(F.col("doc_id").cast("long"), "text", "label")
    rows = sample.mapInArrow(_encoded, "doc_id long, label int, passages binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.passages))
    texts = [np.frombuffer(r.passages, "f4").reshape(-1, FEATURES).astype("f8") for r in rows]
    return PassageAttention().fit(texts, np.array([r.label for r in rows], "f8"))


def _scored(batches: Iterator[pa.RecordBatch], model: PassageAttention) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            scores = model.score(part["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": pa.array(scores, pa.float64())})


def quality_scores(docs: DataFrame, model: PassageAttention, threshold: float = GOOD) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out (its label taught nothing), score and predicted."""
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    scored = rows.mapInArrow(partial(_scored, model=model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality_scores(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))
