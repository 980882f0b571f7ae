"""Byte-level BPE: texts to token ids and back, for tokenizer files in the tokenizers format.

A batch of texts is split into words with array operations, and each distinct word is encoded
once. New words are encoded together: the symbols of all of them lie in one flat array, and each
round merges every word's lowest-rank pair. Ranks are found by binary search over the sorted keys
of all pairs that can merge. Results equal those of the tokenizers library.

A null text is an empty one. Decoding unknown ids gives no bytes for them, and bytes that are not
valid UTF-8 become replacement characters. The tokenizer file is read by the driver only.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from txnflow.sources.tables import read_table

CHUNK_BYTES = 1_000_000  # text that is split into words at a time
KEPT_WORDS = 600_000  # encoded words that a Python worker remembers, about 90 MB

NEVER = np.iinfo("i4").max
LETTER, NUMBER, SPACE, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
LAST_PLANE = 0x40000  # no letters or numbers from here on
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]  # after an apostrophe, these make a word


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for each code point.

    Characters that Python's tables do not know yet are those that the tokenizers library takes out
    of a text along with its letters or numbers.
    """
    known = [unicodedata.category(chr(c)) for c in range(LAST_PLANE)]
    kinds = np.full(sys.maxunicode + 1, OTHER, "u1")
    kinds[:LAST_PLANE] = [{"L": LETTER, "N": NUMBER}.get(k[0], OTHER) for k in known]
    kinds[WHITE_SPACE] = SPACE
    new = "".join(chr(c) for c, k in enumerate(known) if k == "Cn")
    for name, kind in (("L", LETTER), ("N", NUMBER)):
        others = Replace(Regex(rf"\p{{{name}}}+"), "").normalize_str(new)
        kinds[[ord(c) for c in set(new) - set(others)]] = kind
    return kinds


def word_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether a word starts at each of ``chars``, the code points of all texts in a row.

    ``texts`` marks the first character of each text. Words are contractions; letters, numbers
    or other characters, each run with one blank before it; and other white space.
    """
    kind = _kinds()[chars]
    start = texts.copy()
    start[1:] |= kind[1:] != kind[:-1]
    after_space = np.zeros(len(chars), bool)  # a run that follows white space in the same text
    after_space[1:] = start[1:] & ~texts[1:] & (kind[:-1] == SPACE)
    run = np.flatnonzero(after_space)
    start[run - 1] = True
    start[run[chars[run - 1] == 0x20]] = False
    quotes = np.flatnonzero((chars == 0x27) & start)
    end = np.append(np.flatnonzero(texts), len(chars))
    end = end[np.searchsorted(end, quotes, "right")]
    for letters in CONTRACTIONS:
        fits = quotes + len(letters) < end
        for k, c in enumerate(letters, 1):
            fits[fits] = chars[quotes[fits] + k] == ord(c)
        start[quotes[fits] + 1] = False
        after = quotes[fits] + 1 + len(letters)
        start[after[after < end[fits]]] |= kind[after[after < end[fits]]] == LETTER
    return start


def split_words(texts: list[str], special: dict[str, int]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts as UTF-8, and where each text's words begin. A special token in a
    text is a word, and what stands beside it is split as texts of their own."""
    joined = "".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, texts), "i8", len(texts))
    first = np.append(0, np.cumsum(lengths))
    begins = np.zeros(len(chars) + 1, bool)
    begins[first] = True
    tokens = []
    for token in special:
        at = joined.find(token)
        while at >= 0:
            inside = begins[at + 1: at + len(token)].any()
            if not inside:
                tokens.append((at, at + len(token)))
            at = joined.find(token, at + (1 if inside else len(token)))
    for a, b in tokens:
        begins[[a, b]] = True
    start = word_starts(chars, begins[:-1])
    for a, b in tokens:
        start[a + 1: b] = False
    starts = np.flatnonzero(start)
    width = 1 + (chars >= 0x80).astype("i4") + (chars >= 0x800) + (chars >= 0x10000)
    at = np.append(0, np.cumsum(width, dtype="i4")).astype("i4")
    offsets = np.append(at[starts], at[-1]).astype("i4")
    data = pa.py_buffer(joined.encode())
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), data])
    return words.dictionary_encode(), np.searchsorted(starts, first)


class Vocabulary:
    """Tokens and merges of a tokenizer file, as arrays."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            data = f.read()
        self.digest, spec = hashlib.sha256(data).hexdigest(), json.loads(data)
        # Printable bytes stand for themselves, the others for code points from 256 on.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in own]
        char = {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(other)}
        byte = {c: b for b, c in char.items()}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.of_byte = np.array([ids[char[b]] for b in range(256)], "i8")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], "i8")
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype("i4")  # a merge's rank is its line
        self.merged = np.array([ids[a + b] for a, b in pairs], "i4")[order]
        token = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, k in ids.items():
            token[k] = bytes(byte[c] for c in text)
        for text, k in self.special.items():
            token[k] = text.encode()
        self.tokens = pa.array([*token, b""], pa.binary())  # the last stands for unknown ids

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        lengths = np.diff(np.frombuffer(words.buffers()[1], "i4")[words.offset: words.offset + len(words) + 1])
        flat = np.frombuffer(b"".join(values_of(words)), "u1")
        symbol, word = self.of_byte[flat], np.repeat(np.arange(len(words), dtype="i4"), lengths)
        rank, into = np.full(len(symbol), NEVER, "i4"), np.zeros(len(symbol), "i4")
        changed, done = np.arange(len(symbol)), []
        while len(symbol):
            # Only pairs next to a merge are new; the others keep their ranks.
            changed = changed[changed < len(symbol) - 1]
            key = symbol[changed] << 32 | symbol[changed + 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[changed + 1] == word[changed])
            rank[changed], into[changed] = np.where(known, self.ranks[at], NEVER), self.merged[at]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ended = lowest == NEVER
            left = np.flatnonzero((rank == lowest) & ~ended)
            # In a run such as "aaaa" every other pair merges, from the left.
            place = np.arange(len(left))
            run = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) > 1, place, 0))
            left = left[(place - run) % 2 == 0]
            symbol[left], rank[left] = into[left], NEVER
            done.append((word[ended], symbol[ended]))
            keep = ~ended
            keep[left + 1] = False
            now = np.cumsum(keep) - 1
            symbol, word, rank, into = symbol[keep], word[keep], rank[keep], into[keep]
            beside = np.zeros(len(symbol) + 1, bool)
            beside[now[left]] = beside[now[left] - 1] = True
            changed = np.flatnonzero(beside)
            rank[-1:] = NEVER
        if not done:
            return np.zeros(0, "i4"), lengths * 0
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbol[np.argsort(word, kind="stable")].astype("i4"), np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the id lists that ``offsets`` cut from ``ids``."""
        known = np.where((ids >= 0) & (ids < len(self.tokens) - 1), ids, len(self.tokens) - 1)
        parts = self.tokens.take(pa.array(known))
        at = np.frombuffer(parts.buffers()[1], "i4")[: len(parts) + 1][offsets] if len(parts) else offsets * 0
        data = parts.buffers()[2] or pa.py_buffer(b"")
        raw = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(at.astype("i4")), data])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


def values_of(words: pa.Array) -> list:
    """What ``to_pylist`` gives for an array without nulls, in a tenth of the time."""
    return words.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes texts word by word and remembers words. ``encode_words`` encodes new ones."""

    def __init__(self, special: dict[str, int], encode_words, kept_words: int):
        self.special, self.encode_words, self.kept_words = special, encode_words, kept_words
        self.slots: dict[bytes, int] = {}
        self.ids, self.lengths = np.zeros(0, "i4"), np.zeros(0, "i8")

    def _forget(self, present: list[bytes]) -> None:
        """Forget all words but those ``present``, which tend to be the frequent ones."""
        kept = [w for w in present if w in self.slots]
        slot = np.fromiter(map(self.slots.__getitem__, kept), "i8", len(kept))
        self.ids, _ = self._ids_of(slot)
        self.lengths, self.slots = self.lengths[slot], {w: k for k, w in enumerate(kept)}

    def _ids_of(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of remembered words in a row, and where each word's end."""
        begin, lengths = (np.cumsum(self.lengths) - self.lengths)[slot], self.lengths[slot]
        ends = np.cumsum(lengths)
        source = np.repeat(begin - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[source], ends

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (with the end)."""
        words, first = split_words(texts, self.special)
        found = values_of(words.dictionary)
        if len(self.slots) + len(found) > self.kept_words:
            self._forget(found)
        slots = np.fromiter(map(self.slots.get, found, repeat(-1)), "i8", len(found))
        new = np.flatnonzero(slots < 0)
        if len(new):
            ids, lengths = self.encode_words(pa.array([found[k] for k in new], pa.binary()))
            slots[new] = np.arange(len(self.lengths), len(self.lengths) + len(new))
            self.slots.update(zip((found[k] for k in new), slots[new].tolist(), strict=True))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            for token, k in self.special.items():
                if (slot := self.slots.get(token.encode(), -1)) >= slots[new[0]]:
                    self._replace(slot, k)
        ids, ends = self._ids_of(slots[words.indices.to_numpy()])
        return ids, np.append(0, ends)[first]

    def _replace(self, slot: int, token: int) -> None:
        at = int(self.lengths[:slot].sum())
        self.ids = np.concatenate([self.ids[:at], [token], self.ids[at + self.lengths[slot]:]]).astype("i4")
        self.lengths[slot] = 1


_ENCODERS: dict[str, WordEncoder] = {}


def remembered(key: str, special: dict[str, int], encode_words, kept_words: int) -> WordEncoder:
    """The encoder that earlier tasks of this Python worker left, with the words it knows."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(special, encode_words, kept_words)
    return _ENCODERS[key]


def chunks(texts: pa.Array, chunk_size: int) -> Iterator[list[str]]:
    """The texts, nulls as empty ones, in lists of about ``chunk_size`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chunk_size:
            yield held
            held, size = [], 0
    yield held


def _tokenize(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, text: str, ids: str, decoded: str | None) -> Iterator[pa.RecordBatch]:
    encoder = remembered(vocabulary.digest, vocabulary.special, vocabulary.encode_words, KEPT_WORDS)
    for batch in batches:
        row = 0
        for texts in chunks(batch[text], CHUNK_BYTES):
            values, offsets = encoder.encode(texts)
            part = batch.slice(row, len(texts))
            row += len(texts)
            part = part.append_column(ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())))
            yield part.append_column(decoded, vocabulary.decode(values, offsets)) if decoded else part


def _detokenize(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch[ids]
        values = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        yield batch.append_column(decoded, vocabulary.decode(values, np.append(0, np.cumsum(lengths))))


def _schema(df: DataFrame, **more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *(f"`{k}` {v}" for k, v in more.items())])


def tokenized(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of a text column and, if ``decoded`` names a column, the text that
    these ids give back. A column of these names is replaced."""
    df = df.drop(*[c for c in (ids, decoded) if c])
    more = {ids: "array<int>"} | ({decoded: "string"} if decoded else {})
    task = partial(_tokenize, vocabulary=Vocabulary(tokenizer), text=text, ids=ids, decoded=decoded)
    return df.mapInArrow(task, _schema(df, **more))


def detokenized(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the texts of a column of token ids. Null lists give empty texts."""
    df = df.drop(text)
    return df.mapInArrow(partial(_detokenize, vocabulary=Vocabulary(tokenizer), ids=ids, decoded=text), _schema(df, **{text: "string"}))


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas),
    decoded_sha256 (of the text that the ids give back) and, if asked for, token_ids."""
    coded = tokenized(docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text"), tokenizer, decoded="decoded")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *(["token_ids"] if keep_ids else []))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
