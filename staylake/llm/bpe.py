"""Byte-level BPE encoding and decoding over a trie of distinct words.

The last token of a prefix decides how the prefix continues: an encoding is
right when each pair of neighbouring tokens could stand side by side, and every
prefix has exactly one such encoding.  So a walk over the trie of a batch's
distinct words stores one last token per node, words that begin alike share that
work, and a word's ids are read off by stepping back from its last node.  The
last token and the next byte mostly tell the next node's token; it is tried first.

Results equal those of the ``tokenizers`` library for the same file, without
truncation, padding and added special tokens.  Null texts count as empty and
give no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from staylake.llm.textbatch import append_columns

#: How the byte-level pre-tokenizer cuts a text into words; frequent kinds are tried first.
WORD_PATTERN = (r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]++"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 100_000


def _byte_of_letter() -> dict[str, int]:
    """The printable stand-in letters that vocabulary files write for the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class ByteBpe:
    """A tokenizer file's vocabulary and merges, with a bounded cache of encoded words."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model, pre = config["model"], config["pre_tokenizer"]
        if model["type"] != "BPE" or not pre or pre["type"] != "ByteLevel" or pre["add_prefix_space"] \
                or config["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE files are supported")
        letters = _byte_of_letter()
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._specials = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self._words = regex.compile(WORD_PATTERN)

        vocab = model["vocab"]
        size = max([*vocab.values(), *special.values()]) + 1
        self.pieces: list[bytes] = [b""] * size
        for text, i in vocab.items():
            if text not in special:
                self.pieces[i] = bytes(letters[c] for c in text)
        for text, i in special.items():
            self.pieces[i] = text.encode()
        self.names = [str(i) for i in range(size)]
        self._sizes = list(map(len, self.pieces))

        self._rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = vocab[left], vocab[right]
            self._rank[a, b] = rank
            parts.setdefault(vocab[left + right], (a, b, rank))
        self._parts = parts
        # Only bytes and merged tokens can come out of merging.
        self._ids = {self.pieces[i]: i for t, i in vocab.items()
                     if t not in special and (i in parts or len(self.pieces[i]) == 1)}
        self._tails = {p[k:] for p in self._ids for k in range(1, len(p))}
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._beside: dict[int, bool] = {}
        self._next: dict[int, int] = {}  # last token and next byte -> last token found after them
        self._fixed = {text: (i,) for text, i in special.items()}
        self._cache: dict[str, tuple[int, ...]] = dict(self._fixed)
        self._returning: set[str] = set()  # cached words met again later; a full cache keeps only these

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens at one edge of ``token`` while it was merged, with the rank that ends each."""
        known = self._edges.get((token, side))
        if known is None:
            known, ends = [], float("inf")
            while True:
                known.append((token, ends))
                if token not in self._parts:
                    break
                part = self._parts[token]
                ends, token = part[2], part[side]
            known.reverse()
            self._edges[known[-1][0], side] = known
        return known

    def _can_stand_beside(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two tokens.

        While both sides grow from single bytes, the two tokens that touch the
        border merge if their rank comes before either is merged away from it.
        Equal ranks go from left to right.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        fits = True
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self._rank.get((x, y))
            if rank is not None and rank < x_ends and rank <= y_ends:
                fits = False
                break
            if x_ends == y_ends == float("inf"):
                break
            if x_ends <= y_ends:
                i += 1
            if y_ends <= x_ends:
                j += 1
        if len(self._beside) > 1_000_000:
            self._beside.clear()
        self._beside[left << 32 | right] = fits
        return fits

    def learn(self, words: set[str]) -> None:
        """Encode new words in one depth-first walk over their trie.

        Sorted words visit the trie in depth-first order; ``path`` holds the last
        token of every prefix on the way to the current word.
        """
        known = set(filter(self._cache.__contains__, words))  # looks up the words, not the whole cache
        self._returning |= known
        new = words - known
        if len(self._cache) + len(new) > CACHED_WORDS:
            if len(self._returning) > CACHED_WORDS // 2:
                self._returning = words - new
            self._cache = self._fixed | {w: self._cache[w] for w in self._returning}
            self._returning = set()
            new = words - self._cache.keys()
        if len(self._next) > 1_000_000:
            self._next.clear()
        ids, tails, sizes, beside, following = self._ids, self._tails, self._sizes, self._beside, self._next
        path: list[int] = [-1]
        before = b""
        for raw, word in sorted((w.encode(), w) for w in new):
            shared = 0
            for a, b in zip(before, raw):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            last = path[-1]
            for end in range(shared + 1, len(raw) + 1):
                step = last << 8 | raw[end - 1]
                token = following.get(step)
                if token is not None:
                    start = end - sizes[token]
                    if not start or beside.get(path[start] << 32 | token):
                        path.append(token)
                        last = token
                        continue
                for start in range(end - 1, -1, -1):
                    tail = raw[start:end]
                    token = ids.get(tail)
                    if token is not None:
                        if not start:
                            break
                        fits = beside.get(path[start] << 32 | token)
                        if fits is None:
                            fits = self._can_stand_beside(path[start], token)
                        if fits:
                            break
                    if tail not in tails:
                        raise ValueError(f"no encoding for {raw!r}")
                if last < 0 or end - start <= sizes[last] + 1:  # else bytes before the last token decide too
                    following[step] = token
                path.append(token)
                last = token
            found, at = [], len(raw)
            while at:
                found.append(path[at])
                at -= sizes[path[at]]
            self._cache[word] = tuple(reversed(found))
            before = raw

    def _split(self, text: str) -> list[str]:
        """Words of a text; special tokens written out in it stay whole."""
        if not self._specials:
            return self._words.findall(text)
        out: list[str] = []
        at = 0
        for match in self._specials.finditer(text):
            out += self._words.findall(text, at, match.start())
            out.append(match[0])
            at = match.end()
        rest = self._words.findall(text, at)
        return out + rest if out else rest

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of every text."""
        split = [self._split(text or "") for text in texts]
        self.learn(set(chain.from_iterable(split)))
        ids_of = self._cache.__getitem__
        return [list(chain.from_iterable(map(ids_of, words))) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


class SharedBpe:
    """A tokenizer whose finished tables Spark sends to the workers; each loads them once a task."""

    _built: dict[str, ByteBpe] = {}

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            spec = file.read()
        self._key = hashlib.sha256(spec.encode()).hexdigest()
        self._tables = spark.sparkContext.broadcast(pickle.dumps(ByteBpe(spec)))

    def get(self) -> ByteBpe:
        if self._key not in self._built:
            self._built[self._key] = pickle.loads(self._tables.value)
        return self._built[self._key]

    def forget(self) -> None:
        """Drop the tables, which take more memory than a worker should keep between tasks."""
        self._built.pop(self._key, None)


def _chunks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts of a batch, about a million characters at a time."""
    some: list[str | None] = []
    size = 0
    for text in texts:
        some.append(text.as_py())
        size += len(some[-1] or "")
        if size > 1_000_000:
            yield some
            some, size = [], 0
    if some:
        yield some


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with an array of token ids for every whole text."""
    codec = SharedBpe(docs.sparkSession, tokenizer_path)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text_col))
        ids = [pa.array(codec.get().encode(some), pa.list_(pa.int32())) for some in _chunks(texts)]
        return [pa.concat_arrays(ids)]

    return append_columns(docs, StructType([StructField(ids_col, ArrayType(IntegerType()))]), compute,
                          forget=codec.forget)


def decode_ids(docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids",
               text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that its token ids stand for; null ids give an empty text."""
    codec = SharedBpe(docs.sparkSession, tokenizer_path)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column(batch.schema.get_field_index(ids_col))
        return [pa.array([codec.get().decode(x.as_py() or ()) for x in lists], pa.string())]

    return append_columns(docs, StructType([StructField(text_col, StringType())]), compute, forget=codec.forget)


def round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Encode and decode every text, keeping only its token count and two digests.

    ``ids_sha256`` digests the decimal ids joined by commas and ``decoded_sha256``
    the decoded text, so a corpus can be compared with another encoder's output
    without storing either.
    """
    codec = SharedBpe(docs.sparkSession, tokenizer_path)
    fields = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                         StructField("decoded_sha256", StringType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        bpe, rows = codec.get(), []
        for some in _chunks(batch.column(batch.schema.get_field_index(text_col))):
            for ids in bpe.encode(some):
                listed = ",".join(map(bpe.names.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        return [pa.array(column) for column in zip(*rows)]

    return append_columns(docs, fields, compute, drop=(text_col,), forget=codec.forget)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
