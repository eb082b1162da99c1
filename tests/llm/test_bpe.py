import os
import random

import pytest
from tokenizers import Tokenizer

from staylake.llm import bpe
from staylake.llm.bpe import ByteBpe, SharedBpe, decode_ids, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    letters = "aab  \n\t01é<|endoftext|>　\x1c\x85's'll🙂中ßA"
    return [None, "", " ", "The price isn't 1,250 €", "<|endoftext|>a<|endoftext|>", "a" * 3000, " " * 500 + "x",
            *("".join(rng.choice(letters) for _ in range(60)) for _ in range(300))]


def test_ids_and_text_equal_the_library(spark, path):
    library, texts = Tokenizer.from_file(path), odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decode_ids(encode_texts(rows, path), path).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_every_token_encodes_to_itself(path):
    with open(path, encoding="utf-8") as file:
        codec = ByteBpe(file.read())
    assert codec.decode([0xFF]) == codec.pieces[0xFF].decode("utf-8", "replace")
    for start in range(0, 50_000, 5_000):
        words = {p.decode() for p in codec.pieces[start:start + 300] if p.isascii() and p.strip().isalpha()}
        codec.learn(words)
        assert all(len(codec._cache[w]) == 1 for w in words)


def test_a_full_cache_keeps_words_that_return(path, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 8)
    with open(path, encoding="utf-8") as file:
        codec = ByteBpe(file.read())
    texts = ["often usual", "often rare", "one two three four five six", "often"]
    library = Tokenizer.from_file(path)
    for text in texts:
        assert text != "often" or ("often" in codec._cache and " rare" not in codec._cache)
        assert codec.encode([text]) == [library.encode(text, add_special_tokens=False).ids]


def test_empty_table(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert encode_texts(empty, path).columns == ["doc_id", "text", "token_ids"]
    assert encode_texts(empty, path).count() == 0


def test_workers_load_finished_tables(spark, path, monkeypatch):
    shared = SharedBpe(spark, path)
    monkeypatch.setattr(ByteBpe, "__init__", None)  # building the tables again would fail
    text = "The price isn't 1,250 €"
    assert shared.get().encode([text]) == [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids]
    shared.forget()


def test_a_remembered_next_token_is_tested_again(path):
    with open(path, encoding="utf-8") as file:
        codec = ByteBpe(file.read())
    library, rng = Tokenizer.from_file(path), random.Random(3)
    parts = ["th", "er", "he", "re", "in", "ing", "en", "on", "ion", "é", "ß", "s"]
    for _ in range(20):  # later words meet what earlier ones left
        words = ["".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(200)]
        assert codec.encode(words) == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    assert codec._next
