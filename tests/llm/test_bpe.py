import os
import random

import pytest
from tokenizers import Tokenizer

from fleetmatch.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no word_bpe_49k.json")


def odd_texts():
    r = random.Random(3)
    letters = [chr(c) for c in range(1, 0x2FFF) if not 0xD800 <= c < 0xE000]
    texts = ["", None, " \n", "Hello WORLD's it'll", "<|endoftext|>x<|startoftext|>", "<|endoftext|", "ΑΣ ΣΑ Σ", "é İ", "12 345\U0001f600", "a" * 300, "ab" * 500, "in" * 77]
    texts += ["".join(r.choices(letters, k=60)) for _ in range(400)]
    common = [c for c in map(chr, range(1, 0x2100)) if not bpe.UNCOMMON.match(c)]
    texts += ["".join(r.choices(common, k=60)) for _ in range(600)]
    texts += ["".join(r.choices("etaoinshrdlu", k=r.randint(1, 25))) for _ in range(6000)]
    return texts


def test_equals_the_tokenizers_library(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARS", 40)
    source = open(PATH, encoding="utf-8").read()
    library = Tokenizer.from_str(source)
    texts = odd_texts()
    ours = bpe.WordBpe(source)
    for text, ids in zip(texts, ours.encode(t or "" for t in texts), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert memoryview(ids).cast("I").tolist() == expected, text
        assert ours.decode(ids) == library.decode(expected, skip_special_tokens=False)

    df = spark.createDataFrame(list(enumerate(texts[:40])), "ids2 long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(df, source), source).collect()
    assert {r.ids2: r.text for r in rows} == {k: library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for k, t in enumerate(texts[:40])}


def test_columns_of_the_same_name_are_replaced(spark):
    source = open(PATH, encoding="utf-8").read()
    df = spark.createDataFrame([(1, "a cat", 5), (1, "a cat", 5)], "doc_id long, text string, ids int")
    encoded = bpe.encode_texts(df, source)
    assert encoded.columns == ["doc_id", "ids"]
    back = bpe.decode_ids(encoded.selectExpr("*", "7 AS text"), source)
    library = Tokenizer.from_str(source)
    text = library.decode(library.encode("a cat", add_special_tokens=False).ids, skip_special_tokens=False)
    assert [tuple(r) for r in back.select("doc_id", "text").collect()] == [(1, text)] * 2
    assert bpe.encode_texts(df.limit(0), source).select("ids").collect() == []
