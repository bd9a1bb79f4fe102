"""Ids by pieces equal the ids that the tokenizer library gives for whole texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from custlens.llm import tokenizing
from paths import data_root

ODD = [
    "a \x1c b", "a\x1cb", "A\x85b\xa0c", "²3½x_y__z '' ''s 's'ts I'll don't DON'T", "<|endoftext|> a <|ENDOFTEXT|>", "Σας ΟΔΟΣ ΣΑΣ",
    "İstanbul ẞ ß ŉ ǅ", "é é", "“Hi” – it’s…", "'", "' s", "''''s'", "", "  \n", "ªº µ ĳ", "12ab34", "日本語 text", "\x00 a ﻿ b",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "DICTIONARY_SIZE", 20_000)
    definition = tokenizing.tokenizer_definition(name)
    library, encoder = Tokenizer.from_str(definition), tokenizing.Encoder(definition)
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    texts = ODD + [r["text"] for r in docs.collect() if r["text"] is not None]
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        for text, ids in zip(part, encoder.encode(part)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
