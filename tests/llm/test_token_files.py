"""Token files: codes, encoding and files against plain versions and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatpulse.llm import token_files


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("top", [1, 300, 70_000, 2**32])
def test_codes_give_every_value_alone_and_together(count, top):
    values = np.random.default_rng(count).integers(0, top, count).astype("<u4")
    codes = token_files.Codes(np.frombuffer(b"?" + token_files.pack_codes(values), np.uint8)[1:], count)
    assert codes.all().tolist() == values.tolist()
    assert [codes[k] for k in range(count)] == values.tolist()
    with pytest.raises(IndexError):
        codes[count]


def texts():
    """Invented texts full of white space of every kind, contractions, marks and long runs."""
    draw = random.Random(8)
    parts = [" ", "  ", "\n", " \n", "\t", " ", "　", "\x1c", "\x85", "don't", "we'll", "'s", "word", "Ünï", "🚨", "12,5", "<|endoftext|>", "日本語", ".", "--", "é", "\x00"]
    mixed = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    return ["", " ", "  ", " a", "a ", "a  b", *mixed, "long text, " * 30_000, "x" * 20_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE).read_text()


def test_texts_get_the_ids_of_the_whole_tokenizer(tokenizer, monkeypatch):
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    for stretch, remembered in ((1 << 20, 1 << 18), (7, 20)):
        monkeypatch.setattr(token_files, "STRETCH", stretch)
        monkeypatch.setattr(token_files, "REMEMBERED", remembered)
        encode = token_files.TextEncoder(tokenizer)
        for text in texts():
            assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_plain_words_after_a_space_skip_the_split_pattern(tokenizer, monkeypatch):
    matched, compiled = [], token_files.regex.compile(token_files.SPLIT)

    class Pattern:
        def findall(self, piece):
            matched.append(piece)
            return compiled.findall(piece)

    monkeypatch.setattr(token_files.regex, "compile", lambda _: Pattern())
    text = "The quick brown fox, naïve"
    assert np.frombuffer(token_files.TextEncoder(tokenizer)(text), "<u4").tolist() == Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
    assert matched == ["The", " fox,", " naïve"]


def test_the_model_sees_a_word_of_many_texts_once(tokenizer):
    encode, seen = token_files.TextEncoder(tokenizer), []
    tokenize = encode.tokenize
    encode.tokenize = lambda word: seen.append(word) or tokenize(word)
    texts = [f"A fox, a fox {k % 7} times." for k in range(500)]
    whole = Tokenizer.from_str(tokenizer)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.all(texts)] == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(seen) == len(set(seen)) == 13


def test_files_hold_all_documents_in_order(spark, tokenizer, tmp_path):
    rows = [(k * 7 % 409 - 5, text, "a", k) for k, text in enumerate(texts())] + [(None, "no id", "a", 1), (3_000_000_000, None, "a", 1), (50, "a repeated id", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start long").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), tokenizer, end=300, file_ids=3000)

    encode, start, expected = token_files.TextEncoder(tokenizer), 0, []
    for doc_id, text, _, _ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")):
        ids = encode(text or "") + np.array([300], "<u4").tobytes()
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    found = token_files.read_token_files(spark, str(tmp_path / "files")).selectExpr("*", "octet_length(ids) div 4 as n_tokens", "crc32(ids) as crc")
    assert [tuple(r) for r in token_files.with_starts(found).select("doc_id", "start", "n_tokens", "crc").orderBy("start").collect()] == expected

    # One file, opened as a reader outside Spark would: any token comes from a few bytes.
    path = max((p for p in (tmp_path / "files").iterdir() if p.suffix == ".txt"), key=lambda p: p.stat().st_size)
    file = token_files.TokenFile(np.memmap(path, np.uint8, "r"))
    inside = {(r.partition, r.piece, r.first): r.ids for r in found.collect()}
    for document, first in enumerate(file.edges[:-1].tolist()):
        ids = np.frombuffer(inside[file.partition, file.piece, first], "<u4")
        places = {0, len(ids) // 2, len(ids) - 1}
        assert [file.token(document, k) for k in places] == [ids[k] for k in places]


def test_no_documents_give_no_rows(spark, tokenizer, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
