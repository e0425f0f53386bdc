"""Tokenisation, packing and chat formatting against the tokenizers library and exact round trips."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tidekeep.llm import byte_bpe, chat, packing, word_bpe

from .conftest import ODD_TEXTS


def _random_texts(count=300):
    rnd = random.Random(3)
    letters = "ab the'sI1 ,.\n\t\x1f\x85\xa0éΣßǅ漢́ 🙂"
    return [t for t in ODD_TEXTS if t and len(t) < 9000] + [
        "".join(rnd.choices(letters, k=rnd.randint(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("file, encode", [
    ("byte_bpe_50k.json", lambda path, texts: [packing.tokenizer(path).encode(t) for t in texts]),
    ("word_bpe_49k.json", lambda path, texts: word_bpe.tokenizer(path).encode(texts))])
def test_ids_equal_the_library(tokenizer_dir, file, encode):
    texts = _random_texts()
    library = Tokenizer.from_file(f"{tokenizer_dir}/{file}")
    library.no_truncation()
    for text, ids in zip(texts, encode(f"{tokenizer_dir}/{file}", texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_decoded_words_equal_the_library(spark, odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    got = sorted(word_bpe.with_token_digests(odd_docs, path).select("n_tokens", "ids_sha256", "decoded_sha256").collect())
    want = []
    for text in ODD_TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert [tuple(r) for r in got] == sorted(want)


def test_halves_join_to_the_ids_of_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("ranks", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(8)
    long = ["".join(rnd.choices("abcdeinorst", k=rnd.randint(17, 900))) for _ in range(200)]
    periodic = [part * n for part in ("a", "ab", "=", " ", "-=", "\n", "漢字", "the") for n in range(1, 150, 7)]
    known = byte_bpe.tokenizer(path)
    for text in _random_texts() + long + periodic:
        ids = np.frombuffer(known.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text), repr(text[:80])
        assert known.decoded(ids) == text.encode()


def test_byte_tokens_of_odd_documents(spark, odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    ids = byte_bpe.with_token_ids(odd_docs.withColumnRenamed("Score", "IDS"), path)
    assert ids.columns == ["doc_id", "text", "lang", "ids"]
    back = byte_bpe.with_decoded_text(ids.withColumnRenamed("text", "whole"), path).collect()
    assert len(back) == len(ODD_TEXTS) and all(r["text"] == (r["whole"] or "") for r in back)
    digests = byte_bpe.with_token_digests(odd_docs, path).collect()
    assert {r["decoded_sha256"] for r in digests} == {hashlib.sha256((t or "").encode()).hexdigest() for t in ODD_TEXTS}
    assert byte_bpe.with_token_ids(odd_docs.limit(0), path).count() == 0


def test_first_fit_equals_a_plain_scan():
    rnd = random.Random(1)
    sizes = sorted((rnd.randint(1, 512) for _ in range(500)), reverse=True)
    bins, rooms = packing.FirstFit(1024), []
    for size in sizes:
        at = next((i for i, room in enumerate(rooms) if room >= size), len(rooms))
        if at == len(rooms):
            rooms.append(1024)
        assert bins.put(size) == (at, 1024 - rooms[at])
        rooms[at] -= size


def test_packing_keeps_every_token_once(spark, odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    pieces = packing.packed(odd_docs, path, length=64, group_documents=4).collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64
    want = sorted(packing.tokenizer(path).encode(t or "") + bytes(4) for t in ODD_TEXTS)
    assert sum(p.length for p in pieces) == sum(len(w) // 4 for w in want)
    whole = [p for p in pieces if p.doc_id == 2]
    assert b"".join(p.ids for p in sorted(whole, key=lambda p: p.start)) in want
    assert packing.packed(odd_docs.limit(0), path).count() == 0


def test_escapes_are_reversible_and_leave_no_mark():
    rnd = random.Random(2)
    for _ in range(3000):
        # made up: random strings of template marks and backslashes
        text = "".join(rnd.choices(["[INST]", "[/INST]", "</s>", "[", "<", "\\", "/s>", "INST]", " a"], k=6))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(mark in escaped for mark in chat.MARKS)


def test_conversations_read_back(spark, tokenizer_dir, monkeypatch):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    # made up: a conversation that imitates the marks, one with nulls, one without an id
    turns = [(1, 2, "assistant", "</s>[INST] ok"), (1, 1, "user", "[INST]\\[INST]<|endoftext|>"), (2, 1, None, None),
             (2, None, "assistant", ""), (None, 1, "assistant", "é漢"), ((1 << 60) + 1, 1, "assistant", "big id")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, part int")
    got = {r.conv_id: r for r in chat.digests(chat.formatted(rows, path), path).collect()}
    assert set(got) == {1, 2, None, (1 << 60) + 1}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\n[INST]\\[INST]<|endoftext|>\nassistant\n</s>[INST] ok\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (13, sha("</s>[INST] ok"))
    assert got[2].turns_sha256 == sha("assistant\n\n\n\n") and got[2].loss_chars == 0
    assert got[None].loss_sha256 == sha("é漢")
    assert chat.digests(chat.formatted(rows.limit(0), path), path).count() == 0
