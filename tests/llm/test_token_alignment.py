"""Aligned tokens against a plain version that encodes whole texts. All texts are made up."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.encoding import byte_alphabet
from tidemark.llm.token_alignment import PerfectHash, align_tokenizers

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts):
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=PIECES)
    letters = {c: n for n, c in byte_alphabet().items()}
    a_bytes = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    every = []
    for text in texts:
        whole = f" {text}".encode()
        sides = [(a.encode(f" {text}", add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)] if text else []
        if not text or any(b"".join(map(of, ids)) != whole for ids, of in sides):
            every.append([])
            continue
        groups, used, ends = [], [0, 0], [np.cumsum([len(of(i)) for i in ids]).tolist() for ids, of in sides]
        places = [{end: k + 1 for k, end in enumerate(e)} for e in ends]
        for end in sorted(set(ends[0]) & set(ends[1])):
            group = []
            for k in (0, 1):
                last = places[k][end]
                group.append(sides[k][0][used[k] : last])
                used[k] = last
            groups.append(group)
        every.append(groups)
    linked = [[(x, y) for one, two in groups for x in one for y in two] for groups in every]
    count = Counter(p for links in linked for p in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    for groups, links in zip(every, linked):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        yield (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
            sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("most", [1 << 20, 300])
def test_alignment_equals_a_plain_version(spark, most):
    pick = random.Random(8)
    parts = ["the", "river", "Zug", "été", " ", "  ", " ", "\n", "\r", "\t", "'s", "!", "日本", "=====", "<|endoftext|>", "<s>", "12", " ", "\x1c", "\x00", "🙂"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "   ", "a ", "lower ▁ block", "x" * 5000, "ab" * 3_000, texts[0], " ".join(["river bends"] * 5_000)]
    rows = [(i if i % 7 else None, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, pair INT, n INT").repartition(3)
    got = sorted(map(str, (tuple(r) for r in align_tokenizers(docs, BYTE_LEVEL, PIECES, most).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())))
    assert got == sorted(str((r[0], *w)) for r, w in zip(rows, plain(texts)))


def test_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id BIGINT, text STRING"), BYTE_LEVEL, PIECES).count() == 0


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 100_000))
    number = PerfectHash(keys)
    assert number.size == len(keys) and (np.sort(number(keys)) == np.arange(len(keys))).all()
