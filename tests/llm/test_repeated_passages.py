"""Removal of repeated passages against a plain version with all windows. All texts are made up."""

import random
import re

import pytest

from tidemark.llm.repeated_passages import remove_repeated_passages


def plain(rows, width):
    first = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    for (doc_id, _), words in zip(rows, split):
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    for (doc_id, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - width + 1):
            if doc_id is not None and first[tuple(words[i : i + width])] < doc_id:
                gone.update(range(i, i + width))
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("width", [50, 20])
def test_removal_equals_a_plain_version(spark, width):
    pick = random.Random(width)
    word = lambda: pick.choice("abcdefgh") + str(pick.randrange(300))
    passages = [[word() for _ in range(pick.randint(10, 200))] for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [pick.choice(passages)[pick.choice([0, 0, 0, 5, 30]) :] if pick.random() < 0.6 else [word() for _ in range(pick.randint(1, 60))] for _ in range(pick.randint(1, 6))]
        words = [w for p in parts for w in p]
        if words and pick.random() < 0.3:
            words[pick.randrange(len(words))] = "odd"
        texts.append(pick.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", " ", "one", "same " * 400, "same " * 300, "x y " * 100, "Ünï 日本 " * 60, "Ünï 日本 " * 60, texts[3], texts[3]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, texts[3]), (4, texts[4]), (4, texts[5]), (-3, texts[7])]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id BIGINT, text STRING, node INT, start INT").repartition(5)
    got = remove_repeated_passages(docs, width).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain(rows, width)))


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
