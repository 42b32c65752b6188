"""Each operator against a plain version of itself, on small tables with odd rows. All texts are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import (
    decontamination, encoding, id_planes, language, near_duplicates, packing, personal_data, quality_rules,
    token_counts, toxicity, word_model,
)
from tidemark.session import materialize

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "the river bends near old mill where children play every warm evening until dark clouds gather above".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


TEXTS = [
    None, "", " \n\t", "one", prose(1, 80), prose(1, 80) + " end", prose(2, 80), "Ünï 日本 it's  <|endoftext|> x\n\n'll go",
    "=" * 3000, prose(3, 20_000), "!!! 123 ???",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a row without id, and columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, 1, 2) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, TEXTS[6], "en", 1, 2)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, score INT, row INT").repartition(3)


def ids_of(text, end):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [end]


def test_token_counts_equal_the_library(spark, docs):
    got = {(r["doc_id"], r["n_tokens"]) for r in token_counts.count_tokens(docs, TOKENIZER, 512).collect()}
    assert got == {(i, len(ids_of(t, 0)) - 1) for i, t in enumerate(TEXTS)} | {(None, len(ids_of(TEXTS[6], 0)) - 1)}


def test_random_texts_are_cut_and_counted_as_the_library_does():
    pick, content = random.Random(5), encoding.read_tokenizer(TOKENIZER)
    parts = ["a", "b1", " ", "  ", "\n", "'s", "'re", "'", "!", "é", "日", "the", "-=", " ", chr(0x11DE0)]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(500)]
    want = [e.ids for e in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]
    ids, at = encoding.encoder(content).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == want
    assert token_counts.counter(content).counts(texts).tolist() == [len(w) for w in want]


def test_packed_pieces_join_to_the_documents(docs):
    pieces = packing.pack_documents(docs.where("doc_id != 4"), TOKENIZER, end_id=1).toPandas()
    assert all(n & (n - 1) == 0 and n <= 2048 for n in pieces["length"]) and pieces["sequence_id"].is_unique
    for doc, own in pieces.groupby("doc_id"):
        joined = np.frombuffer(b"".join(own.sort_values("start")["ids"]), np.uint32)
        assert joined.tolist() == ids_of(TEXTS[int(doc)], 1)


def test_rows_of_files_are_numbered_without_a_copy(spark, docs, tmp_path, monkeypatch):
    copies = []
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, name: copies.append(name) or materialize(df, name))
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    rows = near_duplicates.numbered(stored)
    first, again = ({r[near_duplicates.ROW]: (r["doc_id"], r["text"]) for r in x.collect()} for x in (rows, rows.repartition(2)))
    assert first == again and len(first) == docs.count() and "numbered" not in copies
    twice = near_duplicates.numbered(stored.crossJoin(spark.range(2)))
    assert twice.select(near_duplicates.ROW).distinct().count() == 2 * docs.count()


def test_pieces_looked_up_together_are_encoded_once(monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_PIECES", 3)
    asked = []
    recent = encoding.RecentPieces(lambda piece: asked.append(piece) or piece.upper())
    assert recent.each([b"a", b"b"]) == [b"A", b"B"]
    assert recent.each([b"b", b"c", b"a"]) == [b"B", b"C", b"A"]
    assert recent.each([b"a", b"d", b"c"]) == [b"A", b"D", b"C"] and recent(b"d") == b"D"
    assert asked == [b"a", b"b", b"c", b"d"]


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_planes_give_back_all_ids_in_order(spark, docs, tmp_path, unit):
    id_planes.write_ids(docs, str(tmp_path / "ids"), TOKENIZER, 2, unit)
    rows = sorted(id_planes.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    order = [None, 0, 1, 2, 3, 4, 4, *range(5, len(TEXTS))]
    assert [r["doc_id"] for r in rows] == order
    start = 0
    for r in rows:
        want = ids_of(TEXTS[6 if r["doc_id"] is None else r["doc_id"]], 2)
        assert r["start"] == start and np.frombuffer(r["ids"], np.uint32).tolist() == want
        start += len(want)


def test_near_duplicates_share_a_group(docs):
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got[5] == (4, False) and got[4] == (4, True) and got[None] == (None, True)
    assert all(got[i] == (i, True) for i in (0, 1, 2, 3, 7, 8, 9, 10))


def test_links_in_a_bucket_join_what_brute_force_joins():
    pick = random.Random(3)
    base = list(range(60))
    sets = [np.unique(np.array([x if pick.random() > 0.08 else pick.randint(100, 9999) for x in base], np.uint64)) for _ in range(80)]

    def groups(links):
        top = list(range(80))
        for a, b in links:
            x, y = top[a], top[b]
            top = [min(x, y) if t in (x, y) else t for t in top]
        return top

    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    want = groups((i, j) for i in range(80) for j in range(i) if near(sets[i], sets[j]))
    assert groups(near_duplicates.links_between(sets, list(range(80)), 80)) == want


def test_questions_are_found_with_other_numbers_names_and_capitals(spark, docs):
    question = "Tom buys 3 red apples for his sister and pays 12 dollars at the small market near Boston before Tom walks home"
    texts = {
        1: f"some words before. {question} and after", 2: question.replace("Tom", "Anna").replace("12", "40"),
        3: question.upper(), 4: prose(4, 60), 5: None, 6: question.replace("apples for his sister and pays", "x"),
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"], r["changed"]) for r in decontamination.find_benchmark_questions(table, items).collect()}
    assert found == {(1, 7, False), (2, 7, True), (3, 7, False)}
    assert decontamination.find_benchmark_questions(docs, items.limit(0)).count() == 0


def test_questions_with_many_values_are_found_with_others(spark):
    train = "A train travels {} km in {} hours. How far does it travel in {} hours at the same speed?"
    apples = "{0} has {2} apples and {1} has {3} apples. {0} gives {1} {4} apples. How many apples does {1} have now?"
    texts = [
        "It rained. " + train.format(90, 3, 7) + " Nobody knew.", apples.format("Ben", "Eva", 8, 9, 3),
        "A train travels 90 km in 3 hours. It was late.", "Ben has 8 apples and Eva has 9 apples.",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, train.format(60, 2, 5)), (2, apples.format("Tom", "Anna", 5, 7, 2))], "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"], r["changed"]) for r in decontamination.find_benchmark_questions(table, items).collect()}
    assert found == {(0, 1, True), (1, 2, True)}


def test_plain_identifiers_equal_the_patterns():
    pick = random.Random(2)
    parts = ["a", "@", ".", ".com", "1", "25", "-", " ", "+4", "(", "_", "192.168.1.1", "é", "4111 1111 1111 1111"]
    emails, ips = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=20))
        want = [(m.start(), 0, m.end()) for m in re.finditer(emails, text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(ips, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.plain_spans(text) if s[1] < 2] == sorted(want)


def test_disguised_identifiers_are_found_where_they_stand():
    text = "Write to jo.hn (at) mill [dot] org or call plus four four two zero seven nine four six zero nine five eight now"
    assert personal_data.redacted(text) == "Write to <EMAIL> or call <PHONE> now"
    assert personal_data.redacted("at the dot one two") == "at the dot one two"


def test_mixed_disguises_are_found():
    # Made-up addresses and numbers.
    for text, kind in [
        ("john (at) example dot com", "EMAIL"), ("john@example dot com", "EMAIL"), ("john at example [dot] com", "EMAIL"),
        ("192 dot 168 dot 0 dot 1", "IP"), ("one nine two dot 168 dot zero [dot] one", "IP"),
        ("+44 20 seven nine four six 0958", "PHONE"),
    ]:
        assert personal_data.redacted(f"see {text} now") == f"see <{kind}> now"
    assert personal_data.redacted("3 one liter jars. One dot two.") == "3 one liter jars. One dot two."


def test_clean_prose_is_left_alone():
    for text in ["She looked at polka dot dresses all day.", "Aim at the dot in the middle", "We met at noon dot is a name"]:
        assert personal_data.redacted(text) == text
    assert personal_data.redacted("ask jo dot hill at mail dot mill dot org today") == "ask <EMAIL> today"


def test_many_identifiers_in_one_text():
    text = "a@b.org c (at) d.org " * 50_000
    plain, every = personal_data.find_spans(text)
    assert len(plain) == 50_000 and len(every) == 100_000 and every == sorted(every)


def test_text_counts_equal_plain_ones(docs):
    for row in quality_rules.describe(docs).collect():
        text = TEXTS[6 if row["doc_id"] is None else row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else None
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        if times is not None:
            assert row["n_repeat_words"] == len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})


def test_first_lines_of_all_texts_count():
    texts = ["a b\na b", "a b\na b\n\n\na b", "", "c\n \nc\n", "c", "\nc\nc \nc"]
    counts = quality_rules.text_counts(pa.array(texts))
    assert counts["n_lines"].tolist() == [2, 3, 0, 2, 1, 3]
    assert counts["n_dup_lines"].tolist() == [1, 2, 0, 1, 0, 1]


def test_rules_find_the_threshold_that_labels_follow():
    pick = np.random.default_rng(1)
    values = {"a": pick.random(3000), "b": pick.random(3000)}
    bad = (values["a"] > 0.7) & (values["b"] <= 0.5)
    covered = np.any([r.holds(values) for r in quality_rules.learn_rules(values, bad)], axis=0)
    assert (covered == bad).mean() > 0.97


def test_languages_are_told_apart(spark):
    spanish = "el río pasa cerca del viejo molino donde los niños juegan cada tarde".split()
    rows = [(i, " ".join(random.Random(i).choices(WORDS if i % 2 else spanish, k=12)), "en" if i % 2 else "es") for i in range(60)]
    table = spark.createDataFrame(rows + [(99, None, None), (98, "12 !", "en")], "doc_id BIGINT, text STRING, lang STRING")
    model = language.learn_languages(table, F.col("doc_id") < 40)
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[99] == got[98] == "und"


def test_insults_are_found_with_characters_between(spark):
    rows = [(i, prose(i, 30) + (" you blockhead" if i % 3 == 0 else ""), float(i % 3 == 0)) for i in range(90)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic DOUBLE"))
    high, gapped, low, empty = model.scores(pa.array(["a blockhead", "a block-head", "a river", ""]))
    assert high > 0.5 and high >= gapped > low and empty < 0.3


def test_insults_with_a_character_between_all_letters_equal_plain_ones():
    model = toxicity.ToxicityModel(["idiot", "stupid"])
    got = model.features(pa.array(["i.d.i.o.t", "you i*d*i*o*t", "you i d i o t!", "s.t.u.p.i.d", "a b", ""]))
    assert got.round(2).tolist() == [[1, 0], [1, 0], [1, 0], [0, 1], [0, 0], [0, 0]]


def test_base_scores_are_add_one_frequencies(docs):
    rows = word_model.score_texts(docs, F.col("doc_id") != 6).collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    train = [w for i, t in enumerate(TEXTS) for w in tokens(t) * (1 + (i == 4)) if i != 6]
    n, kinds = len(train), len(set(train))
    for r in rows:
        own = tokens(TEXTS[6 if r["doc_id"] is None else r["doc_id"]])
        if len(own) < 200:
            want = sum(np.log10((train.count(w) + 1) / (n + kinds + 1)) for w in own)
            assert r["base_score"] == pytest.approx(want) and r["n_tokens"] == len(own) and r["train_tokens"] == n
            assert np.isfinite(r["score"]) and r["score"] < 0


def test_rare_words_and_pairs_count_as_common_ones_do(spark):
    table = spark.createDataFrame([(i, prose(i, 60)) for i in range(60)], "doc_id BIGINT, text STRING").repartition(3)
    scored = lambda common: {r["doc_id"]: r for r in word_model.score_texts(table, F.col("doc_id") < 50, common).collect()}
    all_sent, few_sent = scored(1 << 20), scored(40)
    assert len(few_sent) == 60
    for i, r in few_sent.items():
        assert tuple(r) == pytest.approx(tuple(all_sent[i]))


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert language.identify_languages(none, language.learn_languages(none, F.lit(True))).count() == 0
    assert word_model.score_texts(none, F.lit(True)).count() == 0
    assert packing.pack_documents(none, TOKENIZER, 1).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(2, 80))], "item_id BIGINT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 7, 9]


def test_repeated_rows_and_rows_without_id_are_dropped_too(spark, tmp_path):
    rows = [(5, prose(1, 80)), (4, prose(1, 80)), (4, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80)), (None, prose(3, 80))]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(3)
    kept = near_duplicates.keep_one_of_each(table)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[5]], key=str)
    spark.createDataFrame([(1, prose(2, 80))], "item_id BIGINT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r["text"] for r in corpus_pipeline.without_benchmark(spark, kept, str(tmp_path)).collect()} == {rows[1][1], rows[5][1]}


def test_a_text_costs_the_same_bits_in_any_company(spark):
    rows = [(i, *pair) for i, pair in enumerate([("the river on the hill", "en"), ("les mots sur la table, été", "fr")] * 5)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), F.lit(True))
    texts = ["on", "the", "", "les", "  on -- été", "on"]
    alone = np.concatenate([model.code_lengths(pa.array([t])) for t in texts], axis=1)
    assert np.allclose(model.code_lengths(pa.array(texts)), alone)
    assert np.allclose(model.code_lengths(pa.array(texts[::-1]))[:, ::-1], alone)


def test_languages_that_were_never_learned_are_dropped(spark, tmp_path):
    spanish = "el río pasa cerca del viejo molino donde los niños juegan cada tarde hasta que llegan nubes oscuras".split()
    rows = [(i, " ".join(random.Random(i).choices(WORDS if i % 2 else spanish, k=40)), "en" if i % 2 else "es") for i in range(60)]
    polish = "Wczoraj wieczorem poszliśmy nad rzekę, żeby zobaczyć zachód słońca i posłuchać ptaków."
    rows += [(60, polish, None), (61, "the old mill", None), (62, "río", None), (63, None, "en")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), str(tmp_path))
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {i: lang for i, _, lang in rows[:60]} | {61: "en", 62: "es"}


def test_different_values_of_a_question_stay_different(spark):
    question = "Tom has 5 apples and Anna has 7 apples. Tom gives Anna 2 apples. How many apples does Anna have now?"
    renamed = question.replace("Tom", "Max").replace("Anna", "Eva").replace("5", "4").replace("7", "9").replace("2", "3")
    merged = question.replace("Tom", "Ben").replace("Anna", "Ben").replace("7", "5").replace("2", "5")
    docs = spark.createDataFrame([(1, question), (2, renamed), (3, merged)], "doc_id BIGINT, text STRING")
    found = decontamination.find_benchmark_questions(docs, spark.createDataFrame([(9, question)], "item_id BIGINT, text STRING"))
    assert sorted((r["doc_id"], r["changed"]) for r in found.collect()) == [(1, False), (2, True)]
