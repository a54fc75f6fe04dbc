"""The corpus operators against brute force, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from amity.llm import bpe, decontaminate, language, ngram_lm, passages, quality, shingle_join, topk, warc
from amity.llm.queries import vocabulary_file
from amity.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, word string"
WORDS = "amber basin cedar delta ember fjord grove heron inlet jetty knoll larch marsh north otter plume quarry ridge".split()


def made_up_text(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, empty and blank texts, and a column that clashes with inner names."""
    base = made_up_text(1, 120)
    texts = [base, base, base.replace(base.split()[60], "changed", 1), None, "", " \n ", made_up_text(2, 80),
             made_up_text(3, 90) + "\n" + base[:300], "one two", "one two", made_up_text(4, 3000)]
    rows = [(i, t, "en", "host", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_tokenizers_library():
    theirs, ours = Tokenizer.from_file(vocabulary_file()), bpe.WordBpe(bpe.read_vocabulary(vocabulary_file()))
    rnd = random.Random(5)
    parts = ["a", "the", "ing", "É", "é", "ß", "漢", "😀", "'s", "'LL", "!!", "12", " ", "\n", "\x00", "aaaa", "<|endoftext|>", "</w>"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 25)))
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == " ".join(map(str, expected))
        assert ours.decode(ours.encode(text)) == theirs.decode(expected, skip_special_tokens=False)


def test_letters_newer_than_python_are_found_quickly():
    start = time.process_time()
    signs, small = bpe.newer_letters()
    assert time.process_time() - start < 5  # every worker waits for it before its first text
    assert all(len(s) == 1 for s in small.values()) and len(set(signs)) == len(signs)


def test_bpe_is_as_fast_for_texts_with_accents():
    ours = bpe.WordBpe(bpe.read_vocabulary(vocabulary_file()))
    # The last text also holds a letter that is newer than Python's Unicode version.
    plain, accents, newer = (made_up_text(6, 20_000) + end for end in (" e", " é", " é\U000323b0"))

    def seconds(text: str) -> float:
        ours.encode(text)
        times = []
        for _ in range(3):
            start = time.process_time()
            ours.encode(text)
            times.append(time.process_time() - start)
        return min(times)

    once = seconds(plain)
    assert seconds(accents) < 5 * once and seconds(newer) < 50 * once


def test_bpe_rows(docs, nothing):
    vocabulary = bpe.read_vocabulary(vocabulary_file())
    found = {r.doc_id: r for r in bpe.encode_texts(docs, vocabulary).collect()}
    assert len(found) == 11 and found[3].n_tokens == found[4].n_tokens == 0 and found[8].n_tokens == 2
    assert bpe.encode_texts(nothing, vocabulary).count() == 0


def test_repeated_passages(docs, nothing):
    seen, expected = set(), {}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        hit = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                hit[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = np.frombuffer(data, np.uint8)[~hit].tobytes()
        expected[row.doc_id] = (len(data), int(hit.sum()), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in passages.passage_digests(docs).collect()}
    assert found == expected
    assert passages.passage_digests(nothing).count() == 0


def test_periodic_text_is_a_repeat_of_itself(spark):
    docs = spark.createDataFrame([(1, "ab" * 200)], "doc_id long, text string")
    assert passages.passage_digests(docs).first().n_removed == 398  # all but the first two bytes start later copies


def test_near_duplicates(docs, nothing):
    found = {r.doc_id: r for r in shingle_join.near_duplicates(docs).collect()}
    assert [found[i].class_id for i in range(11)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 10]
    assert found[0].n_links == found[2].n_links == 1 and found[1].n_copies == 2
    assert sorted(r.doc_id for r in shingle_join.one_of_each_class(docs).collect()) == [0, 3, 4, 5, 6, 7, 8, 10]
    assert shingle_join.near_duplicates(nothing).count() == 0


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 7)
    base = made_up_text(8, 200).split()
    rows = [(i, " ".join([*base[:i * 5], f"new{i}", *base[i * 5 + 1:]])) for i in range(30)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


def test_contamination(spark, nothing):
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo"
    items = spark.createDataFrame([(1, item), (2, "Lima mike"), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"x {item.upper()}! y"), (2, "so LIMA, mike and lima"), (3, item[:30]), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, items).collect()}
    assert found == {1: (13, 11, ["1"]), 2: (5, 2, ["2"]), 3: (5, 0, []), 4: (0, 0, [])}
    assert decontaminate.contamination(nothing, items).count() == 0
    assert decontaminate.uncontaminated_documents(docs, items.limit(0)).count() == 4


def test_changed_benchmark_passages_are_found(spark):
    words = made_up_text(21, 30).split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    changed = ["new" if i % 6 == 3 else w for i, w in enumerate(words)]
    longer = [x for i, w in enumerate(words) for x in ([w, "new"] if i % 8 == 5 else [w])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(
        [changed, longer, words[::-1], words[:7], ["so", *words], changed[:10]])], "doc_id long, text string")
    assert {r.doc_id for r in decontaminate.phrase_hits(docs, items).collect()} == {4}
    assert {r.doc_id for r in decontaminate.proximity_hits(docs, items).collect()} == {0, 1, 4, 5}
    assert sorted(r.doc_id for r in decontaminate.uncontaminated_documents(docs, items).collect()) == [2, 3]


def test_top_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8))
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8)]
    whole = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = topk.top_products(whole, whole.where("vec_id % 10 = 0"), k=7).collect()
    numbers = np.floor(vectors * 1024)
    expected = []
    for q in range(0, 300, 10):
        scores = numbers @ numbers[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_archives_with_record_marks_inside_pages(spark):
    # Pages that pretend to hold records, made up for the test.
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: "<p>one</p>", 2: inner * 40, 3: inner * 40, 4: None, 5: "WARC/1.0\r\n", 6: "é" * 900}
    df = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_round_trip(df).collect()}
    for page_id, html in pages.items():
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert [(i, r.refers_to) for i, r in found.items() if r.record_type == "revisit"] == [(2, 3)]


@pytest.mark.parametrize("payloads", [False, True])
def test_archives_whose_files_are_split_otherwise_in_the_second_scan(spark, monkeypatch, payloads):
    # Pages that pretend to hold records, made up for the test.
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {i: f"<p>{i}</p>" + inner * (i % 7) + "x" * (i * 13 % 900) for i in range(200)} | {200: None, 201: inner * 9, 202: inner * 9}
    rows = spark.createDataFrame(list(pages.items()), "page_id long, html string").selectExpr("*", "'http://a.example' as url")
    path = f"{checkpoint_root(spark)}/split-otherwise-{payloads}"
    setting, follow = "spark.sql.files.maxPartitionBytes", warc.record_starts
    usual = spark.conf.get(setting)

    def then_split_less(links):
        spark.conf.set(setting, usual)
        return follow(links)

    monkeypatch.setattr(warc, "record_starts", then_split_less)
    warc.write_archives(rows.coalesce(2), path)
    spark.conf.set(setting, "3000")
    try:
        found = warc.read_archives(spark, path, payloads)
        spark.conf.set(setting, "7000")
        found = {r.page_id: r for r in found.collect()}
    finally:
        spark.conf.set(setting, usual)
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        if found[page_id].record_type == "response":
            assert found[page_id].payload_sha1 == hashlib.sha1((html or "").encode()).hexdigest()
            assert not payloads or bytes(found[page_id].payload) == (html or "").encode()


def test_language_model_adds_to_one():
    words = [b"amber", b"basin", b"amber"]
    runs, n = np.unique(ngram_lm.letter_runs(words, 3), return_counts=True)
    model = ngram_lm.LetterModel.fitted(runs, n, 3)
    after = np.array([int.from_bytes(b"am" + bytes([x]), "big") for x in range(256)], np.uint64)
    assert abs(model.probabilities(after).sum() - 1) < 1e-9
    assert np.allclose(model.mapped().words(words), model.words(words))


def test_letter_runs_are_as_long_for_large_vocabularies(spark):
    words = spark.range(600_000).selectExpr("cast(lower(hex(xxhash64(id))) as binary) as word")
    assert ngram_lm.fit_letters(words.limit(100)).order == ngram_lm.fit_letters(words).order == ngram_lm.ORDER


def test_language_model_scores(docs, nothing):
    found = {r.doc_id: r for r in ngram_lm.document_scores(docs).collect()}
    assert found[3].n_tokens == found[4].n_tokens == 1 and all(r.score < 0 for r in found.values())
    assert ngram_lm.document_scores(nothing).count() == 0


def test_language_model_knows_the_order_of_words(spark):
    rows = [(i, "amber basin cedar delta", False) for i in range(6)]
    rows += [(7, "delta amber", False), (8, "amber basin cedar delta", True), (9, "delta cedar basin amber", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in ngram_lm.score_texts(docs).collect()}
    assert found[8] > found[9] + 1


def test_scores_do_not_depend_on_parts_and_the_base_equals_brute_force(spark):
    texts = [made_up_text(i, 5 + 20 * i).replace("a", " ") for i in range(20)] + [None, "", " \n", "AMBER unseen"] * 2
    rows = [(i, t, i % 4 == 3) for i, t in enumerate(texts)] + [(0, texts[0], False), (None, "amber", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    by_id = lambda found: sorted(map(tuple, found.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    one, many = by_id(ngram_lm.score_texts(docs.coalesce(1))), by_id(ngram_lm.score_texts(docs.repartition(7), part_bytes=300))
    assert len(one) == len(rows) and [r[:5] for r in one] == [r[:5] for r in many]
    assert np.allclose([r[5:] for r in one], [r[5:] for r in many])
    counts = Counter(w for _, t, held_out in rows if not held_out for w in ngram_lm.tokens_of(t))
    total = sum(counts.values())
    for doc_id, _, n_tokens, n_known, train_tokens, base, _ in one[:-1]:
        words = ngram_lm.tokens_of(texts[doc_id])
        assert (n_tokens, n_known, train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(base - sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)) < 1e-6


def test_word_pairs_equal_brute_force(spark):
    texts = [made_up_text(i, 30).replace("a", " ") for i in range(12)]
    rows = [(i, t, i % 4 == 3) for i, t in enumerate(texts)]
    parts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").withColumn("part", F.spark_partition_id())
    found = ngram_lm.count_pairs(parts, 5).toPandas()
    expected = Counter()
    for _, text, held_out in rows:
        tokens = [ngram_lm.END, *ngram_lm.tokens_of(text)]
        expected.update([] if held_out else zip(tokens, tokens[1:]))
    words = found[found["name"].notna()].groupby("name").sum(numeric_only=True)
    for i in range(1, 5):
        assert words[f"n{i}"].sum() == sum(n == i for n in expected.values())
    follows = Counter(after for _, after in expected)
    names = dict(zip(ngram_lm.word_names([*follows]).astype(int).tolist(), follows))
    assert {names[k]: n for k, n in words["follows"].items()} == follows


def test_held_out_quality(spark):
    rows = [(i, made_up_text(i, 40) if i % 2 else " ".join(w.upper() + "!!" for w in made_up_text(i, 40).split())) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = quality.document_quality(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 200]
    assert len(found) == 201 and held and np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95


def test_languages(spark, nothing):
    texts = {"en": "the house by the river was old and quiet", "de": "das alte haus stand ruhig über dem fluss",
             "fr": "la vieille maison près de la rivière était calme"}
    rows = [(i, f"{text} {i % 7}", code if i % 5 else None, "host", 0, "x") for i, (code, text) in enumerate([*texts.items()] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, 0, "x"), (901, "123 %%", "en", "host", 0, "x")], DOCS)
    assert sorted(r.doc_id for r in language.documents_in_known_language(docs).collect()) == list(range(120))
    assert language.documents_in_known_language(nothing).count() == 0


def test_texts_in_no_known_language_are_rejected(spark):
    rnd = random.Random(9)
    known = {"en": "the house by the river was old and quiet", "de": "das alte haus stand ruhig über dem fluss"}
    rows = [(i, " ".join(rnd.sample(known[code].split(), 8)), code if i % 3 else None, "host", 0, "x")
            for i, code in enumerate(["en", "de"] * 60)]
    # Texts of random letters are made up for the test.
    noise = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)) for _ in range(20)]
    others = ["старый дом у реки был тихим", "河边的老房子很安静", "talo joen rannalla oli vanha ja hiljainen", *noise]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None, "host", 0, "x") for i, t in enumerate(others)], DOCS)
    assert sorted(r.doc_id for r in language.documents_in_known_language(docs).collect()) == list(range(120))


def test_rare_languages_take_part(spark):
    rows = [(i, made_up_text(i, 20), "en", None, None) for i in range(400)]
    rows += [(1000 + i, "talo joen rannalla oli vanha ja hiljainen", "fi" if i else None, None, None) for i in range(4)]
    texts = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    found = {r.id: r.language for r in language.identify_languages(texts, fit_texts=50).collect()}
    assert all(name == ("fi" if i >= 1000 else "en") for i, name in found.items())


def test_vocabulary_comes_from_the_environment():
    assert vocabulary_file().startswith(os.environ["TOKENIZER_DIR"])
