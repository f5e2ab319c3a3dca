"""The corpus operators on small invented tables, against brute force."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination, language, language_model, mixing, near_duplicates, packing, sharding, simhash,
    toxicity, warc)
from tidemark.session import new_path

SYLLABLES = {"en": "the ing er on th and re st".split(), "de": "ein sch ung der lich ber keit zu".split(),
             "es": "que ado ción la mente ar os ía".split()}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    """Invented words: there is no real text in these tests."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def odd_docs(spark):
    """Null ids and texts, empty, blank and very long texts, repeated rows, and a
    column whose name an operator also uses."""
    rows = [(1, "a b c d e f g h", "en", "x", 5), (1, "a b c d e f g h", "en", "x", 5),
            (2, None, None, None, None), (3, "", "en", "x", 0), (4, " \t\n", "en", None, 0),
            (None, "a b c d e f g h", "en", "y", 1), (None, None, None, None, None),
            (5, "***", "de", "y", 1), (6, "word " * 30_000, "de", "y", 1), (7, "é", "fr", "", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def components(docs: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in docs.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    own = {i: i for i in docs}
    for i, j in itertools.combinations(sorted(docs), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = max(own[i], own[j]), min(own[i], own[j])
            own = {k: new if v == old else v for k, v in own.items()}
    return own


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    docs = {}
    for i in range(400):
        words = docs[rng.randrange(i)].split() if i > 20 and rng.random() < 0.7 else \
            prose(rng, rng.choice([1, 2, 30, 90])).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = prose(rng, 1)
        docs[i] = " ".join(words)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame, 3, 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == components(docs, 3, 85)
    assert {r.doc_id for r in found if r.kept} == {r.component_id for r in found}


def test_crowded_nodes_branch_until_they_are_small(spark, monkeypatch):
    """Unrelated texts share half of their words with one of a few common passages, so
    nodes named by those words are crowded; near copies among them are found all the same."""
    monkeypatch.setattr(near_duplicates, "NODE", 12)
    rng = random.Random(9)
    passages = [[f"p{k}.{i}" for i in range(50)] for k in range(3)]
    texts = [passages[i % 3] + [f"w{i}.{k}" for k in range(50)] for i in range(900)]
    copies = []
    for i in range(0, 900, 9):
        words = list(texts[i])
        for at in rng.sample(range(100), 8):          # 92 of 108 words in common
            words[at] = f"c{i}.{at}"
        copies.append(words)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    levels, named = [], near_duplicates._named
    monkeypatch.setattr(near_duplicates, "_named", lambda *a: levels.append(1) or named(*a))
    found = near_duplicates.near_duplicates(frame, 1, 0.8).where("not kept").collect()
    assert {r.doc_id: r.component_id for r in found} == {900 + i: 9 * i for i in range(100)}
    assert len(levels) > 1


def test_near_copies_are_found_within_a_large_family(spark):
    """Texts of one template, each with words of its own, and a near copy of every 25th."""
    texts = [[f"t{k}" for k in range(82)] + [f"w{i}.{k}" for k in range(18)] for i in range(2500)]
    copies = [texts[i][:90] + [f"c{i}.{k}" for k in range(10)] for i in range(0, 2500, 25)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)],
                                  "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame, 1, 0.8).where("not kept").collect()
    assert {r.doc_id: r.component_id for r in found} == {2500 + i: 25 * i for i in range(100)}


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates.near_duplicates(odd_docs(spark)).collect()
    assert len(found) == 10
    assert {(r.doc_id, r.component_id, r.kept) for r in found if r.doc_id in (1, 2, 3, 4)} == \
        {(i, i, True) for i in (1, 2, 3, 4)}
    assert sorted((r.component_id or 0, r.kept) for r in found if r.doc_id is None) == \
        [(0, True), (1, False)]
    assert near_duplicates.near_duplicates(no_docs(spark)).count() == 0


def test_near_copies_without_ids_or_with_repeated_ones(spark):
    a, b, c = ([f"{x}{k}" for k in range(40)] for x in "abc")
    rows = [(None, a), (None, a[:39]), (5, b), (5, c), (3, b[:39]), (7, c[:39])]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame.withColumn("word", F.substring("text", 1, 1)), 1, 0.85,
                                            carry=("word",)).collect()
    assert sorted((r.word, r.doc_id or 0, r.component_id or 0) for r in found if r.kept) == \
        [("a", 0, 0), ("b", 3, 3), ("c", 5, 5)]


def test_language_on_texts_not_learned_from(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60 if i < 90 else 6, lang), lang)
            for i in range(150) for lang in [("en", "de", "es")[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.where("doc_id >= 90"), language.train(docs.where("doc_id < 90"))).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = language.identify(odd_docs(spark), language.train(docs)).collect()
    assert [r.lang_pred for r in odd if not (r.text or "").strip("* \t\n")] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in odd)
    untrained = language.identify(docs.limit(2), language.train(no_docs(spark))).collect()
    assert {r.lang_pred for r in untrained} == {"und"}


def test_copies_do_not_fill_the_language_sample(spark):
    letters = [chr(97 + i) for i in range(26)]
    docs = spark.createDataFrame([(" ".join([c * 5] * 20), "en") for c in letters for _ in range(100)],
                                 "text string, lang string")
    assert language.train(docs).alphabet == "".join(letters)


def test_automaton_parses_into_longest_phrases(spark):
    text = "abcabxabcd"
    step, seen = language._automaton([ord(c) - 95 for c in text], 30)
    for a, b in itertools.combinations(range(len(text) + 1), 2):
        state = 1
        for c in text[a:b]:
            state = step[state, ord(c) - 95]
        assert state and seen[state] == sum(text.startswith(text[a:b], i) for i in range(len(text)))


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation_and_its_inverse(count):
    places = sharding.permute(np.arange(count), count, seed=3)
    assert sorted(places) == list(range(count))
    assert (sharding.permute(places, count, seed=3, inverse=True) == np.arange(count)).all()


def test_shards_are_even_and_repeatable(spark):
    rows = odd_docs(spark).drop("score")
    order = ["doc_id", "text", "source"]
    one = sharding.shard_rows(rows, order, 3).drop("row_number").collect()
    two = sharding.shard_rows(rows.repartition(5), order, 3).drop("row_number").collect()
    assert sorted(map(repr, one)) == sorted(map(repr, two))
    slots = sorted((r.shard, r.slot) for r in one)
    assert slots == sorted((i % 3, i // 3) for i in range(10))
    assert sharding.shard_rows(no_docs(spark), order).count() == 0


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    rng = random.Random(3)
    for _ in range(300):
        votes = [rng.choice([0, 1, 5, rng.random() * 100]) for _ in range(rng.randint(1, 8))]
        seats, won = rng.randint(0, 40), [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats).tolist() == won


def test_mixture_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("aaaabbc"), rng.randint(0, 900)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix(docs, (3, 1, 2), 1.5).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in found)
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK
    odd = odd_docs(spark).withColumnRenamed("score", "size")
    assert mixing.mix(odd, (1,), 1.5).count() == 10
    assert mixing.mix(no_docs(spark).selectExpr("*", "1L as size")).count() == 0


def test_packed_rows_give_back_every_document(spark):
    rng = random.Random(5)
    docs = odd_docs(spark).where("doc_id > 1").union(spark.createDataFrame(
        [(100 + i, prose(rng, rng.randint(1, 300)), "en", "x", 0) for i in range(50)], odd_docs(spark).schema))
    vocabulary = packing.default_vocabulary()
    words = {i: token for token, i in packing.read_vocabulary(vocabulary).items()}
    texts: dict[int, list] = {}
    for row in packing.pack_documents(docs, vocabulary, context=128).collect():
        ids, positions = (np.frombuffer(x, "<u2") for x in (row.ids, row.positions))
        assert len(ids) == row.n_tokens == row.segments[-1] <= 128
        for doc, at, a, b in zip(row.doc_ids, row.doc_starts, row.segments, row.segments[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            texts.setdefault(doc, []).append((at, ids[a:b].tolist()))
    for doc in docs.collect():
        ids = sum((part for _, part in sorted(texts[doc.doc_id])), [])
        assert b"".join(words[i] for i in ids[:-1]).decode() == (doc.text or "")
        assert ids[-1] == len(words)


def test_archives_give_back_every_page(spark, monkeypatch):
    big = "é<p>\r\n\r\nWARC/1.1\r\n" * 9_000
    same = "x" * 1_000
    pages = [(1, "http://a/ b\r\n", big), (2, None, None), (3, "u", ""), (4, "u", same), (5, "u", same),
             (6, "v", same), (7, "v", "x" * 999), (8, "v", "x" * 999), (None, "w", same)]
    path = new_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.record_id.split(":")[2]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[str(page or "")], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == same and page != 6
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:6") if revisit
                                                    else ("response", None))
        assert row.payload == (None if revisit else payload)
    with pytest.raises(ValueError):
        warc.dechunk(b"5\r\nabc\r\n0\r\n\r\n")


@pytest.mark.parametrize("pack", [lambda records: b"".join(map(gzip.compress, records)),
                                  lambda records: gzip.compress(b"".join(records)), b"".join])
def test_ordinary_archives_are_read_whole(spark, tmp_path, pack):
    """Made-up records as crawlers write them: several types, digests in base 32, any spacing."""
    def record(kind, name, block, **fields):
        head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{name}>", "Content-Length": len(block)} | fields
        return b"WARC/1.0\r\n" + "".join(f"{k.replace('_', '-')}:{v}\r\n" for k, v in head.items()).encode() \
            + b"\r\n" + block + b"\r\n\r\n"

    bodies = [f"<p>{i}</p>".encode() * 20_000 for i in range(3)]
    digests = ["sha1:" + base64.b32encode(hashlib.sha1(b).digest()).decode() for b in bodies]
    records = [record("warcinfo", "info", b"software: made up\r\n")]
    for i, (body, digest) in enumerate(zip(bodies, digests)):
        records += [record("request", f"q{i}", b"GET / HTTP/1.1\r\n\r\n"),
                    record("response", f"r{i}", b"HTTP/1.1 200 OK\r\n\r\n" + body, WARC_Payload_Digest=digest),
                    record("metadata", f"m{i}", b"")]
    records.append(record("revisit", "v", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Refers_To="<urn:r1>",
                          WARC_Payload_Digest=digests[1]))
    (tmp_path / "crawl.warc.gz").write_bytes(pack(records))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {k: r.payload for k, r in found.items()} == \
        {**{f"urn:r{i}": b for i, b in enumerate(bodies)}, "urn:v": None}
    assert found["urn:v"].refers_to == "urn:r1" and found["urn:v"].payload_bytes is None
    assert found["urn:v"].payload_digest == found["urn:r1"].payload_digest


def test_mixture_keeps_columns_of_any_name(spark):
    names = ["words", "quota", "blocks", "shards", "_shard", "a.b"]
    docs = spark.createDataFrame([(i, "s", 100, *range(i, i + 6)) for i in range(50)], ["doc_id", "source", "size", *names])
    found = mixing.mix(docs, (1,), 0.5)
    assert found.columns == [*docs.columns, "source_size", "target", "taken"]
    assert all(tuple(r)[3:9] == tuple(range(r.doc_id, r.doc_id + 6)) for r in found.collect())


@pytest.mark.parametrize("in_memory", [True, False])
@pytest.mark.parametrize("size, replaced", [(12, 2), (11, 2), (10, 2), (9, 1), (8, 1), (6, 1), (5, 1), (12, 3), (8, 2)])
def test_every_pattern_of_replaced_words(spark, monkeypatch, size, replaced, in_memory):
    """All that the rule allows are found, and none that it doesn't."""
    if not in_memory:
        monkeypatch.setattr(decontamination, "SEEDS_IN_MEMORY", 0)
    rng, item = random.Random(size), [f"w{i}" for i in range(size)]
    docs = []
    for bad in itertools.combinations(range(size), replaced):
        passage = ["other" if i in bad else word for i, word in enumerate(item)]
        docs.append((len(docs), " ".join([prose(rng, rng.choice([0, 20])), *passage, prose(rng, 20)])))
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    allowed = size - replaced >= 0.8 * size
    assert {(r.doc_id, r.matched_words) for r in found.collect()} == \
        ({(i, size - replaced) for i, _ in docs} if allowed else set())


def test_copied_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 30)) for i in range(20)]
    docs, leaks = [], set()
    for i in range(120):
        words = prose(rng, 200).split()
        if i % 3 == 0:
            passage = items[i % 20][1].upper().split()
            passage[i % 7 + 3] = passage[i % 7 + 14] = "replaced"
            words[50:50] = passage
            leaks.add((i, i % 20))
        docs.append((i, " ".join(words)))
    benchmark = spark.createDataFrame(items + [(50, None), (51, "too short")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks
    assert decontamination.contaminated(odd_docs(spark), benchmark).count() == 0
    assert decontamination.contaminated(no_docs(spark), benchmark).count() == 0


def test_fingerprint_search_matches_brute_force(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(20)]
    all_ = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(9)}
    signed = [x - (1 << 64) if x >> 63 else x for x in all_]
    frame = spark.createDataFrame([(x,) for x in signed + [None]], "fingerprint long")
    found = {(r.query, r["found"]) for r in simhash.near_fingerprints(frame, frame, 3).collect()}
    assert found == {(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_fingerprints_after_an_edit(spark):
    rng = random.Random(8)
    docs = {i: prose(rng, 80) for i in range(40)} | {40: None, 41: "", 42: "één"}
    rows = {r.doc_id: r for r in simhash.edit_report(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    for i, text in docs.items():
        text, after = text or "", docs[i - 1 if i else 42] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert np.mean([rows[i].near_edited for i in range(40)]) > np.mean([rows[i].near_next for i in range(40)]) + 0.15
    assert simhash.edit_report(odd_docs(spark)).count() == 10
    assert simhash.edit_report(no_docs(spark)).count() == 0


def test_toxicity_on_texts_not_learned_from(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        words = prose(rng, 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = "grumble" + prose(rng, 1)      # stands in for an insult
        rows.append((i, " ".join(words), "en", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs.where("doc_id < 400"), docs.select("doc_id", "toxic"))
    found = toxicity.score(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.toxic == r.predicted for r in found]) > 0.95
    odd = toxicity.score(odd_docs(spark), model).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)
    toxicity.train(no_docs(spark), docs.select("doc_id", "toxic"))


def test_copies_do_not_fill_the_toxicity_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC", 20)
    monkeypatch.setattr(toxicity, "CLEAN", 20)
    monkeypatch.setattr(toxicity, "STEPS", 1)
    learned, features = [], toxicity._features
    monkeypatch.setattr(toxicity, "_features", lambda text: learned.extend(text.to_pylist()) or features(text))
    rows = [(i, f"text {i % 20}", "en", i % 2) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    toxicity.train(docs.union(docs), docs.select("doc_id", "toxic"))
    # A fifth of the different texts sets the thresholds, in tasks.
    fitted = docs.select("text").distinct().where("pmod(xxhash64(text), 5) <> 0")
    assert sorted(learned) == sorted(r.text for r in fitted.collect()) and len(learned) > 10


def test_refinement_predicts_every_word(monkeypatch):
    predicted = []
    monkeypatch.setattr(language_model, "_descend", lambda model, codes, *_: predicted.extend(codes))
    texts = pa.array([prose(random.Random(i), 50) for i in range(9)])
    model = language_model._start(np.zeros(language_model.WORDS), np.random.default_rng(0))
    list(language_model._refine(model)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
    assert predicted == language_model._codes(texts)[0].tolist()


def test_word_probabilities_add_up_and_follow_the_context():
    """Two words that are equally frequent are told apart by what stands around them."""
    rng = random.Random(11)
    pairs = ["left amber lamp glows", "right basalt stone rests"]
    texts = pa.array([" ".join(rng.choice(pairs) for _ in range(40)) for _ in range(200)])
    codes, context, _ = language_model._windows(texts)
    counts = np.bincount(codes, minlength=language_model.WORDS)
    amber, basalt = language_model._codes(pa.array(["amber basalt"]))[0]
    counts[amber] = counts[basalt] = 4000
    model = language_model._start(counts, np.random.default_rng(0))
    model.word_class[:] = 0                     # one class, so only the steps within it can differ
    model.turns, model.odds = language_model._halves(
        counts + 1, np.argsort(-counts, kind="stable"), np.array([0, language_model.WORDS]))
    model.steps = np.zeros((language_model.HIDDEN, model.turns.shape[1]), np.float32)
    every = np.arange(language_model.WORDS)
    for trained in (False, True):
        if trained:
            for _ in range(20):
                language_model._descend(model, codes, context, 0.5)
        # The scores of the class are the same for all words of a context.
        chances = []
        for word in (amber, basalt):
            around = np.repeat(context[codes == word][5:6], len(every), axis=0)
            found = np.exp(language_model._log_probs(model, every, around)
                           - language_model._class_scores(model, around[:1])[2][0, 0])
            assert np.isclose(found.sum(), 1, atol=1e-3)
            chances.append(found[amber] / found[basalt])
        assert (chances[0] > 2 * chances[1]) if trained else np.isclose(*chances)


def test_embeddings_move_by_all_windows_that_hold_the_word():
    """Training moves a number by its share in the mean loss, also next to the ends of texts."""
    texts = pa.array(["amber", "lamp amber", None, "amber lamp glows amber amber", "stone rests by amber lamp"] * 3)
    codes, context, _ = language_model._windows(texts)
    model = language_model._start(np.bincount(codes, minlength=language_model.WORDS), np.random.default_rng(0))
    model.steps += np.random.default_rng(1).normal(0, 0.3, model.steps.shape).astype(np.float32)
    before = model.embed.copy()

    def loss(word, i, by):
        model.embed[word, i] = before[word, i] + by
        found = -language_model._log_probs(model, codes, context).mean()
        model.embed[word, i] = before[word, i]
        return found

    amber, lamp = language_model._codes(pa.array(["amber lamp"]))[0]
    places = [(word, i) for word in (amber, lamp) for i in range(language_model.SIZE)]
    slopes = [(loss(*place, 0.004) - loss(*place, -0.004)) / 0.008 for place in places]
    language_model._descend(model, codes, context, 0.01)
    moved = [(before[place] - model.embed[place]) / (20 * 0.01) for place in places]
    assert np.abs(slopes).max() > 0.02 and np.allclose(moved, slopes, atol=2e-3)
    assert not model.embed[-1].any()


def test_likelihood_prefers_text_in_order(spark):
    rng = random.Random(10)
    chain = [prose(rng, 2) .replace(" ", "") + str(i) for i in range(40)]
    docs = [(i, " ".join(chain[(i + k) % 40] for k in range(100))) for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = language_model.train(frame)
    mixed = [(i, " ".join(rng.sample(text.split(), 100))) for i, text in docs]
    mean = lambda rows: np.mean([r.mean_log_prob for r in language_model.score(
        spark.createDataFrame(rows, frame.schema), model).collect()])
    assert mean(docs) > mean(mixed) + 0.3
    odd = {r.doc_id: r for r in language_model.score(odd_docs(spark), model).collect()}
    assert (odd[3].n_words, odd[3].log_prob, odd[3].mean_log_prob) == (0, 0, None)
    language_model.train(no_docs(spark))


def test_one_label_alone_gives_one_low_score(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, 20), "en") for i in range(40)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    found = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert {(round(r.score, 9), r.predicted) for r in found} == {(toxicity.UNKNOWN, 0)}


def test_all_labelled_texts_that_are_not_fitted_set_the_thresholds(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC", 20)
    monkeypatch.setattr(toxicity, "CLEAN", 20)
    monkeypatch.setattr(toxicity, "STEPS", 1)
    judged, calibrate = {}, toxicity._calibrate
    monkeypatch.setattr(toxicity, "_calibrate", lambda model, guessed, raw, toxic, texts, fold: judged.update(
        toxic=toxic[fold].sum(), texts=texts[fold].sum()) or calibrate(model, guessed, raw, toxic, texts, fold))
    docs = spark.range(1000).selectExpr("id as doc_id", "concat('word', id, ' text') as text", "'en' as lang",
                                        "int(id % 2) as toxic")
    held = docs.where("pmod(xxhash64(text), 5) = 0")
    toxicity.train(docs, docs.select("doc_id", "toxic"))
    assert judged == {"toxic": held.where("toxic = 1").count(), "texts": held.count()}


def test_long_labelled_texts_set_the_thresholds(spark):
    """Long clean texts, which the network is not fitted on, are not called toxic."""
    rng = random.Random(5)
    rows = []
    for i in range(700):
        words = prose(rng, 2500 if i % 7 == 0 else 40).split()
        if i % 2:
            words[rng.randrange(len(words))] = "vilifex"          # an invented slur
        rows.append((i, " ".join(words), "en", i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs.where("doc_id < 500"), docs.select("doc_id", "toxic"))
    found = toxicity.score(docs.where("doc_id >= 500"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
    assert np.mean([r.predicted == r.toxic for r in found if r.doc_id % 7 == 0]) > 0.9
