"""Each text operator on small tables made up for the tests, against brute force, round trips or held-out accuracy."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lakeops.llm import bpe, chunks, leaks, quality_model, quality_rules, queries, quotes, repeats, simhash, token_store, toxicity, urls

DOCS = "doc_id bigint, text string, rest string, n_words string, kept string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts: dict[int | None, str | None]):
    """Documents with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "r", "n", "k") for i, t in texts.items()], DOCS)


ODD = {1: None, 2: "", 3: " \n\t ", 4: "one", None: "no id", 5: "é ü 中文 " * 40}


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("size", [1, 5, 50])
def test_repeated_windows_are_cut_from_later_documents(spark, size):
    shared, other = words(70, 1), words(90, 2)
    texts = {10: " ".join(shared), 11: " ".join(other[:20] + shared[:55] + other[20:]), 12: " ".join(shared),
             13: " ".join(other[:49]), 14: "the " * 200, 15: "the " * 60}
    got = {r.doc_id: r for r in repeats.cut_repeats(table(spark, texts | ODD), size).collect()}
    owner = {}
    split = {i: (t or "").encode().split() for i, t in (texts | ODD).items() if i is not None}
    for i, w in sorted(split.items()):
        for k in range(len(w) - size + 1):
            owner.setdefault(tuple(w[k:k + size]), i)
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - size + 1) if owner[tuple(w[k:k + size])] < i for j in range(size)}
        assert (got[i].text or "").encode().split() == [x for k, x in enumerate(w) if k not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].rest) == (len(w), len(gone), "r")
    assert got[None].text == "no id"


def test_near_copies_reach_their_smallest_id(spark):
    base = words(300, 3)
    texts = {20 + k: " ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(6)} | {40: " ".join(words(300, 4))} | ODD
    got = {r.doc_id: r for r in simhash.near_copy_groups(table(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t.encode() if t else None, 4) for i, t in texts.items()}
    group = {i: i for i in texts if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items() if i is not None} == group
    assert all(int(r.fingerprint, 16) == prints[i] for i, r in got.items())
    kept = simhash.one_per_group(table(spark, texts).union(table(spark, {40: texts[40]}))).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(group.values()))


def test_links_of_a_dense_group_form_a_tree():
    prints = np.array([1 << i | 1 << j for i in range(12) for j in range(i)] + [2**63 - 1], dtype=np.uint64)
    assert sum(len(found) for _, found in simhash.close_links(np.unique(prints), 4)) == len(prints) - 2


def test_quality_rules_count_and_judge(spark):
    prose = "The work of the house was done in the morning, and it is known that a part of it went to the town. "
    texts = {30: " ".join(prose + w for w in words(12, 5)), 31: "in the " * 80, 32: " ".join(w + "### &&&" for w in words(90, 6))}
    got = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, texts | ODD)).collect()}
    assert (got[31].n_words, got[31].n_repeat_words, got[31].base_failed) == (160, 160, True)
    assert got[32].n_symbols == 90 * 6 and not got[32].kept
    assert got[1].n_words == got[2].n_words == got[3].n_words == 0 and got[4].base_failed
    assert got[5].word_chars == 4 * 40


def test_prose_in_a_language_without_reference_is_kept(spark, tmp_path):
    # Polish prose written for the test.
    text = """Wczesnym rankiem stary rybak wyszedł z domu i ruszył wąską ścieżką nad jezioro. Mgła wisiała jeszcze nisko nad wodą,
        więc szedł powoli, słuchając ptaków ukrytych w trzcinach. Jego łódka czekała przywiązana do drewnianego pomostu, który
        zbudował razem z ojcem przed czterdziestu laty. Kiedy odbił od brzegu, słońce pokazało się nad lasem i oświetliło dachy
        pobliskiej wioski. Ryby brały tego dnia słabo, ale nie martwił się tym wcale. Przed południem wrócił z dwoma szczupakami
        oraz koszem pełnym jagód, które zebrał na małej wyspie. Żona przygotowała obiad, wnuki nakryły stół, a sąsiad przyniósł
        świeży chleb. Wieczorem wszyscy usiedli przed domem, opowiadali sobie dawne historie i patrzyli, jak gasną ostatnie
        światła po drugiej stronie jeziora. Nikt się nie spieszył, bo następnego dnia zaczynało się święto."""
    docs = spark.createDataFrame([(1, text, "pl"), (2, text, "PL-pl"), (3, text, "en"), (4, text, None), (5, "### " * 120, "pl")],
                                 "doc_id bigint, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in queries.quality_verdicts(spark, str(tmp_path)).filter("kept").collect()} == {1, 2}
    assert {r.doc_id for r in corpus_pipeline.keep_prose(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_encoding_equals_the_merge_rules_and_decodes_back(spark, tokenizers):
    import tiktoken

    path = bpe.default_rank_file()
    ranks = bpe.read_ranks(path)
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    texts = {100 + k: "".join(rng.choice(["the", " ", "  ", "\n", "'s", "é", "中", "😀", "12", "?!", "ing"]) for _ in range(30))
             for k in range(200)} | ODD
    for r in bpe.decode_ids(bpe.encode_texts(table(spark, texts), path), path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    at_once = bpe.encode_texts(table(spark, texts), path, decoded=True).collect()
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in at_once)


def test_old_transducer_states_are_freed(tokenizers, monkeypatch):
    import gc

    monkeypatch.setattr(bpe, "MAX_STATES", 500)
    gc.collect()
    gc.disable()
    try:
        transducer = bpe.Transducer(bpe.read_ranks(bpe.default_rank_file()))
        for word in words(5000, 12):
            transducer.encode(word.encode())
        assert sum(isinstance(o, bpe._State) for o in gc.get_objects()) < 600
    finally:
        gc.enable()


def test_decoding_never_cuts_a_character():
    stream, data = bpe.Utf8Stream(), "aé中😀b".encode()
    parts = [stream.feed(data[i:i + 1]) for i in range(len(data))] + [stream.end()]
    assert b"".join(parts) == data and [p.decode() for p in parts if p] == ["a", "é", "中", "😀", "b"]


def test_replies_follow_what_they_quote(spark):
    # Mail made up for the test.
    rows = [(1, "Shall we meet?"), (2, "Yes.\nOn Monday Ann wrote:\n> Shall we meet?"), (3, "Where?\n> Yes.\n>> Shall we meet?"),
            (4, "No quote"), (5, None), (6, "> never said"), (2, "Yes.\nOn Monday Ann wrote:\n> Shall we meet?"), (None, "lost")]
    got = {r.message_id: r for r in quotes.link_replies(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert {i: (r.conversation_id, r.position, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, 0, None, 0), 2: (1, 1, 1, 1), 3: (1, 2, 2, 2), 4: (4, 0, None, 0), 5: (5, 0, None, 0), 6: (6, 0, None, 0)}
    assert got[3].text == "Where?"


def test_cut_and_deep_quotes_lead_to_the_right_thread(spark):
    # Mail made up for the test: "Thanks" is said in three threads, and message 14 quotes only two of three levels.
    rows = [(1, "One?"), (2, "Thanks\n> One?"), (11, "Two?"), (12, "Yes\n> Two?"), (13, "Thanks\n> Yes\n>> Two?"),
            (14, "Welcome\n> Thanks\n>> Yes"), (15, "Sure\n> Thanks\n>> One?"), (16, "Hm\n> Thanks\n>> never said")]
    said = [f"Point {k}" for k in range(25)] + ["Thanks", "Done"]
    rows += [(100 + k, "\n".join([said[k], *[">" * (k - j) + " " + said[j] for j in reversed(range(k))]])) for k in range(len(said))]
    got = {r.message_id: r for r in quotes.link_replies(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert {i: got[i].parent_id for i in (13, 14, 15, 16)} == {13: 12, 14: 13, 15: 2, 16: 2}
    assert [(got[100 + k].conversation_id, got[100 + k].depth) for k in range(len(said))] == [(100, k) for k in range(len(said))]


def test_quotes_of_single_lines_find_the_message(spark):
    # Mail made up for the test; many messages begin with the same greeting.
    rows = [(k, f"Hello\nPoint {k} matters.\nSo does its reason.") for k in range(1, 9)]
    rows += [(20, "Agreed.\n> Hello\n> Point  5 MATTERS."), (21, "Why?\n> Point 7 matters."), (22, "Hm\n> Point 70 matters."),
             (23, "First\n> Agreed.\n>> Point 5 matters."), (30, "Yes\nTwo\n> Agreed.\n>> Hello\n>> Point  5 MATTERS."),
             (31, "Yes\nThree\n> Why?\n>> Point 7 matters."), (32, "Good\n> Yes\n>> Why?\n>>> Point 7 matters."), (0, "> Point 1 matters.")]
    got = {r.message_id: r.parent_id for r in quotes.link_replies(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert {i: p for i, p in got.items() if p is not None} == {20: 5, 21: 7, 23: 20, 30: 20, 31: 21, 32: 31}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow")], "host string, path string, verdict string")
    asked = {"http://x.a.NET/en/1?q": "allow", "http://a.net/de/": "block", "http://net": "allow", "https://banet/en/": "allow",
             "nothing": "allow", "": "allow", "ftp://b.net/#/en/": "block", None: "allow"}
    pages = spark.createDataFrame([(u, "mine") for u in asked] * 2, "url string, rule string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(asked) and all(r.verdict == asked[r.url] for r in got)


def test_edited_benchmark_items_are_found(spark):
    item, noise = words(40, 8), words(400, 9)
    edited = [w if k % 8 else "other" for k, w in enumerate(item)]
    texts = {50: " ".join(noise[:200] + item + noise[200:]), 51: " ".join(noise[:9] + edited).upper(), 52: " ".join(noise), 53: " ".join(item[:9])}
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b"), (7, " ".join(item))], "item_id bigint, text string")
    got = {r.doc_id: r for r in leaks.find_leaks(table(spark, texts | ODD), items).collect()}
    assert set(got) == {50, 51} and got[50].score == 1.0 and got[51].item_id == 7
    assert leaks.find_leaks(table(spark, texts), items.limit(0)).count() == 0


def test_edited_items_are_found_as_by_aligning_every_pair(spark):
    # Items and edits are made up: words are changed, dropped or added at random, or every third or fourth one is changed.
    rng = random.Random(21)
    common = words(400, 99)
    items = {k: rng.choices(common, k=rng.choice([12, 25, 60])) for k in range(40)}
    texts = {}
    for k, item in items.items():
        for step in (3, 4):
            texts[1000 * step + k] = [w if (i + 1) % step else "changed" for i, w in enumerate(item)]
        for rate in (10, 20, 30):
            edited = [rng.choice([[], ["new"], [w, "more"]]) if rng.randrange(100) < rate else [w] for w in item]
            texts[1000 * rate + k] = [w for part in edited for w in part]
    texts = {i: rng.choices(common, k=80) + t + rng.choices(common, k=80) for i, t in texts.items()}
    number = {w: n for n, w in enumerate([*common, "changed", "new", "more"])}
    coded = {i: np.array([number[w] for w in t]) for i, t in texts.items()}
    wanted = {(i, k) for k, item in items.items() for i, t in coded.items()
              if leaks.alignment(t, np.array([number[w] for w in item])) >= leaks.MIN_SCORE}
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, {i: " ".join(t) for i, t in texts.items()}), bench).collect()}
    assert found <= wanted
    assert len(wanted) > 150 and len(found) >= 0.95 * len(wanted), (len(found), len(wanted))
    assert {(1000 * step + k, k) for step in (3, 4) for k in items if len(items[k]) == 60} & wanted <= found


def test_token_store_finds_every_key_and_refuses_others(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path, file = str(tmp_path / "store"), token_store.default_tokenizer_file()
    texts = {100 - k: " ".join(words(k, k)) for k in range(60)} | ODD
    texts |= {200: "a<|endoftext|> b", 201: " lead", 202: "trail ", 203: "two  spaces\n\nand lines", 204: "\x00nul \x00nul", 205: "x"}
    token_store.write_store(table(spark, texts), path, file)
    asked = spark.createDataFrame([(i,) for i in [*texts, -5, 10**12]], "doc_id bigint")
    got = {r.key: np.frombuffer(r.ids, "<u4").tolist() for r in token_store.fetch(asked, path).collect()}
    whole = Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    assert got == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items() if i is not None}


def test_chunks_are_encoded_once_until_memory_is_full():
    asked = []

    def encode(texts):
        return pa.array([t.encode() for t in texts.to_pylist()], pa.large_binary())

    def encode_chunks(new):
        asked.append(sorted(new.to_pylist()))
        return pa.array([b" " + t.encode() for t in new.to_pylist()], pa.large_binary())

    coder = chunks.ChunkEncoder(encode, encode_chunks, 0)
    for texts in (["a b c b", "", " b  c d"], ["x c b", "y"], ["a long-chunk-that-fills-the-memory"], ["a b"], ["a b"]):
        assert coder(pa.array(texts)) == [t.encode() for t in texts]
    assert asked[0] == ["b", "c", "d"] and asked[1] == ["long-chunk-that-fills-the-memory"] and asked[2:] == [["b"]]


def test_hash_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    assert sorted(token_store.find_slots(keys, token_store.build_slots(keys))) == list(range(5000))


def test_toxicity_learns_words_from_weak_labels():
    # Invented words stand for insults.
    rng = random.Random(10)
    texts, labels = [], []
    for k in range(600):
        w = words(60, k)
        if k % 4 == 0:
            w[3:3] = rng.sample(["zzgrob", "zzfies", "zzdumm", "zzmies"], 3)
        texts.append(" ".join(w).encode())
        labels.append(int(k % 4 == 0))
    scores = toxicity.score_rows(pa.array([t.decode() for t in texts] + ["", None]), toxicity.train(texts, labels))
    assert ((scores[:-2] >= 0.5) == np.array(labels)).mean() > 0.95 and scores[-1] == scores[-2] < 0.5


def test_quality_network_separates_held_out_texts():
    texts = [" ".join(w if k % 2 else w + "$$$" for w in words(80, k)).encode() for k in range(200)]
    labels = [k % 2 for k in range(200)]
    net = quality_model.train(texts[:150], labels[:150])
    scores = [quality_model.score_text(t, net, net.tables()) for t in texts[150:]]
    assert np.mean([(s >= 0.5) == y for s, y in zip(scores, labels[150:], strict=True)]) > 0.95
    assert 0 <= quality_model.score_text(b"", net, net.tables()) <= 1
    assert re.match(r"0\.\d+", str(quality_model.score_text(b"", quality_model.train([], []), net.tables())))
