"""Corpus operators against brute force, on small texts made up for these tests. The odd rows hold
NULLs, empty and very long texts, repeated rows and extra columns named like results."""

import hashlib
import math
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tamiz.llm import byte_pairs, contamination, licences, near_duplicates, packing, phrases, quality
from tamiz.llm import ranked_search, repeated_passages, secrets, sharding, token_files, toxicity
from tamiz.llm.tokens import Encoder
from tamiz.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, id string, `a.b` int"
rng = np.random.default_rng(3)
VOCABULARY = ["".join(rng.choice(list("abcdeéñ"), rng.integers(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY, n)) + "."


BASE = [prose(120) for _ in range(12)]
TEXTS = [*BASE, BASE[0], BASE[0] + " more", BASE[1].replace(VOCABULARY[0], "other"), prose(40) + " " + BASE[2][100:500],
         None, "", "   \n\t ", "one", "two words", "menu | home | about | more | items | here", "A B C D\nA B C D\n" * 9,
         "x y \x1c z " * 12, " ".join(BASE) * 6, 'token = "abcdef123456" and password: hunter22']


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"owner{i % 4}/repo{i}", "clash", "clash", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, BASE[4], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_line_quality(docs, none):
    def expected(text):
        text = text or ""
        found = WORD.findall(text)
        seen = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        inside = {j for i in range(len(found) - 7) if seen[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(inside), len(found) < 20 or 100 * len(inside) > 30 * len(found))

    got = quality.line_quality(docs).collect()
    assert Counter((r[0], *r[1:7]) for r in got) == Counter((k, *expected(t)) for k, t in rows_of(docs))
    assert {r["doc_id"] for r in got if r["kept"]} >= set(range(12))
    assert quality.line_quality(none).count() == 0


def test_clean_documents_drops_lines_and_keeps_columns(spark):
    text = prose(60) + "\nHOME! | ABOUT! | NEWS! | MORE!\n" + prose(60)
    out = quality.clean_documents(spark.createDataFrame([(1, text, "s", "c", "i", 2)], SCHEMA))
    assert out.columns == ["doc_id", "text", "source", "n_words", "id", "a.b"]
    assert out.first()["text"] == "\n".join(text.split("\n")[::2])


def test_wrapped_prose_stays_whole(spark):
    dice = np.random.default_rng(6)
    sentences = [" ".join(dice.choice(VOCABULARY, 35)).capitalize() + "." for _ in range(12)]
    text = "\n\n".join(textwrap.fill(" ".join(sentences[i:i + 3]), 80) for i in range(0, 12, 3))
    listed = " ".join(dice.choice(VOCABULARY, 40))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\n\n{listed}\n{sentences[0]}")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in quality.clean_documents(docs).collect()}
    assert got == {1: text, 2: f"{text}\n\n{sentences[0]}"}


def test_secret_spans(spark):
    # Made-up credentials.
    live, shared = "token = \"a1b2c3d4e5f6\"", "secret: 'changeme-example'"
    texts = [f"é {live} end", f"{shared} AKIA{'Z' * 16} {'0a' * 12}", f"x {shared}", f"y {shared}", "token=token = abcdefgh", None, ""]
    docs = spark.createDataFrame([(i, t, f"o{i}/r") for i, t in enumerate(texts)] + [(0, texts[0], "o0/r")],
                                 "doc_id long, text string, source string")
    got = {r["id"]: r for r in secrets.span_digest(secrets.find_secrets(docs)).collect()}
    listed = f"assign:2:{2 + len(live) - 1}"
    assert got[0]["spans"] == listed and got[0]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"], got[1]["n_copied"]) == (1, 1, 1, 1)
    assert got[4]["n_assign"] == 0 and got[5]["spans"] == got[6]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked[0] == 'é token = "[secret]" end'.replace('"[secret]"', '"[secret]"') and masked[2] == texts[2]
    assert masked[5] is None and masked[6] == ""


def test_token_files_round_trip(spark, docs, none):
    path, file = run_dir(spark, "test"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, file)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(file)
    expected = Counter((k, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for k, t in rows_of(docs))
    assert Counter((r["id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == expected
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()
    keys = [r["id"] for r in got if r["id"] is not None]
    assert keys == sorted(keys)
    token_files.write_token_files(none, path + "-none", file)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


@pytest.mark.parametrize("ids", [[5], [7] * 9, [0, 49_999] * 40, [0, 2**32 - 1, 3], list(range(4096))])
def test_blocks_give_back_their_ids(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack_block(len(ids), *token_files.pack_block(ids)) == ids).all()


def test_packing_has_no_holes(docs, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack(packing.token_pieces(docs, file, 256), 256).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *[n for _, n in pieces]])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 256
    tokens = sum(r["length"] for r in got)
    tokenizer = Tokenizer.from_file(file)
    assert tokens == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows_of(docs))
    assert len(sequences) <= 1.1 * tokens / 256 + 1
    assert packing.pack(packing.token_pieces(none, file)).count() == 0


def test_shards_are_the_smallest_possible(docs, none):
    got = sharding.assign_shards(docs, 4).collect()
    assert Counter((r["id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows_of(docs))
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(none, 4).count() == 0


def test_smallest_capacity_against_all_cuts():
    for _ in range(30):
        sizes = rng.integers(1, 40, rng.integers(1, 9))
        cuts = [c for c in np.ndindex(*[len(sizes) + 1] * 2) if c[0] <= c[1]]
        best = min(max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum()) for a, b in cuts)
        assert sharding.smallest_capacity(sizes, 3) == best


def test_near_duplicates(docs, none):
    lower = {c: c + 32 for c in range(65, 91)}
    rows = rows_of(docs)
    sets = []
    for _, t in rows:
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {}
    for r, (k, _) in zip(root, rows):
        least[r] = min((x for x in (least.get(r), k) if x is not None), default=None)
    expected = Counter((k, len(s), least[r], k == least[r]) for (k, _), s, r in zip(rows, sets, root))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, 3, 0.85).collect())) == expected
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_family_of_near_copies_stays_together(spark):
    base = prose(200).split()
    texts = []
    for i in range(150):
        copy = list(base)
        copy[(i * 7) % 200] = f"changed{i}"
        texts.append((i, " ".join(copy)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 0.85)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_family_around_the_threshold(spark):
    """Copies with one to nine changed words: some pairs reach the similarity, others just miss it."""
    base, dice, texts = (BASE[0] + " " + BASE[1]).split(), np.random.default_rng(8), []
    for i in range(220):
        copy = list(base)
        for j, at in enumerate(dice.choice(len(base), 1 + i % 9, replace=False)):
            copy[at] = f"changed{i}x{j}"
        texts.append((i, " ".join(copy)))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.split() for _, t in texts)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 0.85)
    assert {r["id"]: r["component_id"] for r in got.collect()} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(root)


def test_shortened_copies_beside_a_large_family(spark):
    """Two near copies of each other, both too short to be near copies of the family around them."""
    dice = np.random.default_rng(4)
    base = [f"{w}{i}" for i, w in enumerate(dice.choice(VOCABULARY, 600))]

    def changed(words, n, mark):
        copy = list(words)
        for at in dice.choice(len(copy) // 3, n, replace=False):
            copy[3 * at] = f"{mark}x{at}"
        return " ".join(copy)

    texts = [changed(base, 1, f"family{i}") for i in range(400)]
    # The parts left out hold no minwise token of the family, so the copies share all its nodes.
    tokens, _ = near_duplicates.sketch(near_duplicates.shingle_set(" ".join(base), 3))
    places = [i for i in range(598) if near_duplicates.shingle_set(" ".join(base[i:i + 3]), 3).view(np.int64)[0] in tokens]
    free = [j for j in range(30) if not any(20 * j - 2 <= i < 20 * j + 20 for i in places)]
    for i in range(4):
        gone = set(dice.choice(free, 5, replace=False))
        short = [w for j, w in enumerate(base) if j // 20 not in gone]
        texts += [" ".join(short), changed(short, 12, f"short{i}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 3, 0.85).collect()}
    assert {got[i] for i in range(400)} == {0}
    assert [i for i in range(400, 408, 2) if got[i] != got[i + 1]] == []
    assert all(got[i] for i in range(400, 408))


def test_block_comparison_equals_set_arithmetic():
    dice = np.random.default_rng(5)
    one, two = ([np.unique(dice.integers(0, 9000, dice.integers(1, 9000)).astype(np.uint64)) for _ in range(12)] for _ in "ab")
    two[:4] = [s[:-(len(s) // 20) or None] for s in one[:4]]
    expected = [[100 * len({*a} & {*b}) >= 50 * len({*a} | {*b}) for b in two] for a in one]
    assert near_duplicates._links_across(one, two, 50).tolist() == expected


def test_repeated_passages(docs, none):
    rows, width = rows_of(docs), 20
    counts = Counter(tuple(w[i:i + width]) for _, t in rows for w in [WORD.findall(t or "")] for i in range(len(w) - width + 1))
    expected = Counter()
    for k, t in rows:
        w = WORD.findall(t or "")
        gone = {j for i in range(len(w) - width + 1) if counts[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        expected[(k, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeated(docs, width).collect())) == expected
    assert repeated_passages.remove_repeated(none).count() == 0


def test_copies_of_a_text_share_their_runs(spark):
    texts = spark.createDataFrame([(BASE[0], 1, 5)] * 300 + [(BASE[1], 2, 6)], "text string, text_key long, text_check long").repartition(3)
    got = repeated_passages.repeated_windows(texts, 20).collect()
    assert [tuple(r) for r in got] == [(1, 5, 0, len(BASE[0].split()) - 19)]


def test_benchmark_passages_exact_and_edited(spark, docs, none):
    items = [(1, prose(30)), (2, prose(25)), (3, None), (4, "short"), (5, prose(40))]
    edited = items[1][1][:50] + "zz" + items[1][1][52:]
    texts = [(100, BASE[0] + " " + items[0][1].upper() + " " + BASE[1]), (101, BASE[2] + " " + edited), (102, BASE[3]), (103, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = contamination.find_benchmark(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r["id"], r["item"]) for r in found.collect()} == {(100, 1), (101, 2)}
    assert contamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert contamination.find_benchmark(none, benchmark).count() == 0
    assert contamination.find_benchmark(docs, benchmark.limit(0)).count() == 0


def test_licence_families(spark, docs):
    model = licences.train_licences(docs)
    texts = [(1, BASE[0] + "\nReleased under the MIT License.\n" + BASE[1]), (2, "Licensed under the Apache License, Version 2.0."),
             (3, BASE[2]), (4, None), (5, "")]
    got = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert {r["id"]: [n["family"] for n in r["notices"]] for r in got} == {1: ["mit"], 2: ["apache"], 3: [], 4: [], 5: []}
    notice = next(r for r in got if r["id"] == 1)["notices"][0]
    assert texts[0][1][notice["start"]:notice["end"]] == "Released under the MIT License."


def test_wrapped_licence_headers(spark, docs):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:"""
    texts = [f"# {BASE[0]}\n#\n{gpl}\n#\n{BASE[1]}", f"/* {BASE[2]}\n{bsd}\n */\n{BASE[3]}", f"{gpl}\n{bsd}"]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                   licences.train_licences(docs))
    got = {r["id"]: [(n["family"], texts[r["id"]][n["start"]:n["end"]]) for n in r["notices"]] for r in found.collect()}
    assert {k: [f for f, _ in v] for k, v in got.items()} == {0: ["gpl"], 1: ["bsd"], 2: ["gpl", "bsd"]}
    assert all(part in (gpl if f == "gpl" else bsd) and "\n" in part for v in got.values() for f, part in v)


def test_toxicity_on_held_out_texts(spark):
    # Made-up abuse: two invented words that never occur in the other texts.
    def text(bad):
        found = list(rng.choice(VOCABULARY, 60))
        for _ in range(3 * bad):
            found.insert(rng.integers(60), rng.choice(["grumpfzak", "wozzlick"]))
        return " ".join(found)

    labels = [int(i % 4 == 0) for i in range(600)]
    texts = [text(y) for y in labels]
    model = toxicity.train(texts[:400], labels[:400])
    held_out = spark.createDataFrame(list(enumerate(texts[400:])) + [(-1, None), (-2, "")], "doc_id long, text string")
    got = {r["id"]: r["predicted"] for r in toxicity.score_toxicity(held_out, model).collect()}
    assert np.mean([got[i] == y for i, y in enumerate(labels[400:])]) > 0.95
    assert got[-1] == got[-2] == 0
    assert toxicity.train(["a b"], [0]).score("a b") < 0.5 and toxicity.train([], []).score(None) < 0.5


def test_token_ids_of_any_text():
    dice = np.random.default_rng(9)
    letters = [*"abcABC .,'!\nİıßΣǅŉẞΩé́中あ\U0001f600", "BİLGİ.", "İ,", " İ."]
    texts = ["".join(dice.choice(letters, dice.integers(1, 30))) for _ in range(3000)] + ["DAHA FAZLA BİLGİ.", "", None]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        encoder, tokenizer = Encoder.load(path), Tokenizer.from_file(path)
        for text in texts:
            assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_of_letters_and_marks_go_straight_to_the_model(name, monkeypatch):
    path, dice, whole = os.path.join(os.environ["TOKENIZER_DIR"], name), np.random.default_rng(6), []
    encoder, tokenizer = Encoder(path), Tokenizer.from_file(path)
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: whole.append(text) or encode(text))
    # Made-up words, none of which occurs twice.
    words = ["".join(dice.choice(list("abcdéñßжΣ"), 12)) + end for end in ("", ".", ",", ".\nThe", "%%%") for _ in range(100)]
    text = "Start " + " ".join(words)
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(whole) < 10


def test_pair_coding_equals_tiktoken_and_decodes(spark, docs, none):
    path, dice = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), np.random.default_rng(4)
    known = byte_pairs.load_coder(path)
    tokenizer = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=known.ranks, special_tokens={})
    letters = [*"abcohtifewnd  \n\t.,'!3\x1c", "é", "中", "\U0001f600", "cach", "  ", "'s", "=="]
    texts = ["".join(dice.choice(letters, dice.integers(0, 60))) for _ in range(3000)]
    texts += [None, "a" * 5000, "=" * 3001, "cach" * 400, "中文字" * 300, "".join(dice.choice(list("abcdXYZ"), 3000))]
    found = known.encode(texts)
    assert [np.frombuffer(f, "<i4").tolist() for f in found] == [tokenizer.encode_ordinary(t or "") for t in texts]
    assert known.decode(found) == [(t or "").encode() for t in texts]
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    assert Counter((r["id"], bytes(r["decoded"]).decode(), tuple(r["ids"])) for r in got) == Counter(
        (k, t or "", tuple(tokenizer.encode_ordinary(t or ""))) for k, t in rows_of(docs))
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(none, path), path).count() == 0


def test_ranked_search_against_all_scores(spark, docs, none, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_TERMS", 40)
    rows = rows_of(docs)
    items = [(1, BASE[0][:200]), (2, BASE[1][:80] + " " + BASE[2][:80]), (3, None), (4, "unheard-of 123"), (5, VOCABULARY[0])]
    found = ranked_search.search(docs, spark.createDataFrame(items, "item_id int, text string"), top=7).collect()

    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(k, Counter(terms(t))) for k, t in rows if terms(t)]
    total, df = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    expected = []
    for item, text in items:
        scored = []
        for k, c in counted:
            m = 50 + 50 * c.total() * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            scored += [(-score, k is None, k)] if score else []
        expected += [(item, i + 1, k, -s) for i, (s, _, k) in enumerate(sorted(scored)[:7])]
    assert Counter(map(tuple, found)) == Counter(expected)
    queries = spark.createDataFrame(items, "item_id int, text string")
    assert ranked_search.search(none, queries).count() == ranked_search.search(docs, queries.limit(0)).count() == 0


def test_large_trees_lose_no_document(spark):
    texts = [(i, " ".join(rng.choice(VOCABULARY[:60], rng.integers(1, 30)))) for i in range(700)] + [(900 + i, BASE[3]) for i in range(90)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    queries = spark.createDataFrame([(1, " ".join(VOCABULARY[:9])), (2, BASE[3])], "item_id int, text string")
    every = {(r["item"], r["id"]): r["score"] for r in ranked_search.search(docs, queries, top=10_000).collect()}
    for item in (1, 2):
        best = sorted((-s, d) for (i, d), s in every.items() if i == item)[:50]
        got = [(-r["score"], r["id"]) for r in ranked_search.search(docs, queries).where(f"item = {item}").orderBy("rank").collect()]
        assert got == best


def test_phrases_against_counts_of_all_windows(spark, none, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 50)  # makes frequent words exceed a group
    dice, small = np.random.default_rng(2), ["de", "la", "Casa", "casa", "sol.", "luz", "mar,", "ñu", "x\x1cy", "\n"]
    rows = [(["es", "en", None][i % 3], " ".join(dice.choice(small, dice.integers(0, 40)))) for i in range(120)] + [("es", None), ("es", "")]
    got = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(4), longest=3, least=4, top=25).collect()
    counts = {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").replace("C", "c")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, f in counts.items():
        ranked = []
        for p, a in f.items():
            around = max([n for q, n in f.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and n >= 4], default=0)
            if len(p) > 1 and a >= 4 and 100 * around < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(v for p, v in f.items() if len(p) == 1)
        expected += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:25])]
    assert Counter(map(tuple, got)) == Counter(expected) and expected
    assert phrases.mine_phrases(none.selectExpr("text", "source AS lang")).count() == 0


def test_banded_distance_equals_the_full_table():
    dice = np.random.default_rng(1)
    for _ in range(300):
        item, region = (dice.integers(0, 3, n) for n in (dice.integers(5, 25), dice.integers(5, 40)))
        row = [0] * (len(region) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(region, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        most = int(dice.integers(1, 9))
        assert min(contamination.edit_distance(item, region, most)[0], most + 1) == min(min(row), most + 1)


def test_short_benchmark_items_match_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Don Quixote?"), (2, "a cat"), (3, "?")], "item_id int, text string")
    texts = [(1, "Q: who  wrote DON Quixote? A: ..."), (2, "a category"), (3, "It is a cat."), (4, "no item here")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = contamination.find_benchmark(docs, items).collect()
    assert {(r["id"], r["item"], r["edits"]) for r in found} == {(1, 1, 0), (3, 2, 0)}
    assert {r["doc_id"] for r in contamination.drop_contaminated(docs, items).collect()} == {2, 4}


@pytest.mark.parametrize("text,family", [
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "lgpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation, either version 3 of the License.", "agpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
    ("SPDX-License-Identifier: MIT", "mit"), ("License: MIT", "mit"), ("SPDX-License-Identifier: Apache-2.0", "apache"),
    ("This project is not licensed under the terms of the MIT license.", None)])
def test_related_licences_are_told_apart(licence_model, text, family):
    assert [f[0] for *_, f in licence_model.notices(f"{BASE[1]}\n{text}\n{BASE[2]}")] == ([family] if family else [])


@pytest.fixture(scope="module")
def licence_model(docs):
    return licences.train_licences(docs)
