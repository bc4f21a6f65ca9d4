"""The corpus operators against plain versions of what they compute, on small texts made up here."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from smogline.llm import (components, decontamination, licenses, line_dedup, packing, quality, repeated_spans, secrets,
                          simhash, tokens, training_order, urls)
from tests.conftest import data_dir

WORDS = [a + b for a in ("ba", "de", "ki", "mo", "su", "ra", "te") for b in ("lan", "mor", "ris", "tun", "vel", "gar")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


PASSAGE = prose(1, 80)
# made-up credential
TOKEN = hashlib.sha1(b"made up").hexdigest()
TEXTS = [
    (0, prose(10, 120)), (1, prose(11, 60) + "\n" + PASSAGE), (2, PASSAGE + "\n" + prose(12, 90)), (3, prose(10, 120)),
    (4, None), (5, ""), (6, "Ünï çödé " * 70), (7, f'{prose(13, 40)} token = "{TOKEN}" {prose(14, 40)}'),
    (8, "a" * 1500), (9, prose(15, 9000)), (10, "short one"), (9, prose(15, 9000)), (None, prose(16, 50)),
    (11, "\x00\x1c odd\tspace\x0b" + prose(17, 40)), (12, PASSAGE + "\nAll rights reserved. Licensed under CC BY 4.0."),
    (13, prose(18, 30) + "\n" + PASSAGE.replace("ba", "BA") + "\n\n"), (14, "### | ### | " * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "src", 0, 1.5, "x", 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, start int, n double, fp string, "
                                       "length int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_spans_equal_brute_force(spark, docs, empty):
    texts = [(t or "").encode() for _, t in TEXTS]
    starts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    expected = []
    for (doc_id, _), t in zip(TEXTS, texts):
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if starts[t[i:i + 400]] > 1:
                hit[i:i + 400] = True
        expected.append((doc_id, np.frombuffer(t, np.uint8)[~hit].tobytes()))
    key = lambda r: (str(r[0]), r[1])
    found = [(r.doc_id, bytes(r.data)) for r in repeated_spans.without_repeated_spans(docs).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)
    # collections too large for one task give the same spans
    merged = lambda df: {(r[0], r[1]): repeated_spans.cut(b" " * 99999, r[2], r[3])[0] for r in df.groupBy("_k1", "_k2").agg(
        {"start": "collect_list", "end": "collect_list"}).select("_k1", "_k2", "collect_list(start)", "collect_list(end)").collect()}
    assert merged(repeated_spans.repeated_spans(docs, batch_rows=1)) == merged(repeated_spans.repeated_spans(docs))
    assert repeated_spans.without_repeated_spans(empty).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, empty):
    found = {(r.doc_id, r.fp & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in TEXTS]
    assert {(i, f) for i, f, _ in found} == set(prints)
    groups = {i: c for i, _, c in found}
    assert groups[3] == groups[0] == 0 and groups[5] == groups[4] == 4
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {3, 5} & set(ids) == set() and {0, 4, 9, None} <= set(ids)
    assert simhash.keep_one_per_group(empty).count() == 0


@pytest.mark.parametrize("group_rows", [50_000, 8])
def test_close_links_connect_all_close_fingerprints(spark, group_rows):
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(12)]
    fps = {c ^ sum({1 << r.randrange(64) for _ in range(r.randrange(5))}) for c in centres for _ in range(12)}
    signed = sorted(f - (1 << 64) * (f >> 63) for f in fps)
    links = simhash.close_links(spark.createDataFrame([(f,) for f in signed], "fp bigint"), group_rows=group_rows)
    found = {r.node: r.component for r in components.components(links).distinct().collect()}
    group = {f: f for f in signed}
    for _ in signed:  # spread the smallest label until nothing changes
        new = {f: min(group[g] for g in signed if ((f ^ g) & (1 << 64) - 1).bit_count() <= 4) for f in signed}
        if new == group:
            break
        group = new
    assert {f: found.get(f, f) for f in signed} == group


def test_benchmark_passages_are_found(spark, docs, empty):
    words = PASSAGE.split()
    changed = " ".join([*words[:40], "different", *words[41:]])
    bench = spark.createDataFrame([(1, PASSAGE), (2, changed), (3, prose(99, 60)), (4, None), (5, "too short"), (6, PASSAGE)],
                                  "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, bench).collect()}
    assert found == {(d, i) for d in (1, 2, 12, 13) for i in (1, 2, 6)}
    clean = decontamination.without_benchmark(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS) - 4
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == len(TEXTS)
    assert decontamination.without_benchmark(empty, bench).count() == 0


def test_leaks_equal_brute_force(spark):
    # made-up test items that begin alike, and copies of them with every k-th word replaced
    start = prose(300, 12)
    items = {i: f"{start} {prose(301 + i, 30 + 9 * i)}" for i in range(8)}
    texts = {}
    for i, item in items.items():
        for k in (25, 40, 60):
            words = [f"new{j}" if j % k == k - 1 else w for j, w in enumerate(item.split())]
            texts[100 * i + k] = f"{prose(400 + i, 35)} {start} {prose(k, 5)} {' '.join(words)} {prose(500 + k, 20)}"

    def shingles(text: str) -> list[tuple[str, ...]]:
        words = re.findall(r"\w+", text.lower())
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = {}
    for d, text in texts.items():
        there = shingles(text)
        for i, item in items.items():
            wanted = shingles(item)
            for at in range(1 - len(wanted), len(there)):
                window = there[max(0, at):at + len(wanted)]
                both = (Counter(window) & Counter(wanted)).total()
                score = both / (len(window) + len(wanted) - both)
                if score >= 0.8:
                    expected[d, i] = max(score, expected.get((d, i), 0))
    assert 8 <= len(expected) < 24
    found = decontamination.contaminated_documents(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"),
                                                   spark.createDataFrame([*items.items()], "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)


def test_packing_places_every_token_once(spark, docs, empty):
    vocabulary = tokens.vocabulary(tokens.WORD_VOCABULARY)
    plain = Tokenizer.from_str(vocabulary)
    pieces = packing.token_pieces(docs, vocabulary, 256, with_ids=True)
    rows = packing.pack(pieces, 256).collect()
    for doc_id, text in TEXTS:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted({(r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id})
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_words_encode_as_in_whole_texts():
    encode = tokens.Encoder(tokens.vocabulary(tokens.WORD_VOCABULARY))
    texts = ["Don't  stop, it's <|endoftext|> 12.5% Éa²x", "é ﬁ ΣΑΣ İ _a_b_ \x1c 　x", "\n\n", "a" * 300, "x\r\ny\tz"]
    for text, ids in zip(texts, encode.encode_batch(texts)):
        assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_remembers_few_words():
    encode, most = tokens.Encoder(tokens.vocabulary(tokens.WORD_VOCABULARY)), 0
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4), 330_000)]
    for at in range(0, len(words), 30_000):
        text = " ".join(words[at:at + 30_000])
        ids = encode.encode_batch([text])[0]
        most = max(most, len(encode.numbers))
        assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert most <= 300_000


def test_training_order_round_trip(spark, docs, empty, tmp_path):
    for n in (1, 2, 5, 100, 4097):
        assert sorted(training_order.permuted(np.arange(n), n).tolist()) == list(range(n))
    vocabulary = tokens.vocabulary(tokens.WORD_VOCABULARY)
    made = training_order.stored(training_order.sequences(docs, vocabulary, 64), "test")
    placed = training_order.write_in_order(made, str(tmp_path / "shards"), 50).collect()
    total = len(placed)
    read = [ids for first in range(0, total, 50) for ids in training_order.read_from(spark, str(tmp_path / "shards"), first, 64, 50)]
    assert sorted(r.slot for r in placed) == list(range(total)) and len(read) == total
    plain = Tokenizer.from_str(vocabulary)
    text = dict(TEXTS)[2]
    parts = sorted((p.start, read[r.slot][p.offset:p.offset + p.length].tolist()) for r in placed for p in r.pieces if p.doc_id == 2)
    assert [i for _, ids in parts for i in ids] == [*plain.encode(text, add_special_tokens=False).ids, 1]
    none = training_order.stored(training_order.sequences(empty, vocabulary), "test")
    assert training_order.write_in_order(none, str(tmp_path / "none")).count() == 0


def test_quality(spark, docs, empty):
    good = spark.createDataFrame([(i,) for i in (0, 1, 2, 9, None)], "doc_id bigint")
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs, good).collect()}
    assert rows[0].kept and not rows[4].kept and not rows[14].kept and rows[4].n_words == 0
    for doc_id, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (rows[doc_id].n_words, rows[doc_id].word_chars, rows[doc_id].n_symbols, rows[doc_id].n_dup_lines,
                rows[doc_id].n_repeat_words) == (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                                                 len(lines) - len(set(lines)), len(inside))
    assert quality.keep_good(docs, good).columns == docs.columns
    assert quality.keep_good(empty, good).count() == 0 and quality.keep_good(docs, good.limit(0)).count() > 0


def test_a_few_untrusted_words_in_a_long_text_count(spark):
    # made-up insult in otherwise ordinary texts
    rows = [(i, prose(100 + i, 300) + (" you zorgwit " if i % 4 == 0 else " ") + prose(500 + i, 300)) for i in range(200)]
    good = spark.createDataFrame([(i,) for i in range(200) if i % 4 and i % 3], "doc_id bigint")
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string"), good).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 200, 4))


def test_licenses(spark, docs, empty):
    rows = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    assert rows[12].base_labels == "cc-by,reserved" and rows[12].labels == "cc-by,cc-by-4.0,reserved" and rows[12].n_base == 2
    assert (rows[12].first_word, rows[12].last_word, rows[12].score) == (80, 85, 1.0)
    assert rows[4].n_words == 0 and rows[4].first_word is None and rows[0].labels == ""
    assert licenses.license_notices(empty).count() == 0


def test_licence_is_found_by_its_mandatory_phrase_alone():
    even = dict.fromkeys((w for t in (*licenses.PHRASES, *(t.text for t in licenses.TEMPLATES)) for w in t.encode().split()), 1.0)
    for index in (licenses.Index(even), licenses.Index(even | {b"source": 9.0, b"code": 9.0, b"form": 9.0, b"subject": 9.0})):
        assert licenses.scan(b"Licensed under the Mozilla Public License, v. 2.0.", index)[5] == "mpl-2.0"
        for t in licenses.TEMPLATES:
            assert t.label in licenses.scan(f"See: {t.required[0]}.".encode(), index)[5].split(",")


@pytest.mark.parametrize("notice, label", [
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
     "Software Foundation, either version 3 of the License, or (at your option) any later version.", "gpl,gpl-3.0"),
    ("Creative Commons Attribution 4.0 International", "cc-by-4.0"), ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa-4.0"),
    ("Apache License 2.0", "apache-2.0"), ("# SPDX-License-Identifier: BSD-3-Clause", "bsd"), ("CC0 1.0 Universal", "cc0-1.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("Published by the general public, who need no license for version 3 of the attribution rules.", "")])
def test_standard_notices(notice, label):
    even = dict.fromkeys((w for t in (*licenses.PHRASES, *(t.text for t in licenses.TEMPLATES)) for w in t.encode().split()), 1.0)
    assert licenses.scan(notice.encode(), licenses.Index(even))[5] == label


def test_repeated_lines_keep_their_first_place(spark, docs, empty):
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    texts = dict(TEXTS)
    assert found[1].text == texts[1] and found[2].text == texts[2].split("\n")[1] and found[3].text == ""
    assert texts[2][slice(*found[2].removed[0])] == PASSAGE
    assert found[4].text is None and found[9].text == texts[9]
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_every_line_that_is_not_blank_is_compared(spark):
    chinese = "今天的天气非常好我们一起去公园散步吧" * 2
    rows = [(1, f"Menu\n{chinese}\n---\nकि"), (2, f"menu:\n{chinese}。\n---\nकी\n***")]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: rows[0][1], 2: "की\n***"}


def test_only_true_repeats_of_some_length_are_cut(spark):
    code = "\n".join(f"total_{i} += price[{i}] * 1.5" for i in range(8))
    other = [code.replace("+=", "-="), code.replace("1.5", "15"), code.replace("[", "("), code.replace("* 1", "* -1")]
    short = "}\n2024-01-05\nRead more"
    rows = [(1, f"{code}\n{short}"), *[(i + 2, f"{x}\n\n{prose(50 + i, 30)}\n{short}") for i, x in enumerate(other)],
            (7, prose(60, 40)), (7, prose(61, 40)), (8, prose(60, 40)), (6, "\n".join([prose(62, 10), code.upper() + ";", short]))]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = sorted((r.doc_id, r.text) for r in found)
    assert left == sorted([*rows[:5], rows[5], rows[6], (8, ""), (6, prose(62, 10) + "\n")])


def test_passages_inside_lines_are_cut(spark):
    a, b, c = (" ".join(prose(s, 20).replace(".", "").split()).capitalize() + ". " for s in (41, 42, 43))
    rows = [(1, a + b), (2, f"So. {c}{a}{b}So."), (3, f"{b.strip()}\nEnd"), (4, f"!!! {prose(44, 8)}")]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: r.text for i, r in found.items()} == {1: rows[0][1], 2: f"So. {c}So.", 3: "End", 4: rows[3][1]}
    assert [rows[1][1][s.start:s.end] for s in found[2].removed] == [a + b]


def test_secrets_are_masked(spark, docs, empty):
    masked = secrets.mask_secrets(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and texts[7] == dict(TEXTS)[7].replace(TOKEN, "*" * 40)
    assert all(texts[i] == t for i, t in TEXTS if i != 7)
    assert secrets.mask_secrets(empty).count() == 0


def test_secrets_after_an_equals_sign(spark):
    # made-up credentials
    values = [hashlib.sha1(bytes([i])).hexdigest() for i in range(6)]
    forms = ["API_KEY={}", "https://api.example.org/v1/items?token={}&page=2", "export AWS_SECRET_ACCESS_KEY={}\nexport REGION=x",
             "password={};", "secret={}==", "access_token='{}'"]
    rows = [(i, f"{prose(20 + i, 20)} {form.format(v)} {prose(30 + i, 20)}") for i, (form, v) in enumerate(zip(forms, values))]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for (i, text), v in zip(rows, values):
        hidden = v + "==" if v + "==" in text else v
        assert masked[i] == text.replace(hidden, "*" * len(hidden))


def test_short_and_punctuated_credentials(spark):
    # made-up credentials, next to words that only look assigned
    values = ["Tr0ub4do!9x", "W0rd#2024x7Kq", "q7$Zk29!mB", "k3J9-x7Q2"]
    forms = ["password: {}", "postgres://app:{}@db.example.org/x", 'DB_PASSWORD = "{}"', "pwd={}"]
    assert [secrets.candidate_spans(f.format(v)) for f, v in zip(forms, values)] == [
        [(f.index("{"), f.index("{") + len(v))] for f, v in zip(forms, values)]
    known = [(100 + i, f"{prose(i, 10)} token = {hashlib.sha1(bytes([i])).hexdigest()} {prose(60 + i, 10)}") for i in range(20)]
    plain = [(200 + i, f"The key: {w} and {prose(i, 10)} https://www.example.org/{w}/{w}-{w}") for i, w in enumerate(["understanding", "patience", "Perseverance"])]
    rows = known + plain + [(i, f"{prose(20 + i, 20)} {f.format(v)} {prose(30 + i, 20)}") for i, (f, v) in enumerate(zip(forms, values))]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(masked[i] == t for i, t in plain)
    assert all(masked[i] == dict(rows)[i].replace(v, "*" * len(v)) for i, v in enumerate(values))


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://a.example.net/en/1"), (2, "http://A.b.NET/x?u=http://q"), (3, "https://www.example.com/de/5"), (4, None),
        (5, "no host"), (6, "ftp://x.org/fr/"), (7, "http://bad.example.org/buy/1"), (8, "http://notexample.com/de/"), (9, "http://net")],
        "page_id int, url string")
    seen = [(f"http://{h}.example.org/{p}/{i}", h == "bad") for i in range(40) for h, p in (("bad", "buy"), ("fine", "read"))]
    rules = urls.mine_rules(spark.createDataFrame([*seen, (None, True)], "url string, bad boolean"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.b.net", "/x", "net/", "block"),
        3: ("www.example.com", "/de/5", "example.com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("x.org", "/fr/", "org/fr/", "allow"), 7: ("bad.example.org", "/buy/1", None, "block"),
        8: ("notexample.com", "/de/", None, "allow"), 9: ("net", "", None, "allow")}
    none = urls.mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    assert urls.judge_urls(pages, none).count() == 9 and urls.judge_urls(pages.limit(0), rules).count() == 0


def test_the_same_pages_give_the_same_url_rule_at_every_size(spark):
    bad = [(f"http://bad.example.org/buy/{i}", True) for i in range(4)]
    for others in (40, 4000):
        fine = [(f"http://fine.example.org/read/{i}", False) for i in range(others)]
        rules = urls.mine_rules(spark.createDataFrame([*bad, *fine], "url string, bad boolean")).collect()
        assert {tuple(r.tokens) for r in rules} == {("h:bad",), ("p:buy",)}


def test_url_rules_equal_all_combinations(spark):
    rng = random.Random(5)
    seen = [("http://site/" + "/".join(rng.sample(["buy", "now", "cheap", "pills", "news", "blog"], 4)), rng.random() < 0.5) for _ in range(60)]
    # three bad pages share forty words, half of them with a good page
    words = [a + b for a in "abcdefgh" for b in "vwxyz"]
    seen += [("http://site/" + "/".join(words), True)] * 3 + [("http://site/" + "/".join(words[:20]), False)]
    pages = [({"h:site", *("p:" + w for w in url.split("/")[3:])}, bad) for url, bad in seen]
    scores = {}
    for combination in {c for tokens, bad in pages if bad for n in (1, 2, 3) for c in itertools.combinations(sorted(tokens), n)}:
        on = [bad for tokens, bad in pages if tokens.issuperset(combination)]
        if sum(on) >= 3 and sum(on) / (len(on) + 2) >= 0.6:
            scores[combination] = sum(on) / (len(on) + 2)
    expected = {c for c in scores if not any(scores.get(part, 0) >= scores[c] for n in (1, 2) if n < len(c)
                                             for part in itertools.combinations(c, n))}
    found = urls.mine_rules(spark.createDataFrame(seen, "url string, bad boolean")).collect()
    assert len(found) == len(expected) and {tuple(sorted(r.tokens)) for r in found} == expected


def test_pipeline(spark):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert 0 < packed.select("doc_id").distinct().count() < 200


def test_removed_spans_keep_original_offsets(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    data = sorted((str(i), (t or "").encode()) for i, t in TEXTS)
    found = sorted(repeated_spans.document_repeated_spans(spark, str(tmp_path)).collect(), key=lambda r: (str(r.doc_id), r.n_bytes))
    for (doc_id, text), r in zip(sorted(data, key=lambda x: (x[0], len(x[1]))), found):
        edges = [0, *(x for s in r.removed for x in (s.start, s.end)), len(text)]
        left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        assert (str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans) == (doc_id, len(text), len(text) - len(left), len(r.removed))
        assert r.kept_sha256 == hashlib.sha256(left).hexdigest()
    assert sum(r.n_spans for r in found) > 3
