"""The text operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ticketflow.llm import (
    fingerprints,
    license_scan,
    line_dedup,
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    warc_archive,
)

SCHEMA = "doc_id long, text string, source string, _block int, n_removed_lines int"
LONG = " ".join(f"word{i}" for i in range(3000)) + "."


def rows(*texts):
    """Documents from texts, with odd ones after them: null, empty, long, and a row written twice."""
    every = [*texts, None, "", "   \n ", LONG, "a b c.", "a b c."]
    docs = [(i, t, None if i % 3 == 0 else "web", i, i) for i, t in enumerate(every)]
    return [*docs, docs[0], (None, "no id here.", None, None, None)]


@pytest.fixture
def docs(spark):
    return lambda *texts: spark.createDataFrame(rows(*texts), SCHEMA)


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_plain_python(docs, nothing):
    repeated = "one two three four five six seven eight nine. " * 3
    got = quality_rules.judge_documents(docs("x # y\nx # y\n\nz", repeated, "word " * 40)).collect()
    for r in got:
        w = words(r.text)
        spans = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        hit = {j for i, s in enumerate(spans) if spans.count(s) > 1 for j in range(i, i + 8)} if len(w) < 999 else set()
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(hit))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
    assert quality_rules.keep_clean(nothing).count() == 0


def test_quality_rules_drop_menus_and_keep_prose(docs):
    prose = " ".join(f"plain{i}" for i in range(60)) + "."
    menu = " | ".join(f"entry{i}" for i in range(60))
    shout = " ".join(f"WORD{i}!!" for i in range(60))
    kept = {r.doc_id: r.text for r in quality_rules.keep_clean(docs(prose, menu, shout, f"{prose}\nHome | News | Shop")).collect()}
    assert kept[0] == prose and kept[3] == prose and 1 not in kept and 2 not in kept


def plain_repeats(texts, least):
    """Places of the lines (among those with words) that later copies of long enough runs cover."""
    seen, out = set(), []
    for text in texts:
        lines, gone = [x for x in (text or "").split("\n") if words(x)], set()
        for i in range(len(lines)):
            fresh = []
            for j in range(i, len(lines)):
                run = tuple(lines[i : j + 1])
                if sum(len(words(x)) for x in run) >= least:
                    if run in seen:
                        gone |= set(range(i, j + 1))
                    fresh.append(run)
            seen.update(fresh)
        out.append([x for k, x in enumerate(lines) if k not in gone])
    return out


def test_line_dedup_matches_plain_python(spark, docs, nothing):
    pick = random.Random(3)
    texts = ["\n".join(" ".join(pick.choice("ab") for _ in range(pick.choice([0, 1, 2, 3, 5]))) for _ in range(10)) for _ in range(50)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame, min_words=7).collect()}
    assert [[x for x in got[i].split("\n") if words(x)] for i in range(50)] == plain_repeats(texts, 7)
    assert line_dedup.remove_repeated_lines(docs(LONG)).where("n_removed_lines > 0").count() == 1
    kept = line_dedup.keep_first_lines(docs(LONG))
    assert kept.columns == docs().columns and kept.where(F.length("text") > 9999).count() == 2
    assert line_dedup.keep_first_lines(nothing).count() == 0


def test_headings_stay_and_loose_fragments_go(spark):
    prose = "This paragraph is long enough to be a full sentence of text."
    text = f"How to begin\n{prose}\nWhat comes next here\n\n{prose}\nhome about contact\nnews shop help\n{prose[:-1]}\nlast words here"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = quality_rules.judge_documents(frame).first()
    assert got.clean_text == f"How to begin\n{prose}\nWhat comes next here\n\n{prose}\n{prose[:-1]}"
    assert got.lost_words == 9


def plain_simhash(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs, nothing):
    base = [f"w{i}" for i in range(400)]
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(0, 60, 5)]
    frame = docs(*near, "A b C d", "a B c D")
    got = simhash_dedup.near_duplicate_groups(frame).collect()
    prints = {(r.doc_id, plain_simhash(r.text)) for r in frame.collect()}
    group = {p: p[0] for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a[1] ^ b[1]).bit_count() <= 2:
                    group[a] = min((x for x in (group[a], group[b]) if x is not None), default=None)
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got} == {(*p, group[p]) for p in prints}
    kept = simhash_dedup.keep_one_per_group(frame)
    assert kept.columns == frame.columns and kept.count() == len(set(group.values()))
    assert simhash_dedup.near_duplicate_groups(nothing).count() == 0


def test_one_document_stays_per_group_when_ids_are_missing_or_shared(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(50)) for name in ("red", "green", "blue"))
    made = [(1, first), (None, first), (None, first.upper()), (None, second), (None, second.upper()), (1, third), (0, third)]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == [(third, 0), (second, None), (first, 1)]


def test_fingerprint_search_matches_all_pairs(spark):
    pick = random.Random(5)
    values = [pick.getrandbits(63) for _ in range(40)]
    values += [v ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) for v in values]
    frame = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in fingerprints.near_fingerprints(frame).collect()} == want
    named = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, None), (4, "x")], "id long, text string")
    got = {r.id: r.fingerprint for r in fingerprints.fingerprint_texts(named, ["id"]).collect()}
    assert got[1] == got[2] != got[4] and got[3] == 0


def test_next_document_with_ids_far_apart(spark):
    ids = [*range(5000), 10**15, 10**15 + 7, -(10**12), None]
    frame = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    got = fingerprints.with_next_document(frame).collect()
    order = sorted(ids, key=lambda i: (i is not None, i or 0))
    assert {(r.id, r.next_id) for r in got} == set(zip(order, order[1:] + order[:1]))
    assert all(r.next_text == f"text {r.next_id}" for r in got)
    sizes = Counter(r.place >> 40 for r in got)
    assert len(sizes) > 4 and max(sizes.values()) < 2000


def test_next_document(docs, nothing):
    got = fingerprints.with_next_document(docs("first", "second")).orderBy("place").collect()
    assert [r.id for r in got[1:]] + [got[0].id] == [r.next_id for r in got]
    assert fingerprints.with_next_document(nothing).count() == 0


def test_personal_data(docs, nothing):
    # Made-up addresses and numbers; the card and the account number only pass their checksums.
    text = "Mail a.b@c.de_x@y.org from 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, +1 (222) 333-4444, GB82WEST12345698765432"
    frame = personal_data.find_personal_data(docs(text, "4111 1111 1111 1112", "ä" + text))
    found = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in frame.where("doc_id < 3").collect()}
    want = [
        ("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (222) 333-4444"), ("iban", "GB82WEST12345698765432"),
    ]
    assert found == {0: want, 1: [], 2: want}
    assert "a.b@c.de" not in personal_data.redact(docs(text)).where("doc_id = 0").first().text
    assert personal_data.find_personal_data(nothing).count() == 0


BASE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}


def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def test_personal_data_matches_plain_patterns(spark):
    # Random texts made up for this test, with pieces of addresses and numbers.
    pick = random.Random(5)
    pieces = ["a@b.c", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+1 (222) 333-4444", "7", ".", "@", "-", " ", "ä🙂", "x.y@z-1.de", "12345678901234"]
    texts = ["".join(pick.choices(pieces, k=pick.choice([3, 30, 2000]))) for _ in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        for kind, (pattern, valid) in BASE_PATTERNS.items():
            want = [m.span() for m in re.finditer(pattern, texts[r.doc_id]) if valid(m[0])]
            assert [(s.start, s.end) for s in r.spans if s.kind == kind] == want, kind


def test_named_credentials_and_very_many_matches(spark):
    # Made-up credentials and numbers.
    text = 'token = "0a1b2c3d4e5f60718293" password: short1 secret=abcdefghijklmnopqrstuvwxyz API_KEY=Zz09Zz09Zz09Zz09'
    many = " ".join(str(i * 7919) for i in range(100_000)) + " 10.0.0.1"
    rows = spark.createDataFrame([(0, text), (1, many)], "doc_id long, text string")
    spans = {r.doc_id: [r.text[s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert spans == {0: ['token = "0a1b2c3d4e5f60718293', "API_KEY=Zz09Zz09Zz09Zz09"], 1: ["10.0.0.1"]}


def test_licences(docs, nothing):
    got = license_scan.scan_text("Licensed under the Apache License, Version 2.0. MIT license. SPDX-License-Identifier: GPL-3.0")
    assert (got["n_base"], got["first_word"], got["last_word"]) == (2, 3, 8)
    assert got["base_labels"] == "apache,mit" and got["labels"] == "apache,gpl,mit" and got["score"] == 1.0
    assert len(license_scan.rules()) > 200 and license_scan.scan_text("CC BY 4.0")["base_labels"] == "cc-by"
    assert license_scan.scan_licences(docs("CC-BY")).where("licences.n_base = 1").count() == 2
    assert license_scan.scan_licences(nothing).count() == 0


def test_account_numbers_end_at_the_length_of_their_country(docs):
    # Published examples of the number format and one made-up bank code; none is a real account.
    numbers = [
        "ES9121000418450200051332", "AT611904300234573201", "BE68539007547034", "PL61109010140000071219812874",
        "LU280019400644750000", "SE4550000000058398257466", "NO9386011117947", "FR1420041010050500013M02606",
        "DE89370400440532013000", "MT84MALT011000012345MTLCAST001S",
    ]
    numbers += [re.sub("(.{4})(?=.)", r"\1 ", n) for n in numbers]
    frame = personal_data.find_personal_data(docs(*[f"IBAN {n} BIC CAIXESBB" for n in numbers], " ".join(numbers)))
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s.kind == "iban"] for r in frame.where("doc_id <= 20").collect()}
    assert got == {**{i: [n] for i, n in enumerate(numbers)}, 20: numbers}


def spellings(pattern):
    """Texts that a pattern matches: every alternative and option, and one character of each range."""
    texts = [""]
    for kind, value in pattern:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value]
        elif kind == "MAX_REPEAT":
            more = ["", *spellings(value[2])]
        elif kind == "BRANCH":
            more = [t for branch in value[1] for t in spellings(branch)]
        elif kind == "SUBPATTERN":
            more = spellings(value[3])
        else:
            assert kind == "ASSERT"
            more = [""]
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_licence_rule_finds_all_its_spellings():
    for rule in license_scan.rules():
        texts = spellings(re._parser.parse(rule.pattern.pattern.decode()))
        for text in texts[:: max(len(texts) // 50, 1)] + texts[-1:]:
            assert rule.label in license_scan.scan_text(text)["labels"].split(","), text


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd"),
        ("GPL license", "gpl"),
        ("licensed under the LGPL", "lgpl"),
        ("https://joinup.ec.europa.eu/eupl", "eupl"),
        ("placed in the public -- domain", "public-domain"),
        ("CC-BY-SA 4.0", "cc-by-sa"),
        ("BSD 3-Clause License", "bsd"),
        ("Licensed under GPLv3", "gpl"),
        ("License: MIT", "mit"),
        ("Apache-2.0", "apache"),
        ("This program is free software; you can redistribute it and/or modify it", "gpl"),
    ],
)
def test_licence_spellings(text, label):
    assert label in license_scan.scan_text(text)["labels"].split(",")


def test_mixing_reaches_its_targets(spark, nothing):
    made = [(i, "a b c d", "big" if i < 900 else "mid" if i < 1000 else None) for i in range(1040)]
    frame = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(frame, max_epochs=3.0).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert counts["big"] == 900 and 100 < counts["mid"] < 300 and abs(counts[None] - 120) <= 4
    assert mixing.mix_sources(frame, max_epochs=3.0).select("doc_id").distinct().count() == 1040
    flat = mixing.mix_sources(frame, max_epochs=None, target_entropy=1.09).groupBy("source").agg(F.first("weight").alias("w"))
    shares = np.array([r.w for r in flat.collect()])
    assert abs(-(shares * np.log(shares)).sum() - 1.09) < 0.001
    assert mixing.mixed_documents(nothing).count() == 0


@pytest.mark.parametrize("window", [64, 1024])
def test_packing_is_an_exact_round_trip(docs, nothing, window):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    frame = docs("Some words,  two spaces\n\n", "special <|endoftext|> inside", *[f"text {i} " * i for i in range(40)])
    pieces = packing.pack_documents(frame, path, window).toPandas()
    tokenizer, left = Tokenizer.from_file(path), {}
    for r in frame.collect():
        left.setdefault(r.doc_id, []).append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0])
    assert pieces["length"].sum() == sum(len(x) for v in left.values() for x in v)
    for p in pieces.itertuples():
        key = None if np.isnan(p.doc_id) else int(p.doc_id)
        part = np.array(left[key][0][p.start : p.start + p.length], "<u4")
        assert zlib.crc32(part.tobytes()) == p.ids_crc32 and p.doc_tokens == len(left[key][0])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        size = sequence["length"].sum()
        assert size <= window and size & (size - 1) == 0
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
    assert packing.pack_documents(nothing, path).count() == 0


def test_packing_takes_every_match_before_others():
    # Short remainders of two topics in turn: a window holds 32 of them.
    rests = [np.array([1 + i % 2, 3 + i, 3 + i, 3 + i]) for i in range(80)]
    windows = list(packing._fill(rests, np.ones(100, np.float32), 128))
    assert {doc % 2 for doc, _, _ in windows[0]} == {0} and len(windows[0]) == 32


def test_packing_keeps_copies_of_a_text_apart():
    # Sixty texts made up for the test, each there three times; a window holds eight.
    pick = np.random.default_rng(3)
    texts = [np.append(pick.integers(1, 50, 15), 60 + i) for i in range(60)]
    same = np.repeat(np.arange(60), 3)
    windows = list(packing._fill([texts[i] for i in same], np.ones(200, np.float32), 128, same))
    assert sum(n for w in windows for _, _, n in w) == 180 * 16
    crowded = [w for w in windows if len({same[doc] for doc, _, _ in w}) < len({doc for doc, _, _ in w})]
    assert len(crowded) <= 1  # the last window takes what is left


def test_packing_searches_with_all_terms():
    # The first and the last remainder share only the most common term.
    rests = [np.arange(1, 41), np.arange(41, 81), np.arange(80, 120)]
    rests[0][0] = rests[2][0] = 120
    idf = np.ones(121, np.float32)
    idf[120] = 0.1
    assert [doc for doc, _, _ in next(packing._fill(rests, idf, 80))] == [0, 2]


def test_archive_round_trip_and_lookup(spark):
    pages = [(3, "http://www.b.org/x#top", "ü"), (1, "https://a.b.org/", "ü"), (2, None, None), (None, "x", ""), (5, "http://b.org/x", "z" * 99999)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    directory = warc_archive.write_archive(frame)
    got = {r.page_id: r for r in warc_archive.read_archive(directory).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page].payload_bytes == len(data)
    assert (got[3].record_type, got[3].refers_to, got[1].record_type) == ("revisit", 1, "response")
    found = warc_archive.look_up(directory, spark.createDataFrame([("http://b.org/x",)], "url string"))
    assert {r.page_id for r in found.collect()} == {3, 5}
    assert warc_archive.read_archive(warc_archive.write_archive(frame.limit(0))).count() == 0


def test_look_up_over_many_blocks_and_files(spark):
    """Sites with one capture up to many, so that a key fills several blocks or shares one."""
    pages = [(100 * n + i, f"http://site{n}.org/", f"page {n} {i}") for n in range(12) for i in range(1 + n * n % 11)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    directory = warc_archive.write_archive(frame, block_keys=4, file_bytes=2000)
    assert directory.count() > 12 and directory.select("warc_file").distinct().count() > 3
    assert {r.page_id for r in warc_archive.read_archive(directory).where("intact").collect()} == {p[0] for p in pages}
    asked = [(f"https://www.site{n}.org/",) for n in (0, 3, 7, 11, 99)]
    found = warc_archive.look_up(directory, spark.createDataFrame(asked, "url string")).collect()
    assert sorted(r.page_id for r in found) == sorted(p[0] for p in pages if p[0] // 100 in (0, 3, 7, 11))


def test_damaged_payload_is_told():
    """A record with one letter of its payload changed for the test."""
    record = warc_archive._record(1, "http://a.org/", "plain text", None, False)
    assert warc_archive.parse_record(record)["intact"]
    damaged = warc_archive.parse_record(record.replace(b"plain", b"plane"))
    assert not damaged["intact"] and damaged["payload_digest"] == warc_archive.payload_digest(b"plane text")


def test_quality_classifier_on_the_held_out_fold(spark, sf001, docs):
    from ticketflow.session import table

    scored = quality_classifier.document_quality_scores(spark, sf001).where("held_out")
    judged = scored.join(table(spark, sf001, "labels"), "doc_id").where("quality is not null")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    model = quality_classifier.train_quality_model(table(spark, sf001, "documents"), table(spark, sf001, "labels"), 200)
    assert quality_classifier.score_quality(docs(), model).where("score between 0 and 1").count() == docs().count()


def test_quality_scores_without_labels_or_documents(spark, docs, nothing):
    labels = spark.createDataFrame([(99, 1)], "doc_id long, quality int")
    for model in (
        quality_classifier.train_quality_model(docs("x"), labels.where("false")),
        quality_classifier.train_quality_model(docs("x"), labels),
        quality_classifier.train_quality_model(nothing, labels),
    ):
        assert model is None
    assert {r.score for r in quality_classifier.score_quality(docs("x"), None).collect()} == {0.5}
