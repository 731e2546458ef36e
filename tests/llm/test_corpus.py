"""Corpus operators on small rows made up here, against brute force or exact round trips."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaphist.llm import packing, warc
from snaphist.llm.decontamination import RADIUS, BlockIndex, contaminated
from snaphist.llm.language_id import LanguageModel, grams, identify_languages, letters_of
from snaphist.llm.line_dedup import line_chunks, remove_repeated_chunks
from snaphist.llm.quality import judge_quality
from snaphist.llm.repeated_text import merged_intervals, remove_repeated_text, segments_to_compare, text_segments
from snaphist.llm.similarity_join import near_duplicates, text_sets
from snaphist.llm.url_filter import JUNK_RULES, SITE_RULES, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, letters="abcdefghijklm"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts, 1)], SCHEMA)


ODD = [None, "", " \n\t", "x", "é", "a" * 5000, "\n" * 300]


def without_repeats(texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts, 1):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_text_equals_brute_force(spark):
    base = prose(1, 300)
    texts = [base, base[300:700] + "é" + base[20:260], "ab" * 400, base, base[:99], base[:100], *ODD]
    assert {r[0]: tuple(r)[1:5] for r in remove_repeated_text(documents(spark, texts)).collect()} == without_repeats(texts)


def test_merged_transforms_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(200):
        shards = [np.append(rng.integers(97, 97 + rng.integers(1, 4), rng.integers(0, 60)), 255).astype(np.uint8) for _ in range(rng.integers(1, 5))]
        depth = int(rng.integers(1, 40))
        prefixes = [(s.tobytes() * (depth + 1))[i : i + depth] for s in shards for i in range(len(s))]
        suffixes, starts = merged_intervals(shards, depth)
        found = [prefixes[i] for i in suffixes]
        assert sorted(suffixes) == list(range(len(prefixes))) and found == sorted(prefixes)
        assert starts.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def test_a_line_in_many_texts_makes_no_large_group(spark):
    line, ends = prose(30, 14), [prose(400 + i, 12) for i in range(40)]
    texts = [f"{ends[i * 7 % 40]}\n{line}\n{ends[i % 23]}" for i in range(300)] + ["ab" * 90 + line + "ab" * (60 + i) for i in range(9)]
    docs = documents(spark, texts)
    _, bodies = segments_to_compare(docs, text_segments(docs, 100), 100, 3000)
    assert all(r.size <= 3000 for r in bodies.groupBy("least").agg(F.sum(F.length("body")).alias("size")).collect())
    assert {r[0]: tuple(r)[1:5] for r in remove_repeated_text(docs, group_bytes=3000).collect()} == without_repeats(texts)


def test_near_duplicates_equal_brute_force(spark):
    words = prose(2, 200).split()
    changed = [" ".join(words[:k] + ["new"] + words[k + 1 :]) for k in range(0, 200, 5)]
    texts = [" ".join(words), *changed, changed[3], prose(3, 200), "one two", "One, two!", *ODD]
    sets = text_sets([t or "" for t in texts], 5)
    alike = lambda a, b: len(a) and len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
    links = {i: {j for j, b in enumerate(sets) if j != i and alike(a, b)} for i, a in enumerate(sets)}
    found = {r.doc_id - 1: r for r in near_duplicates(documents(spark, texts), small=8, block=8).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(n) for i, n in links.items()}
    for i, near in links.items():
        assert all(found[i].class_id == found[j].class_id for j in near)
        assert near or found[i].class_id == i + 1


def test_short_texts_that_differ_by_a_word_are_near_duplicates(spark):
    texts = [t for i in range(1000) for t in (prose(1000 + i, 9, "abcdefghijklmnopqrstuvwxyz"), prose(1000 + i, 8, "abcdefghijklmnopqrstuvwxyz"))]
    found = near_duplicates(documents(spark, texts)).collect()
    assert sum(r.n_links == 1 and r.class_id == r.doc_id - (r.doc_id + 1) % 2 for r in found) >= 1998


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    items = [prose(10 + i, 60) for i in range(4)] + ["too short", None]
    words = items[1].split()
    words[30] = "other"
    texts = [prose(4, 80) + " " + items[0].upper() + " " + prose(5, 30), prose(6, 40) + "\n" + " ".join(words), prose(7, 200), *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated(documents(spark, texts), benchmark, block_items=2).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = ["Forty-two", "red blue green", "one two three four five", "...", "red blue green"]
    texts = ["It is forty two. Forty two!", "a red, blue\ngreen thing", "red blue greens", "red blue", "zero one two three four five six", *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.position) for r in found) == [(1, 0, 2), (2, 1, 1), (2, 4, 1), (5, 2, 1)]


def test_the_block_index_misses_no_near_fingerprint():
    rng = np.random.default_rng(5)
    items = rng.integers(0, 2**64, 300, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 30), replace=False)) for _ in range(900)], np.uint64)
    prints = np.concatenate([rng.choice(items, 900) ^ flips, items[:3]])
    expected = np.nonzero(np.bitwise_count(prints[:, None] ^ items[None, :]) <= RADIUS)
    assert np.array_equal(BlockIndex(items).within_radius(prints), expected)
    assert [len(x) for x in BlockIndex(items).within_radius(prints[:0])] == [0, 0]


def test_quality_measures_and_clean_documents(spark):
    clean, symbols = [prose(i, 80) for i in range(20, 30)], "### ".join(prose(8, 80).split())
    rows = {r.doc_id: r for r in judge_quality(documents(spark, [*clean, symbols, "a b c " * 40, *ODD])).collect()}
    assert all(rows[i].kept for i in range(1, 11))
    assert rows[12].n_repeat_words == 120 and rows[12].base_failed and not rows[12].kept
    assert rows[11].n_symbols == 79 * 3 and not rows[13].kept and rows[13].n_words == 0


def test_shared_passages_of_lines_are_removed_once(spark):
    passage = "\n".join(prose(i, 12) for i in range(40, 60))
    texts = [prose(9, 20) + "\n" + passage, "first\n" + prose(11, 9) + "\n" + passage + "\nlast words", prose(12, 50), *ODD]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert rows[1].text == texts[0] and rows[3].text == texts[2]
    assert rows[2].n_chunks_removed > 0 and len(rows[2].text) < len(texts[1]) / 2
    assert [rows[i].text for i in range(4, 11)] == ODD
    long, near = prose(13, 60), prose(14, 40)
    found = remove_repeated_chunks(documents(spark, [f"a b\n{long}\n{near}", f"c\n{long}\nd\n{near}\ne", f"{long} x"])).orderBy("doc_id").collect()
    assert [r.text for r in found] == [f"a b\n{long}\n{near}", f"c\nd\n{near}\ne", f"{long} x"]
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_short_passages_of_lines_are_removed_whole(spark):
    passages = ["\n".join(prose(100 * i + k, 12) for k in range(3 + i % 4)) for i in range(1, 21)]
    texts = [*(f"{prose(i, 9)}\n{p}\n{prose(50 + i, 9)}" for i, p in enumerate(passages)), *(f"begin {i}\n\n{p}\n\nend {i}" for i, p in enumerate(passages))]
    found = [r.text for r in remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == texts[:20] + [f"begin {i}\n\nend {i}" for i in range(20)]
    assert [r.text for r in remove_repeated_chunks(documents(spark, ["so\nso", "on\non\non\non"])).orderBy("doc_id").collect()] == ["so\nso", "on\non"]


def test_borders_of_chunks_do_not_shift(spark):
    lines = [prose(600 + i, 8) for i in range(60)]
    texts = ["\n".join(lines), "\n".join(["new", *lines[:30], "new", "newer", *lines[30:]])]
    rows = documents(spark, texts).select("doc_id", F.explode(line_chunks(F.col("text"), 2, 250)).alias("chunk")).collect()
    starts = {i: {r.chunk["from"] for r in rows if r.doc_id == i} for i in (1, 2)}
    moved = {i + 1 if i < 30 else i + 3 for i in starts[1]}
    assert 20 < len(starts[1]) < 55
    assert {i for i in moved ^ starts[2] if not (i < 3 or 28 < i < 35)} == set()


def test_line_dedup_keeps_columns_of_any_name(spark):
    passage = "\n".join(prose(i, 12) for i in range(40, 45))
    docs = documents(spark, [passage, "a\n" + passage, None]).select("*", *[F.lit(i).alias(c) for i, c in enumerate(("_doc", "doc", "row", "runs", "part", "first", "n_chunks"))])
    found = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [(r.text, r["doc"], r["row"], r["first"]) for r in found] == [(t, 1, 2, 5) for t in (passage, "a", None)]


def test_languages_on_held_out_documents(spark):
    rows = [(i, prose(i, 40, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two", None, None) for i in range(200)]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)] + [(2000, "12 34", "one", None, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    held = [i for i in range(200) if found[i].held_out]
    assert held and all(found[i].lang_pred == ("one" if i % 2 else "two") for i in held)
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (1000, 1001, 1002, 2000))
    assert {r.lang_pred for r in identify_languages(documents(spark, ["some text"])).collect()} == {"und"}


def test_a_language_depends_on_the_text_alone(spark):
    rng = random.Random(6)
    counts = {}
    for name, letters in {"one": "abcde", "two": "cdefg"}.items():
        units, begin = letters_of([prose(i, 30, letters) for i in range(20)])
        keys = Counter(grams(units, begin, 4).tolist())
        order = sorted(keys)
        counts[name] = (np.array(order, np.uint64), np.array([keys[k] for k in order]))
    model, texts = LanguageModel(counts), ["".join(rng.choice("abcg. \U00010428é") for _ in range(rng.randint(0, 9))) for _ in range(300)]
    together, sizes = model.scores(texts)
    for text, own, size in zip(texts, together, sizes):
        alone, (n,) = model.scores([text])
        assert np.allclose(alone[0], own) and n == size and (n > 1) == any(c.isalpha() for c in text)


def test_words_are_packed_with_the_ids_of_their_text():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(7)
    words = packing.WordTokenizer(path)
    for text in ["\u0130. \u03a3", "\u0130, \u03a3a."] + ["".join(rng.choice("aB\u0130\u03a3é.,' 1\n") for _ in range(rng.randint(0, 12))) for _ in range(2000)]:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text) == np.array(ids, "<u4").tobytes(), repr(text)


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://M.example.NET/en/1?q", "http://example.com/de/", "http://b.org/fr/", "http://a.net", "no url", None, "http://xnet/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), SITE_RULES + JUNK_RULES).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert (rows[1].host, rows[1].path, rows[6].host) == ("m.example.net", "/en/1", "")


@pytest.mark.parametrize("sizes", [(64, 16), (65536, 16384)])
def test_archives_return_every_payload(spark, scratch, sizes):
    html = ["é" * 100, "a WARC/1.0\r\nb" * 9, None, "", "same", "same", "x\r\n\r\n" * 30]
    pages = spark.createDataFrame([(i, f"http://h/{i} WARC/1.0\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, scratch + "/warc", 0, *sizes)
    found = Counter(tuple(r) for r in warc.payload_index(warc.read_archives(spark, scratch + "/warc")).collect())
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    holder = {2: 3, 4: 5}
    assert found == Counter((i, len((h or "").encode()), digest(h), "revisit" if i in holder else "response", holder.get(i)) for i, h in enumerate(html))


@pytest.mark.parametrize("choose", ["dot", "norm"])
def test_packing_keeps_every_capacity(spark, choose):
    limits = packing.Limits(tokens=100, documents=3, attention=6000)
    rng = random.Random(3)
    pieces = spark.createDataFrame([(i, rng.randint(1, 70)) for i in range(500)], "piece long, length long")
    bins = {}
    for r in packing.pack(pieces, limits, choose).collect():
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, bins.values())) == 500
    for own in bins.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 100 and len(own) <= 3 and sum(n * n for _, n in own) <= 6000
