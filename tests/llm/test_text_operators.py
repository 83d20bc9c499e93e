"""Operators over texts against plain Python, on rows made up for the tests."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gateflow.llm import (
    fingerprints,
    line_cleaning,
    near_duplicates,
    packing,
    quality_classifier,
    repeated_text,
    source_mix,
    token_counts,
    token_file,
    url_rules,
)
from gateflow.llm.suffix_arrays import suffix_array
from gateflow.llm.tables import free_name, tokenizer_text, written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, key string, cut string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 60, 400]))) + "." for _ in range(40)]
    changed = texts[1].split(" ")
    changed[len(changed) // 2] = "changed"
    long_text = " ".join(rng.choices(words, k=60_000))
    odd = [None, "", " \n\t ", "x", "\u00a0a\x1cb  c<|endoftext|> d", "aaaa" * 30, "🙂" * 60, texts[0], texts[0].upper(), " ".join(changed), long_text]
    passage = " ".join(rng.choices(words, k=40))
    return texts + odd + [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(5)]


@pytest.fixture(scope="module")
def rows():
    return [(3 * i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, 1, "k", "c") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library_ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_text())
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_token_counts_equal_the_library(docs, library_ids, rows):
    got = {r.doc_id: (r.n_tokens, r.n_bytes) for r in token_counts.count_tokens(docs, tokenizer_text()).collect()}
    assert got == {r[0]: (len(library_ids[r[0]]), len((r[1] or "").encode())) for r in rows}


def test_token_file_round_trip_and_random_access(spark, docs, library_ids, tmp_path):
    path = str(tmp_path / "tokens")
    token_file.write_token_file(docs, path, tokenizer_text(), segment_ids=3000)
    start = 0
    for r in sorted(token_file.read_token_file(spark, path).collect(), key=lambda r: r.doc_id):
        assert np.frombuffer(r.ids, "<u4").tolist() == [*library_ids[r.doc_id], 0]
        assert (r.start, r.n_tokens) == (start, len(library_ids[r.doc_id]) + 1)
        start += r.n_tokens
    ids = np.random.default_rng(0).choice([5, 300, 70_000, 2**31], 3000).astype(np.uint32)
    levels = token_file.to_levels(ids)
    assert token_file.from_levels(levels).tolist() == ids.tolist() == [token_file.token_at(levels, i) for i in range(len(ids))]


def test_packing_places_every_token_once(docs, library_ids):
    sequences, seen = {}, Counter()
    for r in packing.pack_documents(docs, tokenizer_text(), most_open=3).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*library_ids[r.doc_id], 0][r.start : r.start + r.length]
        seen[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(x) + 1 for i, x in library_ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_line_measures(docs, rows):
    got = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_failing_lines():
    assert all(map(line_cleaning.line_fails, ["Home | News | About", "buy!! now!! cheap!!", "All rights reserved.", "one two three four five"]))
    assert not any(map(line_cleaning.line_fails, ["", "A title", "This is a sentence, and it ends."]))


def plain_anchors(data: bytes) -> set[int]:
    """Places of strings of 20 bytes whose inner string of 5 bytes with the least hash is the first or last one."""
    mask = 2**64 - 1

    def mixed(x):
        x = (x ^ (x >> 29)) * 0xBF58476D1CE4E5B9 & mask
        return x ^ (x >> 32)

    inner = [mixed(int.from_bytes(data[i : i + 5], "big")) for i in range(len(data) - 4)]
    return {i for i in range(len(data) - 19) if min(inner[i : i + 16]) in (inner[i], inner[i + 15])}


def test_anchors_are_closed_syncmers(rows):
    for text in [r[1] for r in rows if r[1]][:45]:
        data = text.encode()
        if len(data) >= 20:
            assert set(fingerprints.syncmers(data)[1].tolist()) == plain_anchors(data)


def test_short_texts_differ_from_each_other():
    texts = ["Meeting moved to Friday", "Buy two litres of milk", *(f"{i} short line {i * i}" for i in range(300))]
    prints = [fingerprints.fingerprint(t) for t in texts]
    assert "" not in prints
    assert max(fingerprints.likeness(prints[0], p) for p in prints[1:]) < 1
    assert len(set(prints)) == len(texts)
    assert fingerprints.likeness(prints[0], fingerprints.fingerprint("")) == 0


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in fingerprints.fingerprint_neighbours(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].fingerprint == fingerprints.fingerprint(text)
        if len(text) > 2000:
            assert got[doc_id].near_edited > 0.3


def test_url_rules_against_every_rule(spark):
    rng = random.Random(2)
    rules = list({(rng.choice(["block", "allow"]), rng.choice(["net", "a.net", "b.a.net", "org"]), "/" + rng.choice(["", "e", "en", "en/x", "f"])): 0 for _ in range(12)})
    urls = [f"http://{h}/{p}" for h in ["net", "A.net", "c.b.a.net", "xnet", "org", "a.org"] for p in ["", "en", "en/x?q", "f#t", "eng"]] * 3
    urls += [None, "", "no scheme", "http://", "x://net", "http://net?a://b/c"]
    merged = {}
    for action, host, path in rules:
        merged[host, path] = max(action, merged.get((host, path), ""))
    want = []
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split("[/?#]", rest)[0]
            path = re.split("[?#]", rest[len(host) :])[0]
            host = host.lower()
        fitting = [(len(h + p), len(h), h + p, a) for (h, p), a in merged.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fitting, default=(0, 0, None, "allow"))
        want.append((i // 2, host, path, best[2], best[3]))
    pages = spark.createDataFrame([(i // 2, u, "x") for i, u in enumerate(urls)], "page_id long, url string, state string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "action string, host string, path string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_source_mix_meets_its_targets(docs, rows):
    got = source_mix.mix_words(docs).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.size == len(WORD.findall(rows[r.doc_id // 3][1] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * sizes[s] for s in target)


def test_quality_scores_separate_made_up_classes(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(50)]
    good = [" ".join(rng.choices(words, k=80)) + "." for _ in range(60)]
    bad = [" ".join(w + rng.choice(["!!", "$$"]) for w in rng.choices(words, k=80)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    held_out = quality_classifier.in_held_out_fold()
    model = quality_classifier.train(docs, labels.filter(~held_out))
    assert all((r.score >= 0.5) == (r.doc_id < 60) for r in quality_classifier.score_quality(docs.filter(held_out), model).collect())
    assert quality_classifier.train(docs, labels.limit(0)).score("any text") == 0.5
    assert docs.select("doc_id", held_out.alias("h")).filter("doc_id = 7").first().h == (zlib.crc32(b"7") % 5 == 0)


def test_near_duplicates_against_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert any(i != g for i, g in group.items())


def test_dropping_near_duplicates_keeps_one_row(docs):
    left = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert len(ids) == len(set(ids))


def test_different_texts_with_one_id_stay(spark):
    # Made-up rows: an id with two texts, one of them twice, and a copy of it under another id and under none.
    rows = [(1, "one two three four five six"), (1, "seven eight nine ten eleven twelve"), (1, "one two three four five six"), (2, "one two three four five six"), (None, "one two three four five six")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == sorted(rows[:2])


def test_suffix_arrays():
    rng = random.Random(4)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("known_anchors", [repeated_text.BROADCAST_ANCHORS, 0])
def test_repeated_passages_against_all_windows(docs, rows, monkeypatch, known_anchors):
    monkeypatch.setattr(repeated_text, "BROADCAST_ANCHORS", known_anchors)
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(windows)
        want[doc_id] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(data, gone, strict=True) if not g))
    got = repeated_text.cut_repeats(docs).select("doc_id", "cut.n_removed", "cut.n_spans", "cut.kept").collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_a_common_phrase_does_not_gather_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", 3000)
    rng = random.Random(6)
    # Made-up texts with one phrase in different surroundings; each fifth repeats the one before it.
    texts = [("".join(rng.choices("abcdefgh", k=70)) + " all rights reserved by the owner " + "".join(rng.choices("abcdefgh", k=70))).encode() for _ in range(300)]
    texts = [texts[i - 1][20:] if i % 5 == 4 else t for i, t in enumerate(texts)]
    found = [(i, 0, int(a), int(start), t[start:end]) for i, t in enumerate(texts) for a, start, end in zip(*repeated_text.segments(t), strict=True)]
    found = spark.createDataFrame(found, "_rank long, _row long, anchor long, start long, segment binary")

    def largest(df):
        return df.select("anchor", "segment").distinct().groupBy("anchor").agg(F.sum(F.length("segment")).alias("n")).agg(F.max("n")).first()[0]

    assert largest(found) > 3000 >= largest(repeated_text.fitting_segments(found))
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    seen, want = set(), {}
    for i, t in enumerate(texts):
        windows = [t[k : k + 50] for k in range(len(t) - 49)]
        want[i] = len({k + j for k, w in enumerate(windows) if w in seen for j in range(50)})
        seen.update(windows)
    assert {r.doc_id: r.n_removed for r in repeated_text.cut_repeats(docs).select("doc_id", "cut.n_removed").collect()} == want


def test_only_overlapping_stretches_get_a_suffix_array(monkeypatch):
    sorted_bytes = []
    plain = repeated_text.first_owners

    def counted(texts, owners):
        sorted_bytes.append(sum(map(len, texts)))
        return plain(texts, owners)

    rng = random.Random(8)
    # Made-up texts: most share 20 bytes only, some a long stretch, and three overlap each other.
    texts = ["".join(rng.choices("abcdefgh", k=60)).encode() + b"a phrase of 20 bytes" for _ in range(200)]
    texts += [b"x" + t[:70] for t in texts[:20]]
    long = "".join(rng.choices("abcdefgh", k=90)).encode()
    texts += [long[:70] + b"!", b"?" + long[10:], long[5:80]]
    owners = np.array(rng.sample(range(1000), len(texts)))
    want = plain(texts, owners)
    monkeypatch.setattr(repeated_text, "first_owners", counted)
    got = repeated_text.least_owners(texts, owners)
    assert [g.tolist() for g in got] == [w.tolist() for w in want]
    assert 0 < sum(sorted_bytes) < 300


def test_copies_are_settled_without_their_text(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefgh", k=400))  # made up, like its copies with another beginning or end
    docs = spark.createDataFrame([(i, text) for i in range(20)] + [(20, text[9:]), (21, text[:-9])], "doc_id long, text string")
    places = repeated_text._shared_places(repeated_text._keyed(docs, "doc_id", "text"), "text").collect()
    looked_at = {r["_rank"]: sum(p["size"] for p in r.places) for r in places}
    assert all(looked_at[i] == 0 for i in range(1, 20))
    assert 0 < looked_at[20] < 200 and 0 < looked_at[21] < 200
    removed = {r.doc_id: r.n_removed for r in repeated_text.cut_repeats(docs).select("doc_id", "cut.n_removed").collect()}
    assert removed == {0: 0, **dict.fromkeys(range(1, 20), 400), 20: 391, 21: 391}


def test_a_short_phrase_alone_needs_no_text(spark):
    rng = random.Random(11)
    # Made-up texts that share 20 bytes only: less than a window, but more than an anchor.
    texts = ["".join(rng.choices("abcdefgh", k=60)) + "a phrase of 20 bytes" + "".join(rng.choices("abcdefgh", k=60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert repeated_text._shared_places(repeated_text._keyed(docs, "doc_id", "text"), "text").isEmpty()


def test_every_anchor_has_one_turn(docs):
    rows = repeated_text._keyed(docs, "doc_id", "text")
    turns = [repeated_text._places_of(rows, "text", turn).collect() for turn in range(repeated_text.TURNS)]
    assert all(turns)
    assert sorted(r for rows_ in turns for r in rows_) == sorted(repeated_text._places_of(rows, "text", None).collect())
    anchors = [{r.anchor for r in rows_} for rows_ in turns]
    assert len(set.union(*anchors)) == sum(map(len, anchors))


def test_shuffle_files_go_when_a_table_is_written(spark):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return {b for b in blocks.split() if b.startswith("shuffle_")}

    before = shuffled()
    df = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = written(df, "counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 7


def test_each_window_lies_in_one_segment(monkeypatch):
    monkeypatch.setattr(repeated_text, "_STEP", 300)
    rng = random.Random(10)
    texts = ["".join(rng.choices("abc", k=k)).encode() for k in (0, 49, 50, 299, 348, 349, 350, 2000)]
    number, _, _, starts, sizes = repeated_text.segments_of(texts)
    windows = [(i, w) for i, a, n in zip(number.tolist(), starts.tolist(), sizes.tolist(), strict=True) for w in range(a, a + n - 49)]
    assert windows == [(i, w) for i, t in enumerate(texts) for w in range(len(t) - 49)]


def test_rows_with_null_ids_are_told_apart(spark):
    docs = spark.range(3000).selectExpr("cast(null as long) doc_id", "concat('text ', id) text")
    assert repeated_text._keyed(docs, "doc_id", "text").select("_rank", "_row").distinct().count() == 3000


OPERATORS = {
    "counts": lambda d: token_counts.count_tokens(d, tokenizer_text()),
    "packing": lambda d: packing.pack_documents(d, tokenizer_text()),
    "lines": line_cleaning.clean_lines,
    "fingerprints": fingerprints.fingerprint_neighbours,
    "mix": source_mix.mix_words,
    "mixed documents": source_mix.mix_documents,
    "near duplicates": near_duplicates.near_duplicates,
    "repeats": repeated_text.cut_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_ids(spark, empty, name):
    operator = OPERATORS[name]
    assert operator(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f g", *[None] * 6), (None, None, *[None] * 6), (1, "x", *[None] * 6), (1, "x", *[None] * 6)], SCHEMA)
    got = operator(odd)
    assert got.count() >= 3 if name == "mixed documents" else got.count() == 4


CLASHING = ["score", "cut", "_id", "_key", "_hash", "_kept", "_n", "_rank", "_row", "_spans", "_cut", "_source", "row", "doc", "text_hash", "group", "size"]


@pytest.mark.parametrize(
    "stage",
    [
        lambda d: quality_classifier.score_quality(d, quality_classifier.fit([], np.array([], bool)), free_name(d, "score")),
        near_duplicates.drop_near_duplicates,
        source_mix.mix_documents,
        lambda d: repeated_text.cut_repeats(d, name=free_name(d, "cut")),
    ],
    ids=["quality", "near duplicates", "mix", "repeats"],
)
def test_columns_of_any_name_keep_their_values(spark, stage):
    rows = [(i, f"text number {i} of several that differ {i * i}" if i else None, "web", *[f"{c} of {i}" for c in CLASHING]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHING])
    got = stage(docs).select(*docs.columns).distinct().collect()
    assert len(got) >= 5 and {tuple(r) for r in got} <= set(rows)


def test_a_column_with_the_result_s_name_is_replaced(docs):
    assert repeated_text.cut_repeats(docs).columns == docs.columns
    assert quality_classifier.score_quality(docs, quality_classifier.fit([], np.array([], bool)), "KEY").columns == [c for c in docs.columns if c != "key"] + ["KEY"]


def test_token_file_of_an_empty_table(spark, empty, tmp_path):
    token_file.write_token_file(empty, str(tmp_path / "none"), tokenizer_text())
    assert token_file.read_token_file(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(
    "line",
    [
        "यह एक साधारण वाक्य है जो हिंदी में लिखा गया है।",
        "یہ اردو میں لکھا ہوا ایک سادہ جملہ ہے۔",
        "هل هذا سؤال بسيط مكتوب باللغة العربية؟",
        "นี่คือ ประโยค ธรรมดา ที่ เขียน เป็น ภาษาไทย",
        "这 是 一个 普通 的 中文 句子。",
        "This is a plain sentence in English.",
    ],
)
def test_sentences_of_any_script_stay(line):
    assert not line_cleaning.line_fails(line)
    assert line_cleaning.line_fails(" ".join(w + "!!" for w in line.split()))


def test_menus_and_word_lists_go():
    assert line_cleaning.line_fails("Home | Products | About us | Contact")
    assert line_cleaning.line_fails("one two three four five six")
