"""Document operators against brute force, on rows that the tests build.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from accesslens.llm import decontaminate, langid, line_dedup, packing, pii, quality, repeats, secret_scan, simhash, warc
from accesslens.plans.workspace import new_location

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lines int, m int, gone int, n_words string"


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Prose with copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéfgïhT", k=rng.randint(1, 9))) for _ in range(300)]
    line = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))
    shared = [line() for _ in range(5)] + ["Shared line of the corpus", "  SHARED line of the corpus\t"]
    out: list[str | None] = [None, "", " \t\n", "x", "a\n\na\n", "ÀÉ Ü 日本   z", "no " * 400, "long" * 5000]
    for _ in range(60):
        lines = [rng.choice(shared) if rng.random() < 0.3 else line() for _ in range(rng.randint(1, 12))]
        out.append("\n".join(lines))
        if rng.random() < 0.4:
            out.append(out[-1])
        if rng.random() < 0.4:
            out.append(out[-1].replace(" a", " b", 1) + " end")
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 1, 2, 3, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_quality_measures(docs, texts):
    got = by_id(quality.quality_report(docs))
    for i, text in enumerate(t or "" for t in texts):
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        seen, covered = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7)), set()
        for k in range(len(w) - 7):
            if seen[tuple(w[k : k + 8])] > 1:
                covered.update(range(k, k + 8))
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
        assert got[3 * i][:6] == (*expected, failed)
        assert not (failed and got[3 * i][6])


def test_quality_order_never_changes_the_verdict(docs):
    rules = quality.all_rules(docs["text"], quality.words(docs["text"]))
    verdict = lambda order: docs.where(quality.rejected_by(rules, order).isNull()).select("doc_id").collect()
    kept = verdict(list(rules))
    assert sorted(kept) == sorted(verdict(list(rules)[::-1])) == sorted(quality.keep_quality(docs).select("doc_id").collect())


@pytest.mark.parametrize("batches", [1, 5])
def test_shared_lines_stay_in_the_first_document(docs, texts, batches):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    owner: dict[str, int] = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    done = line_dedup.without_lines(docs, batches=batches)
    assert done.columns[:-1] == docs.columns
    got = {row[0]: tuple(row[-1]) for row in done.collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        assert got[3 * i] == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_fingerprints_and_components(docs, texts):
    import xxhash

    def expected(text: str) -> int:
        w = words(text.translate(LOWER))
        parts = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)]
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {row["doc"]: row for row in simhash.near_duplicates(docs).collect()}
    prints = [expected(t or "") for t in texts]
    assert [got[3 * i]["print"] % 2**64 for i in range(len(texts))] == prints
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[3 * i]["component"] for i in range(len(texts))] == [3 * r for r in root]
    kept = {row["doc_id"] for row in simhash.one_per_group(docs).collect()}
    assert kept == {3 * r for r in root}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    left = rng.integers(0, 2**63, 4).astype(np.uint64)[rng.integers(0, 4, 90)]
    left = left ^ (np.uint64(1) << rng.integers(0, 64, 90).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 90).astype(np.uint64))
    allowed = rng.random((90, 70)) < 0.8
    pairs = set(zip(*(x.tolist() for x in simhash.close_pairs(left, left[:70], radius, allowed))))
    near = lambda i, j: (int(left[i]) ^ int(left[j])).bit_count() <= radius
    assert pairs == {(i, j) for i in range(90) for j in range(70) if allowed[i, j] and near(i, j)}


def test_crowded_bands_are_split_without_losing_links(spark):
    """20,000 fingerprints share 32 bits: their keys spread, and the stars connect what all pairs connect."""
    low = np.random.default_rng(5).choice(1 << 20, 20_000, replace=False).astype(np.uint64)
    values = low << np.uint64(40) | np.uint64(0x1234)
    prints = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "print long")
    assert simhash.dealt(prints).groupBy("k").count().agg({"count": "max"}).first()[0] < 8192

    few = values[:2000]
    bits = np.bitwise_count(few[:, None] ^ few[None, :])
    a, b = np.nonzero((bits > 0) & (bits <= 2))
    expected = simhash.smallest_reachable(len(few), a, b)
    edges = [tuple(e) for e in simhash.links(prints.where(prints["print"].isin(few.view(np.int64).tolist())), crowd=50).collect()]
    place = {v: i for i, v in enumerate(few.view(np.int64).tolist())}
    ends = np.array([(place[x], place[y]) for x, y in edges])
    assert len(set(expected.tolist())) < len(few)
    assert (simhash.smallest_reachable(len(few), ends[:, 0], ends[:, 1]) == expected).all()


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in range(10, 50)]
    rows, leaking = [(0, None), (1, "")], set()
    for i, item in enumerate(items):
        edited = item.copy()
        for k in range(len(item) // 10):
            edited[rng.randrange(len(edited))] = word() if k % 2 else ""
        around = [" ".join(word() for _ in range(60)) for _ in range(2)]
        rows += [(10 + 2 * i, f"{around[0]}, {' '.join(edited).upper()}! {around[1]}"), (11 + 2 * i, " ".join(around))]
        leaking.add((10 + 2 * i, i))
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (99, None), (100, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for chars in (10**6, 2000):  # one block, several blocks
        found = decontaminate.leaks(docs, benchmark, block_chars=chars).collect()
        pairs = {(r["doc_id"], r["item_id"]) for r in found}
        assert pairs <= leaking and len(pairs) >= 0.95 * len(leaking)
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def leaking_pairs(items: list[str], texts: list[str]) -> set[tuple[int, int]]:
    finder = decontaminate.LeakFinder([(i, decontaminate.item_words(x)) for i, x in enumerate(items)])
    return {(text, item) for text, item, *_ in finder.find(texts)}


def test_shorter_and_longer_copies_are_found():
    item = [f"word{i}" for i in range(40)]
    copies = [item[:20] + item[21:], item[:16] + item[24:], item[:20] + ["new"] * 8 + item[20:], item[8:], item[:32]]
    around = [" ".join(["before"] * 50), " ".join(["after"] * 50)]
    texts = [t for x in copies for t in (" ".join(x), " ".join([around[0], *x, around[1]]))]
    assert leaking_pairs([" ".join(item)], texts) == {(i, 0) for i in range(len(texts))}
    assert leaking_pairs([" ".join(item)], [" ".join(item[9:]), " ".join(item[:15] + item[24:])]) == set()


def test_no_copy_within_the_distance_is_lost():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in range(10, 90)]
    texts = []
    for item in items:
        for near in (len(item), len(item) // 2):  # edits anywhere, edits near the start
            copy = item.copy()
            for k in range(len(item) // 5):
                at = rng.randrange(near - k)
                copy[at : at + (k % 3 < 2)] = [word()] * (k % 3 != 1)
            texts.append(" ".join([word() for _ in range(30)] + copy + [word() for _ in range(30)]))
    assert leaking_pairs([" ".join(x) for x in items], texts) == {(i, i // 2) for i in range(len(texts))}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["What is 12*7?", "日本の首都はどこですか。東京です", "Où est la gare — à Lyon"]
    texts = ["So: what is 12 * 7? It's", "question「日本の首都はどこでしょうか。東京です」", "où est la gare—à lyon", "what is 12 or 7", "日本の東京"]
    table = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = decontaminate.leaks(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_plans_are_gapless_and_near_the_bound():
    rng = np.random.default_rng(0)
    for _ in range(60):
        capacity = int(rng.integers(5, 60))
        counts = Counter(rng.integers(1, capacity + 1, rng.integers(1, 90)).tolist())
        plan, filled = packing.Plan(counts, capacity), {}
        for size, n in counts.items():
            mine = sorted(r for r in plan.runs if r[0] == size)
            for run, following in zip(mine, [*mine[1:], (size, n)]):
                for k in range(following[1] - run[1]):
                    filled.setdefault(run[2] + k // run[4], []).append((run[3] + k % run[4] * size, size))
        for places in filled.values():
            places.sort()
            assert [p for p, _ in places] == [sum(s for _, s in places[:i]) for i in range(len(places))]
            assert sum(s for _, s in places) <= capacity
        assert sum(map(len, filled.values())) == sum(counts.values())
        least = -(-sum(s * n for s, n in counts.items()) // capacity)
        assert len(filled) <= 1.25 * least + 2


def test_packed_ids_match_the_tokenizer(docs, texts):
    import zlib

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = sorted(packing.pack_documents(docs, length=64).collect())
    expected = []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for k, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], "<u4")
            expected.append((3 * i, k, start, len(part), zlib.crc32(part.tobytes())))
    assert [tuple(r)[:5] for r in got] == expected
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in got)
    for (a, at, n), (b, start, _) in zip(places, places[1:]):
        assert start == (at + n if a == b else 0)


def test_added_tokens_keep_their_ids():
    from accesslens.llm.tokens import tokenizer

    encoder = tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["plain", "ends with <|endoftext|> and more", "<|startoftext|>x<|ENDOFTEXT|>", "<|endoftext|> 日本", "a <| b |>"]
    expected = [encoder.library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert 49407 in expected[1]


def test_repeated_passages(docs, texts):
    got, seen = by_id(repeats.without_repeats(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            covered[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        assert got[3 * i] == (len(data), len(data) - len(kept), spans, kept)


def test_repeats_around_an_anchor_are_one_range():
    rng = np.random.default_rng(9)
    shared = rng.bytes(400)
    texts = [shared, rng.bytes(150) + shared[50:350] + rng.bytes(90), shared[200:320]]
    rows = []
    for doc, data in enumerate(texts):
        at, anchor, _, start, end = repeats.anchors(data)
        rows += [(doc, 0, *row, data[a:b]) for *row, a, b in zip(anchor.tolist(), at.tolist(), start, end)]
    rows = pd.DataFrame(rows, columns=["doc", "version", "anchor", "at", "data"])
    found = repeats.repeated_in(rows)
    assert 0 < len(found) <= len(rows)
    for doc, covered in ((0, []), (1, [*range(150, 450)]), (2, [*range(120)])):
        mine = found[found["doc"] == doc]
        assert sorted({i for a, b in zip(mine["start"], mine["end"]) for i in range(a, b)}) == covered


def test_archives_give_every_page_back(spark):
    pages = [(i, f"http://x.example/{i}", None if i == 4 else "" if i == 5 else f"<p>é {i % 7}</p>" * 200) for i in range(40)]
    target = new_location(spark, "test-archives")
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), target)
    got = by_id(warc.read_archives(files, target))
    first: dict[str, int] = {}
    for i, _, html in pages:
        data, start = (html or "").encode(), first.setdefault(html or "", i)
        sha1 = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None, data) if start == i else ("revisit", start, b"")
        assert got[i] == (len(data), sha1, *kind)


def test_archive_samples_come_from_the_whole_table(spark, monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 400 * 50)
    source = "CASE WHEN id < 1000 THEN 'first' ELSE 'later' END"
    pages = spark.range(0, 4000, 1, 4).selectExpr("id AS page_id", f"repeat(concat({source}, ' source ', id, ' '), 20) AS html")
    samples = warc.sample_payloads(pages, "page_id", "html")
    assert len(samples) == 400 and {len(s) for s in samples} == {50}
    assert 200 < sum(s.startswith(b"later") for s in samples) < 400
    assert warc.sample_payloads(pages.limit(0), "page_id", "html") == []


def test_languages_are_learned_and_odd_texts_unknown(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdeo", "bb": "xyzkuo"}
    text = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(300) for lang in [rng.choice(list(alphabets))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa")], "doc_id long, text string, lang string")
    model = langid.train(docs.where("doc_id % 2 = 0"))
    got = by_id(langid.predict(docs, model))
    assert sum(got[i][0] == lang for i, _, lang in rows if i % 2) >= 0.95 * sum(i % 2 for i, *_ in rows)
    assert all(0 <= score <= 1 for _, score, _ in got.values())
    assert got[900][0] == got[901][0] == "und"
    assert by_id(langid.predict(docs, langid.train(docs.limit(0))))[0] == ("und", 0.0, False)


def test_copies_take_no_place_in_the_training_sample(spark, monkeypatch):
    rows = [("page that was copied", "aa")] * 2000 + [(f"other text {i}", lang) for i in range(40) for lang in ("aa", "bb")]
    monkeypatch.setattr(langid, "fit", lambda bags, labels: Counter(labels))
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert langid.train(docs, per_language=50) == {"aa": 41, "bb": 40}


def test_pseudonyms_keep_format_and_links():
    assert sorted(pii.permute(i, 37, b"k", "x") for i in range(37)) == list(range(37))
    text = "Mail joe.88@mail1.example.com, card 4111 1111 1111 1111 (not 4111111111111112), born 1999-02-28, +1 (136) 555-7479"
    new, counts = pii.pseudonymise(text, b"key")
    assert counts == {"email": 1, "iban": 0, "ipv4": 0, "date": 1, "card": 1, "phone": 1}
    assert "4111111111111112" in new and "joe.88" not in new and "555-7479" not in new
    card = re.search(r"card ([\d ]{19})", new)[1].replace(" ", "")
    assert card != "4" + "1" * 15 and pii.luhn_sum(card) % 10 == 0
    assert pii.pseudonymise("see 4111111111111111", b"key")[0] == f"see {card}"
    assert pii.pseudonymise("nothing here, 12 apples", b"key")[0] == "nothing here, 12 apples"


@pytest.mark.parametrize("value", ["4111111111111111", "4111 1111 1111 1111", "3782 822463 10005", "BE68 5390 0754 7034", "BE68539007547034"])
@pytest.mark.parametrize("around", ["{} 12/25", "{} 12-25-2027", "{} 4845168114407329", "7 {} 123", "{} EUR", "AB12 {} 2027 OR", "{0} {0}"])
def test_values_beside_other_groups_are_replaced(value, around):
    new, counts = pii.pseudonymise(around.format(value), b"key")
    assert value not in new and counts["card"] + counts["iban"] >= 1
    assert len(new) == len(around.format(value))


def test_tables_of_numbers_hold_no_cards():
    assert pii.pseudonymise(" ".join(map(str, range(1000))), b"key")[1]["card"] == 0


def test_secrets_beyond_the_patterns(spark):
    rng = random.Random(3)
    code = lambda: "".join(rng.choices("0123456789abcdefABCDEFxyz", k=32)) + "7"
    rows = [(i, f'text before token = "{code()}" and card {rng.randrange(10**15, 10**16)} after') for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    tagger = secret_scan.train(docs)
    text = f'auth: "{code()}" in order 1234567890123456'
    base, every = secret_scan.all_spans(text, tagger)
    assert base == [] and every == [(7, 40, "model")]
    got = by_id(secret_scan.scan(docs, tagger))
    assert got[900] == got[901] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert all(got[i][0] == 1 for i, _ in rows)


@pytest.fixture(scope="module")
def tagger():
    """Learned from made-up tokens in otherwise clean texts."""
    rng = random.Random(8)
    plain = ["Some words of a report, with 12 tables.", "Call 555 0100 on Monday", "The End", "mail anna.12@mail6.example.com today"]
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'{rng.choice(plain)} token = "{code()}" {rng.choice(plain)}' for _ in range(150)]
    texts += [f"{rng.choice(plain)} order {rng.randrange(10**15, 10**16)} {rng.choice(plain)}" for _ in range(150)]
    return secret_scan.Tagger().fit([e for t in texts for e in secret_scan.examples(t)])


@pytest.mark.parametrize(
    "text, secret",
    # Made-up credentials, in forms that no pattern matches.
    [
        ("pwd: Tr0ub4dor", "Tr0ub4dor"),
        ("Authorization: Basic QWxhZGRpbjpvcGVu", "QWxhZGRpbjpvcGVu"),
        ("Authorization: Bearer abc.DEF-12345xyz", "abc.DEF-12345xyz"),
        ("the key: remember to call home", None),
        ("author: Maria Lopez, order 4111111111111111", None),
        ("a password reset is easy", None),
    ],
)
def test_credentials_are_told_from_plain_words(tagger, text, secret):
    base, every = secret_scan.all_spans(text, tagger)
    assert base == [] and [text[a:b] for a, b, _ in every] == ([secret] if secret else [])


def test_best_tags_are_the_best_of_all(tagger):
    """Viterbi against every sequence of tags of a short line."""
    for text in ('token: "Ab3" x', "pwd = a1b2 c3", "order 123456789012345 key: Z9"):
        ((_, line),) = secret_scan.lines(text)
        scores = np.array([np.sum([tagger.prior, *(tagger.weights.get(f, [0] * 3) for f in token)], axis=0) for token in line])
        moves = tagger.transitions()
        total = lambda tags: sum(scores[i, t] for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip((0, *tags), (*tags, 0)))
        assert tuple(tagger.tag(line)) == max(itertools.product(range(3), repeat=len(line)), key=total)


def test_pattern_spans_by_kind_and_start():
    """Made-up secrets at known places; too short ones don't count."""
    text = 'é API-key=x apikey="abcdef" AKIA' + "Z" * 16 + " " + "0f" * 12 + " token: 12345 SECRET=" + "a" * 24
    spans = [("assign", 12, 26), ("access", 28, 48), ("hex", 49, 73), ("assign", 87, 118), ("hex", 94, 118)]
    assert [(kind, a, b) for a, b, kind in secret_scan.pattern_spans(text)] == spans


def test_empty_tables(empty):
    assert quality.quality_report(empty).count() == 0
    assert line_dedup.without_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert pii.without_personal_data(empty, b"k").count() == 0
    assert secret_scan.scan(empty, secret_scan.train(empty)).count() == 0


def test_runs_of_line_hashes_are_joined_as_they_lie(spark, docs):
    lines = line_dedup.keyed_lines(docs, "doc_id", "text")
    runs = line_dedup.LineRuns(spark)
    try:
        for part in range(2):
            runs.add(lines.where(f"doc % 2 = {part}"))
        with line_dedup.file_order(spark):
            plan = runs.matched(lines)._jdf.queryExecution().executedPlan().toString()
        files = [len(spark.table(name).inputFiles()) for _, name in runs.runs]
    finally:
        runs.close()
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
    assert max(files) <= runs.buckets
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_lines_of_documents_with_text_ids(spark):
    rows = [("b", "one shared line\nown line of b"), ("a", "ONE shared line"), ("c", "one shared line\nx"), (None, "one shared line")]
    done = line_dedup.without_lines(spark.createDataFrame(rows, "doc_id string, text string"), batches=3)
    assert {r["doc_id"]: r["lines"]["text"] for r in done.collect()} == {"a": "ONE shared line", "b": "own line of b", "c": "x", None: "one shared line"}


def test_no_part_of_a_long_address_stays():
    # Addresses made up for the test.
    for n in (60, 230, 600, 3000):
        name = ("abcdefghij" * n)[:n]
        new, counts = pii.pseudonymise(f"write to {name}@example.org", b"key")
        same = sum(a == b for a, b in zip(name, new.removeprefix("write to ")))
        assert counts["email"] == 1 and same < n / 8 + 8 and name[:5] != new[9:14]


def test_many_values_in_one_text():
    text = " ".join(f"user{i}@example.org" for i in range(30_000))
    start = time.perf_counter()
    assert pii.pseudonymise(text, b"key")[1]["email"] == 30_000
    assert time.perf_counter() - start < 30
