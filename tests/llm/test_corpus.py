"""The corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clinilake.llm import languages, main_text, mixing, near_duplicates, nearest_vectors, quality, repeated_passages, sharding, tokens, web_archives
from clinilake.llm.text import TextSlice

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(("an", "the", "ré", "in", "or", "st"), k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, junk, nulls, empty and long texts, and a column name that operators use too."""
    base, passage = prose(1, 300), prose(2, 70)
    edited = " ".join(w if i % 90 else "new" for i, w in enumerate(base.split()))
    texts = [base, base, edited, f"{prose(3, 40)}\n{passage} {prose(4, 40)}", f"{passage} end {prose(5, 60)}", None, "", "  \n ", "word", "a b c"]
    texts += [prose(6, 9000), "same line\nsame line\n" * 40, "### $$$ &&& " * 30, passage, None, "MANY LOUD WORDS " + prose(7, 80).upper()]
    found = [(i, t, "xx" if i % 3 else None, None if i == 3 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return [*found, found[0], found[3], (None, prose(8, 60), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def same(df, expected: list[tuple]) -> None:
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


def test_quality_measures_and_filter(docs, rows):
    expected = {}
    for doc_id, text, *_ in rows:
        own, lines, seen, covered = words(text), (text or "").split("\n"), set(), set()
        counts = Counter(zip(own, own[1:], own[2:]))
        for i, window in enumerate(zip(own, own[1:], own[2:])):
            covered |= {i, i + 1, i + 2} if counts[window] > 1 else set()
        repeated = sum(1 for line in lines if words(line) and (line in seen or seen.add(line)))
        failed = len(own) < 50 or 100 * len(covered) > 50 * len(own)
        expected[doc_id] = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), failed)
    rated = quality.rate_documents(docs).collect()
    assert len(rated) == len(rows)
    for r in rated:
        assert tuple(r)[1:7] == expected[r.doc_id]
    kept = {r.doc_id for r in rated if r.kept}
    assert 0 in kept and 15 not in kept
    filtered = quality.filter_documents(docs)
    assert filtered.columns == docs.columns and {r.doc_id for r in filtered.collect()} == kept


def test_repeated_passages(docs, rows):
    last, first = 1 << 62, {}
    order = lambda i: last if i is None else i
    for doc_id, text, *_ in rows:
        own = words(text)
        for k in range(len(own) - 49):
            window = tuple(own[k : k + 50])
            first[window] = min(first.get(window, last), order(doc_id))
    expected, left = [], 0
    for doc_id, text, *_ in rows:
        own = words(text)
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < order(doc_id) for j in range(50)}
        stays = " ".join(w for i, w in enumerate(own) if i not in gone)
        left += len(own) - len(gone)
        expected.append((doc_id, len(own), len(gone), hashlib.sha256(stays.encode()).hexdigest()))
    assert sum(r[2] for r in expected) > 300
    same(repeated_passages.repeated_passage_digests(docs), expected)
    cut = repeated_passages.remove_repeated_passages(docs)
    assert cut.columns == docs.columns and sum(len(words(r.text)) for r in cut.collect()) == left


def test_the_automaton_locates_repeated_passages(monkeypatch):
    passage = prose(20, 60)
    texts = [f"{passage} {prose(21, 30)}", f"{prose(22, 30)} {passage}", None]
    slice_ = TextSlice.of(pa.array(texts))
    _, _, places = repeated_passages.nominations(slice_)
    found = repeated_passages.occurrences(slice_, places[:1])
    assert found.tolist() == [places[0], places[0] + 90 + 30]
    # the place of a confirmed phrase is given for the first text only, and for none of the last
    batch = pa.record_batch({"key": [1, 2, 3], "id": [1, 2, 3], "text": texts, "places": pa.array([[int(places[0])], [], []], pa.list_(pa.int32()))})
    runs = [r for part in repeated_passages._runs(iter([batch])) for r in part.to_pylist()]
    assert {r["id"] for r in runs} == {1, 2} and len({r["phrase"] for r in runs}) == 1
    monkeypatch.setattr(repeated_passages, "occurrences", lambda texts, confirmed: confirmed[:0])
    assert not list(repeated_passages._runs(iter([batch])))


def test_long_lines_that_cancel_in_a_polynomial_differ():
    signs = [bin(i).count("1") % 2 for i in range(4096)]
    one, other = ("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))
    assert quality.n_duplicate_lines(TextSlice.of(pa.array([f"{one}\n{other}", f"{one}\n{one}"]))).tolist() == [0, 1]


def test_near_duplicate_classes(docs, rows):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == 0
    assert all(classes[i] == i for i in (3, 4, 5, 6, 7, 8, 9, 14))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({i for i in classes if i not in (1, 2)})


def test_different_texts_stay_without_an_id_of_their_own(spark):
    a, b, c, d = (prose(40 + i, 60) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (None, d), (8, c), (None, None), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    same(kept, [(None, a), (None, b), (7, c), (7, d), (None, None), (None, None)])


def test_near_duplicate_classes_miss_no_link(spark, monkeypatch):
    """Made-up copies of copies, which drift away from their originals, against a comparison of all pairs."""
    pick, texts = random.Random(11), []
    for family in range(6):
        text = prose(100 + family, 120).split() + ["again"] * (400 if family == 5 else 0)
        for _ in range(40):
            texts.append(" ".join(text))
            text = list(pick.choice(texts[-5:]).split()) if len(texts) % 40 > 5 else text[:]
            for at in pick.sample(range(120), pick.randint(1, 4)):
                text[at] = f"new{pick.randrange(10**6)}"
    bags = [Counter(zip(*(text.split()[i:] for i in range(5)))) for text in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = (bags[a] & bags[b]).total()
            if expected[a] != expected[b] and shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    assert 6 < len(set(expected)) < len(texts)

    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert dict(map(tuple, found.collect())) == dict(enumerate(expected))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_copies_of_a_text_are_dropped_before_texts_are_joined(spark):
    nodes = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, None)], "node long, text string")
    texts = near_duplicates._texts_of(nodes, spark.createDataFrame([(1,), (3,)], "node long").hint("merge"))
    same(texts, [(1, "a")])
    plan = texts._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.index("Join") < plan.index("first(text")


def test_signatures_estimate_weighted_overlap():
    draw = np.random.default_rng(3)
    a, b = (np.repeat(np.arange(60, dtype=np.uint64), draw.integers(1, 9, 60)) for _ in range(2))
    owner = np.concatenate([np.zeros(len(a), int), np.ones(len(b), int)])
    found = near_duplicates.signatures(owner, near_duplicates.mix(np.concatenate([a, b])), 2, 20_000)
    assert (found[0] == found[1]).mean() == pytest.approx(near_duplicates.overlap(a, b), abs=0.02)


def test_tokens_equal_the_whole_text_encoding(docs, rows):
    from tokenizers import Tokenizer

    whole, expected = Tokenizer.from_str(tokens.word_tokenizer()), []
    for doc_id, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), " ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False)))
    same(tokens.encode_documents(docs), expected)


def test_language_spans_and_held_out_accuracy(spark):
    # made-up languages that differ in their syllables
    sounds = {"aa": ("ka", "lo", "mi"), "bb": ("schen", "ung", "ver"), "cc": ("да", "но", "ли")}
    speak = lambda lang, seed, n: " ".join("".join(random.Random(seed * 997 + i).choices(sounds[lang], k=3)) for i in range(n))
    taught = spark.createDataFrame([(speak(x, i, 30), x) for x in sounds for i in range(30)] + [(None, "aa"), ("kalo", None)], "text string, lang string")
    model = languages.train(taught)
    asked = [(speak(x, 1000 + i, 12), x) for x in sounds for i in range(20)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    found = languages.predict(spark.createDataFrame(asked, "text string, truth string"), model, "truth").collect()
    assert len(found) == len(asked) and all(r.lang_pred == r.truth for r in found)
    mixed = [speak("aa", 5, 8), speak("bb", 6, 8)]
    assert [(x, t.strip()) for x, t in languages.spans(model, " ".join(mixed))] == list(zip(("aa", "bb"), mixed))


def test_mix_comes_near_its_targets(spark, docs, rows):
    plan = mixing.plan_mix(docs).collect()
    assert Counter((r.doc_id, r["size"]) for r in plan) == Counter((r[0], len(words(r[1]))) for r in rows)
    assert all(0 <= r.copies <= 2 for r in plan)
    many = spark.createDataFrame([(i, prose(i, 5 + i % 50), None, f"s{i % 4}", None) for i in range(800)], SCHEMA)
    taken, target = Counter(), {}
    for r in mixing.plan_mix(many).collect():
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 30 for s, t in target.items())
    mixed = mixing.mix_documents(many)
    assert mixed.columns == many.columns and sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_targets_share_what_limited_sources_leave(spark):
    found = mixing.source_targets(spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long"))
    assert {r.source: r.target for r in found.collect()} == pytest.approx({"a": 20.0, "b": (315 - 20) / 3, "c": (315 - 20) * 2 / 3, None: 0.0})


def test_shards_must_fill_regions(docs):
    with pytest.raises(ValueError):
        sharding.place_documents(docs, 25)


@pytest.mark.parametrize("shards", [8, 24])
def test_shards_only_move_into_the_new_one(docs, rows, shards):
    placed = sharding.place_documents(docs, shards).collect()
    size = lambda t: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == Counter((r[0], *size(r[1])) for r in rows)
    assert all(r.grown_shard in (r.shard, shards) for r in placed)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_nearest_vectors_reach_the_exact_result(spark):
    draw = np.random.default_rng(5)
    table = draw.normal(size=(400, 8)).astype(np.float32)
    table[7] = table[8]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(table)), *odd], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_vectors.nearest_vectors(vectors, "vec_id % 20 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = {}
    for q in range(0, 400, 20):
        products = np.round(table.astype(float) @ table[q].astype(float), 12)
        exact[q] = [int(i) for i in np.lexsort((np.arange(400), -products)) if i != q][:5]
    assert found == exact


def test_nearest_vectors_in_windows_find_most(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "WINDOW_ROWS", 1)  # a tenth of each ordering, as for large tables
    table = np.random.default_rng(6).normal(size=(3000, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(vectors, "vec_id % 20 = 0").collect()}
    products = table[::20] @ table.T
    products[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    exact = {(20 * q, int(i)) for q, row in enumerate(products) for i in np.argsort(-row)[: nearest_vectors.NEAREST]}
    assert len(found & exact) >= 0.9 * len(exact)


def test_main_text_of_broken_pages():
    page = """<html><head><title>T</title><script>x = "</p>"</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie notice">We use cookies, many, many, many of them, on all of our pages, always.</div>
      <article><h1>A&amp;B</h1><p><b>First, with   some
      space,<br>and more, as ever.<p>Second one, a little longer than the first one was.<div class=comments><p>I, too, think so.</div></article>
      <footer>&copy; all, rights, reserved, for ever and ever and ever</footer>"""
    assert main_text.main_text(page) == "A&B\nFirst, with some space, and more, as ever.\nSecond one, a little longer than the first one was."
    assert main_text.main_text(None) == main_text.main_text("<nav>menu</nav>") == ""


def test_main_text_without_the_end_tag_of_the_head():
    article = "<article><h1>A</h1><p>First, with some words, and more, as ever.</article>"
    for page in (f"<head><title>T</title><body>{article}", f"<head><meta charset=utf-8><style>p {{}}</style><title>T</title>{article}"):
        assert main_text.main_text(page) == "A\nFirst, with some words, and more, as ever."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_unequal_sections(tag):
    long = [f"Paragraph {i} of the long section, with commas, and some more words." for i in range(10)]
    sections = f"<section><h2>Long</h2>{''.join(f'<p>{x}' for x in long)}</section><section><h2>Short</h2><p>Only one here.</section>"
    page = f"<body><nav><a href=/>Home</a></nav><{tag}><h1>A</h1><p>The lead.</p>{sections}<div class=comments><p>I, too, think so.</div></{tag}><footer>All rights reserved</footer>"
    assert main_text.main_text(page).split("\n") == ["A", "The lead.", "Long", *long, "Short", "Only one here."]


PROSE = [f"Paragraph {i} of the article, with commas, and some more words." for i in range(4)]
LONG_REMARKS = "".join(f"<p>Remark {i}, which is long, and has many commas, so it gets points, too." for i in range(9))


@pytest.mark.parametrize("around", ['<form id="aspnetForm">', '<div class="page-header-fixed">', '<div class="content with-sidebar">', '<form class="form">'])
def test_main_text_inside_a_doubtful_container(around):
    end = f"</{around[1:].split(' ')[0]}>"
    page = f"<body>{around}<nav><a href=/>Home</a></nav><article>{''.join(f'<p>{x}' for x in PROSE)}</article><div class=sidebar><p>Elsewhere, today</div>{end}"
    assert main_text.main_text(page).split("\n") == PROSE


def test_main_text_keeps_what_only_sounds_like_an_aside():
    sections = '<section id="related-work"><h2>Related</h2><p>Others did, too.</section><h2 id="share-prices">Prices</h2><p>They rose.'
    page = f"<body><article>{''.join(f'<p>{x}' for x in PROSE)}{sections}</article>"
    assert main_text.main_text(page).split("\n") == [*PROSE, "Related", "Others did, too.", "Prices", "They rose."]


@pytest.mark.parametrize("name", ["post-comments", "comment-list", "comments", "entry-footer", "main-menu", "share-buttons", "related-posts"])
def test_main_text_without_what_is_named_an_aside(name):
    inside = LONG_REMARKS if "comment" in name else "<p>Short, and not of interest"
    page = f'<body><article>{"".join(f"<p>{x}" for x in PROSE)}<div class="{name}">{inside}</div></article>'
    assert main_text.main_text(page).split("\n") == PROSE


def test_archives_store_repeated_payloads_once(spark, tmp_path):
    # made-up archives of both versions
    def arc(version: int, pages: list[tuple[int, bytes]]) -> bytes:
        about = f"{version} 0 x\nfields\n".encode()
        parts = [f"filedesc://x 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about]
        for number, body in pages:
            block = f"HTTP/1.1 200 OK\r\nX-Crawl-Number: {number}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
            more = "200 - - 0 x " if version == 2 else ""
            parts.append(f"\nhttp://a.example/{number} 192.0.2.1 20010203040506 text/html {more}{len(block)}\n".encode() + block)
        return b"".join(parts)

    long, short = b"WARC/1.1\r\n\r\n" + b"x" * 200, b"short"
    files = spark.createDataFrame([("one", bytearray(arc(1, [(5, long), (6, short)]))), ("two", bytearray(arc(2, [(2, long), (7, short), (8, b"")])))], "name string, content binary")
    found = web_archives.convert_archives(files, str(tmp_path / "warc"))
    digest = lambda b: hashlib.sha256(b).hexdigest()
    expected = [(2, "response", long, None), (5, "revisit", long, 2), (6, "response", short, None), (7, "response", short, None), (8, "response", b"", None)]
    same(found.select("number", "type", "payload_bytes", "payload_digest", "first_number", "date"), [(n, t, len(b), digest(b), f, "2001-02-03T04:05:06Z") for n, t, b, f in expected])
    with pytest.raises(ValueError):
        list(web_archives.parse_arc("cut", arc(1, [(1, long)])[:-9]))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (quality.rate_documents, repeated_passages.repeated_passage_digests, near_duplicates.near_duplicate_classes, tokens.token_digests, mixing.plan_mix, mixing.mix_documents, sharding.place_documents):
        assert run(none).count() == 0
    assert languages.predict(none, languages.train(none), "doc_id").count() == 0
    assert nearest_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0
    assert main_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
