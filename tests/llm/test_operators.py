"""The text operators against brute-force versions and round trips, on rows made up for the tests."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from chipreg.llm import decontamination, embeddings, fuzzy_lines, mixing, quality, repeats, reply_trees, simhash, site_style, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    shared = made_up_text(rng, 30)
    texts = [made_up_text(rng, 60) for _ in range(12)]
    texts += [texts[0], texts[1] + " " + shared, shared + " " + texts[2], None, "", " \t\n", "one", "a b " * 50, texts[0], "é ñ " + shared]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 5 else None, 0, 1) for i, t in enumerate(texts)], DOCS)


def components(count, links):
    low = list(range(count))
    for _ in range(count):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_repeated_passages_match_brute_force(docs):
    seen, expected = set(), {}
    for row in docs.orderBy("doc_id").collect():
        words = (row.text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            block = tuple(words[i: i + 20])
            gone |= set(range(i, i + 20)) if block in seen else set()
            seen.add(block)
        expected[row.doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs).collect()}
    assert got == expected


def test_factors_cover_what_goes_and_name_an_earlier_place_of_the_same_words(spark, docs):
    # Made-up texts: one joins the parts of two others, and one repeats its own words.
    rng = random.Random(21)
    a, b, c = (made_up_text(rng, 50) for _ in range(3))
    more = [(50, a), (51, b), (52, f"{a} {b}"), (53, f"{c} x {c}"), (54, f"{a[:150]} {a[:150]} {c}")]
    docs = docs.unionByName(spark.createDataFrame([(i, t, "en", "s", 0, 1) for i, t in more], DOCS))
    words = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, row in found.items():
        assert sum(f.end - f.start for f in row.factors) == row.n_removed
        for f in row.factors:
            assert (f.source_id, f.source_at) < (i, f.start)
            assert words[f.source_id][f.source_at: f.source_at + f.end - f.start] == words[i][f.start: f.end]
    assert [tuple(f) for f in found[52].factors] == [(0, 50, 50, 0), (50, 100, 51, 0)]
    assert [tuple(f) for f in found[53].factors] == [(51, 101, 53, 0)]


def test_a_row_delivered_twice_is_no_repeat_of_itself(spark):
    text = made_up_text(random.Random(22), 40)
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.without_repeats(rows).collect()) == [(1, 0), (1, 0), (2, 40)]


def test_fingerprint_groups_match_all_pairs(docs):
    rows = sorted(simhash.near_duplicates(docs).collect())
    prints = [int(r.fingerprint, 16) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert [r.component_id for r in rows] == components(len(rows), links)


def test_close_fingerprints_are_connected_in_crowded_and_small_groups(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(63), n))
    prints = sorted({centre, *(flip(centre, rng.randint(1, 3)) for _ in range(250)), *(flip(x, 2) for x in [rng.getrandbits(63) for _ in range(5)] for _ in range(3))})
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in prints], "fp long")).collect()
    place = {x: i for i, x in enumerate(prints)}
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
    assert components(len(prints), [(place[r.a], place[r.b]) for r in links]) == components(len(prints), close)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    near = centres[rng.integers(0, 6, 80)] + rng.normal(size=(80, 8)) * 0.12
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(80, near[3].tolist()), (81, None), (82, [0.0] * 8), (83, [float("nan")] * 8), (84, [1.0, None] * 4), (85, [])]
    unit = np.concatenate([near, near[3:4]])
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = components(81, list(zip(*np.nonzero(linked)))) + [81, 82, 83, 84, 85]
    got = sorted(embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    assert [(r.vec_id, r.n_links, r.component_id) for r in got] == [(i, int(linked[i].sum()) if i < 81 else 0, low[i]) for i in range(86)]


def test_links_across_borders_are_found_in_whatever_direction_they_lie(spark, monkeypatch):
    # Made-up vectors on an arc: all links lie along it, straight across the borders.
    monkeypatch.setattr(embeddings, "CELL_ROWS", 40)
    angle = np.random.default_rng(4).uniform(0, np.pi, 400)
    vectors = np.zeros((400, 64))
    vectors[:, 3], vectors[:, 40] = np.cos(angle), np.sin(angle)
    links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert [r.n_links for r in sorted(embeddings.linked_vectors(df).collect())] == links.tolist()


def test_small_cells_find_nearly_all_links_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 60)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 24))
    vectors[700:] = vectors[rng.integers(0, 700, 800)] + rng.normal(size=(800, 24)) * rng.uniform(0.05, 0.35, (800, 1))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in sorted(embeddings.linked_vectors(df).collect())])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum() > 0


def test_benchmark_passage_is_found_with_replaced_words(spark, docs):
    item = made_up_text(random.Random(8), 40)
    words = item.upper().split()
    words[7] = words[21] = "other,"
    leaky = spark.createDataFrame([(100, "before " + " ".join(words) + " after", "en", "s", 0, 1)], DOCS)
    benchmark = spark.createDataFrame([(5, item), (4, item), (6, None), (7, "too short")], "item_id long, text string")
    both = docs.unionByName(leaky)
    assert [(r.doc_id, r.item_id, r.n_equal) for r in decontamination.benchmark_passages(both, benchmark).collect()] == [(100, 4, 38)]
    by_id = lambda df: {r.doc_id: r for r in df.collect()}
    assert by_id(decontamination.without_benchmark(both, benchmark)) == by_id(docs)


def test_near_equal_lines_leave_one(spark):
    line = made_up_text(random.Random(9), 30)
    rows = [(1, f"first\n{line}\n\nend"), (2, f"{line[:-1]}z\nother words here"), (3, line), (4, None), (5, "")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other words here", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_similar_lines_are_found_among_many_with_a_long_common_part(spark):
    # Made-up lines: all share a long part, and each has one copy with three other characters.
    rng = random.Random(12)
    common = made_up_text(rng, 50)
    own = [made_up_text(rng, 18) for _ in range(700)]
    copies = [f"{x[:10]}#{x[11:30]}#{x[31:50]}#{x[51:]}" for x in own]
    rows = [(i, f"{common} {x}") for i, x in enumerate(own + copies)]
    removed = {r.doc_id for r in fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert removed <= set(range(700, 1400)) and len(removed) >= 690


def test_one_changed_character_leaves_short_lines_similar():
    line = "The quick brown fox jumps over the lazy dog and runs into the wood"
    a, b = fuzzy_lines.linked_lines(pa.array([line, f"{line[:30]}#{line[31:]}"]), np.array([2]))
    assert (a.tolist(), b.tolist()) == ([0], [1])


@pytest.mark.parametrize(("shared", "least", "most"), [(178, 0.99, 1), (67, 0, 0.04)])  # of 200 shingles: similarity 0.8 and 0.2
def test_similar_lines_share_a_band_and_others_hardly_ever(shared, least, most):
    hashes = np.random.default_rng(3).integers(0, 2**64, (4000, 400 - shared), dtype=np.uint64)
    a, b = hashes[:, :200].copy(), np.concatenate([hashes[:, :shared], hashes[:, 200:]], axis=1)
    first = np.arange(4000) * 200
    (keys, _), (others, _) = fuzzy_lines.band_keys(a.reshape(-1), first), fuzzy_lines.band_keys(b.reshape(-1), first)
    assert least <= (keys == others).any(axis=1).mean() <= most


def test_links_connect_exactly_the_similar_lines_of_each_group():
    rng = random.Random(15)
    texts, ends = [], []
    for _ in range(60):
        base = [made_up_text(rng, rng.randint(1, 12)) for _ in range(rng.randint(1, 3))]
        for _ in range(rng.randint(2, 12)):
            line = list(rng.choice(base))
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice("abcé")
            texts.append("".join(line))
        ends.append(len(texts))
    sets = [{t[i: i + 5] for i in range(max(1, len(t) - 4))} for t in texts]
    group = np.searchsorted(ends, np.arange(len(texts)), "right")
    similar = [(i, j) for i in range(len(texts)) for j in range(i) if group[i] == group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    a, b = fuzzy_lines.linked_lines(pa.array(texts), np.array(ends))
    links = [(max(x), min(x)) for x in zip(a.tolist(), b.tolist())]
    assert set(links) <= set(similar)
    assert components(len(texts), links) == components(len(texts), similar)


def test_flow_repeats_nothing_while_text_is_left():
    sets = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    assert mixing.least_repeated_flow(sets, {"a": 100, "b": 110}, 2) == [100, 100, 10]
    assert sum(mixing.least_repeated_flow(sets, {"a": 250, "b": 60}, 2)) == 310


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mixed_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), rel=0.1)


def test_reply_tree_takes_the_best_branch_and_reads_back(spark):
    # Made-up replies; one imitates the format's own marks.
    rows = [("t", 1, None, "user", "\\### a: </turn> ####", 0.0), ("t", 2, 1, "assistant", "worse", 0.1), ("t", 3, 1, "a: b", "x\\", 0.9), ("t", 4, 3, "assistant", None, 0.9)]
    done = reply_trees.best_conversations(spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double"))
    row = done.select("leaf_id", reply_trees.read_turns(done.formatted).alias("turns"), reply_trees.loss_text(done.formatted, done.loss_spans).alias("loss")).first()
    assert (row.leaf_id, [tuple(t) for t in row.turns], row.loss) == (4, [("user", rows[0][4]), ("a: b", "x\\"), ("assistant", "")], "")


def test_archives_read_back_and_salvage(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a/", "x"), (1, "http://b/", "x"), (2, None, None)], "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert got == {1: (1, digest(b"x"), "response", None), 2: (0, digest(b""), "response", None), 3: (1, digest(b"x"), "revisit", 1)}
    record = lambda i: warc._record(i, "http://a/", b"text %d" % i, digest(b"text %d" % i), None, "2026-01-01T00:00:00Z")
    packed = [gzip.compress(record(i)) for i in range(3)]
    # A middle record is damaged on purpose, once in each form.
    for data in (packed[0] + packed[1][:20] + b"?" + packed[1][21:-9] + packed[2], record(0) + record(1).replace(b"text", b"tExt") + record(2)):
        found = list(warc.salvage(data))
        assert [x[3] for x in found if not x[4]] == [b"text 0", b"text 2"] and sum(bool(x[4]) for x in found) == 1


def test_page_text_is_the_article():
    page = """<html><head><title>T</title></head><body><header>top</header><nav>menu</nav><article><h1>A &amp; B</h1><p>one <b>two</b>
    <br>three<p>four<div class="comments"><p>no</div><script>"</p>"</script></article><div class="cookie-notice">ok?</div></body>"""
    assert site_style.main_text(page, set()) == "A & B\none two three\nfour"
    assert site_style.main_text("", set()) == "" and site_style.main_text("a < b", set()) == "a < b"


def test_notice_that_differs_on_a_few_pages_is_cut(spark):
    # Made-up pages of one host, without an element or a name that tells what is the article.
    notices = ["Open all week"] * 36 + [f"Closed on day {i}" for i in range(4)]
    rows = [(i, f"http://a.example/{i}", f"<body><div class='top'>{x}</div><div class='text'>Story {i}</div></body>") for i, x in enumerate(notices)]
    got = site_style.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(40)}


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(6)
    texts = [(i, made_up_text(rng, 40) if i % 4 else made_up_text(rng, 40).upper().replace(" ", "!! ")) for i in range(600)] + [(600, None), (601, "")]
    rows = quality.quality_scores(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == 602 and np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for job in (repeats.without_repeats, simhash.near_duplicates, fuzzy_lines.without_repeated_lines, mixing.mixed_sources):
        assert job(none).count() == 0


def test_short_items_are_found_with_as_many_replaced_words_as_long_ones(spark):
    rng = random.Random(14)
    word = lambda: "".join(rng.choices("ijklmnop", k=7))
    items = {n: [word() for _ in range(n)] for n in range(1, 16)}
    docs, expected = [], set()
    for n, words in items.items():
        for wrong in ([], *([i] for i in range(n)), *([i, j] for i in range(n) for j in range(i))):
            text = [word() if i in wrong else w for i, w in enumerate(words)]
            if len(wrong) * 5 <= min(n, 13) and (n <= 13 or len(wrong) < 2):
                expected.add((len(docs), n))
            elif n > 13:
                continue  # a part of a long item may still be similar
            docs.append((len(docs), f"{word()} {' '.join(text)} {word()}"))
    got = decontamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert found <= expected and {x for x in expected if x[1] not in (11, 12, 13)} <= found
    assert len(found) >= 0.97 * len(expected)


def test_text_outside_a_small_article_is_kept(spark):
    page = "<body><nav>menu</nav><article>Read this too</article><div class='story'><p>{}</p><p>Share it</p></div></body>"
    assert site_style.main_text(page.format("A story"), set()) == "Read this too\nA story\nShare it"
    # Made-up pages of one host that all show the same teaser in their article.
    rows = [(i, f"http://a.example/{i}", page.format(f"Story {i}").replace("<p>Share it</p>", "")) for i in range(40)]
    got = site_style.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(40)}


def test_records_before_the_damage_of_one_packed_stream_are_kept():
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    texts = [random.Random(i).randbytes(2000) for i in range(50)]
    packed = gzip.compress(b"".join(warc._record(i, "http://a/", t, digest(t), None, "2026-01-01T00:00:00Z") for i, t in enumerate(texts)))
    after = gzip.compress(warc._record(99, "http://a/", b"next", digest(b"next"), None, "2026-01-01T00:00:00Z"))
    # The stream is damaged on purpose near its end, or cut off there.
    for data in (packed[:-3000] + b"\xff" * 40 + packed[-2960:] + after, packed[:-3000] + after, packed[:-3000]):
        found = list(warc.salvage(data))
        whole = [x[3] for x in found if not x[4]]
        assert whole[:47] == texts[:47] and (b"next" in whole) == data.endswith(after)
        gaps = [(x[0], x[0] + x[1]) for x in found if x[4]]
        assert gaps and all(a < b <= len(data) for a, b in gaps)
