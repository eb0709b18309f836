"""Corpus operators against brute force, exact round trips and held-out accuracy, on small built rows."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridpulse.llm import decontamination, jaccard_join, jobs, lattice_dedup, main_text, packing, quality, repeats, substring_dedup, token_files, toxicity, url_rules
from gridpulse.llm.session import shared_folder, ship_package
from gridpulse.llm.tokens import TextEncoder
from gridpulse.llm.words import slices

DOCS = "doc_id long, text string, part string, rest int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def texts():
    """Invented texts: shared passages, near copies, copies, and odd ones."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    draw = lambda n: list(rng.choice(vocabulary, n))
    passage, base = draw(60), draw(200)
    out = [" ".join(draw(80) + passage + draw(int(n))) for n in rng.integers(0, 200, 12)]
    for k in range(12):
        near = list(base)
        near[k * 9] = "changed"
        out.append("\n".join(near))
    out += [" ".join(base)] * 3 + [None, "", "  \n", "One", "one", "a b c", "été \x01 <|endoftext|> don't", " ".join(["same"] * 90), " ".join(draw(9000))]
    return out


@pytest.fixture
def documents(spark, texts):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(repeats.text_groups, "__defaults__", (2000,))


def _empty(documents):
    return documents.where("doc_id < 0")


def test_cut_repeats_equals_brute_force(documents, texts, small_groups):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    cut = substring_dedup.cut_repeats(documents)
    got = {r[0]: tuple(r)[1:] for r in substring_dedup.kept_words_digest(cut).collect()}
    for k, w in enumerate(words):
        gone = [any(windows[tuple(w[i : i + 35])] > 1 for i in range(max(0, j - 34), min(j, len(w) - 35) + 1)) for j in range(len(w))]
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert got[k] == (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()), k
    assert substring_dedup.cut_repeats(_empty(documents)).count() == 0


def test_near_copies_equal_brute_force(documents, texts, small_groups):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    got = sorted(map(tuple, jaccard_join.near_copies(documents).collect()))
    assert got == [(i, len(s), root[i]) for i, s in enumerate(sets)]
    assert jaccard_join.near_copies(_empty(documents)).count() == 0


def test_long_near_copies_on_both_sides_of_the_limit(spark, small_groups):
    """Sets of 300 to 3,000 shingles, whose pairs have a similarity of just under or over 0.75."""
    ship_package(spark)
    rng, texts = np.random.default_rng(6), []
    for size in (300, 700, 1500, 3000):
        base = [f"{size}w{k}" for k in rng.integers(0, 10**9, size + 4)]
        for changed in np.linspace(0, size / 25, 9).astype(int):  # a changed word changes five shingles
            other = list(base)
            for k in rng.choice(size // 5, changed, replace=False):
                other[5 * k + 4] = f"x{rng.integers(10**9)}"
            texts.append(" ".join(other))
    words = [t.split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, jaccard_join.near_copies(documents).collect())) == [(i, len(s), root[i]) for i, s in enumerate(sets)]
    assert 4 < len(set(root)) < len(root)


def test_parities_fold(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    more, _ = jaccard_join.parities(values, np.array([0, 3000]))
    few = np.bitwise_xor.reduce(more.reshape(-1, 8), axis=0)
    row = spark.createDataFrame([(more.astype(np.int64).tolist(),)], "parity array<long>")
    assert row.select(jaccard_join.folded(F.col("parity"), F.lit(8))).first()[0] == few.astype(np.int64).tolist()
    apart = [jaccard_join.parities(x, np.array([0, 1500]))[0] for x in (values[:1500], values[1500:])]
    assert 7 * sum(int(x).bit_count() for x in apart[0] ^ apart[1]) > 3000


def test_segments_leave_room_for_every_allowed_difference():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 64, 256, 257, 600, 5000):
        sets, bounds = np.sort(rng.integers(0, 2**63, size, dtype=np.uint64)), np.array([0, size])
        for band in jaccard_join._two_bands(np.array([size])):
            if band[0] >= 0:
                keys, _ = jaccard_join.segment_keys(sets, bounds, band)
                assert len(keys) > jaccard_join.allowed(np.array([size]), jaccard_join.bands()[0][band])[0]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_benchmark_search_equals_brute_force(spark, documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    passage = " ".join(words(texts[0])[70:100])
    items = [(1, passage.upper()), (2, "one"), (3, None), (4, "!!"), (5, "b, c"), (5, "b, c"), (6, " ".join(words(texts[1])[:10]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark(documents, benchmark).collect()}
    for k, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for item, text in items:
            v = words(text)
            size = min(10, len(v))
            for i in range(len(v) - size + 1 if v else 0):
                for j in range(len(w) - size + 1):
                    if w[j : j + size] == v[i : i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        assert (got[k].n_words, got[k].n_hit, got[k]["items"]) == (len(w), len(hit), sorted(found)), k
        edges = [x for span in got[k].spans for x in span]
        assert edges == sorted(set(edges)) and {j for a, b in got[k].spans for j in range(a, b)} == hit, k
    assert got[0].longest == 30
    assert decontamination.find_benchmark(documents, benchmark.where("item_id = 3")).where("n_hit > 0").count() == 0


def test_tokens_survive_packing_and_files(spark, documents, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    path = f"{shared_folder(spark)}/tokens-test-{os.urandom(4).hex()}"
    token_files.write_token_files(documents, path, jobs.tokenizer_file(), end_id=1)
    files = token_files.read_token_files(spark, path)
    assert [r.tokens for r in files.orderBy("doc_id").collect()] == [x + [1] for x in ids]
    start = np.concatenate([[0], np.cumsum([len(x) + 1 for x in ids])])
    got = sorted(map(tuple, token_files.token_positions(files).collect()))
    assert got == [(k, start[k], len(x) + 1, zlib.crc32(np.array(x + [1], "<u4"))) for k, x in enumerate(ids)]

    pieces = packing.pack_documents(documents, jobs.tokenizer_file(), end_id=2, length=256).collect()
    for k, x in enumerate(ids):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == x + [2]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own).bit_count() == 1


def test_written_out_end_marks_are_encoded_as_the_tokenizer_does():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    texts = ["one <|ENDOFTEXT|> two", "one <|endoftext|> two", "<|endof", "text|>", "", "a<|startoftext|>B <|endoftext|>", "<|endoftext|>", "three"]
    some = next(slices(pa.array(texts)))
    ids, bounds = TextEncoder(jobs.tokenizer_file()).encode(some)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_key(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_classifiers_on_held_out_documents(spark, data_root):
    scored = {"toxic": jobs.toxicity_scores, "quality": jobs.quality_scores}
    folder = os.path.join(data_root, "sf0.1")
    for label, job in scored.items():
        rows = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
        right = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.97, label


def test_rules_tell_kinds_apart_that_come_late_in_the_sample():
    kind = np.repeat([0, 1, 2, 3, 4], [2400, 400, 400, 400, 400])
    values = np.zeros((len(kind), len(quality.STATISTICS)))
    for k in range(1, 5):
        values[kind == k, k] = 1
    labels = np.where(kind == 0, np.arange(len(kind)) % 2, kind % 2).astype(float)
    rules, bias = quality.fit_rules(values, labels)
    total = bias + sum(rule.weight * rule.holds(values) for rule in rules)
    assert ((total > 0) == (labels == 1))[kind > 0].all()


def test_toxicity_learns_from_distinct_features_without_texts(documents, texts):
    found = toxicity.examples(documents.withColumn("label", F.lit(1)))
    assert found.columns == ["doc_id", "label", "features"]
    got = {r.doc_id: r.features for r in found.collect()}
    for k, text in enumerate(texts):
        assert got[k] == np.unique(toxicity.features(next(slices(pa.array([text or ""]))))[0]).tolist(), k


def test_scores_of_odd_texts(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = quality.with_quality(documents, quality.fit(documents, labels))
    scored = scored.withColumn("toxic", toxicity.toxicity("text", toxicity.fit(documents, labels)))
    assert scored.where("score between 0 and 1 and toxic = 0.5").count() == documents.count()


def test_url_rules(spark):
    ship_package(spark)
    cases = {  # made-up addresses
        "http://A.Example.NET/en/x?q#f": "allow example.net/en/", "http://net/": "block net/", "http://x.net": "allow None",
        "http://badexample.com/de/": "allow None", "https://m.example.com/de/a": "block example.com/de/", "http://a.org/fr": "allow None",
        "http://a.org/x.net/": "allow None", "http://free-bets.com/a": "block None", "no scheme": "allow None", None: "allow None", "://": "allow None",
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: f"{r.verdict} {r.rule}" for r in url_rules.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))


@pytest.mark.parametrize("kind, block, small", [("double", 2000, 32), ("float", 2, 32), ("double", 3, 0)])
def test_linked_vectors_equal_brute_force(spark, monkeypatch, kind, block, small):
    ship_package(spark)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    chain = base[20] + np.arange(12)[:, None] * 0.12 * rng.normal(size=16)  # neighbours are linked, the ends are not
    vectors = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.05, base[:3], chain, chain, np.zeros((1, 16))])
    vectors = vectors.astype(np.float32).astype(float)
    vectors[5, 3] = 0.0
    rows = [(i, v.tolist(), int(i % 2 == 0)) for i, v in enumerate(vectors)]
    rows += [(99, [-0.0 if x == 0 else x for x in rows[5][1]], rows[5][2])]
    odd = [(100, None, 1), (101, [None, 1.0], 1), (102, [float("nan")] * 16, 1), (103, base[0].tolist(), None), (104, [1.0], 1), (105, [], 0)]
    monkeypatch.setattr(lattice_dedup, "BLOCK", block)
    monkeypatch.setattr(lattice_dedup, "SMALL", small)
    table = spark.createDataFrame(rows + odd, f"vec_id long, embedding array<{kind}>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice_dedup.link_vectors(table).collect()}

    links = {i: {j for j, w, m in rows if j != i and m == l and any(v) and any(w) and _cosine(v, w) >= 0.98} for i, v, l in rows}
    expected = {r[0]: (0, r[0], True) for r in odd}
    for i in links:
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        expected[i] = (len(links[i]), min(reached), min(reached) == i)
    assert got == expected
    assert lattice_dedup.link_vectors(table.where("vec_id < 0")).count() == 0


def _cosine(v, w):
    return np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)


@pytest.mark.parametrize("size", [64, 384])
def test_pairs_at_the_limit_share_a_cell(size):
    rng = np.random.default_rng(size)
    one, other = rng.normal(size=(2, 20000, size))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (other * one).sum(axis=1)[:, None] * one
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1)[:, None]
    label = np.zeros(len(one), np.int64)
    a, b = (lattice_dedup.cells(x, label, 0.98) for x in (one, other))
    assert (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.98


def test_main_text():
    article = "<h1>T &amp; U</h1><p>One, two,\n three<br>four<p>Five</p>"
    around = "<nav><a>Menu</a></nav><div class='sidebar'><p>Side</p></div>{}<div id=comments><p>Nice, very nice</p></div><footer>F</footer>"
    for page in (f"<article>{article}</article>", f"<div>{article}</div>"):
        assert main_text.main_text(around.format(page)) == "T & U\n\nOne, two, three four\n\nFive"
    assert [main_text.main_text(x) for x in ("", "<p", "<script>a<b</script>", "<!-- x")] == [""] * 4


def test_main_text_leaves_out_what_is_not_read():
    """Elements that hold no text of the page end only at their own end tag."""
    page = "<article><p>One sentence that reads like a text.</p>{}<p>Another one of the kind.</p></article>"
    for hidden in (
        '<script>var a="<style>x</style>"; track(a);</script >', "<svg><title>icon</title><text>drawn</text></svg>",
        "<template><style>p {}</style><p>slot</p></template>", "<noscript><iframe src=x></iframe>Switch scripts on</noscript>",
    ):
        assert main_text.main_text(page.format(hidden)) == "One sentence that reads like a text.\n\nAnother one of the kind.", hidden


def test_main_text_of_very_deep_pages():
    start = time.monotonic()
    assert main_text.main_text("<div>" * 100_000 + "<p>A sentence at the bottom of it all.</p>" + "</section></div>" * 50_000).startswith("A sentence")
    assert time.monotonic() - start < 5


def test_main_text_of_odd_tables(spark):
    ship_package(spark)
    pages = spark.createDataFrame([(1, "u", None, 1), (1, "u", None, 1), (2, None, "<p>Some text, as it stands.", 2)], "page_id long, url string, html string, text int")
    assert sorted(r["text"] for r in main_text.extract_main_text(pages).collect()) == ["", "", "Some text, as it stands."]
    assert main_text.extract_main_text(pages.where("page_id < 0")).count() == 0


def test_main_text_keeps_article_parts_whose_names_sound_like_asides():
    parts = ["It began small, with one shop.", "Many were helped by it.", "Then it grew."]
    page = """<main><div class="elementor-widget"><p>{}</p></div><section id="social-impact"><h2>Impact</h2><p>{}</p></section>
        <div class="elementor-widget"><p>{}</p></div><div class="social"><a>Share</a> <a>Send</a></div><div class="promo">Offers</div>
        <div class="comments-area"><p>Nice, very nice.</p></div></main>"""
    assert main_text.main_text(page.format(*parts)).split("\n\n") == [parts[0], "Impact", *parts[1:]]


def test_main_text_of_open_heads_and_page_wide_forms():
    body = "<nav>Menu</nav><div><p>It began small, with one shop.</p><p>Then it grew.</p></div><form class=search><p>Your name</p></form>"
    expected = "It began small, with one shop.\n\nThen it grew."
    for page in ("<html><head><title>T</title><meta charset=utf-8><body>{}", "<head><link rel=icon href=i>{}", "<head></head><body><form id=aspnetForm>{}</form></body>"):
        assert main_text.main_text(page.format(body)) == expected, page


def test_main_text_keeps_all_sections_of_an_unmarked_article():
    parts = ["It began small, with one shop, " * 9 + "and grew.", "Then came others, from near and far, " * 5 + "and stayed.", "It closed.", "By a guest"]
    rows = "".join(f"<div><div><p>{x}</p></div></div>" for x in parts)
    menu = "<div><a>Home</a> <a>News</a></div>"
    page = f"<body>{menu}<div>{rows}</div><div>{menu}</div><div>© 2020 A shop. All rights reserved.</div></body>"
    assert main_text.main_text(page) == "\n\n".join(parts)


def test_pipeline_keeps_columns_and_runs_to_the_end(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
