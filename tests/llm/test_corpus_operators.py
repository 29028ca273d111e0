"""Corpus operators against brute-force versions, round trips and held-out
labels, on small made-up rows and on the sample tables."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import arrays, bpe, hamming, html, lines, mixing, quality, rules, sharding, simhash, toxicity
from tidemark.tables import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# made up: nulls, empty and blank texts, repeated rows and ids, white space
# beyond ASCII, control characters, a special token, one very long text
ODD = [
    (1, None), (2, ""), (3, "  a  b\n\n c \t"), (4, "x<|endoftext|> y<|endoftext|>"), (5, "  b　c  \nq  d"),
    (None, "it's we'll 12 34!!\x1c!\x85  z é  日本 語"), (6, "again and again "), (6, "again and again "),
    (7, "a\na\n\n \n \nb"), (8, "one two three four five six seven eight " * 3), (9, "long words\n" * 20_000), (1, "…  a”  b"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"row": F.lit(1), "score": F.lit("x"), "size": F.lit(None).cast("int")})


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(table_path(sf001, "documents"))


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return spark.read.parquet(table_path(sf001, "labels"))


def pairs(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def by_text(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_encoding_equals_the_tokenizer_and_decodes_back(request, table):
    from tokenizers import Tokenizer

    df, known = request.getfixturevalue(table), Tokenizer.from_str(bpe.default_tokenizer())
    found = [(r.doc_id, list(r.ids), r.decoded) for r in bpe.round_trip(df).collect()]
    expected = [(i, known.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in pairs(df)]
    assert by_text(found) == by_text(expected)


def test_decoding_replaces_broken_characters(spark):
    from tokenizers import Tokenizer

    definition = bpe.default_tokenizer()
    known = Tokenizer.from_str(definition)
    ids = [known.encode("日 a", add_special_tokens=False).ids[1:], None, []]
    found = bpe.decode(spark.createDataFrame([(i,) for i in ids], "ids array<int>"), definition).collect()
    assert [r.decoded for r in found] == [known.decode(ids[0], skip_special_tokens=False), "", ""]


def measured(text):
    """The counts of the rules, one word after the other."""
    words, seen, repeated = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_rule_measures(request, table):
    df = request.getfixturevalue(table)
    found = rules.assess(df).collect()
    assert by_text((r.doc_id, *(r[m] for m in rules.MEASURES)) for r in found) == by_text((i, *measured(t)) for i, t in pairs(df))
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_give_the_same_verdict_in_any_order(documents):
    import pyarrow as pa

    texts = pa.array([t for _, t in pairs(documents)])
    alive = np.ones(len(texts), bool)
    names = list(rules.RULES)
    assert (rules.cascade(texts, names, alive) == rules.cascade(texts, names[::-1], alive)).all()


def test_rules_drop_junk_and_keep_clean_text(documents, labels):
    found = rules.assess(documents).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in found.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def fingerprint(text, shingle=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    parts = [b" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def reachable(values, near):
    """Smallest value reachable from each, by trying all pairs."""
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a in values:
        for b in values:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in values}


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_simhash_groups(request, table):
    df = request.getfixturevalue(table)
    rows = [(i, fingerprint(t)) for i, t in pairs(df)]
    roots = reachable(sorted({f for _, f in rows}), lambda a, b: (a ^ b).bit_count() <= 2)
    low = {}
    for i, f in rows:
        if i is not None:
            low[roots[f]] = min(i, low.get(roots[f], i))
    found = [(r.doc_id, r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(df).collect()]
    assert by_text(found) == by_text((i, f, low.get(roots[f])) for i, f in rows)


@pytest.mark.parametrize("bits", [1, 2])
def test_crowded_blocks_lose_no_link(spark, bits):
    random = np.random.RandomState(3)
    values = {int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in random.randint(0, 2**62, 6) for x, y in random.randint(0, 62, (40, 2))}
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    expected = reachable(sorted(values), lambda a, b: (a ^ b).bit_count() <= bits)
    for crowd in (2, 10_000):
        roots = {r.node: r.root for r in simhash.components(simhash.links(fps, bits, crowd=crowd)).collect()}
        assert {v: roots.get(v, v) for v in values if v in roots or expected[v] != v} == {v: expected[v] for v in values if v in roots or expected[v] != v}


def without_repeats(rows, least):
    """Line dedup by one scan over all texts in order."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        split = (text or "").split("\n")
        worded = [(n, tuple(WORD.findall(line))) for n, line in enumerate(split) if WORD.search(line)]
        gone = set()
        for a in range(len(worded)):
            b = total = 0
            while total < least and a + b < len(worded):
                total += len(worded[a + b][1])
                b += 1
            if total < least:
                break
            while True:  # longer runs, until the next line begins one without this line
                run = tuple(line for _, line in worded[a : a + b])
                if run in seen:
                    gone.update(n for n, _ in worded[a : a + b])
                seen.add(run)
                if a + b == len(worded) or (total := total + len(worded[a + b][1])) - len(worded[a][1]) >= least:
                    break
                b += 1
        out[i] = "\n".join(line for n, line in enumerate(split) if n not in gone) if gone else text
    return out


def test_repeated_lines_are_deleted(documents):
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents).collect()}
    assert found == without_repeats(pairs(documents), lines.MIN_WORDS)


def test_copies_and_passages_with_short_last_lines_vanish(spark):
    long, short, own = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 60), ("b", 30), ("c", 40)))
    texts = [f"{long}\n\n{short}\nend", f"{own}\n{long}\n\n{short}\n{own}", f"{long}\n\n{short}\nend", f"{short}\nend"]
    found = lines.drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.text for r in sorted(found)] == [texts[0], f"{own}\n{own}", "", texts[3]]


def test_every_line_of_every_repeated_run_goes(spark):
    random, least = np.random.RandomState(3), 6
    kinds = ["a", "b c", "d e f", "g h i j", "k l m n o p q"]
    rows = [(i, "\n".join(kinds[k] for k in random.randint(0, 5, random.randint(1, 9)))) for i in range(150)]
    seen, expected = set(), {}
    for i, text in rows:
        split, gone = text.split("\n"), set()
        for a in range(len(split)):
            for b in range(a + 1, len(split) + 1):
                run = "\n".join(split[a:b])
                if len(run.split()) >= least:
                    gone.update(range(a, b) if run in seen else ())
                    seen.add(run)
        expected[i] = "\n".join(line for n, line in enumerate(split) if n not in gone)
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=least).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_line_dedup_of_odd_rows(odd):
    found = lines.drop_repeated_lines(odd, min_words=2)
    assert found.columns == [*odd.columns, "removed_lines"]
    rows = found.collect()
    assert len(rows) == len(ODD)
    texts = {(r.doc_id, r.removed_lines): r.text for r in rows}
    assert texts[1, 0] in (None, ODD[-1][1]) and texts[9, 19_999].strip() == "long words"


def test_mix_meets_its_targets(documents):
    found = mixing.mix(documents.where("n_chars < 20000"), [5, 2, 1], mixing.word_count())
    again = found.groupBy("doc_id").agg(F.sum("copies")).collect()
    assert sorted(again) == sorted(found.groupBy("doc_id").agg(F.sum("copies")).collect())
    totals = found.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    for r in totals:
        assert abs(r.taken - r.target) <= 0.01 * r.target + 5 and r.most <= 3 and r.target <= 3 * r.size


def test_mix_in_many_cells_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_ROWS", 100)
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        F.when(F.col("id") < 1500, 7).otherwise(F.col("id") % 40).cast("long").alias("words"),
    )
    found = mixing.mix(rows, [5, 2], F.col("words")).groupBy("source").agg(
        F.count("*").alias("n"), F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    for r in found.collect():
        assert r.n in (1000, 2000) and abs(r.taken - r.target) <= 2


def test_targets_share_what_small_sources_cannot_take():
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.targets([], []) == []


def test_shards_are_even_and_numbered(odd, documents):
    found = sharding.shard(documents, 8).select("shard", "slot", "size", "text").toPandas()
    bytes_ = found.groupby("shard")["size"].sum()
    assert len(bytes_) == 8 and bytes_.max() - bytes_.min() <= 2 * found["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert len(sharding.shard(odd, 3).collect()) == len(ODD)


def test_one_large_group_of_equal_texts_is_cut(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "same").otherwise(F.col("id").cast("string")).alias("text"))
    counts = [r["count"] for r in sharding.shard(rows, 6).groupBy("shard").count().collect()]
    assert len(counts) == 6 and max(counts) - min(counts) <= 10


def test_main_text_of_a_page():
    page = html.Page(
        "<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><ul><li>menu</ul></nav><div class='ad'>buy</div>"
        "<article><h1>T &amp; a</h1><p><b>one<br>two <i>th</i>ree<p>next  para <span class=ad>x<span>y</span></span> z</p><form>f</form>"
        "<ul><li>i<li>j</ul><div id=comments><p>first!</div></article><footer>&copy; f</footer>"
    )
    assert page.text() == "T & a\n\none two three\n\nnext para z\n\ni\n\nj"


@pytest.mark.parametrize("name", ["has-sidebar", "right-sidebar", "elementor-widget-theme-post-content", "widget", "sidebar"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_with_names_of_boxes_keep_their_article(name, tag):
    menu = "<div class=menu>" + "<a href=/>a long menu entry</a> " * 20 + "</div>"
    comments = "<div id=comments>" + "<article>what a nice story</article>" * 20 + "</div>"
    page = html.Page(f"<body>{menu}<div class='{name}'><{tag}><p>The story of the day<div class=share>Send it</div></{tag}></div>{comments}")
    assert page.text() == "The story of the day"


def test_marked_articles_count_where_they_hold_the_text():
    story, teaser = "<p>" + "The story goes on and on. " * 9, "<article><p>Another story</article>"
    told = " ".join(["The story goes on and on."] * 9)
    assert html.Page(f"<div>{story}</div>{teaser * 3}").text() == "\n\n".join([told, *["Another story"] * 3])
    assert html.Page(f"<p>Buy</p><main><header><h1>Title</h1></header><p>Lead</p><article>{story}</article><p>More</p></main>").text() == f"Title\n\nLead\n\n{told}"
    assert html.Page(f"<p>Buy</p><h2>Title</h2><article>{story}</article><p>More</p>").text() == f"Title\n\n{told}"


def test_recurring_subtrees_go_and_copied_articles_stay(spark):
    box = "<div><p>Read our magazine every day</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<body>{box}<div><p>story {i}</p></div></body>") for i in range(12)]
    rows += [(100 + i, f"https://b.example/{i}", "<body><div><p>copied story</p></div></body>") for i in range(12)]
    rows += [(200, None, None), (201, "", ""), (202, "https://c.example", f"<body>{box}")]
    found = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"story {i}" and found[100 + i] == "copied story" for i in range(12))
    assert (found[200], found[201], found[202]) == ("", "", "Read our magazine every day")


def test_templates_recur_on_a_share_of_their_host(spark):
    menu, quote = "<div><p>All our stories</p></div>", "<blockquote><p>To be or not to be</p></blockquote>"
    rows = [(i, f"https://large.example/{i}", f"{menu}<article><p>story {i}{quote if i < 12 else ''}</article>") for i in range(200)]
    rows += [(1000 + i, f"https://small.example/{i}", f"{menu}<div><p>story {i}</div>") for i in range(4)]
    found = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"story {i}" + "\n\nTo be or not to be" * (i < 12) for i in range(200))
    assert all(found[1000 + i] == f"story {i}" for i in range(4))


def test_nearest_codes_equal_a_full_scan(spark):
    random = np.random.RandomState(5)
    codes = [int(c) for c in random.randint(0, 2**62, 60)]
    codes = [c ^ (1 << int(b)) for c in codes for b in random.randint(0, 62, 5)] + [codes[0]] * 40
    table = spark.createDataFrame([*enumerate(codes), (None, 1), (9999, None)], "id long, code long")
    found = hamming.nearest(table, table.where("id % 50 = 0"), 7).orderBy("id", "rank").collect()
    expected = []
    for q in range(0, len(codes), 50):
        near = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:7]
        expected += [(q, n + 1, i, d) for n, (d, i) in enumerate(near)]
    assert [tuple(r) for r in found] == expected


@pytest.mark.parametrize("classifier, label, least", [(quality, "quality", 0.9), (toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, odd, documents, labels, classifier, label, least):
    model = classifier.fit(documents, labels)
    known = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    found = classifier.score(documents.select("doc_id", "text"), model).join(known, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (r[label] == 1) for r in found]) >= least
    scores = [r["score"] for r in classifier.score(odd, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert classifier.score(odd, classifier.fit(documents, labels.limit(0))).select("score").distinct().collect() == [(0.5,)]


@pytest.mark.parametrize("apply", [
    bpe.round_trip, rules.assess, simhash.near_duplicates, lines.drop_repeated_lines, lambda df: sharding.shard(df, 4),
    lambda df: mixing.mix(df.withColumn("source", F.lit("a")), [1], mixing.word_count()),
])
def test_empty_tables_give_empty_results(odd, apply):
    assert apply(odd.limit(0)).collect() == []


def test_a_story_with_several_addresses_stays(spark):
    # made up: a small site where three pages carry one story under other titles
    def page(n, story):
        menu = "<div class=x><div>Home and more</div></div>"
        comments = "<ol class=commentlist><li><div class=comment-body>First!</div></li></ol>"
        return (n, f"http://a.example/{n}", f"<body>{menu}<div><h1>Title {n}</h1><div><div><p>{story}</p><p>And so on.</p></div></div></div>{comments}</body>")

    rows = [page(n, f"Story number {n} is told here at some length." if n > 2 else "The same long story is told on three pages.") for n in range(20)]
    found = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title 1\n\nThe same long story is told on three pages.\n\nAnd so on." and found[9].startswith("Title 9\n\nStory number 9")
    assert not any("Home" in t or "First" in t for t in found.values())


def test_text_written_without_spaces_is_kept(spark):
    # made up: 40 different sentences, one word each, and as many long ASCII strings
    sentences = " ".join("今天天气很好我们一起去公园散步然后回家吃晚饭并且看书" + chr(0x4E00 + n) + "。" for n in range(40))
    strings = " ".join("abcdefghijklmnopqrstuvwxyz" + str(n) for n in range(40))
    found = rules.assess(spark.createDataFrame([(1, sentences), (2, strings)], "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {1: True, 2: False}


def test_hashing_many_words_takes_little_memory():
    import tracemalloc

    import pyarrow as pa

    from tidemark.llm import arrays

    words = pa.array([b"word%d" % n for n in range(200_000)], pa.large_binary())
    tracemalloc.start()
    arrays.hashes(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_free_memory_goes_back_to_the_system():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [np.ones(12_000) for _ in range(1_000)]  # 96 MB in pieces that stay with the process when freed
    last = blocks.pop()
    del blocks
    before = held()
    arrays.release_memory()
    assert before - held() > 50e6 and last[0] == 1
