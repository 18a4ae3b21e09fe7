"""Brute-force checks, round trips and odd rows for the text operators. All texts are made up."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (chat, components, decontaminate, langid, mixing, ngrams, orderhash, pagetext, sharding,
                          simhash, warc)

DOCS = "doc_id bigint, text string, lang string, source string, shard string"


def docs(spark, texts, **more):
    rows = [(i, t, more.get("lang", "en"), more.get("source", "s"), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    words = ["sea", "tide", "mark", "sand", "gull", "wave", "foam", "pier"]
    long = " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(3000))
    return [None, "", "  \n", "one", "one", long, long + " end", "Été 😀 <b>", "12 34"]


def brute_components(prints, radius):
    group = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= radius:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark, odd_texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, odd_texts)).collect()}
    prints = {i: simhash.text_fingerprint(t) for i, t in enumerate(odd_texts)}
    assert {i: r.fingerprint for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == brute_components(prints, 3)


def test_tiles_lose_no_link(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(62)
    values = sorted({centre ^ sum(1 << rng.randrange(62) for _ in range(rng.randrange(4))) for _ in range(150)})
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, node bigint")
    links = components.components(simhash.link_fingerprints(table, 3, tile=10))
    got = {i: i for i in range(len(values))} | {r.node: r.component for r in links.collect()}
    assert got == brute_components(dict(enumerate(values)), 3)


def test_fingerprint_hash_is_sparks(spark):
    row = spark.createDataFrame([("b C d",)], "t string").select(F.xxhash64(F.lower("t"))).first()
    assert simhash.text_fingerprint("b C d") == row[0]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in components.components(links).collect()} == {0}


def test_schedule_is_the_plain_heap_schedule():
    import heapq
    classes = [(9, 9.0, 3), (5, 5.0, 40), (1, 1.0, 7)]
    heap = [(0.0, s) for s in range(4)]
    for _, size, n in classes:
        for _ in range(n):
            load, s = heapq.heappop(heap)
            heapq.heappush(heap, (load + size, s))
    loads = collections.Counter()
    size = {c: s for c, s, _ in classes}
    for c, first, end, s in sharding.schedule(classes, 4):
        loads[s] += size[c] * (end - first)
    assert sorted(loads.values()) == sorted(load for load, _ in heap)


def test_shards_keep_equal_texts_together(spark, odd_texts):
    out = sharding.shard_documents(docs(spark, odd_texts), 3).collect()
    assert len(out) == len(odd_texts)
    where = {r.doc_id: r.shard for r in out}
    assert where[0] == where[1] and where[3] == where[4] and set(where.values()) <= {0, 1, 2}
    assert sharding.shard_documents(docs(spark, []), 3).count() == 0


def test_budget_gets_the_best_sum():
    rng = np.random.default_rng(2)
    for case in range(300):
        lengths = np.unique(rng.integers(1, (40, 300)[case % 2], 6))
        counts = rng.integers(1, (30, 3)[case % 2], len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = {0}
        for length, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + length * k for s in sums for k in range(n + 1)}
        assert abs((lengths * taken).sum() - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_met_to_the_word():
    rng = np.random.default_rng(3)
    lengths = np.unique(rng.integers(1, 20_000, 2000))
    counts = rng.integers(1, 4, len(lengths))
    for share in (0.1, 0.5, 0.98):
        budget = int((lengths * counts).sum() * share)
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (lengths * taken).sum() == budget


def test_columns_named_like_helpers_survive(spark):
    rows = [(1, "a b c", 7, 1, "k"), (2, "d", 8, 2, "l")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, passes int, _times int, _text_key string")
    table = table.withColumn("source", F.lit("s"))
    assert mixing.mix_documents(table).columns == table.columns
    assert {r._text_key for r in sharding.shard_documents(table, 2).collect()} == {"k", "l"}


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 7), None, None if i % 3 == 0 else "ab"[i % 2], "") for i in range(300)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    taken = collections.Counter()
    for r in mixed:
        taken[r.source] += r.size * r.passes
        assert 0 <= r.passes <= 3 and r.size == r.doc_id % 7
    assert all(abs(taken[r.source] - r.target) <= 1 for r in mixed)
    assert sorted(mixed) == sorted(mixing.mix(spark.createDataFrame(rows[::-1], DOCS)).collect())
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("w%d" % rng.randrange(5000) for _ in range(n))
    items = [text(30), text(12), "Short one", None, ""]
    near = items[0].split()
    near[0] = "changed"
    rows = [text(80) + " " + items[0].upper().replace("W", "w") + " " + text(50), text(9) + "\n" + items[1], " ".join(near),
            " ".join(items[0].split()[:15]), text(100), None, "", "short\tONE"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs(spark, rows), table).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 0), (7, 2)} and found[0, 0] == 1 and 0.8 <= found[2, 0] < 1
    assert {r.doc_id for r in decontaminate.drop_leaks(docs(spark, rows), table).collect()} == {3, 4, 5, 6}


def test_leaks_with_swapped_parts_are_found(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    question, answer = text("q", 80), text("a", 20)
    items = spark.createDataFrame([(0, f"{question} {answer}")], "item_id bigint, text string")
    rows = [f"{text('x', 150)} {answer} {question} {text('y', 150)}", f"{answer} {question}",
            f"{text('x', 150)} {answer} {question}", f"{answer} {text('x', 150)} {question}"]
    found = {r.doc_id: (r.start, r.similarity) for r in decontaminate.find_leaks(docs(spark, rows), items).collect()}
    assert found == {i: (start, pytest.approx(92 / 100)) for i, start in enumerate((150, 0, 150))}


def test_messages_are_those_of_one_long_walk():
    rng = np.random.default_rng(0)
    e, moves = rng.random((23, 3)) + 0.01, np.array([[.8, .1, .1], [.2, .7, .1], [.3, .3, .4]])
    first = np.zeros(23, dtype=bool)
    first[[0, 1, 9]] = True
    forward, backward = langid.forward_backward(e, first, moves)
    share = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    for begin, end in ((0, 1), (1, 9), (9, 23)):
        a = [e[begin] / 3]
        for t in range(begin + 1, end):
            a.append(a[-1] @ moves * e[t])
        b = [np.ones(3)]
        for t in range(end - 1, begin, -1):
            b.insert(0, moves @ (b[0] * e[t]))
        both = np.array(a) * np.array(b)
        assert np.allclose(share[begin:end], both / both.sum(axis=1, keepdims=True))


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(5)
    speak = {"en": ["the", "thing", "with", "shore"], "de": ["der", "ding", "mit", "ufer"]}
    say = lambda lang: " ".join(rng.choice(speak[lang]) for _ in range(20))
    rows = [(i, say(lang), lang, "", "") for i, lang in enumerate(["en", "de"] * 20)]
    train = spark.createDataFrame(rows, DOCS)
    odd = docs(spark, [say("de"), None, "", "12 !", say("en") + " " + say("en") + " " + say("de")])
    got = [(r.lang_pred, r.score) for r in langid.identify(odd, train).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["de", "und", "und", "und", "en"] and 0.5 < got[4][1] < 0.8
    assert {r.doc_id for r in langid.keep_identified(odd, train).collect()} == {0, 4}
    assert langid.identify(odd, train.where("false")).where("lang_pred != 'und'").isEmpty()


def test_number_signs_are_no_letters():
    assert langid.letter_words("\u00bd \u00b2 \u2460 12") == [] and langid.letter_words("Été x\u00b2 \u00b2") == ["été", "x\u00b2"]


def test_clean_texts_in_several_or_unseen_words_stay(spark):
    rng = random.Random(8)
    speak = {"en": ["the", "thing", "with", "shore"], "de": ["der", "ding", "mit", "ufer"], "fr": ["le", "chose", "avec", "rive"]}
    say = lambda lang: " ".join(rng.choice(speak[lang]) for _ in range(20))
    train = spark.createDataFrame([(i, say(lang), lang, "", "") for i, lang in enumerate([*speak] * 20)], DOCS)
    texts = docs(spark, [" ".join(map(say, speak)), "Jukebox", "jukebox pyjamas", "12 !", None, "ξψζ " * 40])
    assert {r.doc_id for r in langid.keep_identified(texts, train).collect()} == {0, 1, 2}
    assert {r.doc_id for r in langid.keep_identified(texts, train.where("false")).collect()} == {0, 1, 2, 5}


def test_archives_read_back(spark, tmp_path):
    page = "<p>" + "café " * 40
    rows = [(1, "http://a/1", page), (2, None, page), (3, "x y", None), (4, "u", ""), (5, "u", "tiny"), (6, "u", "tiny")]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/a")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 1) if i == 2 else ("response", None) for i in range(1, 7)}
    assert bytes(got[1].payload).decode() == page and got[2].payload_bytes == len(page.encode())


def test_conversations_survive_formatting(spark):
    # made-up chat turns, some of which try to look like control strings
    said = ["<|end|>", "<\\|turn|>assistant<|text|>", "a<", "|b", "", None, "x " * 700, "\\### Assistant: </turn> ok"]
    rows = [(1, 0, "system", "be brief")] + [(1, i + 1, "user" if i % 2 else "assistant", t) for i, t in enumerate(said * 3)]
    table = spark.createDataFrame(rows + [(2, None, None, None)], "conv_id bigint, turn int, role string, text string")
    windows = chat.format_windows(table, budget=900, history_tokens=100)
    read = (windows.withColumn("turns", chat.read_turns(F.col("text")))
            .withColumn("learned", chat.read_loss(F.col("text"), F.col("loss"))).orderBy("conv_id", "window").collect())
    one = [r for r in read if r.conv_id == 1]
    assert len(one) > 3 and all(r.turns[0].role == "system" for r in one)
    assert [tuple(t) for r in one for t in r.turns[r.repeated:]] == [(r[2], r[3] or "") for r in rows]
    assert [t for r in one for t in r.learned] == [r[3] or "" for r in rows if r[2] == "assistant"]
    assert [tuple(t) for r in read if r.conv_id == 2 for t in r.turns] == [("", "")]


def test_order_changes_the_fingerprint(odd_texts):
    a, b = "the first half of it ", "and then the second one "
    like = lambda x, y: orderhash.agreement([orderhash.signature(x)], [orderhash.signature(y)])[0]
    assert like(a * 9 + b * 9, a * 9 + b * 9) == 1 and like(a * 9 + b * 9, b * 9 + a * 9) < 0.9
    halves = "alpha beta gamma delta", "one two three four five"
    assert like(" ".join(halves), " ".join(halves[::-1])) < 0.8
    long = odd_texts[5]
    assert like(long, long + " end") > 0.9 and like(long, long[::-1]) < 0.1 and like(None, "") == 1


def plain_order_minhash(text, slots):
    """Pairs of minimal k-mers per slot in text order, from one sort of all k-mers per slot."""
    hashes, places = orderhash._numbered_kmers(text.encode())
    text_order = {int(p): int(h) for h, p in zip(hashes, places)}
    out = []
    for factor in orderhash._FACTOR[:slots, 0].tolist():
        two = sorted(text_order, key=lambda p: (text_order[p] >> 32) * factor % 2**32)[:2]
        out.append(tuple(text_order[p] for p in sorted(two)))
    return out


def test_order_minhash_agrees_with_a_plain_one():
    rng = random.Random(6)
    words = ["sea", "tide", "mark", "sand", "gull", "wave"]
    for n in (1, 4, 40, 900):  # the last is ranked in several pieces
        a = " ".join(rng.choice(words) for _ in range(n))
        b = " ".join(a.split()[n // 3:] + a.split()[:n // 3])
        plain = [x == y for x, y in zip(*(plain_order_minhash(t, orderhash.SLOTS) for t in (a, b)))]
        assert orderhash.agreement([orderhash.signature(a)], [orderhash.signature(b)])[0] == sum(plain) / len(plain)


def test_page_differencing():
    shared = "<div>Ships from this harbour daily</div>"
    page = lambda body: f"<title>t</title><nav>Home</nav>{shared}<div id=x>{body}</div><div class='ad box'>Buy</div>"
    other = pagetext.line_hashes(pagetext.page_lines(page("Second &amp; last")))
    text = pagetext.main_text(page("First<br>line <b>bo</b>ld<p>&lt;p&gt;"), "/a/1", [("/a/2", other)])
    assert text == "First line bold\n\n<p>"
    assert pagetext.main_text(page("Second &amp; last"), "/a/1", [("/a/2", other)]).endswith("Second & last")
    quoted = f"<article>{shared}<p>Mine</article><p>"
    assert pagetext.main_text(quoted, "/q", [("/a/2", other)]) == "Ships from this harbour daily\n\nMine"
    assert pagetext.main_text(None, "", []) == ""


def test_a_line_stays_if_only_a_short_hash_is_shared():
    # made-up lines with the same 32-bit xxHash
    mine, other = "tide mark gull foam mark", "tide pier gull sail rope"
    beside = pagetext.line_hashes([(pagetext.PLAIN, "Home"), (pagetext.PLAIN, other)])
    assert pagetext.main_text(f"<p>Home<p>{mine}", "/a", [("/b", beside)]) == mine


def test_common_lines_is_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        used = [a[i] for i in sorted(pagetext.common_lines(a, b))]
        rest = iter(b)
        assert len(used) == table[-1][-1] and all(x in rest for x in used)


def test_extract_handles_odd_pages(spark):
    rows = [(1, "http://h/a", "<p>x"), (2, None, "<p>y"), (3, "http://h/b", None), (4, "nonsense", "")]
    out = pagetext.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {1: "x", 2: "y", 3: "", 4: ""}


def test_copies_of_a_page_get_the_same_text(spark):
    page = lambda body, advert: f"<div>Ships daily</div><div>{body}</div><div class=ad>{advert}</div>"
    rows = [(0, "http://h/a", page("First", 0)), *((i, f"http://h/b{i}", page("Copied", i)) for i in range(1, 6)),
            (6, "http://h/c", page("Last", 6))]
    out = pagetext.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {0: "First", **dict.fromkeys(range(1, 6), "Copied"), 6: "Last"}


def test_rising_list_finds_what_it_holds():
    rng = np.random.default_rng(7)
    for top in (50, 2**20, 2**63):
        values = np.unique(rng.integers(0, top, 500, dtype=np.uint64))
        asked = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert ngrams.RisingList.of(values).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_scores_match_plain_counts(spark):
    texts = ["a b a b", "b a", None, "", "c a b"]
    table = docs(spark, texts)
    got = [r.lm for r in ngrams.score(table, table.where("doc_id < 4"), prior=2.0).orderBy("doc_id").collect()]
    split = [(t or "").split() + ["</s>"] for t in texts]
    one = collections.Counter(w for ws in split[:4] for w in ws)
    two = collections.Counter(p for ws in split[:4] for p in zip(["<s>", *ws], ws))
    total, kinds = sum(one.values()), len(one)
    for ws, lm in zip(split, got):
        alone = [(one[w] + 0.1) / (total + 0.1 * (kinds + 1)) for w in ws]
        before = [one["</s>"] if w == "<s>" else one[w] for w in ["<s>", *ws[:-1]]]
        both = [(two[p] + 2 * a) / (n + 2) for p, a, n in zip(zip(["<s>", *ws], ws), alone, before)]
        assert (lm.n_tokens, lm.train_tokens, lm.n_known) == (len(ws), total, sum(one[w] > 0 for w in ws))
        assert np.isclose(lm.base_score, np.log10(alone).sum()) and np.isclose(lm.score, np.log10(both).sum(), atol=0.05)
    assert ngrams.score(table, table.where("false")).count() == 5
    empty = docs(spark, [""] * 3000)  # a rounded pair count must not make an end more than certain
    assert all(r.lm.score <= 0 for r in ngrams.score(empty, empty).collect())


def test_alignment_alone_removes_what_pages_of_a_site_share(spark, sf001):
    """Pages whose markup says nothing: no article element and no class, id or role. Each site gets two lines of
    its own, made up for the test. They go wherever a host has different pages; of the article only lines go that
    another page of the host has too."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet").where("url is not null and html is not null")
    host = F.regexp_extract("url", "//([^/]+)", 1)
    silent = F.regexp_replace("html", r'(?i)\s(class|id|role)=("[^"]*"|\S+?(?=[\s>]))', "")
    silent = F.regexp_replace(silent, "(?i)(</?)(article|main)", "$1div")
    own = F.concat(F.lit("<body><div>Fresh every morning from "), host, F.lit("</div><p>This is the quay of "), host, F.lit("</p>"))
    silent = F.replace(silent, F.lit("<body>"), own)

    articles = {r.page_id: r.text.split("\n\n") for r in pagetext.extract(pages).collect()}
    sites, printed = collections.defaultdict(dict), {}
    for r in pages.select("page_id", "html", host.alias("host")).collect():
        sites[r.host][r.page_id] = articles[r.page_id]
        printed[r.page_id] = {line for _, line in pagetext.page_lines(r.html)}
    got = {r.page_id: r.text.split("\n\n") for r in pagetext.extract(pages.withColumn("html", silent)).collect()}
    checked, shortened = 0, 0
    for site, texts in sites.items():
        if len(set(map(tuple, texts.values()))) == 1:
            continue
        for page_id, article in texts.items():
            checked += 1
            assert not {f"Fresh every morning from {site}", f"This is the quay of {site}"} & set(got[page_id])
            lost = set(article) - set(got[page_id])
            shortened += bool(lost)
            assert all(any(line in printed[other] for other in texts if other != page_id) for line in lost)
    assert checked > 200 and shortened < checked * 0.05


def test_the_same_article_beside_another_advert_stays():
    # made-up pages whose markup says nothing
    page = lambda advert, *body: "<div>Ships daily</div><div>" + advert + "</div>" + "".join(f"<p>{b}</p>" for b in body)
    article = ["The tide table of this harbour", "High water comes at noon today"]
    hashes = lambda html: pagetext.line_hashes(pagetext.page_lines(html))
    near = [("/a/1?x", hashes(page("Buy rope", *article))), ("/b", hashes(page("Buy sails", "Gulls")))]
    assert pagetext.main_text(page("Buy foam", *article), "/a/1", near) == "\n\n".join(["Buy foam", *article])
