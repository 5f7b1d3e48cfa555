"""The text operators against plain versions of their rules. Texts, names, numbers and keys are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scentlab.llm import (
    decontamination, exact_dedup, html_extraction, language, mixing, near_duplicates, pii, repeated_text, secrets, tagger, toxicity,
)
from scentlab.llm.suffix_array import suffix_array
from scentlab.llm.texts import keep_once, smallest_by_hash, words

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORDS = "the of and was that for with this from have erin thor anle tiond rehan oushe ".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "x"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    near = [t.replace(" the ", " thy ", 1) for t in base[:15]]
    shared = sentence(rng, 30)
    odd = [None, "", "  \n\t ", "a", "é — 🙂", "x" * 5000, "ab" * 3000, "   word", base[0] + "\n\n" + base[1]]
    return base + base[:8] + [t.replace(" ", "  ") for t in base[8:12]] + near + [shared + " " + t for t in base[20:30]] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, 0.5) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing, texts):
    groups = collections.defaultdict(list)
    for n, t in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", t or "")].append(n)
    expected = {n: (min(g), len(g), n == min(g)) for g in groups.values() for n in g}
    for counters in (1, 256):
        found = exact_dedup.exact_duplicates(docs, counters=counters).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_repeated_rows_and_null_ids_leave_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a  b"), (None, None), (None, "")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(rows)
    assert sorted((r.group_size, r.kept) for r in found.collect()) == [(2, False), (2, True), (3, False), (3, False), (3, True)]
    assert keep_once(rows, found.filter("kept").select("doc_id")).filter("doc_id = 1").count() == 1


def brute_classes(texts):
    runs = []
    for t in texts:
        w = words(t)
        runs.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    links = collections.Counter()
    for a in range(len(texts)):
        for b in range(a):
            if runs[a] and runs[b] and len(runs[a] & runs[b]) / len(runs[a] | runs[b]) >= 0.8:
                links.update([a, b])
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {n: (root[n], links[n]) for n in range(len(texts))}


def test_near_duplicates(docs, nothing, texts, monkeypatch):
    expected = brute_classes(texts)
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()} == expected
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", 120)  # several blocks per cluster
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()} == expected
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_prefixes_are_shortened_where_it_is_cheap_until_the_target_recall():
    shortest = near_duplicates.shortest_depth(0.8, 30, 8, 0.999)
    assert shortest == 6
    crowded = {(tree, depth): 10 ** (9 - depth) if tree < 10 else 0 for tree in range(30) for depth in range(6, 9)}
    depths = near_duplicates.shortened(crowded, 0.8, 30, 8, shortest, 0.999)
    assert near_duplicates.reached_recall(0.8, depths) >= 0.999
    assert depths[:10] == [8] * 10 and min(depths) == 6
    assert near_duplicates.shortened(crowded, 0.8, 30, 8, shortest, 0.9) == [8] * 30  # reached at full depth


def test_near_duplicates_in_chains_and_many_blocks(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        text = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        for _ in range(15):  # each a little further from the first
            texts.append(" ".join(text))
            text[rng.randrange(120)] = f"w{rng.randrange(10**6)}"
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    expected = brute_classes(texts)
    for block_runs in (400_000, 1_000):
        monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", block_runs)
        found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(rows).collect()}
        assert {n: c for n, (c, _) in found.items()} == {n: c for n, (c, _) in expected.items()}
        assert sum(n for _, n in found.values()) >= 0.99 * sum(n for _, n in expected.values())


def test_contamination_and_its_removal(spark, docs, nothing, texts):
    items = [("long", texts[20]), ("short", "the zebra quietly"), ("none", "..."), ("null", None), ("twin", texts[20])]
    items = spark.createDataFrame(items, "item_id string, text string")
    extra = docs.unionByName(spark.createDataFrame([(900, "See THE zebra, quietly! Yes.", None, None, None)], SCHEMA))
    windows = collections.defaultdict(set)
    for r in items.collect():
        w = words(r.text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(r.item_id)
    for part_words in (500_000, 10):
        for r in decontamination.contamination(extra, items, part_words=part_words).collect():
            w, hit, found = words(r.text), set(), set()
            for run, ids in windows.items():
                for i in range(len(w) - len(run) + 1):
                    if tuple(w[i : i + len(run)]) == run:
                        hit.update(range(i, i + len(run)))
                        found |= ids
            assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
    cleaned = decontamination.remove_matches(extra, items)
    assert cleaned.columns == extra.columns and cleaned.filter("doc_id = 900").first().text == "See ! Yes."
    assert decontamination.contamination(cleaned, items).filter("n_hit > 0").count() == 0
    assert decontamination.contamination(nothing, items).count() == 0


def test_repeated_text(docs, nothing, texts, monkeypatch):
    seen, expected = set(), {}
    for n, t in enumerate(texts):
        data = (t or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        expected[n] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), kept)
    for array_rows in (repeated_text.ARRAY_ROWS, 3, 1):  # from suffix arrays alone to single strings alone
        monkeypatch.setattr(repeated_text, "ARRAY_ROWS", array_rows)
        found = repeated_text.remove_repeats(docs).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_rows_without_an_id_keep_their_text(spark):
    rng = random.Random(4)
    shared = sentence(rng, 40)
    rows = [(None, shared), (None, "a " + shared), (1, "b " + shared), (2, "c " + shared + " d"), (2, None)]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed > 0 for r in sorted(found, key=lambda r: (r.doc_id or 0, -r.n_bytes))] == [False, False, False, True, False]


def test_suffix_array_against_sorting():
    rng = np.random.default_rng(1)
    for _ in range(400):
        symbols = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 50)), 0)
        listed = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(len(listed)), key=lambda i: listed[i:])


def test_mixture(docs, nothing, texts):
    found = mixing.mix(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    sizes = {n: len(re.findall("[^ \t-\r]+", t or "")) for n, t in enumerate(texts)}
    assert all(r.size == sizes[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in found)
    by_source = collections.defaultdict(lambda: [0, 0.0, 0])
    for r in found:
        by_source[r.source] = [by_source[r.source][0] + r.taken, r.target, r.source_size]
    assert math.isclose(sum(t for _, t, _ in by_source.values()), 1.5 * sum(sizes.values()))
    assert all(abs(taken - target) <= mixing.BLOCK_TOKENS and target <= 2 * size for taken, target, size in by_source.values())
    assert mixing.mix(nothing).count() == 0


def test_apportionment_is_sainte_lague(spark):
    votes = [5300, 2400, 1300, 1000, 7, 0]
    quotients = sorted(((-v / (2 * k - 1), i) for i, v in enumerate(votes) for k in range(1, 40) if v), key=lambda q: q)[:23]
    entries = spark.createDataFrame([(i, float(v), 23.0) for i, v in enumerate(votes)], "i int, votes double, seats double")
    found = mixing.apportion(entries, F.lit(0), [F.col("i")], "votes", "seats")
    assert {r.i: r.quota for r in found.collect()} == {i: sum(q[1] == i for q in quotients) for i in range(len(votes))}


def test_secrets(spark, nothing):
    rows = [
        (1, None), (2, ""), (3, "token=abc and é🙂 PASSWORD=\"x1234567890ab\""), (4, "AKIAABCDEFGHIJKLMN, AKIASHORT"),
        (5, "hash deadbeefdeadbeef00 ends"), (6, "use Zk8q+X2vLp0RtY7bWm3NcQ9sDf5GhJ1K now"), (7, "abcdefghijklmnopqrstuvwxyz0123456789ABC"),
    ]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    assert spans == {1: [], 2: [], 3: [("assign", 17, 40)], 4: [("access", 0, 18)], 5: [("hex", 5, 23)], 6: [("entropy", 4, 36)], 7: []}
    assert secrets.find_secrets(nothing).count() == 0


def test_window_entropy(spark):
    run = "aabbccddeeff00112233445566778899"
    def entropy(s):
        return -sum(n / len(s) * math.log2(n / len(s)) for n in collections.Counter(s).values())
    found = spark.createDataFrame([(run,)], "r string").select(secrets.highest_entropy("r").alias("h")).first().h
    assert math.isclose(found, max(entropy(run[i : i + 20]) for i in range(len(run) - 19)))


def test_languages(spark, nothing):
    rng = random.Random(5)
    vocabulary = {"aa": "baka taka naka rama sata".split(), "bb": "vesch tschen ücht gehen wurst".split()}
    say = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) for _ in range(n))
    train = spark.createDataFrame([(n, say(lang, 30), lang) for n in range(20) for lang in vocabulary], "doc_id long, text string, lang string")
    model = language.fit(train)
    mixed = say("aa", 12) + " " + say("bb", 8)
    rows = [(1, say("aa", 9)), (2, say("bb", 9)), (3, None), (4, ""), (5, "12 — 🙂"), (6, mixed)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[n].lang_pred for n in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert [s.lang for s in found[6].lang_spans] == ["aa", "bb"] and found[6].lang_spans[1].end == len(mixed)
    assert language.identify(nothing, language.fit(nothing)).count() == 0


def test_tagger_gradient():
    model = tagger.Tagger(3, 4)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 129, (3, 7)), rng.integers(0, 3, (3, 7))
    _, grads = model.gradient(x, y)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value, losses = model.weights[name][at], []
        for step in (1e-3, -1e-3):
            model.weights[name][at] = value + step
            losses.append(model.gradient(x, y)[0])
        model.weights[name][at] = value
        assert math.isclose((losses[0] - losses[1]) / 2e-3, grad[at], rel_tol=1e-2)


def test_personal_data(spark, nothing):
    text = "mail é ab.1@mail.example.com or +1 (614) 555-8001, host 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.pii_spans] for r in pii.find_personal_data(rows, None).collect()}
    assert found[1] == [("email", "ab.1@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (614) 555-8001")]
    assert found[2] == found[3] == []
    assert pii.fit(nothing) is None


def test_overlapping_windows_are_reconciled():
    assert pii.reconcile([(0, 5, 9)], [(1.0, (3, 8, 12)), (2.0, (3, 20, 30)), (3.0, (2, 25, 40))]) == [(0, 5, 9), (2, 25, 40)]


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(9)
    rows = []
    for n in range(600):
        toxic = n % 3 == 0
        said = sentence(rng, 40).split() + (rng.choices(["scoundrel", "nincompoop", "blockhead"], k=4) if toxic else [])
        rng.shuffle(said)
        rows.append((n, " ".join(said), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.filter("doc_id < 450"))
    found = toxicity.score(labelled.filter("doc_id >= 450"), model).collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.95 * len(found)
    assert toxicity.score(nothing, toxicity.fit(nothing.withColumn("toxic", F.lit(1)))).count() == 0


def test_main_text_of_pages(spark):
    def page(title, body):
        return (
            f"<html><head><title>{title}</title><script>var a='</p>'</script></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy</div>"
            f"<article><header><h1>{title}</h1></header><p>{body}<br>more &amp; more</p><div class='comments'><p>First!</p></div></article><footer>&copy;</footer>"
        )
    rows = [(n, f"https://a.example/{n}", page(f"Title {n}", "wo<b>rd</b>\n  s")) for n in range(4)] + [(8, None, None), (9, "https://b.example", "")]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{n: f"Title {n}\n\nword s more & more" for n in range(4)}, 8: "", 9: ""}


def test_all_containers_of_an_article_are_kept(spark):
    def page(n, story, more):
        return (
            f"<html><body><div class='top'><p>The Daily Example</p></div><div class='x'><a href='/'>Page {n}</a></div>"
            f"<article><div class='story'><h1>Title {n}</h1><p>{story}</p></div>{more}</article></body></html>"
        )
    rows = [(n, page(n, f"story {n} " * 40, f"<div class='background'><p>back {n}</p></div>")) for n in range(5)]
    rows += [(5, page(5, "teaser", "<div class='body'><p>the whole report</p></div>"))]
    rows += [(6, page(6, "teaser", "").replace("</article>", "</article><section><p>a report elsewhere</p></section>"))]
    pages = spark.createDataFrame([(n, "https://a.example/", h) for n, h in rows], "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in html_extraction.extract_text(pages).collect()}
    assert all(found[n] == [f"Title {n}", f"story {n} " * 39 + f"story {n}", f"back {n}"] for n in range(5))
    assert found[5] == ["Title 5", "teaser", "the whole report"]
    assert found[6][-3:] == ["Title 6", "teaser", "a report elsewhere"] and "The Daily Example" not in found[6]


@pytest.mark.parametrize("hidden", [
    "<svg class='i'/>", "<svg><title/><svg/><text>no</text></svg>", "<button>", "<select class='a'>", "<object data='x'>", "<svg>", "<button-group>",
    "<button>no</button>", "<iframe src='x'/>", "<script>'<p>no'</script>", "<template><template>no</template>no</template>",
])
def test_hidden_elements_end_where_they_do(hidden):
    assert html_extraction.Page(f"<article><p>one</p>{hidden}<p>two</p><p>3<button>no</button></p></article>").text("") == "one\n\ntwo\n\n3"


def test_unclosed_script_hides_the_rest():
    assert html_extraction.Page("<p>one</p><script>var a = '<p>two</p>'").text("") == "one"


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_with_letters_stay_whatever_their_language(spark, lang):
    rows = [(1, "some plain words", lang), (2, "Ünï", lang), (3, "12 — 🙂", lang), (4, "", lang), (5, None, lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_items_without_an_id_match(spark):
    items = spark.createDataFrame([(None, "the zebra quietly"), ("b", "zebra quietly"), (None, None)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "See the zebra quietly go"), (2, "the zebra")], "doc_id long, text string")
    for part_words in (500_000, 1):
        found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination(docs, items, part_words=part_words).collect()}
        assert found == {1: (3, ["b"]), 2: (0, [])}
    assert {r.doc_id: r.text for r in decontamination.remove_matches(docs, items).collect()} == {1: "See  go", 2: "the zebra"}


def test_random_keys_of_every_alphabet(spark):
    # The keys are made up for the test.
    keys = ["k3v9x0q7zt5m1w8r2yhp6n4s", "mzxw6ytboi4gk3dpfqvr2s7hjn5a", "MZXW6YTBOI4GK3DPFQVR2S7HJN5A", "qWzXvTrLpKmJhGbNcYdFsUeAoI"]
    words = ["Donaudampfschifffahrtsgesellschaft", "internationalisation", "pppppppppp1111111111pppppz", "keitstlichschenverpf"]
    rows = [(n, f"see {run} here") for n, run in enumerate(keys + words)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    assert spans == {n: [("entropy", 4, 4 + len(run))] if run in keys else [] for n, run in enumerate(keys + words)}


def test_labelled_sample_is_cut_in_every_partition(spark):
    labels = spark.createDataFrame([(n, n % 7 == 0 and 1 or 0) for n in range(500)] + [(500, None)], "doc_id long, toxic int").repartition(6)
    found = toxicity.labelled_sample(labels, 50)
    assert sorted(found.collect()) == sorted(smallest_by_hash(labels.filter("toxic is not null"), "toxic", "doc_id", 50).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan
