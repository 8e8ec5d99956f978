"""Main text of made-up pages, and the pipeline from documents to token ids."""

import random

import corpus_pipeline
from logcounts.llm.page_text import main_text

MENU = "<div><p>Home News Weather Sport Travel Contact</p></div>"


def text_of(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_articles_are_kept_whole(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four<p>five"
            "<script>var a='</p>';</script><form>Name</form><div class='comments'>Nice!</div></article>"
            "<aside>More</aside><footer>&copy; us</footer></body></html>")
    got = text_of(spark, [("http://a.com/1", page), ("http://a.com/2", page), (None, None), ("x", ""),
                          ("http://a.com/3", "<article><p>cut &am"), ("http://a.com/4", "<article>open <a hre")])
    assert got == {0: "A & B onetwo three four five", 1: "A & B onetwo three four five", 2: "", 3: "", 4: "cut &am", 5: "open"}


def test_runs_repeated_within_a_host_are_cut(spark):
    pages = [(f"http://a.com/{i}", f"{MENU}<p>Tale{i} is told only here, once{i}.</p>") for i in range(3)]
    pages.append(("http://b.com/1", f"{MENU}<p>Alone on its host.</p>"))
    got = text_of(spark, pages)
    assert got[0] == "Tale0 is told only here, once0."
    assert got[3] == "Home News Weather Sport Travel Contact Alone on its host."
    assert text_of(spark, []) == {}


def test_elements_end_where_html_ends_them(spark):
    pages = ["<article><p class='notice'>Ad<p>Real paragraph<p>More</article>",
             "<article><h2 id='search-algorithms'>Search</h2><div id=related-work>Work</div><p id='share-prices'>Up</article>",
             "<article><ul><li class=ad>Buy<li>One<ul><li>in</ul><li>Two</ul><table><tr><td class=promo>x<td>A<tr><td>B</table></article>",
             "<article><div class=ad><p>Buy<div>now</div></div><p>Text <b>bold<p>next</article>",
             "<article>Kept<div id=comments>Nice!</div></article>"]
    got = text_of(spark, [("http://a.com/", page) for page in pages])
    assert got == {0: "Real paragraph More", 1: "Search Work Up", 2: "One in Two A B", 3: "Text bold next", 4: "Kept"}


def test_repeats_match_a_direct_search(spark):
    draw = random.Random(7)
    menu = [f"item{i}" for i in range(7)]
    pages = []
    for host in "ab":
        for number in range(30):
            words = [draw.choice("uvwxyz") + str(draw.randrange(9)) for _ in range(40)]
            if number % 3:
                words[10:10] = menu
            if number in (4, 5):  # a phrase that two of thirty pages share is no boilerplate
                words[30:36] = [f"said{i}" for i in range(6)]
            pages.append((f"http://{host}.com/{number}", words))
        pages.append((f"http://{host}.com/copy", pages[-1][1]))
    got = text_of(spark, [(url, f"<p>{' '.join(w[:20])}</p><div>{' '.join(w[20:])}</div>") for url, w in pages])
    for i, (url, words) in enumerate(pages):
        others = {tuple(w) for u, w in pages if u[:12] == url[:12]}
        covered = set()
        for at in range(len(words) - 4):
            run = tuple(words[at:at + 5])
            n = sum(any(o[j:j + 5] == run for j in range(len(o) - 4)) for o in others)
            if n >= max(2, 0.1 * len(others)):
                covered |= set(range(at, at + 5))
        assert got[i] == " ".join(w for j, w in enumerate(words) if j not in covered)
        assert not set(menu) & set(got[i].split()) and got[i]


def test_repetition_judges_pages_with_articles(spark):
    notice = "<p>Read all our stories for one coin a week.</p>"  # made up, as are the pages
    greeting = "<p>Welcome to the best site of the town.</p>"
    pages = [(f"http://a.com/{i}", f"{greeting}<article><h2>What we know</h2><p>Tale{i} is told here, once{i}.</p>{notice}</article>")
             for i in range(12)]
    pages += [pages[0]] * 20
    pages += [(f"http://b.com/{i}", f"<article><p>Tale{i} is told here.</p>{notice}</article>") for i in range(3)]
    pages += [(f"http://c.com/{i}", f"<article><p>A tale that many pages have.</p></article><footer>{i}</footer>") for i in range(12)]
    got = text_of(spark, pages)
    assert [got[i] for i in range(12)] == [f"What we know Tale{i} is told here, once{i}." for i in range(12)]
    assert got[12] == got[0]
    assert got[32] == "Tale0 is told here. Read all our stories for one coin a week."
    assert got[35] == "A tale that many pages have."


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(204)]
    near = " ".join("new" if i in (20, 60, 100, 140) else w for i, w in enumerate(words))  # 180 of 220 passages shared
    text = " ".join(words)
    rows = [(None, text), (2, near), (1, text), (1, text), (3, "told once"), (None, "no id"), (None, "no id"), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (3, "told once"), (None, "no id"), (4, None), (5, None)], key=str)


def test_pipeline_stages_take_effect(spark, sf0001):
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).where("length(text) > 400")
    plain = docs.first()
    extra = spark.createDataFrame(
        [(-1, "12 34 !", "en", "s", 7), (-2, None, "en", "s", 0), (10_001, plain.text, "en", "s", 1),
         (10_002, f"It said {passage} there", "en", "s", 1),
         (10_003, "The secret was password=abcdef123 and that is all of it", "en", "s", 5)], docs.schema)
    docs = docs.unionByName(extra)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert not {-1, -2, 10_001, 10_002} & kept.keys()
    assert kept[10_003].text == "The secret was password=[secret] and that is all of it"
    assert kept[10_003].n_chars == len(kept[10_003].text) and len(kept) > 20
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert encoded.count() == len(kept) and encoded.where("size(ids) <> n_tokens").count() == 0


def test_noise_goes_whatever_its_label(spark, sf0001):
    draw = random.Random(6)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    noise = [("".join(draw.choice("bcdfghjklmnpqrstvwxz  ") for _ in range(400)), "en") for _ in range(20)]
    noise += [(noise[0][0], "en"), ("12 + 34", "en"), (None, "fr")]
    rows = spark.createDataFrame([(10_000 + i, t, label, "s", 9) for i, (t, label) in enumerate(noise)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(rows), sf0001)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not [i for i in ids if i >= 10_000]
    lettered = docs.where("text RLIKE '[a-z]{3}'").count()
    assert len(ids) >= 0.98 * lettered
    assert corpus_pipeline.keep_known_languages(spark, docs.where("doc_id < 0"), sf0001).count() == 0


def test_benchmark_passages_are_found_by_row(spark, sf0001):
    passage = next(r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect() if len(r.text.split()) > 12)
    rows = [(None, passage), (1, f"see: {passage}"), (1, "shares an id with it"), (None, "no id"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, sf0001).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(rows[2:], key=repr)
    assert corpus_pipeline.drop_benchmark_passages(spark, docs.where("doc_id > 9"), sf0001).count() == 0


def test_stages_keep_columns_with_clashing_names(spark, sf0001):
    text = "The secret was password=hunter22 and that is all"  # made up
    docs = spark.createDataFrame([(1, text, "a", 2, 3, None), (2, None, None, None, None, "x")],
                                 "doc_id int, text string, spans string, row int, n_assign int, `clean text` string")
    masked = corpus_pipeline.mask_secrets(spark, docs, sf0001)
    assert masked.columns == docs.columns
    assert sorted(masked.collect())[0].asDict() == {
        "doc_id": 1, "text": text.replace("hunter22", "[secret]"), "spans": "a", "row": 2, "n_assign": 3, "clean text": None}
    assert corpus_pipeline.drop_benchmark_passages(spark, docs, sf0001).columns == docs.columns
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001).count() == 2
