"""URL filter, main text and surrogates, on rows made up for the tests."""

from nearfield.llm import main_text, surrogates, url_filter
from nearfield.llm.labelled_pages import labelled_pages


def test_longest_rule_wins_and_aliases_follow(spark):
    urls = [
        (1, "https://Sub.Example.org/es/1?q"),
        (2, "http://a.org/x"),
        (3, "http://x.com/de/1"),
        (4, "http://alias.net/p"),
        (5, "http://alias.net/other"),
        (6, None),
        (7, "no url"),
        (8, "http://both.net/"),
        (9, "http://example.org"),
        (10, "http://alone.net/"),
    ]
    edges = [("http://alias.net/p", "http://x.com/de/1"), ("http://both.net/", "https://x.com/de/2"), ("http://both.net/", "http://a.org/y"), (None, "http://q.net/")]
    edges += [("http://x.com/de/1", "http://"), ("http://alone.net/", "http://"), ("no url", "http://x.com/de/1")]  # ends without a host connect nothing
    table = spark.createDataFrame(urls, "page_id int, url string").selectExpr("*", "'x' as host")
    links = spark.createDataFrame(edges, "source_url string, target_url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(table, links, url_filter.rule_table(spark)).collect()}
    assert got[1] == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("a.org", "/x", "org/", "allow")
    assert got[3] == ("x.com", "/de/1", "com/de/", "block")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][2:] == (None, "allow")
    assert got[10][2:] == (None, "allow")
    assert got[9] == ("example.org", "", None, "allow")


def test_links_are_read_from_markup(spark):
    html = '<link rel="canonical" href="/c?a=1&amp;b=2"><META http-equiv=refresh content="0; url=https://n.org/z"><link rel=icon href=/i>'
    pages = spark.createDataFrame([("http://s.net/a/b", html), (None, html), ("http://s.net/", None)], "url string, html string")
    assert {r.target_url for r in url_filter.page_links(pages).collect()} == {"http://s.net/c?a=1&b=2", "https://n.org/z"}


def test_main_text_on_held_out_pages():
    model, right, total = main_text.default_model(), 0, 0
    for html in labelled_pages(100, seed=77):
        elements = main_text.parse(html)
        for i, (e, p) in enumerate(zip(elements, main_text.marginals(elements, model))):
            if e.label is None:
                e.label = elements[e.parent].label if i else 0
            right, total = right + (e.size if (p > 0.5) == bool(e.label) else 0), total + e.size
    assert right / total > 0.95


def test_messages_give_exact_marginals():
    model = main_text.default_model()
    elements = main_text.parse("<div class=post><p>one two three</p><ul><li>a</li></ul></div>")
    n, odds = len(elements), [sum(model.odds.get(f, 0) for f in fs) for fs in main_text.features(elements)]
    weight = [0.0] * n
    total = 0.0
    for labels in range(1 << n):
        y = [labels >> i & 1 for i in range(n)]
        w = 1.0
        for i in range(n):
            w *= 2.718281828459045 ** (odds[i] * y[i])
            if i:
                w *= model.follows[y[elements[i].parent]][y[i]]
        total += w
        weight = [a + w * b for a, b in zip(weight, y)]
    assert all(abs(a / total - b) < 1e-6 for a, b in zip(weight, main_text.marginals(elements, model)))


def test_blocks_and_odd_pages(spark):
    page = "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some  text<br>goes\n on <b>here</b>.<p>Next</article><script>x</script></body>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div")], "page_id int, html string").selectExpr("*", "1 as text")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(rows).collect()}
    assert got[1] == ("A & B\nSome text goes on here.\nNext", 34)
    assert got[2] == got[3] == ("", 0)


def test_stray_quotes_and_short_pages_keep_their_text():
    page = "<article><p title=it's>One two three.</p><p class='a>b' data-x=\"it's\">Don't lose this.</p><p \">It's kept.</p></article>"
    assert main_text.main_text(page) == "One two three.\nDon't lose this.\nIt's kept."
    assert main_text.main_text("<div><p>One short sentence.</p></div>") == "One short sentence."


def test_open_heads_end_and_phrases_stay_in_their_paragraph():
    def blocks(html):
        runs = {}
        for number, text in sorted(run for e in main_text.parse(html) for run in e.texts):
            runs[number] = runs.get(number, "") + text
        return [" ".join(t.split()) for t in runs.values() if t.strip()]

    assert blocks("<html><head><title>T</title><meta charset=utf-8><body><p>One</p>") == ["One"]
    assert blocks("<head><title>T</title><p>One<p>Two") == ["One", "Two"]
    assert blocks("<head><title>T</title></head><p>One") == ["One"]
    for inner in ("<svg><g><path/></g><text>x</text></svg>", "<svg/>", "<picture><source><img></picture>", "<script>x</script>", "<button><div>x</button>", "<object><p>x</p></object>"):
        assert blocks(f"<p>One {inner} two</p><p>three</p>") == ["One two", "three"], inner
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>1</mn><mspace/></mrow><annotation>tex</annotation></semantics></math>"
    assert blocks(f"<p>Let {formula} and <ruby>b<rt>c</rt></ruby>.</p>") == ["Let a=1 and bc."]


def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    # Names, numbers and addresses are made up for the test.
    rows = [
        (1, "Mail ana.9@mail.example.com or call +1 (743) 555-3824; card 4785380592391139."),
        (2, "ana.9@mail.example.com at 10.20.30.40, Mrs Anna Berg, Mr Tom Berg, госпожа Иванова"),
        (None, None),
        (3, ""),
        (3, "version 1.2 of 2024"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' as n_replaced")
    got = surrogates.replace_personal_data(docs, "k").collect()
    by = {(r.doc_id, r.n_replaced): r.text for r in got}
    assert len(got) == 5 and by[None, 0] is None and {r.text for r in got if r.doc_id == 3} == {"", "version 1.2 of 2024"}
    first, second = by[1, 3], by[2, 5]
    for secret in ("ana.9", "743", "4785380592391139", "10.20.30.40", "Anna", "Berg", "Иванова"):
        assert secret not in first + second
    assert first.split()[1] == second.split()[0]  # one person, one address
    card = first.rstrip(".").split()[-1]
    digits = [int(c) for c in card[::-1]]
    assert len(card) == 16 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_full_formats_still_get_distinct_surrogates(spark):
    rows = spark.createDataFrame([(f"{a}.{b}.1.1",) for a in range(1, 10) for b in range(1, 10)], "entity string")
    table = surrogates.surrogate_table(rows, "k").collect()
    assert len({r.surrogate for r in table}) == len(table) == 81


def test_more_entities_than_their_format_holds(spark):
    # Numbers and addresses are made up for the test.
    phones = [f"+123{i:02}" for i in range(100)]
    emails = [f"{c}@mail.example.com" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = spark.createDataFrame([(e,) for e in phones + emails], "entity string")
    table = surrogates.surrogate_table(rows, "k").collect()
    assert len({r.surrogate for r in table}) == len(table) == len(phones + emails)
    assert not {r.surrogate for r in table} & {r.entity for r in table}


def test_names_are_replaced_wherever_they_stand(spark):
    # Names and numbers are made up for the test.
    rows = [
        (1, "Mrs Anna Berg said so. Berg's friend Dr. Berg and Frau Prof. Berg agreed; Bergen did not."),
        (2, "Call +33 6 12 34 56 78 or 06 12 34 56 78, card 3782 822463 10005, Dr McDonald."),
        (3, "In May Berg met nobody."),
    ]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), "k").collect()}
    words = got[1].text.replace("'s", "").split()
    assert words[0] == "Mrs" and words[2] == words[5] == words[8] == words[12] != "Berg"
    assert got[1].text.endswith("agreed; Bergen did not.") and got[1].n_replaced == 4
    assert got[2].n_replaced == 4 and not any(x in got[2].text for x in ("12 34", "822463", "Donald"))
    assert got[3].text == rows[2][1]
