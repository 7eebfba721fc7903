import random

import pytest

from rosterflow.llm import main_text


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b", "a\nb"), ("a < b", "a < b"),
    ("<p><b>one\n two&nbsp; three<br>four<p>five</p>", "one two three four\nfive"),
    ("<ul><li>a<li>b<ul><li>c</ul></ul>d", "a\nb\nc\nd"), ("<div>a<!-- x --><i>b</i></div>", "ab"),
    ("<script>var x='</p>'</script><style>p{}</style><title>t</title><p title='a>b'>x", "x"),
    ("<nav>m</nav><div class='ad'>buy</div><article><h1>T</h1><p>x</article><footer>f", "T\nx"),
    ("<form><p>f</p></form><p>x<section id=comments><p>c</p></section><p>y", "x\ny"), ("<!-- open", ""), ("</p></div>x", "x"),
    ("<p>a<select><option>o</select>b", "a\nb"), ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
    ("<body class='has-sidebar'><p>x", "x"), ("<div class='with-sidebar'><p>long text</p><div class=sidebar>s</div></div>", "long text"),
    ("<div class='content with-sidebar'><article><p>x</article><div class=sidebar>more text</div></div>", "x"),
    ("<article class='comments-open'><p>x</article><div id=comments><article>longer</article></div>", "x"),
    ("<header>site</header><article><header><h1>T</h1><nav>n</nav></header><p>x</article>", "T\nx"),
    ("&#x41;&#66;&eacute;&copy;", "ABé©"),
])
def test_single_pages(html, text):
    assert main_text.extract(html, None) == text


def test_alignment_is_the_largest_matching():
    def tree(spec):
        block = main_text.Block(spec[0])
        block.children = [tree(x) for x in spec[1:]]
        return block

    a, b = tree("a" and ["a", ["p"], ["b", ["p"], ["p"]], ["p"]]), tree(["a", ["b", ["p"]], ["b", ["p"], ["q"], ["p"]], ["p"]])
    pairs = []
    assert main_text.align(a, b, pairs) == 5 == len(pairs)


def _page(rng, site, article):
    """A made-up page: its site has a slogan and a hint that no element's name gives away."""
    lines = "".join(f"<p>{x}</p>" for x in article)
    menu = "".join(f"<li>{rng.random()}</li>" for _ in range(rng.randrange(4)))
    return (f"<html><body><ul class=menu>{menu}</ul><div class=top>{site} slogan</div><div class=x{site}><div>{lines}</div>"
            f"<p>{site} prints this below all articles</p></div><div class=end>{rng.random()}</div></body></html>")


def test_template_text_is_learned_from_the_host(spark):
    rng, rows, want = random.Random(3), [], {}
    for i in range(60):
        site = "ab"[i % 2]
        article = [" ".join(rng.choices(["w", "xyz", "é", "long"], k=30)) for _ in range(rng.randrange(2, 9))]
        rows.append((i, f"https://{site}.example/{i}", _page(rng, site, article)))
        want[i] = "\n".join(article)
    rows += [(100, None, "<p>x"), (101, "not a url", None), (102, "http://c.example", "<p>alone"), (None, "http://a.example/", "<p>odd")]
    want |= {100: "x", 101: "", 102: "alone", None: "odd"}
    df = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, n int").repartition(4)
    got = main_text.extract_main_text(df).collect()
    assert {r.page_id: r.text for r in got} == want and all(r.n_chars == len(r.text) for r in got)
    assert main_text.extract_main_text(df.limit(0)).collect() == []


def test_copies_of_a_page_are_not_a_template(spark):
    rows = [(i, "http://a.example/", "<div><p>same article</p><p>everywhere</p></div>") for i in range(30)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"same article\neverywhere"}


def test_headline_and_lead_beside_the_content_are_kept():
    pages = [f"<body><main><h1>{ord(c)}</h1><p>Lead {c}</p><div class=entry-content><p>{c * 900}</p></div></main><div>{i}</div></body>"
             for i, c in enumerate("abcdefg")]
    wrapper = main_text.induce(pages)
    assert [main_text.extract(x, wrapper) for x in pages] == [f"{ord(c)}\nLead {c}\n{c * 900}" for c in "abcdefg"]


def test_each_layout_of_a_host_has_its_own_template(spark):
    """Made-up pages in two layouts, each with a line of its own on all pages that no name gives away."""
    rows, want = [], {}
    for i in range(40):
        text = f"article {i} of many"
        html = (f"<body><div class=top><p>Our slogan</p></div><div class=story><p>{text}</p></div>" if i % 8 else
                f"<body><section class=live><p>Live now: all we know</p><p>{text}</p></section>")
        rows.append((i, "http://a.example/", html))
        want[i] = text
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want


def test_templates_are_learned_from_long_pages(spark):
    rng, rows, want = random.Random(5), [], {}
    for i in range(6):
        lines = [f"{rng.random()} line" for _ in range(12_000)]
        rows.append((i, "http://a.example/", "<body><div><p>Our slogan</p>" + "".join(f"<p>{x}</p>" for x in lines) + "</div>"))
        want[i] = "\n".join(lines)
    assert min(len(r[2]) for r in rows) > 200_000
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want
