"""Main texts of made-up pages, by structure and by text blocks alone."""

import random

from revpulse.llm import page_text

rng = random.Random(8)


def words(n):
    return " ".join(rng.choice(["wind", "über", "a&b", "x<y", "the", "of", "rain,"]) for _ in range(n))


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(" ", rng.choice([" ", "\n ", "&nbsp;"]))


def page(lines, template):
    """A page with these lines as paragraphs and matter of all kinds around them."""
    text = "".join(f"<p>{'<b>' if rng.random() < 0.3 else ''}{escaped(line)}<br>" for line in lines[1:])
    return template.replace("TITLE", f"<h1>{escaped(lines[0])}</h1>").replace("TEXT", text).replace("LONG", escaped(words(40)))


SEMANTIC = """<!doctype html><head><title>No</title><script>var p = "</p>LONG"</script><body class="with-sidebar">
    <header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav><!-- LONG --><div class="cookie-notice">LONG</div>
    <form action=/><article><header>TITLE</header>TEXT<aside>LONG</aside><div class="ad">LONG</div></article></form>
    <section id=comments><article><p>LONG</article></section><form>LONG</form><footer>LONG"""
PLAIN = """<table><tr><td><a href=a>One</a><td><a href=b>Two</a></table>TITLE TEXT<div><a href=c>More of it</a></div>
    <div><a href=d>LONG</a></div><div>All rights reserved</div>"""


def test_main_text_is_found_whole(spark):
    rows, want = [], {}
    for i in range(120):
        semantic = i % 2
        lines = [words(rng.randint(1, 400) if semantic else rng.randint(15, 90)) for _ in range(rng.randint(2, 9))]
        rows.append((i, "u", page(lines, SEMANTIC if semantic else PLAIN), "x"))
        want[i] = "\n".join(lines)
    rows += [(900, None, None, "x"), (901, "u", "", "x"), (901, "u", "", "x"), (902, "u", "<p>" + "long " * 300_000, "x"),
             (903, "u", "<nav>only a menu", "x"), (904, "u", "<![CDATA[ x ]]> <p <a &#xD800;", "x")]
    schema = "page_id long, url string, html string, text string"
    got = page_text.extract_text(spark.createDataFrame(rows, schema)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert {i: texts[i] for i in want} == want
    assert texts[900] == texts[901] == texts[903] == "" and texts[902].count("long") == 300_000
    assert page_text.extract_text(spark.createDataFrame([], schema)).count() == 0


def test_tree_separates_the_labelled_blocks():
    tree = page_text.trained_tree()
    blocks = page_text.text_blocks("<div class=menu>a b</div><article>x</article><p>" + "w " * 50)
    assert page_text.is_main(tree, page_text.block_features(blocks)).tolist() == [False, True, False]
