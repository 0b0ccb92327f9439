"""Main texts of small made-up sites, and node importances against plain counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemill.llm import web_text
from tidemill.llm.web_text import PageReader, main_text

PAGES = "page_id long, url string, html string, text string, nodes int"


def _texts(spark, pages):
    table = spark.createDataFrame([(i, url, html, "mine", 0) for i, (url, html) in enumerate(pages)], PAGES).repartition(3)
    found = main_text(table).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<p>One<b>two</b>  \n three<br>four<p>Five &amp; six&nbsp;&#8364;", "Onetwo three four Five & six €"),
        ("<head><title>T</title><style>p{}</style></head><p>a</p><script>var t='</p>';</script> b <!-- <p>c</p> --> d", "a b d"),
        ("<nav>menu<p>more</nav><article><header>Title</header><p>Text<aside>x</aside><div class='reader-comments'><p>No</p></div><footer>by</footer></article><header>top</header>", "Title Text"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul></div><table><tr><td>1<td>2<tr><th>3</table>", "a b c d 1 2 3"),
        ("<FORM><p>q</p></FORM><P CLASS=Cookie-Notice>c</P><div title='a > b' id=\"main\">x &lt;y&gt; &am</div><a href='", "x <y> &am"),
        ("<p>cut in a comment <!-- for ever", "cut in a comment"),
        ("plain text 2 < 3 and <3", "plain text 2 < 3 and <3"),
        ("", ""),
    ],
)
def test_blocks_of_a_page(html, want):
    assert " ".join(text for _, furniture, text, _ in PageReader().blocks(html) if not furniture) == want


def test_deep_and_long_pages_take_linear_time():
    deep = "<div>" * 100_000 + "x" + "</div>" * 100_000
    assert [b[2] for b in PageReader().blocks(deep + "<li>" * 50_000 + "y" + '<a title="' * 20_000)][:2] == ["x", "y"]


def test_what_a_site_repeats_goes_though_nothing_names_it(spark):
    words = [f"w{i}" for i in range(1000)]

    def article(i):
        return f"Story {words[i]} of {words[-i - 1]}. Told by {words[i * 7 % 1000]}."

    def page(i, menu):
        return f"<body><div><div>{menu}</div><div><span>all rights kept</span></div></div><section><h2>{words[i]}</h2><p>{article(i)}</p><p>This work may be shared.</p></section>"

    site = [("https://A.example:80/x", page(i, "Home News Shop")) for i in range(40)]
    other = [("http://user@b.example?x", page(i + 40, "Start")) for i in range(30)]
    alone = [("http://c.example", "<nav>Menu</nav><div>Only page here</div><footer>end</footer>"), (None, None), ("", ""), ("http://d.example", "<nav>Menu</nav>")]
    texts = _texts(spark, site + other + alone)
    assert texts[:70] == [f"{words[i]} {article(i)} This work may be shared." for i in range(70)]
    assert texts[70:] == ["Only page here", "", "", ""]
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_a_site_of_copies_keeps_its_text(spark):
    copies = [("http://a.example/1", "<nav>Menu</nav><p>The same story.</p>")] * 60
    assert set(_texts(spark, copies)) == {"The same story."}


def test_importance_equals_plain_entropies(spark):
    texts, markup = Counter({1: 1, 2: 1, 3: 5, 4: 13}), Counter({7: 18, 8: 2})
    rows = [("n", True, k, n) for k, n in texts.items()] + [("n", False, k, n) for k, n in markup.items()]
    got = web_text._importance(spark.createDataFrame(rows, "node string, is_text boolean, feature long, n long"), "node").select(F.col("blocks"), "importance").first()

    def entropy(shares):
        return -sum(p * math.log(p, 20) for p in shares)

    recurring = [entropy([1 / n] * n) for n in texts.values()]
    assert got.blocks == 20
    assert math.isclose(got.importance, max(1 - sum(recurring) / 4, entropy([n / 20 for n in markup.values()])))
