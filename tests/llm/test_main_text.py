"""Main text of made-up pages with different templates."""

import random

from growthlens.llm import main_text

PROSE = "Rain fell on the hills all night, and by morning the river had left its bed."
EXTRAS = (
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About us and more</a></li></ul></nav>"
    "<header><h2>The Daily</h2></header><div class='cookie-banner'>We use cookies to make this site better for you.</div>"
)
AFTER = (
    "<aside>Most read today: ten things</aside><section id='comments'><h3>Comments</h3><p>" + PROSE * 9 + "</p></section>"
    "<form><label>Mail</label><input name='q'><button>Go</button></form><footer>&copy; 2024 The Daily</footer>"
)


def page(body, before=EXTRAS, after=AFTER):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{before}{body}{after}</body></html>"


def texts(spark, htmls, **options):
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string")
    return [r.main_text for r in main_text.main_texts(pages, **options).orderBy("page_id").collect()]


def test_article_without_its_surroundings(spark):
    inner = f"<h1>A  flood</h1><p>{PROSE}<p>Fish &amp; <b>ch</b>ips\n cost&nbsp;&lt;5.<br>Yes.</p><div class='ad'>Buy now</div><ul><li>one</li><li>two</li></ul><script>x()</script><p>End"
    want = f"A flood\n{PROSE}\nFish & chips cost <5. Yes.\none\ntwo\nEnd"
    bodies = [f"<article>{inner}</article>", f"<main>{inner}</main>", f"<div class='story'>{inner}</div>", f"<article><p>Short.</p></article>"]
    got = texts(spark, [page(b) for b in bodies] + [page(b, "", "") for b in bodies])
    assert got == [want, want, want, "Short."] * 2


def test_pages_without_text(spark):
    assert texts(spark, [None, "", "<", "<p>", "<!-- x -->", page(""), "plain words"]) == ["", "", "<", "", "", "", "plain words"]
    assert texts(spark, []) == []


def test_learned_scores_leave_out_unnamed_surroundings(spark):
    """Nothing names the strips of links around these articles; marked pages teach what they are."""
    strip = "<div><dt>" + "</dt><dt>".join(["Top stories", "Local sport", "Weather"] * 4) + "</dt></div>"
    marked = [page(f"{strip}<article><p>{PROSE}</p></article>{strip}", "", "")] * 20
    plain = page(f"{strip}<p>{PROSE}</p><p>{PROSE}</p>{strip}", "", "")
    assert texts(spark, [*marked, plain])[-1] == f"{PROSE}\n{PROSE}"


def test_rows_columns_and_any_markup(spark):
    rng = random.Random(2)
    bits = ["<p>", "</p>", "<div class=ad>", "</div>", "<!--", "-->", "<![CDATA[", "]]>", "<![if x]>", "<?x", "<b", ">", "&", "&#0;", "&#xD800;", "<script>", "</script>", "word ", "</", "<article>", "'", '"', "=", "é", "\x00"]
    htmls = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(2000)] + ["<b>" * 50_000 + "deep" + "</i>" * 50_000]
    pages = spark.createDataFrame([(h, i, "old") for i, h in enumerate(htmls)] * 2, "html string, text int, main_text string")
    out = main_text.main_texts(pages)
    assert out.columns == ["html", "text", "main_text"]
    rows = out.collect()
    assert len(rows) == 2 * len(htmls) and len({(r.text, r.main_text) for r in rows}) == len(htmls)
    assert rows[len(htmls) - 1].main_text == "deep"
