from erario.llm import html_text

PARAGRAPH = "Rain fell on the old harbour all night and the boats knocked against the wall until morning came."


def test_article_without_its_surroundings():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style><script>if (a<b) x("<p>no</p>")</script></head>
    <body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie notice"><p>{PARAGRAPH}</p></div>
    <article><h1>Harbour &amp;\n rain</h1><p>{PARAGRAPH}</p><p>Short &lt;one&gt;.</p><form>Your mail</form>
    <section id="comments"><p>{PARAGRAPH}</p></section></article><aside><p>{PARAGRAPH}</p></aside><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == f"Harbour & rain\n\n{PARAGRAPH}\n\nShort <one>."


def test_names_of_wrappers_leave_the_article():
    comments = f'<div id="comments" class="comments-area"><article class="reply">{PARAGRAPH}</article></div>'
    footer = f'<div class="site-footer"><p>{PARAGRAPH}</p></div>'
    for wrapper in ("layout with-sidebar", "sidebar", "widget"):
        for article in ('article class="post no-comments"', "article", "main"):
            inner = f"<{article}><p>{PARAGRAPH}</p><p>Short.</p></{article.split()[0]}>{comments}{footer}"
            assert html_text.main_text(f'<div class="{wrapper}">{inner}</div>') == f"{PARAGRAPH}\n\nShort."
    teaser = '<div class="related"><article>Rain again.</article></div>'
    assert html_text.main_text(f"<div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>{teaser}") == f"{PARAGRAPH}\n\n{PARAGRAPH}"


def test_page_without_article_tag():
    links = "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(5))
    assert html_text.main_text(f"<ul>{links}</ul><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>") == f"{PARAGRAPH}\n\n{PARAGRAPH}"


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "<", 4: "<script>never closed", 5: "<article><p>one<br>two &nbsp; three", 6: f"<p>{PARAGRAPH} " * 3000, 7: "<div " * 20_000}
    table = spark.createDataFrame([(i, h, 0) for i, h in pages.items()], "page_id long, html string, found int")
    out = html_text.extract_text(table)
    assert out.columns == ["page_id", "found", "text"]
    got = {r["page_id"]: r["text"] for r in out.collect()}
    assert got[1] == got[2] == got[4] == ""
    assert got[5] == "one two three"
    assert got[6] == "\n\n".join([PARAGRAPH] * 3000)
    assert html_text.extract_text(table.where("false")).count() == 0
