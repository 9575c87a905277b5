from erario.llm import urls

RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/en/"), urls.Rule("allow", "www.bad.org", "/en/"), urls.Rule("block", "spam.net", "/")]


def judged(spark, pages, rules=RULES):
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, host string, id int")
    return {r["id"]: tuple(r)[1:] for r in urls.judge_urls(table, rules).collect()}


def test_longest_rule_wins(spark):
    pages = [
        (1, "http://bad.org/en/x?q#f", None),
        (2, "HTTP://WWW.Bad.ORG/en/", ""),
        (3, "https://bad.org/fr/", ""),
        (4, "https://notspam.net/", ""),
        (5, None, ""),
        (6, "no scheme", ""),
        (7, "http://bad.org?x=/en/", ""),
        (8, "a://b.org/EN/://", ""),
    ]
    assert judged(spark, pages) == {
        1: ("bad.org", "/en/x", "bad.org/en/", "block"),
        2: ("www.bad.org", "/en/", "www.bad.org/en/", "allow"),
        3: ("bad.org", "/fr/", "org/", "allow"),
        4: ("notspam.net", "/", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("bad.org", "", None, "allow"),
        8: ("b.org", "/EN/://", "org/", "allow"),
    }


def test_links_carry_trust_and_distrust(spark):
    """Who links to a blocked host is blocked, unless more trust reaches it."""
    pages = [
        (1, "http://good.org/", '<a href="http://friend.com/x">f</a>'),
        (2, "http://spam.net/", ""),
        (3, "http://farm.com/1", "<a class=x href='//SPAM.net/q'>b</a>" * 50),
        (4, "http://friend.com/x", None),
        (5, "http://behind.com/", '<A HREF="http://farm.com/">x</A>'),
    ]
    assert {i: v[3] for i, v in judged(spark, pages).items()} == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "block"}


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(0, "http://spam.net/", "")]
    pages += [(i, f"http://h{i}.com/", f'<a href="http://{f"h{i - 1}.com" if i > 1 else "spam.net"}/">x</a>') for i in range(1, 14)]
    pages.append((14, "http://long.com/", f'<a title="{"x" * 5000}" href="http://spam.net/">x</a>'))
    assert {v[3] for v in judged(spark, pages).values()} == {"block"}


def test_no_rows_or_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, [(1, "http://a.b/c", "")], []) == {1: ("a.b", "/c", None, "allow")}
