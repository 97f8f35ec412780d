"""URL parts and fixed rules by hand-written cases; mined rules on URLs made up for the test."""

from feedpulse.llm import url_filter


def test_parts_rules_and_mined_verdicts(spark):
    cases = [("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"), ("https://b.net/EN/", "b.net", "/EN/", "net/", "block"),
             ("x://net", "net", "", None, "allow"), ("http://anet/", "anet", "/", None, "allow"), ("http://q.example.com/de/1", "q.example.com", "/de/1", "example.com/de/", "block"),
             ("http://É.org/fr/?a://b", "É.org", "/fr/", "org/fr/", "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
             ("a://b?c/d", "b", "", None, "allow"), ("http://h\n.net/a\nb", "h\n.net", "/a\nb", "net/", "block"), ("://", "", "", None, "allow")]
    learnt = [(f"http://casino{i}.net/win/{i}", "net/", "block") for i in range(40)] + [(f"http://news.example.net/en/{i}", "example.net/en/", "allow") for i in range(40)]
    rows = [(i, c[0], "old") for i, c in enumerate(cases)] + [(100 + i, u, "old") for i, (u, _, _) in enumerate(learnt)]
    rows += [(900, "http://casino7.io/win/5", "old"), (901, "http://news.io/en/5", "old"), (900, "http://casino7.io/win/5", "old")]
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = url_filter.judge(df, support=0.05).collect()
    by_id = {r.page_id: r for r in got}
    assert len(got) == len(rows)
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (by_id[i].host, by_id[i].path, by_id[i].rule) == (host, path, rule)
        assert by_id[i].verdict == verdict or rule is None
    assert by_id[900].verdict == "block" and by_id[901].verdict == "allow"
    assert url_filter.judge(df.limit(0)).count() == 0


def test_every_token_of_a_long_url_counts(spark):
    """Neither ``a`` nor ``b`` tells anything, both together do; the URLs are made up and hold thirty more keys."""
    many = "&".join(f"z{a}{b}" for a in "abcdef" for b in "abcde")
    rows = []
    for i in range(400):
        host, own = [("one.net", "a&b&"), ("news.example.net/en", "a&"), ("one.net", ""), ("news.example.net/en", "b&")][i % 4]
        rows.append((i, f"http://{host}/?{own}{many}"))
    rows += [(900, "http://x.io/?a&b"), (901, "http://x.io/?a"), (902, "http://x.io/?b&zaa")]
    got = {r.page_id: r.verdict for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), support=0.1).collect()}
    assert [got[i] for i in (900, 901, 902)] == ["block", "allow", "allow"]
