"""Rules against a plain reading of them, and the model on labels it can learn."""

import pytest

from salesmith.llm import url_filter as uf

RULES = [uf.Rule("allow", "com"), uf.Rule("block", "example.com", "/en/"),
         uf.Rule("allow", "www.example.com", "/en/"), uf.Rule("block", "net", "/es/")]
URLS = [
    # address, host, path, rule, verdict of the rule
    ("http://WWW.Example.com/en/1?x=/es/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://com/", "com", "/", "com/", "allow"),
    ("https://a.net/es/x#y", "a.net", "/es/x", "net/es/", "block"),
    ("https://a.net/es", "a.net", "/es", None, None),
    ("x?u=http://b.com/en", "b.com", "/en", "com/", "allow"),
    ("http://a://b.com/", "a:", "//b.com/", None, None),
    ("http://ÀB.com#", "Àb.com", "", None, None),
    ("no address", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
]


def test_rules(spark):
    frame = spark.createDataFrame([(i, u[0], 9) for i, u in enumerate(URLS)],
                                  "page_id long, url string, label long")
    rows = {r["page_id"]: r for r in uf.judge(frame, RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict if rule else rows[i]["verdict"] in ("allow", "block")


def test_trees_learn_from_labelled_urls(spark):
    """Blocked hosts have hyphens and digits; held-out addresses of new hosts are told apart."""
    def row(i):
        bad = i % 3 == 0
        name = f"win-cash-{i * 37 % 9973}" if bad else "garden" + "abcdefgh"[i % 8] * (i % 5)
        return f"http://{name}.org/page/{i}", int(bad)

    frame = spark.createDataFrame([row(i) for i in range(1500)], "url string, label int")
    parts = frame.withColumns({"host": uf.host(frame.url), "path": uf.path(frame.url)})
    model = uf.fit(parts.where("cast(split(url, '/')[4] as int) < 1000"))
    rest = model.add_score(parts.where("cast(split(url, '/')[4] as int) >= 1000")).collect()
    assert sum((r["score"] >= 0.5) == bool(r["label"]) for r in rest) / len(rest) > 0.9


@pytest.mark.parametrize("rules", [[], RULES[:1]])
def test_nothing_to_learn(spark, rules):
    frame = spark.createDataFrame([("http://a.com/",), ("http://b.org/",)], "url string")
    assert {r["verdict"] for r in uf.judge(frame, rules).collect()} == {"allow"}
    assert uf.judge(frame.limit(0), rules).count() == 0
