"""Address rules and host reputations on addresses made up here."""

import pytest
from pyspark.sql import functions as F

from sparkwright.llm.reputation import host, host_reputations, judge_urls, path, public_suffix, registered_domain

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block")]


@pytest.mark.parametrize("url, name, way, rule, verdict", [
    ("http://WWW.Example.NET/en/x?y#z", "www.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("ftp://a.example.com/de/?q=://b", "a.example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("http://É.org?a/b", "É.org", "", None, "allow"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_longest_rule_decides(spark, url, name, way, rule, verdict):
    row = judge_urls(spark.createDataFrame([(url, None, 1)], "url string, bad boolean, host int"), RULES).first()
    assert (row.host, *row.judged[:4]) == (1, name, way, rule, verdict)


def test_domains_and_suffixes(spark):
    names = {"a.b.example.com": ("example.com", "com"), "x.example.co.uk": ("example.co.uk", "co.uk"), "example.org:80": ("example.org", "org"),
             "10.0.0.1": ("10.0.0.1", ""), "localhost": ("localhost", ""), "": ("", "")}
    table = spark.createDataFrame([(n,) for n in names], "n string").select("n", registered_domain("n").alias("d"))
    assert {r.n: (r.d, r.s) for r in table.select("*", public_suffix("d").alias("s")).collect()} == names


def test_hosts_learn_from_their_neighbours(spark):
    def rows(name, bad, good, unknown=0):
        return [(name, True)] * bad + [(name, False)] * good + [(name, None)] * unknown

    made_up = (rows("a.bad.com", 45, 5) + rows("b.bad.com", 18, 2) + rows("new.bad.com", 0, 0, 3) + rows("few.good.com", 2, 0)
               + [r for k in range(30) for r in rows(f"{k}.good.com", 1, 30)] + rows("new.org", 0, 0, 1))
    table = spark.createDataFrame(made_up, "host string, bad boolean")
    found = {r.host: r for r in host_reputations(table).collect()}
    assert (found["a.bad.com"].pages, found["a.bad.com"].bad) == (50, 45)
    assert found["a.bad.com"].bound > 0.5 > found["few.good.com"].bound
    assert found["new.bad.com"].share > 0.5 > found["new.org"].share > found["new.org"].bound
    assert found["few.good.com"].share > found["0.good.com"].share
    assert found["new.bad.com"].bound < found["a.bad.com"].bound
    pages = table.select(F.concat(F.lit("http://"), "host", F.lit("/")).alias("url"), "bad")
    blocked = judge_urls(pages, []).where("judged.verdict = 'block'").select(host("url").alias("h"), path("url")).distinct()
    assert {"a.bad.com", "b.bad.com"} <= {r.h for r in blocked.collect()} <= {"a.bad.com", "b.bad.com", "new.bad.com"}
    assert judge_urls(pages.limit(0), RULES).count() == 0
