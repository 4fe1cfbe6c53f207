"""URL verdicts: rules against a plain matcher, templates by held-out accuracy."""

import random
import re

from tessera.llm.url_templates import ALLOW, BLOCK, REJECTED_SHARE, SITE_RULES, judge_urls, path_templates

SCHEMA = "page_id bigint, url string, template string"


def plain(url):
    after = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", after)[0]
    path = re.match("[^?#]*", after[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en/17", "http://example.org/en/2", "http://notexample.org/es/1", "http://x.com/fr/", "http://x.com/fr",
            "http://com/de/1#a://b", "http://x.org", "http://x.org?/a", "x.org/a", None, "", "://", "a://b://c/d", "http://É.org/ß\n/é", "http://x.org:80/a", "HTTP://X.COM/DE/1",
            "http://x.net/" + "a/" * 3000, "http://x.net/*/a", "http://x.net//", "http://x.org/a"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, "http://x.org/a", "x")] * 2, SCHEMA)
    found = judge_urls(rows, SITE_RULES).collect()
    assert len(found) == len(urls) + 2
    for r in found:
        host, path, rule, verdict = plain(urls[r.page_id]) if r.page_id is not None else plain("http://x.org/a")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or ALLOW)
    assert judge_urls(rows.limit(0), SITE_RULES).count() == 0


def test_templates_carry_labels_to_unseen_urls(spark):
    """A fifth of each section's pages are labelled; the others must follow their section, and one section has no labels."""
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("abcdefgh", k=8))
    rows = []
    for site in range(4):
        for section, verdict in (("cheap", BLOCK), ("offers", BLOCK), ("guide", ALLOW), ("news", ALLOW), ("new", ALLOW)):
            for i in range(120):
                path = f"/{name()}/{section}/{name()}" if site % 2 else f"/{section}/{name()}"
                rows.append((f"s{site}.net", path, verdict if i % 5 == 0 and section != "new" else None, verdict))
    urls = spark.createDataFrame(rows * 2, "host string, path string, verdict string, truth string")
    found = {(r.host, r.path): r for r in path_templates(urls).collect()}
    assert len(found) == len(rows)
    right = [(found[host, path].share >= REJECTED_SHARE) == (truth == BLOCK) for host, path, label, truth in rows if label is None]
    assert sum(right) >= 0.99 * len(right)
    assert {"s0.net/cheap|offers/*", "s0.net/guide|news/*", "s0.net/new/*", "s1.net/*/cheap|offers/*"} <= {r.template for r in found.values()}
