"""URL filtering by rules, and by templates of each host's paths where no rule speaks.

The paths of a host form a tree of segments.  Segment values that many URLs share
stay as they are; all rarer ones, such as ids, dates and titles, become a wildcard, so
``/user/81/posts`` and ``/user/dana/posts`` meet in ``/user/*/posts``.  Branches
whose labelled URLs do not differ significantly are merged.  A template is
rejected if its smoothed share of blocked URLs is high; one with few labels
follows the template above it.

The tree grows one level of all hosts at a time, by counting, so a host that
holds a third of all pages is spread over all tasks.  Only the branches of one
node, which are bounded by ``LEAST_SHARE``, ever come together.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import materialize, read_table

ALLOW, BLOCK = "allow", "block"
LEAST_URLS = 20  # different paths that a template must hold to be divided
LEAST_SUPPORT = 5  # different paths below a segment value that stays as it is,
LEAST_SHARE = 0.01  # and their share of the template above it
WILDCARD = "*"
SMOOTHING = 5  # URLs that the template above counts for
REJECTED_SHARE = 0.75
DIFFERENCE = math.sqrt(0.5 * math.log(2 / 0.05))  # Hoeffding bound at 5%


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = [Rule("org", "/", ALLOW), Rule("example.org", "/es/", BLOCK), Rule("example.org", "/en/1", BLOCK),
              Rule("com", "/fr/", ALLOW), Rule("com", "/de/", BLOCK)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null if none does; of equally long ones the first."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):  # later ones take precedence
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _merge(branches: list[dict], share: float) -> list[dict]:
    """Named branches in groups whose blocked shares do not differ significantly, each with its template's name and smoothed share."""
    groups: list[dict] = []
    rate = lambda x: x["blocked"] / x["labelled"]
    for x in sorted((x for x in branches if x["labelled"]), key=lambda x: (rate(x), x["segment"])):
        last = groups[-1] if groups else None
        if last and rate(x) - rate(last) < DIFFERENCE * (last["labelled"] ** -0.5 + x["labelled"] ** -0.5):
            last |= {"names": [*last["names"], x["segment"]], "blocked": last["blocked"] + x["blocked"], "labelled": last["labelled"] + x["labelled"]}
        else:
            groups.append({"names": [x["segment"]], "blocked": x["blocked"], "labelled": x["labelled"]})
    groups += [{"names": [x["segment"]], "blocked": 0, "labelled": 0} for x in branches if not x["labelled"]]
    return [{"segment": name, "part": "|".join(sorted(x["names"])), "share": (x["blocked"] + SMOOTHING * share) / (x["labelled"] + SMOOTHING)}
            for x in groups for name in x["names"]]


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The branches of each template: its named ones, and the wildcard for the rest."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            named = row["named"] or []
            rest = {c: row[c] - sum(x[c] for x in named) for c in ("blocked", "labelled")}
            wild = {"segment": None, "part": WILDCARD, "share": (rest["blocked"] + SMOOTHING * row["share"]) / (rest["labelled"] + SMOOTHING)}
            out.append((row["template"], [*_merge(named, row["share"]), wild]))
        kind = pa.list_(pa.struct([("segment", pa.string()), ("part", pa.string()), ("share", pa.float64())]))
        yield pa.record_batch([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], kind)], names=["template", "branches"])


def path_templates(urls: DataFrame) -> DataFrame:
    """Each different URL's template and its smoothed share of blocked URLs: host, path, template, share.

    ``urls`` has host, path and verdict (allow, block, or null where unknown).  Repeated
    URLs count once.  Hosts without any known verdict have a share of one half.
    """
    verdict = lambda x: F.max(F.when(F.col("verdict") == x, 1).otherwise(0))
    active = (urls.groupBy("host", "path").agg(verdict(BLOCK).alias("blocked"), F.greatest(verdict(BLOCK), verdict(ALLOW)).alias("labelled"))
              .withColumns({"segments": F.filter(F.split("path", "/"), lambda x: x != ""), "template": F.col("host"), "share": F.lit(0.5)}))
    done, level = None, 0
    sums = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    while True:
        active = materialize(active.withColumn("segment", F.get("segments", F.lit(level))), "url-templates")
        nodes = active.groupBy("template").agg(F.count("*").alias("urls"), F.any_value("share").alias("share"), *sums)
        nodes = materialize(nodes.where(F.col("urls") >= LEAST_URLS), "url-nodes")
        if nodes.isEmpty():
            last = active.select("host", "path", "template", "share")
            return done.unionByName(last) if done else last
        common = (active.where("segment is not null").groupBy("template", "segment").agg(F.count("*").alias("n"), *sums)
                  .where(F.col("n") >= LEAST_SUPPORT).join(nodes.select("template", "urls"), "template").where(F.col("n") >= LEAST_SHARE * F.col("urls"))
                  .groupBy("template").agg(F.collect_list(F.struct("segment", "blocked", "labelled")).alias("named")))
        branches = nodes.join(common, "template", "left").select("template", "share", "blocked", "labelled", "named").mapInArrow(
            _divide, "template string, branches array<struct<segment string, part string, share double>>")
        found = active.join(branches, "template", "left")
        # A path that ends at a template, or whose template is small, stays there.
        stays = F.col("branches").isNull() | F.col("segment").isNull()
        mine = F.coalesce(F.get(F.filter("branches", lambda x: x["segment"] == F.col("segment")), F.lit(0)), F.element_at("branches", -1))
        found = materialize(found.withColumns({"stays": stays, "branch": F.when(~stays, mine)}).drop("branches"), "url-branches")
        ended = found.where("stays").select("host", "path", "template", "share")
        done = done.unionByName(ended) if done else ended
        active = found.where("not stays").select("host", "path", "blocked", "labelled", "segments", F.concat_ws("/", "template", "branch.part").alias("template"), "branch.share")
        level += 1


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, template, share.

    The longest fitting rule decides.  URLs that rules decide also serve as
    labelled examples: other URLs are blocked if their template's smoothed share of
    blocked URLs is ``REJECTED_SHARE`` or more, and allowed otherwise.  A null URL, or
    one without ``://``, has an empty host and path.  Repeated rows all stay.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "verdict": verdict})
    templates = path_templates(ruled.select("host", "path", "verdict"))
    learned = F.when(F.col("share") >= REJECTED_SHARE, BLOCK).otherwise(ALLOW)
    return ruled.join(templates, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "share")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages under the site rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)
