"""Block and allow pages by address, also under the other addresses they have.

Rules name a host and a path prefix. A page that no rule covers takes over the
decision of its aliases: addresses joined by redirects, canonical links, or
equal canonical spelling form one component, however long the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.llm.components import connected_components
from loanlens.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
_BASE = r"""(?i)<base\b[^>]*\bhref=[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Lower-case host with port; empty for null and for addresses without a scheme."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null and addresses without a scheme."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def spelling_of(url: Column) -> Column:
    """What all spellings of one address share.

    Scheme, a leading ``www.`` or ``m.``, fragment, a closing slash and ``.html``
    do not count; the query does, as it often names the page. Null for null and
    for addresses without a host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(F.lit("//"), host, F.regexp_replace(path_of(url), r"(/|\.html?)$", ""), query))


def resolve(base: Column, target: Column) -> Column:
    """The full address of a link in the page at base, as browsers read it.

    Null for links without a host, such as ``mailto:``, and for relative ones in
    pages whose own address has no scheme or host.
    """
    root = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+", 0)
    own, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"[?#].*$", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(base), r"^/(.*/)?", 1))
    path = (F.when(own == "", path_of(base)).when(F.startswith(own, F.lit("/")), own)
            .otherwise(F.concat(folder, own)))
    steps = F.aggregate(
        F.split(F.regexp_replace(path, "^/", ""), "/"), F.array().cast("array<string>"),
        lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(x == ".", done).otherwise(F.concat(done, F.array(x))))
    steps = F.when(path.rlike(r"/\.\.?$"), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (root == ""), F.lit(None))
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(root, "^[^:]*:", 0), target))
            .otherwise(F.concat(root, F.lit("/"), F.array_join(steps, "/"), rest)))


def links_in(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and refresh redirects in pages, as source and target address.

    Relative targets are resolved against the page's address, or its ``base``
    element. Pages without an address or text have none.
    """
    href = r"""(?i)\bhref=["']?([^"'\s>]+)"""
    canonical = F.regexp_extract(F.regexp_extract(html_col, _CANONICAL, 0), href, 1)
    refresh = F.regexp_extract(F.regexp_extract(html_col, _REFRESH, 0), r"""(?i)\burl=["']?([^"'\s>]+)""", 1)
    base = F.regexp_extract(F.regexp_extract(html_col, _BASE, 0), href, 1)
    source = F.col(url_col)
    # Lambdas name each value once; written out, the nested addresses would multiply the plan.
    starts = F.transform(F.array(base), lambda b: F.coalesce(resolve(source, b), source))
    targets = F.filter(F.array(canonical, refresh), lambda t: t != "")
    links = F.flatten(F.transform(targets, lambda t: F.transform(starts, lambda start: resolve(start, t))))
    return (pages.select(source.alias("source"), F.explode(links).alias("target"))
            .where("source is not null and target is not null"))


def decide_by_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting rule and its verdict to a table with host and path.

    rules has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the path starts with its path; of equally
    long ones, allow wins. Columns ``rule`` and ``verdict`` are null without one.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    size = -F.length(F.concat("rule_host", "path"))
    by_host = rules.select(F.col("host").alias("rule_host"), "path", "verdict")
    hosts = addresses.select("host").distinct().withColumn("rule_host", F.explode(suffixes)).join(by_host, "rule_host")
    known = (hosts.groupBy(F.col("host").alias("known_host"))
             .agg(F.sort_array(F.collect_set(F.struct(size.alias("size"), "verdict", "rule_host", "path"))).alias("rules")))
    fits = F.get(F.filter("rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    return (addresses.join(known, F.col("host") == F.col("known_host"), "left").withColumn("__fit", fits)
            .withColumn("rule", F.concat(F.col("__fit.rule_host"), F.col("__fit.path")))
            .withColumn("verdict", F.col("__fit.verdict")).drop("known_host", "rules", "__fit"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page.

    links has ``source`` and ``target`` addresses. A page's own rule decides.
    Without one, an alias that a rule allows allows it, else an alias that a rule
    blocks blocks it, else it is allowed. Returns one row per input row: id,
    ``host``, ``path``, ``rule``, ``verdict`` and ``aliased`` (whether an alias
    decided). Null and unreadable addresses have no alias.
    """
    judged = pages.select(F.col(id_col), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                          path_of(F.col(url_col)).alias("path"))
    judged = materialize(decide_by_rules(judged, rules), "by-rule")
    targets = links.select(F.col("target").alias("url")).distinct()
    targets = targets.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    known = judged.select("url", "verdict").union(decide_by_rules(targets, rules).select("url", "verdict"))
    known = known.where("url is not null").groupBy("url").agg(F.min("verdict").alias("verdict"))
    same = (known.select(F.col("url").alias("a"), spelling_of(F.col("url")).alias("b"))
            .union(links.select("source", "target")))
    groups = materialize(connected_components(same), "aliases")
    shared = (known.join(groups, F.col("url") == F.col("node")).groupBy("component")
              .agg(F.min("verdict").alias("shared_verdict")).where("shared_verdict is not null"))
    by_alias = groups.join(shared, "component").select(F.col("node").alias("url"), "shared_verdict")
    open_ = judged.where("verdict is null").drop("verdict").join(by_alias, "url", "left")
    columns = [id_col, "host", "path", "rule"]
    return judged.where("verdict is not null").select(*columns, "verdict", F.lit(False).alias("aliased")).union(
        open_.select(*columns, F.coalesce("shared_verdict", F.lit("allow")), F.col("shared_verdict").isNotNull()))
