"""Allow or block pages by URL, and carry the decision over redirects.

Rules name a host and a path prefix; the most specific one that fits decides.
Pages that redirect to each other, or name each other as canonical, are one page
under several addresses.  An address without a rule of its own takes its group's
decision: an explicit allow anywhere in the group comes before a block.
Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexpulse.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_TAG = r"(?is)<(?:link|meta)\s[^>]*(?:canonical|refresh)[^>]*>"
CANONICAL = r"""(?is)\srel\s*=\s*["']?canonical\b"""
HREF = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
REFRESH_URL = r"""(?is)\bhttp-equiv\s*=\s*["']?refresh\b.*?\burl\s*=\s*["']?([^"'>\s]+)"""
REFRESH_URL_FIRST = r"""(?is)\burl\s*=\s*["']?([^"'>\s]+).*?\bhttp-equiv\s*=\s*["']?refresh\b"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), null without one.

    A rule is (verdict, host, path prefix); it fits its host and all subdomains.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    cases = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, h, p in longest_first]
    return F.coalesce(*cases)


def address(url: Column) -> Column:
    """A URL's node in the graph of aliases: scheme and fragment do not matter."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), F.when(rest == "", "/").otherwise(rest)))


def without_dot_segments(url: Column) -> Column:
    """The URL with ``.`` and ``..`` in its path carried out."""
    path = F.regexp_replace(url_path(url), r"(/\.\.?)$", "$1/")
    kept = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.array_append(done, part)))
    return F.when(F.contains(url_path(url), F.lit("/.")), F.concat(
        F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(kept, "/"), F.regexp_extract(url, r"(?s)^[^?#]*(.*)$", 1))).otherwise(url)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of each canonical link and refresh redirect in the pages' HTML; relative targets are resolved."""
    tags = pages.where("url is not null and (html ilike '%canonical%' or html ilike '%refresh%')").select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(LINK_TAG), F.lit(0))).alias("tag"))
    href = F.concat(*[F.regexp_extract("tag", HREF, i) for i in (1, 2, 3)])
    target = F.when(F.rlike("tag", F.lit(CANONICAL)), href).otherwise(
        F.concat(F.regexp_extract("tag", REFRESH_URL, 1), F.when(F.regexp_extract("tag", REFRESH_URL, 1) == "",
                 F.regexp_extract("tag", REFRESH_URL_FIRST, 1)).otherwise("")))
    target = F.replace(F.trim(target), F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return tags.select("url", target.alias("to")).where(F.col("to") != "").select("url", without_dot_segments(
        F.when(F.contains("to", F.lit("://")), F.col("to"))
        .when(F.startswith("to", F.lit("//")), F.concat(F.regexp_extract("url", r"(?s)^(.*?:)//", 1), "to"))
        .when(F.startswith("to", F.lit("/")), F.concat(site, "to"))
        .otherwise(F.concat(folder, F.when(F.endswith(folder, F.lit("/")), "").otherwise("/"), "to"))).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of pages.

    links has url and target: redirects and canonical links.  A page with a
    fitting rule follows it.  Any other page takes the decision of the addresses
    that links connect it with, allow before block, and default where none has
    one.  Linked addresses count even if no page has them.  A null or malformed
    url has an empty host and path and gets default.  Repeated rows are repeated.
    """
    own = lambda c: match_rule(url_host(c), url_path(c), rules)["verdict"]
    ends = links.select(F.col("url").alias("a"), F.col("target").alias("b")).select(
        address(F.col("a")).alias("left"), address(F.col("b")).alias("right"))
    groups = connected_components(ends)
    url = F.concat(F.lit("x://"), F.col("node"))
    decided = groups.withColumn("own", own(url)).groupBy("component").agg(
        F.min("own").alias("group_verdict"))  # "allow" sorts before "block"
    inherited = groups.join(decided.where("group_verdict is not null"), "component").select("node", "group_verdict")
    judged = pages.select("page_id", "url").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    judged = judged.withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    return judged.join(inherited, "node", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "group_verdict", F.lit(default)).alias("verdict"))
