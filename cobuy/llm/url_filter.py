r"""Allow and block verdicts for URLs from pattern rules.

Rules use the common syntax of filter lists:

* ``||`` at the start: the pattern starts at the host or at one of its parents,
  so ``||example.org/`` covers all subdomains;
* ``*``: any characters; ``^``: one character that is not a letter, a digit or
  one of ``_-.%``, or the end of the URL; anything else stands for itself.

They are matched against the host, with A-Z in lower case, and all that
follows it up to ``#``.

Rules are found by their literal words.  Every rule is filed under the one that
the fewest URLs contain; each URL looks up its own words there, and only the
rules it finds run their regular expressions.  Both sides are tables, so the
list of rules may be of any length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Hosts and paths of advertising, tracking, adult, gambling and spam pages.
UNWANTED_PATTERNS = [
    "||ad-", "||ad.", "||ads-", "||ads.", "||adserver.", "||banners.", "||click.", "||doubleclick.", "||track.", "||tracker.", "||tracking.",
    "||adult-", "||adult.", "||escort.", "||nude.", "||porn-", "||porn.", "||sex-", "||sex.", "||xxx-", "||xxx.",
    "||bet.", "||casino-", "||casino.", "||poker.", "||slots.",
    "||spam-", "||spam.", "||warez.",
    "/ads/", "/adserver/", "/banners/", "/casino/", "/porn/", "/xxx/",
]


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matched_text(url: Column) -> Column:
    return F.concat(host(url), F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1))


def pattern_regex(pattern: Column) -> Column:
    """The regular expression of a pattern."""
    anchored = pattern.startswith("||")
    body = F.when(anchored, F.substr(pattern, F.lit(3))).otherwise(pattern)
    quoted = F.regexp_replace(body, r"([^A-Za-z0-9*^\s])", r"\\$1")
    free = F.replace(quoted, F.lit("*"), F.lit(".*"))
    whole = F.replace(free, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9_.%-]|$)"))
    return F.concat(F.when(anchored, r"(?s)^(?:[^/?]*\.)?").otherwise("(?s)"), whole)


def _whole_words(pattern: Column) -> Column:
    """Words that every URL matching the pattern contains in full.

    A word next to ``*``, or at an end that is not anchored, may be part of a
    longer word in the URL and does not count.
    """
    marked = F.concat(F.when(pattern.startswith("||"), "").otherwise("*"), pattern, F.lit("*"))
    return F.array_distinct(F.regexp_extract_all(marked, F.lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"), F.lit(0)))


def filed_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Adds to each rule the rarest of its words in ``words``, or the empty word.

    ``words`` has ``word``, once for each URL that contains it.  A rule without
    a whole word is filed under the empty word, which every URL looks up.
    """
    listed = rules.select("*", F.explode_outer(_whole_words(F.col("pattern"))).alias("word"))
    counts = words.join(listed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = F.min_by(F.col("word"), F.struct(F.coalesce("count", F.lit(0)), "word"))
    return listed.join(counts, "word", "left").groupBy(rules.columns).agg(F.coalesce(rarest, F.lit("")).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds to every row of ``pages`` the rule that decides over its ``url``.

    ``rules`` has ``pattern``, ``verdict`` and ``rank``.  Of all rules that fit
    a URL, the highest rank wins, then the longest pattern, then ``block``
    before ``allow``, then the pattern that sorts first.  Repeated rules count
    once; rules with a null pattern, or an empty one, fit nothing.

    Returns ``row`` (the input row), ``host``, ``path`` and ``decision`` (a
    struct of ``pattern``, ``verdict`` and ``rank``; null if no rule fits, as
    for a null URL and one without ``://``).  Repeated rows stay repeated.
    """
    rules = rules.select("pattern", "verdict", "rank").where(F.length("pattern") > 0).distinct()
    # Each distinct URL is judged once, whatever the number of its pages.
    urls = pages.select("url").where(F.col("url").contains("://")).distinct()
    texts = urls.select("url", _matched_text(F.col("url")).alias("text"))
    found = F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), F.lit(0)))
    words = texts.select("url", "text", F.explode(F.array_append(found, F.lit(""))).alias("word"))
    filed = filed_rules(rules, words.select("word")).withColumn("regex", pattern_regex(F.col("pattern")))
    fitting = words.join(filed, "word").where(F.rlike("text", F.col("regex")))
    order = F.struct(-F.col("rank"), -F.length("pattern"), F.col("verdict") != "block", "pattern")
    decided = fitting.groupBy(F.col("url").alias("judged_url")).agg(
        F.min_by(F.struct("pattern", "verdict", "rank"), order).alias("decision")
    )
    # Rows without a URL get keys of their own, so that they do not meet in one task.
    key = F.coalesce("row.url", F.concat(F.lit("no url "), F.xxhash64("row").cast("string")))
    return (
        pages.select(F.struct("*").alias("row"))
        .join(decided, key == F.col("judged_url"), "left")
        .select("row", host(F.col("row.url")).alias("host"), path(F.col("row.url")).alias("path"), "decision")
    )


def site_rules(*rules: tuple[str, str]) -> list[tuple[str, str, int]]:
    """Rules for whole sites or folders, such as ``("example.org/en/", "allow")``.

    They cover subdomains, take the rest literally and outrank all patterns.
    """
    for place, _ in rules:
        if re.search(r"[*^?#]", place):
            raise ValueError(f"not a plain host and path: {place}")
    return [(f"||{place}", verdict, 1) for place, verdict in rules]


def unwanted_rules() -> list[tuple[str, str, int]]:
    return [(pattern, "block", 0) for pattern in UNWANTED_PATTERNS]
