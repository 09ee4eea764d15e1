"""Block pages by their url: host and path rules first, then a weighted vocabulary.

Strict terms (one is enough) and soft terms (several different ones are needed) are found in one pass
by an Aho-Corasick automaton.  A term counts only where no letter or digit touches it, so that
``sussexbeds`` or ``classics`` hold none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

STRICT_TERMS = (
    "adult", "bdsm", "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "hentai", "milf", "nsfw",
    "phishing", "porn", "porno", "pornography", "spam", "viagra", "warez", "xxx",
)
SOFT_TERMS = (
    "ad", "ads", "bet", "betting", "bonus", "cheap", "click", "crack", "dating", "discount", "free", "gambling",
    "hot", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "pharmacy", "pill", "pills", "poker", "popup",
    "prize", "sex", "sexy", "slots", "torrent", "track", "tracker", "tracking", "win", "winner",
)

#: Verdict and rule; a rule is a host and the start of a path.
DOMAIN_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Struct of verdict and rule: the longest rule whose host is ``host`` or a parent domain of it
    and whose path starts ``path``; null if none fits.  Of equally long rules a block goes first."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block", r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found, F.lit(None).cast("struct<verdict:string,rule:string>"))


def vocabulary_hits(text: Column, strict: Iterable[str], soft: Iterable[str]) -> Column:
    """Struct of the numbers of different strict and soft terms in ``text``."""
    kinds = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, 0)}

    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = ahocorasick.Automaton()
        for term in kinds:
            finder.add_word(term, term)
        finder.make_automaton()

        def terms(s: str) -> tuple[int, int]:
            s = s.lower()
            found = set()
            for end, term in finder.iter(s):
                start = end - len(term)
                if (start < 0 or not s[start].isalnum()) and not s[end + 1 : end + 2].isalnum():
                    found.add(term)
            soft_hits = sum(kinds[t] for t in found)
            return len(found) - soft_hits, soft_hits

        for urls in batches:
            yield pd.DataFrame([terms(s) for s in urls], columns=["strict", "soft"], dtype="int32")

    return count(text)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = DOMAIN_RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_needed: int = 2,
) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits`` and ``soft_hits``.

    A rule that fits decides.  Otherwise a page is blocked if its host and path hold a strict term or
    at least ``soft_needed`` different soft terms.  Urls that are null or hold no ``://`` have an empty
    host and path, and are allowed.  The new columns replace any of the same name; repeated pages are
    judged one by one.
    """
    url = F.col("url")
    parts = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    host, path = F.col("host"), F.col("path")
    judged = parts.withColumns(
        {"_rule": matching_rule(host, path, rules), "_hits": vocabulary_hits(F.concat(host, path), strict, soft)}
    )
    bad = (F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_needed)
    return judged.withColumns(
        {
            "rule": F.col("_rule.rule"),
            "verdict": F.coalesce(F.col("_rule.verdict"), F.when(bad, "block").otherwise("allow")),
            "strict_hits": F.col("_hits.strict"),
            "soft_hits": F.col("_hits.soft"),
        }
    ).drop("_rule", "_hits")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
