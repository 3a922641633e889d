"""URL filter: rules for hosts and paths, then a weighted vocabulary.

Where no rule fits, an Aho-Corasick automaton finds all vocabulary terms in the URL
in one pass.  A term counts where it stands alone, not inside a longer word.  One
strict term rejects the URL; soft terms do so when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path to the verdict for them and all that lies below.
RULES: Mapping[str, str] = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
    "com/fr/": "allow", "com/de/": "block"}
#: One of these is enough to reject a URL.
STRICT_TERMS = ("casino", "escort", "hentai", "jackpot", "malware", "nsfw", "phishing", "porn",
                "porno", "spam", "viagra", "warez", "xxx")
#: Each of these is harmless alone.
SOFT_TERMS = ("ad", "ads", "adult", "bet", "bets", "bonus", "cheap", "click", "deals", "farm",
              "free", "gambling", "loan", "loans", "lottery", "pills", "poker", "prize", "promo",
              "sex", "slots", "track", "tracker", "win", "winner")
#: Different soft terms that reject a URL.
SOFT_LIMIT = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without a ``://``."""
    part = lambda group: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path begins the
    URL's; else null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, below = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith("." + name))
                              & path.startswith(slash + below), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in {*soft, *strict}:
        automaton.add_word(term, (term, term in strict))
    automaton.make_automaton()
    return automaton


def is_rejected(url: str | None, strict: tuple[str, ...] = STRICT_TERMS,
                soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> bool:
    """Whether the vocabulary rejects a URL.  A null or empty URL has no terms."""
    url = (url or "").lower()
    if not url or not (strict or soft):
        return False
    found = set()
    for last, (term, strict_term) in _automaton(strict, soft).iter(url):
        first = last - len(term) + 1
        if (first and url[first - 1].isalnum()) or url[last + 1:last + 2].isalnum():
            continue
        if strict_term:
            return True
        found.add(term)
        if len(found) >= soft_limit:
            return True
    return False


def judge_urls(df: DataFrame, url: str = "url", rules: Mapping[str, str] = RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the fitting rule or null) and ``verdict``
    (``allow`` or ``block``) to each row; columns of those names are replaced.

    The rules become one expression, which suits lists of up to a few hundred.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("boolean")
    def rejected(urls: pd.Series) -> pd.Series:
        return urls.map(lambda u: is_rejected(u, strict, soft, soft_limit)).astype(bool)

    host, path = host_and_path(F.col(url))
    verdict = F.when(rejected(F.col(url)), F.lit("block")).otherwise(F.lit("allow"))
    by_rule = F.lit(None).cast("string")
    for rule, says in rules.items():
        by_rule = F.when(F.col("__rule") == rule, F.lit(says)).otherwise(by_rule)
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    parts = df.select(*kept, host.alias("__host"), path.alias("__path"), verdict.alias("__terms"))
    ruled = parts.withColumn("__rule", longest_rule(F.col("__host"), F.col("__path"), list(rules)))
    return ruled.select(*kept, F.col("__host").alias("host"), F.col("__path").alias("path"),
                        F.col("__rule").alias("rule"),
                        F.coalesce(by_rule, F.col("__terms")).alias("verdict"))


def judge_pages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = spark.read.parquet(f"{tables_root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).drop("url")
