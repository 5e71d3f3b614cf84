"""Allow and block rules for urls, looked up by their rarest token.

A rule is a regular expression together with the whole tokens that every match must hold.  Each
rule is filed under the token that is rarest in the urls at hand; a url's tokens fetch the rules
filed under them, and only those expressions run.  Rules without a token run on every url.

Rules come from a table, such as a shared blocklist, or from the short lists below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.texts import free_name

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host/path`` in lower case; of several fitting rules the highest ``rank`` decides."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and the paths that start alike: ``example.org/docs/``."""
    host, _, path = site.partition("/")
    # The last token of a path may go on in the url unless a sign follows it.
    whole = re.findall(f"{TOKEN}(?=[^a-z0-9])", "/" + path.lower())
    return Rule(site, rf"^(?:[^/]*\.)?{re.escape(host.lower())}\n/{re.escape(path)}", (*re.findall(TOKEN, host.lower()), *whole),
                verdict, 1_000_000 + len(site))


def word_rule(words: str, verdict: str = "block") -> Rule:
    """A rule for urls with these tokens side by side, whatever sign stands between: ``free bets``."""
    tokens = tuple(re.findall(TOKEN, words.lower()))
    between = "[^a-z0-9]"
    return Rule(words, f"(?i)(?:^|{between}){f'{between}+'.join(tokens)}(?:{between}|$)", tokens, verdict, len(words))


#: Sites with rules of their own, and wording that marks spam, gambling and adult pages.
SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))
WORD_RULES = tuple(map(word_rule, (
    "spam", "free bets", "online casino", "casino", "poker", "jackpot", "cheap pills", "pills", "viagra", "payday loan",
    "porn", "xxx", "adult videos", "sex cams", "escorts", "torrent", "warez", "cracked software", "replica watches")))


#: Rules that a table may hold.  Each task gets them all, so a longer table is an error.
MOST_RULES = 100_000


def read_rules(table: DataFrame, most: int = MOST_RULES) -> tuple[Rule, ...]:
    """Rules from a table of ``kind`` ('site' or 'words'), ``rule`` and ``verdict`` ('allow' or 'block').

    ``rule`` is a host with an optional start of the path, or words that stand side by side.  Repeated rows count
    once and rows without a letter or digit are left out.  Other kinds or verdicts, one rule with both
    verdicts, and more than ``most`` rules raise a ValueError.
    """
    rows = table.select("kind", "rule", "verdict").where(F.lower("rule").rlike(TOKEN)).distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} url rules")
    kinds = {"site": site_rule, "words": word_rule}
    wrong = [r for r in rows if r["kind"] not in kinds or r["verdict"] not in ("allow", "block")]
    if wrong:
        raise ValueError(f"url rule of unknown kind or verdict: {wrong[0]}")
    if len({(r["kind"], r["rule"]) for r in rows}) < len(rows):
        raise ValueError("a url rule has both verdicts")
    return tuple(kinds[r["kind"]](r["rule"], r["verdict"]) for r in sorted(rows))


class RuleIndex:
    """Rules by their rarest token under given token counts."""

    def __init__(self, rules: tuple[Rule, ...], counts: dict[str, int]):
        self.filed: dict[str, list[Rule]] = {}
        self.patterns: dict[str, re.Pattern] = {}
        for rule in rules:
            token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.filed.setdefault(token, []).append(rule)

    def fits(self, rule: Rule, where: str) -> bool:
        """Whether a rule's expression, compiled when first needed, is found."""
        if rule.pattern not in self.patterns:
            self.patterns[rule.pattern] = re.compile(rule.pattern)
        return self.patterns[rule.pattern].search(where) is not None

    def judge(self, host: str, path: str) -> Rule | None:
        """The deciding rule; ties go to the name that sorts first."""
        where = f"{host}\n{path}"
        tokens = {"", *re.findall(TOKEN, where.lower())}
        fitting = [rule for t in tokens if t in self.filed for rule in self.filed[t] if self.fits(rule, where)]
        return min(fitting, key=lambda r: (-r.rank, r.name), default=None)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (name of the deciding rule or null) and ``verdict``; the default is allow.

    The host is in lower case; a url that is null or has no ``://`` gives an empty host and path
    and is allowed.  All rows stay; columns of the added names are replaced.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parted = pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws("\n", "host", "path")), F.lit(TOKEN), F.lit(0)))
    # At most one count for each token of the rules reaches the driver.
    known = pages.sparkSession.createDataFrame([(t,) for t in sorted({t for rule in rules for t in rule.tokens})], "token string")
    counts = parted.select(F.explode(tokens).alias("token")).join(F.broadcast(known), "token", "left_semi").groupBy("token").count()
    counted = {row["token"]: row["count"] for row in counts.collect()} if rules else {}

    @F.pandas_udf("struct<rule:string,verdict:string>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(rules, counted)
        for hosts, paths in batches:
            found = [index.judge(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": pd.Series([r and r.name for r in found], dtype=object),
                                "verdict": pd.Series([r.verdict if r else "allow" for r in found], dtype=object)})

    judged = free_name(parted, "_judged")
    return parted.withColumn(judged, judge("host", "path")).withColumns(
        {"rule": F.col(judged)["rule"], "verdict": F.col(judged)["verdict"]}).drop(judged)
