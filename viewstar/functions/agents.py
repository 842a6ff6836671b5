"""Browser and operating-system families of user-agent strings.

Families follow the names used by the public ua-parser project (``Chrome
Mobile``, ``Samsung Internet``, ``Mac OS X``, ...), which is what the stored
user-agent dimension already holds.  The rules are ordered: the first match
wins, so more specific products come before the engines they embed (Edge and
Samsung Internet before Chrome, Chrome before Safari, iOS before Mac OS X,
Android before Linux).  Rules are substring tests evaluated by Spark; no
Python runs per row.

Agents outside these rules fall back to ``Other``; callers with a fuller rule
set pass their own lists to :func:`browser_family` / :func:`os_family`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crawler names: a product token containing bot, crawl or spider; the family
# is the token itself ("Googlebot", "Seeklybot").
BOT_NAME_PATTERN = r"([A-Za-z0-9_\-]*(?:[Bb]ot|[Cc]rawl|[Ss]pider)[A-Za-z0-9_\-]*)/"
BOT_MARKERS = ["bot", "Bot", "crawl", "Crawl", "spider", "Spider"]

# Each rule is (family, condition); a condition is a list of groups that must
# all hold, and a group holds when the agent contains any of its substrings
# (a leading "^" means "starts with").  Plain substring tests keep the
# classification linear in the agent's length, however long the agent is.
BROWSER_RULES: list[tuple[str, list[list[str]]]] = [
    ("curl", [["^curl/"]]),
    ("Python Requests", [["^python-requests/"]]),
    ("Facebook", [["FBAN/", "FBAV/", "FB_IAB/"]]),
    ("Instagram", [["Instagram"]]),
    ("Edge", [["Edg/", "Edge/"]]),
    ("Edge Mobile", [["EdgA/", "EdgiOS/"]]),
    ("Opera Mobile", [["OPR/"], ["Mobile"]]),
    ("Opera Mobile", [["Opera Mobi"]]),
    ("Opera", [["OPR/", "Opera/"]]),
    ("Samsung Internet", [["SamsungBrowser/"]]),
    ("Yandex Browser", [["YaBrowser/"]]),
    ("UC Browser", [["UCBrowser/"]]),
    ("Chrome Mobile iOS", [["CriOS/"]]),
    ("Firefox iOS", [["FxiOS/"]]),
    ("Chrome Mobile WebView", [["; wv)"]]),
    ("Chrome Mobile WebView", [["Android"], ["Version/"], [" Chrome/"]]),
    ("Chrome Mobile", [["Chrome/"], ["Mobile"]]),
    ("Chrome", [["Chrome/", "Chromium/"]]),
    ("Firefox Mobile", [["Android"], ["Mobile"], ["Firefox/"]]),
    ("Firefox", [["Firefox/"]]),
    ("IE", [["Trident/", "MSIE "]]),
    ("Mobile Safari", [["iPhone", "iPad", "iPod"], ["Version/"], ["Mobile/"], ["Safari/"]]),
    ("Mobile Safari UI/WKWebView", [["iPhone", "iPad", "iPod"], ["Mobile/"]]),
    ("Safari", [["Version/"], ["Safari/"]]),
]

OS_RULES: list[tuple[str, list[list[str]]]] = [
    # First, as its agents also name Android and iPhone.
    ("Windows Phone", [["Windows Phone"]]),
    ("iOS", [["iPhone", "iPad", "iPod"]]),
    ("Android", [["Android"]]),
    ("Chrome OS", [["CrOS"]]),
    ("Windows", [["Windows"]]),
    ("Mac OS X", [["Mac OS X", "Macintosh"]]),
    ("Ubuntu", [["Ubuntu"]]),
    ("Fedora", [["Fedora"]]),
    ("Linux", [["Linux"]]),
]

OTHER = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _holds(ua: Column, condition: list[list[str]]) -> Column:
    def test(s: str) -> Column:
        return ua.startswith(s[1:]) if s.startswith("^") else ua.contains(s)

    groups = [reduce(lambda a, b: a | b, [test(s) for s in group]) for group in condition]
    return reduce(lambda a, b: a & b, groups)


def _rule_chain(ua: Column, rules, fallback: Column) -> Column:
    expr = None
    for family, condition in rules:
        cond = _holds(ua, condition)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return fallback if expr is None else expr.otherwise(fallback)


def _of_value(user_agent: Column | str, family: Callable[[Column], Column]) -> Column:
    """``family`` of an agent, as a lambda over it.  Written out in a projection, the hundreds of
    tests make a method that the JVM leaves uncompiled, which is many times slower."""
    return F.transform(F.array(_col(user_agent)), family)[0]


def _cached(builder):
    """Build a rule expression once per Spark context and input column name:
    a rule chain is hundreds of expression nodes, each a call into the JVM."""
    cache: dict = {}

    def build(user_agent: Column | str, rules=None) -> Column:
        if rules is not None or not isinstance(user_agent, str):
            return builder(user_agent, rules)
        from pyspark import SparkContext
        key = (id(SparkContext._active_spark_context), user_agent)
        if key not in cache:
            cache[key] = builder(user_agent, None)
        return cache[key]

    build.__doc__ = builder.__doc__
    build.__name__ = builder.__name__
    return build


@_cached
def browser_family(user_agent: Column | str, rules=None) -> Column:
    """Browser family; NULL or empty agents are ``Other``."""

    def family(ua: Column) -> Column:
        maybe_bot = reduce(lambda a, b: a | b, [ua.contains(m) for m in BOT_MARKERS])
        bot = F.when(maybe_bot, F.regexp_extract(ua, BOT_NAME_PATTERN, 1))
        chain = _rule_chain(ua, BROWSER_RULES if rules is None else rules, F.lit(OTHER))
        return (F.when(ua.isNull() | (ua == ""), F.lit(OTHER))
                .when(F.coalesce(bot, F.lit("")) != "", bot)
                .otherwise(chain))

    return _of_value(user_agent, family)


@_cached
def os_family(user_agent: Column | str, rules=None) -> Column:
    """Operating-system family; NULL or empty agents are ``Other``."""

    def family(ua: Column) -> Column:
        chain = _rule_chain(ua, OS_RULES if rules is None else rules, F.lit(OTHER))
        return F.when(ua.isNull() | (ua == ""), F.lit(OTHER)).otherwise(chain)

    return _of_value(user_agent, family)


# Substrings that mark automated traffic, compared case-insensitively.
AUTOMATION_MARKERS = ["bot", "crawl", "spider", "curl", "python-requests"]


def is_automated(user_agent: Column | str) -> Column:
    """True when the agent names a crawler or a scripting client."""
    ua = F.lower(_col(user_agent))
    cond = None
    for marker in AUTOMATION_MARKERS:
        c = ua.contains(marker)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))
