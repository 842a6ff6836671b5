"""Host and top-level domain of page and referrer URLs.

The warehouse keys countries and referrers by the *host as cut from the URL*:
the third ``/``-separated piece, with ``www.``, case, port and query kept.
That rule is what the stored dimensions hold, so it stays the default;
:func:`normalize_host` is an opt-in clean-up for reports that want
``SHOP.DE:8443`` and ``shop.de`` to meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column | str) -> Column:
    """Third ``/``-separated piece of a URL; NULL when there are fewer pieces.

    ``https://shop.de:8443/a`` -> ``shop.de:8443``, ``file:///a`` -> ``''``,
    ``direct`` -> NULL.  ``get`` returns NULL out of range instead of failing
    under ANSI mode.
    """
    return F.get(F.split(F.col(url) if isinstance(url, str) else url, "/"), 2)


def url_tld(host: Column | str) -> Column:
    """Text after the last ``.`` of a host, or the whole host without a dot.

    ``www.shop.co.uk`` -> ``uk``, ``shop.de:8443`` -> ``de:8443``,
    ``shop.de.`` -> ``''``.
    """
    return F.substring_index(F.col(host) if isinstance(host, str) else host, ".", -1)


def normalize_host(host: Column | str) -> Column:
    """Lower-cased host without query or fragment, port, or trailing dots.

    The host is cut at the first ``?`` or ``#``.  Final dots and ports go, however many
    follow each other (``a:80.`` -> ``a``), so normalising twice changes nothing.
    """
    h = F.regexp_replace(F.col(host) if isinstance(host, str) else host, r"(?s)[?#].*\z", "")
    return F.lower(F.regexp_replace(h, r"(\.|:[0-9]+)+\z", ""))


def url_parameter(url: Column | str, name: str) -> Column:
    """Value of the first parameter called exactly ``name``, as written in the URL.

    Parameters stand between the first ``?`` and the first ``#``, parted by ``&``.  One
    without a value gives ``''``; NULL when the URL has no such parameter.
    """
    page = F.substring_index(F.col(url) if isinstance(url, str) else url, "#", 1)
    query = F.when(F.contains(page, F.lit("?")), F.substr(page, F.instr(page, "?") + 1))
    found = F.get(F.filter(F.split(query, "&"), lambda part: F.substring_index(part, "=", 1) == name), F.lit(0))
    return F.substr(found, F.lit(len(name) + 2))


def url_page(url: Column | str) -> Column:
    """The URL before its first ``?`` or ``#``."""
    return F.substring_index(F.substring_index(F.col(url) if isinstance(url, str) else url, "?", 1), "#", 1)
