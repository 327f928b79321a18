"""Classify, build and parse the source site's URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from pitchlake.functions.paths import format_match_id

SEASON, MONTH, LIVE = "season", "month", "live"


@dataclass(frozen=True)
class UrlRule:
    """Matching rule for one kind of data URL.

    ``word`` is a substring of every matching URL. None of its characters has a short JSON escape
    sequence, so it can be used to prefilter raw log messages before parsing.
    """

    section: str
    word: str
    ending: str = ""
    longer_than: int = 0


# The three kinds of responses that contain data: season pages, month payloads and match pages.
URL_RULES = {
    SEASON: UrlRule("/regions/", "regions", longer_than=100),
    MONTH: UrlRule("/tournaments/", "isAggregate=false", ending="&isAggregate=false"),
    LIVE: UrlRule("/matches/", "live", ending="/live"),
}


@dataclass(frozen=True)
class Site:
    """The source site of the captures. URLs are matched case-sensitively, without normalisation."""

    base_url: str = "https://stats.example"

    def is_kind(self, url: Column, kind: str) -> Column:
        """Return whether the URL matches the rule for ``kind``."""
        rule = URL_RULES[kind]
        condition = url.startswith(self.base_url + rule.section)
        if rule.ending:
            condition &= url.endswith(rule.ending)
        if rule.longer_than:
            condition &= length(url) > rule.longer_than
        return condition

    def kind(self, url: Column) -> Column:
        """Classify a URL as 'season', 'month' or 'live'. Returns null for any other URL."""
        return coalesce(*(when(self.is_kind(url, kind), kind) for kind in URL_RULES))

    def match_url(self, match_id: Column) -> Column:
        """Build the URL of a match page."""
        rule = URL_RULES[LIVE]
        return concat(
            lit(self.base_url + rule.section),
            format_match_id(match_id),
            lit(rule.ending),
        )


DEFAULT_SITE = Site()


def extract_url_month(url: Column) -> Column:
    """Extract the month: the first six digits directly after a ``d=``, or null if not found."""
    return nullif(regexp_extract(url, r"d=([0-9]{6})", 1), lit(""))


def extract_url_host(url: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without the port, or null for other URLs."""
    host = lower(regexp_extract(url, r"^https?://([^/:?#]*+)", 1))
    return when(url.startswith("https://") | url.startswith("http://"), host)
