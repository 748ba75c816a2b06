"""Blocking of web addresses by a weighted vocabulary and host rules.

One Aho-Corasick automaton finds every listed term in an address at once.  A
term counts only where it stands alone, between characters that are neither
letters nor digits, so that "sussex" or "analysis" do no harm.  One strict term
rejects an address; soft terms, innocent one by one, do so from two different
ones on.  Rules for a host and the start of a path come before the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address alone: what adult, gambling and spam sites call themselves.
STRICT_TERMS = (
    "baccarat", "bookmaker", "bookmakers", "camgirl", "camgirls", "camsex", "casino", "casinos", "escorts", "gangbang", "hardcore", "hentai",
    "milf", "milfs", "porn", "porno", "pornos", "pornstar", "pornstars", "sexcam", "sexcams", "spam", "spammer", "spammers", "sportsbook",
    "sportsbooks", "xxx",
)

#: Terms that reject an address when several different ones occur.
SOFT_TERMS = (
    "ads", "adserver", "adult", "adults", "affiliate", "affiliates", "banners", "bet", "bets", "betting", "blackjack", "bonus", "bonuses",
    "cheap", "cheapest", "cialis", "crack", "cracked", "cracks", "dating", "erotic", "erotica", "escort", "free", "gamble", "gambling", "hot",
    "jackpot", "jackpots", "keygen", "keygens", "loan", "loans", "lottery", "naked", "nude", "nudes", "payday", "pharmacy", "pill", "pills",
    "poker", "popunder", "popups", "replica", "replicas", "roulette", "sex", "sexy", "slot", "slots", "torrent", "torrents", "track", "tracker",
    "trackers", "tracking", "viagra", "warez", "webcam", "webcams",
)

#: Soft terms that harmless addresses hold too; they count only beside one that is none of these.
EVERYDAY_TERMS = frozenset((
    "adult", "adults", "bonus", "bonuses", "cheap", "cheapest", "crack", "cracked", "cracks", "free", "hot", "loan", "loans", "replica",
    "replicas", "slot", "slots", "track", "tracker", "trackers", "tracking",
))


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below the start of a path."""

    host: str
    path: str
    verdict: str


class UrlVocabulary:
    """Counts the different strict and soft terms of an address.

    Terms that begin with another one, such as its plural, count as the same.
    """

    def __init__(self, strict: tuple[str, ...], soft: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        for kind, terms in enumerate((soft, strict)):
            for term in terms:
                word = min((t for t in terms if term.startswith(t)), key=len)
                self.automaton.add_word(term, (kind, len(term), word))
        self.automaton.make_automaton()

    def count(self, url: str) -> tuple[int, int]:
        """Different strict and soft terms that stand alone in ``url``; everyday terms alone count as none."""
        text = url.lower()
        found: tuple[set[str], set[str]] = (set(), set())
        for end, (kind, size, word) in self.automaton.iter(text):
            start = end + 1 - size
            if not text[start - 1 : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                found[kind].add(word)
        return len(found[1]), 0 if found[0] <= EVERYDAY_TERMS else len(found[0])


def _counter(strict: tuple[str, ...], soft: tuple[str, ...], url_column: str, columns: list[str]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = UrlVocabulary(strict, soft)
        for batch in batches:
            counts = [vocabulary.count(u or "") for u in batch.column(url_column).to_pylist()]
            yield pa.record_batch({c: batch.column(c) for c in columns} | {
                "strict_terms": pa.array([c[0] for c in counts], pa.int32()),
                "soft_terms": pa.array([c[1] for c in counts], pa.int32()),
            })

    return count


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = (),
    url_column: str = "url",
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Judge every address: ``verdict`` is ``allow`` or ``block``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case, and the path what follows up to ``?``, ``#`` or the end;
    both are empty for a null address or one without ``://``.  A rule fits its
    host and all subdomains where the path starts with the rule's; the longest
    rule decides.  Without one, an address is blocked for one strict term or
    ``soft_limit`` different soft terms.

    Returns the columns of ``pages`` and ``host``, ``path``, ``rule`` (host and path
    of the rule that fits, else null), ``strict_terms``, ``soft_terms`` and
    ``verdict``; existing columns of these names are replaced.
    """
    added = ("host", "path", "rule", "strict_terms", "soft_terms", "verdict")
    columns = [c for c in pages.columns if c not in added or c == url_column]
    kept = pages.select(*columns)
    schema = kept.withColumns({"strict_terms": F.lit(None).cast("int"), "soft_terms": F.lit(None).cast("int")}).schema
    counted = kept.mapInArrow(_counter(strict, soft, url_column, columns), schema)
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    after_scheme = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = counted.withColumns({
        "host": F.translate(F.regexp_extract(url, after_scheme, 1), capitals, capitals.lower()),
        "path": F.regexp_extract(url, after_scheme, 2),
    })
    rule, verdict = F.lit(None).cast("string"), F.when(
        (F.col("strict_terms") > 0) | (F.col("soft_terms") >= soft_limit), "block"
    ).otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        own_host = (F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))
        fits = own_host & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return parts.withColumns({"rule": rule, "verdict": verdict})
