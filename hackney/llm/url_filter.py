"""URL filtering with a bit-parallel wildcard automaton.

All rules are globs over a canonical URL: the lower-cased host, a separator that no
text contains, and the path. They are packed one after another into the bits of a few
64-bit words, one bit per position of each glob. Reading one symbol of a URL advances
every glob at once:

    state = ((state << 1) & follows[symbol]) | (state & stays[symbol])

``follows`` has the positions that the symbol may enter and ``stays`` those standing
before a ``*``. numpy applies the step to all URLs of a batch together.

Site rules name a host and a path prefix; they cover the host's subdomains, and the
longest that fits decides. Where none fits, a URL that matches a spam glob is blocked
and any other is allowed. A null URL, or one without ``://``, has an empty host and
path, fits no rule and is allowed. Repeated rows are judged alike and an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tables import read_table


class SiteRule(NamedTuple):
    verdict: str
    host: str
    path: str


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# Globs over the host: sites that exist for advertising, gambling, adult content or spam.
SPAM_HOSTS = (
    "*ads-track*",
    "*adserv*",
    "*casino*",
    "*free-bets*",
    "*cheap-pills*",
    "*viagra*",
    "adult-*",
    "*.adult-*",
    "*porn*",
    "*spam-farm*",
)

# Follows all byte values: stands between host and path.
SEPARATOR = 256
ANY = -1
HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})

RESULT = "host string, path string, rule string, verdict string, spam_glob string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    found = HOST_AND_PATH.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def glob_symbols(host_glob: str, path_glob: str) -> list[int]:
    """The symbols of a glob, ``ANY`` for each star."""
    host, path = ([ANY if b == ord("*") else b for b in g.encode()] for g in (host_glob, path_glob))
    return [*host, SEPARATOR, *path]


class GlobAutomaton:
    """Tells, for many texts at once, which of many globs match them whole."""

    def __init__(self, globs: list[list[int]]):
        start, follows, stays, self.ends = [], [], [], []
        bit = 0
        for glob in globs:
            start.append(bit)
            for symbol in glob:
                if symbol == ANY:
                    stays.append(bit)
                else:
                    bit += 1
                    follows.append((symbol, bit))
            self.ends.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self.start = self._mask(start)
        self.follows = np.zeros((SEPARATOR + 1, self.words), dtype=np.uint64)
        for symbol, at in follows:
            self.follows[symbol] |= self._mask([at])
        # A star never runs across the separator.
        self.stays = np.tile(self._mask(stays), (SEPARATOR + 1, 1))
        self.stays[SEPARATOR] = 0

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def matches(self, texts: list[np.ndarray]) -> np.ndarray:
        """A row per text and a column per glob, true where the glob matches."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        # Longest first, so the texts that still have symbols are always the first ones.
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        symbols = np.concatenate([*texts, np.zeros(0, np.int16)])
        state = np.tile(self.start, (len(texts), 1))
        for step in range(int(lengths[0]) if len(texts) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))
            symbol = symbols[begins[:live] + step]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.follows[symbol]) | (now & self.stays[symbol])
        found = np.empty((len(texts), len(self.ends)), dtype=bool)
        for column, end in enumerate(self.ends):
            found[order, column] = (state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)
        return found


def _judge_with(site_rules: tuple[SiteRule, ...], spam_hosts: tuple[str, ...]):
    rules = sorted(site_rules, key=lambda r: -len(r.host + r.path))
    globs = [glob_symbols(h, r.path + "*") for r in rules for h in (r.host, "*." + r.host)]
    automaton = GlobAutomaton(globs + [glob_symbols(h, "*") for h in spam_hosts])

    def judge(urls: pd.Series) -> pd.DataFrame:
        parts = [split_url(url) for url in urls]
        found = automaton.matches(
            [np.array([*h.encode(), SEPARATOR, *p.encode()], dtype=np.int16) for h, p in parts]
        )
        rows = []
        for (host, path), hits in zip(parts, found):
            fits = hits[: 2 * len(rules)].reshape(-1, 2).any(axis=1)
            spam = hits[2 * len(rules) :]
            rule = rules[int(fits.argmax())] if fits.any() else None
            glob = spam_hosts[int(spam.argmax())] if spam.any() else None
            verdict = rule.verdict if rule else "block" if glob else "allow"
            rows.append((host, path, rule and rule.host + rule.path, verdict, glob))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "spam_glob"])

    return judge


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    site_rules: tuple[SiteRule, ...] = SITE_RULES,
    spam_hosts: tuple[str, ...] = SPAM_HOSTS,
) -> DataFrame:
    """Per page its id, host, path, deciding site rule, verdict and matching spam glob."""
    judge = F.pandas_udf(_judge_with(site_rules, spam_hosts), RESULT)
    return pages.select(F.col(id_col), judge(F.col(url_col)).alias("judged")).select(
        id_col, "judged.*"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
