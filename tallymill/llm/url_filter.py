"""URL filtering with a small set of host rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007), which rules out most URLs during the scan. Only candidate matches are shuffled for an exact hash
join with the blocklist, so false positives cost time but never change a verdict.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from tallymill.columns import (
    ColumnOrName,
    as_column,
    quoted,
    with_column_evaluated_once,
)
from tallymill.llm.frames import unique_column_name
from tallymill.scratch import materialize

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(?:utm_[^=]*|fbclid|gclid|msclkid|ref)(?:=|\z)"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# A block is one cache line, and a URL sets one bit in each of its 64-bit words.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, trailing dot or slash, tracking parameters and the
    fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = rtrim(concat(lit("?"), array_join(sort_array(parameters), "&")), lit("?"))
    return when(
        _extract_url_part(url, 1) != "",
        concat(host, rtrim(url_path(url), lit("/")), query),
    )


@dataclass(frozen=True)
class HostRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


class UrlBlocklist:
    """A blocklist of canonical URLs and its Bloom filter. Null, hostless and duplicate entries are dropped.

    The filter uses ``bits_per_url`` bits per URL, capped at ``max_filter_bytes`` to bound the broadcast size.
    Hitting the cap only increases the number of URLs sent to the exact join.
    """

    def __init__(
        self,
        blocklist_df: DataFrame,
        url: str = "url",
        *,
        bits_per_url: int = 16,
        max_filter_bytes: int = 2**26
    ):
        canonical_df = with_column_evaluated_once(
            blocklist_df, "canonical", canonical_url(quoted(url))
        )
        self.urls = materialize(canonical_df.select("canonical").dropna().distinct())
        self.n_blocks = max(
            1,
            min(self.urls.count() * bits_per_url // 8, max_filter_bytes)
            // _BLOCK_BYTES,
        )
        words = array(*map(bit_or, _bloom_bitmasks(col("canonical")))).alias("words")
        self.blocks = materialize(
            self.urls.groupBy(self._block(col("canonical")).alias("block")).agg(words)
        )

    def screen(self, df: DataFrame, canonical_col: str, name: str) -> DataFrame:
        """Add the Bloom filter result as ``name``: true for all blocklisted canonical URLs and some false positives."""
        block_col = unique_column_name(df, "_block")
        words_col = unique_column_name(df, "_words")
        blocks_df = broadcast(self.blocks.toDF(block_col, words_col))
        bit_checks = [
            col(words_col)[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bloom_bitmasks(col(canonical_col)))
        ]
        is_candidate = reduce(
            operator.and_, bit_checks, isnotnull(canonical_col) & isnotnull(words_col)
        )
        joined_df = df.join(
            blocks_df, self._block(col(canonical_col)) == col(block_col), "left"
        )
        return joined_df.withColumn(name, is_candidate).drop(block_col, words_col)

    def mark(self, df: DataFrame, url: str = "url", name: str = "listed") -> DataFrame:
        """Add an exact blocklist membership flag as ``name``. It is false for a null or hostless URL."""
        canonical_col, candidate_col, match_col = (
            unique_column_name(df, base)
            for base in ("_canonical", "_possible", "_match")
        )
        screened_df = self.screen(
            with_column_evaluated_once(df, canonical_col, canonical_url(quoted(url))),
            canonical_col,
            candidate_col,
        )
        unmatched_df = screened_df.filter(~col(candidate_col)).withColumn(
            name, lit(False)
        )
        # The blocklist is deduplicated, so only the input side can be skewed, and AQE splits those partitions.
        blocklist_df = self.urls.toDF(match_col).hint("shuffle_hash")
        joined_df = screened_df.filter(col(candidate_col)).join(
            blocklist_df, col(canonical_col) == col(match_col), "left"
        )
        return unmatched_df.union(
            joined_df.withColumn(name, isnotnull(match_col)).drop(match_col)
        ).drop(canonical_col, candidate_col)

    def judge(
        self, df: DataFrame, rules: Sequence[HostRule] = (), url: str = "url"
    ) -> DataFrame:
        """Add ``host``, ``path``, ``listed``, ``rule`` and ``verdict`` to every row of ``df``, overwriting existing
        columns with those names.

        The longest matching rule takes precedence, with ties going to the first. If none matches, ``rule`` is null and
        the verdict is ``block`` for a blocklisted URL and ``allow`` otherwise, including for a null URL.
        """
        annotated_df = self.mark(df, url).withColumns(
            {"host": url_host(quoted(url)), "path": url_path(quoted(url))}
        )
        blocklist_decision = array(
            lit(None), when(col("listed"), "block").otherwise("allow")
        )
        rule_decisions = [
            when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        decision = coalesce(*rule_decisions, blocklist_decision)
        return annotated_df.withColumns({"rule": decision[0], "verdict": decision[1]})

    def _block(self, canonical: Column) -> Column:
        return pmod(xxhash64(lit("block"), canonical), self.n_blocks)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(coalesce(as_column(url), lit("")), _HOST_PATH_QUERY, group)


def _bloom_bitmasks(canonical: Column) -> list[Column]:
    """Return a URL's single-bit mask for each word of a Bloom filter block."""
    positions = (
        shiftright(xxhash64(canonical), 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
