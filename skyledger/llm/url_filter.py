"""URL allowlist and blocklist filtering, backed by a trie.

The trie is keyed by host labels from right to left and then by path segments, so lookup cost
depends on the length of the URL rather than the number of rules. The trie is broadcast, so no
shuffle is needed.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shipping import broadcast_with_code
from skyledger.operators.layout import BROADCAST_BYTES_SETTING, get_broadcast_threshold

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Serialized size of a node, excluding its text.
_NODE_BYTES = 32


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a valid rule: {self}")

    @property
    def name(self) -> str:
        """The host and path, like ``example.net/en/``."""
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that ranks by rule length, then host length, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass
class _Node:
    labels: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    # Rules that terminate at this node, keyed by the required prefix of the next path segment.
    endings: dict[str, UrlRule] = field(default_factory=dict)
    longest_ending: int = 0


class RuleTrie:
    """Trie for looking up the rule that applies to a URL."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._root = _Node()
        self.size_bytes = 0
        for rule in sorted(rules, key=UrlRule.precedence):
            self._add(rule)

    def match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        return max(
            self._fitting(host, path.split("/")), key=UrlRule.precedence, default=None
        )

    def _add(self, rule: UrlRule) -> None:
        labels = rule.host.translate(_ASCII_LOWERCASE_TABLE).split(".")
        *segments, last_segment = rule.path.split("/")
        node = self._root
        for label in reversed(labels):
            node = node.labels.setdefault(label, _Node())
        for segment in segments:
            node = node.segments.setdefault(segment, _Node())
        node.endings[last_segment] = rule
        node.longest_ending = max(node.longest_ending, len(last_segment))
        n_nodes = len(labels) + len(segments) + 1
        self.size_bytes += 2 * len(rule.name.encode()) + n_nodes * _NODE_BYTES

    def _fitting(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.labels.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for prefix_length in range(min(node.longest_ending, len(segment)) + 1):
                    if rule := node.endings.get(segment[:prefix_length]):
                        yield rule
                if (node := node.segments.get(segment)) is None:
                    break


def classify_urls(
    pages_df: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` of each ``url``.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path runs from there to ``?`` or ``#`` and may be empty. Both are empty
    if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rows are classified independently, regardless of length, other columns or
    duplicates. Existing columns with these four names are overwritten. Empty input produces empty
    output.
    """
    spark = pages_df.sparkSession
    trie = RuleTrie(rules)
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    if trie.size_bytes > get_broadcast_threshold(spark):
        raise ValueError(
            f"the rules take {trie.size_bytes} bytes; raise {BROADCAST_BYTES_SETTING}"
        )
    broadcast_trie = broadcast_with_code(spark, trie)

    @F.pandas_udf("rule string, verdict string")
    def match_rules(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        matches = map(broadcast_trie.value.match, hosts, paths)
        decisions = [
            (rule.name, rule.verdict) if rule else (None, default) for rule in matches
        ]
        return pd.DataFrame(decisions, columns=["rule", "verdict"])

    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    decision = match_rules(host, path)
    return pages_df.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )
