"""Judging page addresses by lists of allowed and blocked sites and paths.

Rules are kept in a trie over reversed host labels; each host's node holds a second trie over path
segments. A look-up walks at most the labels and segments of one address, whatever the number of
rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: The trie goes to every executor; longer lists are refused rather than sent.
MAX_RULE_BYTES = 256 << 20

COLUMNS = "host string, path string, rule string, verdict string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or an address without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


class RuleTrie:
    """Allow and block rules such as ``("org/news/", "allow")``: host, then the start of the path.

    A rule fits its host and all subdomains. Among fitting rules the one with the most host labels
    wins, then the one with the longest path. Of two equal rules the later one counts.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        size = 0
        for rule, verdict in rules:
            size += len(rule)
            if size > MAX_RULE_BYTES:
                raise ValueError(f"the rules hold more than {MAX_RULE_BYTES} bytes")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault("hosts", {}).setdefault(label, {})
            if not slash:
                node["any"] = (rule, verdict)
                continue
            *whole, start = path.split("/")
            node = node.setdefault("paths", {})
            for segment in whole:
                node = node.setdefault("next", {}).setdefault(segment, {})
            node.setdefault("starts", {})[start] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning (rule, verdict), or None."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get("hosts", {}).get(label)
            if node is None:
                break
            best = self._path(node, path) or node.get("any") or best
        return best

    @staticmethod
    def _path(node: dict, path: str) -> tuple[str, str] | None:
        if "paths" not in node or not path:
            return None
        node, best = node["paths"], None
        for segment in path[1:].split("/"):
            starts = node.get("starts", {})
            longest = min(len(segment), max(map(len, starts), default=-1))
            best = next((starts[segment[:n]] for n in range(longest, -1, -1) if segment[:n] in starts), best)
            node = node.get("next", {}).get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the winning ``rule`` (null if none fits) and its ``verdict``.

    One row for each row of ``pages``; repeated rows stay. Addresses that no rule fits, null ones among
    them, get the ``default`` verdict.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [trie.value.match(*part) or (None, default) for part in parts]
            columns = [batch.column("page_id"), *(pa.array(c, pa.string()) for c in ([p[0] for p in parts], [p[1] for p in parts], [f[0] for f in found], [f[1] for f in found]))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judge, f"page_id {pages.schema['page_id'].dataType.simpleString()}, {COLUMNS}")
