"""Allow or block pages by the longest rule that matches their host and path."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorgrid.llm.steps import (
    stored,
    materialize_and_clean_up,
    text_or_empty,
    with_computed_columns,
)
from sensorgrid.runtime import broadcast_object, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
# A trie uses about 30 times as much memory as its raw rules.
SHARD_BYTES = 8 * 2**20

_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# (host length, path length, verdict, rule text). The largest tuple takes precedence.
_Match = tuple[int, int, str, str]
_MATCH_SCHEMA = (
    "match struct<host_length: int, path_length: int, verdict: string, rule: string>"
)


@dataclass(slots=True)
class _Node:
    """A trie node. `children` is keyed by host label, or by path segment under a host's `paths`.

    `rules` holds the rules whose complete path segments lead to this node, keyed by the text after
    their last slash.
    """

    children: dict[str, "_Node"] = field(default_factory=dict)
    paths: "_Node | None" = None
    rules: dict[str, _Match] = field(default_factory=dict)

    def grown(self, keys: Iterable[str]) -> "_Node":
        """Return the descendant at `keys`, creating any missing nodes."""
        node = self
        for key in keys:
            node = node.children.get(key) or node.children.setdefault(key, _Node())
        return node


class RuleTrie:
    """A trie of rules, indexed by reversed host labels and then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root = _Node()
        for host, path, verdict in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"the verdict of {host}{path} is neither allow nor block"
                )
            host_node = self._root.grown(reversed(host.split(".")) if host else [])
            host_node.paths = host_node.paths or _Node()
            *segments, tail = path.split("/")
            node_rules = host_node.paths.grown(segments).rules
            node_rules[tail] = max(
                node_rules.get(tail, ()), (len(host), len(path), verdict, host + path)
            )

    def longest_match(self, host: str, path: str) -> _Match | None:
        """Return the matching rule with the longest host, breaking ties by longest path."""
        host_nodes = [self._root]
        for label in reversed(host.split(".")):
            if label not in host_nodes[-1].children:
                break
            host_nodes.append(host_nodes[-1].children[label])
        for host_node in reversed(host_nodes):
            if host_node.paths and (match := self._longest_path(host_node.paths, path)):
                return match
        return None

    def longest_matches(self, paths: pa.Array, hosts: pa.Array) -> list[_Match | None]:
        """Return the `longest_match` for each host and path pair."""
        return list(map(self.longest_match, hosts.to_pylist(), paths.to_pylist()))

    @staticmethod
    def _longest_path(node: _Node | None, path: str) -> _Match | None:
        best = None
        for segment in path.split("/"):
            if len(node.rules) <= len(segment):
                candidates = [
                    rule
                    for prefix, rule in node.rules.items()
                    if segment.startswith(prefix)
                ]
            else:
                candidates = [
                    node.rules.get(segment[:end], ()) for end in range(len(segment) + 1)
                ]
            best = max(candidates, default=None) or best
            if not (node := node.children.get(segment)):
                break
        return best


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _build_trie(rules: pa.Table) -> RuleTrie:
    return RuleTrie(
        zip(*rules.select(["host", "path", "verdict"]).to_pydict().values())
    )


def _group_size_bytes() -> Column:
    """Return an aggregate that estimates the size in bytes of a group of rules or URLs."""
    return F.sum(octet_length("host") + octet_length("path") + 8)


def _host_suffixes(n_labels: int) -> Column:
    """Return the suffixes of `host` with up to `n_labels` labels, including the empty suffix."""
    depths = sequence(lit(0), least(size(split("host", r"\.")), lit(n_labels)))
    return array_distinct(
        transform(
            depths, lambda n: call_function("substring_index", "host", lit("."), -n)
        )
    )


def _match_in_tiles(urls: DataFrame, rules: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the `match` for each distinct `host` and `path` that has one, for any rule set size.

    A URL is a candidate only for the rule hosts (sites) that are suffixes of its own host. Each
    site's rules and candidate URLs are hashed into buckets well below `shard_bytes`, and every rule
    bucket is paired with every URL bucket. These pairs (tiles) are hashed into groups of about
    `shard_bytes`, and each group builds its own trie.
    """
    rules = stored(rules.distinct().withColumn("site", col("host")))
    urls = urls.distinct()
    n_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0]
    site_sizes = stored(rules.groupBy("site").agg(_group_size_bytes().alias("ruled")))
    candidates = urls.withColumn("site", explode(_host_suffixes(n_labels)))
    candidates = stored(candidates.join(site_sizes, "site", "left_semi"))
    site_sizes = stored(
        site_sizes.join(
            candidates.groupBy("site").agg(_group_size_bytes().alias("visited")), "site"
        )
    )
    n_rule_buckets, n_url_buckets = (
        ceil(col(size_col) * 4 / shard_bytes) for size_col in ("ruled", "visited")
    )
    total_bytes = site_sizes.agg(
        F.sum(col("ruled") * n_url_buckets + col("visited") * n_rule_buckets)
    ).first()[0]
    n_groups = math.ceil((total_bytes or 1) / shard_bytes)

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("host", "path"), n_buckets)

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(sequence(lit(0).cast("bigint"), n_buckets - 1))

    def group_tiles(
        df: DataFrame, rule_bucket: Column, url_bucket: Column
    ) -> GroupedData:
        tiles = df.join(site_sizes, "site").select(
            *df.columns, rule_bucket.alias("p"), url_bucket.alias("b")
        )
        group = pmod(xxhash64("site", "p", "b"), lit(n_groups))
        rows = tiles.withColumn("group", group).drop("site", "p", "b")
        return rows.repartition(
            get_shuffle_partitions(rows.sparkSession), "group"
        ).groupBy("group")

    schema = StructType.fromDDL(f"host string, path string, {_MATCH_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def match_group(group_urls: pa.Table, group_rules: pa.Table) -> pa.Table:
        hosts = group_urls["host"]
        paths = group_urls["path"]
        group_matches = _build_trie(group_rules).longest_matches(paths, hosts)
        return pa.table([hosts, paths, group_matches], schema=arrow_schema).drop_null()

    matches = (
        group_tiles(
            candidates, explode_buckets(n_rule_buckets), hash_bucket(n_url_buckets)
        )
        .cogroup(
            group_tiles(
                rules, hash_bucket(n_rule_buckets), explode_buckets(n_url_buckets)
            )
        )
        .applyInArrow(match_group, schema)
    )
    return matches.groupBy("host", "path").agg(F.max("match").alias("match"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict`, replacing any such columns.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest host takes precedence, then the longest path, then block over
    allow. An empty or null rule host or path is a wildcard, and rules with a null verdict are
    ignored. If no rule matches, `rule` is null and the verdict is `default`.

    Rule sets of up to `shard_bytes` are broadcast as a single trie, so the pages are not shuffled.
    Larger sets stay distributed and are matched against the distinct URLs per site, with the same
    verdicts. Duplicate rows and other columns are preserved, and URLs may have any length. Empty
    `pages` yields no rows, and with empty `rules` every verdict is `default`.
    """
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_REGEX, group)
        for group in (1, 2)
    )
    passthrough_cols = pages.drop("host", "path", "rule", "verdict").columns
    parsed_pages = pages.select(
        struct("*").alias("row"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    rules = rules.where("verdict IS NOT NULL").select(
        _lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    invalid_verdict = F.max(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict")))
    n_bytes, invalid_verdict = rules.agg(_group_size_bytes(), invalid_verdict).first()
    if invalid_verdict is not None:
        raise ValueError(f"the verdict {invalid_verdict!r} is neither allow nor block")
    if (n_bytes or 0) <= shard_bytes:
        trie = broadcast_object(pages.sparkSession, _build_trie(rules.toArrow()))
        parsed_pages = with_computed_columns(
            parsed_pages,
            ["path", "host"],
            lambda *url_parts: [trie.value.longest_matches(*url_parts)],
            _MATCH_SCHEMA,
        )
    else:
        urls = parsed_pages.select("host", "path")
        matches = materialize_and_clean_up(
            lambda: _match_in_tiles(urls, rules, shard_bytes)
        )
        parsed_pages = parsed_pages.join(matches, ["host", "path"], "left")
    return parsed_pages.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "host",
        "path",
        "match.rule",
        coalesce("match.verdict", lit(default)).alias("verdict"),
    )
