"""Allow or block URLs using explicit rules and a tree of path templates learned from labels.

Each host's paths form a tree, which is generalised one level at a time. Numbers and ids are replaced
with placeholders, and low-support segments with the wildcard ``*``. Siblings whose bad-page rate does
not differ significantly from that of the sibling with the most labels are merged with it as ``name|*``,
along with their subtrees. A template is blocked if its smoothed bad-page rate reaches a threshold, so a
few labels generalise to the many unlabelled pages with similar paths.

Implemented entirely in Spark SQL. Pages are pre-aggregated by shape (host and normalized path), and no
step requires all of a host's rows in a single task.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.tables import with_lookup_column
from skerry.operators.lookup import Lookup
from skerry.operators.relational import unique_column_name
from skerry.workspace import pin

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = (
    r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{16,}+\b"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring path templates.

    A segment needs at least ``min_support`` pages to get its own branch. Branches merge if their bad-page
    rates are within ``merge_deviations`` standard errors. A template's purity is its bad-page rate,
    smoothed with ``prior_pages`` pseudo-counts at a rate of ``prior_share``. It is blocked if its purity is
    at least ``block_purity``. At ``max_depth`` levels, the rest of the path is treated as one segment.
    """

    min_support: int = 5
    merge_deviations: float = 1.96
    prior_pages: float = 2.0
    prior_share: float = 0.5
    block_purity: float = 0.8
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url: str = "url",
    label: str = "bad",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``template`` and ``purity`` columns.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains by path prefix. The
    longest matching rule takes precedence; ties go to the longer host, then to ``block``. Rules with a
    null host or an unknown verdict are ignored. If no rule matches, the template determines the
    verdict. ``label`` is true for a bad page, false for a good one and null if unknown.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual. Duplicate
    rows all count towards the template statistics, and each gets a verdict.
    """
    host = F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pages.withColumns({"host": host, "path": _extract_url_part(url, 2)})
    shape = F.struct("host", _normalize_path(F.col("path")).alias("path"))
    labelled = parsed.select(
        shape.alias("shape"), F.col(label).try_cast("boolean").alias("bad")
    )

    candidates_col = unique_column_name("candidates", pages)
    leaf_col = unique_column_name("leaf", pages)
    enriched = with_lookup_column(
        parsed,
        candidates_col,
        F.col("host"),
        _match_rules_by_host(parsed.select("host").distinct(), rules),
    )
    enriched = with_lookup_column(
        enriched, leaf_col, shape, _build_templates(labelled, settings)
    )
    best_rule = F.get(
        F.filter(
            candidates_col, lambda rule: F.startswith(F.col("path"), rule["path"])
        ),
        0,
    )
    template_verdict = F.when(
        F.col(leaf_col)["purity"] >= settings.block_purity, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "rule": F.concat(best_rule["domain"], best_rule["path"]),
        "verdict": F.coalesce(best_rule["verdict"], template_verdict),
    }
    output_columns |= {name: F.col(leaf_col)[name] for name in ("template", "purity")}
    return enriched.withColumns(output_columns).drop(candidates_col, leaf_col)


def contains_any_term(content: Column, terms: Sequence[str]) -> Column:
    """Check whether any of ``terms`` occurs as a word (null for null input), as a weak label for unlabelled pages."""
    return F.lower(content).rlike(
        rf"\b(?:{'|'.join(re.escape(term.lower()) for term in terms)})\b"
    )


def _extract_url_part(url: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _normalize_path(path: Column) -> Column:
    """Replace ids and numbers with placeholders and remove empty segments."""
    masked_path = F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.btrim(F.regexp_replace(masked_path, "//+", "/"), F.lit("/"))


def _match_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each host that matches a rule, with its matching rules in order of precedence."""
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    domain = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    path = F.coalesce("path", F.lit(""))
    rules_by_domain = Lookup(
        valid_rules.select(domain.alias("domain"), path.alias("path"), "verdict"),
        ["domain"],
    )
    max_domain_depth = (
        rules_by_domain.table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0]
        or 1
    )
    host_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -n)
                for n in range(1, max_domain_depth + 1)
            )
        )
    )
    matches = rules_by_domain.join(hosts.withColumn("domain", F.explode(host_suffixes)))
    ranked_rule = F.struct(
        F.length(F.concat("domain", "path")),
        F.length("domain"),
        "verdict",
        "domain",
        "path",
    )
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_set(ranked_rule), asc=False)
    )


def _build_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map each shape to a struct of its ``template`` and that template's ``purity``."""
    shapes = pages.groupBy("shape").agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    segments = F.array_remove(F.split("shape.path", "/", settings.max_depth), "")
    shapes = pin(shapes.withColumns({"segments": segments, "template": F.lit("")}))
    for level in range(shapes.agg(F.max(F.size("segments"))).first()[0] or 0):
        shapes = pin(_extend_templates(shapes, level, settings))

    purity = (F.col("bad") + settings.prior_pages * settings.prior_share) / (
        F.col("labelled") + settings.prior_pages
    )
    leaves = _sum_counts(shapes, _node_key().alias("node")).select(
        "node", F.struct("node.template", purity.alias("purity"))
    )
    return with_lookup_column(shapes, "leaf", _node_key(), leaves).select(
        "shape", "leaf"
    )


def _node_key() -> Column:
    return F.struct("shape.host", "template")


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _extend_templates(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append the generalised form of the next path segment, if any, to each template."""
    edge = F.struct(_node_key().alias("node"), F.get("segments", level).alias("name"))
    branch_name = F.when(
        F.col("pages") >= settings.min_support, F.col("edge.name")
    ).otherwise(WILDCARD)
    edges = _sum_counts(shapes.filter(F.size("segments") > level), edge.alias("edge"))
    edges = pin(
        edges.withColumn("branch", F.struct("edge.node", branch_name.alias("name")))
    )
    merged_edges = with_lookup_column(
        edges,
        "merged",
        F.col("branch"),
        _find_branch_merges(_sum_counts(edges, "branch"), settings),
    )
    extended = with_lookup_column(
        shapes,
        "next",
        edge,
        merged_edges.select("edge", F.coalesce("merged", "branch.name")),
    )
    return extended.withColumn("template", F.concat_ws("/", "template", "next")).drop(
        "next"
    )


def _find_branch_merges(branches: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map mergeable branches to their merged name using a two-proportion z-test. Unlabelled branches never merge."""
    labelled = branches.filter("labelled > 0").select("branch.*", "labelled", "bad")
    anchors = labelled.groupBy("node").agg(
        F.max(F.struct("labelled", "name", "bad")).alias("anchor")
    )
    siblings = Lookup(anchors, ["node"]).join(labelled).filter("name != anchor.name")

    size = F.col("labelled")
    anchor_size = F.col("anchor.labelled")
    pooled_rate = (F.col("bad") + F.col("anchor.bad")) / (size + anchor_size)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / size + 1 / anchor_size))
    should_merge = (
        F.abs(F.col("bad") / size - F.col("anchor.bad") / anchor_size)
        <= settings.merge_deviations * std_error
    )
    members = siblings.filter(should_merge).select(
        "node",
        F.explode(F.array("name", "anchor.name")).alias("name"),
        F.col("anchor.name").alias("anchor"),
    )
    return members.distinct().select(
        F.struct("node", "name"), F.concat("anchor", F.lit(f"|{WILDCARD}"))
    )
