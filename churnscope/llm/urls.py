"""URL filter: host and path rules first, then a tree of path templates.

A URL that no rule fits is judged by its template. Per host, a path segment
stays literal at any depth if ``MIN_LABELLED`` labelled pages have it there.
So does one without digits in the first ``DEPTH`` segments that holds
``MIN_SHARE`` of the host's pages at its depth. Any other is a wildcard;
wildcards that end a path below ``DEPTH`` count as one. From the leaves up,
branches whose labelled purity does not differ
from that of their siblings together are merged. A template is blocked if the
share of good pages under it, smoothed towards that of all pages, is below
``MIN_PURITY``.

Defined results: a null URL or one without ``://`` has an empty host and
path, which no rule fits. Without labels every template is allowed. Rows
that repeat are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

DEPTH = 4
MIN_SHARE = 0.02
# Fewer labelled pages say too little about a segment to compare it with its siblings.
MIN_LABELLED = 5
MIN_PURITY = 0.5
PRIOR_PAGES = 10.0
SIMILAR_Z = 2.0

SALTS = 16

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Path of a URL with its leading slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of verdict and rule for the longest of ``rules`` that fits ``host`` and ``path``; else null.

    A rule is a verdict and a host with a path, such as ``("block", "example.com/de/")``.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        answer = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        found.append(F.when(fits & F.col("path").startswith(slash + path), answer))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict: string, rule: string>")


def _join_by_host(pages: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join that deals each host's pages over ``SALTS`` keys, as one host may have a large share of them."""
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    salted = pages.withColumn("_salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    return salted.join(table.withColumn("_salt", salts), [*keys, "_salt"], how).drop("_salt")


def _folded(parts: Column) -> Column:
    """Write the wildcards that end a path below ``DEPTH`` as one ``**``."""
    literal = F.array_max(F.transform(parts, lambda s, i: F.when(~s.isin("*", "**"), i + 1)))
    kept = F.greatest(F.coalesce(literal, F.lit(0)), F.lit(DEPTH))
    return F.when(F.size(parts) > kept, F.concat(F.slice(parts, F.lit(1), kept), F.array(F.lit("**")))).otherwise(parts)


def _templates(pages: DataFrame) -> tuple[DataFrame, list[int]]:
    """Add ``template``, the page's path with variable segments as ``*``; also the levels that have literals."""
    rows = pages.withColumn("parts", F.filter(F.split("path", "/"), lambda s: s != ""))
    segments = rows.select("row", "host", "good", F.posexplode("parts").alias("level", "value"))
    values = segments.groupBy("host", "level", "value").agg(F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"))
    values = stored(values, "url-segments")
    level = values.groupBy("host", "level").agg(F.sum("pages").alias("all_pages"))
    common = (F.col("level") < DEPTH) & ~F.col("value").rlike("[0-9]") & (F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    literals = values.join(level, ["host", "level"]).where(common | (F.col("labelled") >= MIN_LABELLED))
    literals = stored(literals.select("host", "level", "value"), "url-literals")
    found = _join_by_host(segments.drop("good"), literals, ["host", "level", "value"], "inner")
    rows = rows.join(found.groupBy("row").agg(F.collect_list("level").alias("literal")), "row", "left")
    kept = F.coalesce("literal", F.array().cast("array<int>"))
    general = F.transform("parts", lambda s, i: F.when(F.array_contains(kept, i), s).otherwise("*"))
    levels = sorted(r["level"] for r in literals.select("level").distinct().collect())
    return rows.withColumn("template", _folded(general)).drop("parts", "literal"), levels


def _with_wildcard(parts: str, level: int) -> Column:
    return _folded(F.transform(parts, lambda s, i: F.when((i == level) & (s != "**"), "*").otherwise(s)))


def _purity(templates: DataFrame, prior: float, levels: Sequence[int]) -> DataFrame:
    """Merge similar branches of the templates and add the smoothed ``purity`` of each one's branch."""
    rows = templates.withColumn("branch", F.col("template"))
    for step, level in enumerate(reversed(levels), 1):
        rows = rows.withColumn("wide", _with_wildcard("branch", level))
        mine, all_ = Window.partitionBy("host", "branch"), Window.partitionBy("host", "wide")
        n, pool = F.sum("labelled").over(mine), F.sum("labelled").over(all_)
        rows = rows.withColumns({"n": n, "g": F.sum("good").over(mine), "pool": pool, "pool_g": F.sum("good").over(all_)})
        share = (F.col("pool_g") + prior) / (F.col("pool") + 1)
        apart = F.abs(F.col("g") - F.col("n") * share) > SIMILAR_Z * F.sqrt(F.col("n") * share * (1 - share))
        rows = rows.withColumn("branch", F.when(apart, F.col("branch")).otherwise(F.col("wide")))
        if step % (DEPTH + 1) == 0:
            # Deep paths would make the plan too long.
            rows = stored(rows.select(*templates.columns, "branch"), "url-branches")
    branch = Window.partitionBy("host", "branch")
    smoothed = (F.sum("good").over(branch) + PRIOR_PAGES * prior) / (F.sum("labelled").over(branch) + PRIOR_PAGES)
    return rows.select("host", "template", smoothed.alias("purity"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``).

    ``labels`` has ``page_id`` and ``good`` (1 or 0), at most one row per
    page. Columns: page_id, host, path, rule (null if none fits), verdict
    (``allow`` or ``block``), template and purity.
    """
    rows = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    rows = rows.join(labels.select("page_id", "good"), "page_id", "left")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "url-pages")
    rows, levels = _templates(rows)
    rows = stored(rows, "url-templates")
    templates = rows.groupBy("host", "template").agg(
        F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")
    )
    templates = stored(templates, "url-labels")
    prior = templates.agg(F.sum("good") / F.nullif(F.sum("labelled"), F.lit(0))).first()[0]
    purity = _purity(templates, 1.0 if prior is None else float(prior), levels)
    judged = _join_by_host(rows, purity, ["host", "template"])
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return judged.withColumn("_rule", matching_rule(rules)).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
    )
