"""URL blocklist filtering that also covers the aliases of blocked pages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.documents import pack_source_row, unpack_source_row
from peerlake.llm.staging import StagedTable
from peerlake.operators.combine import lookup_join
from peerlake.operators.graph.components import connected_components

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Query parameters that identify the traffic source and do not affect which page is served.
_TRACKING_PARAM = r"^(utm_\w+|ref|fbclid|gclid)(=|$)"

# Comments and scripts also match, with an empty capture group, so tags inside them are skipped.
_LINKING_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^\s"']+)"""
)
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?\s*([^\s"']+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a short list of ``(verdict, host, path)``."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    carry: Sequence[str] = ("url",),
) -> DataFrame:
    """Classify each page as ``allow`` or ``block``, passing through the ``carry`` columns.

    ``pages`` has columns ``url`` and ``html``. The HTML is only used to extract links and is never
    shuffled.

    A rule ``(verdict, host, path)`` matches URLs on its host or any subdomain by path prefix. The
    longest matching rule applies, and ties resolve to ``allow``.

    A page with no matching rule inherits the verdict of its aliases: the connected component of its
    URL in the graph of canonical links, meta refresh tags and the optional ``redirects``
    ``(source, target)``. It is blocked if a rule blocks any alias, crawled or not, unless another
    rule allows one. URLs are normalized, so differences in scheme, fragment, tracking parameters
    and the like are ignored.

    Adds ``host``, ``path``, ``rule`` (the direct match), ``verdict``, ``alias_rule`` (the inherited
    rule, if there is no direct match) and ``alias_group`` (the smallest normalized URL in the
    component). A URL that is null or lacks ``://`` has an empty host and path and no aliases, and
    is allowed. Null HTML yields no links.
    """
    url = F.col("url").cast("string")
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = StagedTable(
        links.where("contains(source, '://') AND contains(target, '://')").distinct()
    ).rows

    link_urls = links.selectExpr("explode(array(source, target)) AS url")
    rule_matches = StagedTable(
        _match_best_rules(
            pages.select(url.alias("url")).union(link_urls).distinct(), rules
        )
    ).rows
    source = normalize_url(F.col("source"))
    target = normalize_url(F.col("target"))
    edges = links.select(
        F.stack(F.lit(2), source, target, target, source).alias("source", "target")
    )
    components = connected_components(StagedTable(edges.distinct()).rows)

    def add_alias_group(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df.withColumn("node", normalize_url(F.col("url"))), components, ["node"]
        )
        return joined.withColumn("alias_group", F.coalesce("component", "node"))

    # "allow" sorts before "block", which gives it precedence.
    group_verdicts = (
        add_alias_group(rule_matches)
        .groupBy("alias_group")
        .agg(F.min("own").alias("inherited"))
    )
    pages_with_rules = lookup_join(
        pages.select(pack_source_row(carry), url.alias("url")), rule_matches, ["url"]
    )
    return unpack_source_row(
        lookup_join(add_alias_group(pages_with_rules), group_verdicts, ["alias_group"]),
        host=url_host(F.col("url")),
        path=url_path(F.col("url")),
        rule=F.col("own.rule"),
        verdict=F.coalesce("own.verdict", "inherited.verdict", F.lit("allow")),
        alias_rule=F.when(F.col("own").isNull(), F.col("inherited.rule")),
        alias_group=F.col("alias_group"),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract absolute ``(source, target)`` URLs from canonical links and meta refresh tags."""
    tags = F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINKING_TAGS))
    reference = F.concat(
        F.regexp_extract("tag", _CANONICAL, 1), F.regexp_extract("tag", _REFRESH, 1)
    )
    return (
        pages.select(
            F.col("url").cast("string").alias("source"), F.explode(tags).alias("tag")
        )
        .select(
            "source",
            F.replace(reference, F.lit("&amp;"), F.lit("&")).alias("reference"),
        )
        .where("reference <> '' AND NOT startswith(reference, '#')")
        .select(
            "source", _resolve_url(F.col("source"), F.col("reference")).alias("target")
        )
    )


def url_host(url: Column) -> Column:
    return F.translate(_url_part(url, 1), _ALPHABET.upper(), _ALPHABET)


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that do not identify the page. Return null if the input is not a URL."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/(index\.html?)?$", "")
    query_params = F.filter(
        F.split(_url_part(url, 3), "[?&]"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
    )
    query = F.nullif(F.array_join(F.array_sort(query_params), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", F.concat(host, path), query))


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base_url`` to an absolute URL."""
    base_dir = F.regexp_extract(url_path(base_url), r"(?s)^(.*)/", 1)
    reference_path = F.regexp_extract(reference, r"^[^?#]*", 0)
    path = (
        F.when(reference_path == "", url_path(base_url))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(F.concat_ws("/", base_dir, reference_path))
    )
    resolved_path = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"),
        F.lit(""),
        lambda acc, segment: F.when(segment == ".", acc)
        .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
        .otherwise(F.concat_ws("/", acc, segment)),
    )
    scheme = F.concat(F.substring_index(base_url, "://", 1), F.lit(":"))
    query_and_fragment = F.substr(reference, F.length(reference_path) + 1)
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .otherwise(
            F.concat(
                scheme,
                F.lit("//"),
                url_host(base_url),
                resolved_path,
                query_and_fragment,
            )
        )
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, own)`` per matched URL; ``own`` is the best match's ``(verdict, rule)``."""
    rules = rules.where(
        "verdict IN ('allow', 'block') AND host <> '' AND path IS NOT NULL"
    ).select(
        "verdict",
        F.translate("host", _ALPHABET.upper(), _ALPHABET).alias("host"),
        "path",
    )
    max_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host_suffixes = f"transform(sequence(1, {max_labels}), n -> substring_index(full_host, '.', -n))"
    return (
        urls.withColumn("full_host", url_host(F.col("url")))
        .selectExpr("url", f"explode(array_distinct({host_suffixes})) AS host")
        .join(rules, "host")
        .where(url_path(F.col("url")).startswith(F.col("path")))
        .withColumn("rule", F.concat("host", "path"))
        .groupBy("url")
        .agg(F.expr("min_by((verdict, rule), (-length(rule), verdict, rule)) AS own"))
    )
