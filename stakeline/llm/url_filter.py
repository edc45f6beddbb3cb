"""Apply URL allowlists and blocklists as sort-merge range joins, using only Spark SQL functions.

With its labels reversed (``org.example.``), a host is a prefix of all its subdomains. A first sweep
finds the stack of rule hosts matching each URL, and a second finds the stack of matching rule paths
for each of those hosts. There is no limit on the size of either list or on the rules per host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.llm.corpus import ascii_lower
from stakeline.llm.prefix_sweep import match_prefixes
from stakeline.session import materialize_as_parquet

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return one row per page: its id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, then the one with the longer host,
    then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path; long URLs are not
    truncated. Null and duplicate ids pass through, and empty input returns no rows. A rule with a
    null path matches every path, a rule without a host is ignored, and an unknown verdict raises an
    error. All other input columns are dropped.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    urls = materialize_as_parquet(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
    )
    ranked_rules = materialize_as_parquet(_rank_rules(rules))

    hosts = ranked_rules.selectExpr(
        "host_key AS prefix", "host_key AS entry"
    ).distinct()
    host_matches = match_prefixes(
        urls.withColumn("key", _host_key(F.col("host"))), hosts
    )
    probes = host_matches.select(
        *urls.columns, F.explode_outer("stack").alias("host_key")
    )
    paths = ranked_rules.select(_path_key().alias("prefix"), "entry")
    path_matches = match_prefixes(
        materialize_as_parquet(probes).withColumn("key", _path_key()), paths
    )

    best_match = F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    return (
        path_matches.groupBy(*urls.columns)
        .agg(best_match)
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Concatenate the host key and path with ``#``, which cannot occur in a URL's host or path."""
    return F.concat(F.coalesce("host_key", F.lit("")), F.lit("#"), "path")


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return one row per host and path, where a greater ``entry`` means higher precedence."""
    verdict_error = F.raise_error(f"A rule's verdict must be one of {VERDICTS}")
    normalized = rules.where(F.col("host") != "").select(
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        ascii_lower(F.make_valid_utf8("host")).alias("host"),
        F.make_valid_utf8(F.coalesce("path", F.lit(""))).alias("path"),
    )
    entry = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        F.max("verdict").alias("verdict"),
        F.concat("host", "path").alias("rule"),
    )
    deduplicated = normalized.groupBy("host", "path").agg(entry.alias("entry"))
    return deduplicated.select(
        _host_key(F.col("host")).alias("host_key"), "path", "entry"
    )
