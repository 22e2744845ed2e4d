"""Audit vocabulary divergence between sources of the same language.

The distance between two sources is a sum over all terms of the language, most of which neither
uses. It is computed exactly in three parts, none of which cross joins sources with terms:

* a baseline treats every term as absent from both sources, which is a single product;
* terms used by one source are corrected using that source's count histogram;
* terms used by both are corrected again using a frequent-pattern tree of the term rows.

Term counts are aggregated map-side before the first shuffle, so hot sources and hot terms cause no
skew. The largest group processed by a single task has one row per source of a language.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import limit_arrow_batches, require, materialize
from metricloom.llm.kernels.pattern_tree import pair_corrections
from metricloom.llm.kernels.terms import count_terms
from metricloom.operators.layout import join_lookup, repartition_by_keys

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are integer billionths that sum to about SCALE, so any sum of distances fits in 64 bits.
SCALE = 10**9

_GROUP = ["lang", "source"]


def audit_sources(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its overrepresented terms.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each language
    retains the V terms that occur in at least ``min_documents`` of its rows. In a group with N
    occurrences of them, each has the share p = 1 + floor(SCALE * (count + 1) / (N + V)). Its
    distance from a share q is floor((p - q)^2 / q). All arithmetic is exact.

    Where ``part`` is 'pair', ``item`` is another source of the language and ``value`` sums the
    distances over all retained terms. Where it is 'term', the items are the ``top_terms`` used by
    the group that are most overrepresented relative to its language. ``rank`` orders by descending
    value, with ties broken by item.

    A null text, language or source is treated as empty. Groups without terms are still compared,
    and a language without terms has the value 0 for each pair. Long texts are not truncated,
    duplicate rows count as separate documents, and empty input returns no rows. Other columns are
    ignored.
    """
    require(
        min_documents > 0 and top_terms >= 0,
        "need min_documents > 0 and top_terms >= 0",
    )
    limit_arrow_batches(documents)
    texts = documents.selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in _GROUP), "text"
    )
    term_counts = materialize(
        _count_retained_terms(texts, min_documents), "term-counts"
    )
    groups = materialize(_group_totals(texts, term_counts), "source-totals")
    num_groups = groups.count()
    shares = join_lookup(term_counts, groups, _GROUP, num_groups).selectExpr(
        "*", f"{_smoothed_share_sql('count', 'mass')} AS share"
    )

    corrections = _one_sided_sums(shares, groups, num_groups).union(
        _shared_term_corrections(shares)
    )
    pairs = corrections.groupBy("group", "other").agg(F.sum("value").alias("value"))
    pairs = join_lookup(pairs, groups.select("group", *_GROUP), ["group"], num_groups)
    pairs = join_lookup(
        pairs, groups.selectExpr("group other", "source item"), ["other"], num_groups
    )
    terms = _rank_items(_overrepresented_terms(shares), "term").filter(
        F.col("rank") <= top_terms
    )
    return _rank_items(pairs, "pair").union(terms)


def _count_retained_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each group's ``count`` of every retained term it uses, with the language total."""
    schema = "lang string, source string, term binary, count bigint, documents bigint"
    term_counts = (
        texts.mapInArrow(count_terms, schema)
        .groupBy(*_GROUP, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )
    by_term = Window.partitionBy("lang", "term")
    totals = {
        "documents": F.sum("documents").over(by_term),
        "lang_count": F.sum("count").over(by_term),
        "is_shared": F.count("*").over(by_term) > 1,
        "is_first": F.min("source").over(by_term) == F.col("source"),
    }
    return (
        term_counts.withColumns(totals)
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _group_totals(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign ``group`` ids in source order and compute the mass (N + V) per group and language."""
    group_counts = cells.groupBy(*_GROUP).agg(
        F.expr("sum(count) uses"), F.expr("count_if(is_first) firsts")
    )
    groups = (
        texts.select(*_GROUP).distinct().join(group_counts, _GROUP, "left").fillna(0)
    )
    totals = groups.selectExpr(
        "*",
        "sum(firsts) OVER (PARTITION BY lang) AS vocabulary",
        "sum(firsts + uses) OVER (PARTITION BY lang) AS lang_mass",
    ).sortWithinPartitions(*_GROUP)
    return totals.selectExpr(
        *_GROUP,
        "monotonically_increasing_id() AS group",
        "vocabulary",
        "lang_mass",
        "greatest(uses + vocabulary, 1) AS mass",
        f"{_smoothed_share_sql('0', 'mass')} AS absent",
    )


def _one_sided_sums(shares: DataFrame, groups: DataFrame, num_groups: int) -> DataFrame:
    """Compute each pair's distance as if its two sources had no terms in common."""
    histogram = shares.groupBy("lang", "group", "absent", "share").agg(
        F.count("*").alias("terms")
    )
    # Add a baseline row for the full vocabulary to every group, including those without terms.
    baseline = groups.selectExpr(
        "lang", "group", "absent", "absent share", "0L terms", "vocabulary"
    )
    bins = repartition_by_keys(
        histogram.withColumn("vocabulary", F.lit(0)).union(baseline), ["group", "share"]
    )
    other_groups = groups.selectExpr("lang", "group AS other", "absent AS lacking")
    pairs = join_lookup(bins, other_groups, ["lang"], num_groups).filter(
        "group != other"
    )

    forward_base = _distance_sql("absent", "lacking")
    reverse_base = _distance_sql("lacking", "absent")
    forward_sql = f"vocabulary * {forward_base} + terms * ({_distance_sql('share', 'lacking')} - {forward_base})"
    reverse_sql = f"terms * ({_distance_sql('lacking', 'share')} - {reverse_base})"
    sums = pairs.groupBy("group", "other").agg(
        F.expr(f"sum({forward_sql}) AS forth"), F.expr(f"sum({reverse_sql}) AS back")
    )
    return sums.selectExpr(
        "stack(2, group, other, forth, other, group, back) AS (group, other, value)"
    )


def _shared_term_corrections(shares: DataFrame) -> DataFrame:
    """Compute the corrections to each pair's distance for terms that both sources use.

    The tree's sorted paths are range partitioned. A subtree too large for one task is split, and
    the nodes above the split appear on both sides with partial weights. The root's children are
    ordered by hash, so the long paths of frequent terms are spread across partitions.
    """
    path = F.sort_array(F.collect_list(F.struct("group", "count", "share", "absent")))
    term_paths = (
        shares.filter("is_shared").groupBy("lang", "term").agg(path.alias("path"))
    )
    path_counts = materialize(
        term_paths.groupBy("path").agg(F.count("*").alias("terms")), "term-paths"
    )
    num_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark samples the keys to choose range boundaries, so use hashes rather than full paths.
    prefix_hashes = (
        F.hash(F.slice("path", 1, depth)) for depth in (1, 3, F.size("path"))
    )
    sorted_paths = path_counts.repartitionByRange(
        num_partitions, *prefix_hashes
    ).sortWithinPartitions("path")
    return sorted_paths.mapInArrow(
        pair_corrections, "group bigint, other bigint, value bigint"
    )


def _overrepresented_terms(shares: DataFrame) -> DataFrame:
    with_lang_share = shares.selectExpr(
        "*", f"{_smoothed_share_sql('lang_count', 'lang_mass')} AS usual"
    )
    return with_lang_share.filter("share > usual").selectExpr(
        *_GROUP, "string(term) AS item", f"{_distance_sql('share', 'usual')} AS value"
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _smoothed_share_sql(count: str, mass: str) -> str:
    return f"1 + CAST({count} + 1 AS decimal(19, 0)) * {SCALE} div {mass}"


def _distance_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"
