"""Approximate aggregates, repeatable samples and basket affinity.

Approximate distinct counts use mergeable HLL sketches (``hll_sketch_agg``),
whose sparse form keeps small groups small, so even the hot online store
aggregates map-side. Quantiles use Spark's Greenwald-Khanna summaries, which
return observed values. Samples are hash draws, independent of partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.draws import uniform
from martlake.functions.measures import pct
from martlake.plans.star import Star

# lgConfigK 16: relative standard error about 0.4%, so a 2% bound holds at 5 sigma.
HLL_LG_K = 16


def approx_unique_customers(star: Star, lg_k: int = HLL_LG_K) -> DataFrame:
    per = star.facts.groupBy(star.store_ref, F.trunc("transaction_date", "month").alias("month")).agg(
        F.hll_sketch_agg(F.col(star.customer_ref), lg_k).alias("_sketch"))
    joined = per.join(star.pick(star.stores, star.store_ref, "store_id"), star.store_ref)
    return joined.select("store_id", "month",
                         F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers"))


def _baskets(star: Star) -> DataFrame:
    per = star.facts.groupBy("transaction_id").agg(
        F.sum("net_revenue").alias("basket_value"), F.min(star.store_ref).alias(star.store_ref))
    return per.join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref)


def approx_basket_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile basket value per channel (rank error 1/accuracy)."""
    per = _baskets(star).groupBy("channel").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx(F.col("basket_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
         .alias("_q"))
    return per.select("channel", "baskets", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def sample_lines_by_channel(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of facts: each kept independently with probability ``fraction``."""
    facts = star.facts.join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref)
    draw = uniform(seed, "sample", F.col("transaction_id"), F.col("product_id"))
    return facts.filter(draw < F.lit(fraction)).select("transaction_id", "product_id", "channel",
                                                       "net_revenue")


def category_pair_affinity(star: Star) -> DataFrame:
    """Support, confidence and lift of category pairs bought in the same basket.

    Baskets are reduced to their sorted set of distinct categories and counted
    per set; pairs are expanded only from those distinct sets, which are few
    (bounded by the category count), never from individual baskets. A category paired
    with itself counts its baskets, and the pair of nulls counts all, so that the sales
    are read once.
    """
    facts = star.facts.join(star.pick(star.products, star.product_ref, "category"), star.product_ref)
    basket_sets = (facts.select("transaction_id", "category").repartition("transaction_id").groupBy("transaction_id")
                   .agg(F.array_sort(F.collect_set("category")).alias("cats")))
    signatures = basket_sets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    pairs = signatures.select(
        F.explode(F.expr(
            "concat(array(named_struct('a', cast(null as string), 'b', cast(null as string))), "
            "flatten(transform(cats, (a, i) -> "
            "transform(slice(cats, i + 1, size(cats)), b -> named_struct('a', a, 'b', b)))))"))
        .alias("p"), "n")
    counts = pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("n").alias("baskets_together"))
    alone = F.when(F.col("category_a") == F.col("category_b"), F.col("baskets_together"))
    joined = counts.withColumns({
        "_baskets": F.max(F.when(F.col("category_a").isNull(), F.col("baskets_together"))).over(Window.partitionBy()),
        "_na": F.max(alone).over(Window.partitionBy("category_a")),
        "_nb": F.max(alone).over(Window.partitionBy("category_b")),
    }).where("category_a <> category_b")
    return joined.select(
        "category_a", "category_b", "baskets_together",
        pct(F.col("baskets_together"), F.col("_baskets"), 0, 0).alias("support_pct"),
        pct(F.col("baskets_together"), F.col("_na"), 0, 0).alias("confidence_a_to_b_pct"),
        (F.col("baskets_together").cast("double") * F.col("_baskets")
         / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))
