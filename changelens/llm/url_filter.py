"""URL filter: host and path rules, and for URLs without a rule a comparison of two character models.

URLs that a rule accepts or rejects teach one variable-order Markov model each. The
probability of a character is estimated from the longest context before it and smoothed
with the estimate from the next shorter one, down to single characters. A URL is judged
by the difference of its log-likelihoods under both models, divided by its length,
against a threshold calibrated on rule-decided URLs that were kept out of the counts.

All counts are Spark tables that grow with the corpus; none is collected. A URL is cut into windows
of one character and its context, and the windows meet their log ratios in a join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelens.operators.components import materialize
from changelens.operators.scratch import temporary_tables

#: Verdict, host and path start of each rule. A rule also fits the subdomains of its host.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Characters of context.
ORDER = 4
#: How many observations the estimate from a shorter context counts for.
PRIOR = 2.0
#: One in FOLDS rule-decided URLs is kept for the calibration.
FOLDS = 5
#: Windows that make up more than 1/HOT of all places in URLs; there can't be more than HOT of them.
HOT = 1000
_STEPS = 200  # calibration steps per unit of score


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def fitting_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the columns host and path, as (verdict, rule); null if none does. For short rule lists."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    choices = []
    for verdict, host, path in ordered:
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        choices.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))))
    return F.coalesce(*choices, F.lit(None).cast("struct<verdict:string,rule:string>"))


def windows(text: Column, order: int = ORDER) -> Column:
    """Each character of the text with the ``order`` characters before it; control characters fill up the start."""
    padded = F.concat(F.lit("\x02" * order), text)
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))"), 1)


def log_ratios(counts: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """log P(character | context, accepted) - log P(character | context, rejected) for each window.

    ``counts`` has window, good and bad: how often it occurs in accepted and in rejected URLs, both may be 0.
    An estimate from k characters of context is (count + prior x shorter estimate) / (context's count + prior).
    """
    level = None
    for k in range(order + 1):
        gram = F.substring("window", order + 1 - k, k + 1)
        # Rows with one context differ in one character, so no window partition outgrows the alphabet.
        context = Window.partitionBy(F.substring("gram", 1, k))
        own = counts.groupBy(gram.alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).select(
            "gram", "good", "bad", F.sum("good").over(context).alias("all_good"), F.sum("bad").over(context).alias("all_bad"))
        if level is None:
            joined = own.select("*", F.lit(1 / 256).alias("p"), F.lit(1 / 256).alias("q"))
        else:
            joined = own.withColumn("shorter", F.substring("gram", 2, k)).join(level, "shorter")
        level = joined.select(
            F.col("gram").alias("shorter"),
            ((F.col("good") + prior * F.col("p")) / (F.col("all_good") + prior)).alias("p"),
            ((F.col("bad") + prior * F.col("q")) / (F.col("all_bad") + prior)).alias("q"))
    return level.select(F.col("shorter").alias("window"), (F.log("p") - F.log("q")).alias("ratio"))


def url_scores(urls: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """``row, score`` of every row to judge: the mean log ratio of its characters; empty texts have no row.

    ``urls`` needs row (unique), url, label (1 accepted, 0 rejected, else null: not learned from) and judged (boolean).
    """
    with temporary_tables(urls.sparkSession) as save:
        cut = urls.select("row", "label", "judged", F.explode(windows(F.col("url"), order)).alias("window"))
        counts = save(cut.groupBy("window").agg(
            F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"),
            F.count(F.lit(1)).alias("places")))
        ratios = save(log_ratios(counts, order, prior).join(counts.select("window", "places"), "window"))
        places = ratios.agg(F.sum("places")).first()[0] or 0
        # A few windows, such as those of "https", are in nearly every URL. Their number is bounded, so they are sent
        # to all tasks; no other window holds more than a thousandth of the rows.
        common = F.col("places") > places / HOT
        judged = cut.where("judged").select("row", "window").join(
            F.broadcast(ratios.where(common).select("window", F.col("ratio").alias("known"))), "window", "left")
        known = judged.where(F.col("known").isNotNull()).select("row", F.col("known").alias("ratio"))
        rare = judged.where(F.col("known").isNull()).join(ratios.where(~common), "window").select("row", "ratio")
        return materialize(known.unionByName(rare).groupBy("row").agg(F.avg("ratio").alias("score")))


def calibrate(scores: DataFrame) -> float:
    """The threshold that best separates the scores of accepted (label 1) from rejected (0) URLs.

    It has the highest mean of both classes' accuracies; of equally good ones it is the one in the middle.
    0 if a class is missing. The driver gets counts per step of 1/200, of which there are a few thousand at most.
    """
    step = F.floor(F.col("score") * _STEPS).alias("step")
    rows = scores.groupBy(step).agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad")).collect()
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    if not good or not bad:
        return 0.0
    first, last = min(r["step"] for r in rows), max(r["step"] for r in rows)
    tally = np.zeros((last - first + 2, 2))
    for r in rows:
        tally[r["step"] - first] = r["good"] / good, r["bad"] / bad
    below = np.vstack([np.zeros(2), np.cumsum(tally, 0)])[:-1]  # shares of both classes under each step's start
    gain = below[:, 1] - below[:, 0]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(first + best[len(best) // 2]) / _STEPS


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, order: int = ORDER,
               prior: float = PRIOR) -> DataFrame:
    """A verdict for every page's URL: that of the longest fitting rule or, without one, that of the character models.

    ``pages`` needs page_id and url. Returns page_id, host, path, rule (host and path start, or null),
    verdict (allow or block), score and threshold (null where a rule decided). Without a rule, URLs that are null
    or empty, and all URLs if the rules accept or reject none, score 0 and are allowed from a threshold of 0. Repeated rows stay.
    """
    host, path = host_and_path()
    known = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    # The table is read several times, and row numbers must not change between reads.
    known = materialize(known.withColumn("fit", fitting_rule(rules)).select(
        "page_id", F.col("url"), "host", "path", "fit.rule", "fit.verdict", F.monotonically_increasing_id().alias("row")))
    label = F.when(F.col("verdict") == "allow", 1).when(F.col("verdict") == "block", 0)
    held_out = F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0
    urls = known.select("row", "url", F.when(~held_out, label).alias("label"),
                        (label.isNull() | held_out).alias("judged"))
    scores = url_scores(urls, order, prior)
    threshold = calibrate(scores.join(known.where(label.isNotNull()).select("row", label.alias("label")), "row"))
    open_ = F.col("verdict").isNull()
    score = F.when(open_, F.coalesce("score", F.lit(0.0)))
    limit = F.when(F.col("score").isNull(), F.lit(0.0)).otherwise(F.lit(threshold))
    return known.join(scores, "row", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(score >= limit, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"), F.when(open_, limit).alias("threshold"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page URLs of the corpus to keep; see judge_urls."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
