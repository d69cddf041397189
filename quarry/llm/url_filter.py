"""URL verdicts from host and path rules, and from boosted trees where no rule fits.

The trees learn from the URLs that the rules decide.  They see only the text of
a URL: its length, depth, digits, entropy and parameters, and how often URLs
with the same host suffix and with the same first folder are blocked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.common import settle
from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("_length", "_host_length", "_depth", "_labels", "_digits", "_hyphens", "_entropy", "_parameters", "_suffix_share", "_folder_share")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``example.org/docs/``) that
    fits: its host is the URL's or a parent domain, and the URL's path starts with
    its path.  Null if none fits.  Meant for a short list: each rule is a condition."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@F.pandas_udf(DoubleType())
def character_entropy(texts: pd.Series) -> pd.Series:
    """Bits per character of each text; 0 for an empty one."""
    def entropy(text: str) -> float:
        share = np.array(list(Counter(text).values())) / max(1, len(text))
        return float(-(share * np.log2(share)).sum())

    return texts.map(entropy).astype("float64")


def _features(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    return (urls.withColumn("_length", F.length(url).cast("double")).withColumn("_host_length", F.length("host").cast("double"))
            .withColumn("_depth", F.regexp_count("path", F.lit("/[^/]")).cast("double"))
            .withColumn("_labels", F.regexp_count("host", F.lit(r"[^.]+")).cast("double"))
            .withColumn("_digits", count("[0-9]") / F.greatest(F.length(url), F.lit(1))).withColumn("_hyphens", count("-"))
            .withColumn("_parameters", count("[?&][^=&#]+")).withColumn("_entropy", character_entropy(url))
            .withColumn("_suffix", F.substring_index("host", ".", -1)).withColumn("_folder", F.regexp_extract("path", "^/([^/]*)", 1)))


def _block_shares(sample: DataFrame, prior: float) -> Callable[[DataFrame], DataFrame]:
    """What adds, to URLs, the blocked share of the sample's URLs with the same suffix and folder."""
    tables = {key: sample.groupBy(key).agg(((F.sum("_block") + 10 * prior) / (F.count(F.lit(1)) + 10)).alias(f"{key}_share"))
              for key in ("_suffix", "_folder")}

    def add(urls: DataFrame) -> DataFrame:
        for key, table in tables.items():
            urls = urls.join(F.broadcast(table), key, "left")  # no more rows than the sample
        return urls.fillna(prior, [f"{key}_share" for key in tables])

    return add


def judge_urls(pages: DataFrame, rules: Mapping[str, str], max_training_urls: int = 20_000) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) of every row of ``pages`` (page_id, url).

    ``rules`` maps host and path to ``block`` or ``allow``.  The verdict is the
    rule's or else the model's, fitted on up to ``max_training_urls`` of the URLs
    that rules decide, drawn by a hash of the URL.  ``block_score`` is the model's
    probability of ``block``.  If the rules decided no URL, or all alike, the model
    gives the commoner verdict, and ``allow`` without any.  A null URL or one
    without ``://`` has an empty host and path.  Repeated rows are judged each.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    urls = (parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("_block", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double"))))
    sample = settle(_features(urls.filter("_block IS NOT NULL").orderBy(F.xxhash64(F.lit("train"), "url"), "page_id").limit(max_training_urls)))
    n, n_blocked = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("_block"), F.lit(0.0))).first()
    if n_blocked in (0, n):
        judged = urls.withColumn("block_score", F.lit(1.0 if n_blocked else 0.0))
    else:
        with_shares = _block_shares(sample, n_blocked / n)
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_vector")
        model = GBTClassifier(featuresCol="_vector", labelCol="_block", maxIter=12, maxDepth=4, seed=7).fit(settle(assembler.transform(with_shares(sample)).select("_vector", "_block")))
        judged = (model.transform(assembler.transform(with_shares(_features(urls))))
                  .withColumn("block_score", vector_to_array("probability")[1]))
    verdict = F.when(F.coalesce("_block", "block_score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")


#: The rules of the job below.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def run_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
