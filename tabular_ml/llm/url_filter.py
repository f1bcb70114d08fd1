"""Judge web addresses by host and path rules, and by boosted trees where no rule fits.

The trees see lexical features only, computed as column expressions, and are fitted on addresses
with known verdicts.  In ``judge_urls`` those are the addresses that the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_block_rate", "suffix_share"]


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host, then a path from its first slash on; it covers all subdomains."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path of an address; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def rule_for(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """The attribute ``value`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical columns of FEATURES and ``suffix``, from url, host and path."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "host_labels": _count(F.col("host"), "."),
        "path_depth": _count(F.col("path"), "/"), "digit_ratio": _count(url, "0123456789") / length,
        "hyphens": _count(url, "-_"), "entropy": entropy, "parameters": _count(url, "=&"),
        "suffix": F.substring_index("host", ".", -1),
    })


def _with_suffix(features: DataFrame, suffixes: DataFrame) -> DataFrame:
    return features.join(F.broadcast(suffixes), "suffix", "left").fillna(
        {"suffix_block_rate": 0.5, "suffix_share": 0.0})


def score_urls(urls: DataFrame, labelled: DataFrame, max_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """Add ``block_score`` (0 to 1) to ``urls`` by trees fitted on ``labelled`` (url, host, path, blocked 0/1).

    At most about ``max_rows`` labelled rows, chosen by a hash of the address, are used for fitting;
    this also bounds the table of host suffixes, which is broadcast.  Rows with a null label are
    ignored.  Without labels of both kinds the score is the only kind seen, or 0.
    """
    labelled = labelled.where("blocked is not null")
    seen = labelled.agg(F.count("*").alias("n"), F.min("blocked").alias("low"), F.max("blocked").alias("high")).first()
    if seen["low"] == seen["high"]:
        return urls.withColumn("block_score", F.lit(float(seen["high"] or 0)))
    draw = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1_000_000)) / 1e6
    sample = labelled.where(draw < max_rows / seen["n"]).limit(max_rows)
    features = lexical_features(sample).withColumn("blocked", F.col("blocked").cast("double")).cache()
    rows = features.count()
    suffixes = features.groupBy("suffix").agg(
        ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_block_rate"),
        (F.count("*") / rows).alias("suffix_share"))
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        GBTClassifier(featuresCol="_features", labelCol="blocked", predictionCol="_label", maxIter=10, maxDepth=4,
                      seed=seed).setRawPredictionCol("_raw").setProbabilityCol("_probability"),
    ]).fit(_with_suffix(features, suffixes))
    scored = trees.transform(_with_suffix(lexical_features(urls), suffixes))
    return scored.select(*urls.columns, vector_to_array("_probability")[1].alias("block_score"))


def judge_urls(pages: DataFrame, rules: list[Rule], max_rows: int = 20_000) -> DataFrame:
    """One verdict per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, block_score.

    The longest fitting rule decides and ``rule`` names it.  Elsewhere the trees decide, fitted on
    the addresses that rules decide.  Null addresses have an empty host and path; repeated rows
    are judged alike.
    """
    url = F.col("url")
    host, path = host_and_path(url)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumns({"rule": rule_for(F.col("host"), F.col("path"), rules, "pattern"),
                                 "decided": rule_for(F.col("host"), F.col("path"), rules, "verdict")})
    labelled = parsed.where("decided is not null").withColumn("blocked", (F.col("decided") == "block").cast("int"))
    scored = score_urls(parsed, labelled.select("url", "host", "path", "blocked"), max_rows)
    by_trees = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("decided", by_trees).alias("verdict"), "block_score")
