"""Allow or block pages by their URL: explicit rules first, boosted trees for the rest.

The trees see only what can be read off a URL: lengths, depth, share of digits, entropy,
parameters, and how often URLs with the same host suffix are blocked. They learn from the
URLs that a rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "host_depth", "path_length", "path_depth", "digit_share", "entropy",
            "parameters", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with the rule's path."""

    verdict: str
    pattern: str  # host and path, such as example.org/es/

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Adds the features that a URL alone gives to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    letters = F.array_distinct(F.split(url, ""))
    share = lambda sign: (length - F.length(F.replace(url, sign, F.lit("")))) / length
    entropy = F.aggregate(F.filter(letters, lambda sign: sign != ""), F.lit(0.0),
                          lambda total, sign: total - share(sign) * F.log2(share(sign)))
    return pages.withColumns({
        "url_length": length, "host_length": F.length("host"), "host_depth": F.size(F.split("host", r"\.")),
        "path_length": F.length("path"), "path_depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_share": F.coalesce(F.regexp_count(url, F.lit("[0-9]")) / F.nullif(length, F.lit(0)), F.lit(0.0)),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
    })


def judge(pages: DataFrame, rules: list[Rule], sample_rows: int = 10_000, trees: int = 10) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    Of the rules that fit a URL the longest wins; ``rule`` is null where none does and
    the trees decide. They are fitted on ``sample_rows`` of the URLs that rules decide;
    the blocked share of a host suffix counts all of those. If the rules give one verdict
    only, the trees' verdict is the same, and to allow if they decide nothing. Null and
    malformed URLs have an empty host and path and are judged like any others; repeated
    rows are judged each.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    first = sorted(rules, key=lambda rule: -len(rule.pattern))
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.pattern).alias("rule"),
                                                                       F.lit(rule.verdict).alias("verdict"))) for rule in first]
    ruled = parts.withColumn("found", F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>"))
    ruled = ruled.withColumn("suffix", F.substring_index("host", ".", -1))
    decided = ruled.where("found IS NOT NULL").withColumn("label", (F.col("found.verdict") == BLOCK).cast("double"))
    suffixes = decided.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    taught = decided.orderBy(F.xxhash64("url"), "page_id").limit(sample_rows)
    sample = cut_lineage(_with_features(taught, suffixes).select("label", *FEATURES))
    labels = {row[0] for row in sample.select("label").distinct().collect()}
    if len(labels) == 2:
        rest = _verdict(_with_features(ruled, suffixes), _fit(sample, trees))
    else:
        rest = ruled.withColumn("judged", F.lit(BLOCK if labels == {1.0} else ALLOW))
    return rest.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", "judged").alias("verdict"))


def _with_features(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    return lexical_features(rows.join(suffixes, "suffix", "left")).fillna(0.5, ["suffix_blocked"])


def _fit(sample: DataFrame, trees: int) -> GBTClassificationModel:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return GBTClassifier(maxIter=trees, maxDepth=4, seed=5).fit(vectors.select("features", "label"))


def _verdict(rows: DataFrame, model: GBTClassificationModel) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    blocked = vector_to_array("probability")[1] >= 0.5
    return model.transform(vectors).withColumn("judged", F.when(blocked, BLOCK).otherwise(ALLOW))
