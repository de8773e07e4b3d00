"""Allow or block URLs: rules for hosts and paths first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path. It is trained on a
small table of labelled URLs, apart from the rules. Everything runs on Spark's own expressions and MLlib.
"""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 13

#: Labelled names and paths. Each is taken with every one of ``PREFIXES`` and ``ENDINGS``, so that these say nothing about the verdict.
EXAMPLES = {
    ALLOW: """daily-news/politics/report citynews/world/today weather-report/forecast/week encyclopedia/wiki/history wiki-books/wiki/physics
        docs/guide/install developer-docs/reference/api university/research/papers science-journal/article/physics library/catalogue/books
        city-library/books/history garden-blog/recipes/bread travel-blog/guide/mountains museum/exhibitions/history art-museum/guide/today
        forum/questions/gardening school/courses/science music-school/courses/piano health-guide/article/sleep city-council/report/budget
        bookshop/catalogue/novels kitchen/recipes/soup football-news/report/match open-source/docs/install photo-journal/article/mountains""",
    BLOCK: """casino-bonus/slots/free-spins free-casino/bonus/deposit poker-online/bonus/free-chips best-slots/casino/jackpot cheap-pills/buy/no-prescription
        online-pills/cheap/viagra buy-viagra/pills/discount adult-cams/xxx/live xxx-live/adult/cams sexy-cams/live/girls torrent-crack/download/keygen
        warez-download/crack/serial free-keygen/download/crack win-prize/claim/lottery lottery-winner/claim/prize free-prize/win/iphone
        adult-girls/xxx/escort escort-girls/adult/sexy jackpot-slots/free-spins/win betting-bonus/casino/deposit replica-watches/buy/cheap
        cheap-replica/watches/discount payday-loans/cash/fast fast-cash/loans/payday serial-warez/torrent/download""",
}
PREFIXES = ("", "www.")
ENDINGS = ("com", "net", "org", "de", "example.com", "example.net", "example.org")
#: Pages whose address says nothing are allowed: so many names of random letters, in folders named for languages.
PLAIN = 600
#: A blocked example counts as much as this many allowed ones, of which there are more.
BLOCK_WEIGHT = 3.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), upper, lower), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting of the ``(verdict, host/path)`` rules as a struct (length, rule, verdict), or null.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    fitting = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    return F.greatest(*fitting, none) if fitting else none


def _with_grams(df: DataFrame) -> DataFrame:
    df = df.withColumn("address", F.explode(F.array(F.concat(F.lit("^"), "host", "path", F.lit("$")))))  # joined once a row
    return df.withColumn("grams", F.flatten(F.transform(F.array(F.lit(3), F.lit(5)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("address") - n + 1, F.lit(1))), lambda i: F.substr(F.col("address"), i, n)
    )))).drop("address")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on ``(host, path, verdict)`` rows."""
    blocked = F.col("verdict") == BLOCK
    rows = _with_grams(labelled).withColumns({"label": blocked.cast("double"), "weight": F.when(blocked, BLOCK_WEIGHT).otherwise(1.0)})
    steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
             LogisticRegression(regParam=0.01, maxIter=30, standardization=False, weightCol="weight")]
    return Pipeline(stages=steps).fit(rows)


def labelled_urls(spark: SparkSession, seed: int = 5) -> DataFrame:
    """The small labelled table ``(host, path, verdict, name)``: ``EXAMPLES`` and plain addresses, at all endings alike."""
    rng = random.Random(seed)
    named = [(*example.partition("/"), verdict) for verdict, examples in EXAMPLES.items() for example in examples.split()]
    rows = [(f"{prefix}{name}.{ending}", slash + path, verdict, name) for name, slash, path, verdict in named for prefix in PREFIXES for ending in ENDINGS]
    for i in range(PLAIN):
        name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", weights=[ord(c) % 5 + 1 for c in "abcdefghijklmnopqrstuvwxyz"], k=rng.randint(3, 10)))
        path = f"/{rng.choice(('en', 'de', 'fr', 'es', 'it'))}/{rng.randint(1, 999)}{rng.choice(('', '/', '.html'))}"
        rows.append((f"{rng.choice((*PREFIXES, 'blog.', 'm.'))}{name}.{ENDINGS[i % len(ENDINGS)]}", path, ALLOW, name))
    return spark.createDataFrame(rows, "host string, path string, verdict string, name string")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None) -> DataFrame:
    """``(id, host, path, rule, verdict, block_probability)`` for every row.

    A rule decides where one fits, and only there: the model doesn't learn from it, since what holds for one host or folder
    says little about others. Elsewhere ``rule`` is null and the model decides, for null, empty and odd
    URLs too. It is trained on ``labelled`` rows ``(host, path, verdict)``, by default ``labelled_urls``. Ids may be null or
    repeated; other columns are ignored; no rows give no rows.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    scored = train(labelled_urls(pages.sparkSession) if labelled is None else labelled).transform(_with_grams(parts))
    return scored.select(
        F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"),
        vector_to_array("probability")[1].alias("block_probability"),
    )
