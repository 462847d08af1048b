"""URL filtering by listed rules and by token combinations mined from the URLs they decide."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Mined combinations have their verdict in at least this share of all URLs, and in at least
# this share of the URLs that show the combination, labelled or not.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.6
# Tokens in a combination, and frequent tokens that a URL brings into mining: of more it brings its
# rarest. So a URL shows at most 2 ** MINED_TOKENS combinations, however long it is.
MOST_TOKENS = 4
MINED_TOKENS = 12


class Rule(NamedTuple):
    """A listed decision on a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased: from the first ``://`` up to ``/``, ``?``, ``#`` or the end.

    Port and user name stay part of it. Null and URLs without ``://`` have the empty host.
    """
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL: from the end of the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its host's ending, registered domain and further labels, all folders
    and query keys, the file ending, and whether a further label has a hyphen and the path a number."""
    name = F.regexp_replace(host, r":\d*$", "")
    parts = F.split(name, r"\.")
    labels = F.filter(parts, lambda label, at: (at < F.size(parts) - 2) & (label != "www"))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    kinds = {
        "ending": F.array(F.regexp_extract(name, r"([^.]+)$", 1)),
        "domain": F.array(F.regexp_extract(name, r"([^.]+\.[^.]+)$", 1)),
        "label": labels,
        "folder": F.split(F.regexp_extract(path, r"^(.*)/", 1), "/"),
        "file": F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        "query": F.transform(F.split(query, "&"), lambda part: F.substring_index(part, "=", 1)),
        "hyphen": F.array(F.when(F.exists(labels, lambda label: label.contains("-")), "yes").otherwise("")),
        "number": F.array(F.when(path.rlike(r"\d"), "yes").otherwise("")),
    }

    def named(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda value: value != ""), lambda value: F.concat(F.lit(f"{kind}:"), value))

    return F.array_distinct(F.concat(*[named(kind, values) for kind, values in kinds.items()]))


def frequent_tokens(tokens: Column, labelled: DataFrame, min_support: float) -> Column:
    """The rarest ``MINED_TOKENS`` of a URL's tokens that ``min_support`` of all URLs have.

    There are at most as many frequent tokens as a URL has on average, divided by ``min_support``.
    """
    least = min_support * labelled.count()
    counts = labelled.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").count().where(F.col("count") >= least)
    known = [F.lit(part) for row in counts.orderBy("token").collect() for part in row]
    if not known:
        return F.array().cast("array<string>")
    ranked = F.transform(tokens, lambda token: F.struct(F.element_at(F.create_map(*known), token).alias("count"), token.alias("token")))
    ranked = F.sort_array(F.filter(ranked, lambda found: found["count"].isNotNull()))
    return F.slice(ranked, 1, MINED_TOKENS)["token"]


def listed_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest listed rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that decide a verdict: ``(tokens, verdict, confidence, support)``.

    ``labelled`` has ``(tokens array<string>, verdict string)``; URLs without a label have a null
    verdict and count against every combination they show. A combination is dropped
    when part of it decides the same verdict with at least the same confidence, or when it has
    more than ``MOST_TOKENS`` tokens. An empty input gives no rules.
    """
    mark = "verdict="
    label = F.when(F.col("verdict").isNotNull(), F.array(F.concat(F.lit(mark), "verdict")))
    tokens = frequent_tokens(F.array_distinct("tokens"), labelled, min_support)
    baskets = labelled.select(F.concat(tokens, F.coalesce(label, F.array().cast("array<string>"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith(mark) & (F.size("antecedent") <= MOST_TOKENS))
             .select(F.array_sort("antecedent").alias("tokens"), F.expr(f"substring(consequent[0], {len(mark) + 1})").alias("verdict"),
                     "confidence", "support"))
    wider = rules.select("verdict", F.col("tokens")[0].alias("token"), F.col("tokens").alias("part"),
                         F.col("confidence").alias("part_confidence"))
    needless = (rules.select("verdict", F.explode("tokens").alias("token"), "tokens", "confidence")
                .join(wider, ["verdict", "token"])
                .where((F.col("part_confidence") >= F.col("confidence")) & (F.size("part") < F.size("tokens"))
                       & (F.size(F.array_except("part", "tokens")) == 0)))
    return rules.join(needless.select("verdict", "tokens").distinct(), ["verdict", "tokens"], "left_anti")


def mined_verdict(tokens: Column, rules: DataFrame) -> Column:
    """``struct(confidence, size, verdict, tokens)`` of the surest mined rule that fits, else null.

    The rules, few by their support, become an inverted index from each token to the rules that
    hold it; a rule fits when it is found once for each of its tokens. On equal confidence
    the longer rule wins, then ``block``.
    """
    index: dict[str, list[Column]] = {}
    for number, rule in enumerate(rules.orderBy("tokens", "verdict").collect()):
        entry = F.struct(F.lit(rule["confidence"]).alias("confidence"), F.lit(len(rule["tokens"])).alias("size"),
                         F.lit(rule["verdict"]).alias("verdict"), F.lit(number).alias("number"),
                         F.lit(" ".join(rule["tokens"])).alias("tokens"))
        for token in rule["tokens"]:
            index.setdefault(token, []).append(entry)
    kind = "struct<confidence: double, size: int, verdict: string, number: int, tokens: string>"
    if not index:
        return F.lit(None).cast(kind)
    lists = F.create_map(*[part for token, entries in index.items() for part in (F.lit(token), F.array(*entries))])
    hits = F.flatten(F.filter(F.transform(tokens, lambda t: F.element_at(lists, t)), lambda found: found.isNotNull()))
    # Wrapped in an array so that the hits are looked up once.
    whole = F.transform(F.array(hits), lambda found: F.filter(F.array_distinct(found), lambda rule: F.size(
        F.filter(found, lambda hit: hit["number"] == rule["number"])) == rule["size"]))[0]
    return F.try_element_at(F.sort_array(whole, asc=False), F.lit(1)).cast(kind)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``reason`` for their ``url``.

    Listed rules decide first, the longest that fits. The URLs they decide are the labelled
    examples from which token combinations are mined (FP-growth); these judge all other
    URLs, and what no combination fits gets ``default``. ``rule`` is null where no listed rule
    fits; ``reason`` then names the tokens that decided. Null, empty and malformed URLs have
    an empty host and path. Columns of these names in ``pages`` are replaced.
    """
    own = ["host", "path", "rule", "verdict", "reason"]
    pages = pages.drop(*own)
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    host, path = F.col("host"), F.col("path")
    tokens = url_tokens(F.col("url"), host, path)
    listed = pages.withColumn("_listed", listed_rule(host, path, rules))
    mined = mine_rules(listed.select(tokens.alias("tokens"), F.col("_listed.verdict").alias("verdict")))
    return (listed.withColumn("_mined", mined_verdict(tokens, mined))
            .withColumns({"rule": F.col("_listed.rule"),
                          "verdict": F.coalesce("_listed.verdict", "_mined.verdict", F.lit(default)),
                          "reason": F.when(F.col("_listed").isNull(), F.col("_mined.tokens"))})
            .drop("_listed", "_mined"))
