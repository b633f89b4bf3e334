"""URL filter: explicit rules first, then naive Bayes over the words in a host and path.

Host names run words together. A unigram model splits them: of all ways to cut a name, Viterbi's
algorithm finds the one whose words are likeliest in the corpus. URLs carry no labels. Examples to
block are those with a listed term in the host or several in the page's text; examples to allow are
those whose page has enough text and no such term. All others are unlabelled and teach nothing.
Multinomial naive Bayes learns how strongly each word of a host or path speaks for either.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
LONGEST_WORD = 20
FEATURES = 1 << 18  # tokens are counted by hash, which bounds the model whatever the corpus
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def page_words(html: Column) -> Column:
    """The words of a page's text in lower case, without its tags, scripts and styles."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*+>", " ")
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), F.lit(0))


def text_label(html: Column, terms: list[str], least_terms: int = 3, least_words: int = 50) -> Column:
    """What a page's text says of it: true to block, false to allow, null if that is open.

    It takes ``least_terms`` different terms to block a page, and none of them in at least
    ``least_words`` words to allow it: a report on a subject may name it, and a short text says little.
    """
    def judge(words: Column) -> Column:
        found = F.size(F.array_intersect(words, F.array(*map(F.lit, terms))))
        return F.when(found >= least_terms, True).when((found == 0) & (F.size(words) >= least_words), False)

    return F.get(F.transform(F.array(page_words(html)), judge), F.lit(0))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a name; unknown ones get rarer by a factor of ten with each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            own = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + own, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame, terms: list[str]) -> DataFrame:
    """(host, words) for each distinct host, its names split by the counts in ``words`` (word, n).

    Listed terms count as words at least as common as the mean one. Only words that occur in a host
    are looked up, so the vocabulary stays distributed.
    """
    totals = words.agg(F.sum("n").alias("n"), F.avg("n").alias("mean")).first()
    total, common = max(totals.n or 1, 1), max(int(totals.mean or 1), 1)
    names = F.regexp_extract_all("host", F.lit(r"\p{L}++"), F.lit(0))
    hosts = hosts.select("host").distinct()
    parts = hosts.select("host", F.explode(F.array_distinct(names)).alias("name")).select(
        "host", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    parts = parts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1)),
        lambda n: F.substring(F.col("name"), F.col("at"), n))).alias("word")).distinct()
    known = parts.join(words, "word").groupBy("host").agg(F.map_from_entries(
        F.collect_list(F.struct("word", "n"))).alias("counts"))

    @F.arrow_udf("array<string>")
    def split(names: pa.Array, counts: pa.Array) -> pa.Array:
        listed = dict.fromkeys(terms, common)
        return pa.array([[w for name in own.as_py() for w in split_name(name, listed | dict(n.as_py() or ()), total)]
                         for own, n in zip(names, counts)], pa.list_(pa.string()))

    return hosts.join(known, "host", "left").select("host", split(names, F.col("counts")).alias("words"))


def url_tokens(words: Column, path: Column) -> Column:
    """Host words, and the path's words with each number as its length, marked by where they stand."""
    parts = F.regexp_extract_all(F.translate(path, _UPPER, _LOWER), F.lit(r"\p{L}++|[0-9]++"), F.lit(0))
    in_path = F.transform(parts, lambda w: F.concat(F.lit("/"), F.when(
        w.rlike("^[0-9]"), F.concat(F.lit("#"), F.length(w))).otherwise(w)))
    return F.concat(F.coalesce(words, F.array().cast("array<string>")), in_path)


def fit_naive_bayes(urls: DataFrame) -> tuple[np.ndarray, float]:
    """Log odds of ``label`` true for each hashed token, and of the label itself, from (tokens, label).

    Counts cover all rows, with one added to each. At most two rows for each of the hashes reach
    the driver.
    """
    feature = F.pmod(F.xxhash64("token"), F.lit(FEATURES)).alias("feature")
    found = urls.select("label", F.explode("tokens").alias("token")).groupBy("label", feature).count().collect()
    counts = np.zeros((2, FEATURES))
    for row in found:
        counts[int(row.label), row.feature] += row["count"]
    counts += counts.sum(0) > 0
    classes = {r.label: r["count"] for r in urls.groupBy("label").count().collect()}
    logs = np.log(np.maximum(counts, 1)) - np.log(np.maximum(counts.sum(1, keepdims=True), 1))
    return np.where(counts[0] > 0, logs[1] - logs[0], 0), math.log((classes.get(True, 0) + 1) / (classes.get(False, 0) + 1))


def log_odds(tokens: Column, weights: np.ndarray, prior: float) -> Column:
    """Log odds that a URL with these tokens should be blocked."""
    features = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(FEATURES)))

    @F.arrow_udf("double")
    def add(rows: pa.Array) -> pa.Array:
        return pa.array([prior + float(weights[r.as_py()].sum()) if len(r) else prior for r in rows], pa.float64())

    return add(features)


def judge_urls(pages: DataFrame, words: DataFrame, rules: list[Rule], terms: list[str],
               by_text: str | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; ``words`` is a stored table from ``host_words``.

    ``by_text`` names the column of ``pages`` with the result of ``text_label``, if there is one.
    If no page is an example to allow, the unlabelled ones stand in for them.
    A rule's verdict stands; other URLs are blocked if that is likelier than not. A URL that is
    null or has no ``://`` has an empty host and path and is judged by the share of blocked URLs
    alone. Repeated pages are judged one by one.
    """
    said = (F.col(by_text) if by_text else F.lit(None)).cast("boolean").alias("said")
    listed = F.arrays_overlap("words", F.array(*map(F.lit, terms)))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), said) \
        .join(words, "host", "left").select("page_id", "host", "path", url_tokens(F.col("words"), F.col("path"))
                                            .alias("tokens"), F.when(listed, True).otherwise(F.col("said")).alias("label"))
    examples = urls.where(F.col("label").isNotNull())
    if examples.where(~F.col("label")).isEmpty():
        examples = urls.withColumn("label", F.coalesce("label", F.lit(False)))
    odds = log_odds(F.col("tokens"), *fit_naive_bayes(examples))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return urls.select("page_id", "host", "path", rule.rule.alias("rule"), F.coalesce(
        rule.verdict, F.when(odds > 0, BLOCK).otherwise(ALLOW)).alias("verdict"))
