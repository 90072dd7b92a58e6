"""Allow or block URLs by rule, falling back to a classifier over host and path words when no rule matches.

Host names concatenate words, as in ``bestcasinobonus.com``. The Viterbi algorithm segments them into the most
probable words under a unigram model. Multinomial naive Bayes over the host and path words then classifies
the URL. Both models are tables applied through joins, so neither has to fit on one machine.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from beatledger.functions import ColumnOrName
from beatledger.llm.batches import apply_text_udf
from beatledger.llm.documents import join_as_struct
from beatledger.operators.joins import broadcast_or_salted_join
from beatledger.scratch import materialize_parquet
from beatledger.sources.tables import create_local_df

# Host name words that indicate gambling, adult, pill-selling, advertising or fraudulent sites.
BLOCK_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
    "phishing",
    "malware",
    "warez",
)

# Maximum length of a word in a host name.
MAX_WORD_LENGTH = 24

# Minimum relative frequency of a block word, so that it is recognised even if it is absent from the corpus.
_BLOCK_WORD_SHARE = 1e-5

# An out-of-vocabulary word gets a count of 1, divided by this factor once per letter.
_UNKNOWN_LETTER_ODDS = 10

_LETTERS = r"\p{L}+"


class Rule(NamedTuple):
    """A rule to ``allow`` or ``block`` a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if absent."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _letter_runs(text: ColumnOrName) -> Column:
    return regexp_extract_all(lower(text), lit(_LETTERS), 0)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``. Block rules win ties."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("The verdict of a rule must be allow or block.")
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Build a unigram model: each lower-cased run of letters in ``text`` as ``word``, with its ``count``."""
    return materialize_parquet(
        texts.select(explode(_letter_runs("text")).alias("word"))
        .groupBy("word")
        .count()
    )


def viterbi_split(name: str, counts: Mapping[str, float], total: float) -> list[str]:
    """Return the most probable word segmentation of ``name``, given unigram counts from ``total`` words."""

    def word_cost(word: str) -> float:
        return math.log(total) + (
            -math.log(counts[word])
            if word in counts
            else len(word) * math.log(_UNKNOWN_LETTER_ODDS)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LENGTH, 0), end)
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start) for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_hosts(
    hosts: DataFrame, lexicon: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``host`` with ``host_words``, its runs of letters segmented by :func:`viterbi_split`.

    ``lexicon`` comes from :func:`word_counts`. Each distinct run of letters is segmented once, and
    is joined only to the counts of its own substrings.
    """
    # Put a floor on the total; otherwise a tiny lexicon makes every word so probable that splitting has no cost.
    total = max(lexicon.agg(F.sum("count")).first()[0] or 0, 1 / _BLOCK_WORD_SHARE)
    pseudo_counts = [(word.lower(), total * _BLOCK_WORD_SHARE) for word in known_words]
    lexicon = lexicon.select("word", "count").union(
        create_local_df(hosts.sparkSession, pseudo_counts, "word string, count double")
    )

    def segment_names(names: pa.Array, matches: pa.Array) -> pa.Array:
        counts = (
            {entry["word"]: entry["count"] for entry in entries}
            for entries in matches.to_pylist()
        )
        return pa.array(
            [viterbi_split(*pair, total) for pair in zip(names.to_pylist(), counts)],
            pa.list_(pa.string()),
        )

    host_parts = materialize_parquet(
        hosts.select("host")
        .distinct()
        .select("host", posexplode(_letter_runs("host")).alias("place", "name"))
    )
    char_window = explode(
        regexp_extract_all("name", lit(rf"(?=(\p{{L}}{{1,{MAX_WORD_LENGTH}}}))"), 1)
    ).alias("stretch")
    names = host_parts.select("name").distinct().withColumn("key", xxhash64("name"))
    names = materialize_parquet(names)
    prefix_lengths = names.select("key", char_window).withColumn(
        "length", explode(sequence(lit(1), length("stretch")))
    )
    substrings = prefix_lengths.select("key", left("stretch", "length").alias("word"))
    matches = broadcast_or_salted_join(substrings, lexicon, ["word"]).groupBy("key")
    matches = matches.agg(
        sort_array(collect_set(struct("word", "count"))).alias("found")
    )
    words = apply_text_udf(
        segment_names, "array<string>", "name", coalesce("found", array())
    )
    segmented = materialize_parquet(
        names.join(matches, "key", "left").select("name", words.alias("words"))
    )
    ordered_words = flatten(sort_array(collect_list(struct("place", "words")))["words"])
    return materialize_parquet(
        broadcast_or_salted_join(host_parts, segmented, ["name"])
        .groupBy("host")
        .agg(ordered_words.alias("host_words"))
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Two-class multinomial naive Bayes, stored as the prior log-odds and a log-odds ``weight`` per ``token``."""

    prior: float
    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> NaiveBayes:
        """Fit the model with add-one smoothing on rows with ``tokens`` and a boolean ``blocked`` label."""
        class_counts = [
            count_if("blocked").alias("blocked"),
            count_if(~col("blocked")).alias("allowed"),
        ]
        counts = materialize_parquet(
            examples.select(explode("tokens").alias("token"), "blocked")
            .groupBy("token")
            .agg(*class_counts)
        )
        num_blocked, num_allowed = examples.agg(*class_counts).first()
        smoothed = [col("blocked") + 1, col("allowed") + 1]
        totals = counts.agg(*map(F.sum, smoothed)).first()
        log_prob_blocked, log_prob_allowed = (
            log(count / (total or 1)) for count, total in zip(smoothed, totals)
        )
        weights = counts.select(
            "token", (log_prob_blocked - log_prob_allowed).alias("weight")
        )
        return cls(math.log((num_blocked + 1) / (num_allowed + 1)), weights)

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``key`` and ``block_probability`` per row. ``key`` must be unique; unknown ``tokens`` are ignored."""
        tokens = df.select("key", explode_outer("tokens").alias("token"))
        # Sum as decimals so that the result does not depend on row order.
        log_likelihood_ratio = coalesce(
            F.sum(col("weight").cast("decimal(12, 9)")).cast("double"), lit(0.0)
        )
        probability = 1 / (1 + exp(-self.prior - log_likelihood_ratio))
        weighted = broadcast_or_salted_join(tokens, self.weights, ["token"], "left")
        return weighted.groupBy("key").agg(probability.alias("block_probability"))


def classify_urls(
    pages: DataFrame,
    lexicon: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    block_words: Sequence[str] = BLOCK_WORDS,
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_probability`` to rows with a ``url``.

    The longest matching rule applies, and ``rule`` holds its host and path. If none matches, a URL is blocked when its
    probability exceeds ``threshold``. The classifier is trained on all distinct URLs. Those blocked by a rule or
    with a block word in the host are labelled as blocked, so it also learns the words that co-occur with them.

    A null URL or one without ``://`` has an empty host and path, and is scored by the prior alone. Duplicate rows get
    the same verdict, and long URLs are not truncated. Existing result columns are overwritten. Empty input gives empty output.
    """
    url_parts = {"host": url_host("url"), "path": url_path("url")}
    urls = materialize_parquet(
        pages.select(
            *(value.alias(name) for name, value in url_parts.items())
        ).distinct()
    )
    urls = broadcast_or_salted_join(
        urls, segment_hosts(urls, lexicon, block_words), ["host"], "left"
    )
    urls = materialize_parquet(
        urls.withColumns(
            {
                "key": xxhash64("host", "path"),
                "host_words": coalesce("host_words", array()),
                "rule": _longest_matching_rule(rules),
            }
        )
    )
    has_block_word = arrays_overlap(
        "host_words", lit([word.lower() for word in block_words]).cast("array<string>")
    )
    path_words = transform(_letter_runs("path"), lambda word: concat(lit("/"), word))
    examples = urls.select(
        "key",
        concat("host_words", path_words).alias("tokens"),
        (has_block_word | col("rule.verdict").eqNullSafe("block")).alias("blocked"),
    )
    joined, struct_name = join_as_struct(
        pages,
        materialize_parquet(
            urls.join(NaiveBayes.train(examples).score(examples), "key")
        ),
        url_parts,
    )
    scored_url = col(struct_name)
    model_verdict = when(
        scored_url["block_probability"] > threshold, "block"
    ).otherwise("allow")
    result_columns = {
        "host": scored_url["host"],
        "path": scored_url["path"],
        "rule": scored_url["rule"]["name"],
        "verdict": coalesce(scored_url["rule"]["verdict"], model_verdict),
        "host_words": scored_url["host_words"],
        "block_probability": scored_url["block_probability"],
    }
    return joined.withColumns(result_columns).drop(struct_name)
