"""Allow or block URLs by rule, falling back to a model trained on the rule-labelled URLs.

Allowed and blocked URLs each get a character-level Markov model. Witten-Bell smoothing interpolates
all context lengths, so a model uses the longest context the data supports. A URL's score is its
per-character log-likelihood ratio, calibrated on held-out URLs. Everything runs in Spark SQL; no
Python runs on the executors.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    left,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    substring,
    translate,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from coldframe.llm.staging import stored
from coldframe.session import get_shuffle_partitions

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Maximum number of n-grams in a broadcast table. Affects the query plan, but not the scores.
MAX_BROADCAST_GRAMS = 200_000

# Control characters used as start padding and as the end-of-URL marker.
_START, _END = "\x02", "\x03"
# Alphabet size: printable ASCII, the end marker, and space, which replaces all other characters.
_N_SYMBOLS = 96
# Labelled URLs are hashed into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Both Markov models in one table, with a linear calibration from score to allow log-odds.

    For each n-gram and verdict, ``grams`` holds the occurrence count (``n``), and the total count
    (``total``) and distinct count (``kinds``) of the symbols that follow the n-gram.
    """

    grams: DataFrame
    n_grams: int
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the ``host`` and ``path`` of ``url``, the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest
    rule takes precedence, and ties go to block. If none matches, ``rule`` and ``verdict`` are null.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def matches(rule: Rule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        return in_domain & col("path").startswith(rule.path)

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    null_string = lit(None).cast("string")
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": coalesce(
                *(when(matches(rule), str(rule)) for rule in ranked_rules), null_string
            ),
            "verdict": coalesce(
                *(when(matches(rule), rule.verdict) for rule in ranked_rules),
                null_string,
            ),
        }
    )


def fit_url_model(labelled_urls: DataFrame, max_order: int = 4) -> UrlModel:
    """Fit a model on the distinct ``(url, verdict)`` pairs, ignoring those with a null.

    Contexts have up to ``max_order`` characters, and no n-grams are pruned. If either verdict has
    no training URLs, every URL gets a probability of 0.5. If a verdict is missing only from the
    calibration set, the raw score is used as the log-odds.
    """
    urls = labelled_urls.select("url", "verdict").dropna().distinct()
    is_held_out = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    ngrams = stored(_count_grams(urls.where(~is_held_out), max_order), "url-model")
    totals = (F.max(f"total_{verdict}") for verdict in VERDICTS)
    ngram_count, *symbol_counts = ngrams.agg(F.count("*"), *totals).first()
    model = UrlModel(ngrams, ngram_count, max_order)
    if not all(symbol_counts):
        return replace(model, slope=0.0)
    return _calibrate_model(model, urls.where(is_held_out))


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add or replace ``log_ratio`` (the URL score) and ``p_allow``. Null URLs are scored as empty.

    All rows are preserved. Duplicate URLs are salted by ``page_id`` to avoid skew.
    """
    pages = pages.drop("log_ratio", "p_allow").alias("page")
    url = coalesce("page.url", lit(""))
    salt = pmod(
        xxhash64("page.page_id"), lit(get_shuffle_partitions(pages.sparkSession))
    )
    scores = _compute_log_ratios(
        pages.select(url.alias("url"), salt.alias("salt")), "salt", model
    )
    join_condition = (sha2(url, 256) == col("score.digest")) & (
        salt == col("score.salt")
    )
    log_odds = model.slope * col("log_ratio") + model.intercept
    p_allow = (1 / (1 + exp(-log_odds))).alias("p_allow")
    return pages.join(scores.alias("score"), join_condition).select(
        "page.*", "log_ratio", p_allow
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], min_p_allow: float = 0.5
) -> DataFrame:
    """Assign each page a ``verdict`` by rule, falling back to a model fitted on the matched pages.

    Adds or replaces the columns of :func:`match_rules` and :func:`score_urls`. The model allows
    a URL whose ``p_allow`` is at least ``min_p_allow``.
    """
    with_rules = match_rules(pages, rules)
    model_verdict = when(col("p_allow") >= min_p_allow, ALLOW).otherwise(BLOCK)
    scored = score_urls(with_rules, fit_url_model(with_rules))
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _explode_windows(max_order: int) -> Column:
    """Explode ``url`` into sliding windows, one ending at each symbol and one at the end marker."""
    normalised = lower(regexp_replace("url", "[^!-~]", " "))
    padded = concat(lit(_START * max_order), normalised, lit(_END))
    window_pattern = lit(f"(?=(.{{{max_order + 1}}}))")
    return explode(regexp_extract_all(padded, window_pattern, 1)).alias("window")


def _count_grams(urls: DataFrame, max_order: int) -> DataFrame:
    count_exprs = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    window_counts = (
        urls.select("verdict", _explode_windows(max_order))
        .groupBy("window")
        .agg(*count_exprs)
    )
    suffixes = array(*(right("window", lit(n + 1)) for n in range(max_order + 1)))
    ngrams = (
        window_counts.select(explode(suffixes).alias("gram"), *VERDICTS)
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    roles = posexplode(array("gram", left("gram", F.length("gram") - 1)))
    is_context = col("role") == 1
    agg_exprs = []
    for verdict in VERDICTS:
        agg_exprs += [
            F.sum(when(~is_context, col(verdict))).alias(f"n_{verdict}"),
            F.sum(when(is_context, col(verdict))).alias(f"total_{verdict}"),
            count_if(is_context & (col(verdict) > 0)).alias(f"kinds_{verdict}"),
        ]
    return (
        ngrams.select(roles.alias("role", "gram"), *VERDICTS)
        .groupBy("gram")
        .agg(*agg_exprs)
    )


def _compute_log_ratios(urls: DataFrame, group_col: str, model: UrlModel) -> DataFrame:
    """Compute ``log_ratio`` per ``group_col`` value and URL, identifying URLs by ``digest``."""
    # Set the partition count explicitly, as Spark would size partitions before the explode.
    partitioned = urls.withColumn("digest", sha2("url", 256))
    partitioned = partitioned.repartition(
        get_shuffle_partitions(urls.sparkSession), "digest", group_col
    ).distinct()
    symbols = partitioned.select("digest", group_col, _explode_windows(model.max_order))
    score_fn = (
        _score_windows
        if model.n_grams <= MAX_BROADCAST_GRAMS
        else _score_distinct_windows
    )
    return (
        score_fn(symbols, model)
        .groupBy("digest", group_col)
        .agg(avg("log_ratio").alias("log_ratio"))
    )


def _score_distinct_windows(symbols: DataFrame, model: UrlModel) -> DataFrame:
    """Score windows like :func:`_score_windows`, for a model that is too large to broadcast.

    Only distinct windows are joined to the model. The most frequent are then broadcast, and the
    rest use a shuffle join, where no key holds more than ``1 / MAX_BROADCAST_GRAMS`` of all rows.
    """
    window_scores = stored(
        _score_windows(symbols.groupBy("window").count(), model), "url-windows"
    )
    frequent = window_scores.orderBy(desc("count"), "window").limit(MAX_BROADCAST_GRAMS)
    frequent = broadcast(stored(frequent.drop("count"), "url-windows"))
    rare = symbols.join(frequent, "window", "anti").join(
        window_scores.drop("count"), "window"
    )
    return symbols.join(frequent, "window").unionByName(rare)


def _build_ngram_lookup(model: UrlModel, length: int) -> DataFrame:
    """Build the lookup for one n-gram length. Short n-grams are hot keys, but cheap to broadcast."""
    if model.n_grams <= MAX_BROADCAST_GRAMS:
        return broadcast(model.grams)
    ngrams = model.grams.where(F.length("gram") == length)
    return (
        broadcast(ngrams)
        if (_N_SYMBOLS + 1) ** length <= MAX_BROADCAST_GRAMS
        else ngrams
    )


def _score_windows(symbols: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio``, the allow/block log-likelihood ratio of the last symbol in ``window``."""
    input_columns = symbols.columns
    probs = dict.fromkeys(VERDICTS, lit(1 / _N_SYMBOLS))
    for order in range(model.max_order + 1):
        ngram_alias = f"gram{order}"
        context_alias = f"context{order}"
        for alias, length in ((ngram_alias, order + 1), (context_alias, order)):
            join_key = substring("window", model.max_order + 1 - order, length)
            lookup = _build_ngram_lookup(model, length).alias(alias)
            symbols = symbols.join(lookup, col(f"{alias}.gram") == join_key, "left")
        for verdict, lower_order_prob in probs.items():
            count = zeroifnull(f"{ngram_alias}.n_{verdict}")
            total = zeroifnull(f"{context_alias}.total_{verdict}")
            n_distinct = greatest(f"{context_alias}.kinds_{verdict}", lit(1))
            probs[verdict] = (count + n_distinct * lower_order_prob) / (
                total + n_distinct
            )
    return symbols.select(
        *input_columns, log(probs[ALLOW] / probs[BLOCK]).alias("log_ratio")
    )


def _calibrate_model(model: UrlModel, held_out: DataFrame) -> UrlModel:
    """Fit a Gaussian to each verdict's scores, pooling the variance so the log-odds are linear."""
    moments = (
        F.count("*").alias("n"),
        avg("log_ratio").alias("mean"),
        var_pop("log_ratio"),
    )
    class_stats = (
        _compute_log_ratios(held_out, "verdict", model)
        .groupBy("verdict")
        .agg(*moments)
        .collect()
    )
    if len(class_stats) < len(VERDICTS):
        return model
    allowed, blocked = sorted(class_stats)
    pooled_variance = sum(n * variance for _, n, _, variance in class_stats) / (
        allowed.n + blocked.n
    )
    slope = max(allowed.mean - blocked.mean, 0) / max(pooled_variance, _MIN_VARIANCE)
    intercept = (
        math.log(allowed.n / blocked.n) - slope * (allowed.mean + blocked.mean) / 2
    )
    return replace(model, slope=slope, intercept=intercept)
