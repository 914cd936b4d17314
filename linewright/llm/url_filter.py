"""Allowing or blocking web pages by their url."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 14
GRAMS = (3, 4, 5)

# Urls made up to show what to block: pill shops, gambling, adult pages, spam, ad and click trackers.
BLOCKED_URLS = (
    "http://generic-pills.example/en/245.html",
    "http://pills-online.example/de/12",
    "https://www.discount-pharmacy.example/en/viagra",
    "https://meds-no-prescription.example/cheap",
    "https://casino-royal.example/fr/510",
    "http://online-casino.example/en/jackpot/",
    "https://win-big-slots.example/es/533/",
    "http://live-bets.example/en/702?page=2&ref=x",
    "https://www.sports-betting.example/en/853/",
    "https://poker-bonus.example/free",
    "http://adult-videos.example/en/3.html",
    "https://adult-dating.example/de/612#top",
    "http://xxx-porn.example/1",
    "https://hot-escorts.example/city",
    "http://comment-spam.example/en/9",
    "https://link-farm.example/fr/144.html",
    "http://buy-backlinks.example/cheap",
    "https://replica-watches.example/sale",
    "https://banner-ads.example/en/584",
    "http://click-ads.example/es/4.html",
    "https://ad-tracker.example/en/118?utm_source=feed",
    "http://popup-ads.example/go",
    "https://fast-payday-loans.example/apply",
    "http://get-rich-quick.example/crypto-win",
    "https://warez-crack.example/keygen",
    "http://free-download-crack.example/serial",
    "https://cheap-rx-store.example/",
    "http://diet-pills-now.example/",
    "https://bets-and-odds.example/",
    "http://free-spins.example/",
    "http://adult-cams.example/",
    "https://adult-chat.example/",
    "http://seo-spam.example/",
    "http://content-farm.example/",
    "https://track-clicks.example/",
    "http://pixel-track.example/",
    "http://ads-network.example/",
)
# Urls made up to show what to allow.
ALLOWED_URLS = (
    "https://www.city-library.example/en/catalogue",
    "http://blog.gardening.example/2024/roses.html",
    "https://news.example/world/article-17",
    "https://m.weather.example/en/forecast",
    "http://www.university.example/physics/lecture?page=2",
    "https://recipes.example/de/apfelkuchen.html",
    "https://docs.software.example/en/install#linux",
    "http://museum.example/fr/expositions/12",
    "https://forum.cycling.example/thread/481",
    "https://www.history-society.example/archive",
    "http://blog.teacher.example/es/clase/7",
    "https://maps.example/route",
    "https://www.hospital.example/departments/heart",
    "http://shop.books.example/novels?page=3",
    "https://wiki.example/en/Mathematics",
    "https://journal.example/issue/5/paper.html",
    "http://www.theatre.example/en/programme/",
    "https://other-thoughts.example/en/245.html",
    "http://m.northern-trains.example/times",
    "https://www.example/en/853/",
    "https://blog.river.example/fr/510?utm_source=feed",
    "http://station.example/de/612#top",
    "https://action-group.example/en/about",
    "https://open-data.example/tables/9?page=2&ref=x",
    "http://translation.example/es/533/",
    "https://kitchen.example/en/702?utm_source=feed",
    "https://hill-farm.example/",
    "http://railway-track.example/",
    "https://adult-education.example/",
    "http://freedom-press.example/",
    "https://running-track.example/",
    "http://farmers-market.example/",
)


# Subdomains and paths that say nothing about a site; every example is also learned in each of these forms.
PLAIN_FORMS = (("", "/en/1"), ("www.", "/de/1.html"), ("m.", "/fr/1/"), ("blog.", "/es/1"), ("", "/es/1.html"), ("", "/de/1/"), ("www.", "/en/1"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without ``://`` or url."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(kind: str, parts: Sequence[str]) -> set[str]:
    marked = [f"^{part}$" for part in parts if part]
    return {f"{kind} {m[i : i + n]}" for m in marked for n in GRAMS for i in range(len(m) - n + 1)}


def _features(host: str, path: str) -> np.ndarray:
    """Numbers of the hashed character n-grams of the host's labels and the path's parts; all numbers read as 0."""
    grams = _grams("host", host.split(".")) | _grams("path", re.sub(r"\d+", "0", path).split("/"))
    return np.array(sorted({xxhash.xxh3_64_intdigest(g) % FEATURES for g in grams}), np.int64)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression; a positive sum means block.

    The bias is fixed below zero, so a url without telling n-grams is allowed.
    """

    weights: np.ndarray
    bias: float = -2.0

    def blocks(self, host: str, path: str) -> bool:
        found = _features(host, path)
        return bool(self.weights[found].sum() / max(len(found), 1) ** 0.5 + self.bias > 0)


def fit_urls(urls: Sequence[tuple[str, str]], blocked: Sequence[bool], rounds: int = 600) -> UrlModel:
    """Fit on (host, path) pairs by gradient steps on the logistic loss with a small weight penalty."""
    sites = [re.sub(r"^(www|m|blog)\.", "", host) for host, _ in urls]
    urls = [*urls, *((prefix + site, path) for prefix, path in PLAIN_FORMS for site in sites)]
    blocked = [*blocked] * (len(PLAIN_FORMS) + 1)
    x = np.zeros((len(urls), FEATURES), np.float32)
    for row, url in zip(x, urls):
        found = _features(*url)
        row[found] = max(len(found), 1) ** -0.5
    y, weights, bias = np.asarray(blocked, np.float32), np.zeros(FEATURES, np.float32), UrlModel.bias
    # Both kinds weigh the same, so what all urls have in common says nothing.
    balance = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)).astype(np.float32)
    for _ in range(rounds):
        error = balance * (y - 1 / (1 + np.exp(-(x @ weights + bias))))
        weights += 2.0 * (error @ x / len(y) - 1e-4 * weights)
    return UrlModel(weights)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    blocked_urls: Sequence[str] = BLOCKED_URLS,
    allowed_urls: Sequence[str] = ALLOWED_URLS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every url: by the longest rule that fits it, else by a model of its characters.

    ``rules`` are (verdict, host, path): a rule fits its host and all subdomains
    where the url's path starts with the rule's.  Among rules of equal length the
    first one wins.  The model is a logistic regression on hashed character
    n-grams, fitted on the two small lists of example urls.

    Returns id_col, host, path, rule (host and path of the rule, else null) and
    verdict (allow or block), one row per input row.  A null url, or one without
    ``://``, has an empty host and path; no rule fits it and it is allowed.
    """
    spark = pages.sparkSession
    examples = [*((u, True) for u in blocked_urls), *((u, False) for u in allowed_urls)]
    split = spark.createDataFrame(examples, "url string, blocked boolean").select(url_host(F.col("url")), url_path(F.col("url")), "blocked")
    table = sorted(tuple(row) for row in split.collect())
    model = fit_urls([row[:2] for row in table], [row[2] for row in table])

    def blocks(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series([bool(h) and model.blocks(h, p) for h, p in zip(hosts, paths)], dtype=bool)

    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in reversed(sorted(rules, key=lambda r: -len(r[1] + r[2]))):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    by_model = F.when(F.pandas_udf(blocks, "boolean")("host", "path"), BLOCK).otherwise(ALLOW)
    return judged.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"))
