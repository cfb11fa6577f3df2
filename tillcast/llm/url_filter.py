"""Judge URLs by host rules and by a vocabulary of telling words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import ship_package

#: One of these words rejects a URL.  Forms of one word are joined by a slash.
STRICT_TERMS = """bestiality camgirl/camgirls camsex casino cialis creampie cumshot/cumshots cybersex deepthroat
escort/escorts fetish/fetishes gangbang hentai keygen/keygens levitra malware milf/milfs nudes/nudez onlyfans-leak
payday-loan/payday-loans phishing porn/porno/pornos/pornography/pr0n serialz sex/sexcam/sexcams sexchat spyware
striptease tramadol upskirt viagra/v1agra voyeur warez webcamsex xanax xrated/x-rated xxx""".split()
#: These words have a weight from 1, common in good URLs too, to 3; different ones together reject.
SOFT_TERMS = dict.fromkeys("""adult/adults bet/bets/betting cam/cams crack/cracks/cracked dating gambling jackpot/jackpots
nude/nudity nulled poker roulette sexy/sexier slots spam/spammy torrent/torrents""".split(), 3) | dict.fromkeys("""botox
clickbait coupon/coupons diet/diets forex hookup/hookups lottery/lotto loan/loans pharmacy/pharma pill/pills replica/replicas
singles steroid/steroids tracker/track warehouse-sale weightloss/weight-loss""".split(), 2) | dict.fromkeys("""ad/ads/adverts
bonus/bonuses buy cash cheap/cheapest credit deal/deals discount/discounts download/downloads earn easy-money farm/farms
fast free girls hot instant live money offer/offers online-now prize/prizes rich win/winner/winners""".split(), 1)
#: The weight of soft terms that rejects, and what is added if one stands in the host, which names the whole site.
LEAST_SOFT, IN_HOST = 4, 1
#: Right before a term, these turn its meaning round.
AGAINST = ("anti-", "anti_", "stop-", "report-", "no-")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://`` or for a null."""
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule such as ``example.com/de/`` that fits; it also covers subdomains. Null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, slash, start = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def term_counter(strict: Sequence[str], soft: Mapping[str, int]):
    """A column function with the number of different strict terms in a text and the weight of its different soft ones.

    A term counts if it stands alone, with no letter or digit beside it, and does not follow one of
    ``AGAINST``.  Several forms of a term count once.  All are found in one pass by an Aho-Corasick automaton.
    """
    @F.pandas_udf("strict int, soft int")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for kind, terms in enumerate((dict.fromkeys(strict, 1), soft)):
            for term, weight in terms.items():
                for form in term.lower().split("/"):
                    automaton.add_word(form, (kind, form, (term, weight)))
        automaton.make_automaton()
        for batch in texts:
            rows = []
            for text in batch:
                text = (text or "").lower()
                hits: tuple[set, set] = (set(), set())
                at = text.find("://") + 3
                host = len(re.split("[/?#]", text[at:], maxsplit=1)[0]) + at if at > 2 else 0
                for end, (kind, form, term) in automaton.iter(text):
                    start = end - len(form) + 1
                    alone = not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum()
                    if alone and not text.endswith(AGAINST, 0, start):
                        hits[kind].add(term)
                        if kind and start < host:
                            hits[kind].add(("host", IN_HOST))
                rows.append(tuple(sum(weight for _, weight in found) for found in hits))
            yield pd.DataFrame(rows, columns=["strict", "soft"])

    return count


def judge_urls(pages: DataFrame, block: Sequence[str] = (), allow: Sequence[str] = (), id_col: str = "page_id",
               url_col: str = "url", strict: Sequence[str] = STRICT_TERMS, soft: Mapping[str, int] = SOFT_TERMS,
               least_soft: int = LEAST_SOFT) -> DataFrame:
    """Per row: id, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), the number of strict terms and the weight of soft ones.

    A fitting rule decides.  Without one, a single strict term, or different soft
    terms that weigh ``least_soft`` together, anywhere in the URL block it.  Null, empty and malformed URLs have empty parts and are
    judged by their words alone, so a null is allowed.  Repeated rows come back repeated.
    """
    ship_package(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
            .select("id", host.alias("host"), path.alias("path"), term_counter(strict, soft)("url").alias("terms"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
                    .when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= least_soft), "block").otherwise("allow").alias("verdict"),
                    F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms")))
