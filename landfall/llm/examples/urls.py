"""Generate synthetic URLs under reserved domains, some with keywords typical of blocked sites."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.examples.vocabulary import generate_words

# Keywords typical of blocked sites, by category.
BLOCKED_KEYWORDS = {
    "gambling": "casino poker bets betting slots jackpot roulette lottery bookmaker",
    "adult": "adult porn xxx escort erotic nude camgirl hookup",
    "drugs": "pills viagra cialis steroids noprescription painkillers",
    "advertising": "ads adserver tracker track popunder clickbait affiliate banner",
    "fraud": "spam scam phishing malware warez keygen linkfarm payday replica",
}
SPAM_WORDS = "free cheap best win hot instant bonus top".split()

SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.", "docs.")
DOMAINS = ("example", "test", "invalid", "example.com", "example.net", "example.org")
PATH_PREFIXES = ("", "", "/en", "/de", "/es", "/fr", "/wiki", "/posts")
PATH_SUFFIXES = ("", "/", ".html")


def generate_url(rng: Random, is_blocked: bool) -> str:
    """Generate a URL. Blocked URLs have a blocked keyword in the host or, less often, the path."""
    host = generate_words(rng, 1, 2)
    path = generate_words(rng, 0, 3)
    if is_blocked:
        keywords = rng.choice(list(BLOCKED_KEYWORDS.values())).split()
        blocked_words = [
            rng.choice(keywords),
            rng.choice(rng.choice([keywords, SPAM_WORDS, host])),
        ]
        rng.shuffle(blocked_words)
        host, path = (
            (blocked_words, path) if rng.random() < 0.7 else (host, blocked_words)
        )
    suffix = rng.choice(["", f"/{rng.randrange(100_000)}"]) + rng.choice(PATH_SUFFIXES)
    site_name = rng.choice(["-", ""]).join(host)
    hostname = f"{rng.choice(SUBDOMAINS)}{site_name}.{rng.choice(DOMAINS)}"
    slug = "/" + "-".join(path) if path else ""
    return f"https://{hostname}{rng.choice(PATH_PREFIXES) + slug or '/index'}{suffix}"


def generate_labelled_urls(
    spark: SparkSession, n_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``url`` and ``blocked``, with a third of the rows blocked."""
    rng = Random(seed)
    labels = [i % 3 == 0 for i in range(n_rows)]
    urls = [generate_url(rng, is_blocked) for is_blocked in labels]
    return spark.createDataFrame(pa.table({"url": urls, "blocked": labels}))
