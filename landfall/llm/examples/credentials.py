"""Generate synthetic credentials in common formats, and long non-secret tokens as negatives."""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.examples.vocabulary import fill_digits, generate_words

BASE32 = ascii_uppercase + "234567"
BASE62 = ascii_letters + digits
BASE64 = BASE62 + "+/"
BASE64_URL = BASE62 + "-_"

# Order number, timestamp, version and phone number templates; "#" is a digit placeholder.
NUMBER_FORMATS = (
    "####-####-####-####",
    "####-##-##T##.##.##Z",
    "##.##.###-######",
    "+#-###-####",
)


def made_up_secrets(random: Random) -> dict[str, str]:
    """Generate one synthetic secret per format, with the issuer's documented prefix and lengths."""

    def rand_str(alphabet: str, *lengths: int) -> str:
        return "".join(random.choices(alphabet, k=random.choice(lengths)))

    claims = rand_str(BASE64_URL, *range(40, 100, 4))
    return {
        "aws_session_key": "ASIA" + rand_str(BASE32, 16),
        "github_token": "ghp_" + rand_str(BASE62, 36),
        "gitlab_token": "glpat-" + rand_str(BASE64_URL, 20),
        "google_api_key": "AIza" + rand_str(BASE64_URL, 35),
        "npm_token": "npm_" + rand_str(BASE62, 36),
        "sendgrid_key": f"SG.{rand_str(BASE64_URL, 22)}.{rand_str(BASE64_URL, 43)}",
        "slack_token": f"xoxb-{rand_str(digits, 11, 12, 13)}-{rand_str(digits, 12, 13)}-{rand_str(BASE62, 24)}",
        "stripe_key": "sk_live_" + rand_str(BASE62, 24, 34),
        "web_token": f"eyJ{rand_str(BASE64_URL, 17, 33)}.eyJ{claims}.{rand_str(BASE64_URL, 43)}",
        "base36_key": rand_str(ascii_lowercase + digits, 25, 32, 40),
        "base62_key": rand_str(BASE62, 20, 24, 32, 40, 48, 64),
        "base64_key": random.choice(
            [
                rand_str(BASE64, 22) + "==",
                rand_str(BASE64, 40),
                rand_str(BASE64, 43) + "=",
            ]
        ),
    }


def made_up_harmless(random: Random) -> dict[str, str]:
    """Generate one non-secret token per format, long enough to be mistaken for a credential."""

    def rand_words() -> list[str]:
        return generate_words(random, 2, 5)

    def rand_words_with_number() -> list[str]:
        parts = [*rand_words(), str(random.randrange(10 ** random.randint(1, 8)))]
        random.shuffle(parts)
        return [random.choice([part, part, part.title()]) for part in parts]

    n_digits = random.randint(13, 24)
    return {
        "compound": random.choice([str.lower, str.capitalize])("".join(rand_words())),
        "constant": random.choice(["", "_"]).join(rand_words()).upper(),
        "identifier": "".join(map(str.capitalize, rand_words()))
        + random.choice(["", "", "2", "64"]),
        "number": fill_digits(random, random.choice([*NUMBER_FORMATS, "#" * n_digits])),
        "path": random.choice(["", "/", "//"])
        + "/".join(rand_words_with_number())
        + ".html",
        "slug": random.choice("-_.").join(rand_words_with_number()),
        "uuid": str(UUID(int=random.getrandbits(128), version=4)),
    }


def generate_labelled_tokens(
    spark: SparkSession, rows_per_format: int = 300, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame with ``token``, ``format`` and ``is_secret`` columns."""
    random = Random(seed)
    rows = [
        {"token": token, "format": name, "is_secret": generator is made_up_secrets}
        for generator in (made_up_secrets, made_up_harmless)
        for _ in range(rows_per_format)
        for name, token in generator(random).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
