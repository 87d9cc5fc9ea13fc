"""Generate sentences with synthetic personal data (PII) and hard negatives that resemble it."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.examples.vocabulary import fill_digits, generate_word, generate_words

# Templates for phone numbers and non-PII numbers; "#" is a digit placeholder.
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+1 (###) ###-####",
    "0## #### ####",
    "0### #######",
    "0###/######",
    "0# ## ## ## ##",
    "(0##) ####-####",
)
NUMBER_FORMATS = (
    *("#" * size for size in (2, 3, 4, 5, 6, 8, 10, 12, 13, 16)),
    *("20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##-20##", "19## 20## 20## 20##"),
    *("0#:3#:1#", "1#:4#:5#", "## ### ###", "### ### ###", "#.###.###", "##.######"),
    *(
        "978-#-###-#####-#",
        "####-####-####-####",
        "##-####-##",
        "###-#######",
        "###-###",
    ),
    *("1#.#.####.3##", "## ## ## ##", "### #### ##"),
)

# Context phrases that may precede each kind of value.
CONTEXT_PREFIXES = {
    "email": ("contact", "mail:", "write to", "reach me:"),
    "ip": ("address", "host", "server", "login from", "IP"),
    "card": ("card", "Visa", "payment by", "card number:"),
    "phone": ("call", "phone:", "Tel.", "mobile", "fax"),
    None: (
        "order",
        "invoice no.",
        "ISBN",
        "serial",
        "version",
        "tracking",
        "ref",
        "total",
        "page",
    ),
}
UNITS = ("%", "km", "kg", "bytes", "USD", "people", "units")


def generate_card_number(random: Random) -> str:
    """Generate a 16-digit card number ending in a Luhn check digit."""
    digits = [random.choice((3, 4, 4, 5, 6, random.randrange(1, 10)))]
    digits += random.choices(range(10), k=14)
    total = sum(
        sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)
    )
    number = "".join(map(str, [*digits, -total % 10]))
    return random.choice(["", "", " ", "-", "."]).join(
        number[i : i + 4] for i in range(0, 16, 4)
    )


def generate_value(random: Random, kind: str | None, has_context: bool) -> str:
    """Generate PII of one kind, or a hard negative. Ambiguous formats require ``has_context``."""
    domain = [
        generate_word(random),
        *random.choice([["example"], ["test"], ["example", "org"]]),
    ]
    if kind == "email":
        local_part = random.choice("._").join(generate_words(random, 1, 2))
        obfuscations = [
            (" [at] ", " [dot] "),
            ("(at)", "."),
            (" at ", " dot "),
            (" @ ", "."),
        ]
        at, dot = random.choice(obfuscations + [(" at ", ".")] * has_context)
        return local_part + at + dot.join(domain)
    if kind == "ip":
        groups = [f"{random.getrandbits(16):x}" for _ in range(6)]
        compressed = ":" + ":".join(groups[: random.randint(1, 4)])
        return "2001:db8:" + random.choice([compressed, ":".join(groups)])
    if kind == "card":
        return generate_card_number(random)
    if kind == "phone":
        return fill_digits(
            random, random.choice(PHONE_FORMATS + ("#" * 10,) * has_context)
        )
    if random.random() < 0.12:
        return f"{generate_word(random)} at {'.'.join(domain)}"
    return fill_digits(random, random.choice(NUMBER_FORMATS))


def generate_sentence(random: Random) -> dict:
    """Generate a ``text`` with one or two values, and the ``spans`` of those that are PII."""
    text = " ".join(generate_words(random, 0, 5))
    spans = []
    for _ in range(random.choice((1, 1, 2))):
        kind = random.choice([*CONTEXT_PREFIXES, "phone", None, None, None])
        has_context = random.random() < 0.5
        text += f" {random.choice(CONTEXT_PREFIXES[kind])} " if has_context else " "
        value = generate_value(random, kind, has_context)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value
        if kind is None and random.random() < 0.2:
            text += " " + random.choice(UNITS)
    suffix = random.choice([" ", " ", ", ", ". "]) + " ".join(
        generate_words(random, 0, 4)
    )
    return {"text": text + suffix, "spans": spans}


def generate_labelled_sentences(
    spark: SparkSession, n_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame with ``text`` and ``spans`` columns."""
    random = Random(seed)
    rows = [generate_sentence(random) for _ in range(n_rows)]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
