"""Detect and redact credentials using fixed regexes and formats inferred from examples.

Each labelled format, credential or harmless, is modelled as a probabilistic automaton. A candidate
is a secret if its likelihood is much higher under some credential format than under any harmless
one. The automata are small and serialized in the task closure, so no shuffle is needed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2

from landfall.llm.automata import Automaton, infer_automaton
from landfall.llm.batches import Columns, compute_text_struct
from landfall.llm.corpus import bounded_sample, read_table, with_struct_fields
from landfall.llm.examples.credentials import generate_labelled_tokens
from landfall.llm.spans import count_spans_of_kind, format_spans

# (kind, regex, minimum secret length). The secret is the regex's last capture group.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
INFERRED = "inferred"
# At least 16 token characters. A token cannot end in ".", and "=" is allowed only as padding.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
PLACEHOLDER = "[SECRET]"
MAX_EXAMPLES = 20_000

# Keys draw letters and digits from a single alphabet, whereas in harmless text their order matters.
_KEY_CLASSES = (string.ascii_letters + string.digits + "+/_-",)
_TEXT_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase,
    string.digits,
)

_FINDINGS_SCHEMA = """
    secrets array<struct<
        kind: string, start: long, end: long, value_start: long, format: string, log_odds: double
    >>,
    redacted_text string
"""


class SecretSpan(NamedTuple):
    """A span in code points, end exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    format: str | None = None
    log_odds: float | None = None


@dataclass(frozen=True)
class Formats:
    """Automata keyed by format name, and the minimum natural log odds to flag a token as secret."""

    secret: dict[str, Automaton]
    harmless: dict[str, Automaton]
    min_log_odds: float = 10.0

    def recognize(self, token: str) -> tuple[str, float] | None:
        """Return the most likely credential format and its log odds, or None if below threshold.

        Ties are broken by format name.
        """
        max_log_likelihood, name = max(
            (a.log_likelihood(token), name) for name, a in self.secret.items()
        )
        log_odds = float("inf")
        for automaton in self.harmless.values():
            log_odds = min(
                max_log_likelihood - automaton.log_likelihood(token), log_odds
            )
            if not log_odds >= self.min_log_odds:
                return None
        return name, log_odds


def infer_formats(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Formats:
    """Infer formats from up to ``max_examples`` rows of ``token``, ``format`` and ``is_secret``.

    Rows containing nulls are ignored. A format needs a few dozen examples to generalise well.
    """
    rows = labelled_df.select("is_secret", "format", "token").dropna()
    examples = defaultdict(list)
    for is_secret, name, token in sorted(
        bounded_sample(rows, max_examples, "token").collect()
    ):
        examples[bool(is_secret), name].append(token)
    automata = {True: {}, False: {}}
    for (is_secret, name), tokens in examples.items():
        char_classes = _KEY_CLASSES if is_secret else _TEXT_CLASSES
        automata[is_secret][name] = infer_automaton(tokens, char_classes)
    if not all(automata.values()):
        raise ValueError(
            "Formats are learnt from examples of both secret and harmless tokens"
        )
    return Formats(secret=automata[True], harmless=automata[False])


def scan_secrets(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """Add ``secrets`` (spans sorted by start offset, then kind) and ``redacted_text`` columns.

    Matches of the fixed regexes are always reported, and matches of different kinds may overlap.
    Candidates they do not fully cover are scored by ``formats``, which by default are inferred from
    the built-in examples. Null text has no secrets and stays null. Rows are scanned independently.
    """
    formats = formats or infer_formats(generate_labelled_tokens(docs.sparkSession))
    scanned = with_struct_fields(
        docs,
        compute_text_struct(partial(_scan_texts, formats=formats), _FINDINGS_SCHEMA),
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts, a digest of the fixed regex matches, and all spans."""
    regex_matches = F.filter("secrets", lambda secret: secret.kind != INFERRED)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans_of_kind(col("secrets"), kind) for kind, _, _ in PATTERNS),
        sha2(format_spans(regex_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans_of_kind(col("secrets"), INFERRED),
    )


def _scan_texts(texts: pa.Array, formats: Formats) -> Columns:
    strings = texts.to_pylist()

    def iter_matches(pattern: str) -> Iterator[tuple[int, Iterator[re.Match]]]:
        """Yield matches by row, prefiltering with Arrow, which is fast but reports no offsets."""
        finditer = re.compile(pattern, re.ASCII).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            yield row, finditer(strings[row])

    findings: list[list[SecretSpan]] = [[] for _ in strings]
    for kind, pattern, min_chars in PATTERNS:
        for row, row_matches in iter_matches(pattern):
            valid_matches = (m for m in row_matches if len(m[m.lastindex]) >= min_chars)
            findings[row] += [
                SecretSpan(kind, *m.span(), m.start(m.lastindex)) for m in valid_matches
            ]
    for row, row_matches in iter_matches(CANDIDATE_PATTERN):
        covered = bytearray(len(strings[row]))
        for secret in findings[row]:
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
        for match in row_matches:
            if covered.find(0, *match.span()) >= 0 and (
                prediction := formats.recognize(match[0])
            ):
                findings[row].append(
                    SecretSpan(INFERRED, *match.span(), match.start(), *prediction)
                )
    return {
        "secrets": [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ],
        "redacted_text": [
            _redact(*pair) if pair[1] else None for pair in zip(strings, findings)
        ],
    }


def _redact(text: str, secrets: list[SecretSpan]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
