"""Detect credentials in text using regex rules and a tokenizer's compression ratio.

A vocabulary trained on text has long tokens for words and names but not for random strings, so a
low characters-per-token ratio indicates a key of unknown format. Digests and identifiers look just
as random, so known formats are masked first. No shuffle is required.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadloom.llm.corpus import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Strings are tokenized in chunks of this many characters, and tokens are summed over all chunks.
CHUNK_SIZE = 1024
RANDOM = "random"


class Rule(NamedTuple):
    """A detection rule: the group in ``pattern`` must capture ``min_length`` characters or more."""

    kind: str
    pattern: str
    min_length: int


_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
RULES = (
    Rule("assign", _ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", 6),
    Rule("access", "(AKIA[A-Z0-9]{16,})", 20),
    Rule("hex", "([0-9a-f]{24,})", 24),
)

_HEX_DIGESTS = "|".join(
    f"[0-9A-Fa-f]{{{length}}}" for length in (32, 40, 56, 64, 96, 128)
)
# Allowlist of public formats that look random but are not secrets.
KNOWN_FORMATS = {
    "MD5, SHA-1 or SHA-2 in hex": f"(?:0x)?(?:{_HEX_DIGESTS})",
    "labelled digest": "(?i:md5|sha-?(?:1|224|256|384|512))[-:=][A-Za-z0-9+/]+=*",
    "content id": "Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "UUID": "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "ULID": "[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "embedded file": "(?<=;)base64,[A-Za-z0-9+/]+=*",
}
_KNOWN_FORMAT_REGEX = re.compile(
    f"(?<![A-Za-z0-9])(?:{'|'.join(KNOWN_FORMATS.values())})(?![A-Za-z0-9])", re.A
)
# Match a number, or a name like x86_64-linux whose short parts have up to three words or numbers.
_NAME_PART = "(?![A-Za-z0-9]{16})(?>[A-Z]?[a-z]+|[A-Z]+|[0-9]+){0,3}+"
_IDENTIFIER = re.compile(f"[0-9_/+-]+|{_NAME_PART}(?:[_/+-]{_NAME_PART})++")

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SECRETS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"chars_per_token": pa.float64()}))


class Secret(NamedTuple):
    """A zero-based, end-exclusive span of code points. Only random strings have a ratio."""

    kind: str
    start: int
    end: int
    chars_per_token: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Scan text for rule matches and random-looking strings.

    A candidate of at least ``min_length`` characters is flagged as random if its ratio is below
    ``max_chars_per_token``. The defaults suit the default vocabulary, where words score above 2 and
    random alphanumeric strings around 1.25. An assignment's span covers only its value, which is
    all that needs redacting; with ``whole_matches`` it starts at the keyword.
    """

    vocabulary: bytes
    min_length: int = 20
    max_chars_per_token: float = 1.8
    whole_matches: bool = False

    @classmethod
    def load(cls, path: str | None = None, **settings: float) -> "SecretScanner":
        """Load tiktoken ranks, by default :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_bytes(), **settings)

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        """Return the secrets in non-null texts, sorted by start offset and then by rule order."""
        findings: list[list[Secret]] = [[] for _ in range(len(texts))]
        group = 0 if self.whole_matches else 1
        for kind, pattern, min_length in RULES:
            for idx, text in _iter_matching_texts(texts, pattern):
                matches = (
                    m
                    for m in re.finditer(pattern, text, re.A)
                    if len(m[1]) >= min_length
                )
                findings[idx] += [Secret(kind, *match.span(group)) for match in matches]
        for idx, text in _iter_matching_texts(texts, self._candidate("/")):
            mask = _build_secret_mask(len(text), findings[idx])
            random_spans = self._random_strings(
                _KNOWN_FORMAT_REGEX.sub(lambda m: " " * len(m[0]), text)
            )
            findings[idx] += [
                span for span in random_spans if mask.find(0, span.start, span.end) >= 0
            ]
        return [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]

    def chars_per_token(self, string: str) -> float:
        """Return the average number of characters per token in ``string``."""
        chunks = (
            string[start : start + CHUNK_SIZE]
            for start in range(0, len(string), CHUNK_SIZE)
        )
        return len(string) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_strings(
        self, text: str, offset: int = 0, slash: str = "/"
    ) -> Iterator[Secret]:
        """Yield random-looking strings. Also test path segments, as words can hide a key."""
        for match in re.finditer(self._candidate(slash), text):
            candidate = match[0].rstrip("=")
            start = offset + match.start()
            if _IDENTIFIER.fullmatch(candidate):
                continue
            # Lowercase all-caps words, since vocabularies contain few of them.
            is_all_caps = candidate.isalpha() and candidate.isupper()
            ratio = self.chars_per_token(
                candidate.lower() if is_all_caps else candidate
            )
            if ratio < self.max_chars_per_token:
                yield Secret(RANDOM, start, offset + match.end(), ratio)
            elif "/" in candidate:
                yield from self._random_strings(match[0], start, slash="")

    def _candidate(self, slash: str) -> str:
        return f"[A-Za-z0-9+{slash}_-]{{{self.min_length},}}={{0,2}}"

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "secret scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add ``secrets``, each with its ``kind``, ``start``, ``end`` and ``chars_per_token``.

    Each rule in :data:`RULES` contributes its leftmost non-overlapping matches. A ``random`` span
    is added unless rule matches already cover it. Spans are sorted by start offset, with ties
    broken by rule order.

    Null or empty text has no secrets, and texts are never truncated. Ids are not used, duplicate
    rows are preserved, and empty input returns no rows. Other columns pass through, except that an
    existing ``secrets`` column is replaced.
    """

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), _SECRETS_TYPE)

    return documents.withColumn("secrets", scan_batch(_valid_text()))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner,
    placeholder: str = "[SECRET]",
    spans: str | None = None,
) -> DataFrame:
    """Replace each contiguous range flagged by :func:`find_secrets` with one ``placeholder``.

    Texts without secrets, including nulls, and all other columns are unchanged. ``spans`` names an
    optional output column for the secrets from the same scan, with offsets into the original text.
    """

    def redact_text(text: str, secrets: list[Secret]) -> str:
        runs = re.finditer(b"\x01+", _build_secret_mask(len(text), secrets))
        starts, ends = zip(*[run.span() for run in runs])
        return placeholder.join(
            text[end:start] for end, start in zip([0, *ends], [*starts, None])
        )

    @F.arrow_udf(
        from_arrow_type(pa.struct({"text": pa.string(), "secrets": _SECRETS_TYPE}))
    )
    def redact_batch(texts: pa.Array) -> pa.Array:
        findings = scanner.scan(texts)
        pairs = zip(texts, findings)
        redacted = [
            redact_text(text.as_py(), secrets) if secrets else None
            for text, secrets in pairs
        ]
        fields = [pa.array(redacted, pa.string()), pa.array(findings, _SECRETS_TYPE)]
        return pa.StructArray.from_arrays(fields, ["text", "secrets"])

    result = redact_batch(_valid_text())
    span_cols = {spans: result["secrets"]} if spans else {}
    return documents.withColumns(
        {"text": F.coalesce(result["text"], "text"), **span_cols}
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield matching ``(index, text)`` pairs, filtering in Arrow to limit conversion to Python."""
    for idx in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield idx, texts[idx].as_py()


def _build_secret_mask(length: int, secrets: list[Secret]) -> bytearray:
    """Return a mask with one byte per character, set to 1 inside a secret."""
    mask = bytearray(length)
    for secret in secrets:
        mask[secret.start : secret.end] = b"\x01" * (secret.end - secret.start)
    return mask
