"""Detect and redact credentials using regex patterns and token efficiency.

Three patterns match common credential formats. Other secrets are detected by how poorly they tokenize: with a
natural-language vocabulary, prose averages about four characters per token and a random key fewer than two. Random
but public strings, such as digests and UUIDs, and word-based identifiers are excluded before that test.
"""

import base64
import re
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pacemark.llm.workers import map_texts, read_vocabulary

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""

# Maps each kind to its pattern (group 1 captures the secret) and the minimum secret length.
_PATTERNS = {
    "assign": (
        re.compile(
            _ASSIGNMENT_PATTERN + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]{14,})"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}

# Allowlist of strings that look random but are not secrets.
_PUBLIC_ID_PATTERN = re.compile(r"""(?ix)
      [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}  # MD5 and the SHAs
    | (md5|sha1|sha224|sha256|sha384|sha512)-.+                                                 # integrity values
    | [0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}                                                 # UUIDs
    | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})                                                         # ULIDs
    | [0-9TZ/_+-]+                                                                              # numbers and times
    """)
_DIGEST_LABEL_PATTERN = re.compile(
    r"""(?i)(md5|sha-?\d+|checksum|digest|etag|commit)["']?\x20?[:=\x20]\x20?["']?\Z"""
)
_MAX_LABEL_CHARS = 16
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])")
_IDENTIFIER_PART_PATTERN = re.compile(r"(?:[A-Z]?[a-z]*|[A-Z]*)[0-9]*")
_SEPARATOR_PATTERN = re.compile(r"[/_+=-]")

# Pre-tokenization pattern used by GPT-2-style BPE tokenizers.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WINDOW_CHARS = 512

_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Scanner:
    """Detects secrets, flagging key-like strings of ``min_length`` or more with at most ``max_chars_per_token``.

    An assignment's span covers only its value, or the full match including the name if ``with_names`` is set.
    """

    ranks: str = field(repr=False)
    min_length: int = 20
    max_chars_per_token: float = 1.9
    with_names: bool = False

    @classmethod
    def load(cls, file: str, **options) -> "Scanner":
        """Load a ``.tiktoken`` ranks file. Its contents are serialized with tasks, so executors don't need the file."""
        return cls(read_vocabulary(file), **options)

    @property
    def _run(self) -> str:
        return rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def scan_all(self, texts: pa.Array) -> list[list[Secret]]:
        """Run ``scan`` on each text, using a single-pass regex prefilter to skip texts that cannot match."""
        prefilter = "|".join(
            [self._run, *(pattern.pattern for pattern, _ in _PATTERNS.values())]
        )
        secrets_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            secrets_by_row[row] = self.scan(texts[row].as_py())
        return secrets_by_row

    def scan(self, text: str) -> list[Secret]:
        """Return the secrets in a text, sorted by start, then ``SECRET_KINDS`` order. Different kinds may overlap."""
        secrets = [
            Secret(kind, *match.span(0 if self.with_names else 1))
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for secret in secrets:
            covered[secret.start : secret.end] = True
        for candidate in re.finditer(self._run, text):
            start, end = candidate.span()
            digest_label = _DIGEST_LABEL_PATTERN.search(
                text, max(start - _MAX_LABEL_CHARS, 0), start
            )
            if not (
                digest_label or _is_identifier(candidate[0]) or covered[start:end].all()
            ) and self._is_random(candidate[0]):
                secrets.append(Secret("random", start, end))
        return sorted(
            secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
        )

    def _is_random(self, candidate: str) -> bool:
        encode = _build_encoding(self.ranks).encode_ordinary
        num_tokens = sum(
            len(encode(candidate[start : start + _WINDOW_CHARS]))
            for start in range(0, len(candidate), _WINDOW_CHARS)
        )
        return len(candidate) <= self.max_chars_per_token * num_tokens


def find_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, as structs of ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. ``scanner.with_names`` controls where an assignment starts. Texts are not truncated, and
    null or empty texts have no secrets. Duplicate rows and null ids are preserved. Empty input produces no rows.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan_all(texts), _SECRETS_TYPE)

    secrets = map_texts(
        docs, scan, "array<struct<kind: string, start: bigint, end: bigint>>", 8 << 20
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, scanner: Scanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each ``find_secrets`` span with ``placeholder``, merging overlaps. Other data and nulls are unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        secrets_by_row = enumerate(scanner.scan_all(texts))
        redacted = [
            _redact_text(texts[row].as_py(), secrets, placeholder) if secrets else None
            for row, secrets in secrets_by_row
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(map_texts(docs, redact, "string", 8 << 20), "text")
    )


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            parts += [text[position : secret.start], placeholder]
        position = max(position, secret.end)
    return "".join(parts) + text[position:]


def _is_identifier(candidate: str) -> bool:
    """Return whether ``candidate`` is a public id, a name or path of words, numbers and public ids, or camel case."""
    parts = [
        part
        for segment in candidate.split("/")
        if not _PUBLIC_ID_PATTERN.fullmatch(segment)
        for part in _SEPARATOR_PATTERN.split(segment)
    ]
    if _PUBLIC_ID_PATTERN.fullmatch(candidate) or all(
        _IDENTIFIER_PART_PATTERN.fullmatch(part) or _PUBLIC_ID_PATTERN.fullmatch(part)
        for part in parts
    ):
        return True
    return (
        not candidate.isupper()
        and not candidate.islower()
        and sum(map(len, _WORD_PATTERN.findall(candidate))) >= 0.9 * len(candidate)
    )


@lru_cache(maxsize=1)
def _build_encoding(ranks: str) -> tiktoken.Encoding:
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "secret_scan",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )
