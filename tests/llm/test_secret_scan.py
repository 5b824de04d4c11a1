"""Secret scanner tests. All credentials in this file are fake and grant no access."""

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headroom.llm.secret_rules import BASE_RULES, RULES
from headroom.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, values

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_TEXT_FRAGMENTS = [
    *"=: \"'é😀\nxF",
    *"token PassWord passwd ſecret secret api_key APIKEY toKen AKIA akia".split(),
    *("ABCDEFGH", "0123456789ab", "abcde"),
]


def plain_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    """Return reference spans for the base rules by running each regex over the full text."""
    rules = [
        ("assign", _ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


def make_crc32_token(prefix: str) -> str:
    body = "MadeUpForTests" + "x" * 16
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(
        int.from_bytes(payload + checksum), re.sub("[0OIl]", "", BASE62), 111
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), min_size=5, max_size=60).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner(BASE_RULES).spans(text) == plain_spans(text)
    assert SecretScanner(BASE_RULES).spans(text, True) == plain_spans(
        text, whole_matches=True
    )


def test_match_below_min_length_still_consumes_input():
    assert SecretScanner(RULES).spans("token:token:longenough") == []


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", make_crc32_token("ghp_")),
        ("npm", make_crc32_token("npm_")),
        ("wallet", make_wallet_key()),
    ],
)
def test_ignores_tokens_with_invalid_checksum(kind, secret):
    scanner = SecretScanner(RULES)
    assert scanner.spans(f"😀 {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scanner.spans(f"😀 {secret[:20]}y{secret[21:]}.") == []


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("slack", "xoxb-" + "0" * 10 + "-" + "x" * 20),
        ("stripe", "sk_live_" + "x" * 24),
        ("google", "AIza" + "x" * 35),
        (
            "private_key",
            "-----BEGIN {0}-----\nxx\n-----END {0}-----".format("TEST PRIVATE KEY"),
        ),
    ],
)
def test_detects_formats_without_checksum(kind, secret):
    assert SecretScanner(RULES).spans(f"a {secret} b") == [(kind, 2, 2 + len(secret))]


def test_finds_and_redacts_secrets_in_full_documents(documents):
    padding, digits = "é " * 500_000, "0a" * 100_000
    texts = [*EDGE_CASE_TEXTS, f'{padding}token = "{digits}" and passwd:madeup']
    docs_df = documents((1, text) for text in texts)
    *edge_case_spans, secret_spans = values(docs_df, find_secrets("text"))
    assert edge_case_spans == [[]] * len(
        EDGE_CASE_TEXTS
    ) and secret_spans == plain_spans(texts[-1])
    redacted = f'{padding}token = "[REDACTED]" and passwd:[REDACTED]'
    assert values(docs_df, redact_secrets("text")) == [*EDGE_CASE_TEXTS, redacted]
    assert plain_spans(redacted) == values(documents([]), find_secrets("text")) == []
