"""Detection rules for the secret scanner."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = re.sub("[0OIl]", "", _BASE62)


@dataclass(frozen=True)
class SecretRule:
    """A rule for one secret type. Every match of ``pattern`` must start with one of ``keywords``.

    Keywords are case-insensitive, and a hex digit in a keyword matches any hex digit. The secret is
    the capture group ``group``. It is reported if it has at least ``min_length`` characters and
    passes ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    group: int = 0
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def ends_in_crc32(token: str) -> bool:
    """Check that the last 6 characters are the base62-encoded CRC-32 of the preceding 30."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[-36:-6].encode())


def is_base58check(key: str) -> bool:
    """Check that the decoded key ends with the first 4 bytes of its payload's double SHA-256."""
    value = _decode_base_n(key, _BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Generic rules: assignments to credential-like names, access key IDs and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", min_length=24),
)

# Rules for published credential formats. The first three include a checksum.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_[A-Za-z0-9]{36}",
        is_valid=ends_in_crc32,
    ),
    SecretRule("npm", ("npm_",), "npm_[A-Za-z0-9]{36}", is_valid=ends_in_crc32),
    SecretRule("wallet", ("xprv",), f"xprv[{_BASE58}]{{107}}", is_valid=is_base58check),
    SecretRule("slack", ("xoxb-", "xoxp-"), r"\bxox[bp]-[0-9]{8,}-[A-Za-z0-9-]{16,}"),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", ("AIza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"(?s)-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:(?!-----).)*+-----END \1-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES
