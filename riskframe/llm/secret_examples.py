"""Synthetic secret detection examples for unlabelled corpora. All generated credentials are random and invalid."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

from riskframe.llm.char_cnn import Candidate

# Publicly documented token prefixes of common services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "AKIA",
    "ASIA",
    "hf_",
    "npm_",
    "eyJ",
)
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "db_pass",
    "passphrase",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "key",
    "auth",
    "credentials",
)
NON_SECRET_NAMES = (
    "id",
    "request_id",
    "uuid",
    "commit",
    "checksum",
    "sha256",
    "md5",
    "etag",
    "integrity",
    "version",
    "name",
    "user",
    "host",
    "url",
    "path",
    "file",
    "title",
    "color",
    "date",
    "license",
    "image",
    "order",
)
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "--{}={}",
    "?{}={}&",
)
SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "mysql://admin:{}@db",
    "https://bot:{}@git",
)
# PEM block type labels.
SECRET_PEM_LABELS = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
)
NON_SECRET_PEM_LABELS = ("PUBLIC KEY", "RSA PUBLIC KEY", "CERTIFICATE", "PGP SIGNATURE")
PLACEHOLDERS = (
    "<your-key-here>",
    "YOUR_API_KEY",
    "${API_TOKEN}",
    "$DB_PASSWORD",
    "xxxxxxxxxxxxxxxx",
    "********",
    "{{secret}}",
    "os.environ[",
    "process.env.TOKEN",
    "getPassword()",
    "required",
    "undefined",
)
WORDS = (
    "account",
    "build",
    "cache",
    "client",
    "config",
    "data",
    "default",
    "example",
    "factory",
    "handler",
    "images",
    "index",
    "mail",
    "manager",
    "release",
    "report",
    "request",
    "server",
    "service",
    "static",
    "update",
    "user",
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_BASE32 = string.ascii_uppercase + "234567"
_HEX = string.digits + "abcdef"


def generate_labelled_findings(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[tuple[Candidate, bool]]:
    """Yield synthetic secrets and hard negatives with equal probability, using ``passages`` as context."""
    rng = random.Random(seed)
    for _ in range(count):
        words = (
            rng.choice(passages).split(" ")
            if passages and rng.random() < 0.7
            else rng.choices(WORDS, k=8)
        )
        is_secret = rng.random() < 0.5
        template, value = (
            _random_secret(rng)
            if is_secret
            else _random_hard_negative(rng, [*filter(str.isalpha, words), *WORDS])
        )
        (prefix, suffix), split_idx, sep = (
            template.split("{}"),
            rng.randint(0, len(words)),
            rng.choice("  \n"),
        )
        left = " ".join(words[:split_idx]) + sep + prefix
        right = suffix + sep + " ".join(words[split_idx:])
        yield Candidate(left.lstrip(), value, right.rstrip()), is_secret


def _random_secret(rng: random.Random) -> tuple[str, str]:
    if rng.random() < 0.06:
        return _random_pem_block(rng, SECRET_PEM_LABELS)
    token = _random_text(
        rng, rng.choice((_ALPHANUMERIC, _BASE64, _ALPHANUMERIC + "-_", _BASE32)), 16, 44
    )
    if rng.random() < 0.3:
        return (
            rng.choice(("{}", _random_assignment(rng, SECRET_NAMES))),
            rng.choice(TOKEN_PREFIXES) + token,
        )
    weak_password = rng.choice(WORDS).capitalize() + _random_text(
        rng, string.digits + "!#$", 2, 5
    )
    random_password = _random_text(rng, _ALPHANUMERIC + "!#$%*", 8, 16)
    value = rng.choice(
        (token, _random_text(rng, _HEX, 20, 40), random_password, weak_password)
    )
    return (
        rng.choice(SECRET_TEMPLATES)
        if rng.random() < 0.2
        else _random_assignment(rng, SECRET_NAMES)
    ), value


def _random_hard_negative(rng: random.Random, words: Sequence[str]) -> tuple[str, str]:
    if rng.random() < 0.06:
        return _random_pem_block(rng, NON_SECRET_PEM_LABELS)
    if rng.random() < 0.15:
        return _random_assignment(rng, SECRET_NAMES), rng.choice(PLACEHOLDERS)
    word1, word2, word3 = rng.choices(words, k=3)
    number = rng.randrange(10 ** rng.randint(1, 6))
    template, value = rng.choice(
        (
            (
                "{}",
                "-".join(
                    _random_text(rng, _HEX, size, size) for size in (8, 4, 4, 4, 12)
                ),
            ),
            ("commit {}", _random_text(rng, _HEX, 12, 40)),
            ("data:image/png;base64,{}", _random_text(rng, _BASE64, 20, 64)),
            ("{}(", f"{word1}{word2.capitalize()}{word3.capitalize()}"),
            ("{}", f"{word1}_{word2}_{number}".upper()),
            ("{}", "-".join(word.capitalize() for word in (word1, word2, word3))),
            ("{}", f"{word1}-{number}.{rng.randrange(20)}.tar.gz"),
            ("{}@" + word3, f"{word1}{word2}.{number}"),
            (word1 + "@{}", f"{word2}{rng.randrange(10)}.{word3}.com"),
            ("https:{}", f"//www.{word1}.org/{word2}/{number}"),
            ("{}", f"/{word1}/{word2}/{word3}{number}.txt"),
            (
                "{}",
                f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
            ),
            ("{}", _random_text(rng, string.digits, 6, 20)),
            (
                word1 + ": {}",
                rng.choice(
                    (
                        word2,
                        word2.capitalize(),
                        f"{word2.capitalize()}-{rng.randrange(5)}.0",
                    )
                ),
            ),
        )
    )
    return (
        _random_assignment(rng, NON_SECRET_NAMES) if rng.random() < 0.4 else template
    ), value


def _random_pem_block(rng: random.Random, labels: Sequence[str]) -> tuple[str, str]:
    label = rng.choice(labels)
    lines = [_random_text(rng, _BASE64, 16, 32) for _ in range(2)]
    return f"-----BEGIN {label}-----\n{{}}\n-----END {label}-----", "\n".join(lines)


def _random_assignment(rng: random.Random, names: Sequence[str]) -> str:
    convert_case = rng.choice((str.lower, str.lower, str.upper, str.capitalize))
    return rng.choice(ASSIGNMENT_TEMPLATES).format(
        convert_case(rng.choice(names)), "{}"
    )


def _random_text(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
