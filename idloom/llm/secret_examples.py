"""Synthetic labelled findings for bootstrapping the secret classifier.

Rules can label only a few kinds of secret in a corpus. These examples add randomly generated
credentials in common formats, along with hard negatives: non-secret strings that resemble them.
"""

import string
from datetime import datetime, timedelta
from random import Random
from uuid import UUID

from idloom.llm.secret_network import Finding

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    "0123456789ABCDEF",
    "0123456789abcdef",
)
# Prefixes of common access token formats.
_TOKEN_PREFIXES = (
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "ASIA",
    "hf_",
    "npm_",
    "eyJ",
)
_SECRET_NAMES = "pwd pass db_password passphrase auth private_key access_key secret_key credentials".split()
_NON_SECRET_NAMES = (
    "name path file version date user title mode host id see note url".split()
)
_CONSONANTS = [*"bcdfghklmnprstvwz", "th", "st", "sch", "nd", "ng", ""]
_VOWELS = [*"aeiou", "ou", "ie", "ea", "io"]


def generate_synthetic_findings(
    n_per_class: int, seed: int = 0
) -> list[tuple[Finding, bool]]:
    """Generate `n_per_class` secrets and `n_per_class` non-secrets as (finding, is_secret) pairs."""
    rng, findings = Random(seed), []
    for _ in range(n_per_class):
        if rng.random() < 0.25:
            secret = _embed_in_assignment(rng, _SECRET_NAMES, _random_password(rng))
        else:
            secret = _embed_in_prose(rng, _SECRET_NAMES, _random_token(rng))
        findings += [
            (secret, True),
            (_embed_in_prose(rng, _NON_SECRET_NAMES, _random_non_secret(rng)), False),
        ]
    return findings


def generate_pseudowords(rng: Random, count: int, syllables: int = 3) -> list[str]:
    """Generate `count` pronounceable words with at most `syllables` syllables each."""
    lengths = (rng.randint(1 + syllables // 2, syllables) for _ in range(count))
    return [
        "".join(rng.choice(_CONSONANTS) + rng.choice(_VOWELS) for _ in range(n))
        for n in lengths
    ]


def _random_token(rng: Random) -> str:
    alphabet = rng.choice(_ALPHABETS)
    parts = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for _ in range(rng.choice([1, 1, 1, 2, 3]))
    ]
    prefix = rng.choice(_TOKEN_PREFIXES) if rng.random() < 0.4 else ""
    return (
        prefix
        + rng.choice(["", ".", "-"]).join(parts)
        + ("=" * rng.randrange(3) if "/" in alphabet else "")
    )


def _random_password(rng: Random) -> str:
    random_chars = "".join(rng.choices(_ALPHANUMERIC + "!#$%&*?", k=rng.randint(8, 20)))
    memorable = f"{generate_pseudowords(rng, 1)[0].title()}{rng.randrange(10, 9999)}{rng.choice('!#$?_')}"
    return rng.choice([random_chars, memorable])


def _random_non_secret(rng: Random) -> str:
    words, [long_word] = generate_pseudowords(
        rng, rng.randint(3, 5)
    ), generate_pseudowords(rng, 1, syllables=10)
    timestamp = datetime(2000, 1, 1) + timedelta(seconds=rng.randrange(10**9))
    return rng.choice(
        [
            long_word,
            long_word.title(),
            long_word.upper(),
            rng.choice("_-.").join(words),
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            f"{rng.choice([long_word, long_word.upper()])}.{rng.randrange(100):02d}",
            f"/{'/'.join(words)}.{rng.choice(['py', 'txt', 'html'])}",
            f"//{words[0]}{rng.randrange(10)}.example.org/{words[1]}/{rng.randrange(9999)}",
            rng.choice([str.lower, str.upper])(
                f"{words[0]}{rng.randrange(10)}.example.com"
            ),
            f"{words[0]}-{rng.randrange(20)}.{rng.randrange(20)}.{rng.randrange(20)}.tar.gz",
            str(rng.randrange(10**15, 10 ** rng.randint(16, 22))),
            timestamp.isoformat(),
            str(UUID(int=rng.getrandbits(128), version=4)),
            rng.choice("xX0_") * rng.randint(16, 40),
        ]
    )


def _embed_in_prose(rng: Random, names: list[str], value: str) -> Finding:
    if rng.random() < 0.4:
        return _embed_in_assignment(rng, names, value)
    return Finding(
        _random_prose(rng) + rng.choice("    \n@("),
        value,
        rng.choice("   \n@.,!)") + _random_prose(rng),
    )


def _embed_in_assignment(rng: Random, names: list[str], value: str) -> Finding:
    name = rng.choice([str.lower, str.upper, str.title])(rng.choice(names))
    quote = rng.choice(["", '"', "'"])
    before = f"{_random_prose(rng)} {name}{rng.choice(['=', ' = ', ': '])}{quote}"
    return Finding(before, value, quote + rng.choice(" \n") + _random_prose(rng))


def _random_prose(rng: Random) -> str:
    text = rng.choice([" ", " ", ", ", ". "]).join(
        generate_pseudowords(rng, rng.choice([0, 2, 5, 5]))
    )
    return text.upper() if rng.random() < 0.1 else text
