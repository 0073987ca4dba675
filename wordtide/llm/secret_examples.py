"""Synthetic training lines for the secret tagger. All values are random; none is a real secret.

Labelled secrets cannot be collected safely, and a single corpus covers few formats. Instead, random
values in common formats are injected into real text, along with hard negatives: similar-looking
code, markup and prose.
"""

from __future__ import annotations

import calendar
import random
import string

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_SYMBOLS = "!@#$%^&*_-+~?"
_LEET_SUBSTITUTIONS = {"a": "@4", "e": "3", "i": "1!", "o": "0", "s": "$5", "t": "7"}

# API key prefixes of widely used services.
_PREFIXES = (
    "ghp_ gho_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza npm_ hf_ pypi-".split()
)
_PASSWORD_NAMES = "password password passwd pwd pass passphrase secret".split()
_KEY_NAMES = (
    """secret token api_key apikey access_key secret_key private_key client_secret
    auth_token credential credentials signing_key session_key""".split()
)
_NON_SECRET_NAMES = (
    """name user host port path version id url email date timeout mode title region size
    license author file type order_id max_tokens key_length password_hint key token encoding format
    pattern label model""".split()
)
_DIGEST_NAMES = "commit checksum sha256 etag hash request_id".split()
_SCOPES = ["", "", "", "db_", "app_", "smtp_", "admin_", "service_"]
_NOUNS = """data main report value index client table server update image north garden window
    builder request handler factory manager default example message internal winter orange silver
    bridge rocket pepper castle river config stream buffer thread context length schema""".split()
_WORDS = _NOUNS + "get set is to of in the and for with http xml utf str html".split()

_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '{name} = "{value}"',
    '{name}="{value}"',
    "{name} = '{value}';",
    '"{name}": "{value}",',
    "'{name}' => '{value}',",
    "{word}({name}='{value}')",
    '{word}["{name}"] = "{value}"',
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "the {name} is {value}",
    "my {name} is {value}.",
    "{word}=1;{name}={value};",
)
_QUOTED_ASSIGNMENT_TEMPLATES = [
    template
    for template in _ASSIGNMENT_TEMPLATES
    if '"{value}"' in template or "'{value}'" in template
]
_KEY_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "https://{word}.example.com/v1?{name}={value}&page=2",
    'connect("{value}")',
    "{value}",
    "{value}.",
)
_LOGIN_TEMPLATES = (
    "postgres://{word}:{value}@db.example.com:5432/{word}",
    '{word}_url = "amqp://{word}:{value}@{word}"',
)
_BENIGN_TEMPLATES = (
    "{value}",
    "{value},",
    "({value})",
    '"{value}"',
    "'{value}',",
    "see {value}.",
    "# {word} {value} {word}",
    "{word}... {value}?!",
    "if {name} == {value}:",
    '{word}({name}=["{value}"], {word}={{"{word}": -1}})',
    "{name}: Optional[{value}] = None",
    '<{word} {name}="{value}"/>',
    "return {word}.{name}(r'{value}', {word})",
)
_SECRET_MENTION_TEMPLATES = (
    "the {name} is {word}",
    "a {name} {word} {word}",
    "forgot your {name}? {word}",
    "the bearer of the {word}",
    "{name}: {title} {word} {word}.",
    "{word} {name}. {title}{number} {word}",
    "if {name} != {code}:",
    "def {word}({name}, {code}):",
    "{name} = {code}",
    "{name}={code},",
    '{name} = {code}("{upper}")',
    "{name} = {code}['{upper}']",
    "{name}: str = None",
)
_PLACEHOLDERS = (
    *(
        "${{{upper}}}",
        "${upper}",
        "%{upper}%",
        "{{{{{word}}}}}",
        "<{word}-{word}>",
        "%({word})s",
    ),
    *(
        "{{{word}}}",
        "********",
        "xxxxxxxx",
        "...",
        "",
        "%s",
        "null",
        "true",
        "/run/{word}/{word}",
    ),
)


def generate_line(rng: random.Random) -> tuple[str, str, str]:
    """Generate a line as (prefix, secret, suffix). Most lines are benign, with an empty secret."""
    category_roll = rng.random()
    is_password = rng.random() < 0.5
    name = rng.choice(_SCOPES) + rng.choice(
        _PASSWORD_NAMES if is_password else _KEY_NAMES
    )
    fields = {
        "name": _apply_random_case_style(rng, name),
        "upper": name.upper(),
        "word": rng.choice(_WORDS),
        "title": rng.choice(_WORDS).title(),
        "number": rng.randint(1, 2030),
        "code": _generate_expression(rng),
    }
    if is_password and rng.random() < 0.12:
        template = rng.choice(
            [
                *_QUOTED_ASSIGNMENT_TEMPLATES,
                'the {name} is "{value}"',
                "--{name} '{value}'",
            ]
        )
        prefix, suffix = (part.format(**fields) for part in template.split("{value}"))
        if category_roll < 0.6:
            return prefix, _generate_passphrase(rng), suffix
        fields["value"] = _generate_message(rng)
    elif category_roll < 0.45:
        template = rng.choice(rng.choice([_ASSIGNMENT_TEMPLATES, _BENIGN_TEMPLATES]))
        fields |= {
            "name": _apply_random_case_style(rng, rng.choice(_NON_SECRET_NAMES)),
            "value": _generate_benign_value(rng),
        }
    elif category_roll < 0.47:
        template, fields["name"] = rng.choice(
            _ASSIGNMENT_TEMPLATES
        ), _apply_random_case_style(rng, rng.choice(_DIGEST_NAMES))
        fields["value"] = _random_string(
            rng, rng.choice([_HEX, _HEX.upper(), _ALPHANUMERIC]), 7, 64
        )
    elif category_roll < 0.65:
        template = rng.choice(
            rng.choice([_ASSIGNMENT_TEMPLATES, _SECRET_MENTION_TEMPLATES])
        )
        fields["value"] = rng.choice(_PLACEHOLDERS).format(**fields)
    else:
        template, secret = _generate_secret_line(rng, is_password)
        prefix, suffix = (part.format(**fields) for part in template.split("{value}"))
        return prefix, secret, suffix
    return template.format(**fields), "", ""


def generate_filler(rng: random.Random) -> str:
    """Generate a few filler words to separate two lines in prose."""
    return f" {' '.join(rng.choices(_WORDS, k=rng.randint(1, 6)))} "


def _generate_secret_line(rng: random.Random, is_password: bool) -> tuple[str, str]:
    template = rng.choice(_ASSIGNMENT_TEMPLATES)
    is_quoted = template in _QUOTED_ASSIGNMENT_TEMPLATES
    if is_quoted and rng.random() < 0.15:
        alphabet = _ALPHANUMERIC + _SYMBOLS + "()[]<>=:;,./|"
        return template, _random_string(
            rng, alphabet, *((8, 24) if is_password else (20, 50))
        )
    if not is_password or rng.random() < 0.1:
        return rng.choice([template, rng.choice(_KEY_TEMPLATES)]), _generate_key(rng)
    if rng.random() < 0.1:
        return rng.choice(_LOGIN_TEMPLATES), _generate_password(rng).replace("@", "")
    if is_quoted and rng.random() < 0.15:
        return template, "".join(rng.sample(_NOUNS, 2))
    return template, _generate_password(rng)


def _generate_key(rng: random.Random) -> str:
    url_safe = _ALPHANUMERIC + "-_"
    generators = (
        lambda: rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: rng.choice(_PREFIXES) + _random_string(rng, url_safe, 24, 48),
        lambda: _random_string(rng, _ALPHANUMERIC, 20, 64),
        lambda: _random_string(rng, _ALPHANUMERIC + "+/", 32, 64)
        + "=" * rng.randint(0, 2),
        lambda: _random_string(
            rng, rng.choice([_HEX.upper(), _ALPHANUMERIC.lower()]), 32, 64
        ),
        lambda: ".".join(
            prefix + _random_string(rng, url_safe, 20, 50)
            for prefix in ("eyJ", "eyJ", "")
        ),
    )
    return rng.choice(generators)()


def _generate_password(rng: random.Random) -> str:
    """Generate a password with at least one digit or symbol, as password policies require."""
    word = rng.choice([str.title, str.lower])(rng.choice(_NOUNS))
    digits = _random_string(rng, string.digits, 1, 4)
    symbols = _random_string(rng, _SYMBOLS, 0, 2)
    leet_word = "".join(
        rng.choice(_LEET_SUBSTITUTIONS.get(letter, "") + letter) for letter in word
    )
    suffix = rng.choice(
        ["", "", _random_string(rng, _ALPHANUMERIC + 2 * _SYMBOLS, 1, 6)]
    )
    candidates = (
        _random_string(rng, _ALPHANUMERIC, 4, 9)
        + digits
        + _random_string(rng, _ALPHANUMERIC, 3, 8),
        rng.choice(_ALPHANUMERIC)
        + _random_string(rng, _ALPHANUMERIC + _SYMBOLS, 6, 16)
        + digits
        + suffix,
        word + symbols + digits + suffix,
        word + rng.choice(["", rng.choice(_WORDS).title()]) + digits + symbols + suffix,
        leet_word + symbols + digits,
    )
    return rng.choice(candidates).rstrip("?")


def _generate_passphrase(rng: random.Random) -> str:
    """Generate a multi-word passphrase, lowercase unless it contains a number."""
    words = _generate_words(rng, 2, 7)
    if rng.random() < 0.3:
        words = [rng.choice([word, word.title()]) for word in words]
        words[rng.randrange(len(words))] += rng.choice(["", " "]) + str(
            rng.randint(1, 2030)
        )
    return " ".join(words) + rng.choice(["", "", "", rng.choice(_SYMBOLS)])


def _generate_message(rng: random.Random) -> str:
    """Generate a label or sentence like those in translation files under keys like `password`."""
    return " ".join(_generate_words(rng, 2, 9)).capitalize() + rng.choice(
        ["", "", ".", "?", "!"]
    )


def _generate_words(rng: random.Random, min_words: int, max_words: int) -> list[str]:
    """Mix vocabulary words with random ones so the tagger cannot overfit to the word list."""
    generators = (
        lambda: rng.choice(_WORDS),
        lambda: _random_string(rng, "etaoinshrdlucmfwgpb", 1, 9),
    )
    return [rng.choice(generators)() for _ in range(rng.randint(min_words, max_words))]


def _generate_benign_value(rng: random.Random) -> str:
    words = rng.choices(_WORDS, k=rng.randint(2, 5))
    randint = rng.randint
    cased = [rng.choice([word, word, word.title(), word[:3].upper()]) for word in words]
    numbered = [word + rng.choice(["", "", str(randint(1, 64))]) for word in cased]
    year = randint(1990, 2030)
    month = calendar.Month(randint(1, 12)).name[:3].title()
    alphabets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "abcdef",
        "+/",
        "_-",
    )
    generators = (
        lambda: cased[0],
        lambda: " ".join(_generate_words(rng, 2, 6)),
        lambda: cased[0]
        + rng.choice(["", "-", "_"])
        + str(rng.choice([randint(1, 99), year])),
        lambda: _apply_random_case_style(rng, "_".join(words))
        + rng.choice(["", "2", "64"]),
        lambda: rng.choice(["", "_", "-", ".", "/"]).join(numbered),
        lambda: rng.choice(["_", "__", "--", "/", "./"])
        + rng.choice("_-/").join(numbered),
        lambda: _generate_expression(rng)
        + rng.choice(["()", "[0]", "*2+1", "%8", "&0x7F", "**-1"]),
        lambda: _random_string(rng, string.digits, 1, 40),
        lambda: f"{rng.random() * 10 ** randint(-30, 30)}",
        lambda: "0x" + _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 2, 16),
        lambda: "".join(
            f"\\x{_random_string(rng, _HEX, 2, 2)}" for _ in range(randint(1, 8))
        ),
        lambda: "-".join(
            _random_string(rng, _HEX, size, size) for size in (8, 4, 4, 4, 12)
        ),
        lambda: ":".join(_random_string(rng, _HEX, 0, 4) for _ in range(randint(3, 8))),
        lambda: rng.choice("-. ").join(
            _random_string(rng, string.digits, 2, 4) for _ in words
        ),
        lambda: f"+{randint(1, 99)} ({randint(100, 999)}) {randint(100, 999)}-{randint(1000, 9999)}",
        lambda: f"{year}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(10, 23)}:30:00Z",
        lambda: rng.choice("-/ ").join([str(randint(1, 28)), month, str(year)]),
        lambda: f"{words[0]}-v{randint(0, 9)}.{randint(0, 30)}.{randint(0, 9)}-rc{randint(1, 4)}",
        lambda: f"{words[0]}.{words[1]}{randint(1, 9999)}@{numbered[-1].lower()}.example",
        lambda: f"https://www.{words[0]}.example/{year}/{rng.choice('-/').join(numbered)}.html",
        lambda: f"http://{words[0]}:{randint(80, 9999)}/{words[1]}?{words[-1]}={numbered[0]}#top",
        lambda: f"/{'/'.join(words)}_{randint(1, 999)}.txt",
        lambda: f"#{_random_string(rng, _HEX, 6, 8)}",
        lambda: f"{_random_string(rng, string.ascii_uppercase, 2, 4)}-{randint(1, 99999)}",
        lambda: "".join(rng.sample(alphabets, randint(1, 4))),
        lambda: _random_string(rng, string.punctuation, 1, 2) * randint(1, 12),
        lambda: rng.choice("==-+*#_") * randint(2, 30),
        lambda: _random_string(rng, string.punctuation + "sdwAZ09", 2, 16),
        lambda: "".join(chr(randint(0x4E00, 0x9FA0)) for _ in range(randint(2, 40)))
        + str(year),
    )
    return rng.choice(generators)()


def _generate_expression(rng: random.Random) -> str:
    """Generate an identifier or attribute access, such as `self.client_data`."""
    name = _apply_random_case_style(
        rng, "_".join(rng.choices(_WORDS, k=rng.randint(1, 3)))
    ).replace("-", "")
    return rng.choice(["", "", "self.", f"{rng.choice(_WORDS)}.", "base64."]) + name


def _apply_random_case_style(rng: random.Random, name: str) -> str:
    first, *rest = name.split("_")
    camel = first + "".join(map(str.title, rest))
    return rng.choice([name, name, name.upper(), camel, name.title().replace("_", "-")])


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
