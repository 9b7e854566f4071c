"""Synthetic labelled data for bootstrapping the scanners until reviewed findings are available.

All values are randomly generated, so none are real personal data or credentials. Each text consists of a few phrases
surrounded by filler, and each phrase contains either a sensitive value or a harmless lookalike (a hard negative).
"""

import base64
import re
import string
import uuid
from collections.abc import Callable, Sequence
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swipelake.llm.sensitive.personal import iban_remainder, passes_luhn

type Draw = Callable[[Random], str]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# The character set for each placeholder in a layout. All other characters are literals.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": _HEX,
}

_COMMON_WORDS = (
    "the of and to in is for with on at by from this that we you please see new user data page service value "
    "default request response manager settings account project der die und mit für le la les et pour el los que con"
).split()


class PhraseTemplate(NamedTuple):
    """A value generator with its context templates and span kind. The kind is None for negative examples."""

    kind: str | None
    value: Draw
    wordings: Sequence[str]


def generate_personal_data_examples(
    spark: SparkSession, num_texts: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of `text` and `spans` for `train_personal_data_scanner`."""
    return _generate_labelled_data(spark, _PERSONAL_PHRASES, num_texts, seed)


def generate_secret_examples(
    spark: SparkSession, num_texts: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of `text` and `spans` for `train_secret_scanner`."""
    return _generate_labelled_data(spark, _SECRET_PHRASES, num_texts, seed)


def _generate_labelled_data(
    spark: SparkSession, phrases: Sequence[PhraseTemplate], num_texts: int, seed: int
) -> DataFrame:
    random = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [_generate_labelled_text(random, phrases) for _ in range(num_texts)]
        )
    )


def _generate_labelled_text(random: Random, phrases: Sequence[PhraseTemplate]) -> dict:
    text, spans = "", []
    for phrase in random.choices(phrases, k=2):
        prefix, suffix = random.choice(phrase.wordings).split("{}")
        text += _random_filler(random) + random.choice(
            (str, str, str.capitalize, str.upper)
        )(prefix)
        value = phrase.value(random)
        if phrase.kind:
            spans.append(
                {"kind": phrase.kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + suffix + random.choice((" ", " ", "\n", ", ", "; "))
    return {"text": text + _random_filler(random), "spans": spans}


def _random_filler(random: Random) -> str:
    separator = random.choice(
        (" ", " ", " ", " ", ", ", ". ", "! ", " | ", "** ", "\n")
    )
    return "".join(
        _random_word(random, accents=True) + random.choice((" ", separator))
        for _ in range(random.randrange(10))
    )


def _random_word(random: Random, accents: bool = False) -> str:
    if random.random() < 0.4:
        return random.choice(
            [word for word in _COMMON_WORDS if accents or word.isascii()]
        )
    vowels = "aeiou" * 3 + ("äéíó" if accents else "")
    consonants = [*"bcdfghjklmnprstvwz", "ch", "nd", "nt", "sch", "st", "th"]
    return "".join(
        random.choice(consonants) + random.choice(vowels)
        for _ in range(random.randint(1, 4))
    )


def _words(
    separators: Sequence[str],
    min_words: int,
    max_words: int,
    transform: Callable[[str], str] = str,
) -> Draw:
    def generate(random: Random) -> str:
        return random.choice(separators).join(
            transform(_random_word(random))
            for _ in range(random.randint(min_words, max_words))
        )

    return generate


def _layout_generator(*layouts: str) -> Draw:
    return lambda random: "".join(
        random.choice(_PLACEHOLDERS.get(char, char)) for char in random.choice(layouts)
    )


def _string_generator(
    alphabet: str, min_len: int, max_len: int, prefixes: Sequence[str] = ("",)
) -> Draw:
    return lambda random: random.choice(prefixes) + "".join(
        random.choices(alphabet, k=random.randint(min_len, max_len))
    )


def _any_of(*generators: Draw) -> Draw:
    return lambda random: random.choice(generators)(random)


def _concat_generators(*generators: Draw) -> Draw:
    return lambda random: "".join(generator(random) for generator in generators)


def _build_context_templates(
    keywords: str, formats: Sequence[str] = (" {}", ": {}")
) -> list[str]:
    return [keyword + fmt for keyword in keywords.split(", ") for fmt in formats]


def _random_email(random: Random) -> str:
    separator_pairs = (
        ("@", "."),
        ("@", "."),
        (" @ ", "."),
        (" [at] ", " [dot] "),
        ("(at)", "."),
        (" at ", " dot "),
    )
    at, dot = random.choice(separator_pairs)
    local_part = dot.join(
        _random_word(random, accents=True) for _ in range(random.randint(1, 2))
    ) + _layout_generator("", "##", ".##")(random)
    domain_labels = [
        _random_word(random) + _layout_generator("", "#")(random)
        for _ in range(random.randint(1, 2))
    ]
    return (
        local_part
        + at
        + dot.join(
            [
                *domain_labels,
                random.choice(("com", "org", "net", "de", "fr", "es", "info")),
            ]
        )
    )


def _random_card_number(random: Random) -> str:
    payload = _layout_generator(
        "4### #### #### ###", "5### #### #### ###", "37## ###### ####"
    )(random)
    check_digit = next(
        digit
        for digit in string.digits
        if passes_luhn(payload.replace(" ", "") + digit)
    )
    return (payload + check_digit).replace(" ", random.choice((" ", "-", ".", "")))


def _random_iban(random: Random) -> str:
    base_iban = _layout_generator(
        "DE00" + "#" * 18, "ES00" + "#" * 20, "FR00" + "#" * 23, "GB00^^^^" + "#" * 14
    )(random)
    iban = f"{base_iban[:2]}{98 - iban_remainder(base_iban):02d}{base_iban[4:]}"
    return random.choice((iban, " ".join(re.findall(".{1,4}", iban))))


def _random_date(random: Random) -> str:
    date_format = random.choice(
        (
            "{0}-{1:02d}-{2:02d}",
            "{2:02d}.{1:02d}.{0}",
            "{1}/{2}/{0}",
            "{2:02d}/{1:02d}/{0}",
        )
    )
    return date_format.format(
        random.randint(1940, 2025), random.randint(1, 12), random.randint(1, 28)
    )


def _random_base64(random: Random) -> str:
    return base64.b64encode(random.randbytes(random.randint(16, 48))).decode()


def _random_jwt(random: Random) -> str:
    return ".".join(
        _string_generator(_ALPHANUMERIC + "-_", 20, 44, [prefix])(random)
        for prefix in ("eyJ", "eyJ", "")
    )


def _random_uuid(random: Random) -> str:
    return str(uuid.UUID(int=random.getrandbits(128)))


def _random_password(random: Random) -> str:
    word = random.choice((str, str.capitalize))(_words([""], 2, 2)(random))
    word_password = word + _layout_generator("##", "####", "#!", "###$")(random)
    return random.choice(
        (word_password, _string_generator(_ALPHANUMERIC + "!#$%&*", 8, 20)(random))
    )


def _random_placeholder(random: Random) -> str:
    name = random.choice(
        ("api_key", "password", "token", "secret", _random_word(random))
    )
    template_vars = "${{{1}}}", "${1}", "<your-{0}>", "YOUR_{1}_HERE"
    lookups = "os.environ[{1}]", "self.{0}", "get_{0}()", "config.{0}"
    literals = (
        "x" * random.randint(8, 24),
        "*" * 8,
        "REDACTED",
        "required",
        "string",
        "example",
    )
    return random.choice((*template_vars, *lookups, *literals)).format(
        name, name.upper()
    )


# Context templates are sampled uniformly from a list, so repeating one increases its weight.
_NO_CONTEXT = ["{}"]
_PHONE_CONTEXTS = _build_context_templates(
    "phone, tel., call, call me on, mobile, fax, Telefon, Handy, tél., appelez le, teléfono, móvil"
)
_CARD_CONTEXTS = _build_context_templates(
    "card, card number, credit card, Visa, Kreditkarte, carte, tarjeta",
    (" {}", ": {}", " {} 12/29"),
)
_NON_PII_CONTEXTS = _build_context_templates(
    "order, order no., invoice, ref, serial, tracking, ticket, SKU, id, Rechnung, facture, pedido"
)

_UNAMBIGUOUS_PHONE = _layout_generator(
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0# ## ## ## ##",
    "+1 (###) ###-####",
)
_AMBIGUOUS_PHONE = _layout_generator(
    "%#########",
    "0## #######",
    "0###/######",
    "%## ### ###",
    "%##-####",
    "0#### ######",
)
_CARD_LIKE_NUMBER = _layout_generator(
    "#" * 16, "#### #### #### ####", "####-####-####-####"
)
_NUMBER = _layout_generator(*("#" * length for length in range(7, 19)))

_PERSONAL_PHRASES = (
    PhraseTemplate(
        "email",
        _random_email,
        _NO_CONTEXT * 8
        + _build_context_templates(
            "e-mail, write to, contact, Kontakt, courriel, correo"
        ),
    ),
    PhraseTemplate(
        "ip",
        _layout_generator("2~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~~", "2~~~:~~~::~~~~:~~~"),
        _NO_CONTEXT * 4 + _build_context_templates("IP, host"),
    ),
    PhraseTemplate(
        "ip",
        _layout_generator("1##[.]%#[.]1##[.]%", "%#[.]1##[.]%[.]%#"),
        _NO_CONTEXT * 4 + _build_context_templates("IP, server"),
    ),
    PhraseTemplate("card", _random_card_number, _NO_CONTEXT * 10 + _CARD_CONTEXTS),
    PhraseTemplate("card", _CARD_LIKE_NUMBER, _CARD_CONTEXTS),
    PhraseTemplate(
        "phone",
        _any_of(_UNAMBIGUOUS_PHONE, _layout_generator("+## ## #######", "+%#########")),
        _NO_CONTEXT * 20 + _PHONE_CONTEXTS,
    ),
    PhraseTemplate(
        "phone", _any_of(_UNAMBIGUOUS_PHONE, _AMBIGUOUS_PHONE), _PHONE_CONTEXTS
    ),
    PhraseTemplate(
        "phone",
        _UNAMBIGUOUS_PHONE,
        ["{} 120.50", "{} 2024", "{} 24/7", "tel. {} 10.30"],
    ),
    PhraseTemplate(
        "ssn",
        _layout_generator("%##-##-####"),
        _NO_CONTEXT * 2 + _build_context_templates("SSN, social security number"),
    ),
    PhraseTemplate(
        "ssn",
        _layout_generator("%########", "%## ## ####"),
        _build_context_templates("SSN, social security no., taxpayer number"),
    ),
    PhraseTemplate(
        "iban",
        _random_iban,
        _NO_CONTEXT * 5
        + _build_context_templates("IBAN, account, Konto, compte, cuenta"),
    ),
    PhraseTemplate(
        "birthdate",
        _random_date,
        _build_context_templates(
            "born, born on, date of birth, DOB, geboren am, né le, fecha de nacimiento"
        ),
    ),
    PhraseTemplate(
        None,
        _random_date,
        _NO_CONTEXT * 6
        + _build_context_templates("on, published, updated, due, am, le, el"),
    ),
    PhraseTemplate(None, _any_of(_NUMBER, _CARD_LIKE_NUMBER), _NO_CONTEXT),
    PhraseTemplate(
        None,
        _any_of(
            _NUMBER,
            _CARD_LIKE_NUMBER,
            _AMBIGUOUS_PHONE,
            _layout_generator("%##-%##-####", "%##-##-####"),
        ),
        _NON_PII_CONTEXTS,
    ),
    PhraseTemplate(
        None,
        _layout_generator("978-#-###-#####-#", "#-####-####-#", "^^##^^^^########"),
        _NO_CONTEXT + _build_context_templates("ISBN, part"),
    ),
    PhraseTemplate(
        None,
        _layout_generator(
            "#.##.#", "##.#.####", "#.#.####.###", "lib@#.#.#", "app@#.##"
        ),
        _NO_CONTEXT + _build_context_templates("version"),
    ),
    PhraseTemplate(
        None,
        _layout_generator("1#:##:##", "0#:##:##", "std::add", "~~:~~:~~"),
        _NO_CONTEXT + _build_context_templates("at, um, time"),
    ),
    PhraseTemplate(
        None,
        _layout_generator(
            "19##-20##",
            "% ### ###",
            "%#.######",
            "%.###.###",
            "## ## ## ##",
            "%## (19##)",
        ),
        _NO_CONTEXT,
    ),
)

_ASSIGNMENT_FORMATS = "={}", " = {}", ": {}", '="{}"', ' = "{}"', " = '{}'", '": "{}"'
_KEY_CONTEXTS = _build_context_templates(
    "api_key, apiKey, client_secret, secret_key, access_token, auth, private_key, token, key",
    _ASSIGNMENT_FORMATS,
)
_PASSWORD_CONTEXTS = _build_context_templates(
    "password, db_password, passwd, pwd, db_pass, passphrase, Passwort",
    _ASSIGNMENT_FORMATS,
)
_NON_SECRET_CONTEXTS = _build_context_templates(
    "id, request_id, uuid, checksum, sha256, integrity, etag, commit, hash, digest",
    _ASSIGNMENT_FORMATS,
)
_SETTING_CONTEXTS = _build_context_templates(
    "name, path, class, type, host, file, title, note, user, model, date, size, label",
    _ASSIGNMENT_FORMATS,
)
_URL_CONTEXTS = [
    f"{scheme}://{user}:{{}}@db"
    for scheme in ("https", "mysql")
    for user in ("app", "root")
]
_ASSET_CONTEXTS = ["image/png;base64,{}", "https://cdn.test/files/{}"]

_RANDOM_KEY = _any_of(
    _string_generator(_ALPHANUMERIC, 20, 48),
    _string_generator(_ALPHANUMERIC + "-_", 24, 48),
    _random_base64,
)
_DIGEST = _any_of(
    _string_generator(_HEX, 32, 64),
    _string_generator(_HEX.upper(), 32, 64),
    _random_uuid,
)
_NAME = _any_of(
    _words([""], 3, 5, str.capitalize),
    _words("_-/.", 2, 5),
    _words(["_"], 2, 4, str.upper),
    _words([""], 1, 4),
)

_SECRET_PHRASES = (
    # Well-known API key prefixes used by various services.
    PhraseTemplate(
        "secret",
        _any_of(
            _string_generator(
                _ALPHANUMERIC,
                20,
                40,
                ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza"),
            ),
            _random_jwt,
        ),
        _NO_CONTEXT * 60 + _KEY_CONTEXTS,
    ),
    PhraseTemplate("secret", _any_of(_RANDOM_KEY, _RANDOM_KEY, _DIGEST), _KEY_CONTEXTS),
    PhraseTemplate(
        "secret",
        _RANDOM_KEY,
        [
            "Authorization: Bearer {}",
            "Bearer {}",
            "Basic {}",
            "the key is {}",
            "--token {}",
        ],
    ),
    PhraseTemplate(
        "secret",
        _random_password,
        _PASSWORD_CONTEXTS + ["the password is {}", "--password {}"] * 5,
    ),
    PhraseTemplate("secret", _random_password, _URL_CONTEXTS),
    PhraseTemplate(
        None,
        _random_placeholder,
        _KEY_CONTEXTS + _PASSWORD_CONTEXTS + ["mysql://app:{}@db", "Bearer {}"] * 5,
    ),
    PhraseTemplate(
        None, _any_of(_RANDOM_KEY, _DIGEST), _NON_SECRET_CONTEXTS + _ASSET_CONTEXTS * 8
    ),
    PhraseTemplate(
        None,
        _any_of(_DIGEST, _NUMBER, _CARD_LIKE_NUMBER, _random_date, _random_email),
        _NO_CONTEXT * 90 + _SETTING_CONTEXTS,
    ),
    PhraseTemplate(
        None,
        _NAME,
        _NO_CONTEXT * 30
        + _SETTING_CONTEXTS
        + ["the password {}", "new {}()", "see: {}"] * 8,
    ),
    PhraseTemplate(
        None,
        _concat_generators(_NAME, _layout_generator("#", "_v#", "-20##", "/##")),
        _NO_CONTEXT * 60 + _SETTING_CONTEXTS,
    ),
)
