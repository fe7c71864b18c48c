"""Synthetic sentences for training the detector when no labeled data is available.

No value here is real PII. Each is generated from a template in which ``#`` is a digit, ``%`` a hexadecimal digit, ``&``
a lowercase letter, ``^`` an uppercase letter or digit, ``*`` any letter or digit, and ``?`` the Luhn check digit.
"""

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.names import literal
from curbline.llm.pii.expressions import luhn_remainder_sql

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_LEAD_INS = ("", "it is ", "see ", "with the ", "and then, ", "Notes: ", "(")
_SENTENCE_PREFIXES = (
    "",
    "We got this from them. ",
    "As of today the ",
    "Please use\n",
    "Und dann der ",
    "a b c ",
)
_SENTENCE_SUFFIXES = (
    "",
    " and so on",
    ". Thanks",
    ", or else",
    "\nNext line",
    ") here",
    "!! now",
    '" is set',
)
_REFERENCE_CODE_LEAD_INS = (
    "order ",
    "Order #",
    "invoice no. ",
    "tracking number: ",
    "serial ",
    "SKU ",
    "part no ",
    "ticket ",
    "build ",
)


class _TemplateFamily(NamedTuple):
    personal: bool
    masks: tuple[str, ...]
    lead_ins: tuple[str, ...]


_CARD_TEMPLATES = (
    "4##############?",
    "5### #### #### ###?",
    "4###-####-####-###?",
    "37## ###### ####?",
)
_NO_CHECKSUM_CARD_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
)
_PHONE_TEMPLATES = (
    "+1 (###) ###-####",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+## ## #### ####",
    "0## #### ####",
)
_RANDOM_STRING_TEMPLATES = (
    "%" * 18,
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "*" * 12,
    "*" * 24,
    "*" * 40,
)
_SECRET_LEAD_INS = (
    "password=",
    "Password: ",
    'token = "',
    "api_key=",
    "secret: '",
    "pwd=",
    "Bearer ",
    '"auth": "',
)

_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        True,
        ("&&&&.##@&&&&#.example.com", "é&&&ñ@&&&&.example", "&ü&&&.&&@&ö&&.example"),
        (*_NEUTRAL_LEAD_INS, "mail "),
    ),
    _TemplateFamily(
        True,
        (
            "&&&& [at] example [dot] com",
            "&&&(at)example.org",
            "&&&&& at example dot com",
        ),
        _NEUTRAL_LEAD_INS,
    ),
    _TemplateFamily(
        False, ("&&&&@&&&&&", "&&&&@#x", "##@##", "&&&&&@latest"), _NEUTRAL_LEAD_INS
    ),
    _TemplateFamily(
        True,
        ("2001:db8::%%%%", "2001:db8:%%%:%%%%:%%:%%%%:%%%:%%%%", "%%:%%:%%:%%:%%:%%"),
        (*_NEUTRAL_LEAD_INS, "host "),
    ),
    _TemplateFamily(
        False,
        ("1#:##:##", "#:##:##", "##:##:##:##", "#:#:#", "a::b", "::#"),
        (*_NEUTRAL_LEAD_INS, "at "),
    ),
    _TemplateFamily(True, _CARD_TEMPLATES, (*_NEUTRAL_LEAD_INS, "card ", "Visa: ")),
    _TemplateFamily(
        True,
        _NO_CHECKSUM_CARD_TEMPLATES,
        (*_NEUTRAL_LEAD_INS, "credit card ", "card number: "),
    ),
    _TemplateFamily(False, _NO_CHECKSUM_CARD_TEMPLATES, _REFERENCE_CODE_LEAD_INS),
    _TemplateFamily(
        False,
        (
            "1############",
            "978##########",
            "#" * 18,
            "#." + "#" * 16,
            "19## 19## 20## 2#",
        ),
        _NEUTRAL_LEAD_INS,
    ),
    _TemplateFamily(True, _PHONE_TEMPLATES, (*_NEUTRAL_LEAD_INS, "call ", "Tel: ")),
    _TemplateFamily(
        True,
        ("##########", "0##########"),
        ("phone ", "call me on ", "Mobile: ", "fax "),
    ),
    _TemplateFamily(
        False,
        ("##########", "#########", "###########", "#." + "#" * 10),
        (*_NEUTRAL_LEAD_INS, *_REFERENCE_CODE_LEAD_INS, "timestamp="),
    ),
    _TemplateFamily(
        False,
        ("###-###-####", "###-##-####", "####-####-####"),
        _REFERENCE_CODE_LEAD_INS,
    ),
    _TemplateFamily(True, ("###-##-####",), (*_NEUTRAL_LEAD_INS, "SSN ")),
    _TemplateFamily(
        True,
        ("#########", "### ## ####"),
        ("SSN: ", "social security no. ", "taxpayer id "),
    ),
    _TemplateFamily(
        True,
        ("DE## #### #### #### #### ##", "GB##^^^^##############", "NL##^^^^##########"),
        (*_NEUTRAL_LEAD_INS, "IBAN "),
    ),
    _TemplateFamily(
        False,
        ("AB##^^^^####", "XK## #### ####"),
        (*_NEUTRAL_LEAD_INS, *_REFERENCE_CODE_LEAD_INS),
    ),
    _TemplateFamily(
        True, (*_RANDOM_STRING_TEMPLATES, "&&&&&&##!", "^&&&&&&####"), _SECRET_LEAD_INS
    ),
    _TemplateFamily(
        True,
        ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
        (*_NEUTRAL_LEAD_INS, *_SECRET_LEAD_INS),
    ),
    _TemplateFamily(
        False,
        _RANDOM_STRING_TEMPLATES,
        (
            *_NEUTRAL_LEAD_INS,
            "commit ",
            "sha256: ",
            "checksum=",
            'id = "',
            "page=",
            "/files/",
        ),
    ),
    _TemplateFamily(
        False,
        ("&" * 9, "&" * 12, "^&&&&&&&&&", "//example.org/&&/#", "####-##-##"),
        ("Notes: ", "a=", "https:"),
    ),
    _TemplateFamily(False, ("required", "undefined", "&&&&&&&&."), _SECRET_LEAD_INS),
    _TemplateFamily(
        False,
        (
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "&&&&&_&&&&&&&_&&&&&_v#",
            "&&&&-&&&&&&-&&&&-20##",
        ),
        _NEUTRAL_LEAD_INS,
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 12_000
) -> DataFrame:
    """Generate sentences as ``text``, each containing a PII value or a hard negative, with their labeled PII ``spans``."""

    def array_sql(values: tuple[str, ...]) -> str:
        return f"array({', '.join(map(literal, values))})"

    def random_choice_sql(options: str, salt: str) -> str:
        return f"{options}[int(pmod(xxhash64(id, '{salt}'), size({options})))]"

    families = ", ".join(
        f"named_struct('personal', {family.personal}, 'masks', {array_sql(family.masks)}, 'lead_ins', {array_sql(family.lead_ins)})"
        for family in _TEMPLATE_FAMILIES
    )
    placeholder_cases = " ".join(
        f"WHEN '{symbol}' THEN substring('{alphabet}', 1 + int(pmod(xxhash64(id, place), {len(alphabet)})), 1)"
        for symbol, alphabet in _PLACEHOLDER_ALPHABETS.items()
    )
    template = random_choice_sql("family.masks", "mask")
    suffix = random_choice_sql(array_sql(_SENTENCE_SUFFIXES), "after")
    rendered_chars = f"transform(split({template}, ''), (symbol, place) -> CASE symbol {placeholder_cases} ELSE symbol END)"
    span_struct = (
        "named_struct('start', length(opening), 'end', length(opening || value))"
    )
    return (
        spark.range(num_examples)
        .selectExpr(
            "id", f"array({families})[int(id % {len(_TEMPLATE_FAMILIES)})] AS family"
        )
        .selectExpr("id", "family", f"array_join({rendered_chars}, '') AS value")
        .selectExpr(
            "id",
            "family.personal",
            f"{random_choice_sql(array_sql(_SENTENCE_PREFIXES), 'before')} || {random_choice_sql('family.lead_ins', 'lead-in')} AS opening",
            f"""replace(value, '?', string((10 - {luhn_remainder_sql("replace(value, '?', '0')")}) % 10)) AS value""",
        )
        .selectExpr(
            f"opening || value || {suffix} AS text",
            f"if(personal, array({span_struct}), array()) AS spans",
        )
    )
