"""Generators for candidate PII spans, and the features used to score them.

Patterns use possessive quantifiers and match only at the start of a run, so time and stack use are linear in text length.
"""

from typing import NamedTuple

from curbline.functions.names import literal
from curbline.llm.pii.expressions import (
    count_chars_sql,
    let_sql,
    luhn_remainder_sql,
    prefix_scan_sql,
)

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_MARK, _STAND_IN = "chr(1)", "chr(2)"
_DIGIT_COUNT_SQL = count_chars_sql("0-9", "span.value")


class CandidateGenerator(NamedTuple):
    """Finds the leftmost non-overlapping matches of ``pattern`` in texts that pass the cheap ``trigger`` prefilter.

    A *base* generator has a validation ``rule``: matches that pass are PII and the rest are dropped. Matches from the
    other generators are scored by the model.
    """

    kind: str
    trigger: str
    pattern: str
    rule: str | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "contains(plain, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?+[0-9])++",
        f"if({_DIGIT_COUNT_SQL} BETWEEN 12 AND 19, {luhn_remainder_sql('span.value')} = 0, false)",
    ),
    CandidateGenerator(
        "phone",
        "has_digit AND contains(plain, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_DIGIT_COUNT_SQL} BETWEEN 9 AND 15",
    ),
    # Internationalized email addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        "contains(plain, '@')",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    ),
    CandidateGenerator(
        "email",
        "contains(plain, '[at]') OR contains(plain, '(at)') OR contains(plain, ' dot ')",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    # IPv6 and MAC addresses.
    CandidateGenerator(
        "ip",
        "contains(plain, ':')",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<!\d)\d{4}(?:([ -]?)\d{4}\1\d{4}\1\d{1,7}|([ -])\d{6}\2\d{4,5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "ssn", "has_digit", r"(?=\d)(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "has_digit",
        r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    # Values in key-value assignments, and long standalone tokens.
    CandidateGenerator(
        "secret",
        "contains(plain, '=') OR contains(plain, ':')",
        r"""(?<=[=:] ?["']?)[^\s"',;=]{8,}+=*+""",
    ),
    CandidateGenerator(
        "secret",
        "has_digit OR contains(plain, 'AKIA')",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d|AKIA)[\w-]++",
    ),
)

# Keywords that typically precede each kind of PII, or non-PII numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": "ip|addr|host|client|mac",
    "card": "card|visa|amex|credit|debit|cc",
    "phone": "phone|tel|call|mobile|cell|fax",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer",
    "secret": "password|passwd|pwd|secret|token|key|bearer|auth",
    "other": "order|invoice|tracking|serial|isbn|sku|part|ticket|commit|sha|md5|checksum|version|build|timestamp",
}


def _regex_feature_sql(field: str, pattern: str) -> str:
    return f"int(span.{field} RLIKE {literal(pattern)})"


#: Integer SQL expressions over a candidate ``span``: format features first, then context features.
FEATURE_EXPRESSIONS = (
    *(f"int(span.kind = {kind})" for kind in range(len(PII_KINDS))),
    "length(span.value)",
    *(
        count_chars_sql(char_class, "span.value")
        for char_class in ("0-9", "A-Z", "a-z", " .-", ":")
    ),
    f"if(length(span.value) <= 40, int({luhn_remainder_sql('span.value')} = 0), 0)",
    _regex_feature_sql("value", r"^[+(]"),
    _regex_feature_sql("value", r"^[3-6]"),
    _regex_feature_sql("value", r"^\p{XDigit}++$"),
    _regex_feature_sql(
        "value", r"^(?:AKIA|ASIA|gh[pousr]_|[sr]k[-_]|xox[abp]-|AIza|eyJ)"
    ),
    _regex_feature_sql("value", r"(?:\.|dot\W{1,2})\p{L}{2,}+$"),
    _regex_feature_sql("value", "::"),
    _regex_feature_sql("value", "/"),
    *(
        _regex_feature_sql(
            "before", rf"(?i)(?<![a-z])(?:e-?)?(?:{keywords})(?:s|ess)?(?![a-z])"
        )
        for keywords in _CONTEXT_KEYWORDS.values()
    ),
    _regex_feature_sql("before", r"""[=:] ?["']?$"""),
    _regex_feature_sql("before", r"(?:[\w/#$]|\d[.,])\z"),
    _regex_feature_sql("after", r"^(?:[\w/(]|[.,]\d)"),
)


def candidate_spans_sql(text_expr: str) -> str:
    """Return SQL for the possibly overlapping matches of all generators in ``text_expr``.

    Each match has ``generator``, ``kind``, ``start``, ``end`` and ``value``, plus ``before`` and ``after`` context.
    No built-in function returns all match positions, so matches are delimited with a control character, the text is
    split on it, and offsets are computed as a prefix sum of the part lengths.
    """
    delimited_texts = ", ".join(
        f"if({generator.trigger}, regexp_replace(plain, {literal(generator.pattern)}, {_MARK} || '$0' || {_MARK}), '')"
        for generator in CANDIDATE_GENERATORS
    )
    kind_indices = ", ".join(
        str(PII_KINDS.index(generator.kind)) for generator in CANDIDATE_GENERATORS
    )
    span_struct = f"""named_struct(
        'generator', generator, 'kind', array({kind_indices})[generator], 'start', ends[odd - 1], 'end', ends[odd],
        'value', parts[odd], 'before', right(parts[odd - 1], 24), 'after', left(parts[odd + 1], 2))"""
    end_offsets = prefix_scan_sql("transform(parts, part -> length(part))", "{} + {}")
    spans = let_sql(
        "ends",
        end_offsets,
        f"transform(sequence(1, size(parts) - 2, 2), odd -> {span_struct})",
    )
    generator_spans = f"if(contains(fenced, {_MARK}), {let_sql('parts', f'split(fenced, {_MARK})', spans)}, array())"
    all_spans = f"flatten(transform(array({delimited_texts}), (fenced, generator) -> {generator_spans}))"
    sanitized_text = (
        f"replace(make_valid_utf8(coalesce({text_expr}, '')), {_MARK}, {_STAND_IN})"
    )
    return let_sql(
        "plain", sanitized_text, let_sql("has_digit", "plain RLIKE '[0-9]'", all_spans)
    )
