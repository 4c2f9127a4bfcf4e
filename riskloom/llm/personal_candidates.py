"""PII candidate extraction: high-precision base rules, high-recall candidate patterns, and candidate features.

All patterns use Java regex syntax. Their lookbehinds and possessive quantifiers do not change what matches;
they prevent quadratic backtracking and stack overflows on long runs of letters or digits.
"""

from riskloom.functions.sql import array, case_by_value, record, text
from riskloom.llm.spans import matches_to_spans, let, find_matches

DIGITS_EXPR = "regexp_replace(hit.value, '[^0-9]', '')"
LUHN_CHECK = let(
    "figures",
    f"transform(split(reverse({DIGITS_EXPR}), ''), (figure, n) -> (ascii(figure) - 48) * (1 + n % 2))",
    "aggregate(figures, 0, (total, figure) -> total + figure - IF(figure > 9, 9, 0)) % 10 = 0",
)
OCTET_RANGE_CHECK = r"forall(split(hit.value, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))"
MOD_97_CHECK = let(
    "packed",
    "replace(hit.value, ' ', '')",
    "aggregate(split(concat(substring(packed, 5), left(packed, 4)), ''), 0,"
    " (rest, c) -> IF(c <= '9', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97) = 1",
)

# (kind, pattern, condition) rules whose matches are always reported.
BASE_RULES = (
    (
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", OCTET_RANGE_CHECK),
    (
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        f"length({DIGITS_EXPR}) <= 19 AND {LUHN_CHECK}",
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({DIGITS_EXPR}) BETWEEN 10 AND 15",
    ),
)
# (kind, pattern) pairs whose matches are scored by the model. Different patterns may produce overlapping spans.
CANDIDATE_PATTERNS = (
    ("phone", r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"),
    ("phone", r"(?<!\d)(?:\+|0)\d{1,5}(?:[ ./-]\d{1,8}(?!\d)){1,5}"),
    ("card", r"(?<!\d)\d{13,19}(?!\d)"),
    ("card", r"(?<![\d-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)"),
    ("ip", r"(?<!\d)\d{1,3}(?:\.\d{1,3}){3}(?!\d)"),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}"),
    ("national_id", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    (
        "birth_date",
        r"(?<!\d)(?:\d{1,2}([./-])\d{1,2}\1(?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\d)",
    ),
    (
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++){1,4}",
    ),
)
# Every rule and candidate pattern requires one of these characters, so one pass rules out texts with none.
PREFILTER_PATTERN = r"[0-9@\[(]"
PII_KINDS = tuple(dict.fromkeys(kind for kind, _ in CANDIDATE_PATTERNS))

# Context keywords in English, German, French and Spanish that indicate a PII kind or a non-PII number.
PII_KEYWORDS = {
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "ip": ("ip", "host", "client", "address", "adresse", "dirección"),
    "national_id": ("ssn", "social security", "taxpayer", "seguro social"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "email": ("mail", "email", "contact", "write", "courriel", "correo"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "release",
        "ticket",
        "tracking",
        "sku",
        "part",
        "total",
    ),
    *(
        "published",
        "updated",
        "timestamp",
        "section",
        "rechnung",
        "bestellung",
        "facture",
        "commande",
        "pedido",
    ),
)


def _preceded_by_keyword(keywords: tuple[str, ...]) -> str:
    return f"hit.before RLIKE {text(rf'(?iu)(?<!\p{{L}})(?:{"|".join(keywords)})(?!\p{{L}})[^0-9\n]{{0,20}}\z')}"


FEATURES = {
    **{f"is_{kind}": f"hit.kind = {text(kind)}" for kind in PII_KINDS},
    "length": "length(hit.value)",
    "digits": f"length({DIGITS_EXPR})",
    "groups": "regexp_count(hit.value, '[A-Za-z0-9]+')",
    "dots": r"regexp_count(hit.value, r'\.')",
    "first_digit": f"ascii({DIGITS_EXPR})",
    "has_dialling_marks": "hit.value RLIKE '[+(]'",
    "passes_check": case_by_value(
        "hit.kind",
        {
            "card": f"hit.value RLIKE '^[2-6]' AND {LUHN_CHECK}",
            "iban": MOD_97_CHECK,
            "ip": f"{OCTET_RANGE_CHECK} OR contains(hit.value, '::') OR regexp_count(hit.value, ':') = 7",
            "national_id": "hit.value RLIKE '^(?!000|666|9)...-(?!00)..-(?!0000)'",
            "phone": f"length({DIGITS_EXPR}) BETWEEN 10 AND 15 AND hit.value != {DIGITS_EXPR}",
            "email": "true",
        },
        "false",
    ),
    "announced": case_by_value(
        "hit.kind",
        {kind: _preceded_by_keyword(words) for kind, words in PII_KEYWORDS.items()},
    ),
    "announced_otherwise": _preceded_by_keyword(NON_PII_KEYWORDS),
    "is_part_of_more": r"hit.before RLIKE r'(?:\w|[0-9][.,:/-]|[$€£])\z' OR hit.after RLIKE r'^(?:\w|[.,:/-][0-9])'",
    "has_numbers_around": r"int(hit.before RLIKE r'[0-9] \z') + int(hit.after RLIKE '^ [0-9]')",
}
FEATURE_VECTOR = array(f"double({feature})" for feature in FEATURES.values())


def extract_base_spans(column: str) -> str:
    """Return a SQL expression for the spans that the base rules match in a text column."""
    span_exprs = (
        matches_to_spans(
            find_matches(column, pattern), text(kind), priority, True, condition
        )
        for priority, (kind, pattern, condition) in enumerate(BASE_RULES)
    )
    return f"concat({', '.join(span_exprs)})"


def extract_candidates(column: str) -> str:
    """Return a SQL expression for the candidates in a text column, each with its match fields and ``kind``."""
    fields = {
        name: f"hit.{name}" for name in ("start", "stop", "value", "before", "after")
    }
    candidate_exprs = (
        f"transform({find_matches(column, pattern)}, hit -> {record(fields | {'kind': text(kind)})})"
        for kind, pattern in CANDIDATE_PATTERNS
    )
    return f"concat({', '.join(candidate_exprs)})"
