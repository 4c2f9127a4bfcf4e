"""Synthetic sentences with labeled PII and hard negatives, for training when no annotated texts are available."""

import json
from random import Random
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.personal_candidates import PII_KEYWORDS, NON_PII_KEYWORDS

# Template placeholders for a random character. In addition, "L" is a Luhn check digit and "kk" the IBAN check digits.
PLACEHOLDERS = {
    "#": digits,
    "N": digits[2:],
    "h": "0123456789abcdef",
    "x": ascii_lowercase,
}
# Formats labeled as PII unless preceded by a non-PII keyword.
UNAMBIGUOUS_FORMATS = {
    "phone": (
        *(
            "+1 (N##) N##-####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
        ),
        *(
            "+44 N# #### ####",
            "+49 N# #######",
            "0N# #### ####",
            "0N ## ## ## ##",
            "0049 N## #######",
        ),
    ),
    "card": (
        *(
            "4##############L",
            "5N#############L",
            "37############L",
            "4###########L",
            "6011###########L",
        ),
        *(
            "4### #### #### ###L",
            "5N##-####-####-###L",
            "4###.####.####.###L",
            "37## ###### ####L",
        ),
    ),
    "ip": (
        "N#.1##.N#.#",
        "1##.N#.1##.1##",
        "2hhh:hhh:hhhh::hhhh:h",
        "2hhh:hhhh:hh:h:hhhh:hhhh:hhh:hhhh",
    ),
    "national_id": ("2##-N#-N###", "5##-#N-###N"),
    "iban": (
        "DEkk #### #### #### #### ##",
        "ESkk####################",
        "FRkk #### #### #### #### #### ###",
    ),
    "email": (
        "xxxx.xxxxx [at] xxxxx [dot] xxx",
        "xxxxx##(at)xxxxxx.xx",
        "xxxxxx[at]xxxx[dot]xx",
    ),
}
# Formats labeled as PII only when preceded by a keyword for their kind.
AMBIGUOUS_FORMATS = {
    "phone": ("N##N######",),
    "card": ("4###############", "5N## #### #### ####"),
    "national_id": ("3##N#N###", "4## N# N###"),
    "birth_date": ("1#/0N/19N#", "2#.11.19N#", "19N#-0N-1#", "200#-10-2#", "N/1#/200#"),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "1############",
        "978##########",
        "9###############",
        "7###############",
        "1#########",
        "N#########.##",
    ),
    *(
        "#.#.#.#.#",
        "N#.3##.#.4##",
        "1#:3#:4#",
        "hh:hh:hh:hh:hh:hh",
        "0N.0N.20##",
        "0N-1#",
        "+N.#",
        "0N.##",
    ),
    *(
        "xxN##N######",
        "$N########",
        "#.N########",
        "###-###-####-###",
        "9##-##-####",
        "XY##ABCD############",
    ),
    *("1### 1### 1### 1###", "## ### ### #### ##", "###################"),
)
KEYWORD_SEPARATORS = (" ", ": ", " is ", " no. ", " number ", " = ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``marked`` spans in the schema that ``fit_detector`` expects."""
    rng = Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "array<struct<text string, marked array<struct<kind string, start int, stop int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), schema))
    )


def _generate_example(rng: Random) -> dict:
    sentence, spans = _generate_filler(rng), []
    for _ in range(rng.choice((1, 1, 2, 3))):
        formats = rng.choice(
            (
                UNAMBIGUOUS_FORMATS,
                UNAMBIGUOUS_FORMATS,
                AMBIGUOUS_FORMATS,
                AMBIGUOUS_FORMATS,
                {None: HARD_NEGATIVE_FORMATS},
            )
        )
        kind = rng.choices(
            list(formats), [len(templates) for templates in formats.values()]
        )[0]
        keywords = rng.choice((PII_KEYWORDS.get(kind, ()), (), (), NON_PII_KEYWORDS))
        sentence += (
            f" {rng.choice(keywords)}{rng.choice(KEYWORD_SEPARATORS)}"
            if keywords
            else " "
        )
        value = _fill_template(rng.choice(formats[kind]), rng)
        if kind and (
            keywords is PII_KEYWORDS[kind]
            or formats is UNAMBIGUOUS_FORMATS
            and not keywords
        ):
            spans.append(
                {
                    "kind": kind,
                    "start": len(sentence),
                    "stop": len(sentence) + len(value),
                }
            )
        sentence += value
    return {
        "text": sentence
        + rng.choice(("", " ", " ", ". ", ", ", "\n"))
        + " "
        + _generate_filler(rng),
        "marked": spans,
    }


def _generate_filler(rng: Random) -> str:
    return " ".join(
        _fill_template("x" * rng.randint(2, 8), rng) for _ in range(rng.randint(0, 4))
    )


def _fill_template(template: str, rng: Random) -> str:
    value = "".join(rng.choice(PLACEHOLDERS.get(char, char)) for char in template)
    if template.endswith("L"):
        products = (
            int(digit) * (2 - i % 2)
            for i, digit in enumerate(filter(str.isdigit, reversed(value)))
        )
        return value[:-1] + str(
            -sum(sum(divmod(product, 10)) for product in products) % 10
        )
    if template[2:4] == "kk":
        rotated = "".join(
            str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:2]
        )
        return f"{value[:2]}{98 - int(rotated) * 100 % 97:02}{value[4:]}"
    return value
