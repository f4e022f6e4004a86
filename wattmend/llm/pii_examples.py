"""Synthetic PII training data, for teams that do not yet have labelled data of their own.

All names, addresses, numbers and secrets are randomly generated. They are surrounded by pseudo-words and hard
negatives so that the tagger learns shape and context instead of memorising values.
"""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Templates for each PII kind. Placeholders: # digit, ^ uppercase letter, ? either, ~ hex digit, * alphanumeric.
# {n} repeats the preceding character n times. <w> is a word, <W> a capitalised word, and <a|b> a random choice.
PII_FORMATS = {
    "access_key": ["^{4}?{16}"],
    "account": [
        "<#{15}|#{16}|^^#{20}>",
        "#{4} #{4} #{4} #{4}",
        "#{4}-#{4}-#{4}-#{4}",
        "^^## #{4} #{4} #{4} #{4} ##",
    ],
    "address": [
        "<##|###|####> <W> <Street|Avenue|Road|Lane|Drive|Boulevard>",
        "<##|###|####> <W> <W> <Street|Avenue|Road>, <W>, ^^ #{5}",
        "<#|##> <rue|avenue|boulevard> <W>, #{5} <W>",
        "<Calle|Avenida> <W> <#|##>",
    ],
    "local_phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #{4} #{4}",
        "0# ## ## ## ##",
    ],
    "masked_email": [
        "<w> [at] <w> [dot] <com|org|net>",
        "<w>.<w>(at)<w>.<com|org|net>",
        "<w>[at]<w>.<com|org|net>",
    ],
    "national_id": ["###-##-####", "^^ ## ## ## ^"],
    "person": ["<W> <W>", "<W> <W>", "<W> ^. <W>", "<W> <W>-<W>"],
    "secret": [
        "~{40}",
        "~{32}",
        "~{64}",
        "~{18}",
        "*{12}",
        "*{36}",
        "<sk|pk|key>_*{32}",
    ],
}
# Prefixes that may precede each PII kind. Names and secrets always have one because their shape alone is ambiguous.
CONTEXT_PREFIXES = {
    "access_key": ["", "", "key ", "ID: "],
    "account": ["", "", "card ", "account ", "IBAN ", "IBAN: "],
    "address": ["", "lives at ", "Address: ", "ship to "],
    "local_phone": ["", "call ", "Tel: ", "phone ", "Fax: "],
    "masked_email": ["", "write to ", "Email: "],
    "national_id": ["", "SSN ", "SSN: ", "insurance number "],
    "person": [
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Dear ",
        "name is ",
        "Name: ",
        "Herr ",
        "Frau ",
        "Madame ",
        "Señor ",
    ],
    "secret": [
        'token = "',
        'TOKEN = "',
        "token=",
        'api_key = "',
        "secret: ",
        "password: ",
        "password=",
        "Bearer ",
    ],
}
# Non-PII text that resembles PII, plus the PII kinds that the regex patterns handle.
HARD_NEGATIVE_FORMATS = [
    "20##-0#-1#",
    "1#/0#/20##",
    "##:##:##",
    "in 19##",
    "version #.#.#",
    "Version #.#.",
    "<w> #.",
    "$#,###.##",
    "##%",
    "<#|##|###|####|#{5}|#{7}|#{8}>",
    "## ## ##",
    "(19##)",
    "pp. ###-###",
    "19##-20##",
    "commit ~{40}",
    "sha256 ~{64}",
    "<W> <W> <W>",
    "the <W> <W>,",
    "^^^ <W> <W>",
    "^^ ^^-^^ #.#",
    "<#|##|###> <W> <W>",
    "<W> ##",
    "<w>-<w>",
    "<w>'s",
    "https://www.<w>.<com|org|net>/<w>/####",
    "<w>.<com|org|net>",
    "[#]",
    "(<w>)",
    '<w> = "<w>"',
    "<w>_<w>(<w>)",
    "<w>.##@<w>#.<w>.<com|org|net>",
    "<w>@<w>.<com|org|net>",
    "1##.<#|##|1##>.<#|##|1##>.<#|##|1##>",
    "##.##.1##.##",
    "is <W> <W>",
    "<W>. <W> <W>",
    "<w>: <W> <W>",
    "<w>. ^. <W>",
    "^. <W>",
    "<name|token|secret|password|call|card|street|road|dear|dot>",
]
# Tokens that are repeated to simulate corrupted text.
REPEATED_TOKEN_FORMATS = [
    "<W>",
    "<W>",
    "<W>",
    "<W>,",
    "<W>.",
    "^",
    "^,",
    "^.",
    "^^",
    "<a|y>",
    "<at|At|at.|at,>",
    "<w>",
    "<w>.",
]
# Common words, and the syllable onsets and rimes used to generate pseudo-words.
COMMON_WORDS = (
    "the of and to in a is at it for on was by der die und de la le el en que".split()
)
ONSETS = ["", "", *"b ch d f g h k l m n p r s st t th v w".split()]
RIMES = "a e i o u an en er in on or ou es é ü".split()

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "?": ascii_uppercase + digits,
    "~": digits + "abcdef",
    "*": ascii_letters + digits,
}
_PROSE_SEPARATORS = [" "] * 12 + [", ", ". ", ". "]
_NOISY_SEPARATORS = [" | ", "!! ", "*** ", "%%% ", "$$$ ", "### ", "&&& ", " - ", "; "]
_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def generate_training_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for :meth:`PiiTagger.fit`. Deterministic for a given seed."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_sentence(rng) for _ in range(count)], _SCHEMA)
    )


def _generate_sentence(rng: Random) -> dict:
    apply_case = rng.choice([str] * 6 + [str.title, str.upper])
    separators = (
        rng.sample(_NOISY_SEPARATORS, rng.choice([1, 4]))
        if rng.random() < 0.2
        else _PROSE_SEPARATORS
    )
    text, spans, allow_value = "", [], True
    for _ in range(rng.randint(1, 12)):
        draw = rng.random() if allow_value else 1
        if draw < 0.15:
            kind = rng.choice([*PII_FORMATS, "person"])
            prefix = rng.choice(CONTEXT_PREFIXES[kind])
            value = _fill_placeholders(rng.choice(PII_FORMATS[kind]), rng)
            value = value.upper() if kind == "secret" and prefix.isupper() else value
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value + '"' * prefix.endswith('"')
        elif draw < 0.26:
            text += _fill_placeholders(rng.choice(HARD_NEGATIVE_FORMATS), rng)
        elif draw < 0.3:
            text += _generate_non_name_sequence(rng)
        else:
            word = (
                rng.choice(COMMON_WORDS)
                if rng.random() < 0.3
                else _generate_word(rng, 6)
            )
            text += apply_case(word.title() if text[-2:] in ("", ". ") else word)
        text = text + rng.choice(separators)
        allow_value = draw >= 0.3
    return {"text": text.rstrip(), "spans": spans}


def _generate_non_name_sequence(rng: Random) -> str:
    """Generate a hard negative for person names: a headline, a series of one-word sentences, or a repeated token."""
    length = rng.choice([4, 8, 16, 32, 96])
    draw = rng.random()
    if draw < 0.35:
        return " ".join(_generate_word(rng, 4).title() for _ in range(length))
    if draw < 0.7:
        return ". ".join(
            rng.choice([rng.choice(RIMES), _generate_word(rng, 5)]).title()
            for _ in range(length)
        )
    return " ".join(
        [_fill_placeholders(rng.choice(REPEATED_TOKEN_FORMATS), rng)] * length
    )


def _generate_word(rng: Random, max_syllables: int, min_syllables: int = 1) -> str:
    num_syllables = rng.randint(min_syllables, max_syllables)
    return "".join(rng.choice(ONSETS) + rng.choice(RIMES) for _ in range(num_syllables))


def _fill_placeholders(template: str, rng: Random) -> str:
    text = re.sub(
        r"<([^>]*\|[^>]*)>", lambda match: rng.choice(match[1].split("|")), template
    )
    text = re.sub(r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), text)
    text = re.sub(
        r"[#^?~*]", lambda match: rng.choice(_PLACEHOLDER_ALPHABETS[match[0]]), text
    )
    text = re.sub("<W>", lambda _: _generate_word(rng, 4, 2).title(), text)
    return re.sub("<w>", lambda _: _generate_word(rng, 4), text)
